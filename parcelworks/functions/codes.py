"""Warehouse codes derived from catalog text: brand, classification and SKU.

All are built from Spark's own string and higher-order array functions, so
they run inside generated code.  Lengths count characters, not bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelworks.functions.text import is_blank

# Brand used in the catalog when a product's brand name is blank.
HOUSE_BRAND = "House"

# Category whose products get a serial-style SKU, and that SKU's prefix.
MAGAZINE_CATEGORY = "Magazine"
MAGAZINE_SKU_PREFIX = "MON-"


def _first3_of_words(c: Column) -> Column:
    """Join the first three characters of every piece of ``c`` split at single spaces."""
    return F.array_join(F.transform(F.split(c, " ", -1), lambda w: F.substring(w, 1, 3)), "")


def brand_or_house(brand: Column, house: str = HOUSE_BRAND) -> Column:
    """The brand name, or the house brand when it is NULL, '' or '0'."""
    return F.when(is_blank(brand), F.lit(house)).otherwise(brand)


def brand_code(brand: Column) -> Column:
    """First three characters of each space-separated piece, joined and upper-cased."""
    return F.upper(_first3_of_words(brand))


def classification_code(category: Column) -> Column:
    """Upper-cased text before the first space; '' when missing or empty."""
    return F.coalesce(F.upper(F.substring_index(category, " ", 1)), F.lit(""))


def generated_sku(description: Column, brand_name: Column, category_name: Column) -> Column:
    """A SKU made from brand, description parts and category.

    Magazines: the prefix and the description with spaces as hyphens.
    Others: three brand characters and a hyphen when there is a brand; then
    the first description part (before ' - ') without '& ' and '.', reduced to
    three characters per word; then the second and third parts, each after a
    hyphen with spaces removed.  The whole is upper-cased.
    """
    parts = F.split(description, " - ", -1)
    first = F.replace(F.replace(F.get(parts, 0), F.lit("& "), F.lit("")), F.lit("."), F.lit(""))

    def extra(i: int) -> Column:
        return F.when(F.size(parts) > i,
                      F.concat(F.lit("-"), F.replace(F.get(parts, i), F.lit(" "), F.lit("")))
                      ).otherwise(F.lit(""))

    brand_prefix = F.when(is_blank(brand_name), F.lit("")).otherwise(
        F.concat(F.substring(brand_name, 1, 3), F.lit("-")))
    general = F.concat(brand_prefix, _first3_of_words(first), extra(1), extra(2))
    magazine = F.concat(F.lit(MAGAZINE_SKU_PREFIX), F.replace(description, F.lit(" "), F.lit("-")))
    return F.upper(F.when(F.coalesce(category_name == F.lit(MAGAZINE_CATEGORY), F.lit(False)), magazine)
                   .otherwise(general))
