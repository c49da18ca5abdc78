"""The product catalog: from per-field rows to sellable, numbered catalog rows.

The catalog is stored entity-attribute-value style: one ``field_values`` row
per entry and field.  ``assemble_products`` rebuilds wide products with one
conditional aggregation (a single shuffle on ``entry_id`` with map-side
partial aggregation) in place of a chain of per-field joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from parcelworks.functions.codes import (brand_code, brand_or_house, classification_code,
                                         generated_sku)
from parcelworks.session import ensure_lineage_dir
from parcelworks.functions.text import (base10_integer, is_blank, zoneless,
                                        parse_available_from, plain_decimal)

# Catalog field ids: the name field marks an entry as a product.
NAME_FIELD = 75
BRAND_NAME_FIELD = 1694
CATEGORY_NAME_FIELD = 640
DIGITAL_FIELD = 1675

# Product columns and the field ids they come from.
PRODUCT_TEXT_FIELDS = {
    "name": 75, "sku": 1849, "price": 761, "stock": 764, "isbn": 1693,
    "available_from": 619, "is_digital": 1675, "is_pre_order": 1191, "is_vat_free": 964,
    "weight": 815, "width": 1851, "height": 1852, "depth": 1853, "customs_price": 1287,
}
PRODUCT_LINK_FIELDS = {"brand_id": 1695, "category_id": 642}

PRODUCT_COLUMNS = ["product_id", "name", "sku", "price", "stock", "isbn", "available_from",
                   "is_digital", "is_pre_order", "is_vat_free", "brand_id", "weight", "width",
                   "height", "depth", "customs_price", "category_id"]

# Moment the catalog is exported for, and the VAT-exclusive price factor.
AS_OF = dt.datetime(2018, 7, 1, 0, 0, 0)
EX_VAT_FACTOR = "0.8"

# Catalog constants for the warehouse: VAT code, currency, supplier product
# code and carton quantity.
VAT_CODE = "20"
CURRENCY = "GBP"
SUPPLIER_PRODUCT_CODE = ""
CARTON_QUANTITY = 0

STOCK = "STOCK"
NON_STOCK = "NON-STOCK"


def assemble_entities(values: DataFrame, text_fields: dict[str, int], link_fields: dict[str, int],
                      anchor: int | None, id_name: str = "entry_id") -> DataFrame:
    """Wide entities from per-field rows: one row per entry having an ``anchor`` row.

    Without an anchor every entry that has any of the fields is kept.

    Each text column is the greatest ``value`` of its field id, each link
    column the greatest ``relation_id``; NULL without a row.  One grouping on
    the entry id (map-side combined) replaces a join per field.
    """
    ids = {*text_fields.values(), *link_fields.values()} | ({anchor} if anchor is not None else set())
    rows = values.filter(F.col("field_id").isin(*sorted(ids)))
    aggs = [F.max(F.lit(True) if anchor is None else F.col("field_id") == F.lit(anchor)).alias("_anchored")]
    for name, fid in text_fields.items():
        aggs.append(F.max(F.when(F.col("field_id") == F.lit(fid), F.col("value"))).alias(name))
    for name, fid in link_fields.items():
        aggs.append(F.max(F.when(F.col("field_id") == F.lit(fid), F.col("relation_id"))).alias(name))
    wide = rows.groupBy(F.col("entry_id").alias(id_name)).agg(*aggs)
    return wide.filter(F.col("_anchored")).drop("_anchored")


def section_fields(registry: DataFrame, section: str) -> dict[str, int]:
    """Field name to field id for one registry section.

    The registry is a fixed reference table of a few dozen rows, so it is
    read to the driver to name the assembled columns.
    """
    rows = registry.filter(F.col("section") == F.lit(section)).select("field", "field_id").collect()
    return {r.field: r.field_id for r in rows}


def assemble_section(values: DataFrame, registry: DataFrame, section: str, anchor_field: str,
                     link_fields: tuple[str, ...] = ()) -> DataFrame:
    """Entities of one registry section, columns named by the registry's field names."""
    fields = section_fields(registry, section)
    links = {name: fid for name, fid in fields.items() if name in link_fields}
    texts = {name: fid for name, fid in fields.items() if name not in link_fields}
    return assemble_entities(values, texts, links, fields[anchor_field])


def assemble_products(values: DataFrame) -> DataFrame:
    """One wide row per entry that has a name row; each field its greatest value."""
    return assemble_entities(values, PRODUCT_TEXT_FIELDS, PRODUCT_LINK_FIELDS, NAME_FIELD,
                             "product_id").select(*PRODUCT_COLUMNS)


def entity_names(values: DataFrame, field_id: int, id_name: str, value_name: str) -> DataFrame:
    """One row per entry having ``field_id``: its greatest value for that field."""
    return (values.filter(F.col("field_id") == F.lit(field_id))
            .groupBy(F.col("entry_id").alias(id_name))
            .agg(F.max("value").alias(value_name)))


def brands(values: DataFrame) -> DataFrame:
    return entity_names(values, BRAND_NAME_FIELD, "brand_id", "brand_name")


def categories(values: DataFrame) -> DataFrame:
    return entity_names(values, CATEGORY_NAME_FIELD, "category_id", "category_name")


def resolve_relations(products: DataFrame, values: DataFrame) -> DataFrame:
    """Add ``brand_name`` and ``category_name`` through the products' link ids."""
    return (products.join(brands(values), on="brand_id", how="left")
            .join(categories(values), on="category_id", how="left"))


def physical_product_ids(values: DataFrame) -> DataFrame:
    """``product_id`` text of entries whose greatest digital-flag value is exactly 'no'."""
    flag = entity_names(values, DIGITAL_FIELD, "entry_id", "digital")
    return flag.filter(F.col("digital") == F.lit("no")).select(
        F.col("entry_id").cast("string").alias("product_id"))


def latest_per_key(df: DataFrame, keys: list[str], seq: str) -> DataFrame:
    """The row with the greatest ``seq`` per key (last writer wins).

    ``max_by`` over a struct aggregates map-side, so a hot key is reduced to
    one row per partition before the shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*others), F.col(seq)).alias("_row")
    return df.groupBy(*keys).agg(best).select(*keys, "_row.*").select(*df.columns)


def product_variants(products: DataFrame, variants: DataFrame) -> DataFrame:
    """One row per product and variant (newest row per option id), or one row without.

    Columns: the product's columns plus ``option_id``, ``row_id`` and the
    variant's ``v_`` prefixed attributes.
    """
    latest = latest_per_key(variants, ["product_id", "option_id"], "row_id")
    v = latest.select("product_id", "option_id", "row_id",
                      *[F.col(c).alias(f"v_{c}") for c in ("attr1", "attr2", "stock", "sku", "ean")])
    return products.join(v, on="product_id", how="left")


def available_products(products: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Products whose available-from date parses and lies strictly before ``as_of``."""
    parsed = products.withColumn("available_from_ts", parse_available_from("available_from"))
    return parsed.filter(F.col("available_from_ts") < zoneless(as_of))


def stock_control_group(is_digital: Column, is_pre_order: Column) -> Column:
    yes = (F.coalesce(is_digital == F.lit("yes"), F.lit(False))
           | F.coalesce(is_pre_order == F.lit("yes"), F.lit(False)))
    return F.when(yes, F.lit(NON_STOCK)).otherwise(F.lit(STOCK))


def description(name: Column, attr1: Column, attr2: Column) -> Column:
    """Name, then ' - ' and each non-blank attribute."""
    def part(a: Column) -> Column:
        return F.when(is_blank(a), F.lit("")).otherwise(F.concat(F.lit(" - "), a))
    return F.concat(name, part(attr1), part(attr2))


def catalog_items(product_variant_rows: DataFrame) -> DataFrame:
    """Sellable rows: identity, description, stock and stock group, in-stock only.

    A variant counts when its primary attribute is not blank; then option id,
    SKU and stock are the variant's, else the product's.  Zero or unreadable
    stock drops the row; negative stock stays.
    """
    counts = ~is_blank(F.col("v_attr1"))
    stock_text = F.when(counts, F.col("v_stock")).otherwise(F.col("stock"))
    rows = product_variant_rows.select(
        "*",
        F.col("option_id").alias("source_option_id"),
        F.when(counts, F.col("option_id")).alias("item_option_id"),
        F.when(counts, F.col("v_sku")).otherwise(F.col("sku")).alias("item_sku"),
        description(F.col("name"), F.col("v_attr1"), F.col("v_attr2")).alias("description"),
        F.coalesce(base10_integer(stock_text), F.lit(0).cast("bigint")).alias("item_stock"),
        stock_control_group(F.col("is_digital"), F.col("is_pre_order")).alias("stock_control_group"),
    )
    return rows.filter(F.col("item_stock") != 0)


def vat_exclusive_price(price: Column, vat_free: Column, factor: str = EX_VAT_FACTOR) -> Column:
    """Price times ``factor``, half away from zero, when VAT-free is exactly 'no'; else the price."""
    reduced = F.round(price * F.lit(factor).cast("decimal(2,1)"), 2)
    return F.when(F.coalesce(vat_free == F.lit("no"), F.lit(False)), reduced).otherwise(price).cast(
        "decimal(18,2)")


def weight_grams(weight_text: Column) -> Column:
    """A weight in kilograms (plain decimal text) in grams; 0 when missing or not a number."""
    kilograms = plain_decimal(weight_text, 18, 9)
    return (F.coalesce(kilograms, F.lit(0).cast("decimal(18,9)")) * F.lit(1000)).cast("decimal(15,3)")


def catalog_ean(isbn: Column, sku: Column) -> Column:
    """The ISBN when not blank, else the catalog row's SKU."""
    return F.when(is_blank(isbn), sku).otherwise(isbn)


def catalog_price_columns() -> list[Column]:
    price = plain_decimal("price")
    return [price.alias("price_value"), vat_exclusive_price(price, F.col("is_vat_free")).alias("ex_vat_price"),
            plain_decimal("customs_price").alias("cost_price")]


def number_rows(df: DataFrame, order: list[Column], name: str = "row_no") -> DataFrame:
    """Gap-free numbering from 1 in ``order``, without funnelling rows into one task.

    Rows are range-partitioned and sorted on ``order``; each row records its
    partition and its position there, and the result is cut from its lineage
    with a checkpoint so the numbering is stable if an executor is lost.  The
    per-partition counts (one row per partition, a bounded table) give each
    partition's offset.
    """
    # No fixed partition count: the range shuffle starts from the session's
    # shuffle partitions and adaptive execution coalesces small ones.
    placed = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    ensure_lineage_dir(df.sparkSession)
    placed = placed.checkpoint(eager=True)
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(_running()) - F.col("_n")).alias("_offset"))
    numbered = placed.join(F.broadcast(offsets), on="_part", how="inner")
    position = F.col("_pos") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return numbered.withColumn(name, F.col("_offset") + position + F.lit(1)).drop(
        "_part", "_pos", "_offset")


def _running() -> WindowSpec:
    # Over the per-partition counts only: one row per partition.
    return Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def catalog_sort_order() -> list[Column]:
    """Name lower-cased, then product id, then source option id (NULLs first)."""
    return [F.lower(F.col("name")).asc_nulls_first(), F.col("product_id").asc(),
            F.col("source_option_id").asc_nulls_first()]


def decimal_or_null(c: str, scale_type: str = "decimal(12,3)") -> Column:
    return plain_decimal(c, 12, 3).cast(scale_type)


def catalog_rows(items: DataFrame, kept: list[str] | None = None) -> DataFrame:
    """The 26 warehouse catalog columns from numbered items joined with names, after the columns ``kept``."""
    brand = brand_or_house(F.col("brand_name"))
    code = brand_code(brand)
    return items.select(
        *(kept or []),
        F.col("row_no").cast("bigint"),
        F.col("product_id"),
        F.col("item_option_id").alias("option_id"),
        F.col("item_sku").alias("sku"),
        F.col("description"),
        F.col("stock_control_group"),
        F.lit(VAT_CODE).alias("vat_code"),
        F.col("ex_vat_price"),
        F.col("price_value").alias("price"),
        code.alias("supplier_code"),
        brand.alias("supplier_name"),
        F.col("cost_price"),
        F.lit(CURRENCY).alias("supplier_currency"),
        F.lit(SUPPLIER_PRODUCT_CODE).alias("supplier_product_code"),
        catalog_ean(F.col("isbn"), F.col("item_sku")).alias("ean"),
        F.lit(CARTON_QUANTITY).cast("int").alias("carton_quantity"),
        weight_grams(F.col("weight")).alias("weight_grams"),
        decimal_or_null("height").alias("height"),
        decimal_or_null("width").alias("width"),
        decimal_or_null("depth").alias("depth"),
        classification_code(F.col("category_name")).alias("classification_code"),
        F.col("category_name").alias("category"),
        code.alias("brand_code"),
        brand.alias("brand"),
        code.alias("manufacturer_code"),
        brand.alias("manufacturer_name"),
    )


def sku_collisions(rows: DataFrame) -> DataFrame:
    """Flag rows whose ``generated_sku`` is shared with another row.

    Counting per SKU is an aggregation with map-side combine, joined back;
    a SKU shared by very many rows never has to sit in one window partition.
    """
    counts = rows.groupBy("generated_sku").agg(F.count(F.lit(1)).alias("_holders"))
    return (rows.join(counts, on="generated_sku", how="left")
            .withColumn("collides", F.coalesce(F.col("_holders") > 1, F.lit(False)))
            .drop("_holders"))


def with_generated_sku(items: DataFrame) -> DataFrame:
    return items.withColumn("generated_sku", generated_sku(
        F.col("description"), F.col("brand_name"), F.col("category_name")))


def price_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """Products of both catalogs whose price or VAT-free flag differs.

    Both sides are grouped by entry id, so the join needs no further shuffle.
    """
    def prices(values: DataFrame, prefix: str) -> DataFrame:
        fields = {name: PRODUCT_TEXT_FIELDS[name] for name in ("price", "is_vat_free")}
        products = assemble_entities(values, fields, {}, NAME_FIELD, "product_id")
        price = plain_decimal("price")
        return products.select(
            "product_id", price.alias(f"{prefix}_price"),
            vat_exclusive_price(price, F.col("is_vat_free")).alias(f"{prefix}_ex_vat_price"),
            F.col("is_vat_free").alias(f"{prefix}_is_vat_free"))

    both = prices(before, "old").join(prices(now, "new"), on="product_id")
    same = (F.col("old_price").eqNullSafe(F.col("new_price"))
            & F.col("old_is_vat_free").eqNullSafe(F.col("new_is_vat_free")))
    return both.filter(~same).select(
        "product_id", "old_price", "new_price", "old_ex_vat_price", "new_ex_vat_price", "old_is_vat_free",
        "new_is_vat_free")


def catalog_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """Items of two catalogs that were added, removed or changed, with the names of the changed columns.

    Both hold ``product_id, source_option_id`` and the catalog columns; ``row_no`` is not
    compared, as any new item shifts it.
    """
    keys = ["product_id", "source_option_id"]
    compared = [c for c in now.columns if c not in ("source_option_id", "row_no")]
    old, new = (df.select(F.struct(*keys, *[c for c in compared if c not in keys]).alias(side)) for df, side in ((before, "old"), (now, "new")))
    both = old.join(new, F.col("old.product_id").eqNullSafe(F.col("new.product_id"))
                    & F.col("old.source_option_id").eqNullSafe(F.col("new.source_option_id")), "full_outer")
    differing = F.array_compact(F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in compared)))
    action = (F.when(F.col("old").isNull(), F.lit("add")).when(F.col("new").isNull(), F.lit("remove"))
              .when(F.size("fields") > 0, F.lit("change")))
    return (both.withColumn("fields", F.when(F.col("old").isNull() | F.col("new").isNull(), F.array().cast("array<string>")).otherwise(differing))
            .withColumn("action", action).filter(F.col("action").isNotNull())
            .select(*(F.when(F.col("new").isNull(), F.col(f"old.{k}")).otherwise(F.col(f"new.{k}")).alias(k) for k in keys), "action", "fields"))
