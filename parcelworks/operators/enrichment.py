"""Order-line enrichment: product title, SKU, barcode, attributes, shippability.

Lines look up their product by id (entry id written in decimal) and their
variant by option id alone, the newest variant row winning.  Lines with a
blank option id (NULL, '' or '0') are most of the traffic and share a
handful of keys, so they are looked up against a broadcast of at most two
variant rows (options '' and '0') and are spread by order id in the join that
the other lines need.  The lines are read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelworks.functions.text import is_blank
from parcelworks.operators import catalog as cat
from parcelworks.operators.orders import attribute_summary


def _yes(c: str) -> Column:
    return F.coalesce(F.col(c) == F.lit("yes"), F.lit(False))


#: The catalog fields a line shows; an entry without a name row still has its SKU and barcode.
LINE_FIELDS = {name: cat.PRODUCT_TEXT_FIELDS[name] for name in ("name", "sku", "isbn", "is_digital", "is_pre_order")}


def is_shippable(is_digital: str, is_pre_order: str) -> Column:
    return ~(_yes(is_digital) | _yes(is_pre_order))


def enrich_lines(lines: DataFrame, values: DataFrame, variants: DataFrame, spread: str = "order_id") -> DataFrame:
    """``lines`` plus title, is_shippable, sku, barcode, attr1, attr2, attribute_summary.

    ``spread`` names the column that spreads lines without an option over the join.
    """
    products = cat.assemble_entities(values, LINE_FIELDS, {}, None, "product_id").select(
        F.col("product_id").cast("string").alias("product_id"),
        F.col("name").alias("title"), F.col("sku").alias("_product_sku"), F.col("isbn").alias("_isbn"),
        F.col("is_digital").alias("_is_digital"), F.col("is_pre_order").alias("_is_pre_order"))
    latest = cat.latest_per_key(variants, ["option_id"], "row_id").select(
        "option_id", F.struct("sku", "ean", "attr1", "attr2").alias("_found"))
    blank = is_blank(F.col("option_id"))
    few = latest.filter(blank).select(F.col("option_id").alias("_blank"), F.col("_found").alias("_v_blank"))
    many = latest.filter(~blank).select(F.col("option_id").alias("_option"), F.col("_found").alias("_v_option"))
    # Lines without an option join on their spread value, which no option has once it is marked.
    with_variant = (lines.withColumn("_key", F.when(blank, F.concat(F.lit(" "), spread)).otherwise(F.col("option_id")))
                    .join(F.broadcast(few), F.col("option_id") == F.col("_blank"), "left")
                    .join(many, F.col("_key") == F.col("_option"), "left")
                    .withColumn("_v", F.coalesce("_v_option", "_v_blank"))
                    .select(*lines.columns, *(F.col(f"_v.{c}").alias(f"_v_{c}") for c in ("sku", "ean", "attr1", "attr2")),
                            F.col("_v").isNotNull().alias("_v_found")))
    enriched = with_variant.join(products, on="product_id", how="left")
    no_option = is_blank(F.col("option_id"))
    barcode = (F.when(~no_option & ~is_blank(F.col("_v_ean")), F.col("_v_ean"))
               .when(~is_blank(F.col("_isbn")), F.col("_isbn")).otherwise(F.lit("")))
    attr1 = F.when(F.col("_v_found"), F.col("_v_attr1")).otherwise(F.lit(""))
    attr2 = F.when(F.col("_v_found"), F.col("_v_attr2")).otherwise(F.lit(""))
    return enriched.select(
        *lines.columns, "title",
        is_shippable("_is_digital", "_is_pre_order").alias("is_shippable"),
        F.when(no_option, F.col("_product_sku")).otherwise(F.col("_v_sku")).alias("sku"),
        barcode.alias("barcode"), attr1.alias("attr1"), attr2.alias("attr2"),
        attribute_summary(attr1, attr2).alias("attribute_summary"))
