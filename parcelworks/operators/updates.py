"""Bulk SKU changes as reviewable plans and next-version tables.

Parquet tables cannot be updated in place, so every change produces the next
snapshot of a table as a DataFrame; sinks write it to a new version folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelworks.operators.catalog import entity_names, latest_per_key

SKU_FIELD = 1849

VARIANT = "variant"
PRODUCT = "product"
UPDATE = "update"
INSERT = "insert"
IGNORE = "ignore"


def latest_updates(dump_rows: DataFrame) -> DataFrame:
    """Per target and non-empty key, the SKU file row with the greatest line number."""
    usable = dump_rows.filter(F.col("key").isNotNull() & (F.col("key") != F.lit("")))
    return latest_per_key(usable, ["target", "key"], "line_no")


def product_skus(values: DataFrame) -> DataFrame:
    """Current product SKU table: ``product_id`` (text), ``handle``, ``sku``."""
    skus = entity_names(values, SKU_FIELD, "entry_id", "sku")
    return skus.select(F.col("entry_id").cast("string").alias("product_id"),
                       F.lower(F.col("sku")).alias("handle"), "sku")


def sku_change_plan(updates: DataFrame, variants: DataFrame, values: DataFrame) -> DataFrame:
    """One row per target and key: action and the SKU before and after."""
    current_variant = latest_per_key(variants.select("option_id", "row_id", "sku"),
                                     ["option_id"], "row_id").select(
        F.lit(VARIANT).alias("target"), F.col("option_id").alias("key"),
        F.col("sku").alias("old_sku"), F.lit(True).alias("_known"))
    current_product = product_skus(values).select(
        F.lit(PRODUCT).alias("target"), F.col("product_id").alias("key"),
        F.col("sku").alias("old_sku"), F.lit(True).alias("_known"))
    current = current_variant.unionByName(current_product)
    joined = updates.join(current, on=["target", "key"], how="left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    action = (F.when(known, F.lit(UPDATE))
              .when(F.col("target") == F.lit(PRODUCT), F.lit(INSERT))
              .otherwise(F.lit(IGNORE)))
    return joined.select("target", "key", action.alias("action"), "old_sku",
                         F.col("sku").alias("new_sku"))


def update_variant_skus(variants: DataFrame, plan: DataFrame) -> DataFrame:
    """Every variants row, with the SKU overwritten where the plan updates its option id."""
    changes = plan.filter((F.col("target") == F.lit(VARIANT)) & (F.col("action") == F.lit(UPDATE))) \
        .select(F.col("key").alias("option_id"), F.col("new_sku").alias("_new_sku"))
    marked = changes.withColumn("_hit", F.lit(True))
    out = variants.join(marked, on="option_id", how="left")
    out = out.withColumn("sku", F.when(F.col("_hit"), F.col("_new_sku")).otherwise(F.col("sku")))
    return out.select(*variants.columns)


def upsert_product_skus(current: DataFrame, plan: DataFrame) -> DataFrame:
    """The product SKU table with plan inserts and replacements applied."""
    changes = plan.filter((F.col("target") == F.lit(PRODUCT))
                          & F.col("action").isin(UPDATE, INSERT)).select(
        F.col("key").alias("product_id"), F.col("new_sku").alias("_new_sku"), F.lit(True).alias("_hit"))
    out = current.join(changes, on="product_id", how="full_outer")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return out.select(
        "product_id",
        F.when(hit, F.lower(F.col("_new_sku"))).otherwise(F.col("handle")).alias("handle"),
        F.when(hit, F.col("_new_sku")).otherwise(F.col("sku")).alias("sku"))
