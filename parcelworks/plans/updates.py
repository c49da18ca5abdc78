"""Bulk SKU file jobs: the change plan, the next variants table, the next SKU table.

Each function takes ``(spark, data_dir)``; ``*_SQL`` constants restate the
results in SQL for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelworks.operators import updates as upd
from parcelworks.plans.feeds import _SQL_TRIM, _sql_field, sql_feed
from parcelworks.session import new_run_dir
from parcelworks.sinks.snapshots import publish_version, write_snapshot
from parcelworks.sources import feeds
from parcelworks.sources.tables import Tables


def _plan(t: Tables) -> DataFrame:
    updates = upd.latest_updates(feeds.sku_dump_rows(t.feed_lines))
    return upd.sku_change_plan(updates, t.variants, t.field_values)


def sku_change_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reviewable row per target and key: action, old and new SKU."""
    return _plan(Tables(spark, data_dir))


def apply_sku_updates_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the change plan first, then the next variants and product SKU tables.

    The plan is written and read back before anything derived from it, so
    both tables are built from the reviewed plan.  Returns the written paths.
    """
    t = Tables(spark, data_dir)
    plan_path = write_snapshot(_plan(t), out_dir, "sku_change_plan")
    plan = spark.read.parquet(plan_path)
    variants_path = write_snapshot(upd.update_variant_skus(t.variants, plan), out_dir, "variants")
    skus_path = write_snapshot(upd.upsert_product_skus(upd.product_skus(t.field_values), plan),
                               out_dir, "product_skus")
    return {"plan": plan_path, "variants": variants_path, "product_skus": skus_path}


def apply_sku_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bulk SKU job (plan, variants, product SKUs) and return the change plan."""
    paths = apply_sku_updates_job(spark, data_dir, new_run_dir(spark, "apply_sku_updates"))
    return spark.read.parquet(paths["plan"])


_SQL_PLAN = sql_feed("file_name = 'skus/sku_dump.csv'") + f""",
s0 AS (SELECT line_no, coalesce({_sql_field('product_attribute_id')} <> '', false) AS is_variant,
              {_sql_field('product_attribute_id')} AS a, {_sql_field('product_id')} AS p,
              {_sql_field('sku')} AS s FROM d WHERE line <> ''),
s1 AS (SELECT line_no, CASE WHEN is_variant THEN 'variant' ELSE 'product' END AS target,
              {_SQL_TRIM.format(c='CASE WHEN is_variant THEN a ELSE p END')} AS key,
              {_SQL_TRIM.format(c='s')} AS sku FROM s0),
upd AS (SELECT target, key, arg_max_null(sku, line_no) AS new_sku FROM s1
        WHERE key IS NOT NULL AND key <> '' GROUP BY target, key),
cur_v AS (SELECT option_id AS key, arg_max_null(sku, row_id) AS old_sku FROM variants GROUP BY option_id),
cur_p AS (SELECT CAST(entry_id AS VARCHAR) AS key, max(value) AS old_sku FROM field_values
          WHERE field_id = 1849 GROUP BY entry_id),
plan AS (
  SELECT u.target, u.key,
    CASE WHEN u.target = 'variant' AND v.key IS NOT NULL THEN 'update'
         WHEN u.target = 'variant' THEN 'ignore'
         WHEN p.key IS NOT NULL THEN 'update' ELSE 'insert' END AS action,
    CASE WHEN u.target = 'variant' THEN v.old_sku ELSE p.old_sku END AS old_sku, u.new_sku
  FROM upd u LEFT JOIN cur_v v ON u.target = 'variant' AND v.key = u.key
             LEFT JOIN cur_p p ON u.target = 'product' AND p.key = u.key)"""

APPLY_SKU_UPDATES_SQL = "WITH " + _SQL_PLAN + " SELECT * FROM plan"


def next_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next variants table: SKUs overwritten by option id from the bulk SKU file."""
    t = Tables(spark, data_dir)
    return upd.update_variant_skus(t.variants, _plan(t))


def update_variant_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the next variants version and return it as written."""
    return publish_version(next_variants(spark, data_dir), new_run_dir(spark, "update_variant_skus"),
                           "variants")


UPDATE_VARIANT_SKUS_SQL = "WITH " + _SQL_PLAN + """
SELECT v.row_id, v.product_id, v.option_id, v.attr1, v.attr2, v.stock,
       CASE WHEN p.key IS NOT NULL THEN p.new_sku ELSE v.sku END AS sku, v.ean
FROM variants v LEFT JOIN plan p ON p.target = 'variant' AND p.action = 'update' AND p.key = v.option_id"""


def next_product_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next product SKU table with inserts and replacements from the bulk SKU file."""
    t = Tables(spark, data_dir)
    return upd.upsert_product_skus(upd.product_skus(t.field_values), _plan(t))


def upsert_product_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the next product SKU version and return it as written."""
    return publish_version(next_product_skus(spark, data_dir), new_run_dir(spark, "upsert_product_skus"),
                           "product_skus")


UPSERT_PRODUCT_SKUS_SQL = "WITH " + _SQL_PLAN + """,
ch AS (SELECT key AS product_id, new_sku FROM plan WHERE target = 'product' AND action IN ('update', 'insert'))
SELECT coalesce(c.product_id, ch.product_id) AS product_id,
       CASE WHEN ch.product_id IS NOT NULL THEN lower(ch.new_sku) ELSE lower(c.old_sku) END AS handle,
       CASE WHEN ch.product_id IS NOT NULL THEN ch.new_sku ELSE c.old_sku END AS sku
FROM (SELECT key AS product_id, old_sku FROM cur_p) c FULL OUTER JOIN ch USING (product_id)"""
