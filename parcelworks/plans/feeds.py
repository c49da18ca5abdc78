"""Warehouse feed reports: tracking rows, dispatch updates, rejects and SKU file rows.

Each function takes ``(spark, data_dir)``.  The ``*_SQL`` constants restate
the results in SQL, splitting CSV lines with a field-matching pattern rather
than the separator pattern the library uses, so the two check each other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.operators import orders as ops
from parcelworks.sinks.order_versions import OrderVersions, mark_orders
from parcelworks.session import new_run_dir
from parcelworks.sources import feeds
from parcelworks.sources.tables import Tables

# Day whose tracking files the daily dispatch job reads by default.
DISPATCH_DAY = dt.date(2018, 6, 15)

# SQL: split a CSV line into unquoted fields.
SQL_SPLIT = ("list_transform(regexp_extract_all({c} || ',', '(\"(?:[^\"]|\"\")*\"|[^,]*),', 1), "
             "lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '\"') AND ends_with(x, '\"') "
             "THEN replace(substring(x, 2, length(x) - 2), '\"\"', '\"') ELSE x END)")


def _sql_field(name: str) -> str:
    return f"fields[list_position(header, '{name}')]"


def sql_feed(where: str) -> str:
    """SQL CTEs ``f`` (split lines), ``d`` (data rows with header) and ``u`` (usable rows)."""
    return f"""
f AS (SELECT file_name, line_no, line, {SQL_SPLIT.format(c='line')} AS fields FROM feed_lines
      WHERE {where}),
hd AS (SELECT file_name, fields AS header FROM f WHERE line_no = 1),
d AS (SELECT f.*, hd.header FROM f LEFT JOIN hd USING (file_name) WHERE line_no <> 1),
u AS (SELECT * FROM d WHERE line <> '' AND coalesce(fields[1], '') NOT IN ('', '0'))"""


_SQL_TRACKING = sql_feed("starts_with(file_name, 'tracking/') AND ends_with(file_name, '.csv')") + f""",
tr AS (SELECT file_name, line_no, {_sql_field('Client Reference')} AS client_reference,
              {_sql_field('Despatch Date')} AS despatch_date, {_sql_field('Courier')} AS courier,
              {_sql_field('Tracking Number')} AS tracking_number FROM u)"""


def tracking_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable tracking line under its own file's header."""
    return feeds.tracking_rows(Tables(spark, data_dir).feed_lines)


TRACKING_FEED_ROWS_SQL = "WITH " + _SQL_TRACKING + " SELECT * FROM tr"


def feed_files_for_day(spark: SparkSession, data_dir: str, day: dt.date = DISPATCH_DAY) -> DataFrame:
    """The day's tracking files and their non-empty data line counts."""
    files = feeds.select_feed_files(Tables(spark, data_dir).feed_lines, day)
    data = (F.col("line_no") != 1) & (F.col("line") != F.lit(""))
    return files.groupBy("file_name").agg(F.count(F.when(data, F.lit(1))).alias("data_rows"))


FEED_FILES_FOR_DAY_SQL = """
SELECT file_name, count(*) FILTER (WHERE line_no <> 1 AND line <> '') AS data_rows
FROM feed_lines WHERE starts_with(file_name, 'tracking/') AND ends_with(file_name, '.csv')
  AND contains(file_name, '20180615')
GROUP BY file_name"""


def referenced_orders(tracking: DataFrame) -> DataFrame:
    """Distinct order ids that the tracking rows name, known or not."""
    return tracking.select(F.col("client_reference").alias("order_id")).filter(F.col("order_id").isNotNull()).distinct()


def dispatch_counts(lines: DataFrame) -> DataFrame:
    """Per order: its distinct lines and those not yet flagged dispatched."""
    return ops.distinct_lines(lines, ["is_dispatched"]).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines_total"),
        F.count(F.when(~F.col("is_dispatched"), F.lit(1))).alias("lines_changed"))


def ingest_dispatches_job(spark: SparkSession, data_dir: str, versions_dir: str,
                          day: dt.date = DISPATCH_DAY) -> DataFrame:
    """Mark the orders in the day's tracking files dispatched, in the next version of the order lines.

    Returns the per-order change counts, computed against the version read.  The first
    version under ``versions_dir`` is made from the order_lines table.
    """
    t, versions = Tables(spark, data_dir), OrderVersions(spark, versions_dir)
    named = referenced_orders(feeds.tracking_rows(feeds.select_feed_files(t.feed_lines, day)))
    before = versions.current_or(t.order_lines)
    mark_orders(versions, t.order_lines, named, "is_dispatched")
    return dispatch_counts(before.join(named, on="order_id", how="left_semi"))


def ingest_dispatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the day's dispatch ingest and return the per-order change counts."""
    return ingest_dispatches_job(spark, data_dir, new_run_dir(spark, "ingest_dispatches"))


INGEST_DISPATCHES_SQL = "WITH " + sql_feed(
    "starts_with(file_name, 'tracking/') AND ends_with(file_name, '.csv') AND contains(file_name, '20180615')"
) + f""",
refs AS (SELECT DISTINCT {_sql_field('Client Reference')} AS order_id FROM u)
SELECT order_id, count(*) AS lines_total, count(*) FILTER (WHERE NOT is_dispatched) AS lines_changed
FROM (SELECT DISTINCT * FROM order_lines) WHERE order_id IN (SELECT order_id FROM refs)
GROUP BY order_id"""


def mark_dispatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the next order-lines version with every referenced order flagged dispatched."""
    t, versions = Tables(spark, data_dir), OrderVersions(spark, new_run_dir(spark, "mark_dispatched"))
    return mark_orders(versions, t.order_lines, referenced_orders(feeds.tracking_rows(t.feed_lines)), "is_dispatched")


MARK_DISPATCHED_SQL = "WITH " + _SQL_TRACKING + """
SELECT order_id, line_no, product_id, option_id, quantity, amount, date_added, fulfilment_status,
       is_approved, is_exported, is_sent,
       is_dispatched OR order_id IN (SELECT client_reference FROM tr WHERE client_reference IS NOT NULL)
         AS is_dispatched
FROM (SELECT DISTINCT * FROM order_lines)"""


def dispatch_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: matched orders, lines the update changes, unknown references."""
    t = Tables(spark, data_dir)
    named = referenced_orders(feeds.tracking_rows(t.feed_lines))
    return named.join(dispatch_counts(t.order_lines), on="order_id", how="left").agg(
        F.count("lines_total").alias("orders_matched"),
        F.coalesce(F.sum("lines_changed"), F.lit(0)).cast("bigint").alias("lines_changed"),
        F.count(F.when(F.col("lines_total").isNull(), F.lit(1))).alias("unknown_references"))


DISPATCH_CHANGE_COUNTS_SQL = "WITH " + _SQL_TRACKING + """,
refs AS (SELECT DISTINCT client_reference AS r FROM tr WHERE client_reference IS NOT NULL),
ids AS (SELECT DISTINCT order_id FROM order_lines)
SELECT (SELECT count(*) FROM refs WHERE r IN (SELECT order_id FROM ids)) AS orders_matched,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)
        WHERE order_id IN (SELECT r FROM refs) AND NOT is_dispatched) AS lines_changed,
       (SELECT count(*) FROM refs WHERE r NOT IN (SELECT order_id FROM ids)) AS unknown_references"""


def dispatch_lag_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from placement to the first dispatch file, summarised per order month."""
    t = Tables(spark, data_dir)
    tracking = feeds.tracking_rows(t.feed_lines).filter(F.col("client_reference").isNotNull())
    first_file = tracking.groupBy(F.col("client_reference").alias("order_id")).agg(
        F.min("file_name").alias("first_file"))
    placed = t.order_lines.groupBy("order_id").agg(F.min("date_added").alias("_first_added"))
    joined = placed.join(first_file, on="order_id", how="inner")
    dispatch_day = F.try_to_date(F.regexp_extract("first_file", r"([0-9]{8})", 1), "yyyyMMdd")
    order_day = F.to_date(F.col("_first_added"))
    per_order = joined.select(F.date_format(order_day, "yyyy-MM").alias("month"),
                              F.datediff(dispatch_day, order_day).alias("lag_days"))
    return per_order.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("lag_days").alias("avg_lag_days"),
        F.min("lag_days").cast("int").alias("min_lag_days"),
        F.max("lag_days").cast("int").alias("max_lag_days"))


DISPATCH_LAG_BY_MONTH_SQL = "WITH " + _SQL_TRACKING + """,
ff AS (SELECT client_reference AS order_id, min(file_name) AS first_file FROM tr
       WHERE client_reference IS NOT NULL GROUP BY 1),
po AS (SELECT order_id, CAST(min(date_added) AS DATE) AS order_day FROM order_lines GROUP BY 1),
j AS (SELECT strftime(order_day, '%Y-%m') AS month,
             date_diff('day', order_day, strptime(regexp_extract(first_file, '([0-9]{8})', 1), '%Y%m%d')::DATE)
               AS lag FROM po JOIN ff USING (order_id))
SELECT month, count(*) AS orders, avg(lag) AS avg_lag_days, CAST(min(lag) AS INTEGER) AS min_lag_days,
       CAST(max(lag) AS INTEGER) AS max_lag_days FROM j GROUP BY month"""


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received feed lines the feed jobs skip or cannot use, with the reason."""
    return feeds.feed_rejects(Tables(spark, data_dir).feed_lines)


_SQL_TRIM = "trim({c}, ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11))"

FEED_REJECTS_SQL = "WITH " + sql_feed("true") + f""",
r AS (SELECT file_name, line_no,
  CASE WHEN line = '' THEN 'empty_line'
       WHEN (starts_with(file_name, 'tracking/') OR starts_with(file_name, 'stock/'))
            AND coalesce(fields[1], '') IN ('', '0') THEN 'blank_first_field'
       WHEN starts_with(file_name, 'stock/')
            AND NOT coalesce(regexp_matches({_sql_field('Available Stock')}, '^[+-]?[0-9]+$'), false)
            THEN 'bad_stock'
       WHEN file_name = 'skus/sku_dump.csv' AND coalesce({_SQL_TRIM.format(c=
           "CASE WHEN coalesce(" + _sql_field('product_attribute_id') + " <> '', false) THEN "
           + _sql_field('product_attribute_id') + " ELSE " + _sql_field('product_id') + " END")}, '') = ''
            THEN 'empty_key' END AS reason FROM d)
SELECT * FROM r WHERE reason IS NOT NULL"""


def sku_dump_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bulk SKU file as routed, trimmed rows in file order."""
    return feeds.sku_dump_rows(Tables(spark, data_dir).feed_lines)


SKU_DUMP_ROWS_SQL = "WITH " + sql_feed("file_name = 'skus/sku_dump.csv'") + f""",
s AS (SELECT line_no, coalesce({_sql_field('product_attribute_id')} <> '', false) AS is_variant,
             {_sql_field('product_attribute_id')} AS a, {_sql_field('product_id')} AS p,
             {_sql_field('sku')} AS s FROM d WHERE line <> '')
SELECT line_no, CASE WHEN is_variant THEN 'variant' ELSE 'product' END AS target,
       {_SQL_TRIM.format(c='CASE WHEN is_variant THEN a ELSE p END')} AS key,
       {_SQL_TRIM.format(c='s')} AS sku FROM s"""
