"""CSV files received from the warehouse, held as ``feed_lines`` text rows.

Each file is read under its own header (line 1): header layouts differ
between files, so columns are found by name, never by position.  The headers, one
short row per file, are read first and sent to the tasks that split the data rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelworks.functions.csv import field_by_name, split_csv_line
from parcelworks.functions.text import (base10_integer, is_base10_integer, is_blank,
                                        trim_feed_value)

TRACKING_PREFIX = "tracking/"
STOCK_PREFIX = "stock/ProductStock_"
SKU_DUMP_FILE = "skus/sku_dump.csv"
CSV_SUFFIX = ".csv"

#: Headers of more files than this are joined to the data rows instead of being sent to every task.
MOST_HEADERS = 10_000

# Header names used from each feed.
CLIENT_REFERENCE = "Client Reference"
TRACKING_COLUMNS = {"client_reference": "Client Reference", "despatch_date": "Despatch Date",
                    "courier": "Courier", "tracking_number": "Tracking Number"}
PRODUCT_CODE = "Product Code"
AVAILABLE_STOCK = "Available Stock"
SKU_DUMP_COLUMNS = ("product_id", "product_attribute_id", "sku")


def files_like(feed: DataFrame, prefix: str, suffix: str = CSV_SUFFIX) -> DataFrame:
    return feed.filter(F.col("file_name").startswith(prefix) & F.col("file_name").endswith(suffix))


def _sent_headers(feed: DataFrame, rows: list) -> DataFrame:
    return F.broadcast(feed.sparkSession.createDataFrame(rows, "file_name string, line string"))


def file_headers(feed: DataFrame) -> DataFrame:
    """``file_name`` and first ``line`` of every file; up to MOST_HEADERS are read now and sent to all tasks."""
    headers = feed.filter(F.col("line_no") == 1).select("file_name", "line")
    few = headers.limit(MOST_HEADERS + 1).collect()
    return headers if len(few) > MOST_HEADERS else _sent_headers(feed, few)


def feed_rows(feed: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Data lines with their split ``fields`` and their file's ``header`` array.

    Adds ``fields`` (array<string>) and ``header`` (array<string>); line 1 of
    every file is its header and gives no data row.  ``headers`` defaults to those of
    all files in ``feed``.
    """
    headers = (file_headers(feed) if headers is None else headers).select(
        "file_name", split_csv_line(F.col("line")).alias("header"))
    data = feed.filter(F.col("line_no") != 1).withColumn("fields", split_csv_line(F.col("line")))
    return data.join(headers, on="file_name", how="left")


def first_field_blank(fields: Column | None = None) -> Column:
    """True when the row's first field is empty or '0' (or the row has none)."""
    return is_blank(F.get(F.col("fields") if fields is None else fields, 0))


def usable_rows(rows: DataFrame) -> DataFrame:
    """Skip empty lines and rows whose first field is empty or '0'."""
    return rows.filter((F.col("line") != F.lit("")) & ~first_field_blank())


def tracking_rows(feed: DataFrame) -> DataFrame:
    """One row per usable tracking line with its named columns (NULL when absent)."""
    rows = usable_rows(feed_rows(files_like(feed, TRACKING_PREFIX)))
    return rows.select("file_name", "line_no", *[
        field_by_name(F.col("fields"), F.col("header"), header).alias(name)
        for name, header in TRACKING_COLUMNS.items()])


def day_stamp(day: dt.date) -> str:
    return day.strftime("%Y%m%d")


def select_feed_files(feed: DataFrame, day: dt.date, prefix: str = TRACKING_PREFIX) -> DataFrame:
    """Lines of the files whose name carries ``day`` as ``yyyyMMdd``."""
    return files_like(feed, prefix).filter(F.col("file_name").contains(day_stamp(day)))


def newest_snapshot_day(feed: DataFrame) -> DataFrame:
    """One row with the ``day`` in the newest stock snapshot's name."""
    newest = files_like(feed, STOCK_PREFIX).agg(F.max("file_name").alias("file_name"))
    stamp = F.regexp_extract("file_name", "([0-9]{8})[^/]*$", 1)
    return newest.select(F.try_to_timestamp(stamp, F.lit("yyyyMMdd")).cast("date").alias("day"))


def stock_rows(feed: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Usable rows of every stock snapshot: sku text as written and its stock figure."""
    rows = usable_rows(feed_rows(feed, headers))
    stock_text = field_by_name(F.col("fields"), F.col("header"), AVAILABLE_STOCK)
    return rows.select("file_name", "line_no",
                       field_by_name(F.col("fields"), F.col("header"), PRODUCT_CODE).alias("sku"),
                       base10_integer(stock_text).alias("warehouse_stock"))


def stock_snapshot(feed: DataFrame) -> DataFrame:
    """The newest snapshot as one ``(sku, warehouse_stock, line_no)`` row per sku.

    The newest file's name and header are looked up first, so that only its lines are read.
    """
    stock, first = files_like(feed, STOCK_PREFIX), F.col("line_no") == 1
    newest = stock.agg(F.max(F.struct("file_name", first.alias("first"), F.when(first, F.col("line")).alias("line")))).first()[0]
    header = _sent_headers(feed, [(newest.file_name, newest.line)] if newest and newest.first else [])
    rows = stock_rows(stock.filter(F.col("file_name") == F.lit(newest and newest.file_name)), header)
    rows = rows.filter(F.col("sku").isNotNull())
    best = F.max_by(F.struct("warehouse_stock", "line_no"), F.col("line_no"))
    return rows.groupBy("sku").agg(best.alias("_b")).select("sku", "_b.warehouse_stock", "_b.line_no")


def sku_dump_rows(feed: DataFrame) -> DataFrame:
    """Routed, trimmed rows of the bulk SKU file, one per non-empty data line.

    ``target`` is 'variant' when the attribute id is not '' before trimming,
    else 'product'; ``key`` is the trimmed id of that target.
    """
    rows = feed_rows(feed.filter(F.col("file_name") == F.lit(SKU_DUMP_FILE)))
    rows = rows.filter(F.col("line") != F.lit(""))
    get = {c: field_by_name(F.col("fields"), F.col("header"), c) for c in SKU_DUMP_COLUMNS}
    is_variant = F.coalesce(get["product_attribute_id"] != F.lit(""), F.lit(False))
    return rows.select(
        "line_no",
        F.when(is_variant, F.lit("variant")).otherwise(F.lit("product")).alias("target"),
        trim_feed_value(F.when(is_variant, get["product_attribute_id"])
                        .otherwise(get["product_id"])).alias("key"),
        trim_feed_value(get["sku"]).alias("sku"))


def feed_rejects(feed: DataFrame) -> DataFrame:
    """Data lines the feed jobs skip, with the first reason that applies."""
    rows = feed_rows(feed)
    name = F.col("file_name")
    tracking_or_stock = name.startswith("tracking/") | name.startswith("stock/")
    stock_text = field_by_name(F.col("fields"), F.col("header"), AVAILABLE_STOCK)
    get = {c: field_by_name(F.col("fields"), F.col("header"), c) for c in SKU_DUMP_COLUMNS}
    is_variant = F.coalesce(get["product_attribute_id"] != F.lit(""), F.lit(False))
    key = trim_feed_value(F.when(is_variant, get["product_attribute_id"]).otherwise(get["product_id"]))
    reason = (F.when(F.col("line") == F.lit(""), F.lit("empty_line"))
              .when(tracking_or_stock & first_field_blank(), F.lit("blank_first_field"))
              .when(name.startswith("stock/") & ~is_base10_integer(stock_text), F.lit("bad_stock"))
              .when((name == F.lit(SKU_DUMP_FILE)) & F.coalesce(key == F.lit(""), F.lit(True)),
                    F.lit("empty_key")))
    return rows.select("file_name", "line_no", reason.alias("reason")).filter(
        F.col("reason").isNotNull())
