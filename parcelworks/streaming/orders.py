"""Continuous order export as order lines land.

Order lines land in a folder as Parquet in the ``order_lines`` layout.  The lines
of orders not exported yet are carried from batch to batch, the newest version of
each line only.  An order goes out once one of its lines qualifies and its header
is there, whichever comes last.  Lines that land or change after that are listed
apart, as the warehouse has not seen them.

Every batch writes folders named after itself and reads those of the batch before
it, so a replayed batch rewrites its own output and stops, restarts and retries
neither lose nor repeat an order.  The newest ``open_lines`` folder and all ``exported``
folders must stay for that; older folders of open lines can go.  An order whose header
comes late goes out with the next batch, that is when any other line lands.

Past exports are kept by the month in an order's header, and a batch reads only the months of
the orders that land.  A header must therefore stay, with its date, once its order is exported.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelworks.operators import catalog as cat
from parcelworks.operators import documents as docs
from parcelworks.operators import orders as ops
from parcelworks.sinks.xml_batches import write_order_batch
from parcelworks.sources.tables import SCHEMAS, read_if_present

OPEN = "open_lines"
LEDGER = "exported"
LATE = "late_lines"
OUTBOX = "outbox"

MONTH = "order_month"
LEDGER_SCHEMA = f"order_id string, lines array<bigint>, batch_id bigint, {MONTH} string"
_COLUMNS = SCHEMAS["order_lines"].fieldNames()
#: Of two versions that land together, the one further through the warehouse is the newer.
_PROGRESS = ["is_dispatched", "is_sent", "is_exported", "is_approved", "date_added"]


def _line_hash() -> Column:
    return F.xxhash64(*_COLUMNS)


def newest_versions(carried: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per order and line: the landed version if there is one, else the carried one."""
    rows = carried.withColumn("_landed", F.lit(0)).unionByName(landed.withColumn("_landed", F.lit(1)))
    rest = [c for c in _COLUMNS if c not in _PROGRESS]
    newest = F.max(F.struct("_landed", *_PROGRESS, *rest)).alias("_newest")
    return (rows.groupBy(F.col("order_id").alias("_order"), F.col("line_no").alias("_line")).agg(newest)
            .select(*(F.col(f"_newest.{c}").alias(c) for c in _COLUMNS)))


def start_order_export_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                              headers: DataFrame, countries: DataFrame, values: DataFrame,
                              variants: DataFrame, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Export approved, unexported orders with a physical item as their lines land.

    Work per batch follows the landed lines and the orders still open.  Of past exports
    only the ledger is read, order ids and a hash per line, for the months of the landed
    orders.  Documents take their headers from the months of the exported orders, as whole
    headers are the most that a batch has to move.  A batch fails if the folders that earlier ones left for it are gone.
    """
    physical = cat.physical_product_ids(values)
    month = F.coalesce(F.date_format("date_added", "yyyy-MM"), F.lit("none"))
    months = headers.select("order_id", month.alias(MONTH))

    def months_of(orders: DataFrame) -> list[str]:
        return [r[MONTH] for r in months.join(orders, on="order_id", how="left_semi").select(MONTH).distinct().collect()]

    def export(batch: DataFrame, batch_id: int) -> None:
        def folder(kind: str, number: int = batch_id) -> str:
            return os.path.join(out_dir, kind, f"batch_id={number}")

        def earlier(path: str, schema) -> DataFrame:
            """What earlier batches wrote.  Only the first batch may find nothing; a missing folder stops the stream."""
            return spark.read.schema(schema).parquet(path) if batch_id else spark.createDataFrame([], schema)

        landed = ops.distinct_lines(batch.select(*_COLUMNS))
        ledger = (earlier(os.path.join(out_dir, LEDGER), LEDGER_SCHEMA)
                  .filter((F.col("batch_id") < F.lit(batch_id)) & F.col(MONTH).isin(months_of(batch))).select("order_id", "lines"))
        (landed.join(ledger, on="order_id").filter(~F.array_contains("lines", _line_hash())).select(*_COLUMNS)
         .write.mode("overwrite").parquet(folder(LATE)))
        carried = earlier(folder(OPEN, batch_id - 1), SCHEMAS["order_lines"])
        fresh = landed.join(ledger.select("order_id"), on="order_id", how="left_anti")
        work = os.path.join(out_dir, "work", f"batch_id={batch_id}")
        newest_versions(carried, fresh).write.mode("overwrite").parquet(work)
        lines = spark.read.schema(SCHEMAS["order_lines"]).parquet(work)
        cohort = (ops.select_orders(lines, physical).select("order_id").join(months, on="order_id")
                  .groupBy("order_id").agg(F.min(MONTH).alias(MONTH)))
        (lines.join(cohort, on="order_id").groupBy("order_id", MONTH).agg(F.collect_list(_line_hash()).alias("lines"))
         .hint("rebalance", MONTH).write.mode("overwrite").partitionBy(MONTH).parquet(folder(LEDGER)))
        chosen = spark.read.schema(LEDGER_SCHEMA).parquet(folder(LEDGER)).select("order_id")
        (lines.join(chosen, on="order_id", how="left_anti").write.mode("overwrite").parquet(folder(OPEN)))
        if chosen.isEmpty():
            return
        documents = docs.build_documents(chosen, lines, headers.filter(month.isin(months_of(chosen))),
                                         countries, values, variants)
        write_order_batch(documents, os.path.join(out_dir, OUTBOX), None,
                          name=f"orders-stream-{batch_id:08d}", mode="overwrite")

    reader = spark.readStream.schema(SCHEMAS["order_lines"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return (reader.parquet(landing_dir).writeStream.foreachBatch(export)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def exported_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(order_id, batches)``: every exported order and how many batches carried it."""
    ledger = read_if_present(spark, os.path.join(out_dir, LEDGER), LEDGER_SCHEMA)
    return ledger.groupBy("order_id").agg(F.countDistinct("batch_id").alias("batches"))


def late_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Lines that landed, or landed with other values, after their order was exported."""
    return read_if_present(spark, os.path.join(out_dir, LATE), SCHEMAS["order_lines"])
