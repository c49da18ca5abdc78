"""Streaming ingest of warehouse feed files as they land.

Files land in a folder as Parquet in the ``feed_lines`` layout
(``file_name``, ``line_no``, ``line``), each warehouse file whole within one
landed file.  A file source stream picks up new files (late ones included);
its checkpoint records which files were consumed, so a restart resumes
without reading a file twice.

Each micro-batch writes its output into a folder named after its batch id,
overwriting that folder only.  A batch replayed after a failure therefore
replaces its own earlier partial output, and the accumulated result is the
union of all batch folders: the same whatever the arrival order or batch
sizes.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelworks.operators import catalog as cat
from parcelworks.operators import inventory as inv
from parcelworks.session import ensure_lineage_dir
from parcelworks.sinks.order_versions import OrderVersions, mark_orders
from parcelworks.sinks.reports import write_stock_report
from parcelworks.sources import feeds
from parcelworks.sources.tables import SCHEMAS, read_if_present

REFS = "refs"
LINES = "order_lines"
RESULTS = "results"
REPORTS = "reports"
RECONCILED = "reconciled"
STATE = "state"
SHOP = "shop_stock"
WAITING = "waiting_lines"
STATE_SCHEMAS = {
    SHOP: "product_id bigint, option_id string, product_sku string, variant_sku string, sku string, stock bigint",
    WAITING: "order_id string, line_no int, product_id string, quantity bigint",
}


def feed_stream(spark: SparkSession, landing_dir: str, prefix: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming ``feed_lines`` rows of the files under ``prefix`` landing in ``landing_dir``."""
    reader = spark.readStream.schema(SCHEMAS["feed_lines"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return feeds.files_like(reader.parquet(landing_dir), prefix)


def _batch_dir(out_dir: str, table: str, batch_id: int) -> str:
    return os.path.join(out_dir, table, f"batch_id={batch_id}")


def start_dispatch_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Record, per landed tracking file, the order references it holds.

    Runs until the files present are consumed (``availableNow``); call again
    for files that land later.
    """
    def record(batch: DataFrame, batch_id: int) -> None:
        refs = (feeds.tracking_rows(batch)
                .select(F.col("client_reference").alias("order_id"), "file_name")
                .filter(F.col("order_id").isNotNull()).distinct())
        # The folder belongs to this batch alone; a replayed batch rewrites it.
        refs.write.mode("overwrite").parquet(_batch_dir(out_dir, REFS, batch_id))

    stream = feed_stream(spark, landing_dir, feeds.TRACKING_PREFIX, max_files_per_trigger)
    return (stream.writeStream.foreachBatch(record).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def dispatch_references(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(order_id, file_name, batch_id)`` recorded so far by the dispatch stream."""
    return read_if_present(spark, os.path.join(out_dir, REFS), "order_id string, file_name string, batch_id bigint")


def dispatched_orders(refs: DataFrame, lines: DataFrame) -> DataFrame:
    """Referenced orders that have lines: first file naming them and how many files do."""
    known = refs.join(lines.select("order_id"), on="order_id", how="left_semi")
    return known.groupBy("order_id").agg(F.min("file_name").alias("first_file"),
                                         F.countDistinct("file_name").alias("files"))


def publish_dispatches(spark: SparkSession, out_dir: str, lines: DataFrame) -> DataFrame:
    """The order lines' next version, with the orders referenced since the last one dispatched.

    The first version is made from ``lines``.  A version knows the last batch it holds, so
    only the folders of later batches are read, and publishing again changes nothing.  A
    reference to an order without lines is not kept for later versions.
    """
    versions = OrderVersions(spark, os.path.join(out_dir, LINES))
    refs = dispatch_references(spark, out_dir).filter(F.col("batch_id") > F.lit(versions.progress()))
    last = refs.agg(F.max("batch_id")).first()[0]
    if last is None:
        return versions.current_or(lines)
    return mark_orders(versions, lines, refs, "is_dispatched", progress=last)


def _publish_state(spark: SparkSession, out_dir: str, table: str, rows: DataFrame) -> None:
    folder = os.path.join(out_dir, STATE, table)
    last = read_if_present(spark, folder, f"{STATE_SCHEMAS[table]}, version bigint").agg(F.max("version")).first()[0]
    rows.write.parquet(os.path.join(folder, f"version={0 if last is None else last + 1}"))


def _state(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    versions = read_if_present(spark, os.path.join(out_dir, STATE, table), f"{STATE_SCHEMAS[table]}, version bigint")
    return versions.filter(F.col("version") == versions.agg(F.max("version")).scalar()).drop("version")


def update_stock_state(spark: SparkSession, out_dir: str, changed: DataFrame, values: DataFrame,
                       variants: DataFrame) -> None:
    """Store the shop's stock levels, and the lines of waiting orders after some orders changed.

    ``changed`` holds all lines of the new and changed orders; the lines of other orders
    stay as they are stored.  The first call takes the lines of all orders.  An order that
    did not change keeps its place even if the catalog now calls its product digital.
    """
    shop = inv.shop_stock_levels(cat.product_variants(cat.assemble_products(values), variants))
    _publish_state(spark, out_dir, SHOP, shop)
    waiting = inv.waiting_order_lines(changed, cat.physical_product_ids(values), ["product_id", "quantity"])
    kept = _state(spark, out_dir, WAITING).join(changed.select("order_id"), on="order_id", how="left_anti")
    _publish_state(spark, out_dir, WAITING, kept.unionByName(waiting))


def start_stock_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                       lines: DataFrame, values: DataFrame, variants: DataFrame,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Reconcile every stock snapshot that lands and write its dated report.

    Results are kept per snapshot file name, late and older ones too; the newest name is
    current.  The shop's stock and the waiting orders are worked out from the tables at the
    first start only; ``update_stock_state`` keeps them up to date.
    """
    ensure_lineage_dir(spark)
    if _state(spark, out_dir, WAITING).isEmpty() and _state(spark, out_dir, SHOP).isEmpty():
        update_stock_state(spark, out_dir, lines, values, variants)

    def reconcile(batch: DataFrame, batch_id: int) -> None:
        # One name per day's snapshot: a short list however large the files are.
        for row in batch.select("file_name").distinct().orderBy("file_name").collect():
            reconcile_file(batch, row["file_name"])

    def reconcile_file(batch: DataFrame, name: str) -> None:
        snapshot = feeds.stock_snapshot(batch.filter(F.col("file_name") == F.lit(name))).checkpoint()
        matched = inv.feed_matched_items(_state(spark, out_dir, SHOP), snapshot)
        pending = inv.quantity_per_product(_state(spark, out_dir, WAITING))
        found = inv.stock_discrepancies(inv.stock_manifest(snapshot, matched, pending))
        stem = name.rsplit("/", 1)[-1].removesuffix(".csv")
        target = os.path.join(out_dir, RESULTS, f"snapshot={stem}")
        # The folder belongs to this snapshot alone; a replayed batch rewrites it.
        found.withColumn("snapshot_file", F.lit(name)).write.mode("overwrite").parquet(target)
        written = spark.read.parquet(target).drop("snapshot_file")
        write_stock_report(inv.report_blocks(written), os.path.join(out_dir, REPORTS, stem),
                           snapshot_day(stem), replace=True)
        # Marked last: a snapshot counts as reconciled only once all of the above exists.
        marker = spark.createDataFrame([(name,)], "snapshot_file string")
        marker.write.mode("overwrite").parquet(os.path.join(out_dir, RECONCILED, f"snapshot={stem}"))

    stream = feed_stream(spark, landing_dir, feeds.STOCK_PREFIX, max_files_per_trigger)
    return (stream.writeStream.foreachBatch(reconcile).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def snapshot_day(stem: str) -> dt.date:
    """The ``yyyyMMdd`` date at the end of a snapshot file name."""
    return dt.datetime.strptime(stem[-8:], "%Y%m%d").date()


def _reconciled(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema("snapshot_file string").parquet(os.path.join(out_dir, RECONCILED))


def current_discrepancies(spark: SparkSession, out_dir: str) -> DataFrame:
    """Discrepancies against the newest snapshot reconciled so far."""
    results = spark.read.parquet(os.path.join(out_dir, RESULTS))
    newest = _reconciled(spark, out_dir).agg(F.max("snapshot_file").alias("snapshot_file"))
    return (results.join(F.broadcast(newest), on="snapshot_file", how="left_semi")
            .select("sku", "kind", "product_id", "warehouse_stock", "shop_stock", "pending"))
