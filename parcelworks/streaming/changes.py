"""Order lines kept up to date from the shop's change log.

Changes land in a folder as Parquet in the ``order_changes`` layout.  Per line, the change
with the greatest ``change_id`` decides, whenever it lands: every batch records the newest
change it holds for each line, deletions too, and an older change that lands later is
dropped against that record.

A batch writes folders named after itself and then publishes one version of the order
lines, which knows the batch it came from.  A replayed batch rewrites its own folders and
does not publish again, so stops, restarts and retries do not alter the result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelworks.sinks.order_versions import OrderVersions
from parcelworks.sources.tables import SCHEMAS, read_if_present

LINES = "order_lines"
NEWEST = "newest_changes"
UNKNOWN = "unknown_changes"

#: The types of change that the log may hold; the first removes a line, the others set it.
DELETE, INSERT, UPDATE = CHANGE_TYPES = ("delete", "insert", "update")
_LINE = ["order_id", "line_no"]
_COLUMNS = SCHEMAS["order_lines"].fieldNames()


def newest_changes(changes: DataFrame) -> DataFrame:
    """The change with the greatest ``change_id`` of each line."""
    rest = [c for c in changes.columns if c not in _LINE]
    newest = changes.groupBy(*_LINE).agg(F.max_by(F.struct(*rest), "change_id").alias("_newest"))
    return newest.select(*_LINE, *(F.col(f"_newest.{c}").alias(c) for c in rest))


def start_order_changes_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                               lines: DataFrame, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Apply the changes that have landed to the order lines, which start out as ``lines``.

    Work per batch: the months that hold a changed line are written anew, and of earlier
    batches the ids of changes are read.  Changes of an unknown type are set aside.
    ``out_dir`` and ``checkpoint_dir`` belong together: start both anew or neither.
    """
    versions = OrderVersions(spark, os.path.join(out_dir, LINES))
    if versions.current() is None:
        versions.add(lines)

    def apply(batch: DataFrame, batch_id: int) -> None:
        def folder(kind: str) -> str:
            return os.path.join(out_dir, kind, f"batch_id={batch_id}")

        if versions.progress() >= batch_id:
            return  # published before a stop that came too soon for the checkpoint to know
        known = F.coalesce(F.col("change_type").isin(*CHANGE_TYPES), F.lit(False))
        batch.filter(~known).distinct().write.mode("overwrite").parquet(folder(UNKNOWN))
        newest_changes(batch.filter(known)).write.mode("overwrite").parquet(folder(NEWEST))
        landed = spark.read.schema(SCHEMAS["order_changes"]).parquet(folder(NEWEST))
        earlier = (read_if_present(spark, os.path.join(out_dir, NEWEST), "order_id string, line_no int, change_id bigint, batch_id bigint")
                   .filter(F.col("batch_id") < F.lit(batch_id)).select(*_LINE, F.col("change_id").alias("earlier_id")))
        newer = landed.join(earlier, on=[*(landed[c] == earlier[c] for c in _LINE), F.col("earlier_id") >= F.col("change_id")],
                            how="left_anti")
        versions.replace(newer, newer.filter(F.col("change_type") != DELETE).select(*_COLUMNS), progress=batch_id)

    reader = spark.readStream.schema(SCHEMAS["order_changes"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return (reader.parquet(landing_dir).writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def current_order_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The order lines after all changes applied so far."""
    return OrderVersions(spark, os.path.join(out_dir, LINES)).read()


def unknown_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Changes that were set aside because their type is unknown."""
    return read_if_present(spark, os.path.join(out_dir, UNKNOWN), SCHEMAS["order_changes"])
