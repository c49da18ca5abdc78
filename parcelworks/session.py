"""Spark session settings and the shared work folder.

Jobs that write (XML batches, table snapshots, reports, stream checkpoints)
put their output under the cluster's shared checkpoint folder, read from the
session's ``spark.checkpoint.dir``.  Each run takes a fresh sub-folder, so a
rerun never overwrites a version that another reader may still hold.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution to coalesce small shuffles,
# split skewed join partitions and turn joins with a small build side into
# broadcast joins after measuring it; zone-less time in UTC; no web UI.
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "parcelworks", extra: dict | None = None) -> SparkSession:
    """Return a session with the settings the jobs expect (UI off)."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


MIB = 1024 * 1024


def scale_settings(input_bytes: int, target_partition_mib: int = 256) -> dict[str, str]:
    """Shuffle and scan sizing for a run over ``input_bytes`` of Parquet.

    Scans split files into ``target_partition_mib`` pieces; shuffles start
    with enough partitions for that size per partition (adaptive execution
    then coalesces small ones), so no task has to hold more than a few
    hundred MiB and spills stay rare.  Skewed join partitions above twice the
    target are split.
    """
    target = target_partition_mib * MIB
    initial = max(200, -(-input_bytes // target))
    return {
        "spark.sql.files.maxPartitionBytes": str(target),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(initial),
        "spark.sql.shuffle.partitions": str(initial),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * target),
    }


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written intermediate results.

    ``spark.checkpoint.dir`` when the cluster names one (or the context's
    checkpoint folder), else a folder under the session's table warehouse,
    which a cluster keeps on shared storage.  Never a machine-local
    temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_parcelworks"
    return root


def ensure_lineage_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write to the shared folder; return that folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/lineage")
    return root


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or set ``fallback`` when it has none."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = fallback
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared folder."""
    root = ensure_lineage_dir(spark)
    return os.path.join(root.rstrip("/"), "runs", f"{job}-{uuid.uuid4().hex[:12]}")
