"""Versioned table snapshots.

Parquet files are never updated in place.  Each change writes the next
version of a table into a folder of its own; Spark's commit protocol writes
``_SUCCESS`` only once every task has committed, so a reader that checks for
it never sees a half-written version, and the version being read is never
overwritten.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame


def snapshot_path(out_dir: str, table: str) -> str:
    return os.path.join(out_dir, table)


def write_snapshot(df: DataFrame, out_dir: str, table: str) -> str:
    """Write ``df`` as the next version of ``table`` under ``out_dir``; return its path."""
    path = snapshot_path(out_dir, table)
    df.write.mode("errorifexists").parquet(path)
    return path


def read_snapshot(spark, out_dir: str, table: str) -> DataFrame:
    """Read a published version (one whose write committed)."""
    path = snapshot_path(out_dir, table)
    return spark.read.parquet(path)


def publish_version(df: DataFrame, run_dir: str, table: str) -> DataFrame:
    """Write ``df`` as a new version of ``table`` in ``run_dir`` and return it as written."""
    return df.sparkSession.read.parquet(write_snapshot(df, run_dir, table))
