"""CSV files from the warehouse, read from a folder.

Every file is read under its own header and may be of any size: large files are read in
blocks by many tasks, and only one small row per block is joined back to number the lines.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelworks.functions.csv import split_csv_line
from parcelworks.functions.text import is_blank
from parcelworks.session import ensure_lineage_dir

# Folders whose files hold filler lines with an empty or zero first field.
FILLER_FOLDERS = ("tracking/", "stock/")


def numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, row_no, line, header`` of every line; ``file_name`` is the path below ``folder``.

    Lines of one block get rising ids, so a line's number is its distance from the block's
    first id plus the lines of the blocks before.  The ids are checkpointed: both uses see
    the same ones even if an executor is lost.
    """
    ensure_lineage_dir(spark)
    root = urlparse(folder).path.rstrip("/") + "/"
    # The path comes with escapes such as %20, in which a plus sign stands for itself.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    lines = (spark.read.option("recursiveFileLookup", True).text(folder)
             .select(F.substr(path, F.instr(path, F.lit(root)) + len(root)).alias("file_name"),
                     F.col("_metadata.file_block_start").alias("_block"),
                     F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"))
             .checkpoint())
    in_order = Window.partitionBy("file_name").orderBy("_block")
    blocks = (lines.groupBy("file_name", "_block")
              .agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"), F.min_by("line", "_id").alias("_line"))
              .withColumn("_before", F.sum("_lines").over(in_order) - F.col("_lines"))
              .withColumn("header", split_csv_line(F.first("_line").over(in_order))))
    return lines.join(blocks, on=["file_name", "_block"]).select(
        "file_name", (F.col("_id") - F.col("_first") + F.col("_before") + 1).alias("row_no"), "line", "header")


def load_feed_folder(spark: SparkSession, folder: str) -> DataFrame:
    """One row per data line and header name: ``file_name, row_no, field, value``.

    Values stay as written; a line too short for a column gives null there.  Of equal header
    names the last counts.  Empty lines and filler lines are skipped but numbered.
    """
    fields = split_csv_line(F.col("line"))
    filler = F.lit(False)
    for prefix in FILLER_FOLDERS:
        filler = filler | F.col("file_name").startswith(prefix)
    data = (numbered_lines(spark, folder).filter((F.col("row_no") > 1) & (F.col("line") != F.lit("")))
            .withColumn("_fields", fields).filter(~(filler & is_blank(F.get("_fields", F.lit(0))))))
    named = data.select("file_name", "row_no", "header", "_fields", F.posexplode("header").alias("_at", "field"))
    last = F.size("header") - F.array_position(F.reverse("header"), F.col("field"))
    return named.filter(F.col("_at") == last).select(
        "file_name", "row_no", "field", F.get("_fields", F.col("_at")).alias("value"))
