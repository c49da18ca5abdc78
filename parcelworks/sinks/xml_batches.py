"""Order batches as XML files for the warehouse.

A batch is a folder named ``orders-yyyy-MM-dd-HH-mm-ss`` (hyphens, not
colons, so every file system and XML reader accepts it).  Spark's XML writer
puts one ``web_orders`` root per part file with one ``web_order`` element
per order, so a batch of any size is written in parallel.  The files are not
indented, as that would take up a third of them, and an empty element is one tag
(``<notes/>``), as a pair of tags would take up another fifth.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

ROOT_TAG = "web_orders"
ROW_TAG = "web_order"
BATCH_PREFIX = "orders-"


def batch_name(run_ts: dt.datetime) -> str:
    return f"{BATCH_PREFIX}{run_ts:%Y-%m-%d-%H-%M-%S}"


def _element(value: Column, kind: DataType) -> Column:
    """``value`` with each text as the content of an element, which an empty text leaves without any."""
    if isinstance(kind, ArrayType):
        return F.transform(value, lambda x: _element(x, kind.elementType))
    if isinstance(kind, StructType):
        parts = [_element(value.getField(f.name), f.dataType).alias(f.name) for f in kind]
    elif isinstance(kind, StringType):
        parts = [F.nullif(value, F.lit("")).alias("_VALUE")]
    else:
        return value
    return F.when(value.isNotNull(), F.struct(*parts))


def _elements(documents: DataFrame) -> DataFrame:
    """``documents`` as the XML writer takes them: without the order id beside them."""
    return documents.select(*(f.name if f.name == "batch" else _element(F.col(f.name), f.dataType).alias(f.name)
                              for f in documents.schema if f.name != "order_id"))


def write_order_batch(documents: DataFrame, outbox_dir: str, run_ts: dt.datetime,
                      name: str | None = None, mode: str = "errorifexists") -> str:
    """Write ``web_order`` rows (from ``documents.order_documents``) as one batch.

    The batch is named from ``run_ts`` unless ``name`` is given; ``mode``
    'overwrite' lets a replayed stream batch rewrite its own batch folder.
    """
    path = os.path.join(outbox_dir, name or batch_name(run_ts))
    (_elements(documents).write.format("xml").option("rootTag", ROOT_TAG)
     .option("rowTag", ROW_TAG).option("indent", "").mode(mode).save(path))
    return path


def write_order_batches(documents: DataFrame, outbox_dir: str) -> str:
    """Write many batches at once: rows carry a ``batch`` name column.

    Each batch becomes its own folder ``batch=<name>`` under ``outbox_dir``,
    all written by one parallel job.
    """
    (_elements(documents).write.partitionBy("batch").format("xml").option("rootTag", ROOT_TAG)
     .option("rowTag", ROW_TAG).option("indent", "").mode("errorifexists").save(outbox_dir))
    return outbox_dir
