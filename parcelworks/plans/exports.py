"""Order export: documents, XML batches, the exported flag and the delivery list.

``export_orders_job`` is the whole export run.  It fixes the cohort first by
writing it out, so the batch, the flag update and the returned totals all
describe the same orders even though the flags change during the run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.operators import batches as bat
from parcelworks.operators import documents as docs
from parcelworks.plans.batches import SQL_DOCUMENTS
from parcelworks.plans.orders import EXPORT_ORDERS_SQL, export_cohort, export_order_totals
from parcelworks.session import ensure_lineage_dir, new_run_dir
from parcelworks.sinks.order_versions import OrderVersions, mark_orders
from parcelworks.sinks.snapshots import write_snapshot
from parcelworks.sinks.xml_batches import write_order_batch
from parcelworks.sources.tables import Tables
from parcelworks.sources.xml_batches import parse_order_documents, read_order_batches


def document_rows(t: Tables, cohort: DataFrame, layout: str = docs.EXPORT) -> DataFrame:
    """``web_order`` rows for the orders of ``cohort`` (one ``order_id`` column)."""
    return docs.build_documents(cohort, t.order_lines, t.order_headers, t.countries, t.field_values,
                                t.variants, layout)


def fixed_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export cohort, computed once and checkpointed in the shared folder.

    Documents use the cohort in several branches (headers, lines, totals);
    a checkpointed cohort is read there instead of rescanning the order
    lines for each branch.
    """
    ensure_lineage_dir(spark)
    return export_cohort(spark, data_dir).checkpoint(eager=True)


def order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each export-cohort order as its ``web_order`` XML text."""
    t = Tables(spark, data_dir)
    return docs.document_text(document_rows(t, fixed_cohort(spark, data_dir)))


def order_document_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same orders in the preview layout."""
    t = Tables(spark, data_dir)
    return docs.document_text(document_rows(t, fixed_cohort(spark, data_dir), docs.PREVIEW))


def export_orders_job(spark: SparkSession, data_dir: str, out_dir: str, run_ts: dt.datetime,
                      versions_dir: str | None = None) -> dict[str, str]:
    """Run one export; return the paths it wrote.

    1. cohort totals, written first (``cohort``);
    2. one XML batch of the cohort's documents (``outbox/orders-...``);
    3. the next version of the order lines with the cohort flagged exported;
    4. the outbox batches not yet in the remote folder (``undelivered``).

    With ``versions_dir`` the run goes on from the order lines' current version there;
    otherwise, and for the first version, it takes the order_lines table.
    """
    versions = OrderVersions(spark, versions_dir or f"{out_dir}/order_lines")
    t = Tables(spark, data_dir, order_lines=versions.current_or(Tables(spark, data_dir).order_lines))
    cohort_path = write_snapshot(export_order_totals(spark, data_dir, t.order_lines), out_dir, "cohort")
    cohort = spark.read.parquet(cohort_path)
    batch_path = write_order_batch(document_rows(t, cohort), f"{out_dir}/outbox", run_ts)
    mark_orders(versions, t.order_lines, cohort, "is_exported")
    # The new batch joins the outbox listing under its upload name (``<batch>.xml``).
    new_batch = spark.createDataFrame(
        [(batch_path + ".xml", bat.OUTBOX, run_ts)], "path string, location string, listed_at timestamp_ntz")
    listing = t.batch_files.unionByName(new_batch)
    pending_path = write_snapshot(bat.undelivered_batches(listing), out_dir, "undelivered")
    return {"cohort": cohort_path, "batch": batch_path, "order_lines": versions.root,
            "undelivered": pending_path}


def export_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the export now and return the cohort's totals as written."""
    paths = export_orders_job(spark, data_dir, new_run_dir(spark, "export_orders"),
                              dt.datetime.now().replace(microsecond=0))
    return spark.read.parquet(paths["cohort"])


def order_batch_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export cohort as an XML batch and read its order ids back from the files."""
    t = Tables(spark, data_dir)
    out_dir = new_run_dir(spark, "order_batch_roundtrip")
    batch = write_order_batch(document_rows(t, fixed_cohort(spark, data_dir)), f"{out_dir}/outbox",
                              dt.datetime.now().replace(microsecond=0))
    ids = read_order_batches(spark, batch)
    return ids.groupBy("order_id").agg(F.count(F.lit(1)).alias("copies"))


# Every exported order comes back from the written files exactly once.
ORDER_BATCH_ROUNDTRIP_SQL = "SELECT order_id, 1 AS copies FROM (" + EXPORT_ORDERS_SQL + ")"


def mark_sent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next order lines, with every line of the orders in delivered batches flagged sent."""
    t = Tables(spark, data_dir)
    documents = parse_order_documents(t.batch_documents).filter(F.col("order_id").isNotNull())
    sent = bat.delivered_orders(documents.withColumnRenamed("file_name", "batch"), t.batch_files)
    return mark_orders(OrderVersions(spark, new_run_dir(spark, "mark_sent")), t.order_lines, sent, "is_sent")


MARK_SENT_SQL = "WITH " + SQL_DOCUMENTS + """,
named AS (SELECT replace(regexp_extract(path, '[^/]*$', 0), ':', '-') AS name, location FROM batch_files
          WHERE ends_with(path, '.xml')),
sent AS (SELECT order_id FROM readable WHERE replace(file_name, ':', '-') IN (
  SELECT name FROM named WHERE location = 'outbox' INTERSECT SELECT name FROM named WHERE location = 'remote'))
SELECT order_id, line_no, product_id, option_id, quantity, amount, date_added, fulfilment_status,
       is_approved, is_exported, is_sent OR order_id IN (SELECT order_id FROM sent) AS is_sent, is_dispatched
FROM (SELECT DISTINCT * FROM order_lines)"""
