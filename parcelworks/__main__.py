"""Command line for the scheduled jobs.

    python -m parcelworks export-orders      DATA_DIR OUT_DIR
    python -m parcelworks ingest-dispatches  DATA_DIR OUT_DIR [--day YYYY-MM-DD]
    python -m parcelworks reconcile-stock    DATA_DIR OUT_DIR [--day YYYY-MM-DD]
    python -m parcelworks export-catalog     DATA_DIR OUT_DIR [--format csv|parquet|html]
    python -m parcelworks quote-shipments    DATA_DIR OUT_DIR
    python -m parcelworks apply-sku-updates  DATA_DIR OUT_DIR

Each job reads the tables in DATA_DIR and writes under OUT_DIR, which must not
exist yet (so a run never overwrites an earlier one).  Give export-orders and
ingest-dispatches the same ``--order-versions DIR`` in every run, and each goes on
from the order lines that the run before it left there.  The session comes from the
environment (spark-submit settings), with adaptive execution switched on.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from parcelworks.plans import catalog, exports, feeds, inventory, shipping, updates
from parcelworks.session import RECOMMENDED_CONF
from parcelworks.sinks.catalog import CSV, HTML, PARQUET


def session_from_environment() -> SparkSession:
    """The session spark-submit configured, with the settings the jobs rely on."""
    builder = SparkSession.builder.appName("parcelworks")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="parcelworks", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=["export-orders", "ingest-dispatches", "reconcile-stock",
                                        "export-catalog", "quote-shipments", "apply-sku-updates"])
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--day", type=_day, default=None, help="feed day or report date")
    parser.add_argument("--order-versions", default=None, help="folder of the order lines' versions")
    parser.add_argument("--format", choices=[CSV, PARQUET, HTML], default=CSV)
    args = parser.parse_args(argv)

    spark = session_from_environment()
    today = args.day or dt.date.today()
    if args.job == "export-orders":
        paths = exports.export_orders_job(spark, args.data_dir, args.out_dir,
                                          dt.datetime.now().replace(microsecond=0), args.order_versions)
        print(paths)
    elif args.job == "ingest-dispatches":
        counts = feeds.ingest_dispatches_job(spark, args.data_dir, args.order_versions or f"{args.out_dir}/order_lines", today)
        counts.write.parquet(f"{args.out_dir}/change_counts")
    elif args.job == "reconcile-stock":
        _, summary = inventory.reconcile_stock_job(spark, args.data_dir, args.out_dir, today)
        summary.show(truncate=False)
    elif args.job == "export-catalog":
        _, path = catalog.export_catalog_job(spark, args.data_dir, args.out_dir, fmt=args.format)
        print(path)
    elif args.job == "quote-shipments":
        shipping.quote_shipments_job(spark, args.data_dir, args.out_dir)
    elif args.job == "apply-sku-updates":
        print(updates.apply_sku_updates_job(spark, args.data_dir, args.out_dir))
    spark.stop()


if __name__ == "__main__":
    main()
