"""The daily stock report as text output.

The report is a text file named ``stock_level_report_yyyy-MM-dd.log``: its count line
first, then one block per discrepancy in SKU order.  Tasks write parts in that order,
which are then joined, so no task has to hold the report.  Nothing is written when there
is no discrepancy.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame

from parcelworks.sinks.single_file import write_single_file

# Count line of the report, framed by dashes as the alert readers expect.
REPORT_HEADER = "--------------------------- Found {n} stock discrepancies -------------------------"


def report_name(run_date: dt.date) -> str:
    return f"stock_level_report_{run_date:%Y-%m-%d}.log"


def write_stock_report(blocks: DataFrame, report_dir: str, run_date: dt.date,
                       replace: bool = False) -> str | None:
    """Write the report for ``blocks`` (``sku``, ``block``); return its path or None.

    ``replace`` lets a replayed stream batch rewrite its own report.
    """
    n = blocks.count()
    if n == 0:
        return None
    return write_single_file(blocks.orderBy("sku").select("block"), os.path.join(report_dir, report_name(run_date)),
                             REPORT_HEADER.format(n=n), replace)
