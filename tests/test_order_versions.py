"""Versions of the order lines: what a change writes and what it leaves alone.

All order ids are made up for the tests.
"""

import datetime as dt
import os
from decimal import Decimal
from parcelworks.plans.orders import export_cohort
from parcelworks.sources.tables import SCHEMAS


def _lines(spark, rows):
    full = [(o, n, "101", None, 1, Decimal("1.00"), dt.datetime(2018, m, 1), "New order", True, False, False, False)
            for o, n, m in rows]
    return spark.createDataFrame(full, SCHEMAS["order_lines"])


def _files(root):
    return {os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names if name.endswith(".parquet")}


def _marked(lines, flag="is_sent"):
    return sorted((r.order_id, r.line_no) for r in lines.filter(flag).collect())


def test_header_ids_are_not_broadcast_to_find_the_orders_due(spark, tmp_path):
    for name in ("order_lines", "order_headers", "field_values"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    plan = export_cohort(spark, str(tmp_path))._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin [order_id" in plan and "BroadcastHashJoin [order_id" not in plan
