"""Cases worked out by hand for product lookup, dates and the stock report."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from parcelworks.functions.text import parse_available_from
from parcelworks.operators.enrichment import enrich_lines
from parcelworks.sources.tables import SCHEMAS


def test_lines_find_entries_without_a_name_and_their_variants(spark):
    moment = dt.datetime(2018, 1, 1)
    lines = spark.createDataFrame(
        [("O1", n, p, o, 1, Decimal("1.00"), moment, "New order", True, False, False, False)
         for n, p, o in ((1, "7", None), (2, "7", "aa"), (3, "7", "0"), (4, "8", "zz"))], SCHEMAS["order_lines"])
    values = spark.createDataFrame([(7, 1849, "PEN", None), (7, 1693, "978", None), (7, 1191, "yes", None)], SCHEMAS["field_values"])
    variants = spark.createDataFrame(
        [(1, 7, "aa", "old", "x", "1", "OLD", "1"), (2, 7, "aa", "Red", None, "1", "PEN-R", "55"), (3, 9, "0", "Any", "b", "1", "ANY", "66")],
        "row_id long, product_id long, option_id string, attr1 string, attr2 string, stock string, sku string, ean string")
    rows = enrich_lines(lines, values, variants).orderBy("line_no").collect()
    assert [(r.title, r.is_shippable, r.sku, r.barcode, r.attr1, r.attr2, r.attribute_summary) for r in rows] == [
        (None, False, "PEN", "978", "", "", ""), (None, False, "PEN-R", "55", "Red", None, "Red "),
        (None, False, "PEN", "978", "Any", "b", "Any b"), (None, True, None, "", "", "", "")]


def test_second_sixty_is_no_time(spark):
    dates = spark.createDataFrame([("2018-01-01 10:00:60",), ("2018-01-01 10:00:59",)], "text string")
    assert [r[0] for r in dates.select(parse_available_from(F.col("text"))).collect()] == [None, dt.datetime(2018, 1, 1, 10, 0, 59)]


def test_report_is_written_only_when_stock_differs(spark, tmp_path):
    from parcelworks.sinks.reports import write_stock_report
    blocks = spark.createDataFrame([("A", "Warning:")], "sku string, block string")
    assert write_stock_report(blocks.limit(0), str(tmp_path), dt.date(2018, 7, 31)) is None
    path = write_stock_report(blocks, str(tmp_path), dt.date(2018, 7, 31))
    assert os.path.basename(path) == "stock_level_report_2018-07-31.log"
    assert "Found 1 stock discrepancies" in spark.read.text(path).first()[0]
