"""Round trips through the file sinks: what is written reads back the same.

All values are made up for the tests.
"""

import datetime as dt
from decimal import Decimal
import os
import re
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from parcelworks.operators import documents as docs
from parcelworks.sinks.catalog import write_catalog
from parcelworks.sinks.reports import REPORT_HEADER, report_name, write_stock_report
from parcelworks.sinks.xml_batches import write_order_batch


def test_catalog_csv_round_trip_keeps_order_quotes_and_spaces(spark, tmp_path):
    rows = spark.createDataFrame(
        [(3, " padded  ", 'say "hi", twice', None), (1, "plain", "", "x"), (2, "a,b", "line", "y")],
        "row_no bigint, description string, note string, other string")
    path = write_catalog(rows.repartition(3), str(tmp_path / "catalog"))
    written = open(path, encoding="utf-8").read().splitlines()
    assert written[0] == "row_no,description,note,other" and len(written) == 4
    assert os.listdir(tmp_path) == ["catalog"] or sorted(os.listdir(tmp_path)) == [".catalog.crc", "catalog"]
    back = (spark.read.option("header", "true").option("escape", '"')
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .schema(rows.schema).csv(path))
    # CSV keeps no difference between an empty text and a missing one; both read back as missing.
    assert [tuple(r) for r in back.collect()] == [
        (1, "plain", None, "x"), (2, "a,b", "line", "y"), (3, " padded  ", 'say "hi", twice', None)]


def test_stock_report_text_and_no_file_when_clean(spark, tmp_path):
    blocks = spark.createDataFrame([("B-2", "Warning:\nB-2 - x\n---"), ("A-1", "Warning:\nA-1 - y\n---")],
                                   "sku string, block string")
    day = dt.date(2018, 7, 31)
    path = write_stock_report(blocks, str(tmp_path / "r"), day)
    assert path.endswith(report_name(day)) and report_name(day) == "stock_level_report_2018-07-31.log"
    assert open(path).read().splitlines() == [REPORT_HEADER.format(n=2), "Warning:", "A-1 - y", "---",
                                 "Warning:", "B-2 - x", "---"]
    with pytest.raises(FileExistsError):
        write_stock_report(blocks, str(tmp_path / "r"), day)
    write_stock_report(blocks.filter("sku = 'A-1'"), str(tmp_path / "r"), day, replace=True)
    assert len(open(path).read().splitlines()) == 4
    assert write_stock_report(blocks.limit(0), str(tmp_path / "clean"), day) is None
    assert not os.path.exists(tmp_path / "clean")


def _documents(spark, ids):
    orders = spark.createDataFrame(
        [(i, dt.datetime(2018, 1, 1), "a@example.com", "card", "t1", None, None, "A B", None, None, None, Decimal("1.00"))
         for i in ids],
        "order_id string, date_added timestamp_ntz, email string, payment_method string, "
        "transaction_id string, billing struct<forenames:string>, delivery struct<forenames:string>, "
        "billing_name string, delivery_name string, billing_country_name string, "
        "delivery_country_name string, order_total decimal(18,2)")
    for part in ("billing", "delivery"):
        orders = orders.withColumn(part, F.struct(*[F.lit(None).cast("string").alias(f) for f in (
            "forenames", "surname", "line1", "line2", "line3", "city", "county", "postcode", "country",
            "phone")]))
    lines = spark.createDataFrame(
        [(i, 1, "101", 2, None, "SKU & <1>", "", "Title", "", "") for i in ids],
        "order_id string, line_no int, product_id string, quantity bigint, amount decimal(18,2), "
        "sku string, barcode string, title string, attr1 string, attr2 string")
    return docs.order_documents(orders, docs.product_lists(lines))


def test_catalog_html_rows_escape_markup(spark, tmp_path):
    rows = spark.createDataFrame([(1, "Pen & Ink <b>")], "row_no bigint, description string")
    path = write_catalog(rows, str(tmp_path / "html"), "html")
    assert open(path).read().strip() == "<tr><td>1</td><td>Pen &amp; Ink &lt;b&gt;</td></tr>"


def test_xml_batch_is_not_indented(spark, tmp_path):
    batch = write_order_batch(_documents(spark, ["1"]), str(tmp_path / "outbox"), dt.datetime(2018, 5, 4))
    text = "".join(r.value + "\n" for r in spark.read.text(batch).collect())
    assert "<order_id>1</order_id>" in text and "\n " not in text


def test_xml_batch_writes_an_empty_element_as_one_tag(spark, tmp_path):
    documents = _documents(spark, ["1"])
    batch = write_order_batch(documents, str(tmp_path / "outbox"), dt.datetime(2018, 5, 4))
    text = "".join(open(os.path.join(batch, f), encoding="utf-8").read() for f in os.listdir(batch) if f.startswith("part"))
    assert "<notes/>" in text and not re.search(r"<(\w+)></\1>", text)
    # Besides that, the file holds the document's elements and texts as they are.
    written = ElementTree.fromstring(text).find("web_order")
    expected = ElementTree.fromstring(docs.document_text(documents).first().document)
    assert [(e.tag, e.text or "") for e in written.iter()] == [(e.tag, (e.text or "").strip()) for e in expected.iter()]
