"""Streams equal their batch results across restarts, late files and replays.

All file names, order ids and SKUs are made up for the tests.
"""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from parcelworks.sources.tables import SCHEMAS
from parcelworks.streaming import feeds as streams
from parcelworks.streaming import orders as order_streams

TRACKING = {
    "tracking/DESPATCH_20180103.csv": ["Client Reference,Courier", "A1,DPD", "A2,DPD", "0,DPD", "ZZ,DPD"],
    "tracking/DESPATCH_20180101.csv": ["Courier,Client Reference", "DPD,A1", '"Royal, Mail",A3', ""],
    "tracking/DESPATCH_20180102.csv": ["Client Reference", "A2"],
}


def _feed(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, SCHEMAS["feed_lines"])


def _lines(spark, rows):
    t0 = dt.datetime(2018, 1, 1)
    full = [(o, n, p, None, 1, Decimal("1.00"), t0, "New order", True, False, False, d) for o, n, p, d in rows]
    return spark.createDataFrame(full, SCHEMAS["order_lines"])


def test_dispatch_stream_survives_restart_and_late_files(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    names = sorted(TRACKING)
    newer = {n: TRACKING[n] for n in names[1:]}
    late = {names[0]: TRACKING[names[0]]}
    lines = _lines(spark, [("A1", 1, "101", False), ("A2", 1, "102", False), ("A3", 1, "103", True)])
    for i, drop in enumerate((newer, late)):
        _feed(spark, drop).repartition("file_name").write.parquet(os.path.join(landing, f"drop{i}"))
        streams.start_dispatch_stream(spark, f"{landing}/*", out, ckpt, max_files_per_trigger=1).awaitTermination()
    # A restart with nothing new changes nothing.
    streams.start_dispatch_stream(spark, f"{landing}/*", out, ckpt).awaitTermination()
    got = {r.order_id: (r.first_file, r.files) for r in
           streams.dispatched_orders(streams.dispatch_references(spark, out), lines).collect()}
    assert got == {"A1": (names[0], 2), "A2": (names[1], 2), "A3": (names[0], 1)}
    published = streams.publish_dispatches(spark, out, lines)
    assert {r.order_id for r in published.filter("is_dispatched").collect()} == {"A1", "A2", "A3"}


def test_replayed_batch_rewrites_only_its_own_output(spark, tmp_path):
    out = str(tmp_path / "out")
    refs = spark.createDataFrame([("A1", "f1")], "order_id string, file_name string")
    for _ in range(2):  # the same batch id written twice, as after a failure
        refs.write.mode("overwrite").parquet(os.path.join(out, streams.REFS, "batch_id=0"))
    assert streams.dispatch_references(spark, out).count() == 1


def test_stock_stream_keeps_the_newest_snapshot(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    values = spark.createDataFrame(
        [(1, 75, "Pen", None), (1, 1849, "PEN-1", None), (1, 764, "5", None), (1, 1675, "no", None)],
        SCHEMAS["field_values"])
    variants = spark.createDataFrame([], SCHEMAS["variants"])
    lines = _lines(spark, [])
    newest = {"stock/ProductStock_20180731.csv": ["Product Code,Available Stock", "PEN-1,5", "GHOST,3"]}
    older = {"stock/ProductStock_20180730.csv": ["Available Stock,Product Code", "9,PEN-1"]}
    for i, drop in enumerate((newest, older)):
        _feed(spark, drop).write.parquet(os.path.join(landing, f"drop{i}"))
        streams.start_stock_stream(spark, f"{landing}/*", out, ckpt, lines, values, variants).awaitTermination()
    got = [(r.sku, r.kind) for r in streams.current_discrepancies(spark, out).collect()]
    assert got == [("GHOST", "unknown_sku")]
    # The late, older snapshot gets its own dated report and leaves the newest one current.
    assert sorted(os.listdir(os.path.join(out, streams.REPORTS))) == ["ProductStock_20180730", "ProductStock_20180731"]


def test_two_snapshots_in_one_batch_each_get_a_report(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    files = {f"stock/ProductStock_2018073{d}.csv": ["Product Code,Available Stock", f"GHOST-{d},3"] for d in (0, 1)}
    _feed(spark, files).write.parquet(os.path.join(landing, "drop"))
    streams.start_stock_stream(spark, f"{landing}/*", out, ckpt, _lines(spark, []), spark.createDataFrame([], SCHEMAS["field_values"]),
                               spark.createDataFrame([], SCHEMAS["variants"])).awaitTermination()
    assert len(os.listdir(os.path.join(out, streams.REPORTS))) == 2
    assert [r.sku for r in streams.current_discrepancies(spark, out).collect()] == ["GHOST-1"]


def _export(spark, tmp_path, number, lines, headers):
    """Land one more drop, run the order stream over it with the headers known by then, return the output folder.

    ``headers`` lists order ids of January 2018, or gives each id its date.
    """
    landing, out, ckpt = (str(tmp_path / x) for x in ("landing", "out", "ckpt"))
    values = spark.createDataFrame([(101, 75, "Pen", None), (101, 1675, "no", None)], SCHEMAS["field_values"])
    countries = spark.createDataFrame([("GB", "United Kingdom", "1")], SCHEMAS["countries"])
    address = F.struct(*[F.lit("x").alias(f) for f in (
        "forenames", "surname", "line1", "line2", "line3", "city", "county", "postcode", "country", "phone")])
    dates = headers if isinstance(headers, dict) else dict.fromkeys(headers, dt.datetime(2018, 1, 1))
    known = spark.createDataFrame(list(dates.items()),
                                  "order_id string, date_added timestamp_ntz").select(
        "order_id", "date_added", F.lit("a@example.com").alias("email"), F.lit("card").alias("payment_method"),
        F.lit("t").alias("transaction_id"), address.alias("billing"), address.alias("delivery"))
    lines.write.parquet(os.path.join(landing, f"drop{number}"))
    order_streams.start_order_export_stream(spark, f"{landing}/*", out, ckpt, known, countries, values,
                                            spark.createDataFrame([], SCHEMAS["variants"])).awaitTermination()
    return out


def _exported(spark, out):
    return {r.order_id: r.batches for r in order_streams.exported_orders(spark, out).collect()}


def test_order_export_stream_exports_each_order_once(spark, tmp_path):
    first = _lines(spark, [("O1", 1, "101", False), ("O2", 1, "shipping", False)])
    second = _lines(spark, [("O1", 2, "101", False), ("O2", 2, "101", False)])
    for i, drop in enumerate((first, second, first)):  # the first drop lands again, unchanged
        out = _export(spark, tmp_path, i, drop, ["O1", "O2"])
    assert _exported(spark, out) == {"O1": 1, "O2": 1}
    assert [(r.order_id, r.line_no) for r in order_streams.late_lines(spark, out).collect()] == [("O1", 2)]


def test_order_with_a_late_header_is_exported_when_the_header_arrives(spark, tmp_path):
    out = _export(spark, tmp_path, 0, _lines(spark, [("O1", 1, "101", False)]), [])
    assert _exported(spark, out) == {}
    out = _export(spark, tmp_path, 1, _lines(spark, [("O9", 1, "shipping", False)]), ["O1"])
    assert _exported(spark, out) == {"O1": 1}


def test_order_stream_reads_past_exports_of_the_landed_months_only(spark, tmp_path):
    dates = {"O1": dt.datetime(2018, 1, 31), "O2": dt.datetime(2018, 2, 1)}
    out = _export(spark, tmp_path, 0, _lines(spark, [("O1", 1, "101", False)]), dates)
    [january] = (tmp_path / "out" / order_streams.LEDGER).glob("batch_id=0/order_month=2018-01/*.parquet")
    whole = january.read_bytes()
    january.write_bytes(b"unreadable")  # damaged by the test: reading it would stop the stream
    _export(spark, tmp_path, 1, _lines(spark, [("O2", 1, "101", False)]), dates)
    january.write_bytes(whole)
    _export(spark, tmp_path, 2, _lines(spark, [("O1", 2, "101", False), ("O2", 1, "101", False)]), dates)
    assert _exported(spark, out) == {"O1": 1, "O2": 1}
    assert [(r.order_id, r.line_no) for r in order_streams.late_lines(spark, out).collect()] == [("O1", 2)]


def test_order_documents_take_headers_of_the_exported_months_only(spark, tmp_path, monkeypatch):
    taken, build = [], order_streams.docs.build_documents

    def noting(cohort, lines, headers, *rest):
        taken.append(sorted(r.order_id for r in headers.select("order_id").collect()))
        return build(cohort, lines, headers, *rest)

    monkeypatch.setattr(order_streams.docs, "build_documents", noting)
    dates = {"O1": dt.datetime(2018, 1, 31), "O2": dt.datetime(2018, 2, 1), "O3": dt.datetime(2018, 1, 1)}
    out = _export(spark, tmp_path, 0, _lines(spark, [("O1", 1, "101", False)]), dates)
    assert _exported(spark, out) == {"O1": 1} and taken == [["O1", "O3"]]


def test_order_stream_stops_when_the_open_orders_are_gone(spark, tmp_path):
    out = _export(spark, tmp_path, 0, _lines(spark, [("O1", 1, "101", False)]), [])
    os.rename(os.path.join(out, order_streams.OPEN, "batch_id=0"), str(tmp_path / "aside"))
    with pytest.raises(StreamingQueryException, match="PATH_NOT_FOUND"):
        _export(spark, tmp_path, 1, _lines(spark, [("O2", 1, "101", False)]), ["O1"])


def test_a_line_that_lands_again_approved_is_charged_once(spark, tmp_path):
    approved = _lines(spark, [("O1", 1, "101", False)])
    _export(spark, tmp_path, 0, approved.withColumn("is_approved", F.lit(False)), ["O1"])
    out = _export(spark, tmp_path, 1, approved, ["O1"])
    assert _exported(spark, out) == {"O1": 1}
    text = "".join(r.value for r in spark.read.option("recursiveFileLookup", "true").text(os.path.join(out, order_streams.OUTBOX)).collect())
    assert text.count("<product>") == 1


def test_a_second_snapshot_uses_the_stored_stock(spark, tmp_path):
    landing, out, ckpt, orders = (str(tmp_path / x) for x in ("landing", "out", "ckpt", "orders"))
    values = spark.createDataFrame([(p, f, v, None) for p, sku in ((1, "PEN-1"), (2, "INK-1"))
                                    for f, v in ((75, "x"), (1849, sku), (764, "5"), (1675, "no"))], SCHEMAS["field_values"])
    variants = spark.createDataFrame([], SCHEMAS["variants"])
    _lines(spark, [("A", 1, "1", False), ("B", 1, "2", False)]).write.parquet(orders)
    lines = spark.read.parquet(orders)

    def land(day, pens, inks):
        feed = {f"stock/ProductStock_201807{day}.csv": ["Product Code,Available Stock", f"PEN-1,{pens}", f"INK-1,{inks}"]}
        _feed(spark, feed).write.parquet(os.path.join(landing, day))
        streams.start_stock_stream(spark, f"{landing}/*", out, ckpt, lines, values, variants).awaitTermination()
        return sorted((r.sku, r.pending) for r in streams.current_discrepancies(spark, out).collect())

    assert land("01", 6, 7) == [("INK-1", 1)]
    os.rename(orders, str(tmp_path / "aside"))  # the order lines may not be read again
    assert land("02", 7, 6) == [("PEN-1", 1)]
    sent_and_new = _lines(spark, [("A", 1, "1", True), ("C", 1, "2", False)])
    streams.update_stock_state(spark, out, sent_and_new, values, variants)
    assert land("03", 6, 6) == [("INK-1", 2), ("PEN-1", None)]
