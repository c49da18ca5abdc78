"""Changes to order lines applied as they land; all rows are made up for the tests."""

import datetime as dt

import pytest
from parcelworks.sources.tables import SCHEMAS
from parcelworks.streaming.changes import current_order_lines, start_order_changes_stream, unknown_changes

JANUARY, MAY = dt.datetime(2018, 1, 5), dt.datetime(2018, 5, 5)


def line(order_id, line_no, quantity, added=JANUARY):
    return order_id, line_no, "1", None, quantity, None, added, "New order", True, False, False, False


def change(change_id, kind, order_id, line_no, quantity=None, added=JANUARY):
    values = line(order_id, line_no, quantity, added) if kind != "delete" else (order_id, line_no, *[None] * 10)
    return change_id, kind, *values


@pytest.fixture
def shop(spark, tmp_path):
    start = spark.createDataFrame([line("a", 1, 1), line("a", 1, 1), line("b", 1, 1), line("c", 1, 1, MAY)], SCHEMAS["order_lines"])
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))

    def land(*changes, again=None):
        """Quantities by line after ``changes`` have landed."""
        if changes:
            spark.createDataFrame(changes, SCHEMAS["order_changes"]).coalesce(1).write.mode("append").parquet(landing)
        start_order_changes_stream(spark, landing, out, again or checkpoint, start).awaitTermination()
        return {(r.order_id, r.line_no): r.quantity for r in current_order_lines(spark, out).collect()}
    land.out, land.other = out, str(tmp_path / "lost")
    return land


def test_the_newest_change_decides_whenever_it_lands(spark, shop):
    assert shop(change(5, "delete", "a", 1), change(6, "update", "b", 1, 7, MAY), change(6, "update", "b", 1, 7, MAY),
                change(9, "Delete", "c", 1)) == {("b", 1): 7, ("c", 1): 1}
    # Older changes land later: the deleted line stays deleted, only the new order comes in.
    assert shop(change(3, "update", "a", 1, 4), change(4, "delete", "b", 1), change(2, "insert", "d", 1, 2)) == {
        ("b", 1): 7, ("c", 1): 1, ("d", 1): 2}
    assert shop(change(8, "insert", "a", 1, 3)) == {("a", 1): 3, ("b", 1): 7, ("c", 1): 1, ("d", 1): 2}
    assert [r.change_id for r in unknown_changes(spark, shop.out).collect()] == [9]
