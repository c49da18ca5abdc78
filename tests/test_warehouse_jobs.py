"""Allocation, stock cover, batch differences and CSV folders on rows worked out by hand (all made up)."""

import datetime as dt

from pyspark.sql import functions as F

from parcelworks.functions.csv import split_csv_line
from parcelworks.operators import catalog
from parcelworks.sources.feed_folder import load_feed_folder


def _rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_price_changes_compare_numbers_and_raw_flags(spark):
    def values(*rows):
        named = [(entry, 75, "x") for entry in {r[0] for r in rows}]
        return spark.createDataFrame([(*r, None) for r in [*named, *rows]],
                                     "entry_id bigint, field_id int, value string, relation_id bigint")
    before = values((1, 761, "12.5"), (2, 761, "3"), (3, 964, "no"), (4, 761, "1"))
    now = values((1, 761, "12.50"), (2, 761, "oops"), (3, 964, "No"), (5, 761, "1"))
    assert [r.product_id for r in catalog.price_changes(before, now).orderBy("product_id").collect()] == [2, 3]


def test_quotes_enclose_only_at_the_start_of_a_field(spark):
    lines = ['A1,5" pipe,UPS,T9', '"a,b","say ""hi""",', '', '"open, to the end', '"x"y,z']
    found = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    assert [r[1] for r in found.select("i", split_csv_line(F.col("line"))).orderBy("i").collect()] == [
        ["A1", '5" pipe', "UPS", "T9"], ["a,b", 'say "hi"', ""], [""], ["open, to the end"], ["xy", "z"]]


def test_folder_files_are_read_under_their_own_headers(spark, tmp_path):
    (tmp_path / "tracking").mkdir()
    (tmp_path / "tracking" / "a.csv").write_text("ref,by\n1,UPS\n\n0,none\n2\n")
    (tmp_path / "b.csv").write_text("by,ref,by\nx,0,y,extra\n")
    expected = [("b.csv", 2, "by", "y"), ("b.csv", 2, "ref", "0"), ("tracking/a.csv", 2, "by", "UPS"),
                ("tracking/a.csv", 2, "ref", "1"), ("tracking/a.csv", 5, "by", None), ("tracking/a.csv", 5, "ref", "2")]
    assert _rows(load_feed_folder(spark, str(tmp_path)), "file_name", "row_no", "field") == expected


def test_a_file_read_in_many_blocks_keeps_its_line_numbers(spark, tmp_path):
    (tmp_path / "big.csv").write_text("n\n" + "".join(f"{i}\n" for i in range(2, 5001)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        found = load_feed_folder(spark, str(tmp_path))
        assert found.count() == 4999 and found.filter("CAST(value AS BIGINT) <> row_no").count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
