"""How the feed readers and the catalog's weights treat rows worked out by hand; all names are made up."""

from decimal import Decimal

from pyspark.sql import functions as F

from parcelworks.operators.catalog import weight_grams
from parcelworks.sources import feeds
from parcelworks.sources.feed_folder import load_feed_folder
from parcelworks.sources.tables import SCHEMAS


def test_weights_keep_parts_of_a_gram(spark):
    texts = spark.createDataFrame([("0.0125",), ("1",), (None,), ("heavy",), ("-.5",)], "text string")
    assert [r[0] for r in texts.select(weight_grams(F.col("text"))).collect()] == [*map(Decimal, ("12.5", "1000", "0", "0", "-500"))]


def test_file_names_with_spaces_and_signs_come_back_unchanged(spark, tmp_path):
    folder = tmp_path / "from the warehouse"
    (folder / "in").mkdir(parents=True)
    (folder / "in" / "a b+c%.csv").write_text("x,y\n1,2\n")
    rows = load_feed_folder(spark, str(folder)).collect()
    assert {(r.file_name, r.field, r.value) for r in rows} == {("in/a b+c%.csv", "x", "1"), ("in/a b+c%.csv", "y", "2")}


def test_newest_snapshot_reads_its_own_lines_once(spark, tmp_path):
    files = {"stock/ProductStock_20180101.csv": ["Product Code,Available Stock", "OLD,1"],
             "stock/ProductStock_20180102.csv": ["Available Stock,Product Code", "1,A", "2,A", "x,B", "3"]}
    rows = [(name, k, line) for name, lines in files.items() for k, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, SCHEMAS["feed_lines"]).write.parquet(str(tmp_path / "feed"))
    snapshot = feeds.stock_snapshot(spark.read.parquet(str(tmp_path / "feed")))
    assert sorted(tuple(r) for r in snapshot.collect()) == [("A", 2, 3), ("B", None, 4)]
    plan = snapshot._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1 and "strategy=broadcast" in plan


def test_headers_beyond_the_limit_are_joined(spark, monkeypatch):
    rows = [(f"tracking/{n}.csv", k, line) for n in range(4) for k, line in enumerate(["Client Reference", f"R{n}"], 1)]
    feed = spark.createDataFrame(rows, SCHEMAS["feed_lines"])
    sent = feeds.tracking_rows(feed).collect()
    monkeypatch.setattr(feeds, "MOST_HEADERS", 2)
    joined = feeds.tracking_rows(feed)
    assert "strategy=broadcast" not in joined._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(joined.collect()) == sorted(sent) and len(sent) == 4
