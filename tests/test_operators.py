"""Hand-worked cases for the operators, on small rows built here.

All names, ids, SKUs and amounts below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from parcelworks.functions.codes import brand_code, classification_code, generated_sku
from parcelworks.functions.csv import split_csv_line
from parcelworks.operators import catalog as cat
from parcelworks.operators import orders as ops
from parcelworks.operators import shipping as ship
from parcelworks.operators import updates as upd
from parcelworks.sources import feeds
from parcelworks.sources.tables import SCHEMAS

T0 = dt.datetime(2018, 1, 2, 3, 4, 5)


def _lines(spark, rows):
    """Order lines from (order_id, line_no, product_id, quantity, amount) tuples."""
    full = [(o, n, p, None, q, None if a is None else Decimal(a), T0, "New order", True, False, False, False)
            for o, n, p, q, a in rows]
    return spark.createDataFrame(full, SCHEMAS["order_lines"])


def test_order_totals_first_shipping_first_discount_and_exact_sums(spark):
    lines = _lines(spark, [
        ("A", 1, "101", 1, "30.00"), ("A", 2, "102", 2, "12.50"), ("A", 3, "shipping", 1, "4.95"),
        ("A", 4, "shipping", 1, "9.95"), ("A", 5, "discount", 1, "5.00"),
        ("A", 5, "discount", 1, "5.00"),  # an exact repeat counts once
        ("B", 1, "103", 1, "100.00"), ("B", 2, "shipping", 1, "1200.00"),
        ("C", 1, "shipping", 1, None), ("C", 2, "shipping", 1, "3.95"), ("C", 3, "gift", 1, None),
    ])
    got = {r.order_id: r for r in ops.order_totals(lines).collect()}
    assert got["A"].order_total == Decimal("42.45")
    assert got["A"].discount == Decimal("-5.00")
    assert got["B"].order_total == Decimal("1300.00")
    # The first shipping line has no amount: shipping is 0, the later line is ignored.
    assert (got["C"].shipping, got["C"].cart_total, got["C"].order_total) == (
        Decimal("0.00"), Decimal("0.00"), Decimal("0.00"))


def test_unit_price_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(Decimal("10.00"), 3), (Decimal("10.00"), 0), (Decimal("0.13"), 1), (Decimal("0.25"), 2),
         (Decimal("-0.25"), 2), (None, 2), (Decimal("9.00"), -3)],
        "amount decimal(18,2), quantity bigint")
    got = [r.p for r in df.select(ops.unit_price().alias("p")).collect()]
    assert got == [Decimal("3.33"), None, Decimal("0.13"), Decimal("0.13"), Decimal("-0.13"), None,
                   Decimal("-3.00")]


def test_codes(spark):
    df = spark.createDataFrame([
        ("Acme Paper Co", "Home and Garden", "Pen & Ink No. 5 - Dark Blue - XL", "Stationery"),
        ("Acme", " Leading", "Issue 104", "Magazine"),
        ("  Two  Spaces", None, "Solo", "magazine"),
        ("Ærø Wool", "", "A. B - c d - e f - g", None),
    ], "brand string, category string, description string, cat string")
    got = df.select(brand_code(F.col("brand")).alias("b"), classification_code(F.col("category")).alias("c"),
                    generated_sku(F.col("description"), F.col("brand"), F.col("cat")).alias("s")).collect()
    assert [r.b for r in got] == ["ACMPAPCO", "ACM", "TWOSPA", "ÆRØWOO"]
    assert [r.c for r in got] == ["HOME", "", "", ""]
    assert got[0].s == "ACM-PENINKNO5-DARKBLUE-XL"
    assert got[1].s == "MON-ISSUE-104"
    # 'magazine' is not the magazine category; the brand prefix is its first three characters.
    assert got[2].s == "  T-SOL"
    assert got[3].s == "ÆRØ-AB-CD-EF"


def test_vat_exclusive_price(spark):
    products = spark.createDataFrame(
        [("120.00", "no", None), ("120.00", "yes", "1.5"), ("120.00", None, "x"), ("9.99", "No", "2")],
        "price string, is_vat_free string, customs_price string")
    got = products.select(*cat.catalog_price_columns()).collect()
    assert [r.ex_vat_price for r in got] == [Decimal("96.00"), Decimal("120.00"), Decimal("120.00"),
                                             Decimal("9.99")]
    assert [r.cost_price for r in got] == [None, Decimal("1.50"), None, Decimal("2.00")]


def test_catalog_items_stock_filter(spark):
    rows = spark.createDataFrame([
        (1, "Pen", "0", None, None, None, None, None, "no", "no"),
        (2, "Ink", None, None, None, None, None, None, "no", "no"),
        (3, "Pad", "-2", None, None, None, None, None, "no", "yes"),
        (4, "Cup", "5", "opt", "", "Red", "0", "V-SKU", "no", "no"),      # blank attr1: product stock
        (5, "Mug", "5", "opt", "Large", None, "0", "V-SKU", "no", "no"),  # variant stock 0: dropped
    ], "product_id bigint, name string, stock string, option_id string, v_attr1 string, v_attr2 string, "
       "v_stock string, v_sku string, is_digital string, is_pre_order string").withColumn("sku", F.lit("P"))
    got = {r.product_id: r for r in cat.catalog_items(rows).collect()}
    assert sorted(got) == [3, 4]
    assert got[3].item_stock == -2 and got[3].stock_control_group == "NON-STOCK"
    assert got[4].item_option_id is None and got[4].item_sku == "P" and got[4].description == "Cup - Red"


def test_number_rows_is_gap_free_and_follows_the_order(spark):
    data = [(i % 7, f"name{(i * 37) % 11}", None if i % 5 == 0 else f"o{i}") for i in range(500)]
    df = spark.createDataFrame(data, "product_id bigint, name string, source_option_id string").dropDuplicates()
    got = cat.number_rows(df, cat.catalog_sort_order()).collect()
    expected = sorted({(r[0], r[1], r[2]) for r in data},
                      key=lambda r: (r[1].lower(), r[0], (r[2] is not None, r[2] or "")))
    by_key = {(r.product_id, r.name, r.source_option_id): r.row_no for r in got}
    assert [by_key[k] for k in expected] == list(range(1, len(expected) + 1))


def _rates(spark):
    card = [(1, "1", "Standard", Decimal("500"), Decimal("3.00"), "3 days"),
            (2, "1", "Standard", Decimal("2000"), Decimal("5.00"), "3 days"),
            (3, "1", "Standard", Decimal("5000"), Decimal("8.00"), "3 days"),
            (4, "1", "Express", Decimal("2000"), Decimal("9.00"), "1 day"),
            (5, "1", "express", Decimal("2000"), Decimal("8.50"), "1 day")]
    return spark.createDataFrame(card, "rate_id bigint, zone string, tier string, max_weight decimal(12,3), "
                                       "price decimal(18,2), delivery string")


def test_rate_matching_bands_and_free_shipping(spark):
    zoned = spark.createDataFrame(
        [(1, "1", Decimal("1306"), False), (2, "1", Decimal("2000"), True), (3, "1", Decimal("5001"), True),
         (4, None, Decimal("10"), True), (5, "1", None, False)],
        "shipment_id bigint, zone string, weight decimal(12,3), free_shipping boolean"
    ).select("shipment_id", "zone", F.struct("weight").alias("parcel"), "free_shipping")
    rated = ship.rate_shipments(zoned, _rates(spark))
    quotes = {(r.shipment_id, r.tier_key): r for r in
              ship.quote_rows(ship.rank_rates(rated)).collect()}
    assert quotes[(1, "standard")].max_weight == Decimal("2000")
    # 'Express' and 'express' are one tier: the same band, so the lower price wins.
    assert quotes[(1, "express")].price == Decimal("8.50")
    assert quotes[(2, "free")].rank == 1 and quotes[(2, "free")].delivery == "3 days"
    assert {k[0] for k in quotes} == {1, 2}
    unrated = {r.shipment_id for r in ship.unrated_shipments(rated).collect()}
    assert unrated == {3, 4, 5}


def test_sku_updates_plan_variants_and_products(spark):
    dump = spark.createDataFrame(
        [(2, "product", "10", "NEW-10"), (3, "product", "99", "NEW-99"), (4, "variant", "ab", "V-1"),
         (5, "variant", "zz", "V-2"), (6, "product", "10", "NEWER-10"), (7, "product", "", "X")],
        "line_no bigint, target string, key string, sku string")
    variants = spark.createDataFrame(
        [(1, 10, "ab", "L", "", "1", "OLD-A", ""), (2, 10, "ab", "S", "", "2", "OLD-B", "")],
        SCHEMAS["variants"])
    values = spark.createDataFrame([(10, 1849, "Old-10", None), (11, 1849, "Keep", None)],
                                   SCHEMAS["field_values"])
    plan = upd.sku_change_plan(upd.latest_updates(dump), variants, values)
    got = {(r.target, r.key): r for r in plan.collect()}
    assert got[("product", "10")].action == "update" and got[("product", "10")].new_sku == "NEWER-10"
    assert got[("product", "99")].action == "insert"
    assert got[("variant", "zz")].action == "ignore"
    assert got[("variant", "ab")].old_sku == "OLD-B"
    assert ("product", "") not in got
    assert {r.sku for r in upd.update_variant_skus(variants, plan).collect()} == {"V-1"}
    skus = {r.product_id: (r.handle, r.sku) for r in
            upd.upsert_product_skus(upd.product_skus(values), plan).collect()}
    assert skus == {"10": ("newer-10", "NEWER-10"), "11": ("keep", "Keep"), "99": ("new-99", "NEW-99")}


def test_csv_split_and_headers_by_name(spark):
    lines = spark.createDataFrame([
        ("tracking/T_20180101.csv", 1, "Order Number,Client Reference,Courier"),
        ("tracking/T_20180101.csv", 2, '1,"000123","Royal, ""Mail"""'),
        ("tracking/T_20180101.csv", 3, ""),
        ("tracking/T_20180101.csv", 5, "0,000999,DPD"),
        ("tracking/T_20180102.csv", 1, "Client Reference,Despatch Date"),
        ("tracking/T_20180102.csv", 2, "000124,2018-01-02"),
        ("tracking/T_20180102.csv", 3, ",,"),
    ], SCHEMAS["feed_lines"])
    rows = {r.line_no if r.file_name.endswith("01.csv") else 100 + r.line_no: r
            for r in feeds.tracking_rows(lines).collect()}
    assert sorted(rows) == [2, 102]
    assert rows[2].client_reference == "000123" and rows[2].courier == 'Royal, "Mail"'
    assert rows[2].despatch_date is None
    assert rows[102].client_reference == "000124" and rows[102].despatch_date == "2018-01-02"
    split = spark.createDataFrame([('a,,"b,c",""',)], "line string").select(split_csv_line(F.col("line")))
    assert split.first()[0] == ["a", "", "b,c", ""]


def test_mark_lines_sets_and_never_clears(spark):
    lines = _lines(spark, [("A", 1, "101", 1, "1.00"), ("B", 1, "102", 1, "2.00")]).withColumn(
        "is_sent", F.col("order_id") == F.lit("B"))
    orders = spark.createDataFrame([("A",), ("A",), ("Z",)], "order_id string")
    once = ops.mark_lines(lines, orders, "is_sent")
    twice = ops.mark_lines(once, orders, "is_sent")
    assert {r.order_id: r.is_sent for r in once.collect()} == {"A": True, "B": True}
    assert sorted(once.collect()) == sorted(twice.collect())


def test_assemble_section_from_registry(spark):
    registry = spark.createDataFrame(
        [(1, "things", "thing-name"), (2, "things", "colour"), (3, "things", "maker"), (9, "other", "x")],
        SCHEMAS["field_registry"])
    values = spark.createDataFrame(
        [(10, 1, "Kettle", None), (10, 2, "red", None), (10, 2, "blue", None), (10, 3, None, 77),
         (11, 2, "green", None), (12, 1, None, None)],
        SCHEMAS["field_values"])
    got = {r.entry_id: r.asDict() for r in
           cat.assemble_section(values, registry, "things", "thing-name", ("maker",)).collect()}
    assert got == {10: {"entry_id": 10, "thing-name": "Kettle", "colour": "red", "maker": 77},
                   12: {"entry_id": 12, "thing-name": None, "colour": None, "maker": None}}


def _executed_plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark):
    from conftest import data_root
    from parcelworks.plans import orders, shipping
    folder = f"{data_root()}/sf0.001"
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = orders.eligible_order_lines(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(fulfilment_status,New order)" in plan
    assert "GreaterThan(date_added," in plan
    totals = orders.order_totals(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<order_id:string,line_no:int,product_id:string,amount:decimal(18,2)>" in totals
    quotes = _executed_plan(shipping.matching_rates(spark, folder))
    assert "BroadcastHashJoin" in quotes and "SortMergeJoin" not in quotes


@pytest.mark.parametrize("query,table,scans,shuffles", [
    ("order_totals", "order_lines", 1, 1), ("dispatch_change_counts", "order_lines", 1, None),
    ("quoted_options", "shipments", 1, None), ("rate_option_maps", "shipments", 1, None),
    ("chosen_rates", "shipments", 1, None), ("unrated_shipments", "shipments", 1, None)])
def test_big_tables_are_read_once(spark, query, table, scans, shuffles):
    from conftest import data_root
    from parcelworks.plans import feeds as feed_plans, orders, shipping
    make = next(getattr(m, query) for m in (orders, feed_plans, shipping) if hasattr(m, query))
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = make(spark, f"{data_root()}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert plan.count(f"/{table}.parquet") == scans
    if shuffles is not None:
        assert plan.count("Exchange hashpartitioning") == shuffles
    if table == "shipments":
        # Only the rate card, gathered per zone, may be shuffled.
        assert all("zone" in part[:20] for part in plan.split("Exchange hashpartitioning(")[1:])
