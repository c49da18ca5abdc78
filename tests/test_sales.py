"""Customers, related products and demand on rows made up for the tests."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from parcelworks.operators import orders as ops
from parcelworks.operators import sales
from parcelworks.operators.orders import distinct_lines
from parcelworks.plans.sales import forecast_demand, identify_customers_job
from parcelworks.sources.tables import SCHEMAS, Tables


def order_line(order_id, line_no, product_id, quantity=1, date_added=dt.datetime(2018, 1, 1), approved=True):
    return order_id, line_no, product_id, None, quantity, None, date_added, "New order", approved, False, False, False


def test_orders_linked_through_a_chain_have_one_customer(spark):
    # Each order shares an address with the one before it and a phone number with the one after it.
    chain = [row for k in range(0, 60, 2) for row in (
        (f"{k:03}", "email", f" Buyer{k}@Example.com\t"), (f"{k + 1:03}", "email", f"buyer{k}@example.com"),
        (f"{k + 1:03}", "phone", f"+44 (0)20 55{k:03}-000"), (f"{k + 2:03}", "phone", f"4402055{k:03}000"))]
    others = [("900", "phone", "000"), ("901", "phone", "000"), ("902", "email", "n/a"), ("903", "email", "n/a"),
              ("904", "email", None), ("905", "fax", "a@b.com"), ("906", "email", "a@b.com")]
    found = sales.order_customers(spark.createDataFrame(chain + others, "order_id string, kind string, value string"))
    customers = {r.order_id: r.customer_id for r in found.collect()}
    assert customers == {**{f"{k:03}": "000" for k in range(61)}, **{o: o for o, _, _ in others}}


def test_customer_of_each_order_is_written(spark, tmp_path):
    tables = Tables(spark, os.path.join(data_root(), "sf0.001"))
    found = identify_customers_job(tables, str(tmp_path / "run"))
    written = spark.read.parquet(str(tmp_path / "run" / "order_customers"))
    assert written.count() == tables.contact_points.select("order_id").distinct().count()
    assert written.select("customer_id").distinct().count() == found.count()


def test_more_order_lines_are_totalled_for_customers_by_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ops, "LINES_PER_TASK", 10)
    lines = spark.createDataFrame([order_line(f"{k:03}", 1, "1") for k in range(1000)], SCHEMAS["order_lines"])
    contacts = spark.createDataFrame([(f"{k:03}", "email", f"{k // 2}@example.com") for k in range(1000)], SCHEMAS["contact_points"])
    found = identify_customers_job(Tables(spark, "", order_lines=lines, contact_points=contacts), str(tmp_path / "run"))
    assert re.search(r"hashpartitioning\(order_id#\d+, 100\)", found._jdf.queryExecution().executedPlan().toString())
    assert found.count() == 500 and found.where("orders = 2").count() == 500


def test_related_products_prefer_the_closer_pair(spark):
    baskets = [["bread", "milk"]] * 3 + [["bread", "jam"]] * 3 + [["milk"]] * 9 + [["jam", "tea"]] * 2 + [["bread", "shipping"]] * 4
    lines = [order_line(f"o{k}", n, p) for k, basket in enumerate(baskets) for n, p in enumerate(basket + basket[:1], 1)]
    lines += [order_line(f"o{k}", 9, "tea", quantity=0) for k in range(9)]
    found = sales.related_products(spark.createDataFrame(lines, SCHEMAS["order_lines"])).orderBy("product_id", "rank").collect()
    assert [(r.product_id, r.other_id, r.together, r.rank) for r in found] == [
        ("bread", "jam", 3, 1), ("bread", "milk", 3, 2), ("jam", "bread", 3, 1), ("milk", "bread", 3, 1)]
    assert found[0].score == pytest.approx(9 / (10 * 5))


def test_forecast_is_the_median_since_the_first_sale(spark):
    moment, day = dt.datetime(2018, 6, 3), dt.timedelta(days=1)
    lines = [order_line("a", 1, "steady", 4, moment - 70 * day), order_line("b", 1, "steady", 900, moment - 40 * day),
             order_line("c", 1, "steady", 6, moment - day), order_line("d", 1, "steady", 7, moment),
             order_line("e", 1, "new", 5, moment - 28 * day), order_line("f", 1, "later", 5, moment),
             order_line("g", 1, "returned", -5, moment - day), order_line("h", 1, "steady", 50, moment - day, approved=False)]
    found = sales.forecast_demand(spark.createDataFrame(lines + lines[:2], SCHEMAS["order_lines"]), moment)
    assert {r.product_id: (r.forecast, r.actual) for r in found.collect()} == {"steady": (6, 7), "new": (5, 0), "returned": (0, 0)}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_no_sales_and_the_same_sales_again(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    rows = forecast_demand(spark, data_dir).collect()
    before = distinct_lines(Tables(spark, data_dir).order_lines).where(
        "is_approved and date_added >= timestamp_ntz'2018-05-06' and date_added < timestamp_ntz'2018-06-03'")
    again = {r.product_id: r.sold for r in before.groupBy("product_id").agg(F.sum("quantity").alias("sold")).collect()}
    error = sum(abs(r.forecast - r.actual) for r in rows)
    assert error < sum(abs(r.actual) for r in rows)
    assert error <= sum(abs(again.get(r.product_id, 0) - r.actual) for r in rows)
