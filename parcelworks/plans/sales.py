"""Reports on buyers and demand: who buys, what sells together and what will sell.

Each function takes ``(spark, data_dir)``; ``*_SQL`` constants restate the
results in SQL for tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.operators import orders as ops
from parcelworks.operators import sales
from parcelworks.plans.orders import _SQL_TOTALS
from parcelworks.session import ensure_lineage_dir, new_run_dir
from parcelworks.sinks.snapshots import publish_version
from parcelworks.sources.tables import Tables

FORECAST_FROM = dt.datetime(2018, 6, 3)


def identify_customers_job(tables: Tables, out_dir: str) -> DataFrame:
    """Write the customer of each order as ``order_customers`` under ``out_dir``; return what each customer bought."""
    ensure_lineage_dir(tables.spark)
    customers = publish_version(sales.order_customers(tables.contact_points), out_dir, "order_customers")
    tasks = ops.task_count(tables.order_lines)
    bought = ops.distinct_lines(tables.order_lines, [*ops.TOTAL_COLUMNS, "date_added"], tasks).groupBy("order_id").agg(
        F.min("date_added").alias("ordered"), *ops.order_total_columns())
    return ops.place_by_order(customers, tasks).join(bought, "order_id", "left").groupBy("customer_id").agg(
        F.count("*").alias("orders"),
        F.coalesce(F.sum("order_total"), F.lit(0)).cast("decimal(18,2)").alias("spent"),
        F.min("ordered").alias("first_order"), F.max("ordered").alias("last_order"))


def identify_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returning customers, recognised by shared contact details, with their orders and spending."""
    return identify_customers_job(Tables(spark, data_dir), new_run_dir(spark, "identify_customers"))


IDENTIFY_CUSTOMERS_SQL = "WITH RECURSIVE " + _SQL_TOTALS + r""",
contact AS (
  SELECT DISTINCT order_id, kind, CASE kind WHEN 'email' THEN lower(trim(value, E' \t\r\n'))
                                            ELSE regexp_replace(value, '[^0-9]', '', 'g') END AS k
  FROM contact_points WHERE (kind = 'email' AND contains(value, '@'))
    OR (kind = 'phone' AND length(regexp_replace(value, '[^0-9]', '', 'g')) >= 7)),
link AS (SELECT DISTINCT x.order_id AS a, y.order_id AS b FROM contact x JOIN contact y USING (kind, k)),
reach AS (SELECT DISTINCT order_id AS a, order_id AS b FROM contact_points
          UNION SELECT reach.a, link.b FROM reach JOIN link ON reach.b = link.a),
customer_of AS (SELECT a AS order_id, min(b) AS customer_id FROM reach GROUP BY a),
placed AS (SELECT order_id, min(date_added) AS ordered FROM order_lines GROUP BY order_id)
SELECT customer_id, count(*) AS orders, CAST(coalesce(sum(order_total), 0) AS DECIMAL(18,2)) AS spent,
       min(ordered) AS first_order, max(ordered) AS last_order
FROM customer_of LEFT JOIN totals USING (order_id) LEFT JOIN placed USING (order_id) GROUP BY customer_id"""


def related_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, up to five others that past orders hold together with it."""
    ensure_lineage_dir(spark)
    return sales.related_products(Tables(spark, data_dir).order_lines)


RELATED_PRODUCTS_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE quantity > 0
  AND product_id NOT IN ('shipping', 'discount', 'six-month', 'the-forecast', 'gift', 'none')),
n AS (SELECT product_id, count(*) AS orders FROM held GROUP BY product_id),
pair AS (SELECT x.product_id, y.product_id AS other_id, count(*) AS together
         FROM held x JOIN held y ON x.order_id = y.order_id AND x.product_id <> y.product_id
         GROUP BY ALL HAVING count(*) >= 3),
scored AS (SELECT pair.*, together * together / (n.orders * o.orders) AS score
           FROM pair JOIN n USING (product_id) JOIN n o ON o.product_id = other_id)
SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY score DESC, together DESC, other_id) AS rank
FROM scored QUALIFY rank <= 5"""


def forecast_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected sales of each product in the four weeks from 3 June 2018, beside the real ones."""
    return sales.forecast_demand(Tables(spark, data_dir).order_lines, FORECAST_FROM)


FORECAST_DEMAND_SQL = """
WITH sale AS (
  SELECT product_id, quantity, -- 0: the forecast's four weeks, 1: the four before them, and so on
         (epoch_us(TIMESTAMP '2018-07-01') - epoch_us(date_added) - 1) // (28 * 86400000000) AS period
  FROM (SELECT DISTINCT * FROM order_lines) WHERE is_approved AND date_added < TIMESTAMP '2018-07-01'
    AND product_id NOT IN ('shipping', 'discount', 'six-month', 'the-forecast', 'gift', 'none')),
product AS (SELECT product_id, max(period) AS oldest, coalesce(sum(quantity) FILTER (WHERE period = 0), 0) AS actual
            FROM sale GROUP BY product_id HAVING max(period) > 0),
past AS (SELECT p.product_id, actual, number, coalesce(sum(quantity), 0) AS sold
         FROM product p JOIN range(1, 13) r(number) ON number <= oldest
         LEFT JOIN sale ON sale.product_id = p.product_id AND period = number GROUP BY ALL)
SELECT product_id, greatest(quantile_cont(CAST(sold AS DOUBLE), 0.5), 0.0) AS forecast, any_value(actual) AS actual
FROM past GROUP BY product_id"""
