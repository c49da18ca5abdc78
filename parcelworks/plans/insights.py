"""Monitoring reports built from the same tables: revenue, stock movement, demand, coverage.

Each function takes ``(spark, data_dir)``; ``*_SQL`` constants restate the
results in SQL for tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelworks.functions.text import zoneless
from parcelworks.operators import catalog as cat
from parcelworks.operators import orders as ops
from parcelworks.operators.enrichment import enrich_lines
from parcelworks.operators.inventory import waiting_order_lines
from parcelworks.plans.feeds import _SQL_TRACKING, _sql_field, sql_feed
from parcelworks.plans.inventory import _SQL_PENDING
from parcelworks.plans.orders import _SQL_EXPORT_SELECTION, _SQL_TOTALS
from parcelworks.plans.shipping import _SQL_PER_TIER, quoted_shipments
from parcelworks.sources import feeds
from parcelworks.sources.tables import Tables


def order_value_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and their merchandise, shipping, discount and grand totals per order month.

    An order's month is that of its earliest line.
    """
    lines = Tables(spark, data_dir).order_lines
    per_order = ops.distinct_lines(lines, ["product_id", "amount", "date_added"]).groupBy("order_id").agg(
        F.min("date_added").alias("_first"), *ops.order_total_columns())
    return per_order.groupBy(F.date_format("_first", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("cart_total").alias("merchandise"), F.sum("shipping").alias("shipping"),
        F.sum("discount").alias("discount"), F.sum("order_total").alias("order_total"))


ORDER_VALUE_BY_MONTH_SQL = """
WITH dl AS (SELECT DISTINCT * FROM order_lines),
o AS (SELECT order_id, min(date_added) AS first_added,
        coalesce(sum(coalesce(amount, 0)) FILTER (WHERE product_id NOT IN ('shipping', 'discount')), 0) AS cart,
        coalesce(arg_min_null(amount, line_no) FILTER (WHERE product_id = 'shipping'), 0) AS ship,
        -coalesce(arg_min_null(amount, line_no) FILTER (WHERE product_id = 'discount'), 0) AS disc
      FROM dl GROUP BY order_id)
SELECT strftime(first_added, '%Y-%m') AS month, count(*) AS orders, sum(cart) AS merchandise,
       sum(ship) AS shipping, sum(disc) AS discount, sum(cart + ship + disc) AS order_total
FROM o GROUP BY 1"""


def stock_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse stock per SKU in the two newest snapshots and how it moved.

    status: 'new' (only in the newest), 'gone' (only in the previous),
    'changed' or 'same'; change is newest minus previous when both are known.
    """
    stock = feeds.files_like(Tables(spark, data_dir).feed_lines, feeds.STOCK_PREFIX)
    names = stock.select("file_name").distinct()
    # One row per snapshot file: a small list, ranked newest first.
    ranked = names.withColumn("_rank", F.dense_rank().over(Window.orderBy(F.col("file_name").desc())))
    newest_two = ranked.filter(F.col("_rank") <= 2)
    chosen = stock.join(F.broadcast(newest_two.select("file_name")), on="file_name", how="left_semi")
    rows = feeds.stock_rows(chosen).join(F.broadcast(newest_two), on="file_name", how="inner")
    rows = rows.filter(F.col("sku").isNotNull())
    per_file = rows.groupBy("sku", "_rank").agg(
        F.max_by("warehouse_stock", "line_no").alias("stock"))
    wide = per_file.groupBy("sku").agg(
        F.max(F.when(F.col("_rank") == 2, F.lit(True))).alias("_in_previous"),
        F.max(F.when(F.col("_rank") == 1, F.lit(True))).alias("_in_newest"),
        F.max(F.when(F.col("_rank") == 2, F.col("stock"))).alias("previous_stock"),
        F.max(F.when(F.col("_rank") == 1, F.col("stock"))).alias("newest_stock"))
    status = (F.when(F.col("_in_previous").isNull(), F.lit("new"))
              .when(F.col("_in_newest").isNull(), F.lit("gone"))
              .when(F.col("previous_stock").eqNullSafe(F.col("newest_stock")), F.lit("same"))
              .otherwise(F.lit("changed")))
    return wide.select("sku", "previous_stock", "newest_stock",
                       (F.col("newest_stock") - F.col("previous_stock")).alias("change"),
                       status.alias("status"))


STOCK_SNAPSHOT_CHANGES_SQL = "WITH " + sql_feed(
    "file_name IN (SELECT DISTINCT file_name FROM feed_lines WHERE starts_with(file_name, 'stock/ProductStock_') "
    "AND ends_with(file_name, '.csv') ORDER BY file_name DESC LIMIT 2)") + f""",
ranks AS (SELECT file_name, dense_rank() OVER (ORDER BY file_name DESC) AS r FROM (SELECT DISTINCT file_name FROM f)),
st AS (SELECT u.file_name, line_no, {_sql_field('Product Code')} AS sku,
              CASE WHEN regexp_matches({_sql_field('Available Stock')}, '^[+-]?[0-9]+$')
                   THEN TRY_CAST({_sql_field('Available Stock')} AS BIGINT) END AS stock FROM u),
pf AS (SELECT sku, r, arg_max_null(stock, line_no) AS stock FROM st JOIN ranks USING (file_name)
       WHERE sku IS NOT NULL GROUP BY sku, r),
w AS (SELECT sku, bool_or(r = 2) AS inp, bool_or(r = 1) AS inn,
             max(stock) FILTER (WHERE r = 2) AS previous_stock, max(stock) FILTER (WHERE r = 1) AS newest_stock
      FROM pf GROUP BY sku)
SELECT sku, previous_stock, newest_stock, newest_stock - previous_stock AS change,
  CASE WHEN NOT inp THEN 'new' WHEN NOT inn THEN 'gone'
       WHEN previous_stock IS NOT DISTINCT FROM newest_stock THEN 'same' ELSE 'changed' END AS status
FROM w"""


def pending_quantities_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending quantity per SKU: a variant line counts for its variant's SKU only.

    Same waiting orders as ``pending_quantities``; a line's SKU is the
    product's when it has no option (blank option id), else its variant's
    (newest row of that option id).  Lines without a SKU are grouped under
    NULL.
    """
    t = Tables(spark, data_dir)
    lines = waiting_order_lines(t.order_lines, cat.physical_product_ids(t.field_values), ["product_id", "option_id", "quantity"])
    goods = (lines.filter(~F.col("product_id").isin(ops.SHIPPING, ops.DISCOUNT))
             .groupBy("product_id", "option_id").agg(F.sum("quantity").alias("quantity")))
    named = enrich_lines(goods, t.field_values, t.variants, spread="product_id")
    return named.groupBy("sku").agg(F.sum("quantity").alias("quantity"))


PENDING_QUANTITIES_BY_SKU_SQL = "WITH " + _SQL_PENDING + """,
g AS (SELECT * FROM dl WHERE order_id IN (SELECT order_id FROM waiting)
      AND product_id NOT IN ('shipping', 'discount')),
ps AS (SELECT CAST(entry_id AS VARCHAR) AS product_id, max(value) AS sku FROM field_values
       WHERE field_id = 1849 GROUP BY entry_id),
vs AS (SELECT option_id, arg_max_null(sku, row_id) AS sku FROM variants GROUP BY option_id)
SELECT CASE WHEN coalesce(g.option_id, '') IN ('', '0') THEN ps.sku ELSE vs.sku END AS sku,
       sum(g.quantity) AS quantity
FROM g LEFT JOIN ps USING (product_id) LEFT JOIN vs ON vs.option_id = g.option_id
GROUP BY 1"""


def quote_coverage_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per destination zone: shipments, how many got a quote, and the range of lowest prices."""
    t = Tables(spark, data_dir)
    quoted = quoted_shipments(t).select("zone", F.get("quotes", F.lit(0))["price"].alias("price"))
    return quoted.groupBy("zone").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count("price").alias("quoted"),
        F.count(F.when(F.col("price").isNull(), F.lit(1))).alias("unquoted"),
        F.min("price").alias("min_lowest_price"), F.max("price").alias("max_lowest_price"))


QUOTE_COVERAGE_BY_ZONE_SQL = "WITH " + _SQL_PER_TIER + """
SELECT z.zone, count(*) AS shipments, count(q.price) AS quoted, count(*) - count(q.price) AS unquoted,
       min(q.price) AS min_lowest_price, max(q.price) AS max_lowest_price
FROM zoned z LEFT JOIN (SELECT * FROM quotes WHERE rank = 1) q USING (shipment_id)
GROUP BY z.zone"""


def stock_history_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse stock per SKU in every stock snapshot received, dated by the snapshot."""
    stock = feeds.files_like(Tables(spark, data_dir).feed_lines, feeds.STOCK_PREFIX)
    rows = feeds.stock_rows(stock).filter(F.col("sku").isNotNull())
    per_file = rows.groupBy("file_name", "sku").agg(F.max_by("warehouse_stock", "line_no").alias("warehouse_stock"))
    day = F.try_to_date(F.regexp_extract("file_name", r"([0-9]{8})\.csv\z", 1), "yyyyMMdd")
    return per_file.select("sku", day.alias("snapshot_date"), "file_name", "warehouse_stock")


STOCK_HISTORY_BY_SKU_SQL = "WITH " + sql_feed(
    "starts_with(file_name, 'stock/ProductStock_') AND ends_with(file_name, '.csv')") + f""",
st AS (SELECT u.file_name, line_no, {_sql_field('Product Code')} AS sku,
              CASE WHEN regexp_matches({_sql_field('Available Stock')}, '^[+-]?[0-9]+$')
                   THEN TRY_CAST({_sql_field('Available Stock')} AS BIGINT) END AS stock FROM u)
SELECT sku, CAST(try_strptime(regexp_extract(file_name, '([0-9]{{8}})[.]csv$', 1), '%Y%m%d') AS DATE) AS snapshot_date,
       file_name, arg_max_null(stock, line_no) AS warehouse_stock
FROM st WHERE sku IS NOT NULL GROUP BY sku, file_name"""


def repeat_dispatch_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders named by more than one tracking row, to catch double shipments.

    rows and files count the tracking rows and files naming the order;
    known says whether the order exists in the order lines.
    """
    t = Tables(spark, data_dir)
    refs = feeds.tracking_rows(t.feed_lines).filter(F.col("client_reference").isNotNull())
    per_ref = refs.groupBy(F.col("client_reference").alias("order_id")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("file_name").alias("files"),
        F.min("file_name").alias("first_file"), F.max("file_name").alias("last_file"))
    repeated = per_ref.filter(F.col("rows") > 1)
    known = t.order_lines.select("order_id").distinct().withColumn("known", F.lit(True))
    return repeated.join(known, on="order_id", how="left").select(
        "order_id", "rows", "files", "first_file", "last_file",
        F.coalesce(F.col("known"), F.lit(False)).alias("known"))


REPEAT_DISPATCH_REFERENCES_SQL = "WITH " + _SQL_TRACKING + """
SELECT client_reference AS order_id, count(*) AS rows, count(DISTINCT file_name) AS files,
       min(file_name) AS first_file, max(file_name) AS last_file,
       client_reference IN (SELECT order_id FROM order_lines) AS known
FROM tr WHERE client_reference IS NOT NULL GROUP BY client_reference HAVING count(*) > 1"""


def late_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of exported orders that are not flagged exported themselves.

    The export flags every line an order has at the time, so such a line was
    added after the export and is missing from the warehouse document.
    """
    lines = ops.distinct_lines(Tables(spark, data_dir).order_lines,
                               ["product_id", "quantity", "amount", "date_added", "is_exported"])
    exported = lines.groupBy("order_id").agg(F.max("is_exported").alias("_exported")).filter("_exported")
    return (lines.join(exported.select("order_id"), on="order_id", how="left_semi")
            .filter(~F.col("is_exported"))
            .select("order_id", "line_no", "product_id", "quantity", "amount", "date_added"))


LATE_ORDER_LINES_SQL = """
WITH dl AS (SELECT DISTINCT * FROM order_lines)
SELECT order_id, line_no, product_id, quantity, amount, date_added FROM dl
WHERE NOT is_exported AND order_id IN (SELECT order_id FROM dl GROUP BY order_id HAVING bool_or(is_exported))"""

# Moment the export backlog is measured at, and its age bands in days.
BACKLOG_AS_OF = dt.datetime(2018, 7, 1)
BACKLOG_BANDS = ((0, 1, "0-1 days"), (2, 7, "2-7 days"), (8, 30, "8-30 days"), (31, None, "31+ days"))


def export_backlog_age(spark: SparkSession, data_dir: str, as_of: dt.datetime = BACKLOG_AS_OF) -> DataFrame:
    """Approved, unexported orders with a physical item, by days since their latest qualifying line."""
    t = Tables(spark, data_dir)
    waiting = ops.select_orders(t.order_lines, cat.physical_product_ids(t.field_values))
    age = F.datediff(F.to_date(zoneless(as_of)), F.to_date("last_added"))
    band = None
    for low, high, name in BACKLOG_BANDS:
        cond = (age >= low) if high is None else age.between(low, high)
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    band = band.otherwise(F.lit("future"))
    return waiting.groupBy(band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("orders"), F.min("last_added").alias("oldest"),
        F.max("last_added").alias("newest"))


EXPORT_BACKLOG_AGE_SQL = "WITH " + _SQL_EXPORT_SELECTION + """,
aged AS (SELECT *, date_diff('day', CAST(last_added AS DATE), DATE '2018-07-01') AS age FROM selected)
SELECT CASE WHEN age BETWEEN 0 AND 1 THEN '0-1 days' WHEN age BETWEEN 2 AND 7 THEN '2-7 days'
            WHEN age BETWEEN 8 AND 30 THEN '8-30 days' WHEN age >= 31 THEN '31+ days' ELSE 'future' END AS age_band,
       count(*) AS orders, min(last_added) AS oldest, max(last_added) AS newest
FROM aged GROUP BY 1"""


def dispatch_without_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders a tracking file names that were never flagged exported or sent.

    Such orders left the warehouse without passing through an export batch.
    first_file is the earliest tracking file naming the order.
    """
    t = Tables(spark, data_dir)
    refs = feeds.tracking_rows(t.feed_lines).filter(F.col("client_reference").isNotNull())
    first = refs.groupBy(F.col("client_reference").alias("order_id")).agg(F.min("file_name").alias("first_file"))
    flags = ops.distinct_lines(t.order_lines, ["is_exported", "is_sent", "is_dispatched"]).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.max("is_exported").alias("_exported"),
        F.max("is_sent").alias("_sent"), F.max("is_dispatched").alias("dispatched_flag"))
    never = flags.filter(~F.col("_exported") & ~F.col("_sent"))
    return first.join(never, on="order_id", how="inner").select(
        "order_id", "first_file", "lines", "dispatched_flag")


DISPATCH_WITHOUT_EXPORT_SQL = "WITH " + _SQL_TRACKING + """,
ff AS (SELECT client_reference AS order_id, min(file_name) AS first_file FROM tr
       WHERE client_reference IS NOT NULL GROUP BY 1),
fl AS (SELECT order_id, count(*) AS lines, bool_or(is_exported) AS ex, bool_or(is_sent) AS se,
              bool_or(is_dispatched) AS dispatched_flag FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1)
SELECT ff.order_id, ff.first_file, fl.lines, fl.dispatched_flag FROM ff JOIN fl USING (order_id)
WHERE NOT fl.ex AND NOT fl.se"""


def shipping_charge_vs_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order with shipments: shipping charged against the cheapest quote for them.

    charged is the order's first shipping charge (0 without one); cheapest
    is the lowest first-ranked option over the shipments invoiced to the
    order (0 when free shipping applies), NULL when none could be quoted;
    difference is charged minus cheapest.
    """
    t = Tables(spark, data_dir)
    per_order = (quoted_shipments(t).select(F.col("options.invoice_number").alias("order_id"),
                                            F.get("quotes", F.lit(0))["price"].alias("price"))
                 .filter(F.col("order_id").isNotNull())
                 .groupBy("order_id").agg(F.count(F.lit(1)).alias("shipments"),
                                          F.min("price").alias("cheapest")))
    charged = ops.order_totals(t.order_lines).select("order_id", F.col("shipping").alias("charged"))
    return per_order.join(charged, on="order_id", how="inner").select(
        "order_id", "shipments", "charged", "cheapest",
        (F.col("charged") - F.col("cheapest")).alias("difference"))


SHIPPING_CHARGE_VS_QUOTE_SQL = "WITH " + _SQL_PER_TIER + "," + _SQL_TOTALS + """,
so AS (SELECT s.options.invoice_number AS order_id, count(*) AS shipments, min(q.price) AS cheapest
       FROM shipments s LEFT JOIN (SELECT * FROM quotes WHERE rank = 1) q USING (shipment_id)
       WHERE s.options.invoice_number IS NOT NULL GROUP BY 1)
SELECT so.order_id, so.shipments, t.shipping AS charged, so.cheapest, t.shipping - so.cheapest AS difference
FROM so JOIN totals t USING (order_id)"""
