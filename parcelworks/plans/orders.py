"""Order reports over one data folder: selection, totals, enrichment and checks.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame.  The
``*_SQL`` constants state the same results in plain SQL over the tables
registered as views under their own names; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.operators import catalog as cat
from parcelworks.operators import enrichment as enrich
from parcelworks.operators import orders as ops
from parcelworks.session import new_run_dir
from parcelworks.sinks.order_versions import OrderVersions, mark_orders
from parcelworks.sources.tables import Tables

LINE_COLUMNS = ["order_id", "line_no", "product_id", "option_id", "quantity", "amount", "date_added",
                "fulfilment_status", "is_approved", "is_exported", "is_sent", "is_dispatched"]

# Shared SQL pieces: distinct lines, physical products and qualifying lines.
_SQL_PHYSICAL = """
physical AS (
  SELECT CAST(entry_id AS VARCHAR) AS product_id FROM field_values WHERE field_id = 1675
  GROUP BY entry_id HAVING max(value) = 'no'),
dl AS (SELECT DISTINCT * FROM order_lines),
eligible AS (
  SELECT * FROM dl WHERE date_added > TIMESTAMP '2017-03-26 00:00:00'
    AND fulfilment_status = 'New order'
    AND product_id NOT IN ('shipping','discount','six-month','the-forecast','gift','none'))"""

_SQL_EXPORT_SELECTION = _SQL_PHYSICAL + """,
selected AS (
  SELECT order_id, max(date_added) AS last_added FROM eligible
  WHERE is_approved AND NOT is_exported AND NOT is_sent AND NOT is_dispatched
    AND product_id IN (SELECT product_id FROM physical)
  GROUP BY order_id)"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).order_lines


def _physical(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.physical_product_ids(Tables(spark, data_dir).field_values)


def eligible_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines that qualify for warehouse processing."""
    return ops.distinct_lines(ops.eligible_lines(_lines(spark, data_dir))).select(*LINE_COLUMNS)


ELIGIBLE_ORDER_LINES_SQL = "WITH " + _SQL_PHYSICAL + " SELECT * FROM eligible"


def physical_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines whose product is explicitly marked not digital."""
    lines = ops.physical_lines(_lines(spark, data_dir), _physical(spark, data_dir))
    return ops.distinct_lines(lines.select("order_id", "line_no", "product_id"))


PHYSICAL_ORDER_LINES_SQL = "WITH " + _SQL_PHYSICAL + """
SELECT DISTINCT order_id, line_no, product_id FROM dl
WHERE product_id IN (SELECT product_id FROM physical)"""


def orders_by_flags(spark: SparkSession, data_dir: str, approved: bool | None = True,
                    exported: bool | None = False, sent: bool | None = False,
                    dispatched: bool | None = False) -> DataFrame:
    """Orders with a qualifying physical line in the given lifecycle state."""
    return ops.select_orders(_lines(spark, data_dir), _physical(spark, data_dir),
                             approved, exported, sent, dispatched)


ORDERS_BY_FLAGS_SQL = "WITH " + _SQL_EXPORT_SELECTION + " SELECT * FROM selected"


def newest_orders(spark: SparkSession, data_dir: str, limit: int = ops.EXPORT_BATCH_LIMIT) -> DataFrame:
    """The capped export batch: the newest orders of the selection, ranked."""
    return ops.newest_orders(orders_by_flags(spark, data_dir), limit)


NEWEST_ORDERS_SQL = "WITH " + _SQL_EXPORT_SELECTION + """
SELECT * FROM (
  SELECT order_id, last_added,
         CAST(row_number() OVER (ORDER BY last_added DESC, order_id) AS INTEGER) AS rank
  FROM selected) WHERE rank <= 10"""


def export_cohort(spark: SparkSession, data_dir: str, lines: DataFrame | None = None) -> DataFrame:
    """Selected orders that have a header row, by the flags in ``lines`` (default: the order_lines table)."""
    t = Tables(spark, data_dir)
    chosen = ops.select_orders(t.order_lines if lines is None else lines, _physical(spark, data_dir))
    # Ids of headers look small on disk, but each task would hold all of them if they were broadcast.
    return chosen.join(t.order_headers.select("order_id").hint("merge"), on="order_id", how="left_semi")


def export_cohort_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line and the header fields of each order chosen for export."""
    t = Tables(spark, data_dir)
    cohort = export_cohort(spark, data_dir)
    lines = ops.cohort_lines(cohort, t.order_lines)
    headers = t.order_headers.select("order_id", "email", F.col("date_added").alias("header_date"))
    return lines.join(headers, on="order_id", how="inner").select(
        "order_id", "line_no", "product_id", "option_id", "quantity", "amount", "email", "header_date")


EXPORT_COHORT_LINES_SQL = "WITH " + _SQL_EXPORT_SELECTION + """
SELECT DISTINCT l.order_id, l.line_no, l.product_id, l.option_id, l.quantity, l.amount,
       h.email, h.date_added AS header_date
FROM dl l JOIN order_headers h ON h.order_id = l.order_id
WHERE l.order_id IN (SELECT order_id FROM selected)"""


def line_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct line as shipping, discount or merchandise (exact product id)."""
    lines = ops.distinct_lines(_lines(spark, data_dir), ["product_id"])
    return lines.select("order_id", "line_no", ops.line_kind().alias("kind"))


LINE_KINDS_SQL = """
SELECT DISTINCT order_id, line_no,
  CASE WHEN product_id = 'shipping' THEN 'shipping' WHEN product_id = 'discount' THEN 'discount'
       ELSE 'merchandise' END AS kind
FROM order_lines"""


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: merchandise total, first shipping charge, negated first discount, grand total."""
    return ops.order_totals(_lines(spark, data_dir))


_SQL_TOTALS = """
dl AS (SELECT DISTINCT * FROM order_lines),
firsts AS (
  SELECT order_id,
    arg_min_null(amount, line_no) FILTER (WHERE product_id = 'shipping') AS ship,
    arg_min_null(amount, line_no) FILTER (WHERE product_id = 'discount') AS disc,
    sum(coalesce(amount, 0)) FILTER (WHERE product_id NOT IN ('shipping','discount')) AS cart,
    count(*) FILTER (WHERE product_id NOT IN ('shipping','discount')) AS line_count
  FROM dl GROUP BY order_id),
totals AS (
  SELECT order_id, line_count,
    CAST(coalesce(cart, 0) AS DECIMAL(18,2)) AS cart_total,
    CAST(coalesce(ship, 0) AS DECIMAL(18,2)) AS shipping,
    CAST(-coalesce(disc, 0) AS DECIMAL(18,2)) AS discount,
    CAST(coalesce(cart, 0) + coalesce(ship, 0) - coalesce(disc, 0) AS DECIMAL(18,2)) AS order_total
  FROM firsts)"""

ORDER_TOTALS_SQL = "WITH " + _SQL_TOTALS + """
SELECT order_id, cart_total, shipping, discount, order_total FROM totals"""


def unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line: price per unit from the stored line total, half away from zero."""
    lines = ops.distinct_lines(_lines(spark, data_dir), ["quantity", "amount"])
    return lines.select("order_id", "line_no", ops.unit_price().alias("unit_price"))


UNIT_PRICES_SQL = """
SELECT DISTINCT order_id, line_no,
  CAST(CASE WHEN quantity = 0 THEN NULL
            ELSE round(CAST(amount AS DECIMAL(38,10)) / quantity, 2) END AS DECIMAL(18,2)) AS unit_price
FROM order_lines"""


def nested_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's merchandise lines as one list in line order."""
    return ops.nest_line_items(_lines(spark, data_dir))


NESTED_LINE_ITEMS_SQL = """
SELECT order_id,
  list({'line_no': line_no, 'product_id': product_id, 'option_id': option_id, 'quantity': quantity,
        'amount': amount} ORDER BY line_no) AS items
FROM (SELECT DISTINCT * FROM order_lines) WHERE product_id NOT IN ('shipping', 'discount')
GROUP BY order_id"""


def enriched_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchandise lines with title, SKU, barcode, attributes and shippability."""
    t = Tables(spark, data_dir)
    lines = ops.distinct_lines(t.order_lines).filter(ops.line_kind() == F.lit(ops.MERCHANDISE))
    return enrich.enrich_lines(lines, t.field_values, t.variants).select(
        "order_id", "line_no", "title", "is_shippable", "sku", "barcode", "attr1", "attr2",
        "attribute_summary")


_SQL_PRODUCT_FIELDS = """
pf AS (
  SELECT entry_id,
    max(value) FILTER (WHERE field_id = 75) AS name,
    max(value) FILTER (WHERE field_id = 1849) AS sku,
    max(value) FILTER (WHERE field_id = 1693) AS isbn,
    max(value) FILTER (WHERE field_id = 1675) AS is_digital,
    max(value) FILTER (WHERE field_id = 1191) AS is_pre_order
  FROM field_values GROUP BY entry_id)"""

ENRICHED_ORDER_LINES_SQL = "WITH " + _SQL_PRODUCT_FIELDS + """,
lv AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY option_id ORDER BY row_id DESC) AS rn
                      FROM variants) WHERE rn = 1),
l AS (SELECT DISTINCT * FROM order_lines WHERE product_id NOT IN ('shipping','discount')),
j AS (
  SELECT l.order_id, l.line_no, l.option_id, p.name, p.sku AS psku, p.isbn, p.is_digital, p.is_pre_order,
         v.sku AS vsku, v.ean, v.attr1, v.attr2, v.option_id IS NOT NULL AS found
  FROM l LEFT JOIN pf p ON CAST(p.entry_id AS VARCHAR) = l.product_id
         LEFT JOIN lv v ON v.option_id = l.option_id),
k AS (
  SELECT *, coalesce(option_id, '') IN ('', '0') AS noopt,
         CASE WHEN found THEN attr1 ELSE '' END AS a1, CASE WHEN found THEN attr2 ELSE '' END AS a2
  FROM j)
SELECT order_id, line_no, name AS title,
  NOT (coalesce(is_digital = 'yes', false) OR coalesce(is_pre_order = 'yes', false)) AS is_shippable,
  CASE WHEN noopt THEN psku ELSE vsku END AS sku,
  CASE WHEN NOT noopt AND coalesce(ean, '') NOT IN ('', '0') THEN ean
       WHEN coalesce(isbn, '') NOT IN ('', '0') THEN isbn ELSE '' END AS barcode,
  a1 AS attr1, a2 AS attr2,
  CASE WHEN coalesce(a1, '') IN ('', '0') THEN '' ELSE a1 || ' ' || coalesce(a2, '') END AS attribute_summary
FROM k"""


def export_order_totals(spark: SparkSession, data_dir: str, lines: DataFrame | None = None) -> DataFrame:
    """The export cohort with header date, email, merchandise count and totals."""
    t = Tables(spark, data_dir)
    lines = t.order_lines if lines is None else lines
    chosen = lines.join(export_cohort(spark, data_dir, lines), on="order_id", how="left_semi")
    totals = ops.distinct_lines(chosen, ops.TOTAL_COLUMNS).groupBy("order_id").agg(
        F.count(F.when(ops.line_kind() == F.lit(ops.MERCHANDISE), F.lit(1))).alias("line_count"),
        *ops.order_total_columns())
    headers = t.order_headers.select("order_id", F.col("date_added").alias("order_date"), "email")
    return totals.join(headers, on="order_id", how="inner").select(
        "order_id", "order_date", "email", "line_count", "cart_total", "shipping", "discount",
        "order_total")


EXPORT_ORDERS_SQL = "WITH " + _SQL_EXPORT_SELECTION + "," + _SQL_TOTALS.replace(
    "dl AS (SELECT DISTINCT * FROM order_lines),", "") + """
SELECT t.order_id, h.date_added AS order_date, h.email, t.line_count, t.cart_total, t.shipping,
       t.discount, t.order_total
FROM totals t JOIN order_headers h ON h.order_id = t.order_id
WHERE t.order_id IN (SELECT order_id FROM selected)"""


def mark_exported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the next order-lines version with the export cohort flagged exported."""
    versions = OrderVersions(spark, new_run_dir(spark, "mark_exported"))
    return mark_orders(versions, _lines(spark, data_dir), export_cohort(spark, data_dir), "is_exported")


MARK_EXPORTED_SQL = "WITH " + _SQL_EXPORT_SELECTION + """,
cohort AS (SELECT order_id FROM selected WHERE order_id IN (SELECT order_id FROM order_headers))
SELECT order_id, line_no, product_id, option_id, quantity, amount, date_added, fulfilment_status,
       is_approved, is_exported OR order_id IN (SELECT order_id FROM cohort) AS is_exported,
       is_sent, is_dispatched
FROM dl"""


def order_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing and delivery names and country names of each order header."""
    t = Tables(spark, data_dir)
    names = t.countries.select("country_code", "country_name")
    h = t.order_headers.select(
        "order_id", "email",
        ops.full_name(F.col("billing")).alias("billing_name"),
        F.when(F.col("delivery").isNotNull(), ops.full_name(F.col("delivery"))).alias("delivery_name"),
        F.col("billing.country").alias("_bc"), F.col("delivery.country").alias("_dc"))
    b = names.select(F.col("country_code").alias("_bc"), F.col("country_name").alias("billing_country_name"))
    d = names.select(F.col("country_code").alias("_dc"), F.col("country_name").alias("delivery_country_name"))
    return (h.join(b, on="_bc", how="left").join(d, on="_dc", how="left")
            .select("order_id", "email", "billing_name", "delivery_name", "billing_country_name",
                    "delivery_country_name"))


ORDER_CONTACTS_SQL = """
SELECT h.order_id, h.email,
  coalesce(h.billing.forenames, '') || ' ' || coalesce(h.billing.surname, '') AS billing_name,
  CASE WHEN h.delivery IS NULL THEN NULL
       ELSE coalesce(h.delivery.forenames, '') || ' ' || coalesce(h.delivery.surname, '') END AS delivery_name,
  b.country_name AS billing_country_name, d.country_name AS delivery_country_name
FROM order_headers h
LEFT JOIN countries b ON b.country_code = h.billing.country
LEFT JOIN countries d ON d.country_code = h.delivery.country"""


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with lines but no header, or a header but no lines."""
    t = Tables(spark, data_dir)
    per_order = ops.distinct_lines(t.order_lines, []).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"))
    headers = t.order_headers.select("order_id", F.lit(True).alias("_has_header"))
    joined = per_order.join(headers, on="order_id", how="full_outer")
    return joined.filter(F.col("lines").isNull() | F.col("_has_header").isNull()).select(
        "order_id",
        F.when(F.col("lines").isNull(), F.lit("header_only")).otherwise(F.lit("lines_only")).alias("side"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"))


ORPHAN_ORDERS_SQL = """
WITH l AS (SELECT order_id, count(*) AS n FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id)
SELECT order_id, 'lines_only' AS side, n AS lines FROM l
WHERE order_id NOT IN (SELECT order_id FROM order_headers)
UNION ALL
SELECT order_id, 'header_only', 0 FROM order_headers WHERE order_id NOT IN (SELECT order_id FROM l)"""


def flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose lines disagree on flags or whose flags skip a lifecycle step."""
    lines = ops.distinct_lines(_lines(spark, data_dir), list(ops.FLAG_COLUMNS))
    mixed = F.lit(False)
    for c in ops.FLAG_COLUMNS:
        mixed = mixed | (F.max(c) != F.min(c))
    skipped = F.max((F.col("is_exported") & ~F.col("is_approved"))
                    | (F.col("is_sent") & ~F.col("is_exported"))
                    | (F.col("is_dispatched") & ~F.col("is_sent")))
    out = lines.groupBy("order_id").agg(mixed.alias("mixed_flags"), skipped.alias("out_of_sequence"))
    return out.filter(F.col("mixed_flags") | F.col("out_of_sequence"))


FLAG_ANOMALIES_SQL = """
SELECT * FROM (
  SELECT order_id,
    (count(DISTINCT is_approved) > 1 OR count(DISTINCT is_exported) > 1
     OR count(DISTINCT is_sent) > 1 OR count(DISTINCT is_dispatched) > 1) AS mixed_flags,
    bool_or((is_exported AND NOT is_approved) OR (is_sent AND NOT is_exported)
            OR (is_dispatched AND NOT is_sent)) AS out_of_sequence
  FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id)
WHERE mixed_flags OR out_of_sequence"""


def order_lifecycle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and lines per combination of the four order-level flags."""
    lines = ops.distinct_lines(_lines(spark, data_dir), list(ops.FLAG_COLUMNS))
    per_order = lines.groupBy("order_id").agg(
        F.max("is_approved").alias("approved"), F.max("is_exported").alias("exported"),
        F.max("is_sent").alias("sent"), F.max("is_dispatched").alias("dispatched"),
        F.count(F.lit(1)).alias("_lines"))
    return per_order.groupBy("approved", "exported", "sent", "dispatched").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("_lines").cast("bigint").alias("lines"))


ORDER_LIFECYCLE_COUNTS_SQL = """
SELECT approved, exported, sent, dispatched, count(*) AS orders, CAST(sum(n) AS BIGINT) AS lines
FROM (SELECT order_id, bool_or(is_approved) AS approved, bool_or(is_exported) AS exported,
             bool_or(is_sent) AS sent, bool_or(is_dispatched) AS dispatched, count(*) AS n
      FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id)
GROUP BY ALL"""
