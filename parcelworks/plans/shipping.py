"""Shipping reports: zones, rate card, matching bands, quotes and choices.

Each function takes ``(spark, data_dir)``; ``*_SQL`` constants restate the
results in SQL for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.operators import catalog as cat
from parcelworks.operators import orders as ops
from parcelworks.operators import shipping as ship
from parcelworks.operators.enrichment import is_shippable
from parcelworks.functions.text import plain_decimal
from parcelworks.plans.orders import EXPORT_ORDERS_SQL, export_cohort
from parcelworks.session import new_run_dir
from parcelworks.sources.tables import SCHEMAS, Tables

# Tier a customer picks when no choice is given.
DEFAULT_CHOICE = "express"

# Sender written on a request unless the caller gives another.
SENDER = {"company": "Web store", "street1": None, "street2": None, "city": None, "country": "GB", "zip": None,
          "phone": None}


def shipment_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shipment's destination country and its shipping zone."""
    t = Tables(spark, data_dir)
    return ship.shipment_zones(t.shipments, t.countries).select("shipment_id", "country", "zone")


_SQL_ZONES = """
zoned AS (SELECT s.shipment_id, s.to_address.country AS country, c.zone, s.parcel.weight AS weight,
                 s.free_shipping
          FROM shipments s LEFT JOIN countries c ON c.country_code = s.to_address.country)"""

SHIPMENT_ZONES_SQL = "WITH " + _SQL_ZONES + " SELECT shipment_id, country, zone FROM zoned"


def rate_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete rate card: zone, tier, band, price and delivery text."""
    t = Tables(spark, data_dir)
    return ship.rate_card(t.rates, t.rate_labels)


_SQL_CARD = """
card AS (SELECT r.rate_id, r.zone, t.name AS tier, r.max_weight, r.price, e.name AS delivery
         FROM rates r JOIN rate_labels t ON t.label_id = r.tier_id AND t.section = 'shipping-tiers'
         JOIN rate_labels e ON e.label_id = r.estimate_id AND e.section = 'shipping-delivery-estimates')"""

RATE_CARD_SQL = "WITH " + _SQL_CARD + " SELECT * FROM card"


def _rated(t: Tables) -> DataFrame:
    return ship.rate_shipments(ship.shipment_zones(t.shipments, t.countries), ship.rate_card(t.rates, t.rate_labels))


def matching_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rate-card band of the same zone that can carry each parcel."""
    t = Tables(spark, data_dir)
    zoned = ship.shipment_zones(t.shipments, t.countries)
    return ship.matching_rates(zoned, ship.rate_card(t.rates, t.rate_labels)).select(
        "shipment_id", "rate_id", "tier", "max_weight", "price", "delivery")


_SQL_MATCH = _SQL_ZONES + "," + _SQL_CARD + """,
m AS (SELECT z.shipment_id, z.free_shipping, c.* EXCLUDE (zone) FROM zoned z JOIN card c
      ON c.zone = z.zone AND z.weight <= c.max_weight WHERE z.zone <> '')"""

MATCHING_RATES_SQL = "WITH " + _SQL_MATCH + """
SELECT shipment_id, rate_id, tier, max_weight, price, delivery FROM m"""


def rate_per_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shipment and tier: the tightest band that fits."""
    return ship.rate_per_tier(_rated(Tables(spark, data_dir)))


_SQL_PER_TIER = _SQL_MATCH + """,
pt AS (SELECT * FROM (SELECT m.*, lower(tier) AS tier_key,
                        row_number() OVER (PARTITION BY shipment_id, lower(tier)
                                           ORDER BY max_weight, price, rate_id) AS rn FROM m) WHERE rn = 1),
cheap AS (SELECT shipment_id, arg_min_null(delivery, (price, tier_key)) AS delivery FROM pt GROUP BY 1),
freeq AS (SELECT DISTINCT z.shipment_id FROM zoned z WHERE z.free_shipping
          AND z.shipment_id IN (SELECT shipment_id FROM pt)),
opts AS (
  SELECT shipment_id, tier_key, tier, max_weight, price, delivery, 1 AS pri FROM pt
  WHERE NOT (tier_key = 'free' AND shipment_id IN (SELECT shipment_id FROM freeq))
  UNION ALL
  SELECT f.shipment_id, 'free', 'Free Shipping', NULL, 0.00, c.delivery, 0
  FROM freeq f JOIN cheap c USING (shipment_id)),
quotes AS (SELECT shipment_id, tier_key, tier, max_weight, CAST(price AS DECIMAL(18,2)) AS price, delivery,
                  CAST(row_number() OVER (PARTITION BY shipment_id ORDER BY pri, price, tier_key) AS INTEGER)
                    AS rank FROM opts)"""

RATE_PER_TIER_SQL = "WITH " + _SQL_PER_TIER + """
SELECT shipment_id, tier_key, rate_id, tier, max_weight, price, delivery FROM pt"""


def quoted_shipments(t: Tables) -> DataFrame:
    """Every shipment with its zone and its ranked options as the array ``quotes``."""
    return ship.rank_rates(_rated(t))


def quoted_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked shipping options per shipment: one per tier, plus free shipping when asked."""
    return ship.quote_rows(quoted_shipments(Tables(spark, data_dir)))


def quote_shipments_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write every shipment's options, its lowest option, and the shipments without a rate.

    The shipments are quoted once (``shipments``); the three results are taken from
    that.  Returns the options as written.
    """
    quoted_shipments(Tables(spark, data_dir)).select("shipment_id", "zone", "tier_rates", "quotes").write.parquet(
        f"{out_dir}/shipments")
    quoted = spark.read.parquet(f"{out_dir}/shipments")
    for name, part in (("quotes", ship.quote_rows(quoted)), ("lowest", ship.lowest_rate(quoted)),
                       ("unrated", ship.unrated_shipments(quoted))):
        part.write.parquet(f"{out_dir}/{name}")
    return spark.read.parquet(f"{out_dir}/quotes")


def quote_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quote job and return the ranked options per shipment."""
    return quote_shipments_job(spark, data_dir, new_run_dir(spark, "quote_shipments"))


QUOTE_SHIPMENTS_SQL = "WITH " + _SQL_PER_TIER + " SELECT * FROM quotes"


def lowest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each quotable shipment's first-ranked option."""
    return ship.lowest_rate(quoted_shipments(Tables(spark, data_dir)))


LOWEST_RATES_SQL = "WITH " + _SQL_PER_TIER + """
SELECT shipment_id, tier_key, tier, price, delivery FROM quotes WHERE rank = 1"""


def rate_option_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shipment's options as one map keyed by lower-cased tier."""
    return ship.rate_options(quoted_shipments(Tables(spark, data_dir)))


RATE_OPTION_MAPS_SQL = "WITH " + _SQL_PER_TIER + """
SELECT shipment_id, map_from_entries(list((tier_key, {'tier': tier, 'max_weight': max_weight,
  'price': price, 'delivery': delivery}))) AS options FROM quotes GROUP BY shipment_id"""


def unrated_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipments no rate fits, with the carrier error text."""
    return ship.unrated_shipments(_rated(Tables(spark, data_dir)))


UNRATED_SHIPMENTS_SQL = "WITH " + _SQL_MATCH + """
SELECT shipment_id, zone, 'No rates found for the supplied shipment' AS error FROM zoned
WHERE shipment_id NOT IN (SELECT shipment_id FROM m)"""


def chosen_rates(spark: SparkSession, data_dir: str, choice: str = DEFAULT_CHOICE) -> DataFrame:
    """Each shipment with its quoted option for the customer's chosen tier, or nothing."""
    return ship.choose_rate(quoted_shipments(Tables(spark, data_dir)), choice)


CHOSEN_RATES_SQL = "WITH " + _SQL_PER_TIER + """
SELECT s.shipment_id, q.tier, q.price, q.delivery FROM shipments s
LEFT JOIN quotes q ON q.shipment_id = s.shipment_id AND q.tier_key = 'express'"""


def parse_shipment_requests(requests: DataFrame) -> DataFrame:
    """Typed shipment records from a ``json`` text column of shipment requests."""
    parsed = requests.select(F.from_json(F.col("json"), SCHEMAS["shipments"]).alias("s"))
    return parsed.select("s.*")


def order_weights(t: Tables, cohort: DataFrame) -> DataFrame:
    """``order_id, weight_grams``: what the shippable goods of each order of ``cohort`` weigh."""
    fields = {name: cat.PRODUCT_TEXT_FIELDS[name] for name in ("is_digital", "is_pre_order", "weight")}
    products = cat.assemble_entities(t.field_values, fields, {}, None, "product_id").select(
        F.col("product_id").cast("string").alias("product_id"),
        is_shippable("is_digital", "is_pre_order").alias("_ships"), plain_decimal("weight", 18, 9).alias("_kg"))
    lines = t.order_lines.join(cohort.select("order_id"), on="order_id", how="left_semi")
    goods = ops.distinct_lines(lines, ["product_id", "quantity"]).filter(F.col("quantity") > 0)
    grams = F.col("quantity").cast("decimal(15,0)") * F.col("_kg") * 1000
    return (goods.join(products.filter("_ships"), on="product_id", how="inner").groupBy("order_id")
            .agg(F.round(F.sum(grams), 3).cast("decimal(18,3)").alias("weight_grams")))


def prepare_shipments_job(spark: SparkSession, data_dir: str, out_dir: str, sender: dict | None = None) -> DataFrame:
    """Write a shipment request for every order due for export and quote the requests as written."""
    t = Tables(spark, data_dir)
    cohort = export_cohort(spark, data_dir)
    headers = t.order_headers.join(cohort.select("order_id"), on="order_id", how="left_semi")
    address = F.struct(*(F.lit(value).cast("string").alias(name) for name, value in (sender or SENDER).items()))
    ship.order_requests(headers, order_weights(t, cohort), address).write.parquet(f"{out_dir}/requests")
    return ship.cheapest_rates(spark.read.parquet(f"{out_dir}/requests"), t.countries,
                               ship.rate_card(t.rates, t.rate_labels))


def prepare_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order due for export as a shipment with its weight and cheapest rate."""
    return prepare_shipments_job(spark, data_dir, new_run_dir(spark, "prepare_shipments"))


PREPARE_SHIPMENTS_SQL = "WITH due AS (" + EXPORT_ORDERS_SQL + """),
p AS (SELECT CAST(entry_id AS VARCHAR) AS product_id, max(value) FILTER (WHERE field_id = 815) AS kg,
        coalesce(max(value) FILTER (WHERE field_id = 1675) = 'yes', false)
          OR coalesce(max(value) FILTER (WHERE field_id = 1191) = 'yes', false) AS stays
      FROM field_values GROUP BY entry_id),
g AS (SELECT l.order_id, sum(l.quantity * CASE WHEN regexp_matches(kg, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
                                               THEN TRY_CAST(kg AS DECIMAL(18,9)) END) * 1000 AS grams
      FROM (SELECT DISTINCT * FROM order_lines) l JOIN p USING (product_id)
      WHERE l.quantity > 0 AND NOT p.stays GROUP BY l.order_id),""" + _SQL_CARD + """,
o AS (SELECT d.order_id, CASE WHEN h.delivery IS NULL THEN h.billing.country ELSE h.delivery.country END AS country,
        CAST(round(coalesce(g.grams, 0), 3) AS DECIMAL(18,3)) AS weight_grams
      FROM due d JOIN order_headers h USING (order_id) LEFT JOIN g USING (order_id)),
z AS (SELECT o.*, c.zone FROM o LEFT JOIN countries c ON c.country_code = o.country),
tiers AS (SELECT z.order_id, card.*, lower(tier) AS tier_key,
            row_number() OVER (PARTITION BY z.order_id, lower(tier) ORDER BY max_weight, price, rate_id) AS band
          FROM z JOIN card ON card.zone = z.zone AND z.weight_grams <= card.max_weight WHERE z.zone <> ''),
best AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY price, tier_key) AS place
         FROM tiers WHERE band = 1)
SELECT z.order_id, z.country, z.weight_grams, z.zone, b.tier, b.price, b.delivery,
  CASE WHEN b.order_id IS NULL THEN 'No rates found for the supplied shipment' END AS error
FROM z LEFT JOIN best b ON b.order_id = z.order_id AND b.place = 1"""
