"""Shipping quotes from a zone and weight-band rate card.

The rate card is gathered into one array of bands per zone and joined to the
shipments once, on the zone.  Fitting bands, one rate per tier, the free
option and the ranking are array functions on the shipment's own row, so
shipments are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelworks.operators.orders import full_name

TIER_SECTION = "shipping-tiers"
ESTIMATE_SECTION = "shipping-delivery-estimates"

# The free option added when a shipment qualifies for free shipping.
FREE_KEY = "free"
FREE_TIER = "Free Shipping"

NO_RATES_ERROR = "No rates found for the supplied shipment"

RATE_VALUE = ["tier", "max_weight", "price", "delivery"]

# Most rates a card may hold to be sent to every executor.
BROADCAST_RATES = 100_000


def _sent_if_small(bands: DataFrame, card: DataFrame) -> DataFrame:
    """``bands``, made from ``card``, with a broadcast hint if the card is small; else Spark picks the join."""
    return F.broadcast(bands) if card.limit(BROADCAST_RATES + 1).count() <= BROADCAST_RATES else bands


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def shipment_zones(shipments: DataFrame, countries: DataFrame) -> DataFrame:
    """Each shipment with its destination ``country`` and that country's ``zone``."""
    zones = countries.select(F.col("country_code").alias("country"), "zone")
    with_country = shipments.withColumn("country", F.col("to_address.country"))
    return with_country.join(zones, on="country", how="left")


def rate_card(rates: DataFrame, labels: DataFrame) -> DataFrame:
    """Rates with their tier name and delivery text; incomplete rates drop."""
    tiers = labels.filter(F.col("section") == F.lit(TIER_SECTION)).select(
        F.col("label_id").alias("tier_id"), F.col("name").alias("tier"))
    estimates = labels.filter(F.col("section") == F.lit(ESTIMATE_SECTION)).select(
        F.col("label_id").alias("estimate_id"), F.col("name").alias("delivery"))
    return (rates.join(tiers, on="tier_id", how="inner")
            .join(estimates, on="estimate_id", how="inner")
            .select("rate_id", "zone", "tier", "max_weight", "price", "delivery"))


def matching_rates(zoned: DataFrame, card: DataFrame) -> DataFrame:
    """Every band of the shipment's zone that can carry its parcel weight."""
    s = zoned.select("shipment_id", "zone", F.col("parcel.weight").alias("weight"), "free_shipping")
    s = s.filter(F.col("zone").isNotNull() & (F.col("zone") != F.lit("")) & F.col("weight").isNotNull())
    c = card.withColumnRenamed("zone", "_card_zone")
    cond = (s["zone"] == c["_card_zone"]) & (s["weight"] <= c["max_weight"])
    return s.join(_sent_if_small(c, card), cond, how="inner").select(
        "shipment_id", "free_shipping", "rate_id", "tier", "max_weight", "price", "delivery")


def rate_shipments(zoned: DataFrame, card: DataFrame) -> DataFrame:
    """``zoned`` plus ``tier_rates``, an array that is NULL where no rate fits.

    It holds one rate per lower-cased tier: the smallest band that carries the
    parcel, then the lowest price, then the smallest rate id.
    """
    band = F.struct(F.lower("tier").alias("tier_key"), "max_weight", "price", "rate_id", "tier", "delivery")
    bands = card.filter(F.col("zone") != F.lit("")).groupBy("zone").agg(F.sort_array(F.collect_list(band)).alias("_bands"))

    def first_of_each(fit: Column) -> Column:
        kept = F.filter(fit, lambda b, i: (i == 0) | ~b["tier_key"].eqNullSafe(F.get(fit, i - 1)["tier_key"]))
        return F.when(F.size(fit) > 0, kept)

    fitting = F.filter("_bands", lambda b: b["max_weight"] >= F.col("parcel.weight"))
    return (zoned.join(_sent_if_small(bands, card), on="zone", how="left")
            .withColumn("tier_rates", _once(fitting, first_of_each)).drop("_bands"))


def rate_per_tier(rated: DataFrame) -> DataFrame:
    """One row per shipment and tier of ``tier_rates``."""
    return rated.select("shipment_id", F.explode("tier_rates").alias("_r")).select(
        "shipment_id", "_r.tier_key", "_r.rate_id", "_r.tier", "_r.max_weight", "_r.price", "_r.delivery")


def rank_rates(rated: DataFrame) -> DataFrame:
    """``rated`` plus ``quotes``, each shipment's options in order: free first, then by price and tier key.

    Shipments asking for free shipping get a 'free' option in place of any paid one
    of that key, with the delivery text of the cheapest paid option.
    """
    paid = F.sort_array(F.transform("tier_rates", lambda r: F.struct(
        r["price"].alias("price"), r["tier_key"].alias("tier_key"), r["tier"].alias("tier"),
        r["max_weight"].alias("max_weight"), r["delivery"].alias("delivery"))))

    def with_free(options: Column) -> Column:
        free = F.struct(F.lit(0).cast("decimal(18,2)").alias("price"), F.lit(FREE_KEY).alias("tier_key"),
                        F.lit(FREE_TIER).alias("tier"), F.lit(None).cast("decimal(12,3)").alias("max_weight"),
                        F.get(options, F.lit(0))["delivery"].alias("delivery"))
        others = F.filter(options, lambda o: ~o["tier_key"].eqNullSafe(F.lit(FREE_KEY)))
        return F.when(F.col("free_shipping") & options.isNotNull(), F.concat(F.array(free), others)).otherwise(options)

    return rated.withColumn("quotes", _once(paid, with_free))


def quote_rows(quoted: DataFrame) -> DataFrame:
    """One row per option of ``quotes``, ranked from 1."""
    return quoted.select("shipment_id", F.posexplode("quotes").alias("_place", "_q")).select(
        "shipment_id", "_q.tier_key", "_q.tier", "_q.max_weight", "_q.price", "_q.delivery",
        (F.col("_place") + 1).alias("rank"))


def lowest_rate(quoted: DataFrame) -> DataFrame:
    """The first option of each shipment that has one."""
    return quoted.filter(F.col("tier_rates").isNotNull()).select("shipment_id", F.get("quotes", F.lit(0)).alias("_q")).select(
        "shipment_id", "_q.tier_key", "_q.tier", "_q.price", "_q.delivery")


def rate_options(quoted: DataFrame) -> DataFrame:
    """A shipment's options as one map keyed by tier key."""
    entries = F.transform("quotes", lambda q: F.struct(q["tier_key"], F.struct(*(q[c].alias(c) for c in RATE_VALUE))))
    return quoted.filter(F.col("tier_rates").isNotNull()).select("shipment_id", F.map_from_entries(entries).alias("options"))


def unrated_shipments(rated: DataFrame) -> DataFrame:
    """Shipments with no fitting rate, with the carrier's error text."""
    return rated.filter(F.col("tier_rates").isNull()).select("shipment_id", "zone", F.lit(NO_RATES_ERROR).alias("error"))


def choose_rate(quoted: DataFrame, choice: Column | str) -> DataFrame:
    """Each shipment with the quoted option whose tier key equals the choice, or NULLs."""
    chosen = F.lit(choice) if isinstance(choice, str) else choice
    picked = F.get(F.filter("quotes", lambda q: q["tier_key"] == chosen), F.lit(0))
    return quoted.select("shipment_id", picked.alias("_q")).select("shipment_id", "_q.tier", "_q.price", "_q.delivery")


def order_requests(headers: DataFrame, weights: DataFrame, sender: Column) -> DataFrame:
    """One shipment request per order header: addresses, parcel weight and the order id as invoice number.

    ``weights`` holds ``order_id, weight_grams``; an order without a row there weighs 0.
    The parcel goes to the delivery address, or to the billing address without one.
    """
    to = F.coalesce("delivery", "billing")
    address = F.struct(full_name(to).alias("name"), to["line1"].alias("street1"), to["line2"].alias("street2"),
                       to["city"].alias("city"), to["postcode"].alias("zip"), to["country"].alias("country"),
                       to["phone"].alias("phone"))
    weight = F.coalesce("weight_grams", F.lit(0)).cast("decimal(18,3)")
    return headers.join(weights, on="order_id", how="left").select(
        address.alias("to_address"), sender.alias("from_address"), F.struct(weight.alias("weight")).alias("parcel"),
        F.struct(F.col("order_id").alias("invoice_number")).alias("options"), F.lit(False).alias("free_shipping"))


def cheapest_rates(requests: DataFrame, countries: DataFrame, card: DataFrame) -> DataFrame:
    """Each request with its zone and cheapest paid rate, or the carrier's error text."""
    zoned = shipment_zones(requests.withColumn("shipment_id", F.col("options.invoice_number")), countries)
    best = F.array_min(F.transform("tier_rates", lambda r: F.struct(
        r["price"].alias("price"), r["tier_key"].alias("tier_key"), r["tier"].alias("tier"), r["delivery"].alias("delivery"))))
    return rate_shipments(zoned, card).withColumn("_best", best).select(
        F.col("shipment_id").alias("order_id"), "country", F.col("parcel.weight").alias("weight_grams"), "zone",
        "_best.tier", "_best.price", "_best.delivery",
        F.when(F.col("_best").isNull(), F.lit(NO_RATES_ERROR)).alias("error"))
