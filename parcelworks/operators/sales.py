"""What past orders tell about buyers and demand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelworks.functions.text import zoneless
from parcelworks.operators.components import connected_components
from parcelworks.operators.orders import PSEUDO_PRODUCTS, distinct_lines

#: Digits that a phone number has at least; shorter ones are placeholders.
PHONE_DIGITS = 7
#: Length of a demand period, and how many past ones a forecast looks at.
PERIOD, PERIODS = dt.timedelta(days=28), 12
#: Orders that two products must share before they count as related, and related products listed for each.
LEAST_TOGETHER, RELATED = 3, 5


def contact_key() -> Column:
    """What two equal contacts have in common: the bare address or the digits; null for placeholders."""
    email = F.lower(F.btrim("value", F.lit(" \t\r\n")))
    digits = F.regexp_replace("value", "[^0-9]", "")
    return (F.when((F.col("kind") == "email") & F.col("value").contains("@"), email)
            .when((F.col("kind") == "phone") & (F.length(digits) >= PHONE_DIGITS), digits))


def order_customers(contacts: DataFrame) -> DataFrame:
    """The customer of every order of ``contacts`` (order_id, kind, value).

    Orders that share a contact, directly or through other orders, have one customer, named
    by the least of their order ids.  Each contact links its orders to the least of them, so
    a contact shared by many orders adds one link for each, not one for each pair.
    """
    known = contacts.select("order_id", "kind", contact_key().alias("key")).where("key is not null").distinct()
    least = known.groupBy("kind", "key").agg(F.min("order_id").alias("b"))
    components = connected_components(known.join(least, ["kind", "key"]).select(F.col("order_id").alias("a"), "b"))
    return (contacts.select("order_id").distinct()
            .join(components.withColumnRenamed("node", "order_id"), "order_id", "left")
            .select("order_id", F.coalesce("component_id", "order_id").alias("customer_id")))


def related_products(lines: DataFrame, least_together: int = LEAST_TOGETHER, count: int = RELATED) -> DataFrame:
    """The ``count`` products that go best with each product, ranked.

    ``score`` is the squared number of orders that hold both, over the product of the
    numbers that hold each; pairs in fewer than ``least_together`` orders are left out.
    Products in fewer orders than that are dropped before pairs are made, and each pair is
    made once.
    """
    held = (lines.where((F.col("quantity") > 0) & ~F.col("product_id").isin(*PSEUDO_PRODUCTS))
            .select("order_id", "product_id").distinct().checkpoint())
    common = held.groupBy("product_id").agg(F.count("*").alias("orders")).where(F.col("orders") >= least_together)
    left = held.join(common, "product_id").select("order_id", "product_id", "orders")
    right = left.select("order_id", F.col("product_id").alias("other_id"), F.col("orders").alias("other_orders"))
    pairs = (left.join(right, "order_id").where("product_id < other_id")
             .groupBy("product_id", "other_id").agg(F.count("*").alias("together"),
                                                    (F.first("orders") * F.first("other_orders")).alias("apart"))
             .where(F.col("together") >= least_together)
             # One division of whole numbers, so that equal scores are equal to the last bit.
             .withColumn("score", F.col("together") * F.col("together") / F.col("apart")))
    both = F.explode(F.array(F.struct("product_id", "other_id"),
                             F.struct(F.col("other_id").alias("product_id"), F.col("product_id").alias("other_id"))))
    best = Window.partitionBy("product_id").orderBy(F.desc("score"), F.desc("together"), "other_id")
    return (pairs.select(both.alias("pair"), "together", "score").select("pair.*", "together", "score")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count))


def forecast_demand(lines: DataFrame, moment: dt.datetime, period: dt.timedelta = PERIOD,
                    periods: int = PERIODS) -> DataFrame:
    """Expected sales of each product in the ``period`` from ``moment`` on, beside the real ones.

    The forecast is the median of the product's sales in the past ``periods`` of the same
    length, not counting those that ended before its first sale.  A median stays put when
    one bulk order falls into a period, which a mean or the last period's sales do not.
    """
    def sold(start: dt.datetime) -> Column:
        within = (F.col("date_added") >= zoneless(start)) & (F.col("date_added") < zoneless(start + period))
        return F.coalesce(F.sum(F.when(within, F.col("quantity"))), F.lit(0).cast("long"))

    starts = [moment - k * period for k in range(1, periods + 1)]
    approved = lines.where(F.col("is_approved") & ~F.col("product_id").isin(*PSEUDO_PRODUCTS))
    sales = (distinct_lines(approved, ["product_id", "quantity", "date_added"]).groupBy("product_id")
             .agg(F.min("date_added").alias("first_sale"), sold(moment).alias("actual"),
                  *(sold(start).alias(f"sold_{k}") for k, start in enumerate(starts)))
             .where(F.col("first_sale") < zoneless(moment)))
    past = F.sort_array(F.array_compact(F.array(*(
        F.when(F.col("first_sale") < zoneless(start + period), F.col(f"sold_{k}")) for k, start in enumerate(starts)))))
    size = F.size("past")
    middle = (F.get("past", F.floor((size - 1) / 2).cast("int")) + F.get("past", F.floor(size / 2).cast("int"))) / 2
    return (sales.withColumn("past", past)
            .select("product_id", F.greatest(middle, F.lit(0.0)).alias("forecast"), "actual"))
