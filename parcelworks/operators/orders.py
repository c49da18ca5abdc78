"""Order selection, classification and totals.

Orders are rows of ``order_lines`` grouped by ``order_id``.  Pseudo-products
(shipping, discounts, gifts, subscriptions) are lines whose ``product_id`` is
a word rather than a catalog entry id.  Every operator here is a
``DataFrame -> DataFrame`` transform; the work that groups by order shuffles on
``order_id`` once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelworks.functions.text import is_blank, zoneless

# Lines added on or before this moment predate the warehouse integration.
CUTOVER = dt.datetime(2017, 3, 26, 0, 0, 0)

# Status of an order line waiting to be fulfilled.
NEW_ORDER_STATUS = "New order"

# Product ids that are not catalog goods.
PSEUDO_PRODUCTS = ("shipping", "discount", "six-month", "the-forecast", "gift", "none")

SHIPPING = "shipping"
DISCOUNT = "discount"
MERCHANDISE = "merchandise"

# Number of orders the capped export batch takes.
EXPORT_BATCH_LIMIT = 10

FLAG_COLUMNS = ("is_approved", "is_exported", "is_sent", "is_dispatched")

# Whole order lines that one task takes; removing copies and marking hold each some three times, 200 bytes a time.
LINES_PER_TASK = 250_000

# Columns the order totals read.
TOTAL_COLUMNS = ["product_id", "amount"]


def task_count(lines: DataFrame) -> int:
    """How many tasks share ``lines``, so that a task's memory stays the same however many there are."""
    return max(lines.sparkSession.sparkContext.defaultParallelism, -(-lines.count() // LINES_PER_TASK))


def place_by_order(rows: DataFrame, tasks: int | None = None) -> DataFrame:
    """``rows`` with those of an order together, on ``tasks`` tasks (the session's number when None)."""
    return rows.repartition(tasks, "order_id") if tasks else rows.repartition("order_id")


def distinct_lines(lines: DataFrame, columns: list[str] | None = None, tasks: int | None = None) -> DataFrame:
    """One row per order line: repeated copies of ``(order_id, line_no)`` collapse.

    Rows sharing ``(order_id, line_no)`` are exact copies, so a plain hash
    ``distinct`` over the key and the ``columns`` a caller needs (all when
    None) removes them, shuffling only those columns.  The rows are placed by
    order, of which each has some hundred lines at most, so grouping or joining
    the result by order needs no further shuffle.
    """
    if columns is not None:
        lines = lines.select("order_id", "line_no", *[c for c in columns if c not in ("order_id", "line_no")])
    return place_by_order(lines, tasks).distinct()


def eligible_lines(lines: DataFrame, cutover: dt.datetime = CUTOVER,
                   status: str = NEW_ORDER_STATUS,
                   pseudo_products: tuple[str, ...] = PSEUDO_PRODUCTS) -> DataFrame:
    """Lines added after the cutover, with status exactly ``status``, of real products."""
    return lines.filter((F.col("date_added") > zoneless(cutover))
                        & (F.col("fulfilment_status") == F.lit(status))
                        & ~F.col("product_id").isin(*pseudo_products))


def filter_by_flags(lines: DataFrame, approved: bool | None = None, exported: bool | None = None,
                    sent: bool | None = None, dispatched: bool | None = None) -> DataFrame:
    """Keep lines whose flags equal the given values; ``None`` leaves a flag untested."""
    cond = F.lit(True)
    for name, wanted in zip(FLAG_COLUMNS, (approved, exported, sent, dispatched)):
        if wanted is not None:
            cond = cond & (F.col(name) == F.lit(wanted))
    return lines.filter(cond)


def physical_lines(lines: DataFrame, physical_products: DataFrame) -> DataFrame:
    """Lines whose product id is, as text, a product marked not digital.

    ``physical_products`` has one ``product_id`` string column.  A semi-join
    keeps each line at most once; adaptive execution broadcasts the product
    set when it measures small and splits skewed partitions otherwise.
    """
    return lines.join(physical_products, on="product_id", how="left_semi")


def distinct_orders(lines: DataFrame) -> DataFrame:
    """One row per order of ``lines`` with the latest ``date_added`` as ``last_added``."""
    return lines.groupBy("order_id").agg(F.max("date_added").alias("last_added"))


def newest_orders(orders: DataFrame, limit: int = EXPORT_BATCH_LIMIT) -> DataFrame:
    """The ``limit`` newest orders, ties to the smaller id, ranked from 1.

    The ordered ``limit`` becomes a distributed top-k; only ``limit`` rows
    reach the final ranking step.
    """
    order = [F.col("last_added").desc(), F.col("order_id").asc()]
    top = orders.orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def select_orders(lines: DataFrame, physical_products: DataFrame, approved: bool | None = True,
                  exported: bool | None = False, sent: bool | None = False,
                  dispatched: bool | None = False, cutover: dt.datetime = CUTOVER) -> DataFrame:
    """Orders with a qualifying physical line in the given lifecycle state."""
    qualifying = filter_by_flags(eligible_lines(lines, cutover), approved, exported, sent, dispatched)
    return distinct_orders(physical_lines(qualifying, physical_products))


def cohort_lines(cohort: DataFrame, lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every distinct line of the cohort's orders, whatever its product or flags."""
    return distinct_lines(lines.join(cohort.select("order_id"), on="order_id", how="left_semi"), columns)


def line_kind(product_id: Column | str = "product_id") -> Column:
    """'shipping', 'discount' or 'merchandise' by exact product id."""
    p = F.col(product_id) if isinstance(product_id, str) else product_id
    return (F.when(p == F.lit(SHIPPING), F.lit(SHIPPING))
            .when(p == F.lit(DISCOUNT), F.lit(DISCOUNT))
            .otherwise(F.lit(MERCHANDISE)))


def classify_lines(lines: DataFrame) -> DataFrame:
    return lines.withColumn("kind", line_kind())


def unit_price(amount: Column | str = "amount", quantity: Column | str = "quantity") -> Column:
    """Line total over quantity, half away from zero to 2 places; NULL for quantity 0."""
    a = F.col(amount) if isinstance(amount, str) else amount
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return F.round(F.try_divide(a, q), 2).cast("decimal(18,2)")


def _first_amount(kind: str) -> Column:
    first = F.min_by("amount", F.when(line_kind() == F.lit(kind), F.col("line_no")))
    return F.coalesce(first, F.lit(0).cast("decimal(18,2)"))


def order_total_columns() -> list[Column]:
    """Aggregates over one order's distinct lines: cart, first shipping, first discount, total."""
    zero = F.lit(0).cast("decimal(18,2)")
    cart = F.coalesce(F.sum(F.when(line_kind() == F.lit(MERCHANDISE),
                                   F.coalesce(F.col("amount"), zero))), zero)
    shipping = _first_amount(SHIPPING)
    discount = -_first_amount(DISCOUNT)
    return [cart.cast("decimal(18,2)").alias("cart_total"),
            shipping.cast("decimal(18,2)").alias("shipping"),
            discount.cast("decimal(18,2)").alias("discount"),
            (cart + shipping + discount).cast("decimal(18,2)").alias("order_total")]


def order_totals(lines: DataFrame) -> DataFrame:
    """One row per order: merchandise total, first shipping, negated first discount, total."""
    return distinct_lines(lines, TOTAL_COLUMNS).groupBy("order_id").agg(*order_total_columns())


def nest_line_items(lines: DataFrame) -> DataFrame:
    """Merchandise lines of each order as one array ordered by ``line_no``."""
    merch = distinct_lines(lines, ["product_id", "option_id", "quantity", "amount"]).filter(
        line_kind() == F.lit(MERCHANDISE))
    item = F.struct("line_no", "product_id", "option_id", "quantity", "amount")
    return merch.groupBy("order_id").agg(F.sort_array(F.collect_list(item)).alias("items"))


def full_name(address: Column) -> Column:
    """Forenames, one space, surname; a missing part counts as ''."""
    return F.concat(F.coalesce(address.getField("forenames"), F.lit("")), F.lit(" "),
                    F.coalesce(address.getField("surname"), F.lit("")))


def attribute_summary(attr1: Column, attr2: Column) -> Column:
    """attr1, a space and attr2 (NULL as '') when attr1 is not blank; else ''."""
    return F.when(is_blank(attr1), F.lit("")).otherwise(
        F.concat(attr1, F.lit(" "), F.coalesce(attr2, F.lit(""))))


def mark_lines(lines: DataFrame, orders: DataFrame, flag: str, tasks: int | None = None) -> DataFrame:
    """Set ``flag`` on every line of the given orders; flags never clear.

    ``orders`` holds distinct ``order_id`` values; the left join keeps every
    line, and a matched line takes ``flag OR true``.  ``tasks`` tasks share the work.
    """
    marks = orders.select("order_id")
    if tasks:
        lines, marks = place_by_order(lines, tasks), place_by_order(marks, tasks)
    marks = marks.distinct().withColumn("_hit", F.lit(True))
    out = lines.join(marks, on="order_id", how="left")
    out = out.withColumn(flag, F.col(flag) | F.coalesce(F.col("_hit"), F.lit(False)))
    return out.select(*lines.columns)
