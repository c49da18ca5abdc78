"""Warehouse order documents (``web_order``) as nested Spark structs.

One row per order holds four struct columns, ``order``, ``customer``,
``payment`` and ``products``, in the element order the warehouse expects.
Spark's XML writer turns each row into one ``web_order`` element; an empty
element must be '' because NULL fields are left out.  Values are plain text;
the writer escapes them once.

Two layouts exist: ``export`` (the batch sent to the warehouse) and
``preview`` (per-unit prices, an empty ``line``, an unconditional attribute
summary and two empty marketplace elements).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelworks.operators import enrichment as enrich
from parcelworks.operators import orders as ops
from parcelworks.operators.orders import attribute_summary

EXPORT = "export"
PREVIEW = "preview"

# Fixed element values of the warehouse document.
ORDER_STATE = "Payment Received"
UNKNOWN_TOTAL = "?"
CURRENCY = "GBP"
ORDER_TYPE = "WEB"
COURIER_NAME = "Dispatched next business day (UPS)"
TAX_RATE = "20.000"
ORDER_DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"

ADDRESS_ELEMENTS = [("firstname", "forenames"), ("lastname", "surname"), ("fullname", None),
                    ("address1", "line1"), ("address2", "line2"), ("town", "line3"),
                    ("city", "city"), ("county", "county"), ("country", "country"),
                    ("country_name", None), ("postcode", "postcode"), ("telephone", "phone")]


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def _empty() -> Column:
    return F.lit("")


def money_text(c: Column) -> Column:
    """Two decimals, halves away from zero, thousands separated by commas."""
    return F.format_number(F.round(c, 2), 2)


def _address_block(prefix: str, address: str, full_name: str, country_name: str) -> list[Column]:
    out = [_empty().alias(f"{prefix}_title"), _empty().alias(f"{prefix}_company_name")]
    for element, field in ADDRESS_ELEMENTS:
        if element == "fullname":
            value = F.col(full_name)
        elif element == "country_name":
            value = F.col(country_name)
        else:
            value = F.col(address).getField(field)
        out.append(_text(value).alias(f"{prefix}_{element}"))
    return out


def product_lists(enriched_lines: DataFrame, layout: str = EXPORT, keep: tuple[str, ...] = ()) -> DataFrame:
    """One ``products`` struct per order: its merchandise lines in line order.

    ``enriched_lines`` carries order_id, line_no, product_id, quantity, amount,
    sku, barcode, title, attr1 and attr2; an order without merchandise may have a row
    without a line_no.  ``keep`` names columns to carry over that are the same on all
    lines of an order.
    """
    fields = ["line_no", "product_id", "quantity", "amount", "sku", "barcode", "title", "attr1", "attr2"]
    nested = enriched_lines.groupBy("order_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("line_no").isNotNull(), F.struct(*fields)))).alias("_lines"),
        *(F.max(c).alias(c) for c in keep))
    return nested.select("order_id", *keep, F.struct(
        F.transform("_lines", lambda x: product_element(x, layout)).alias("product")).alias("products"))


def product_element(x: Column, layout: str) -> Column:
    """The ``product`` element of one enriched line struct ``x``."""
    def f(name: str) -> Column:
        return x.getField(name)
    if layout == EXPORT:
        line = _text(f("product_id"))
        price = money_text(f("amount"))
        summary = attribute_summary(f("attr1"), f("attr2"))
    else:
        line = _empty()
        price = money_text(F.try_divide(f("amount"), f("quantity")))
        summary = F.concat(F.coalesce(f("attr1"), F.lit("")), F.lit(" "), F.coalesce(f("attr2"), F.lit("")))
    return F.struct(
        line.alias("line"), _empty().alias("model"), _text(f("sku")).alias("reference"),
        _empty().alias("child_product_reference"), _empty().alias("parent_product_reference"),
        _text(f("barcode")).alias("barcode"), _text(f("title")).alias("title"),
        _empty().alias("summary"), _text(f("quantity")).alias("quantity"),
        _text(price).alias("price_inc"), _empty().alias("price_ex"),
        _empty().alias("price_vat"), F.lit(TAX_RATE).alias("tax_rate"),
        _empty().alias("manufacturer_name"), _text(summary).alias("attribute_summary"),
        _empty().alias("personalisation"), _empty().alias("weight"))


def order_documents(orders: DataFrame, products: DataFrame, layout: str = EXPORT) -> DataFrame:
    """One ``web_order`` row per order.

    ``orders`` has one row per order with order_id, date_added, email,
    payment_method, transaction_id, billing, delivery, billing_name,
    delivery_name, billing_country_name, delivery_country_name and
    order_total; ``products`` comes from ``product_lists``.
    """
    total = money_text(F.col("order_total"))
    order = F.struct(
        F.lit(ORDER_STATE).alias("order_state"),
        _text(F.date_format("date_added", ORDER_DATE_FORMAT)).alias("order_date"),
        _empty().alias("dispatch_date"),
        *[F.lit(UNKNOWN_TOTAL).alias(n) for n in ("product_total_inc", "product_total_ex",
                                                   "shipping_total_inc", "shipping_total_ex",
                                                   "shipping_vat", "grand_total_ex")],
        total.alias("grand_total_inc"),
        *[F.lit(UNKNOWN_TOTAL).alias(n) for n in ("grand_total_vat", "discount_ex", "discount_inc",
                                                   "discount_vat")],
        F.lit(CURRENCY).alias("order_currency"),
        F.col("order_id").alias("order_id"),
        _empty().alias("courier_id"), _empty().alias("order_reference"),
        _empty().alias("order_customer_comments"), _empty().alias("order_notes"),
        F.lit(ORDER_TYPE).alias("order_type"), F.lit(COURIER_NAME).alias("courier_name"),
        _empty().alias("inv_priority"), _empty().alias("order_offer_codes_csv"))
    email = _text(F.col("email"))
    customer = F.struct(
        email.alias("customer_id"), email.alias("email_address"),
        *_address_block("billing", "billing", "billing_name", "billing_country_name"),
        _empty().alias("billing_mobile"), email.alias("billing_email"),
        *_address_block("delivery", "delivery", "delivery_name", "delivery_country_name"),
        _empty().alias("email_opt_in"), _empty().alias("post_opt_in"), _empty().alias("heard_about"))
    payment = F.struct(
        total.alias("payment_amount"), _text(F.col("payment_method")).alias("payment_type"),
        _empty().alias("card_holder"), _empty().alias("auth_code"),
        _text(F.col("transaction_id")).alias("transaction_reference"),
        _empty().alias("security_reference"), _empty().alias("cv2_avs"), _empty().alias("notes"))
    empty_products = F.struct(F.array().cast(products.schema["products"].dataType["product"].dataType)
                              .alias("product"))
    joined = orders.join(products, on="order_id", how="left")
    columns = [F.col("order_id").alias("_order_id"), order.alias("order"), customer.alias("customer"),
               payment.alias("payment"), F.coalesce(F.col("products"), empty_products).alias("products")]
    if layout == PREVIEW:
        columns += [_empty().alias("amazon_order_id"), _empty().alias("amazon_fulfillment_method")]
    return joined.select(*columns).withColumnRenamed("_order_id", "order_id")


def document_text(documents: DataFrame) -> DataFrame:
    """``(order_id, document)``: each ``web_order`` element as XML text."""
    parts = [c for c in documents.columns if c != "order_id"]
    return documents.select("order_id", F.to_xml(F.struct(*parts), {"rowTag": "web_order"}).alias("document"))


def build_documents(cohort: DataFrame, lines: DataFrame, headers: DataFrame, countries: DataFrame,
                    values: DataFrame, variants: DataFrame, layout: str = EXPORT) -> DataFrame:
    """``web_order`` rows for the orders of ``cohort`` (an ``order_id`` column).

    Header, contact names and country names come from the tables.  Products are
    the orders' merchandise lines, enriched, in line order.  The lines are read
    once: one grouping gives an order's total and its merchandise.
    """
    chosen = headers.join(cohort.select("order_id"), on="order_id", how="left_semi")
    columns = ["line_no", "product_id", "option_id", "quantity", "amount"]
    line = F.struct(*columns)
    goods = (ops.cohort_lines(cohort, lines, columns).groupBy("order_id")
             .agg(*ops.order_total_columns(),
                  F.collect_list(F.when(ops.line_kind() == F.lit(ops.MERCHANDISE), line)).alias("_goods"))
             .select("order_id", "order_total", F.explode_outer("_goods").alias("_line"))
             .select("order_id", "order_total", "_line.*"))
    names = countries.select("country_code", "country_name")
    b = names.select(F.col("country_code").alias("_bc"), F.col("country_name").alias("billing_country_name"))
    d = names.select(F.col("country_code").alias("_dc"), F.col("country_name").alias("delivery_country_name"))
    orders = (chosen
              .withColumn("billing_name", ops.full_name(F.col("billing")))
              .withColumn("delivery_name", F.when(F.col("delivery").isNotNull(),
                                                  ops.full_name(F.col("delivery"))))
              .withColumn("_bc", F.col("billing.country")).withColumn("_dc", F.col("delivery.country"))
              .join(b, on="_bc", how="left").join(d, on="_dc", how="left"))
    products = product_lists(enrich.enrich_lines(goods, values, variants), layout, keep=("order_total",))
    return order_documents(orders, products, layout)
