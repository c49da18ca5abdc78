"""Catalog reports over one data folder: wide products, sellable rows, codes, export.

Each function takes ``(spark, data_dir)``; ``*_SQL`` constants restate the
results in plain SQL for tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.functions.codes import (brand_code, brand_or_house, classification_code)
from parcelworks.functions.text import (is_base10_integer, is_blank, is_plain_decimal,
                                        parse_available_from)
from parcelworks.operators import catalog as cat
from parcelworks.session import new_run_dir
from parcelworks.sinks.catalog import CSV, csv_lines, write_catalog
from parcelworks.sinks.single_file import write_single_file
from parcelworks.sinks.snapshots import publish_version, write_snapshot
from parcelworks.sources.tables import Tables


def assemble_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide product records (one per entry with a name row) from the per-field rows."""
    return cat.assemble_products(Tables(spark, data_dir).field_values)


_SQL_PRODUCTS = """
products AS (
  SELECT entry_id AS product_id,
    max(value) FILTER (WHERE field_id = 75) AS name,
    max(value) FILTER (WHERE field_id = 1849) AS sku,
    max(value) FILTER (WHERE field_id = 761) AS price,
    max(value) FILTER (WHERE field_id = 764) AS stock,
    max(value) FILTER (WHERE field_id = 1693) AS isbn,
    max(value) FILTER (WHERE field_id = 619) AS available_from,
    max(value) FILTER (WHERE field_id = 1675) AS is_digital,
    max(value) FILTER (WHERE field_id = 1191) AS is_pre_order,
    max(value) FILTER (WHERE field_id = 964) AS is_vat_free,
    max(relation_id) FILTER (WHERE field_id = 1695) AS brand_id,
    max(value) FILTER (WHERE field_id = 815) AS weight,
    max(value) FILTER (WHERE field_id = 1851) AS width,
    max(value) FILTER (WHERE field_id = 1852) AS height,
    max(value) FILTER (WHERE field_id = 1853) AS depth,
    max(value) FILTER (WHERE field_id = 1287) AS customs_price,
    max(relation_id) FILTER (WHERE field_id = 642) AS category_id
  FROM field_values GROUP BY entry_id HAVING count(*) FILTER (WHERE field_id = 75) > 0),
brands AS (SELECT entry_id AS brand_id, max(value) AS brand_name FROM field_values
           WHERE field_id = 1694 GROUP BY entry_id),
categories AS (SELECT entry_id AS category_id, max(value) AS category_name FROM field_values
               WHERE field_id = 640 GROUP BY entry_id)"""

ASSEMBLE_PRODUCTS_SQL = "WITH " + _SQL_PRODUCTS + " SELECT * FROM products"


def product_brand_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's brand and category links with their names."""
    t = Tables(spark, data_dir)
    products = cat.assemble_products(t.field_values).select("product_id", "brand_id", "category_id")
    return cat.resolve_relations(products, t.field_values).select(
        "product_id", "brand_id", "brand_name", "category_id", "category_name")


PRODUCT_BRAND_CATEGORY_SQL = "WITH " + _SQL_PRODUCTS + """
SELECT p.product_id, p.brand_id, b.brand_name, p.category_id, c.category_name
FROM products p LEFT JOIN brands b USING (brand_id) LEFT JOIN categories c USING (category_id)"""


def _product_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return cat.product_variants(cat.assemble_products(t.field_values), t.variants)


def product_variant_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product and variant, or one row for a product without variants."""
    return _product_variants(spark, data_dir).select("product_id", "option_id", "row_id")


_SQL_PRODUCT_VARIANTS = _SQL_PRODUCTS + """,
lv AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id, option_id
                                                   ORDER BY row_id DESC) AS rn FROM variants)
       WHERE rn = 1),
pv AS (SELECT p.*, v.option_id, v.row_id, v.attr1 AS v_attr1, v.attr2 AS v_attr2,
              v.stock AS v_stock, v.sku AS v_sku, v.ean AS v_ean
       FROM products p LEFT JOIN lv v ON v.product_id = p.product_id)"""

PRODUCT_VARIANT_ROWS_SQL = "WITH " + _SQL_PRODUCT_VARIANTS + " SELECT product_id, option_id, row_id FROM pv"


def available_products(spark: SparkSession, data_dir: str, as_of: dt.datetime = cat.AS_OF) -> DataFrame:
    """Products whose available-from date parses and lies before ``as_of``."""
    products = cat.assemble_products(Tables(spark, data_dir).field_values)
    return cat.available_products(products, as_of).select(
        "product_id", F.col("available_from_ts").alias("available_from"))


_SQL_AVAILABLE = """
avail AS (
  SELECT product_id, try_strptime(available_from, '%Y-%m-%d %H:%M:%S') AS available_from
  FROM products
  WHERE regexp_matches(available_from, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$'))"""

AVAILABLE_PRODUCTS_SQL = "WITH " + _SQL_PRODUCTS + "," + _SQL_AVAILABLE + """
SELECT * FROM avail WHERE available_from < TIMESTAMP '2018-07-01 00:00:00'"""


def _catalog_items(spark: SparkSession, data_dir: str, as_of: dt.datetime = cat.AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    products = cat.available_products(cat.assemble_products(t.field_values), as_of)
    return cat.catalog_items(cat.product_variants(products, t.variants))


def catalog_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellable, in-stock catalog rows with identity, description and stock group."""
    return _catalog_items(spark, data_dir).select(
        "product_id", "source_option_id", F.col("item_option_id").alias("option_id"),
        F.col("item_sku").alias("sku"), "description", F.col("item_stock").alias("stock"),
        "stock_control_group")


_SQL_ITEMS = _SQL_PRODUCT_VARIANTS + "," + _SQL_AVAILABLE + """,
items0 AS (
  SELECT pv.*, pv.option_id AS source_option_id,
         coalesce(v_attr1, '') NOT IN ('', '0') AS counts
  FROM pv WHERE product_id IN (
    SELECT product_id FROM avail WHERE available_from < TIMESTAMP '2018-07-01 00:00:00')),
items AS (
  SELECT *,
    CASE WHEN counts THEN option_id END AS item_option_id,
    CASE WHEN counts THEN v_sku ELSE sku END AS item_sku,
    name || CASE WHEN coalesce(v_attr1, '') IN ('', '0') THEN '' ELSE ' - ' || v_attr1 END
         || CASE WHEN coalesce(v_attr2, '') IN ('', '0') THEN '' ELSE ' - ' || v_attr2 END AS description,
    coalesce(CASE WHEN regexp_matches(CASE WHEN counts THEN v_stock ELSE stock END, '^[+-]?[0-9]+$')
                  THEN TRY_CAST(CASE WHEN counts THEN v_stock ELSE stock END AS BIGINT) END, 0) AS item_stock,
    CASE WHEN coalesce(is_digital = 'yes', false) OR coalesce(is_pre_order = 'yes', false)
         THEN 'NON-STOCK' ELSE 'STOCK' END AS stock_control_group
  FROM items0),
sellable AS (SELECT * FROM items WHERE item_stock <> 0)"""

CATALOG_ITEMS_SQL = "WITH " + _SQL_ITEMS + """
SELECT product_id, source_option_id, item_option_id AS option_id, item_sku AS sku, description,
       item_stock AS stock, stock_control_group FROM sellable"""


def catalog_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: price, VAT-exclusive price and cost price as decimals."""
    products = cat.assemble_products(Tables(spark, data_dir).field_values)
    return products.select("product_id", *cat.catalog_price_columns()).withColumnRenamed(
        "price_value", "price")


_SQL_DEC = "CASE WHEN regexp_matches({c}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') THEN TRY_CAST({c} AS DECIMAL({p},{s})) END"

CATALOG_PRICES_SQL = "WITH " + _SQL_PRODUCTS + """
SELECT product_id, price,
  CAST(CASE WHEN is_vat_free = 'no' THEN round(price * 0.8, 2) ELSE price END AS DECIMAL(18,2)) AS ex_vat_price,
  cost_price
FROM (SELECT product_id, is_vat_free, """ + _SQL_DEC.format(c="price", p=18, s=2) + """ AS price, """ + \
    _SQL_DEC.format(c="customs_price", p=18, s=2) + """ AS cost_price FROM products)"""


def catalog_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose price or VAT-free flag changed since the previous catalog export."""
    t = Tables(spark, data_dir)
    return cat.price_changes(t.field_values_before, t.field_values)


CATALOG_PRICE_CHANGES_SQL = "WITH " + ", ".join(f"""{name} AS (
  SELECT product_id, price, is_vat_free,
    CAST(CASE WHEN is_vat_free = 'no' THEN round(price * 0.8, 2) ELSE price END AS DECIMAL(18,2)) AS ex_vat_price
  FROM (SELECT product_id, is_vat_free, {_SQL_DEC.format(c="price", p=18, s=2)} AS price
        FROM (SELECT entry_id AS product_id, max(value) FILTER (WHERE field_id = 761) AS price,
                     max(value) FILTER (WHERE field_id = 964) AS is_vat_free
              FROM {table} GROUP BY entry_id HAVING count(*) FILTER (WHERE field_id = 75) > 0)))"""
    for name, table in (("b", "field_values_before"), ("n", "field_values"))) + """
SELECT product_id, b.price AS old_price, n.price AS new_price, b.ex_vat_price AS old_ex_vat_price,
       n.ex_vat_price AS new_ex_vat_price, b.is_vat_free AS old_is_vat_free, n.is_vat_free AS new_is_vat_free
FROM b JOIN n USING (product_id)
WHERE b.price IS DISTINCT FROM n.price OR b.is_vat_free IS DISTINCT FROM n.is_vat_free"""


def numbered_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows numbered 1, 2, 3 ... in product-name order."""
    items = _catalog_items(spark, data_dir).select("product_id", "source_option_id", "name")
    return cat.number_rows(items, cat.catalog_sort_order()).select(
        "product_id", "source_option_id", "row_no")


NUMBERED_CATALOG_SQL = "WITH " + _SQL_ITEMS + """
SELECT product_id, source_option_id,
  row_number() OVER (ORDER BY lower(name) NULLS FIRST, product_id, source_option_id NULLS FIRST) AS row_no
FROM sellable"""


def brand_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand entry: the brand (or the house brand when blank) and its short code."""
    b = cat.brands(Tables(spark, data_dir).field_values)
    brand = brand_or_house(F.col("brand_name"))
    return b.select("brand_id", brand.alias("brand"), brand_code(brand).alias("brand_code"))


BRAND_CODES_SQL = """
SELECT brand_id, brand,
  upper(array_to_string(list_transform(string_split(brand, ' '), lambda x: substring(x, 1, 3)), '')) AS brand_code
FROM (SELECT entry_id AS brand_id,
             CASE WHEN coalesce(max(value), '') IN ('', '0') THEN 'House' ELSE max(value) END AS brand
      FROM field_values WHERE field_id = 1694 GROUP BY entry_id)"""


def classification_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category entry: its warehouse classification code (first word)."""
    c = cat.categories(Tables(spark, data_dir).field_values)
    return c.select("category_id", F.col("category_name").alias("category"),
                    classification_code(F.col("category_name")).alias("classification_code"))


CLASSIFICATION_CODES_SQL = """
SELECT category_id, category,
  coalesce(upper(split_part(category, ' ', 1)), '') AS classification_code
FROM (SELECT entry_id AS category_id, max(value) AS category FROM field_values
      WHERE field_id = 640 GROUP BY entry_id)"""


def _items_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return cat.resolve_relations(_catalog_items(spark, data_dir), t.field_values)


def generated_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """A generated SKU per catalog row, flagged when another row generates the same."""
    rows = cat.with_generated_sku(_items_with_names(spark, data_dir))
    return cat.sku_collisions(rows.select("product_id", "source_option_id", "generated_sku")).select(
        "product_id", "source_option_id", "generated_sku", "collides")


_SQL_PARTS = "string_split(description, ' - ')"

GENERATED_SKUS_SQL = "WITH " + _SQL_ITEMS + """,
named AS (SELECT s.*, b.brand_name, c.category_name
          FROM sellable s LEFT JOIN brands b USING (brand_id) LEFT JOIN categories c USING (category_id)),
g AS (SELECT product_id, source_option_id, upper(CASE WHEN category_name = 'Magazine'
        THEN 'MON-' || replace(description, ' ', '-')
        ELSE (CASE WHEN coalesce(brand_name, '') IN ('', '0') THEN '' ELSE substring(brand_name, 1, 3) || '-' END)
          || array_to_string(list_transform(string_split(replace(replace(""" + _SQL_PARTS + """[1], '& ', ''), '.', ''),
                                                         ' '), lambda w: substring(w, 1, 3)), '')
          || CASE WHEN len(""" + _SQL_PARTS + """) > 1 THEN '-' || replace(""" + _SQL_PARTS + """[2], ' ', '') ELSE '' END
          || CASE WHEN len(""" + _SQL_PARTS + """) > 2 THEN '-' || replace(""" + _SQL_PARTS + """[3], ' ', '') ELSE '' END
        END) AS generated_sku FROM named)
SELECT product_id, source_option_id, generated_sku,
  CASE WHEN generated_sku IS NULL THEN false ELSE count(*) OVER (PARTITION BY generated_sku) > 1 END AS collides
FROM g"""


def export_catalog_rows(spark: SparkSession, data_dir: str, as_of: dt.datetime = cat.AS_OF) -> DataFrame:
    """The 26-column warehouse catalog, numbered in name order."""
    t = Tables(spark, data_dir)
    items = cat.resolve_relations(_catalog_items(spark, data_dir, as_of), t.field_values)
    items = items.select("*", *cat.catalog_price_columns())
    numbered = cat.number_rows(items, cat.catalog_sort_order())
    return cat.catalog_rows(numbered)


def export_catalog_job(spark: SparkSession, data_dir: str, out_dir: str, as_of: dt.datetime = cat.AS_OF,
                       fmt: str = CSV) -> tuple[DataFrame, str]:
    """Build the catalog and write it under ``out_dir/catalog`` in counter order.

    Returns the catalog rows (numbered once, from a checkpoint) and the path.
    """
    rows = export_catalog_rows(spark, data_dir, as_of)
    return rows, write_catalog(rows, f"{out_dir}/catalog", fmt)


def export_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the numbered catalog as one CSV file and return its rows."""
    rows, _ = export_catalog_job(spark, data_dir, new_run_dir(spark, "export_catalog"))
    return rows


EXPORT_CATALOG_SQL = "WITH " + _SQL_ITEMS + """,
named AS (SELECT s.*, b.brand_name, c.category_name,
            CASE WHEN coalesce(b.brand_name, '') IN ('', '0') THEN 'House' ELSE b.brand_name END AS brand_x,
            row_number() OVER (ORDER BY lower(name) NULLS FIRST, product_id, source_option_id NULLS FIRST) AS row_no,
            """ + _SQL_DEC.format(c="price", p=18, s=2) + """ AS price_v,
            """ + _SQL_DEC.format(c="customs_price", p=18, s=2) + """ AS cost_v
          FROM sellable s LEFT JOIN brands b USING (brand_id) LEFT JOIN categories c USING (category_id)),
coded AS (SELECT *, upper(array_to_string(list_transform(string_split(brand_x, ' '), lambda x: substring(x, 1, 3)), ''))
                    AS code FROM named)
SELECT row_no, product_id, item_option_id AS option_id, item_sku AS sku, description, stock_control_group,
  '20' AS vat_code,
  CAST(CASE WHEN is_vat_free = 'no' THEN round(price_v * 0.8, 2) ELSE price_v END AS DECIMAL(18,2)) AS ex_vat_price,
  price_v AS price, code AS supplier_code, brand_x AS supplier_name, cost_v AS cost_price,
  'GBP' AS supplier_currency, '' AS supplier_product_code,
  CASE WHEN coalesce(isbn, '') IN ('', '0') THEN item_sku ELSE isbn END AS ean,
  0 AS carton_quantity,
  CAST(coalesce(""" + _SQL_DEC.format(c="weight", p=18, s=9) + """, 0) * 1000 AS DECIMAL(15,3)) AS weight_grams,
  """ + _SQL_DEC.format(c="height", p=12, s=3) + """ AS height,
  """ + _SQL_DEC.format(c="width", p=12, s=3) + """ AS width,
  """ + _SQL_DEC.format(c="depth", p=12, s=3) + """ AS depth,
  coalesce(upper(split_part(category_name, ' ', 1)), '') AS classification_code,
  category_name AS category, code AS brand_code, brand_x AS brand,
  code AS manufacturer_code, brand_x AS manufacturer_name
FROM coded"""


def catalog_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose catalog fields are missing or malformed, with the failed checks."""
    t = Tables(spark, data_dir)
    products = cat.assemble_products(t.field_values)
    known_brands = cat.brands(t.field_values).select("brand_id", F.lit(True).alias("_brand_ok"))
    known_categories = cat.categories(t.field_values).select("category_id",
                                                             F.lit(True).alias("_category_ok"))
    p = (products.join(known_brands, on="brand_id", how="left")
         .join(known_categories, on="category_id", how="left"))

    def yes_no(c: str):
        return ~F.coalesce(F.col(c).isin("yes", "no"), F.lit(False))

    checks = [
        ("sku", is_blank(F.col("sku"))),
        ("price", ~is_plain_decimal("price")),
        ("stock", ~is_base10_integer("stock")),
        ("available_from", parse_available_from("available_from").isNull()),
        ("is_digital", yes_no("is_digital")),
        ("is_pre_order", yes_no("is_pre_order")),
        ("is_vat_free", yes_no("is_vat_free")),
        ("brand", F.col("_brand_ok").isNull()),
        ("category", F.col("_category_ok").isNull()),
    ]
    gaps = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                    lambda x: x.isNotNull())
    return p.select("product_id", gaps.alias("gaps")).filter(F.size("gaps") > 0)


CATALOG_GAPS_SQL = "WITH " + _SQL_PRODUCTS + """,
checked AS (
  SELECT product_id, list_filter([
    CASE WHEN coalesce(sku, '') IN ('', '0') THEN 'sku' END,
    CASE WHEN NOT coalesce(regexp_matches(price, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$'), false) THEN 'price' END,
    CASE WHEN NOT coalesce(regexp_matches(stock, '^[+-]?[0-9]+$'), false) THEN 'stock' END,
    CASE WHEN NOT coalesce(regexp_matches(available_from,
                             '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$'), false)
              OR try_strptime(available_from, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'available_from' END,
    CASE WHEN coalesce(is_digital, '') NOT IN ('yes', 'no') THEN 'is_digital' END,
    CASE WHEN coalesce(is_pre_order, '') NOT IN ('yes', 'no') THEN 'is_pre_order' END,
    CASE WHEN coalesce(is_vat_free, '') NOT IN ('yes', 'no') THEN 'is_vat_free' END,
    CASE WHEN brand_id IS NULL OR brand_id NOT IN (SELECT brand_id FROM brands) THEN 'brand' END,
    CASE WHEN category_id IS NULL OR category_id NOT IN (SELECT category_id FROM categories) THEN 'category' END
  ], lambda x: x IS NOT NULL) AS gaps
  FROM products)
SELECT * FROM checked WHERE len(gaps) > 0"""


def latest_variant_per_option(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest variants row per option id, as option lookups see it."""
    v = Tables(spark, data_dir).variants
    return cat.latest_per_key(v, ["option_id"], "row_id").select(
        "option_id", "row_id", "product_id", "attr1", "attr2", "stock", "sku", "ean")


LATEST_VARIANT_PER_OPTION_SQL = """
SELECT option_id, row_id, product_id, attr1, attr2, stock, sku, ean FROM (
  SELECT *, row_number() OVER (PARTITION BY option_id ORDER BY row_id DESC) AS rn FROM variants)
WHERE rn = 1"""


#: When the catalog was last exported.
PREVIOUS_EXPORT = dt.datetime(2018, 6, 1)


def export_catalog_changes_job(t: Tables, out_dir: str, as_of: dt.datetime = cat.AS_OF,
                               previous: dt.datetime = PREVIOUS_EXPORT) -> DataFrame:
    """Compare the catalog with that of the previous export and write what the warehouse needs to know.

    ``changed.csv`` holds the added and changed items with their catalog columns,
    ``removed`` the ids of those withdrawn.
    """
    def catalog(values: DataFrame, moment: dt.datetime) -> DataFrame:
        products = cat.available_products(cat.assemble_products(values), moment)
        items = cat.resolve_relations(cat.catalog_items(cat.product_variants(products, t.variants)), values)
        items = items.select("*", *cat.catalog_price_columns(), F.lit(None).alias("row_no"))
        return cat.catalog_rows(items, ["source_option_id"]).drop("row_no")

    now = publish_version(catalog(t.field_values, as_of), out_dir, "catalog")
    changes = publish_version(cat.catalog_changes(catalog(t.field_values_before, previous), now), out_dir, "changes")
    new = changes.filter(F.col("action") != F.lit("remove")).select(
        F.col("product_id").alias("_product"), F.col("source_option_id").alias("_option"))
    same_item = F.col("product_id").eqNullSafe(F.col("_product")) & F.col("source_option_id").eqNullSafe(F.col("_option"))
    changed = now.join(new, same_item, "left_semi").orderBy("product_id", "source_option_id").drop("source_option_id")
    write_single_file(changed.select(csv_lines(changed.columns)), f"{out_dir}/changed.csv", ",".join(changed.columns))
    write_snapshot(changes.filter(F.col("action") == F.lit("remove")).select("product_id", "source_option_id"), out_dir, "removed")
    return changes


def export_catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog items added, changed or withdrawn since the previous export."""
    return export_catalog_changes_job(Tables(spark, data_dir), new_run_dir(spark, "export_catalog_changes"))


_SQL_KEYED_CATALOG = EXPORT_CATALOG_SQL.replace("SELECT row_no, product_id,", "SELECT source_option_id, product_id,")
_SQL_CATALOG_BEFORE = _SQL_KEYED_CATALOG.replace("field_values", "field_values_before").replace("2018-07-01", "2018-06-01")
_SQL_COMPARED = [
    "product_id", "option_id", "sku", "description", "stock_control_group", "vat_code", "ex_vat_price", "price", "supplier_code",
    "supplier_name", "cost_price", "supplier_currency", "supplier_product_code", "ean", "carton_quantity", "weight_grams", "height",
    "width", "depth", "classification_code", "category", "brand_code", "brand", "manufacturer_code", "manufacturer_name"]

EXPORT_CATALOG_CHANGES_SQL = f"""
WITH o AS (SELECT *, true AS there FROM ({_SQL_CATALOG_BEFORE})), n AS (SELECT *, true AS there FROM ({_SQL_KEYED_CATALOG})),
j AS (SELECT coalesce(n.product_id, o.product_id) AS product_id, coalesce(n.source_option_id, o.source_option_id) AS source_option_id,
  CASE WHEN o.there IS NULL THEN 'add' WHEN n.there IS NULL THEN 'remove' ELSE 'change' END AS action,
  CASE WHEN o.there AND n.there THEN list_filter([{", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in _SQL_COMPARED)}],
    lambda x: x IS NOT NULL) ELSE [] END AS fields
  FROM o FULL JOIN n ON o.product_id = n.product_id AND o.source_option_id IS NOT DISTINCT FROM n.source_option_id)
SELECT * FROM j WHERE action <> 'change' OR len(fields) > 0"""
