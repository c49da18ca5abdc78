"""Column expressions against brute-force Python versions on generated inputs.

Inputs are generated text and numbers, made up for the tests.  Each test
evaluates many generated rows in one Spark job and compares row by row.
"""

import csv
import io
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parcelworks.functions.codes import brand_code, classification_code, generated_sku
from parcelworks.functions.csv import split_csv_line
from parcelworks.functions.text import base10_integer, is_blank, trim_feed_value
from parcelworks.operators.orders import unit_price

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

FIELD_TEXT = st.text(alphabet=st.sampled_from(list('ab ,"xé0-')), max_size=8)
ROWS = st.lists(st.lists(FIELD_TEXT, min_size=1, max_size=6), min_size=1, max_size=40)


def _csv_line(fields):
    out = io.StringIO()
    csv.writer(out, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(fields)
    return out.getvalue()


@SETTINGS
@given(ROWS)
def test_csv_split_inverts_a_csv_writer(spark, rows):
    lines = [_csv_line(r) for r in rows]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r.i: r.f for r in df.select("i", split_csv_line(F.col("line")).alias("f")).collect()}
    for i, fields in enumerate(rows):
        assert got[i] == fields


def _first3(text):
    return "".join(piece[:3] for piece in text.split(" "))


def _brute_sku(description, brand, category):
    if category == "Magazine":
        return ("MON-" + description.replace(" ", "-")).upper()
    prefix = "" if brand in (None, "", "0") else brand[:3] + "-"
    parts = description.split(" - ")
    sku = prefix + _first3(parts[0].replace("& ", "").replace(".", ""))
    for extra in parts[1:3]:
        sku += "-" + extra.replace(" ", "")
    return sku.upper()


WORDS = st.text(alphabet=st.sampled_from(list("abAB &.-0 é")), max_size=20)


@SETTINGS
@given(st.lists(st.tuples(WORDS, st.one_of(st.none(), WORDS),
                          st.sampled_from(["Magazine", "magazine", "Books", None])), min_size=1, max_size=40))
def test_codes_match_plain_python_rules(spark, rows):
    df = spark.createDataFrame([(i, d, b, c) for i, (d, b, c) in enumerate(rows)],
                               "i int, d string, b string, c string")
    got = {r.i: r for r in df.select(
        "i", generated_sku(F.col("d"), F.col("b"), F.col("c")).alias("sku"),
        brand_code(F.col("d")).alias("code"), classification_code(F.col("d")).alias("cls")).collect()}
    for i, (d, b, c) in enumerate(rows):
        assert got[i].sku == _brute_sku(d, b, c)
        assert got[i].code == _first3(d).upper()
        assert got[i].cls == ("" if d.startswith(" ") or d == "" else d.split(" ")[0].upper())


AMOUNTS = st.decimals(min_value=Decimal("-9999.99"), max_value=Decimal("9999.99"), places=2,
                      allow_nan=False, allow_infinity=False)


@SETTINGS
@given(st.lists(st.tuples(AMOUNTS, st.integers(min_value=-50, max_value=50)), min_size=1, max_size=60))
def test_unit_price_matches_decimal_half_up(spark, rows):
    df = spark.createDataFrame([(i, a, q) for i, (a, q) in enumerate(rows)],
                               "i int, amount decimal(18,2), quantity bigint")
    got = {r.i: r.p for r in df.select("i", unit_price().alias("p")).collect()}
    for i, (a, q) in enumerate(rows):
        expected = None if q == 0 else (a / Decimal(q)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert got[i] == expected


TEXTS = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list(" \t\r\n\x00\x0b+-0123a")), max_size=8))


@SETTINGS
@given(st.lists(TEXTS, min_size=1, max_size=60))
def test_text_helpers_match_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r for r in df.select("i", is_blank("v").alias("blank"), base10_integer("v").alias("n"),
                                     trim_feed_value("v").alias("t")).collect()}
    for i, v in enumerate(values):
        assert got[i].blank == (v is None or v in ("", "0"))
        ok = v is not None and len(v) > 0 and (v.isdigit() or (v[0] in "+-" and v[1:].isdigit()))
        assert got[i].n == (int(v) if ok else None)
        assert got[i].t == (None if v is None else v.strip(" \t\r\n\x00\x0b"))
