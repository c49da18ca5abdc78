"""Column expressions for the shop's loosely typed text values.

Catalog fields, feed columns and order flags arrive as text.  These helpers
turn them into typed values the way the shop reads them, staying inside
Spark's built-in expressions so every plan keeps whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends by the SKU file trim: space, tab, line
# feed, carriage return, NUL and vertical tab.
TRIM_CHARACTERS = " \t\n\r\x00\x0b"

# Patterns end with \z (the very end of the text): Java's $ would also accept
# a trailing line break.
# A plain decimal number: optional sign, digits, optional point (no exponent).
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# A base-10 integer: optional sign, digits, no spaces.
BASE10_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# Date-time layout of the catalog's available-from field.
AVAILABLE_FROM_FORMAT = "yyyy-MM-dd HH:mm:ss"
AVAILABLE_FROM_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for NULL, '' and '0': the shop's notion of an empty value."""
    c = _col(c)
    return c.isNull() | c.isin("", "0")


def blank_as_null(c: Column | str) -> Column:
    """The value, or NULL when it is blank."""
    c = _col(c)
    return F.when(~is_blank(c), c)


def trim_feed_value(c: Column | str) -> Column:
    """Trim spaces, tabs, CR, LF, NUL and vertical tabs at both ends only."""
    return F.btrim(_col(c), F.lit(TRIM_CHARACTERS))


def plain_decimal(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Text read as a plain decimal number, else NULL (never raises)."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL_PATTERN), c.try_cast(f"decimal({precision},{scale})"))


def base10_integer(c: Column | str) -> Column:
    """Text read as a signed base-10 integer (bigint), else NULL."""
    c = _col(c)
    return F.when(c.rlike(BASE10_INTEGER_PATTERN), c.try_cast("bigint"))


def is_plain_decimal(c: Column | str) -> Column:
    return F.coalesce(_col(c).rlike(PLAIN_DECIMAL_PATTERN), F.lit(False))


def is_base10_integer(c: Column | str) -> Column:
    return F.coalesce(_col(c).rlike(BASE10_INTEGER_PATTERN), F.lit(False))


def parse_available_from(c: Column | str) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` text as a zone-less timestamp, else NULL."""
    c = _col(c)

    def part(start: int, length: int) -> Column:
        return F.substring(c, start, length).cast("int")

    return F.when(c.rlike(AVAILABLE_FROM_PATTERN),
                  F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2),
                                           part(12, 2), part(15, 2), part(18, 2)))


def zoneless(moment: dt.datetime) -> Column:
    """A zone-less timestamp literal, built from text so no time zone applies."""
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def file_name_of(path: Column | str) -> Column:
    """The text after the last '/' of a path (the whole path without one)."""
    return F.substring_index(_col(path), "/", -1)
