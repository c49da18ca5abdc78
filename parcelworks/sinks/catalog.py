"""The warehouse catalog as a file.

Rows are range-partitioned on ``row_no`` and sorted within each partition, so the parts
that the tasks write hold the catalog in counter order.  The delimited form joins them to
one file under one header line, the HTML form to one file with a table row per catalog
row; the Parquet form is a folder of parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelworks.sinks.single_file import write_single_file

CSV = "csv"
PARQUET = "parquet"
HTML = "html"


def _html_text(c):
    """Text with the HTML special characters &, < and > escaped."""
    for raw, escaped in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        c = F.replace(c, F.lit(raw), F.lit(escaped))
    return c


def csv_lines(columns: list[str]) -> Column:
    """Each row's ``columns`` as a line of delimited text; values are written as they are, without trimming."""
    return F.to_csv(F.struct(*columns), {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})


def _ordered(rows: DataFrame) -> DataFrame:
    return rows.repartitionByRange("row_no").sortWithinPartitions("row_no")


def write_catalog(rows: DataFrame, path: str, fmt: str = CSV) -> str:
    """Write catalog ``rows`` (with ``row_no``) to ``path`` as CSV, Parquet or HTML rows."""
    ordered = _ordered(rows)
    if fmt == CSV:
        write_single_file(ordered.select(csv_lines(rows.columns)), path, ",".join(rows.columns))
    elif fmt == PARQUET:
        ordered.write.mode("errorifexists").parquet(path)
    elif fmt == HTML:
        cells = [F.concat(F.lit("<td>"), _html_text(F.coalesce(F.col(c).cast("string"), F.lit(""))),
                          F.lit("</td>")) for c in rows.columns]
        write_single_file(ordered.select(F.concat(F.lit("<tr>"), *cells, F.lit("</tr>"))), path)
    else:
        raise ValueError(f"unknown catalog format {fmt!r}")
    return path
