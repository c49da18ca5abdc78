"""CSV field splitting for feed lines held as text rows.

The warehouse sends CSV files whose header differs between files.  Feed lines
are split here with built-in expressions: commas separate fields, a field that
starts with a double quote may hold commas up to the closing quote, and a doubled
quote inside it stands for one quote.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field with the comma before it.  A double quote encloses a field only as its first
# character; elsewhere it is plain text.  An unclosed quote runs to the end of the line.
_ENCLOSED = r'"([^"]*+(?:""[^"]*+)*+)"?'
_FIELD = r',("[^"]*+(?:""[^"]*+)*+(?:"[^,]*+|\z)|[^,]*+)'


def _unquote(field: Column) -> Column:
    inner = F.replace(F.regexp_extract(field, "^" + _ENCLOSED, 1), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), F.concat(inner, F.regexp_replace(field, "^" + _ENCLOSED, ""))).otherwise(field)


def split_csv_line(line: Column) -> Column:
    """array<string> of the line's fields, unquoted."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1)), _unquote)


def field_by_name(fields: Column, header: Column, name: str) -> Column:
    """The field under header ``name``; NULL when the header lacks it or the row is short."""
    position = F.array_position(header, F.lit(name))
    return F.try_element_at(fields, F.when(position > 0, position.cast("int")))
