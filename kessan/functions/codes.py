"""Security-code normalisation.

The API prints 5-character codes (``13010``, ``366A0``); workbooks and
watchlists often carry the 4-character form (``1301``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kessan.functions.text import strip_ws


def five_char_code(col: Column) -> Column:
    """Append ``0`` to a code of exactly 4 characters; others pass unchanged."""
    return F.when(F.char_length(col) == 4, F.concat(col, F.lit("0"))).otherwise(col)


def watch_code(col: Column) -> Column:
    """Watchlist form: stripped, upper-cased, 4 characters widened to 5;
    null when nothing is left."""
    cleaned = F.upper(strip_ws(col))
    return F.when(cleaned != F.lit(""), five_char_code(cleaned))


def sheet_code(kind: Column, value: Column) -> Column:
    """Code from a workbook cell: a number is truncated to an integer and
    zero-padded to at least 4 digits; text is stripped, never padded."""
    as_long = value.try_cast("double").try_cast("long")
    padded = F.when(as_long.isNotNull(), F.format_string("%04d", as_long))
    return F.when(kind == F.lit("number"), padded).otherwise(strip_ws(value))
