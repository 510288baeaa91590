"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end of a string (covers U+3000, tabs, newlines).
STRIP_PATTERN = r"(?U)^\s+|\s+$"


def strip_ws(col: Column) -> Column:
    """Strip Unicode white space from both ends; null stays null."""
    return F.regexp_replace(col, F.lit(STRIP_PATTERN), F.lit(""))


def clean_text(col: Column) -> Column:
    """Stripped text, with a missing value turned into the empty string."""
    return F.coalesce(strip_ws(col), F.lit(""))


def nullif_empty(col: Column) -> Column:
    """Null when the value is the empty string."""
    return F.when(col != F.lit(""), col)


def non_empty(col: Column) -> Column:
    """True when the value is neither null nor empty."""
    return col.isNotNull() & (col != F.lit(""))
