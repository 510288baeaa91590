"""Covered-period extraction from refusal messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kessan.functions.dates import parse_ymd
from kessan.functions.text import nullif_empty

# Two ASCII dates around an ASCII tilde, with optional Unicode white space.
PERIOD_PATTERN = (r"([0-9]{4}-[0-9]{2}-[0-9]{2})\p{IsWhite_Space}*~"
                  r"\p{IsWhite_Space}*([0-9]{4}-[0-9]{2}-[0-9]{2})")


def extract_period(message: Column) -> Column:
    """``struct(period_from, period_to)`` text of the first ``D1 ~ D2`` in the
    message, not validated; two nulls when there is none."""
    return F.struct(
        nullif_empty(F.regexp_extract(message, PERIOD_PATTERN, 1)).alias("period_from"),
        nullif_empty(F.regexp_extract(message, PERIOD_PATTERN, 2)).alias("period_to"),
    )


def valid_period(period_from: Column, period_to: Column) -> Column:
    """``struct(lo, hi)`` dates when both are real dates and ordered, else nulls."""
    lo = parse_ymd(period_from)
    hi = parse_ymd(period_to)
    ok = lo.isNotNull() & hi.isNotNull() & (lo <= hi)
    return F.struct(F.when(ok, lo).alias("lo"), F.when(ok, hi).alias("hi"))
