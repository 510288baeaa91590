"""Keep one row per key by an explicit order.

Rows carry no order in Spark, so "first row wins" needs an order taken
from the data.  The winner is picked with ``min_by`` in a grouped
aggregate: Spark combines map-side before the shuffle, so a key that
holds a large share of all rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys`` (nulls group together): the row whose ``order``
    values are smallest, compared left to right.  Columns are kept whole
    from the winning row, never mixed across rows."""
    rest = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    payload = F.struct(*[F.col(c) for c in rest])
    return (df.groupBy(*keys).agg(F.min_by(payload, ordering).alias("_w"))
            .select(*keys, *[F.col("_w")[c].alias(c) for c in rest]))


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` values are greatest."""
    rest = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    payload = F.struct(*[F.col(c) for c in rest])
    return (df.groupBy(*keys).agg(F.max_by(payload, ordering).alias("_w"))
            .select(*keys, *[F.col("_w")[c].alias(c) for c in rest]))
