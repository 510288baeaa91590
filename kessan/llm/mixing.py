"""Mixing sources to target weights by pivotal dependent rounding.

A source is given a target number of words, so each of its documents should
be taken target / size times, usually a fraction.  Whole copies are certain;
the fractions are rounded in pairs: one document passes probability to the
other until one of them is settled, with the expected number of words of the
pair unchanged.  Small hash buckets of each source are rounded side by side,
each leaves at most one open document, and the open ones meet in ever fewer
buckets.  A source so misses its target by less than one document.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kessan.llm.tables import join_groups, read_table
from kessan.sources.memo import materialize

WORDS = r"[^\x20\x09-\x0D]+"
MOST_COPIES = 3
BUCKET_ROWS = 4096
FAN_IN_BITS = 6


def word_count(text: str | Column) -> Column:
    """Number of words separated by ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def _in_order(sources: DataFrame) -> DataFrame:
    """``sources`` with their ``number`` in code-point order, null last, from 0.

    They are sorted over all tasks; one row per task then tells how many come before.
    """
    row = F.monotonically_increasing_id()  # the task in the bits from 33 on, the place in its rows below
    ordered = materialize(sources.orderBy(F.col("source").asc_nulls_last())
                          .withColumn("task", F.shiftright(row, 33)).withColumn("place", row.bitwiseAND(F.lit((1 << 33) - 1))))
    before = (ordered.groupBy("task").agg(F.count("*").alias("rows"))
              .withColumn("before", F.sum("rows").over(Window.orderBy("task")) - F.col("rows")).drop("rows"))
    return ordered.join(F.broadcast(before), "task").withColumn("number", F.col("before") + F.col("place")).drop("task", "place", "before")


def source_targets(sizes: DataFrame, most: float = MOST_COPIES) -> DataFrame:
    """``source, source_size, target`` from rows of ``source`` and ``size``.

    Sources in code-point order, null last, weigh 1, 2, 3, repeating.  They
    share the words of all sources by weight, but none gets more than ``most``
    times its own; what is left over goes to the others by weight.  So there
    is one level of words per weight at which all targets add up.  It rises
    from an even share, as sources reach their limit, until no other one does.
    """
    sources = materialize(_in_order(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
                          .withColumn("weight", F.col("number") % 3 + 1).drop("number"))
    limit = most * F.col("source_size")
    level, full = 0.0, None
    while True:
        is_full = limit <= F.lit(level) * F.col("weight")
        now = sources.agg(F.count(F.when(is_full, 1)).alias("full"), F.sum("source_size").alias("words"),
                          F.sum(F.when(is_full, limit)).alias("given"), F.sum(F.when(~is_full, F.col("weight"))).alias("open")).first()
        if now.full == full or not now.open:
            break
        full, level = now.full, max(level, ((now.words or 0) - (now.given or 0)) / now.open)
    return sources.select("source", "source_size", F.least(limit, F.lit(level) * F.col("weight")).cast("double").alias("target"))


def _settle_long(sizes: np.ndarray, settled: np.ndarray, draws: np.ndarray) -> None:
    """Settle documents too long to be balanced by single partners (over 1/64 of
    the open words) against all other open ones at once, in place."""
    for i in np.argsort(-sizes, kind="stable"):
        rest = (settled > 0) & (settled < 1)
        if not rest[i]:
            continue
        rest[i] = False
        words = sizes[rest].sum()
        if sizes[i] * 64 <= words or not words:
            return
        change = settled[i] - float(draws[i] < settled[i])
        shifted = settled[rest] + change * sizes[i] / words
        if shifted.min() > 0 and shifted.max() < 1:
            settled[i] -= change
            settled[rest] = shifted


def settle_pairs(sizes: np.ndarray, chances: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Round ``chances`` to 0 or 1, but for at most one, keeping ``sum(sizes * chances)``.

    Each step moves words between two open documents, in either direction with
    the odds that keep both expectations.
    """
    settled = chances.copy()
    _settle_long(sizes, settled, draws)
    still_open = None
    for i in np.flatnonzero((settled > 0) & (settled < 1)):
        if still_open is None:
            still_open = i
            continue
        a, b = still_open, i
        up = min((1 - settled[a]) * sizes[a], settled[b] * sizes[b])
        down = min(settled[a] * sizes[a], (1 - settled[b]) * sizes[b])
        moved = up if draws[i] * (up + down) < down else -down
        settled[a] += moved / sizes[a]
        settled[b] -= moved / sizes[b]
        settled[[a, b]] = np.where(np.abs(settled[[a, b]] - np.round(settled[[a, b]])) < 1e-9,
                                   np.round(settled[[a, b]]), settled[[a, b]])
        left = [j for j in (a, b) if 0 < settled[j] < 1]
        still_open = left[0] if left else None
    return settled


def _settle(group: pa.Table) -> pa.Table:
    group = group.take(pc.sort_indices(group, [("doc_id", "ascending"), ("size", "ascending")]))
    seed = zlib.crc32(repr((group["source"][0].as_py(), group["bucket"][0].as_py(), group.num_rows)).encode())
    settled = settle_pairs(group["size"].to_numpy().astype(float), group["chance"].to_numpy().copy(),
                           np.random.default_rng(seed).random(group.num_rows))
    return group.set_column(group.schema.get_field_index("chance"), "chance", pa.array(settled))


def mix_copies(sized: DataFrame, most: float = MOST_COPIES) -> DataFrame:
    """How often to take each document: ``doc_id, source, size, source_size,
    target, copies``.

    ``sized`` has ``doc_id, source, size``.  A document without words has
    nothing to weigh and is taken once.  The result depends only on the rows,
    not on their partitioning.
    """
    sized = materialize(sized.select("doc_id", "source", "size"))
    targets = source_targets(sized, most)
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    bits = max(0, int(np.ceil(np.log2(max(sized.count(), 1) / BUCKET_ROWS))))
    counts = sized.groupBy("source").agg(F.count("*").alias("n"))
    groups = materialize(targets.join(counts.withColumnRenamed("source", "of"), F.col("of").eqNullSafe(F.col("source")))
                         .select(F.struct("source").alias("key"), "source_size", "target", "n"))
    level = (join_groups(sized.withColumn("key", F.struct("source")), groups, ["key"])
             .select("doc_id", "source", "size", "source_size", "target",
                     F.when(F.col("size") == 0, 1).otherwise(F.floor(expected + F.lit(1e-9))).cast("int").alias("copies"),
                     F.when(F.col("size") == 0, 0.0).otherwise(F.greatest(F.lit(0.0), expected - F.floor(expected + F.lit(1e-9))))
                     .alias("chance"),
                     F.pmod(F.xxhash64("doc_id", "size"), F.lit(1 << bits)).alias("bucket")))
    is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
    done = []
    while True:
        level = materialize(level.groupBy("source", "bucket").applyInArrow(_settle, level.schema))
        if not bits:
            break
        done.append(level.where(~is_open))
        shift = min(bits, FAN_IN_BITS)
        bits -= shift
        level = level.where(is_open).withColumn("bucket", F.shiftright("bucket", shift))
    last_draw = F.pmod(F.xxhash64("doc_id", "size", F.lit("last")), F.lit(1 << 20)) / F.lit(float(1 << 20))
    settled = level.withColumn("chance", F.when(is_open, (last_draw < F.col("chance")).cast("double"))
                               .otherwise(F.col("chance")))
    for part in done:
        settled = settled.unionByName(part)
    return settled.select("doc_id", "source", "size", "source_size", "target",
                          (F.col("copies") + F.col("chance").cast("int")).alias("copies"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each document as often as it is taken.  Rows that share
    a ``doc_id`` are one document here and share its fate."""
    sizes = docs.select("doc_id", "source", word_count("text").alias("size"))
    one_each = sizes.groupBy("doc_id").agg(F.min("source").alias("source"), F.max("size").alias("size"))
    copies = mix_copies(one_each).where("copies > 0").select(F.col("doc_id").alias("taken_id"), "copies")
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    return (rows.join(copies, F.col("row.doc_id").eqNullSafe(F.col("taken_id")))
            .select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from every document when the sources are mixed to their targets."""
    docs = read_table(spark, folder, "documents")
    copies = mix_copies(docs.select("doc_id", "source", word_count("text").alias("size")))
    return copies.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
