"""Removing runs of lines that repeat earlier text.

All texts together are one sequence of lines.  Distributed prefix doubling ranks
its suffixes: first by their first line, then by two lines, four, and so on.  A
round pairs each suffix's rank with that of the suffix as many lines further on,
sorts the distinct pairs over all tasks, and their places are the next ranks.

Suffixes that share their first lines stand side by side in that order, as an
interval with a longest common prefix of at least these lines.  Whether two
suffixes share a given number of lines is read off two ranks each.  Of the runs
in an interval the first in text order stays, and the others are deleted.

Only lines that occur twice can repeat, so suffixes start at such lines and end
at the next other one.  Runs are compared at the shortest lengths that count, and
a line has a word or more, so the number of rounds does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kessan.llm.tables import join_groups, read_table
from kessan.sources.memo import materialize


def shortest_runs(words: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """``first, length`` of the shortest runs with ``least_words`` words that
    start, and of those that end, at each of the lines with ``words`` words.

    They cover just the lines of all longer runs: a repeated run consists of the
    repeated shortest runs in it, so no other run has to be compared.
    """
    total = np.concatenate([[0], np.cumsum(words)])
    at = np.arange(len(words))
    ends = np.searchsorted(total, total[:-1] + least_words)
    starts = np.searchsorted(total, total[1:] - least_words, side="right") - 1
    first = np.concatenate([at[ends <= len(words)], starts[starts >= 0]])
    after = np.concatenate([ends[ends <= len(words)], at[starts >= 0] + 1])
    first, after = np.unique(np.stack([first, after]), axis=1)
    return first, after - first


def _text_id(docs: DataFrame) -> Column:
    return F.struct(docs["doc_id"], F.xxhash64(docs["text"]).alias("text_hash"))


def _lines(docs: DataFrame) -> DataFrame:
    """``text_id, at, words, rank, next`` for every line that isn't blank.  The last
    two are the halves of a 128-bit hash of the line without outer white space."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(i, 100) for whole in batches for i in range(0, whole.num_rows, 100)):
            of, at, words, hashes = [], [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                found = [line for line in map(str.strip, (text or "").split("\n")) if line]
                of += [i] * len(found)
                at += range(len(found))
                words += [len(line.split()) for line in found]
                hashes += [xxhash.xxh3_128_digest(line) for line in found]
            halves = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_id").take(pa.array(of, pa.int64())), pa.array(at, pa.int32()), pa.array(words, pa.int32()),
                 pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy())], ["text_id", "at", "words", "rank", "next"])

    docs = docs.select(_text_id(docs).alias("text_id"), "text")
    kind = docs.schema["text_id"].dataType.simpleString()
    return docs.mapInArrow(lines, f"text_id {kind}, at int, words int, rank long, next long")


def _ranked(suffixes: DataFrame, least: int = 1) -> DataFrame:
    """Replace ``rank, next`` by the place of this pair among all pairs in order.
    Suffixes whose pair occurs fewer than ``least`` times are left out."""
    pairs = suffixes.groupBy("rank", "next").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    places = materialize(pairs.orderBy("rank", "next").withColumn("place", F.monotonically_increasing_id()))
    return join_groups(suffixes, places, ["rank", "next"]).drop("rank", "next").withColumnRenamed("place", "rank")


def _stretches(lines: DataFrame, least_words: int) -> DataFrame:
    """``text_id, at, rank, lengths, longest``: lines in stretches of ``least_words``
    words or more, the lengths of the runs to compare that start there, and the
    greatest such length in the stretch."""

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(i, 100) for whole in batches for i in range(0, whole.num_rows, 100)):
            of, at, rank, lengths, longest = [], [], [], [], []
            for i, lines in enumerate(batch.column("lines")):
                fields = lines.values.flatten()
                order = np.argsort(fields[0].to_numpy())
                places, words, ranks = (f.to_numpy()[order] for f in fields)
                for part in np.split(np.arange(len(places)), np.flatnonzero(np.diff(places) != 1) + 1):
                    if words[part].sum() >= least_words:
                        first, length = shortest_runs(words[part], least_words)
                        of += [i] * len(part)
                        at.append(places[part])
                        rank.append(ranks[part])
                        lengths += np.split(length, np.searchsorted(first, np.arange(1, len(part))))
                        longest += [length.max()] * len(part)
            if of:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("text_id").take(pa.array(of)), pa.array(np.concatenate(at)), pa.array(np.concatenate(rank)),
                     pa.array(lengths, pa.list_(pa.int32())), pa.array(longest, pa.int32())],
                    ["text_id", "at", "rank", "lengths", "longest"])

    kind = lines.schema["text_id"].dataType.simpleString()
    return (lines.groupBy("text_id").agg(F.collect_set(F.struct("at", "words", "rank")).alias("lines"))
            .mapInArrow(stretches, f"text_id {kind}, at int, rank long, lengths array<int>, longest int"))


def _compared_runs(suffixes: DataFrame, least_words: int) -> DataFrame:
    """``text_id, at, length, rank, last``: runs, of which those with equal lines
    have equal ``length, rank, last``.

    ``rank`` covers the first lines of the run and ``last`` its last ones, each as
    many as the greatest power of two that fits; together they cover it all.
    """
    runs, size = [], 1
    while True:
        lasts = suffixes.select("text_id", F.col("at").alias("last_at"), F.col("rank").alias("last"))
        runs.append(suffixes.select("text_id", "at", "rank", F.explode("lengths").alias("length"))
                    .where((F.col("length") >= size) & (F.col("length") < 2 * size))
                    .withColumn("last_at", F.col("at") + F.col("length") - size)
                    .join(lasts, ["text_id", "last_at"]).drop("last_at"))
        size *= 2
        suffixes = suffixes.where(F.col("longest") >= size)
        if size > least_words or suffixes.isEmpty():
            return materialize(reduce(DataFrame.unionByName, runs))
        further = Window.partitionBy("text_id").orderBy("at")
        following = F.when(F.lead("at", size // 2).over(further) == F.col("at") + size // 2, F.lead("rank", size // 2).over(further))
        suffixes = materialize(_ranked(materialize(suffixes.withColumn("next", F.coalesce(following, F.lit(-1))))))


def repeated_runs(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """``text_id, first, after``: runs of lines, blank ones not counted, that repeat earlier text.

    Text order is that of ``doc_id``, then of a hash of the text, then of lines.
    A run that overlaps the first copy of the same lines starts after it.
    """
    lines = materialize(_lines(docs))
    runs = _compared_runs(materialize(_stretches(_ranked(lines, least=2), least_words)), least_words)
    keys = ["length", "rank", "last"]
    intervals = materialize(runs.groupBy(*keys).agg(F.min(F.struct("text_id", "at")).alias("origin"), F.count("*").alias("n"))
                            .where("n > 1"))
    after_origin = F.when(F.col("text_id") == F.col("origin.text_id"), F.col("origin.at") + F.col("length")).otherwise(0)
    return (join_groups(runs, intervals, keys).where(F.struct("text_id", "at") != F.col("origin"))
            .select("text_id", F.greatest("at", after_origin).alias("first"), (F.col("at") + F.col("length")).alias("after"))
            .where("first < after"))


def _without(texts: pd.Series, runs: pd.Series) -> pd.Series:
    """Texts without runs of lines; a blank line shares the fate of the line before it."""
    kept = []
    for text, found in zip(texts, runs):
        if text is not None and found is not None:
            lines = text.split("\n")
            number = np.maximum(np.cumsum([bool(line.strip()) for line in lines]) - 1, 0)
            gone = np.zeros(number[-1] + 2, int)
            for run in found:
                gone[run["first"]] += 1
                gone[run["after"]] -= 1
            text = "\n".join(line for line, cut in zip(lines, np.cumsum(gone)[number]) if not cut)
        kept.append(text)
    return pd.Series(kept, dtype=object)


def without_repeated_runs(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """``docs`` with every run of ``least_words`` words or more deleted from
    ``text`` where it repeats earlier text.

    Lines count as equal if they differ in outer white space only, and blank lines
    between them don't count.  The first copy of every run stays, also where later
    copies overlap it.  A text without repeats, or a null text, is unchanged; one
    that repeats entirely becomes empty.  Equal rows are one document and never
    repeat each other.  Other columns are kept, whatever their names.
    """
    runs = repeated_runs(docs, least_words).groupBy("text_id").agg(F.collect_list(F.struct("first", "after")).alias("runs"))
    without = F.pandas_udf(_without, "string").asNondeterministic()  # else a filter on the new text cuts it a second time
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), _text_id(docs).alias("text_id"))
    repeats = F.col("runs").isNotNull()
    cut = without(F.when(repeats, F.col("row.text")), "runs")  # other texts are not sent to Python
    return (rows.join(runs, "text_id", "left")
            .select(*(F.when(repeats, cut).otherwise(F.col("row.text")).alias("text") if c == "text" else F.col("row")[c].alias(c)
                      for c in docs.columns)))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that earlier documents hold."""
    return without_repeated_runs(read_table(spark, folder, "documents")).select("doc_id", "text")
