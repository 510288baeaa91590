"""Similarity join of documents on the Jaccard similarity of word shingles.

Texts with equal shingle sets form a class; one member stands for it.  A class
then meets only classes that may be similar: the range of shingle hashes is cut
into more parts than two similar sets can differ in, so such sets agree on
whole parts, and the hash of a part is a key to meet on.  In small sets such parts
may be empty, so these meet on runs of neighbouring hashes, some of which two
similar sets always share.

Classes that meet are joined with signature trees.  A leaf holds a set's bitmap
and size, an inner node the OR of its children's bitmaps and the range of their
sizes.  Two trees are descended together, and a pair of nodes is left as soon
as the overlap that is possible between them is too small.  Pairs of leaves
that remain are compared exactly, unless they are connected already.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kessan.llm.components import connected_components
from kessan.llm.shingles import scramble, shingle_sets
from kessan.llm.tables import read_table
from kessan.sources.memo import materialize

MOST_PARTS = 48
SMALL_SET = 64
BLOCK_SHINGLES = 40_000
FAN_OUT = 8
FILTER_BITS = 24
COMPARED_WORDS = 500_000


def size_bounds(percent: int, largest: int) -> list[int]:
    """Where classes of set sizes begin.  Sets of ``percent`` similarity lie in
    one class or in neighbouring ones; smaller sets must be equal to be similar."""
    bounds = [-(-percent // (100 - percent))]
    while bounds[-1] <= largest or len(bounds) < 3:
        bounds.append(bounds[-1] * 100 // percent + 1)
    bounds.append(bounds[-1] * 100 // percent + 1)
    return bounds


def size_schemes(n: int, bounds: list[int]) -> list[int]:
    """The schemes a set of size ``n`` takes part in: its class's, shared with the
    next larger class, and that of the next smaller class."""
    own = bisect_right(bounds, n) - 1
    return [s for s in (own, own - 1) if s >= 0]


def run_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of runs of neighbours in a sorted set, of which similar sets share one.

    If two sets differ in d shingles, they have at least r * d in common, with r =
    percent / (100 - percent).  Each difference breaks at most w - 1 of the runs of
    w common neighbours, so with w = (r + 1) / 2 one of the first w * d + 1 is whole.
    """
    differences = len(shingles) * (100 - percent) // percent
    width = max(1, (percent // (100 - percent) + 1) // 2)
    if not differences or len(shingles) < width:
        return shingles[:0]
    runs = np.lib.stride_tricks.sliding_window_view(shingles, width)[:width * differences + 1]
    return scramble(scramble(runs).sum(axis=1, dtype=np.uint64))


def part_keys(shingles: np.ndarray, percent: int, bounds: list[int]) -> np.ndarray:
    """Hashes of the parts of a set, of which similar sets share some.

    Sets in a scheme differ in at most D shingles, so of D + 3 parts they share
    three or more.  Of large sets the first ``MOST_PARTS`` parts will do: over a
    third of all parts are shared, so the chance that none of these is, is below
    1e-7.  Parts with next to nothing in them say nothing and are left out.
    Sets below ``SMALL_SET``, and those that may be similar to one, have run keys.
    """
    keys = [run_keys(shingles, percent)] if len(shingles) * percent < SMALL_SET * 100 else []
    if len(shingles) < SMALL_SET:
        return keys[0]
    sums = np.concatenate([[np.uint64(0)], np.cumsum(scramble(shingles), dtype=np.uint64)])
    for scheme in size_schemes(len(shingles), bounds):
        parts = (bounds[scheme + 1] - 1) * (100 - percent) // percent + 3
        used = min(parts, MOST_PARTS)
        edges = (np.arange(used) * (2**64 // parts)).astype(np.uint64)
        cut = np.append(np.searchsorted(shingles, edges),
                        len(shingles) if used == parts else np.searchsorted(shingles, np.uint64(used * (2**64 // parts))))
        told = np.diff(cut) >= 2
        number = np.arange(used, dtype=np.uint64) + np.uint64(scheme * MOST_PARTS)
        keys.append(scramble(sums[cut[1:]] - sums[cut[:-1]] + scramble(number))[told])
    return np.concatenate(keys) if keys else shingles[:0]


@dataclass
class Level:
    """Nodes of one level of a signature tree.  ``slack`` is the most by which a
    set below a node exceeds the bits set in its bitmap."""

    bits: np.ndarray
    low: np.ndarray
    high: np.ndarray
    slack: np.ndarray


def signature_tree(sets: list[np.ndarray]) -> list[Level]:
    """Levels from the leaves, in the order of ``sets``, to the root."""
    sizes = np.array([len(s) for s in sets], np.int64)
    width = 1 << max(6, int(16 * sizes.max(initial=1) - 1).bit_length())
    bits = np.zeros((len(sets), width // 64), np.uint64)
    for row, s in zip(bits, sets):
        place = s & np.uint64(width - 1)
        np.bitwise_or.at(row, (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63)))
    levels = [Level(bits, sizes, sizes, sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64))]
    while len(levels[-1].low) > 1:
        below = levels[-1]
        at = np.arange(0, len(below.low), FAN_OUT)
        levels.append(Level(np.bitwise_or.reduceat(below.bits, at), np.minimum.reduceat(below.low, at),
                            np.maximum.reduceat(below.high, at), np.maximum.reduceat(below.slack, at)))
    return levels


def _may_be_similar(level: Level, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    fits = (level.high[a] * 100 >= level.low[b] * percent) & (level.high[b] * 100 >= level.low[a] * percent)
    fits = np.flatnonzero(fits)
    kept = []
    for part in np.array_split(fits, max(1, len(fits) * level.bits.shape[1] // COMPARED_WORDS)):
        x, y = a[part], b[part]
        common = np.bitwise_count(level.bits[x] & level.bits[y]).sum(axis=1, dtype=np.int64)
        most = common + np.minimum(level.slack[x], level.slack[y])
        kept.append(part[most * (100 + percent) >= (level.low[x] + level.low[y]) * percent])
    return np.concatenate(kept)


def similar_candidates(levels: list[Level], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of leaves that descending the tree against itself does not rule out."""
    a = b = np.zeros(1, np.int64)
    for depth in range(len(levels) - 1, -1, -1):
        if depth < len(levels) - 1:
            child = np.arange(FAN_OUT)
            a, b = ((FAN_OUT * a)[:, None, None] + child[None, :, None] + 0 * child,
                    (FAN_OUT * b)[:, None, None] + 0 * child[None, :, None] + child)
            a, b = a.ravel(), b.ravel()
            inside = (a <= b) & (b < len(levels[depth].low))
            a, b = a[inside], b[inside]
        kept = _may_be_similar(levels[depth], a, b, percent)
        a, b = a[kept], b[kept]
    return a[a < b], b[a < b]


def link_sets(sets: list[np.ndarray], blocks: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets; of two blocks, only links across."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    a, b = similar_candidates(signature_tree([sets[i] for i in order]), percent)
    a, b = order[a], order[b]
    if blocks.min() != blocks.max():
        across = blocks[a] != blocks[b]
        a, b = a[across], b[across]
    root = list(range(len(sets)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    links = []
    for x, y in zip(a.tolist(), b.tolist()):
        rx, ry = find(x), find(y)
        if rx != ry:
            both = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
            if both * 100 >= (len(sets[x]) + len(sets[y]) - both) * percent:
                root[rx] = ry
                links.append((x, y))
    return links


def _shingle_classes(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles``, two keys that are equal for equal sets, and part keys."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, first, second, parts = [], [], [], []
            bounds = size_bounds(percent, 1000)
            for s in shingle_sets(batch.column("text"), words):
                if len(s) >= bounds[-3]:
                    bounds = size_bounds(percent, len(s))
                sizes.append(len(s))
                first.append(scramble(s).sum(dtype=np.uint64))
                second.append(scramble(s ^ np.uint64(0x5555555555555555)).sum(dtype=np.uint64))
                parts.append(part_keys(s, percent, bounds))
            flat = np.concatenate(parts) if parts else np.empty(0, np.uint64)
            offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(np.array(first, np.uint64).view(np.int64)),
                 pa.array(np.array(second, np.uint64).view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64)))],
                ["doc_id", "n_shingles", "first_key", "second_key", "parts"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        keyed, f"doc_id {id_type}, n_shingles long, first_key long, second_key long, parts array<long>")


def _cells(groups: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """``node, block, cell``: which blocks of a group of classes are compared.

    A group is cut by set size, and into blocks of about ``BLOCK_SHINGLES``
    shingles; each pair of blocks is one cell, so no task gets a whole group.
    """
    bounds = F.lit(size_bounds(percent, classes.agg(F.max("n_shingles")).first()[0] or 0))
    own = F.size(F.filter(bounds, lambda bound: bound <= F.col("n_shingles"))) - 1
    members = (groups.join(classes.select(F.col("class_id").alias("node"), "n_shingles"), "node")
               .withColumn("scheme", F.explode(F.filter(F.array(own, own - 1), lambda scheme: scheme >= 0))))
    blocks = (members.groupBy("component", "scheme")
              .agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"), F.count("*").alias("members"))
              .where("members > 1"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    return (members.join(blocks, ["component", "scheme"]).withColumn("block", block)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("node", "block", F.xxhash64("component", "scheme", F.least("block", "other"), F.greatest("block", "other"))
                    .alias("cell")))


def _linked(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links within each cell, from rows of ``cell, block, doc_id, text``."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, cell = [], None

        def links() -> pa.RecordBatch:
            ids = [i for i, _, _ in held]
            found = link_sets([s for _, _, s in held], np.array([b for _, b, _ in held]), percent) if len(held) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([ids[x] for x, _ in found], pa.int64()),
                                               pa.array([ids[y] for _, y in found], pa.int64())], ["one", "other"])

        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("cell", "doc_id", "block"))
            for key, doc_id, block, shingles in zip(*columns, shingle_sets(batch.column("text"), words)):
                if key != cell:
                    if held:
                        yield links()
                    held, cell = [], key
                held.append((doc_id, block, shingles))
        if held:
            yield links()

    return (texts.repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(linked, "one long, other long"))


def _possible(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``docs`` without most of those whose ``doc_id`` is not in ``wanted``.

    The ids wanted are marked in a bitmap of 2**``FILTER_BITS`` bits, at most
    262,144 rows of 64 bits, which is broadcast; other texts need not be shuffled.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << FILTER_BITS))
    bit = F.expr("shiftleft(1L, cast(pmod(xxhash64(doc_id), 64) as int))")
    marks = (wanted.select(F.shiftright(place, 6).alias("word"), bit.alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("marks")))
    return (docs.join(F.broadcast(marks), F.shiftright(place, 6) == F.col("word"))
            .where(F.col("marks").bitwiseAND(bit) != 0)
            .drop("word", "marks"))


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id``: documents connected by links between
    texts whose sets of ``words``-word shingles have a Jaccard similarity of
    ``percent`` or more.

    ``component_id`` is the smallest ``doc_id`` that links reach.  Texts without
    words, null ones too, are linked with nothing.  A text with fewer words than
    a shingle has one shingle.  Ids are whole numbers; rows may share one.
    """
    keys = ["first_key", "second_key", "n_shingles"]
    keyed = materialize(_shingle_classes(docs, words, percent))
    classes = materialize(keyed.where("n_shingles > 0").groupBy(*keys)
                          .agg(F.min("doc_id").alias("class_id"), F.first("parts").alias("parts")))
    parts = classes.select("class_id", F.explode("parts").alias("part"))
    shared = parts.groupBy("part").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low < high")
    meetings = parts.join(shared, "part").where("class_id > low").select("class_id", "low")
    cells = materialize(_cells(connected_components(meetings, "class_id", "low"), classes, percent))
    wanted = cells.groupBy(F.col("node").alias("doc_id")).agg(F.collect_list(F.struct("cell", "block")).alias("cells"))
    texts = (_possible(docs.select("doc_id", "text"), wanted).join(wanted, "doc_id")
             .select("doc_id", "text", F.explode("cells").alias("at")).select("doc_id", "text", "at.*"))
    components = connected_components(_linked(texts, words, percent), "one", "other")
    named = (classes.join(components.withColumnRenamed("node", "class_id"), "class_id", "left")
             .select(*(F.col(k).alias(f"of_{k}") for k in keys), F.coalesce("component", "class_id").alias("found")))
    return (keyed.join(named, [F.col(k) == F.col(f"of_{k}") for k in keys], "left")
            .select("doc_id", "n_shingles", F.coalesce("found", "doc_id").alias("component_id")))


def shingle_components(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share nine tenths of their three-word shingles, directly or
    through others."""
    return similar_documents(read_table(spark, folder, "documents"), words=3, percent=90)
