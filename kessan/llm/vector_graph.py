"""Near-duplicate vectors by searching a flat, robust-pruned graph.

Vectors of one label are dealt to overlapping shards around pivot vectors, and
large shards are cut into blocks, so that every task holds a bounded index.  A
block's graph is built on small overlapping clusters: each point keeps close
neighbours that no kept neighbour already leads to, and the adjacency lists of
all clusters are united.  A query starts at the medoids nearest to it, walks
greedily towards itself, and then expands every vector it finds in range.

Recall is checked twice.  Some vectors of each large label are compared with all
vectors of the label, and vectors are indexed and searched for in as many shards
as it takes to bring linked ones together.  Each block checks a few of its
queries by brute force and searches again with a wider beam if it missed too much.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kessan.llm.components import connected_components
from kessan.llm.tables import read_table
from kessan.sources.memo import materialize

SHARD_ROWS = 4096
BLOCK_ROWS = 2048
MOST_PIVOTS = 4096
SHARDS_EACH = 4
CLUSTER_ROWS = 128
DEGREE = 16
ALPHA = 1.2
LEAST_RECALL = 0.995
#: In how many of its nearest shards a vector is searched for and indexed, least first.
REACHES = [(3, 4), (6, 6), (12, 12), (24, 24)]
LEAST_TOGETHER = 0.98
MOST_AUDITED = 2048


def unit_rows(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Vectors of one dimension as rows of length one, in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dimension)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def pruned_neighbours(points: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` neighbours of each point, -1 where there are fewer.

    Of the closest points, nearest first, one is kept unless a kept one is
    ``ALPHA`` times closer to it than the point itself is.
    """
    distance = np.sqrt(np.maximum(0, 2 - 2 * points @ points.T))
    np.fill_diagonal(distance, np.inf)
    near = np.argsort(distance, axis=1)[:, :min(3 * DEGREE, len(points) - 1)]
    to_point = np.take_along_axis(distance, near, axis=1)
    reached, kept = np.zeros(near.shape, bool), np.zeros(near.shape, bool)
    for j in range(near.shape[1]):
        kept[:, j] = ~reached[:, j] & (kept.sum(axis=1) < DEGREE)
        reached |= kept[:, j, None] & (ALPHA * distance[near[:, j, None], near] <= to_point)
    lists = np.where(kept, near, -1)
    return -np.sort(-lists, axis=1)[:, :DEGREE]


@dataclass
class FlatGraph:
    """Unit vectors, their neighbours one list after the other, where each list
    begins, and the clusters' medoids."""

    points: np.ndarray
    neighbours: np.ndarray
    begins: np.ndarray
    medoids: np.ndarray


def build_graph(points: np.ndarray) -> FlatGraph:
    """Graph over a block, from clusters in which each point lies twice."""
    n = len(points)
    count = -(-2 * n // CLUSTER_ROWS)
    centres = np.random.default_rng(5).choice(n, min(count, n), replace=False)
    each = min(2, len(centres))
    nearest = np.argpartition(-(points @ points[centres].T), each - 1, axis=1)[:, :each]
    medoids = []
    clusters = [part for c in range(len(centres)) if len(members := np.flatnonzero((nearest == c).any(axis=1)))
                for part in np.array_split(members, -(-len(members) // (4 * CLUSTER_ROWS)))]
    edges = [np.empty(0, np.int64)]
    for members in clusters:
        own = points[members]
        medoids.append(members[np.argmax(own @ own.mean(axis=0))])
        if len(members) > 1:
            found = pruned_neighbours(own)
            one, other = np.repeat(members, found.shape[1])[found.ravel() >= 0], members[found[found >= 0]]
            edges += [one * n + other, other * n + one]  # each edge leads both ways
    united = np.unique(np.concatenate(edges))
    return FlatGraph(points, united % n, np.searchsorted(united, np.arange(n + 1) * n), np.unique(medoids))


def range_search(graph: FlatGraph, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``query, point, cosine`` of points found with a cosine of ``least`` or more."""
    n, many = len(graph.points), len(queries)
    seen = np.zeros(many * n, bool)
    starts = min(beam, len(graph.medoids))
    first = np.argpartition(-(queries @ graph.points[graph.medoids].T), starts - 1, axis=1)[:, :starts]
    new = np.unique((np.arange(many)[:, None] * n + graph.medoids[first]).ravel())
    best = np.full(many, -2.0)
    found = []
    while len(new):
        seen[new] = True
        query, point = new // n, new % n
        cosine = np.concatenate([np.einsum("ij,ij->i", queries[query[p]], graph.points[point[p]])
                                 for p in np.array_split(np.arange(len(new)), len(new) // 100_000 + 1)])
        within = cosine >= least
        found.append((query[within], point[within], cosine[within]))
        # Expand all that is in range, and of the rest the best few while they come closer.
        order = np.lexsort((-cosine, query))
        begins = np.searchsorted(query[order], np.arange(many))
        rank = np.empty(len(new), int)
        rank[order] = np.arange(len(new)) - begins[query[order]]
        expand = within | (rank < beam) & (cosine > best[query] - 0.05) & (best[query] < least)
        np.maximum.at(best, query, cosine)
        begin, length = graph.begins[point[expand]], np.diff(graph.begins)[point[expand]]
        at = np.repeat(begin - np.cumsum(length) + length, length) + np.arange(length.sum())
        mark = np.zeros(many * n, bool)
        mark[np.repeat(query[expand] * n, length) + graph.neighbours[at]] = True
        new = np.flatnonzero(mark & ~seen)
    return tuple(np.concatenate(x) for x in zip(*found))


def search_block(points: np.ndarray, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """``query, point`` pairs in range, with the recall checked on some queries."""
    graph = build_graph(points)
    checked = np.arange(0, len(queries), max(1, len(queries) // 64))
    expected = int((queries[checked] @ points.T >= least).sum())
    beam = 2
    while True:
        query, point, _ = range_search(graph, queries, least, beam)
        if np.isin(query, checked).sum() >= LEAST_RECALL * expected or beam >= len(points):
            return query, point
        beam *= 4


def _nearest(rows: np.ndarray, pivots: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` pivots nearest to each row, nearest first."""
    return np.argsort(-(rows @ pivots.T), axis=1, kind="stable")[:, :count]


def _spaces(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    """Each label and dimension of a batch, with its rows."""
    spaces = np.stack([batch.column(c).to_numpy() for c in ("label", "dimension")], axis=1)
    for label, dimension in np.unique(spaces, axis=0):
        yield (int(label), int(dimension)), np.flatnonzero((spaces == (label, dimension)).all(axis=1))


def _in_common(asking: np.ndarray, indexed: np.ndarray) -> np.ndarray:
    """Whether rows of two equally long lists of shards have one in common."""
    common = np.zeros(len(asking), bool)
    for shard in asking.T:
        for other in indexed.T:
            common |= shard == other
    return common


def _reaches(vectors: DataFrame, pivots: dict[tuple[int, int], np.ndarray], every: int, least: float) -> dict[tuple[int, int], tuple[int, int]]:
    """For labels of many shards, in how many a vector is searched for and indexed.

    Sampled vectors are compared with all others of their label.  The least reach
    is taken that brings a sampled vector together with ``LEAST_TOGETHER`` of its
    links on average; if none does, vectors are indexed in all shards.
    """
    large = {space: near for space, near in pivots.items() if len(near) > SHARDS_EACH}
    if not large:
        return {}
    most = min(MOST_AUDITED, 8 * MOST_AUDITED // len(large) + 1)
    rates = vectors.sparkSession.createDataFrame(
        [(*space, max(1, every * len(near) // most)) for space, near in large.items()], "label long, dimension int, rate long")
    drawn = (vectors.join(F.broadcast(rates), ["label", "dimension"])
             .where(F.pmod(F.xxhash64("vec_id", F.lit("audit")), F.col("rate")) == 0)
             .select("vec_id", "embedding", "label", "dimension").toArrow().combine_chunks())
    widest = max(max(reach) for reach in REACHES)
    audited = {}
    for space, at in _spaces(drawn):
        rows = unit_rows(drawn["embedding"].take(pa.array(at)).combine_chunks(), space[1])
        audited[space] = drawn["vec_id"].to_numpy()[at], rows, _nearest(rows, large[space], widest)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = {space: np.zeros((len(ids), len(REACHES) + 1), np.int64) for space, (ids, _, _) in audited.items()}
        for batch in batches:
            for space, at in _spaces(batch):
                if space not in audited:
                    continue
                ids, queries, asking = audited[space]
                for part in np.array_split(at, len(at) // 512 + 1):
                    rows = unit_rows(batch.column("embedding").take(pa.array(part)), space[1])
                    row, query = np.nonzero(rows @ queries.T >= least)
                    other = batch.column("vec_id").to_numpy()[part][row] != ids[query]
                    row, query = row[other], query[other]
                    linked, row = np.unique(row, return_inverse=True)
                    indexed = _nearest(rows[linked], large[space], widest)
                    for level, (asked, held) in enumerate(REACHES):
                        common = _in_common(asking[query, :asked], indexed[row, :held])
                        np.add.at(met[space], (query[common], level), 1)
                        row, query = row[~common], query[~common]
                    np.add.at(met[space], (query, len(REACHES)), 1)
        for (label, dimension), counts in met.items():
            query, level = np.nonzero(counts)
            yield pa.RecordBatch.from_pydict({
                "label": np.full(len(query), label), "dimension": np.full(len(query), dimension),
                "query": query, "level": level, "links": counts[query, level]})

    found = (vectors.select("vec_id", "embedding", "label", "dimension")
             .mapInArrow(compared, "label long, dimension long, query long, level long, links long")
             .groupBy("label", "dimension", "query", "level").agg(F.sum("links").alias("links")).toArrow().combine_chunks())
    reaches = {space: REACHES[0] for space in large}
    for space, at in _spaces(found):
        query, level, links = (found[c].to_numpy()[at] for c in ("query", "level", "links"))
        counts = np.zeros((query.max() + 1, len(REACHES) + 1))
        counts[query, level] = links
        counts = counts[counts.any(axis=1)]
        together = (counts.cumsum(axis=1) / counts.sum(axis=1, keepdims=True)).mean(axis=0)[:-1]
        enough = np.flatnonzero(together >= LEAST_TOGETHER)
        reaches[space] = REACHES[enough[0]] if len(enough) else (1, len(large[space]))
    return reaches


def _nearest_pivots(vectors: DataFrame, pivots: dict[tuple[int, int], np.ndarray],
                    reaches: dict[tuple[int, int], tuple[int, int]]) -> DataFrame:
    """Add ``shards``, the nearest pivots of the same label, nearest first, and
    ``asked``, in how many of them the vector is searched for."""

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards, asked = np.full(batch.num_rows, None, object), np.ones(batch.num_rows, np.int32)
            for space, rows in _spaces(batch):
                near = pivots.get(space)
                asked[rows], held = reaches.get(space, (1, SHARDS_EACH))
                if near is None:
                    order = np.zeros((len(rows), 1), int)
                else:
                    order = _nearest(unit_rows(batch.column("embedding").take(pa.array(rows)), space[1]), near, held)
                for row, own in zip(rows, order.tolist()):
                    shards[row] = own
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shards, pa.list_(pa.int32())), pa.array(asked)],
                                             [*batch.schema.names, "shards", "asked"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(dealt, f"{schema}, shards array<int>, asked int")


def _met_before(asking: np.ndarray, nearness: np.ndarray, indexed: np.ndarray) -> np.ndarray:
    """Which queries (rows) meet which points (columns) in a shard nearer to the query."""
    met = np.zeros((len(asking), len(indexed)), bool)
    for k in range(nearness.max(initial=0)):
        later = np.flatnonzero(nearness > k)
        for held in indexed.T:
            met[later] |= asking[later, k, None] == held
    return met


def _search(cells: DataFrame, least: float) -> DataFrame:
    """``one, other, links``: the number of links found for a vector (``other`` is
    null), and pairs that connect what links connect."""

    def searched(group: pa.Table) -> pa.Table:
        group = group.sort_by("vec_id").combine_chunks()
        rows = unit_rows(group["embedding"].combine_chunks(), group["dimension"][0].as_py())
        ids, copies = group["vec_id"].to_numpy(), group["copies"].to_numpy()
        indexed = np.flatnonzero(group["indexed"].to_numpy(zero_copy_only=False))
        asking = np.flatnonzero(group["asks"].to_numpy(zero_copy_only=False))
        shards, nearness = group["shards"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1), group["nearness"].to_numpy()
        one, other, links = [], [], []
        if len(indexed):
            for part in np.array_split(asking, -(-len(asking) // BLOCK_ROWS) or 1):
                if not len(part):
                    continue
                query, point = search_block(rows[indexed], rows[part], least)
                new = ~_met_before(shards[part], nearness[part], shards[indexed])[query, point]
                query, point = part[query], indexed[point]
                others = ids[query] != ids[point]
                query, point, new = query[others], point[others], new[others]
                counts = np.bincount(query[new], copies[point[new]], len(ids)).astype(np.int64)
                told = np.flatnonzero(counts)  # a link is counted in one shard only
                lowest = _lowest_reached(len(ids), query, point)
                tied = np.flatnonzero(lowest < np.arange(len(ids)))
                one += [ids[told], ids[tied]]
                other += [ids[told], ids[lowest[tied]]]
                links += [counts[told], np.zeros(len(tied), np.int64)]
        one, other, links = (np.concatenate(x).astype(np.int64) if x else np.empty(0, np.int64) for x in (one, other, links))
        return pa.table({"one": one, "other": pa.array(other, mask=links > 0), "links": links})

    return cells.groupBy("cell").applyInArrow(searched, "one long, other long, links long")


def _lowest_reached(n: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the first row that links ``one, other`` lead to."""
    lowest = np.arange(n)
    while True:
        before = lowest.copy()
        np.minimum.at(lowest, one, before[other])
        np.minimum.at(lowest, other, before[one])
        lowest = lowest[lowest]
        if (lowest == before).all():
            return lowest


def near_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for rows of ``vec_id, embedding, label``.

    Vectors are linked if their labels are equal and their cosine is ``least`` or
    more.  Null or zero vectors, those with null or non-finite components and
    those without a label are linked with nothing, nor are vectors of different
    dimension.  Equal vectors are searched for once and count as often as they
    occur.  One vector of each component is kept, the one with the smallest id.
    """
    good = (F.col("label").isNotNull() & F.col("embedding").isNotNull()
            & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
            & F.exists("embedding", lambda x: x != 0))
    vectors = vectors.select("vec_id", "embedding", "label")
    distinct = materialize(vectors.where(good).groupBy("label", "embedding")
                           .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
                           .withColumn("dimension", F.size("embedding")))
    every = max(SHARD_ROWS, distinct.count() // MOST_PIVOTS)
    pivots: dict[tuple[int, int], list] = {}
    chosen = distinct.where(F.pmod(F.xxhash64("vec_id"), F.lit(every)) == 0).orderBy("vec_id")
    for row in chosen.select("label", "dimension", "embedding").collect():
        pivots.setdefault((row.label, row.dimension), []).append(row.embedding)
    near = {space: unit_rows(pa.array(rows), space[1]) for space, rows in pivots.items()}
    dealt = materialize(_nearest_pivots(distinct, near, _reaches(distinct, near, every, least))
                        .select("*", F.posexplode("shards").alias("nearness", "shard")))
    sizes = dealt.groupBy("label", "dimension", "shard").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    cells = (dealt.join(F.broadcast(sizes), ["label", "dimension", "shard"]).withColumn("own", block).withColumn("asks", F.col("nearness") < F.col("asked"))
             .withColumn("block", F.explode(F.when(F.col("asks"), F.sequence(F.lit(0), F.col("blocks") - 1))
                                            .otherwise(F.array("own"))))
             .select("vec_id", "embedding", "dimension", "copies", "shards", "nearness", "asks",
                     (F.col("own") == F.col("block")).alias("indexed"), F.xxhash64("label", "dimension", "shard", "block").alias("cell")))
    found = materialize(_search(cells, least))
    components = connected_components(found.where("other is not null"), "one", "other")
    counts = found.where("links > 0").groupBy(F.col("one").alias("vec_id")).agg(F.sum("links").alias("links"))
    named = (distinct.join(counts, "vec_id", "left").join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
             .select(F.col("label").alias("of_label"), F.col("embedding").alias("of_embedding"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.coalesce("component", "vec_id").alias("component")))
    return (vectors.join(named, (F.col("label") == F.col("of_label")) & (F.col("embedding") == F.col("of_embedding")), "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates among all embeddings of equal label."""
    return near_vectors(read_table(spark, folder, "embeddings"))
