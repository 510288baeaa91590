"""Phrases whose words stand together more often than their own counts explain.

Counting goes from words to pairs to longer phrases.  At each step the phrases found so
far are ranked by frequency.  A task splits the table of ranked phrases against ranked
words into square tiles: well-filled tiles are counted in dense arrays at the address
that the two ranks give, everything else as sorted coordinates.  A phrase can only be
frequent if both its start and its end are, so others are never counted.

Tasks know words by 64-bit codes of language and word, which makes two equal codes
unlikely up to some hundred million different frequent words.  What they are sent does
not grow with the corpus: the ranks of ``RANKED`` phrases, and ``2**FILTER_BITS`` bits that
tell which codes may be frequent.  A wrong bit costs a needless count, never a result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kessan.llm.shingles import CODES, STEP, scramble
from kessan.llm.tables import bounded_batches, read_table
from kessan.sources.memo import materialize

CHUNK_BYTES = 4 << 20
RANKED = 4096
TILE = 128
FILTER_BITS = 25
PARTS = 64
BUILDER = np.uint64(0xD6E8FEB86659FD93)

WORD_GAP, PIECE_END = 1, 2
KIND = np.zeros(256, np.uint8)
KIND[[0x20, 0x09]] = WORD_GAP
KIND[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = PIECE_END


def joined_code(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The code of a phrase from those of its start and of its last word."""
    return scramble(left * BUILDER + right)


class Words:
    """The words of some consecutive pieces: ``codes``, the ``piece`` and ``text`` each is in,
    and where its bytes lie in ``data``."""

    def __init__(self, data: np.ndarray, begins: np.ndarray, ends: np.ndarray, piece: np.ndarray, text: np.ndarray,
                 languages: np.ndarray):
        powers = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(len(data), STEP, np.uint64)]))
        inverse = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(len(data), pow(STEP, -1, 2**64), np.uint64)]))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(CODES[data] * powers[:-1], dtype=np.uint64)])
        self.codes = joined_code(languages[text], (sums[ends] - sums[begins]) * inverse[begins])
        self.data, self.begins, self.ends, self.piece, self.text = data, begins, ends, piece, text


def text_words(batch: pa.RecordBatch) -> Iterator[Words]:
    """The words of a batch's ``text``, some megabytes at a time.  Long texts are cut where a
    piece ends; only a single piece is never cut."""
    texts = batch.column("text").cast(pa.large_binary())
    languages = batch.column("language").to_numpy(zero_copy_only=False).view(np.uint64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    pieces = np.union1d(offsets, np.flatnonzero(KIND[data] == PIECE_END) + 1)
    cuts = np.unique(np.append(pieces[np.searchsorted(pieces, np.arange(0, len(data), CHUNK_BYTES))], len(data)))
    for first, last in zip(cuts[:-1], cuts[1:]):
        part = data[first:last]
        solid = np.concatenate([[False], KIND[part] == 0, [False]])
        begins, ends = solid[1:] & ~solid[:-1], solid[:-1] & ~solid[1:]
        inner = offsets[(offsets > first) & (offsets < last)] - first
        inner = inner[solid[inner] & solid[inner + 1]]  # a text that starts with a word right after another
        begins[inner] = ends[inner] = True
        begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
        yield Words(part, begins, ends, np.searchsorted(pieces, begins + first, "right"),
                    np.searchsorted(offsets, begins + first, "right") - 1, languages)


class Frequent:
    """Which codes may be frequent, and the ranks of the most frequent ones."""

    def __init__(self, phrases: DataFrame):
        position = F.shiftrightunsigned("code", 64 - FILTER_BITS)
        bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(code, {64 - FILTER_BITS}) & 63 as int))")
        bits = phrases.groupBy(F.shiftrightunsigned(position, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toPandas()
        self.bits = np.zeros(1 << FILTER_BITS - 6, np.uint64)
        self.bits[bits["at"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64).view(np.uint64)
        top = phrases.orderBy(F.desc("n"), "code").limit(RANKED).select("code").toPandas()
        self.by_rank = top["code"].to_numpy(np.int64).view(np.uint64)
        self.ranks = np.argsort(self.by_rank)
        self.codes = self.by_rank[self.ranks]

    def holds(self, codes: np.ndarray) -> np.ndarray:
        position = codes >> np.uint64(64 - FILTER_BITS)
        return (self.bits[position >> np.uint64(6)] >> (position & np.uint64(63)) & np.uint64(1)).astype(bool)

    def rank(self, codes: np.ndarray) -> np.ndarray:
        """Each code's rank from 0, or ``RANKED`` for those without one."""
        if not len(self.codes):
            return np.full(len(codes), RANKED)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[at] == codes, self.ranks[at], RANKED)


def count_in_tiles(left: np.ndarray, right: np.ndarray, starts: Frequent, words: Frequent,
                   ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``left, right, n`` of all different pairs."""
    row, column = starts.rank(left), words.rank(right)
    across = RANKED // TILE + 1
    tile = row // TILE * across + column // TILE
    ranked = (row < RANKED) & (column < RANKED)
    filled = np.bincount(tile[ranked], minlength=across * across) >= TILE * TILE // 4
    for at in np.flatnonzero(filled):
        inside = ranked & (tile == at)
        cells = np.bincount(row[inside] % TILE * TILE + column[inside] % TILE)
        found = np.flatnonzero(cells)
        yield (starts.by_rank[at // across * TILE + found // TILE], words.by_rank[at % across * TILE + found % TILE],
               cells[found])
    rest = ~(filled[tile] & ranked)
    left, right = left[rest], right[rest]
    _, first, n = np.unique(joined_code(left, right), return_index=True, return_counts=True)
    yield left[first], right[first], n


def word_counts(texts: DataFrame) -> DataFrame:
    """``code, lang, phrase, n`` of every word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for words in text_words(batch):
                codes, first, n = np.unique(words.codes, return_index=True, return_counts=True)
                data = words.data.tobytes()
                found = [data[a:b].lower() for a, b in zip(words.begins[first].tolist(), words.ends[first].tolist())]
                yield pa.RecordBatch.from_pydict({
                    "code": codes.view(np.int64), "lang": [langs[i] for i in words.text[first].tolist()],
                    "phrase": pa.array(found, pa.binary()).cast(pa.string()), "n": n})

    return (texts.mapInArrow(count, "code long, lang string, phrase string, n long")
            .groupBy("code", "lang", "phrase").agg(F.sum("n").alias("n")))


def longer_phrases(texts: DataFrame, phrases: list[DataFrame], min_count: int) -> DataFrame:
    """``code, lang, phrase, n`` of the frequent phrases one word longer than the last of ``phrases``,
    which holds those of one word, of two, and so on."""
    size = len(phrases) + 1
    known = texts.sparkSession.sparkContext.broadcast([Frequent(phrases[0])] + [Frequent(p) for p in phrases[1:]][-1:])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, starts = known.value[0], known.value[-1]
        for batch in batches:
            for found in text_words(batch):
                if len(found.codes) < size:
                    continue
                start = reduce(lambda code, k: joined_code(code[:-1], found.codes[k:]), range(1, size - 1), found.codes)
                may = starts.holds(start)
                may = may[:-1] & may[1:] & (found.piece[:1 - size] == found.piece[size - 1:])
                for left, right, n in count_in_tiles(start[:-1][may], found.codes[size - 1:][may], starts, words):
                    yield pa.RecordBatch.from_pydict({"left": left.view(np.int64), "right": right.view(np.int64), "n": n})

    @F.pandas_udf("long")
    def code(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series(joined_code(*(c.to_numpy(np.int64).view(np.uint64) for c in (left, right))).view(np.int64))

    counts = (texts.mapInArrow(count, "left long, right long, n long").groupBy("left", "right")
              .agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))
    start = phrases[-1].select(F.col("code").alias("left"), "lang", F.col("phrase").alias("start"))
    word = phrases[0].select(F.col("code").alias("right"), F.col("phrase").alias("word"))
    return (counts.join(start, "left").join(word, "right")
            .select(code("left", "right").alias("code"), "lang", F.concat_ws(" ", "start", "word").alias("phrase"), "n"))


def scored(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, score`` of each candidate at the cut between words that scores lowest."""
    words = F.split("phrase", " ")
    cut = lambda start, length: F.concat_ws(" ", F.slice(words, start, length))
    k = F.col("k")
    cuts = (candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.size(words) - 1)))
            .select("lang", "phrase", F.col("n").alias("a"), "k", cut(F.lit(1), k).alias("first"),
                    cut(k + 1, F.size(words) - k).alias("rest")))
    of = lambda name, n: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    exact = {c: f"cast({c} as decimal(15, 0))" for c in "alr"}
    score = F.expr(f"(1000000 * ({exact['a']} * {exact['a']})) div ({exact['l']} * {exact['r']})")
    return (cuts.join(of("first", "l"), ["lang", "first"]).join(of("rest", "r"), ["lang", "rest"])
            .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, inside_percent: int = 50,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to ``max_words`` words of each language in ``docs`` (``text, lang``).

    Words are lower-cased (A-Z) and parted by blanks and tabs; phrases do not cross
    ``.,;:!?`` or line ends.  A null language is ``und``; a null text is empty.  A phrase with
    ``min_count`` occurrences counts unless it lies in a longer one that has at least
    ``inside_percent`` of them.  It scores a million times ``a * a / (l * r)`` at its weakest
    cut: ``a`` is its own count, ``l`` and ``r`` those of the two parts.  ``n`` counts the
    language's words.  Equal scores go by count, then by phrase.
    """
    lang = F.coalesce("lang", F.lit("und"))
    texts = bounded_batches(docs).select(F.coalesce("text", F.lit("")).alias("text"), lang.alias("lang"),
                                         F.xxhash64(lang).alias("language"))
    words = materialize(word_counts(texts))
    phrases = [words.where(F.col("n") >= min_count)]
    while len(phrases) < max_words:
        phrases.append(materialize(longer_phrases(texts, phrases, min_count)))
    counts = reduce(DataFrame.unionByName, phrases).select("lang", "phrase", "n")
    candidates = reduce(DataFrame.unionByName, phrases[1:])
    inner = F.explode(F.array(F.regexp_replace("phrase", " [^ ]*$", ""), F.regexp_replace("phrase", "^[^ ]* ", "")))
    longer = candidates.select("lang", inner.alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    own = (candidates.join(longer, ["lang", "phrase"], "left")
           .where(F.coalesce(100 * F.col("longer") < inside_percent * F.col("n"), F.lit(True))))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    # the best of each part come first, so that no task sorts all candidates of a language
    ranked = scored(own, counts).withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    for keys in (["lang", "part"], ["lang"]):
        best = Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language of the folder's ``documents``."""
    return collocations(read_table(spark, folder, "documents"))
