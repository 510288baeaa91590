"""Document fingerprints by a homomorphic multiset hash.

Every paragraph hashes to a wide vector, and a text's fingerprint is the sum of
the vectors of all its paragraphs, lane by lane, modulo powers of two.  Their
order therefore does not matter, equal multisets of paragraphs have equal
fingerprints, and inserting or deleting a paragraph adds or subtracts its
fingerprint.

Four lanes of 32 bits hash whole paragraphs and tell texts apart.  The other lanes
hash a paragraph's phrases: each word with the next one or, in scripts written
without spaces, each character with the next.  They count, for 44 bits of the
phrase hash, how often the bit is set; from these counts the cosine of two phrase
multisets can be estimated with a standard error of about 0.15.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kessan.sources.memo import materialize

PARAGRAPH_END = r"\n+"
#: Thai, Lao, Burmese, Khmer, kana and Han, which are written without spaces between words.
UNSPACED = r"[฀-໿က-႟ក-៿぀-ヿ㐀-鿿豈-﫿\x{20000}-\x{3FFFF}]"
#: Between words, and around each character of an unspaced script.
WORD_END = rf"\s+|(?={UNSPACED})|(?<={UNSPACED})(?!$)"
EXACT = 4
COUNTERS = 22  # with many more sums, the JVM no longer compiles the aggregation
LOW_32 = (1 << 32) - 1


def _lane_sums(phrase: Column, paragraph: Column) -> Column:
    """The lanes of a group of hashed phrases: sums over their vectors, phrases last.
    ``paragraph`` holds two hashes of a paragraph at its first phrase, else null."""
    whole = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("long")
    total = lambda value: F.coalesce(F.sum(F.when(phrase.isNotNull(), value)), F.lit(0)).cast("long")
    exact = [half for value in (paragraph["first"], paragraph["second"])
             for half in (value.bitwiseAND(F.lit(LOW_32)), F.shiftrightunsigned(value, 32))]
    counters = [F.shiftrightunsigned(phrase, i).bitwiseAND(F.lit(1 | 1 << 32)) for i in range(COUNTERS)]
    return F.array(*(whole(v).bitwiseAND(F.lit(LOW_32)) for v in exact), *map(total, counters), total(F.lit(1)))


def phrase_hashes(words: Column) -> Column:
    """A hash of every word with the next one; the last word stands alone."""
    return F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda word, following: F.xxhash64(word, following))


def with_fingerprints(rows: DataFrame, texts: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints, arrays of longs.

    ``texts`` maps the name of a text column to that of its fingerprint; a null
    text counts as empty.  Exact lanes are sums modulo 2**32; a counter lane
    packs two counts of 32 bits, more than the longest possible text needs.

    Phrases are summed where their row is read, so one row per text and task is
    shuffled.  The row number only keeps equal rows apart.
    """
    keys = [c for c in rows.columns if c not in texts]
    each = F.explode(F.array(*(F.struct(F.lit(name).alias("lanes_of"), F.coalesce(text, F.lit("")).alias("text"))
                               for text, name in texts.items())))
    phrases = (rows.withColumn("row_number", F.monotonically_increasing_id())
               .select("row_number", *keys, each.alias("each"))
               .select("row_number", *keys, "each.lanes_of", F.explode(F.split("each.text", PARAGRAPH_END)).alias("paragraph"))
               .withColumn("words", F.when(F.col("paragraph").rlike(UNSPACED), F.split("paragraph", WORD_END))
                           .when(F.col("paragraph") != "", F.split("paragraph", r"\s+")))
               .select("row_number", *keys, "lanes_of", F.when(F.col("paragraph") != "", F.struct(
                   F.xxhash64("paragraph").alias("first"), F.xxhash64("paragraph", F.lit(1)).alias("second"))).alias("hashes"),
                       F.posexplode_outer(phrase_hashes(F.col("words"))).alias("place", "phrase"))
               .withColumn("hashes", F.when(F.coalesce("place", F.lit(0)) == 0, F.col("hashes"))))
    lanes = phrases.groupBy("row_number", *keys, "lanes_of").agg(_lane_sums(F.col("phrase"), F.col("hashes")).alias("lanes"))
    return (lanes.groupBy("row_number", *keys)
            .agg(*(F.max(F.when(F.col("lanes_of") == name, F.col("lanes"))).alias(name) for name in texts.values()))
            .drop("row_number"))


def combine_lanes(one: Column, other: Column, sign: int = 1) -> Column:
    """Fingerprint after inserting (``sign`` 1) or deleting (-1) whole paragraphs."""
    return F.zip_with(F.transform(one, lambda x, i: F.struct(x.alias("x"), i.alias("i"))), other, lambda a, b: F.when(
        a["i"] < EXACT, (a["x"] + sign * b).bitwiseAND(F.lit(LOW_32))).otherwise(a["x"] + sign * b))


def lanes_text(lanes: Column) -> Column:
    """Lanes as text, in hexadecimal."""
    return F.array_join(F.transform(lanes, F.hex), "-")


def _leanings(lanes: Column) -> Column:
    """For each hash bit, phrases that have it set less phrases that don't."""
    phrases = F.element_at(lanes, -1)
    counts = F.flatten(F.transform(F.slice(lanes, EXACT + 1, COUNTERS), lambda x: F.array(
        x.bitwiseAND(F.lit(LOW_32)), F.shiftrightunsigned(x, 32))))
    return F.transform(counts, lambda c: (2 * c - phrases).cast("double"))


def likeness(one: Column, other: Column) -> Column:
    """Estimated cosine of two texts' phrase multisets, from 0 to 1.  Equal
    fingerprints give 1, and an empty text is like no other."""
    a, b = _leanings(one), _leanings(other)
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, v: s + v)
    size = F.sqrt(dot(a, a) * dot(b, b))
    return (F.when(one == other, 1.0).when(size > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), dot(a, b) / size)))
            .otherwise(0.0))


def compared_fingerprints(rows: DataFrame) -> DataFrame:
    """Fingerprints of texts, compared with those of another version and of another document.

    ``rows`` holds ``doc_id, text, edited, next_id`` and any columns to carry
    along: a document, another version of its text, and the document to compare it
    with.  Adds ``fingerprint`` and ``edited_fingerprint`` as text, and the
    likenesses ``near_edited`` and ``near_next``, 0 if no document is ``next_id``.
    Null texts count as empty; of rows that share an id, one is compared with.
    """
    carried = [c for c in rows.columns if c not in ("text", "edited", "next_id")]
    prints = materialize(with_fingerprints(rows, {"text": "lanes", "edited": "edited_lanes"}))
    following = prints.groupBy(F.col("doc_id").alias("next_id")).agg(F.min("lanes").alias("next_lanes"))
    return (prints.join(following, "next_id", "left")
            .select(*carried, lanes_text(F.col("lanes")).alias("fingerprint"),
                    lanes_text(F.col("edited_lanes")).alias("edited_fingerprint"),
                    likeness(F.col("lanes"), F.col("edited_lanes")).alias("near_edited"),
                    F.coalesce(likeness(F.col("lanes"), F.col("next_lanes")), F.lit(0.0)).alias("near_next")))
