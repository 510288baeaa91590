"""Find passages of benchmark items in training documents through a positional index.

The index is a table of postings, one row for every place at which a document
holds a word that some item uses.  A phrase occurs where the postings of all its
words agree once each is moved back by the word's place in the phrase.  The search
starts from the rarest words: only where the lists of the two rarest words of a
window agree are the other words looked up.  Postings stay in the order in which
documents are read; what moves between tasks are the rare words' postings and
those of documents that hold a candidate.

Words are runs of digits, letters and characters beyond ASCII, A-Z lower-cased.
Null texts have no words.  Rows are told apart by id and text together, so repeated
rows get equal results, as do ids that are null or name several texts.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kessan.llm.tables import read_table
from kessan.sources.memo import materialize

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def split_words(text: Column) -> Column:
    """The words of a text; the first and last element may be empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)  # lower() would also change letters beyond A-Z
    lowered = F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.split(lowered, BETWEEN_WORDS)


def word_count(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    return F.regexp_count(text, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")).cast("long")


def row_key(row_id: str) -> Column:
    return F.struct(F.col(row_id).alias("id"), F.xxhash64("text").alias("text_hash"))


def item_words(items: DataFrame) -> DataFrame:
    """``item, item_pos, term, item_len``: the words of each item, counted from 0."""
    found = F.filter(split_words(F.col("text")), lambda word: word != "")
    return (items.select(row_key("item_id").alias("item"), found.alias("found")).distinct()
            .select("item", F.size("found").alias("item_len"), F.posexplode("found").alias("item_pos", "term")))


def postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``doc, pos, term``: every place in ``docs`` of a word in ``terms``.  Places
    count up by one from word to word."""
    placed = docs.select(row_key("doc_id").alias("doc"), F.posexplode(split_words(F.col("text"))).alias("pos", "term"))
    return placed.join(terms.select("term").distinct(), "term").select("doc", "pos", "term")


def rarest_places(words: DataFrame, counts: DataFrame, window: int) -> DataFrame:
    """``item, item_len, item_pos, term``: the two words of each window of an item that
    the corpus holds least often.  An item shorter than a window is one window."""
    last_start = F.greatest(F.col("item_len") - window, F.lit(0))
    starts = F.sequence(F.greatest(F.col("item_pos") - window + 1, F.lit(0)), F.least("item_pos", last_start))
    rated = words.join(counts, "term", "left").select(
        "item", "item_len", F.explode(starts).alias("start"),
        F.struct(F.coalesce("n", F.lit(0)).alias("n"), "item_pos", "term").alias("place"))
    two = F.slice(F.array_sort(F.collect_list("place")), 1, 2)
    return (rated.groupBy("item", "item_len", "start").agg(two.alias("two"))
            .select("item", "item_len", F.explode("two").alias("place"))
            .select("item", "item_len", "place.item_pos", "place.term").distinct())


def phrase_matches(index: DataFrame, words: DataFrame, window: int = 10) -> DataFrame:
    """``doc, item, first_pos, last_pos``: every longest passage that a document and an
    item share word for word, if it has ``window`` words or is the whole item.

    ``index`` holds ``postings`` for the terms of ``words``, an ``item_words`` table.
    """
    counts = index.groupBy("term").agg(F.count("*").alias("n"))
    shift = (F.col("pos") - F.col("item_pos")).alias("shift")
    rarest = materialize(rarest_places(words, counts, window))  # its size is then known: the index stays where it is
    aligned = (index.join(rarest, "term")
               .groupBy("doc", "item", "item_len", shift)
               .agg(F.min("item_pos").alias("first"), F.max("item_pos").alias("last"))
               .where("first < last or item_len = 1").select("doc", "item", "shift"))
    aligned = materialize(aligned)
    wanted = aligned.join(words, "item").withColumn("pos", F.col("shift") + F.col("item_pos"))
    near = index.join(materialize(aligned.select("doc").distinct()), "doc", "left_semi")
    agreed = wanted.join(near, ["doc", "pos", "term"], "left_semi")
    in_order = Window.partitionBy("doc", "item", "shift").orderBy("item_pos")
    return (agreed.withColumn("run", F.col("item_pos") - F.row_number().over(in_order))
            .groupBy("doc", "item", "item_len", "shift", "run")
            .agg(F.min("pos").alias("first_pos"), F.max("pos").alias("last_pos"))
            .where(F.col("last_pos") - F.col("first_pos") + 1 >= F.least("item_len", F.lit(window)))
            .select("doc", "item", "first_pos", "last_pos"))


def proximity_matches(index: DataFrame, words: DataFrame, terms: int = 4, reach: int = 20) -> DataFrame:
    """``doc, item, pos``: places from which ``reach`` words of a document hold the
    ``terms`` rarest words of an item (all, if it has fewer), in any order."""
    counts = index.groupBy("term").agg(F.count("*").alias("n"))
    rated = words.select("item", "term").distinct().join(counts, "term", "left")
    order = Window.partitionBy("item").orderBy(F.coalesce("n", F.lit(0)), "term")
    rare = rated.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= terms)
    wanted = rare.withColumn("wanted", F.count("*").over(Window.partitionBy("item"))).select("item", "term", "wanted")
    ahead = Window.partitionBy("doc", "item").orderBy("pos").rangeBetween(0, reach - 1)
    return (index.join(wanted, "term").withColumn("held", F.size(F.collect_set("term").over(ahead)))
            .where("held = wanted").select("doc", "item", "pos").distinct())


def contaminated_documents(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Which words of each document lie in passages that it shares with an item.

    One row per row of ``docs`` (``doc_id, text``): ``doc_id, n_words, n_hit, n_items,
    items_sha256, contaminated``.  ``items`` holds ``item_id, text``; the hash is that of
    the ids of the items found, in text order with commas between.  An item whose id
    is null marks words but is not listed.
    """
    words = materialize(item_words(items))
    index = materialize(postings(docs, words))
    found = phrase_matches(index, words, window)
    hits = (found.select("doc", F.col("item.id").cast("string").alias("item_id"),
                         F.explode(F.sequence("first_pos", "last_pos")).alias("pos"))
            .groupBy("doc").agg(F.count_distinct("pos").alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("ids")))
    rows = docs.select(row_key("doc_id").alias("doc"), word_count(F.col("text")).alias("n_words"))
    ids = F.coalesce("ids", F.array().cast("array<string>"))
    return rows.join(hits, "doc", "left").select(
        F.col("doc.id").alias("doc_id"), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"), F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words or more in the folder's ``documents``."""
    return contaminated_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
