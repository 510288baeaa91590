"""From raw documents to encoded training data, in stages.

Each stage takes the documents that the stage before it kept, and all but the
last return rows with the columns of ``documents``.  ``run`` writes every
stage's result before the next one reads it, so a lost executor costs no more
than part of a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kessan.llm.mixing import mix_documents
from kessan.llm.ngram_join import similar_documents
from kessan.llm.repeated_lines import without_repeated_runs
from kessan.llm.sentencepieces import encode_documents, read_model
from kessan.llm.tables import bounded_batches, read_table, tokenizer_file
from kessan.llm.toxicity import learn_toxicity, toxicity
from kessan.sources.memo import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a toxicity below 0.7, as learned from the folder's ``labels``."""
    found = toxicity("text", learn_toxicity(bounded_batches(docs), read_table(spark, folder, "labels")))
    return docs.where(found["score"] < 0.7)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without runs of 50 or more words that earlier documents hold.
    A document goes if nothing is left of it; one that was empty before stays."""
    empty = F.coalesce(F.regexp_replace("text", r"\s+", "") == "", F.lit(True))
    was_empty = "_".join(["was_empty", *docs.columns])  # longer than any column's name, so it can't clash
    cut = without_repeated_runs(bounded_batches(docs).withColumn(was_empty, empty))
    return cut.where(F.col(was_empty) | ~empty).drop(was_empty)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group that shares four
    fifths of its five-word shingles."""
    kept = (similar_documents(bounded_batches(docs), words=5, percent=80).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .select(F.col("doc_id").alias("kept_id")).distinct())
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, or up to three times."""
    return mix_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every document, in the vocabulary that ``TOKENIZER_DIR`` holds."""
    return encode_documents(bounded_batches(docs), read_model(tokenizer_file("piece_bpe_32k.model")))


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
