"""Reading corpus tables and choosing labelled rows to learn from."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Keys that hold more than this part of all rows are joined by broadcast; there are fewer than that many.
COMMON = 1000


def bounded_batches(docs: DataFrame) -> DataFrame:
    """Have texts sent to Python a thousand at a time, to bound a worker's memory."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return docs


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return bounded_batches(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"))


def in_fold(doc_id: str | Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` parts cut by the CRC-32
    of its id written as text.  A null id belongs to none."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, held_out: tuple[int, int],
                   max_rows: int) -> DataFrame:
    """``text`` and ``label`` of at most ``max_rows`` labelled documents.

    ``held_out`` is ``(folds, fold)``; documents of that fold are never
    returned.  Rows are taken in hash order of their id, so the sample is the
    same on every run.  ``max_rows`` bounds the id list that is broadcast,
    which spares the texts a shuffle.  A document labelled twice counts once,
    with its highest label.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()
                           & ~in_fold("doc_id", *held_out))
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "doc_id").select("text", "label"))


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with the columns of their group, for groups of known size ``n``.

    The rows of a very common group stay where they are: fewer than ``COMMON``
    groups can hold more than that part of all rows, and these are broadcast.
    """
    many = (groups.agg(F.sum("n")).first()[0] or 0) / COMMON
    common, others = F.broadcast(groups.where(F.col("n") > many).drop("n")), groups.where(F.col("n") <= many).drop("n")
    return rows.join(common, keys).unionByName(rows.join(common, keys, "left_anti").join(others, keys))


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
