"""Piece ids against those of the library that the vocabulary comes from."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from kessan.llm.sentencepieces import WordEncoder, read_model
from kessan.llm.tables import tokenizer_file


@pytest.fixture(scope="module")
def tokenizers():
    path = tokenizer_file("piece_bpe_32k.model")
    return WordEncoder(read_model(path)), sentencepiece.SentencePieceProcessor(model_file=path)


def test_ids_of_runs_and_mixed_letters(tokenizers):
    encoder, library = tokenizers
    draw = random.Random(1)
    texts = ["".join(draw.choice("  aetinorsh\n\té☃😀日.,=-_*/#0123456789{}()") for _ in range(300)) for _ in range(500)]
    texts += [" " * i + "x" + " " * j for i in range(0, 40, 3) for j in range(40)] + [c * i for c in "=-_ \n" for i in range(70)]
    texts += ["x" * 30000, "ab" * 9000, "one", ""]
    assert encoder.texts(texts).to_pylist() == library.encode(texts, num_threads=1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ids_of_whole_documents(spark, data_dir, tokenizers, folder):
    encoder, library = tokenizers
    rows = spark.read.parquet(os.path.join(data_dir, folder, "documents.parquet")).where("text is not null").select("text").collect()
    texts = [r.text for r in rows]
    assert encoder.texts(texts).to_pylist() == library.encode(texts, num_threads=1)
