"""Token counts by linear longest-match.

Greedy word-piece tokenization takes the longest vocabulary piece again and
again.  An automaton over the vocabulary's trie does that in one pass: where a
letter cannot continue the current node, a failure link leads to the node that
remains after taking the longest pieces, and the number of pieces taken is
stored with the link.  Only that number is added up; no piece is built.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kessan.llm.tables import read_table, tokenizer_file

WORD_END = "</w>"
WORD = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[^\W\d_]+|\d|(?:[^\w\s]|_)+")
MOST_CACHED = 500_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: printable
    bytes stand for themselves, the others for the characters from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class PieceCounter(dict):
    """Number of greedy pieces of a word, remembered for words seen before.

    ``pieces`` are byte-level pieces; one followed by ``</w>`` only fits at the end
    of a word, any other fits anywhere.
    A word that no pieces spell counts as one unknown token.
    """

    def __init__(self, pieces: Iterable[str]) -> None:
        super().__init__()
        letters = {letter: byte for byte, letter in enumerate(byte_letters())}
        self.children: list[dict[int, int]] = [{}]
        self.ending: set[int] = set()
        inner = set()
        for piece in pieces:
            body, ended = (piece[:-len(WORD_END)], True) if piece.endswith(WORD_END) else (piece, False)
            if not body or any(c not in letters for c in body):
                continue
            node = 0
            for symbol in (letters[c] for c in body):
                if symbol not in self.children[node]:
                    self.children[node][symbol] = len(self.children)
                    self.children.append({})
                node = self.children[node][symbol]
            (self.ending if ended else inner).add(node)
        self.link, self.taken = [-1] * len(self.children), [0] * len(self.children)
        level = [0]
        while level:
            for parent in level:
                for symbol, node in self.children[parent].items():
                    if node in inner:
                        self.link[node], self.taken[node] = 0, 1
                    else:
                        self.link[node], self.taken[node] = self._step(self.link[parent], symbol, self.taken[parent])
            level = [node for parent in level for node in self.children[parent].values()]

    def _step(self, node: int, symbol: int, taken: int) -> tuple[int, int]:
        """Node and pieces taken after reading a symbol; node -1 if nothing fits."""
        while node >= 0 and symbol not in self.children[node]:
            node, taken = self.link[node], taken + self.taken[node]
        return (self.children[node][symbol], taken) if node >= 0 else (-1, taken)

    def __missing__(self, word: str) -> int:
        node = taken = 0
        for symbol in word.encode("utf-8", "replace"):
            node, taken = self._step(node, symbol, taken)
            if node < 0:
                break
        while node > 0:
            ends = node in self.ending
            node, taken = (0, taken + 1) if ends else (self.link[node], taken + self.taken[node])
        if len(self) >= MOST_CACHED:
            self.clear()
        self[word] = count = taken if node == 0 else 1
        return count


@lru_cache(maxsize=2)
def _counter(vocabulary: str) -> PieceCounter:
    return PieceCounter(vocabulary.split("\n"))


def read_vocabulary(path: str) -> list[str]:
    """Pieces of a ``tokenizers`` JSON file with byte-level pieces and word ends."""
    with open(path, encoding="utf-8") as file:
        return list(json.load(file)["model"]["vocab"])


def token_count(text: str | Column, pieces: list[str]) -> Column:
    """Number of greedy word pieces of the lower-cased text; null counts as empty.

    The vocabulary travels to the tasks with the function, so executors need no
    file; each Python worker builds the automaton once.
    """
    vocabulary = "\n".join(pieces)

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        counter = _counter(vocabulary)
        return pd.Series([sum(map(counter.__getitem__, WORD.findall((t or "").lower()))) for t in texts], dtype="int64")

    return counted(text)


def document_token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every document.  ``tokenizer`` is a vocabulary file, by default
    ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    pieces = read_vocabulary(tokenizer or tokenizer_file("word_bpe_49k.json"))
    return read_table(spark, folder, "documents").select("doc_id", token_count("text", pieces).alias("n_tokens"))
