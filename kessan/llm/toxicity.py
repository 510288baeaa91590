"""Toxic passages by maximum-scoring segments.

Every word gets the log-odds of appearing in toxic rather than clean
documents, smoothed with a Dirichlet prior centred on its overall rate.  Words
without solid evidence cost a small constant instead.  One linear scan of a
text then finds all maximal-scoring segments (Ruzzo and Tompa), and the
extreme-value law for such segments (Karlin and Altschul) turns a segment's
score and the text's length into the number of equally good segments that
clean text would hold by chance.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kessan.llm.tables import in_fold, labelled_texts, read_table

WORD = re.compile(r"\w+")
HELD_OUT = (3, 1)
TOTALS = ""


@dataclass(frozen=True)
class ToxicLexicon:
    """Log-odds of telling words, the cost of any other word, and the decay
    rate of chance scores in clean text."""

    log_odds: dict[str, float]
    gap_cost: float
    decay: float


def maximal_segments(hits: Iterable[tuple[int, float]], gap_cost: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments ``(first, last, score)`` of a word sequence.

    ``hits`` are the positions and positive scores of scoring words, ascending;
    every other word costs ``gap_cost``.  Each candidate keeps a link to the
    nearest one on its left that starts from a lower running total, which
    keeps the scan linear.
    """
    found: list[tuple[int, int, float, float, int]] = []  # first, last, total before, total after, link
    total, at = 0.0, 0
    for position, score in hits:
        total -= gap_cost * (position - at)
        at = position + 1
        first, before = position, total
        total += score
        link = len(found) - 1
        while True:
            while link >= 0 and found[link][2] >= before:
                link = found[link][4]
            if link < 0 or found[link][3] >= total:
                break
            first, before = found[link][0], found[link][2]
            del found[link:]
            link = len(found) - 1
        found.append((first, position, before, total, link))
    return [(first, last, after - before) for first, last, before, after, _ in found]


def toxic_passages(text: str, lexicon: ToxicLexicon, significance: float = 0.05
                   ) -> tuple[float, list[tuple[int, int]]]:
    """Toxicity of a text from 0 to 1, and its significant passages as word ranges.

    Passages count as independent evidence: the expected numbers of chance
    segments multiply.
    """
    log_odds = lexicon.log_odds
    words = WORD.findall(text.lower())
    hits = [(i, log_odds[w]) for i, w in enumerate(words) if w in log_odds]
    length = max(len(words), 1)
    if not hits:
        return math.exp(-length), []
    expected, passages = float(length), []
    for first, last, score in sorted(maximal_segments(hits, lexicon.gap_cost), key=lambda s: -s[2]):
        chance = length * math.exp(-lexicon.decay * score)
        if chance <= significance:
            expected = chance * (expected if passages else 1.0)
            passages.append((first, last))
        elif not passages:
            expected = min(expected, chance)
    return math.exp(-expected), sorted(passages)


def _word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        words = {0: Counter(), 1: Counter()}
        documents = Counter()
        for text, label in zip(batch["text"], batch["label"]):
            found = WORD.findall(text.lower())
            words[label].update(found)
            words[label][TOTALS] += len(found)
            if label:
                documents.update({*found, TOTALS})
        yield pd.DataFrame([(w, documents[w], words[1][w], words[0][w]) for w in {*words[0], *words[1]}],
                           columns=["word", "toxic_documents", "toxic", "clean"])


def fit_lexicon(labelled: DataFrame, prior_words: float = 1000.0, least_share: float = 0.002,
                least_documents: int = 3, least_log_odds: float = 1.5, least_z: float = 2.0,
                gap_cost: float = 0.3) -> ToxicLexicon:
    """Learn word log-odds from rows of ``text`` and ``label`` (1: toxic).

    Only words found in at least ``least_share`` of the toxic documents are
    collected, so there are at most (mean distinct words per document) /
    ``least_share`` of them, however large the corpus.  Without toxic or clean
    rows the lexicon is empty.
    """
    counts = (labelled.mapInPandas(_word_counts, "word string, toxic_documents long, toxic long, clean long")
              .groupBy("word").agg(*(F.sum(c).alias(c) for c in ("toxic_documents", "toxic", "clean")))
              .where(F.col("toxic_documents") >= least_documents))
    toxic_rows = labelled.where("label = 1").count()
    rows = {r.word: r for r in counts.where(F.col("toxic_documents") >= least_share * toxic_rows).collect()}
    totals = rows.pop(TOTALS, None)
    if totals is None or not totals.toxic or not totals.clean:
        return ToxicLexicon({}, gap_cost, 1.0)
    log_odds, clean_hits = {}, []
    everything = totals.toxic + totals.clean
    for word, r in rows.items():
        prior = 0.1 + prior_words * (r.toxic + r.clean) / everything
        in_toxic, in_clean = r.toxic + prior, r.clean + prior
        value = (math.log(in_toxic / (totals.toxic + prior_words - in_toxic))
                 - math.log(in_clean / (totals.clean + prior_words - in_clean)))
        if value >= least_log_odds and value >= least_z * math.sqrt(1 / in_toxic + 1 / in_clean):
            log_odds[word] = value
            clean_hits.append((value, (r.clean + 0.1) / totals.clean))
    return ToxicLexicon(log_odds, gap_cost, chance_decay(clean_hits, gap_cost))


def chance_decay(scores: list[tuple[float, float]], gap_cost: float) -> float:
    """The positive root of ``sum(share * exp(rate * score)) = 1`` over the words
    of clean text, given ``(score, share)`` of its scoring words."""
    rest = 1 - sum(share for _, share in scores)
    excess = lambda rate: (sum(p * math.exp(min(rate * s, 700)) for s, p in scores)
                           + rest * math.exp(-rate * gap_cost) - 1)
    low, high = 1e-6, 1.0
    if not scores or excess(low) >= 0:
        return low if scores else 1.0
    while excess(high) < 0:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return low


def toxicity(text: str | Column, lexicon: ToxicLexicon) -> Column:
    """Struct of ``score`` (0 to 1) and ``passages`` (first and last word of each
    significant passage) for a text column.  A null text counts as empty."""

    @F.pandas_udf("score double, passages array<struct<first:int,last:int>>")
    def scored(texts: pd.Series) -> pd.DataFrame:
        rows = [toxic_passages(t or "", lexicon) for t in texts]
        return pd.DataFrame({"score": [s for s, _ in rows],
                             "passages": [[{"first": a, "last": b} for a, b in p] for _, p in rows]})

    return scored(text)


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 50_000) -> ToxicLexicon:
    """Lexicon learned from at most ``max_rows`` labelled documents outside the held-out fold."""
    return fit_lexicon(labelled_texts(docs, labels, "toxic", HELD_OUT, max_rows))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with the fold that was not learned from marked."""
    docs = read_table(spark, folder, "documents")
    found = toxicity("text", learn_toxicity(docs, read_table(spark, folder, "labels")))
    return (docs.select("doc_id", in_fold("doc_id", *HELD_OUT).alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", "found.score",
                    (F.col("found.score") >= 0.7).cast("int").alias("predicted"),
                    F.size("found.passages").alias("n_passages")))
