"""Document quality by pairwise ranking.

A Bradley-Terry model gives each document a strength so that the odds of a
good document beating a poor one follow the difference of their strengths.
The strength is linear in coarse text statistics, so learning it is a
logistic regression on feature differences of preference pairs.  The cut
between keeping and dropping is a quantile of the learned strengths.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kessan.llm.tables import in_fold, labelled_texts, read_table

HELD_OUT = (5, 0)
CUT_SCORE = 0.3
LETTERS = re.compile(r"[^\W\d_]+")


def text_statistics(text: str) -> list[float]:
    """Language-independent statistics: length, word shape, symbols and repetition."""
    words = text.split()
    n, size = max(len(words), 1), max(len(text), 1)
    letters = sum(map(len, LETTERS.findall(text)))
    spaces = text.count(" ") + text.count("\n")
    upper = sum(w.isupper() for w in words)
    lines = [x for x in text.split("\n") if x]
    pairs = len(set(zip(words, words[1:])))
    return [
        np.log1p(len(words)), size / n, letters / size, (size - letters - spaces) / size, upper / n,
        len(set(words)) / n ** 0.9, (pairs + 1) / n, len(set(lines)) / max(len(lines), 1),
        sum(not w[-1].isalnum() for w in words) / n, sum(len(w) == 1 and not w.isalnum() for w in words) / n,
        sum(w[:1].isupper() for w in words) / n, max(map(len, words), default=0) / (n + 10),
    ]


@dataclass(frozen=True)
class QualityModel:
    """Bin edges of each statistic, a weight for each bin, and the strength at the cut."""

    edges: np.ndarray
    weights: np.ndarray
    cut: float
    spread: float

    def strength(self, statistics: np.ndarray) -> np.ndarray:
        return (one_hot(statistics, self.edges) * self.weights).sum(axis=1)

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """From 0 to 1, with ``CUT_SCORE`` at the cut."""
        at_cut = np.log(CUT_SCORE / (1 - CUT_SCORE))
        return 1 / (1 + np.exp(-np.clip((self.strength(statistics) - self.cut) / self.spread + at_cut, -50, 50)))


def one_hot(statistics: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Each statistic's bin as 0/1 columns, so that a linear model can bend."""
    bins = (statistics[:, :, None] > edges[None]).sum(axis=2)
    return (bins[:, :, None] == np.arange(edges.shape[1] + 1)).reshape(len(statistics), edges.shape[0] * (edges.shape[1] + 1)).astype(float)


def fit_ranking(statistics: np.ndarray, good: np.ndarray, pairs: int = 40_000, bins: int = 12,
                ridge: float = 3.0) -> QualityModel:
    """Fit the ranking on ``pairs`` random preferences of good over poor rows.

    The cut is the strength below which as large a share of rows lies as is
    labelled poor.  If only one kind of row is given, or none, all rows score alike.
    """
    edges = np.quantile(statistics, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T if len(statistics) else np.zeros((12, bins - 1))
    columns = one_hot(statistics.reshape(-1, edges.shape[0]), edges)
    winners, losers = np.flatnonzero(good), np.flatnonzero(~good)
    weights = np.zeros(columns.shape[1])
    if not len(winners) or not len(losers):
        return QualityModel(edges, weights, -1.0 if len(winners) or not len(losers) else 1.0, 1.0)
    draw = np.random.default_rng(7)
    differences = columns[draw.choice(winners, pairs)] - columns[draw.choice(losers, pairs)]
    for _ in range(25):
        lost = 1 / (1 + np.exp(differences @ weights))
        gradient = differences.T @ lost - ridge * weights
        curvature = (differences * (lost * (1 - lost))[:, None]).T @ differences + ridge * np.eye(len(weights))
        step = np.linalg.solve(curvature, gradient)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    strengths = columns @ weights
    return QualityModel(edges, weights, float(np.quantile(strengths, len(losers) / len(columns))),
                        max(float(strengths.std()), 1e-9))


def _statistics(texts: pd.Series) -> np.ndarray:
    return np.array([text_statistics(t or "") for t in texts], dtype=float).reshape(len(texts), -1)


def quality(text: str | Column, model: QualityModel) -> Column:
    """Quality of a text column from 0 to 1; a null text counts as empty."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(_statistics(texts)) if len(texts) else [], dtype=float)

    return scored(text)


def learn_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> QualityModel:
    """Ranking learned from at most ``max_rows`` labelled documents outside the
    held-out fold; their statistics, a few MB, are fitted on the driver."""

    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_statistics(texts)))

    rows = (labelled_texts(docs, labels, "quality", HELD_OUT, max_rows)
            .select(statistics("text").alias("statistics"), "label").collect())
    return fit_ranking(np.array([r.statistics for r in rows], dtype=float),
                       np.array([r.label == 1 for r in rows], dtype=bool))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, with the fold that was not learned from marked."""
    docs = read_table(spark, folder, "documents")
    model = learn_quality(docs, read_table(spark, folder, "labels"))
    return (docs.select("doc_id", in_fold("doc_id", *HELD_OUT).alias("held_out"), quality("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= CUT_SCORE).cast("int")))
