"""Scoring documents for quality by pairwise ranking.

A Bradley-Terry model gives each document a worth ``w . x`` of its features ``x`` and says that
a good document beats a poor one with probability sigmoid(difference of their worths). ``w``
is learned by logistic loss on the feature differences of pairs of a good and a poor document.
The cut-off is the worth that parts good from poor labelled documents with the fewest errors; scores
are scaled so that it lies at ``CUTOFF``.

All labelled documents take part. They are dealt into small cells, and within a cell every good
document is paired with every poor one. Spark adds up the slopes of the loss over all cells for each step
of Newton's method, so only sums reach the driver. Every document is scored, from its whole text
and nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.config import checkpoint_root
from tillroll.llm.columns import keeps_columns, replacing

CELL_ROWS = 64
BINS = 20_000
CUTOFF = 0.3
FOLDS = 5
#: Marks that prose hardly uses, and words that are only such marks.
SYMBOLS = np.frombuffer(b"#*$%&|<>^~=_{}[]\\@+", np.uint8)
LONE_MARKS = frozenset("|-*#&%$=+/\\_~<>")
#: What `features` returns, each from 0 to 1: a share x is written x / (x + the value here).
HALF_WAY = {
    "symbols a character": 0.05,
    "capitals a character": 0.2,
    "digits a character": 0.3,
    "words equal to the one before": 0.1,
    "words seen before in the text, beyond what its length explains": 0.2,
    "lone marks a word": 0.05,
    "lines seen before in the text": 0.3,
    "exclamation marks a word": 0.2,
    "words": 10.0,
}


def features(text: str | None) -> list[float]:
    """The features named in ``HALF_WAY``; all 0 for a text without words."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(HALF_WAY)
    n, letters = len(words), sum(map(len, words))
    counts = np.bincount(np.frombuffer(text.encode("utf-8"), np.uint8), minlength=128)
    lines = [line for line in text.split("\n") if line]
    shares = (
        counts[SYMBOLS].sum() / letters,
        counts[65:91].sum() / letters,
        counts[48:58].sum() / letters,
        sum(map(eq, words, words[1:])) / n,
        max(0.0, 1 - len(set(words)) / n - 0.2 * np.log10(n)),
        sum(map(LONE_MARKS.__contains__, words)) / n,
        1 - len(set(lines)) / len(lines),
        counts[33] / n,
        n,
    )
    return [float(x / (x + half)) for x, half in zip(shares, HALF_WAY.values(), strict=True)]


@dataclass(frozen=True)
class QualityModel:
    """Weights of the features and the worth that scores ``CUTOFF``."""

    weights: tuple[float, ...]
    cut: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 for rows of features."""
        worth = rows @ np.array(self.weights) - self.cut + np.log(CUTOFF / (1 - CUTOFF))
        return 1 / (1 + np.exp(-np.clip(worth, -500, 500)))


def held_out(doc_id: Column, folds: int = FOLDS) -> Column:
    """Whether a document belongs to the fold that training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(False))


def _with_features(documents: DataFrame, text_col: str) -> DataFrame:
    @F.pandas_udf("array<double>")
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([features(t) for t in texts], dtype=object)

    return documents.withColumn("_features", measured(F.col(text_col)))


def _cells(rows: DataFrame, good: int, poor: int) -> DataFrame:
    """The features of ``rows`` (doc_id, good, _features) by cell: those of ``winners`` and of ``losers``, one after another.

    A cell has about ``CELL_ROWS`` rows of the more frequent kind. If the other kind is too rare to give
    each half as many, its rows stand in several cells.
    """
    cells = max(good, poor) // CELL_ROWS + 1
    copies = min(cells, -(-cells * CELL_ROWS // (2 * min(good, poor))))
    places = F.sequence(F.lit(0), F.when(F.col("good") == F.lit(good < poor), copies - 1).otherwise(0))
    dealt = rows.withColumn("_place", F.explode(places)).withColumn("_cell", F.pmod(F.xxhash64("doc_id") + F.col("_place"), F.lit(cells)))
    kinds = {"winners": F.col("good"), "losers": ~F.col("good")}
    return dealt.groupBy("_cell").agg(*[F.flatten(F.collect_list(F.when(kind, F.col("_features")))).alias(c) for c, kind in kinds.items()])


def _slopes(cells: DataFrame, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivatives of the mean loss over all pairs."""
    k = len(weights)

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 + k + k * k)
        for batch in batches:
            for winners, losers in zip(batch["winners"], batch["losers"], strict=True):
                x = (winners.reshape(-1, 1, k) - losers.reshape(1, -1, k)).reshape(-1, k)
                lose = 1 / (1 + np.exp(np.clip(x @ weights, -500, 500)))
                total += np.concatenate(([len(x)], -x.T @ lose, ((x * (lose * (1 - lose))[:, None]).T @ x).ravel()))
        yield pd.DataFrame({"sums": [total]})

    total = np.sum([r.sums for r in cells.mapInPandas(summed, "sums array<double>").collect()], axis=0)
    return total[1 : k + 1] / total[0], total[k + 1 :].reshape(k, k) / total[0]


def _best_cut(rows: DataFrame, weights: np.ndarray) -> float:
    """The worth that parts good from poor ``rows`` with the fewest errors, among ``BINS`` even steps."""
    worth = sum((F.col("_features")[i] * float(w) for i, w in enumerate(weights)), F.lit(0.0))
    judged = rows.select("good", worth.alias("worth"))
    low, high = judged.agg(F.min("worth"), F.max("worth")).first()
    width = (high - low) / BINS or 1.0
    counts = np.zeros((BINS + 1, 2))
    for r in judged.groupBy(F.floor((F.col("worth") - low) / width).cast("int").alias("bin"), "good").count().collect():
        counts[min(r["bin"], BINS), int(r["good"])] += r["count"]
    # Errors when all bins below a cut are rejected: good ones below, poor ones from there on.
    below = np.concatenate((np.zeros((1, 2)), np.cumsum(counts, axis=0)))
    errors = below[:, 1] + below[-1, 0] - below[:, 0]
    best = np.flatnonzero(errors == errors.min())
    return low + width * float(best[len(best) // 2]) - 1e-9


def fit_quality(documents: DataFrame, labels: DataFrame, penalty: float = 1e-4) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality) on ``documents`` (doc_id, text), without the held-out fold.

    NULL labels are left out. Without labels of both kinds there is nothing to compare and all
    documents score 0.5.
    """
    checkpoint_root(documents.sparkSession)
    usable = labels.where(F.col("quality").isNotNull()).select("doc_id", (F.col("quality") == 1).alias("good"))
    # Features are far smaller than texts, so they are what the join moves.
    measured = _with_features(documents.select("doc_id", "text").where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))), "text")
    rows = measured.drop("text").join(usable, "doc_id").checkpoint()
    good, poor = rows.agg(F.count_if("good"), F.count_if(~F.col("good"))).first()
    if not good or not poor:
        return QualityModel((0.0,) * len(HALF_WAY), float(np.log(CUTOFF / (1 - CUTOFF))))
    cells = _cells(rows, good, poor).checkpoint()
    w = np.zeros(len(HALF_WAY))
    for _ in range(50):  # Newton's method on the penalised logistic loss
        slope, curve = _slopes(cells, w)
        step = np.linalg.solve(curve + penalty * np.eye(len(w)), slope + penalty * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return QualityModel(tuple(map(float, w)), _best_cut(rows, w))


@keeps_columns
def score_quality(documents: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """``documents`` with ``score`` (0 to 1) and ``predicted`` (1 if the score reaches ``CUTOFF``, else 0).

    NULL and empty texts are scored too. Columns that already have the added names are replaced.
    """

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows = np.array([features(t) for t in texts], float).reshape(len(texts), len(HALF_WAY))
            yield pd.Series(model.scores(rows))

    base = documents.withColumn("_score", scored(F.col(text_col)))
    return replacing(base, "score", "predicted").withColumnRenamed("_score", "score").withColumn(
        "predicted", (F.col("score") >= CUTOFF).cast("int")
    )
