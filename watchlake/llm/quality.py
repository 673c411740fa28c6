"""Quality classification with naive Bayes features and a linear support vector machine.

A text is the set of its byte n-grams. Each n-gram weighs as much as the log of its share in
good over its share in bad texts; a linear hinge-loss model is fitted on these by dual
coordinate descent, and its margins are turned into probabilities on texts it has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchlake.llm.common import append_columns, utf8
from watchlake.llm.ngrams import bounded_sample, fold, gram_ids
from watchlake.sources.tables import read_table

GRAM, BITS = 3, 16
#: Labelled texts of each class that the model is learnt from.
SAMPLE = 3000
PENALTY = 1.0
EPOCHS = 12
#: Documents with a lower score are of poor quality.
THRESHOLD = 0.3


def grams(text: bytes | None) -> np.ndarray:
    """The distinct n-grams of a text, ascending."""
    seen = np.zeros(1 << BITS, bool)
    seen[gram_ids(np.frombuffer(text or b"", np.uint8), GRAM, BITS)] = True
    return np.flatnonzero(seen)


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """For each n-gram, the log of its smoothed share in good texts over that in bad ones."""
    counts = np.ones((2, 1 << BITS))
    for row, label in zip(rows, good):
        counts[int(label), row] += 1
    shares = counts / counts.sum(1, keepdims=True)
    return np.log(shares[1] / shares[0])


def fit_hinge(rows: list[np.ndarray], values: list[np.ndarray], signs: np.ndarray,
              penalty: float = PENALTY, epochs: int = EPOCHS) -> np.ndarray:
    """Weights of a linear model with hinge loss; the last one belongs to a constant 1."""
    weights, duals = np.zeros((1 << BITS) + 1), np.zeros(len(rows))
    squares = np.array([v @ v + 1 for v in values])
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            slope = signs[i] * (weights[rows[i]] @ values[i] + weights[-1]) - 1
            dual = min(max(duals[i] - slope / squares[i], 0.0), penalty)
            if dual != duals[i]:
                step = (dual - duals[i]) * signs[i]
                weights[rows[i]] += step * values[i]
                weights[-1] += step
                duals[i] = dual
    return weights


def fit_odds(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into log-odds, by Newton steps on smoothed labels."""
    n, p = len(good), good.sum()
    aim = np.where(good, (p + 1) / (p + 2), 1 / (n - p + 2))
    x, found = np.stack([margins, np.ones(n)], 1), np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ found, -30, 30)))
        bend = (x * (chance * (1 - chance))[:, None]).T @ x + 1e-6 * np.eye(2)
        found -= np.clip(np.linalg.solve(bend, x.T @ (chance - aim)), -2, 2)
    return float(found[0]), float(found[1])


@dataclass
class QualityModel:
    ratios: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    @classmethod
    def fit(cls, rows: list[np.ndarray], good: np.ndarray, prior: float) -> QualityModel:
        """Learn from n-gram sets; a fifth of them only sets the scale of the scores.

        ``prior`` is the share of good texts among all labelled ones, as the classes are sampled apart.
        """
        if not len(good) or good.all() or not good.any():
            return cls(np.zeros(1 << BITS), np.zeros((1 << BITS) + 1), 0.0, 4.0 if not len(good) or good.all() else -4.0)
        aside = np.arange(len(rows)) % 5 == 0
        if len({*good[~aside]}) < 2 or len({*good[aside]}) < 2:
            aside = np.zeros(len(rows), bool)
        learnt = cls._fit([r for r, a in zip(rows, aside) if not a], good[~aside])
        seen = aside if aside.any() else ~aside
        slope, offset = fit_odds(np.array([learnt.margin(r) for r, s in zip(rows, seen) if s]), good[seen])
        sampled = good[seen].mean()
        learnt.slope = slope
        learnt.offset = offset + float(np.log(prior / (1 - prior)) - np.log(sampled / (1 - sampled)))
        return learnt

    @classmethod
    def _fit(cls, rows: list[np.ndarray], good: np.ndarray) -> QualityModel:
        ratios = log_count_ratios(rows, good)
        values = [ratios[r] / max(np.linalg.norm(ratios[r]), 1e-9) for r in rows]
        return cls(ratios, fit_hinge(rows, values, np.where(good, 1.0, -1.0)))

    def margin(self, row: np.ndarray) -> float:
        ratios = self.ratios[row]
        return float(self.weights[row] @ ratios / max(np.linalg.norm(ratios), 1e-9) + self.weights[-1])

    def score(self, text: bytes | None) -> float:
        """The chance that a text in UTF-8 is good; NULL counts as an empty text."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(grams(text)) + self.offset, -30, 30))))


def learn_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  label: str = "quality", sample: int = SAMPLE) -> QualityModel:
    """A model from about ``sample`` labelled texts of each class; NULL keys and labels do not count."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [grams(t).astype(np.uint16).tobytes() for t in utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int32()), pa.array(sets, pa.binary())],
                                             names=["good", "grams"])

    usable = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1)).select(key, label)
    counts = {row[label]: row["count"] for row in usable.groupBy(label).count().collect()}
    picked = bounded_sample(usable, key, label, sample).select(F.col(key).alias("_key"), F.col(label).alias("_good"))
    texts = docs.select(key, text).join(F.broadcast(picked), F.col(key) == F.col("_key")).select("_good", text)
    rows = texts.mapInArrow(run, "good int, grams binary").collect()
    rows.sort(key=lambda row: (bytes(row["grams"]), row["good"]))
    sets = [np.frombuffer(r["grams"], np.uint16).astype(np.int64) for r in rows]
    prior = counts.get(1, 0) / max(sum(counts.values()), 1)
    return QualityModel.fit(sets, np.array([r["good"] for r in rows], bool), prior)


def with_scores(docs: DataFrame, model: QualityModel, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the score of each whole text, 0 to 1; all other columns stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return append_columns(docs, text, f"{name} double",
                          lambda texts: [[shared.value.score(t) for t in utf8(texts)]])


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every text of ``documents``, learnt from four of five folds of ``labels``."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = learn_quality(docs, read_table(spark, sf_dir, "labels").where(fold("doc_id", 5) != 0))
    return with_scores(docs, model).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                                           (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
