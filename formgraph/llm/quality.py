"""Score documents for quality with naive Bayes support vectors.

A document is the set of byte pairs in its text, with single bytes and marks for
words said twice in a row. Each of these n-grams is scaled by the logarithm of
how much likelier it is in good documents than in bad ones, and a linear model
with hinge loss is fitted to the scaled indicators by dual coordinate descent. A
logistic curve, fitted to documents the model hasn't seen, turns its margin into
a probability.

The model is small and fitted on a bounded sample of labelled rows; scoring runs
over all rows in parallel.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formgraph.llm.tables import spare_name

#: Labelled rows that a model is fitted on at most, taken evenly by a hash of their ids.
TRAINING_ROWS = 6000
#: Score from which a document counts as good.
GOOD = 0.3

PAIRS = 1 << 16
SINGLES = 1 << 8
#: Marks for at least 1, 2, 4, ... words that equal the word before.
DOUBLINGS = 16
FEATURES = PAIRS + SINGLES + DOUBLINGS


def ngrams(text: str) -> np.ndarray:
    """Sorted distinct features of a text; an empty text has none."""
    raw = text.encode("utf-8")
    codes = np.frombuffer(raw, np.uint8).astype(np.int32)
    seen = np.zeros(FEATURES, bool)
    seen[(codes[:-1] << 8) | codes[1:]] = True
    seen[PAIRS + codes] = True
    words = raw.split()
    seen[PAIRS + SINGLES:][:min(DOUBLINGS, sum(map(eq, words, words[1:])).bit_length())] = True
    return np.flatnonzero(seen).astype(np.int32)


@dataclass
class QualityModel:
    """Weights by feature, the margin of an empty document, and the curve from margins to probabilities."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def margin(self, features: np.ndarray) -> float:
        return float(self.weights[features].sum()) + self.bias

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(ngrams(text)) + self.offset, -30, 30))))


def fit_margins(rows: list[np.ndarray], signs: np.ndarray, cost: float = 0.1, rounds: int = 12) -> tuple[np.ndarray, float]:
    """Weights and bias of the hinge-loss model over indicators scaled by log-count ratios."""
    good, bad = np.ones(FEATURES), np.ones(FEATURES)
    for row, sign in zip(rows, signs):
        (good if sign > 0 else bad)[row] += 1
    ratio = np.log((good / good.sum()) / (bad / bad.sum()))
    weights, bias, dual = np.zeros(FEATURES), 0.0, np.zeros(len(rows))
    square = [float((ratio[row] ** 2).sum()) + 1 for row in rows]
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            row, sign = rows[i], signs[i]
            slack = sign * (float((weights[row] * ratio[row]).sum()) + bias) - 1
            step = (min(max(dual[i] - slack / square[i], 0.0), cost) - dual[i]) * sign
            if step:
                dual[i] += step * sign
                weights[row] += step * ratio[row]
                bias += step
    return weights * ratio, bias


def fit_curve(margins: np.ndarray, good: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve, by Newton steps with a light pull towards slope 1."""
    x, at = np.stack([margins, np.ones(len(margins))], axis=1), np.array([1.0, 0.0])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (p - good) + 0.1 * (at - [1, 0])
        at = at - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope).clip(-2, 2)
    return float(at[0]), float(at[1])


def fit(rows: list[np.ndarray], labels: list[int]) -> QualityModel:
    """A model for feature rows labelled 1 (good) or 0. Without both labels every text scores the share of good rows."""
    good = np.array(labels, float)
    if len(set(labels)) < 2:
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(FEATURES), 0.0, 1.0, float(np.log(share / (1 - share))))
    signs, apart = 2 * good - 1, np.arange(len(rows)) % 4 == 0
    model = QualityModel(*fit_margins([r for r, a in zip(rows, apart) if not a], signs[~apart]), 1.0, 0.0)
    model.slope, model.offset = fit_curve(np.array([model.margin(r) for r, a in zip(rows, apart) if a]), good[apart])
    model.weights, model.bias = fit_margins(rows, signs)
    return model


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit a model to ``docs`` (doc_id, text) by ``labels`` (doc_id, quality); rows without a label are left out."""
    sample = labels.where("quality in (0, 1)").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)

    @F.arrow_udf("array<int>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([ngrams(t.as_py() or "") for t in texts], pa.list_(pa.int32()))

    found = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "quality", features("text").alias("row")).toArrow()
    found = found.sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    return fit([r.values.to_numpy() for r in found["row"]], found["quality"].to_pylist())


def score(text: Column, model: QualityModel) -> Column:
    """Probability from 0 to 1 that a text is good; a null text counts as empty."""

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array((model.score(t.as_py() or "") for t in texts), pa.float64())

    return scores(text)


def keep_good(docs: DataFrame, model: QualityModel, least: float = GOOD) -> DataFrame:
    """``docs`` that score at least ``least``, all columns as they are."""
    scored = docs.withColumn(name := spare_name(docs, "quality_score"), score(F.col("text"), model))
    return scored.where(F.col(name) >= least).drop(name)
