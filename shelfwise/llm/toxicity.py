"""Toxic documents, learned from confirmed examples and unlabelled text.

Moderation labels confirm toxic documents, but no document that nobody reported is known to be clean.
A linear classifier is trained with the non-negative positive-unlabelled risk

    prior * E_toxic[loss(s)] + max(0, E_unlabelled[loss(-s)] - prior * E_toxic[loss(-s)])

in which the second term is the risk on clean text: that on unlabelled text without the toxic share
``prior`` hidden in it. Held at zero, it keeps a flexible model from explaining single documents.

Features are a document's distinct words, lower-cased, and their beginnings, which inflected
forms share, hashed to a fixed number of weights.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.word_ids import Remembered

FEATURES = 1 << 20
PREFIXES = (4, 5, 6)
MARKS = ".,;:!?\"'()[]*|"


def word_features(word: str) -> tuple[int, ...]:
    """Weights that a lower-case word adds to: its own and its beginnings'."""
    word = word.strip(MARKS)
    parts = [f"{word}$", *(word[:n] for n in PREFIXES if len(word) > n)]
    return tuple(zlib.crc32(p.encode("utf-8", "surrogatepass")) % FEATURES for p in parts) if word else ()


def text_features(text: str | None) -> np.ndarray:
    """Distinct features of a whole text."""
    words = set((text or "").lower().split())
    return np.unique(np.fromiter((f for w in words for f in word_features(w)), np.int32))


class Rows:
    """Documents as one flat array of feature numbers."""

    def __init__(self, docs: list[np.ndarray], known: np.ndarray):
        kept = [known[d][known[d] >= 0] for d in docs]
        self.features = np.concatenate([*kept, np.array([], np.int64)]).astype(np.int64)
        self.rows = np.repeat(np.arange(len(kept)), [len(k) for k in kept])
        self.n = len(kept)

    def score(self, weights: np.ndarray, bias: float) -> np.ndarray:
        return np.bincount(self.rows, weights[self.features], self.n) + bias

    def gradient(self, slopes: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(self.features, slopes[self.rows], size)


def train(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, surplus: float = 3.0,
          steps: int = 200, rate: float = 0.3, shrink: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights of all features and the bias that minimise the non-negative risk.

    Only features that clearly more toxic examples have than unlabelled text would suggest get a weight:
    by ``surplus`` standard deviations of a count, on the scale of its square root. ``shrink`` pulls
    every weight to zero in each step.
    """
    weights = np.zeros(FEATURES)
    if not toxic or not unlabelled or not 0 < prior < 1:
        return weights, -math.inf if prior < 1 else math.inf
    expected = (np.bincount(np.concatenate(unlabelled), minlength=FEATURES) + 1) * len(toxic) / (len(unlabelled) + 1)
    seen = 2 * (np.sqrt(np.bincount(np.concatenate(toxic), minlength=FEATURES)) - np.sqrt(expected)) > surplus
    known = np.where(seen, np.cumsum(seen) - 1, -1)
    size = int(seen.sum())
    p, u = Rows(toxic, known), Rows(unlabelled, known)
    w, bias = np.zeros(size), math.log(prior / (1 - prior))
    squares, bias_square = np.full(size, 1e-8), 1e-8
    for _ in range(steps):
        on_p, on_u = _sigmoid(p.score(w, bias)), _sigmoid(u.score(w, bias))
        # Logistic loss: the slope of loss(s) is sigmoid(s) - 1, that of loss(-s) is sigmoid(s).
        clean_risk = np.mean(-np.log1p(-np.minimum(on_u, 1 - 1e-12))) + prior * np.mean(np.log1p(-np.minimum(on_p, 1 - 1e-12)))
        slope_p, slope_u = prior * (on_p - 1) / p.n, np.zeros(u.n)
        if clean_risk >= 0:
            slope_p, slope_u = slope_p - prior * on_p / p.n, on_u / u.n
        change, bias_change = p.gradient(slope_p, size) + u.gradient(slope_u, size), slope_p.sum() + slope_u.sum()
        squares, bias_square = squares + change ** 2, bias_square + bias_change ** 2
        pace = rate / np.sqrt(squares)
        w = w - pace * change
        w = np.sign(w) * np.maximum(np.abs(w) - pace * shrink, 0)
        bias -= rate * bias_change / math.sqrt(bias_square)
    weights[seen] = w
    return weights, float(bias)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class ToxicityModel(NamedTuple):
    """Weights of the features that have one, and the bias."""

    weights: dict[int, float]
    bias: float


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_toxic: int = 4000, most_unlabelled: int = 12000,
                 seed: int = 0, key: str = "doc_id", text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """Train on the rows of ``docs`` that ``labels`` confirms toxic, and on unlabelled rows.

    Both are samples of bounded size, the rows with the smallest hash of their key; their features
    are all that reaches the driver. The prior is the toxic share of all ``labels``. Rows with a null key or
    label are not learned from, and of rows that share a key one is; without toxic examples every text scores 0.
    """
    place = F.xxhash64("id", F.lit(seed))
    known = labels.select(F.col(key).alias("id"), F.col(toxic).alias("toxic")).dropna()
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    confirmed = known.where("toxic = 1").select("id", F.lit(True).alias("toxic")).distinct().orderBy(place, "id").limit(most_toxic)
    others = (docs.select(F.col(key).alias("id"), F.lit(False).alias("toxic")).dropna().distinct()
              .orderBy(place, "id").limit(most_unlabelled))
    chosen = F.broadcast(confirmed.union(others))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "toxic": batch["toxic"], "features": [text_features(t).tobytes() for t in batch["text"]]})

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(chosen, "id").select("id", "toxic", "text")
    kind = rows.schema["id"].dataType.simpleString()
    # Of rows that share a key one is learned from.
    found = (rows.mapInPandas(features, f"id {kind}, toxic boolean, features binary")
             .groupBy("id", "toxic").agg(F.min("features").alias("features")).orderBy("id").collect())
    examples = {side: [np.frombuffer(r["features"], np.int32) for r in found if r["toxic"] == side]
                for side in (True, False)}
    weights, bias = train(examples[True], examples[False], prior)
    used = np.flatnonzero(weights)
    return ToxicityModel(dict(zip(used.tolist(), weights[used].tolist())), bias)


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with double column ``name``: 0 to 1, higher where toxic is likelier.

    From 0.5 on toxic is the likelier of the two. Null and empty texts score by the model's bias alone; texts
    of any length count whole; rows and other columns stay as they are.
    """
    @F.pandas_udf("double")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = model.weights
        hits = Remembered(lambda w: tuple(f for f in word_features(w) if f in weights))
        for batch in texts:
            found = [{f for w in set((t or "").lower().split()) for f in hits[w]} for t in batch]
            sums = np.array([math.fsum(map(weights.__getitem__, f)) for f in found], dtype="float64")
            yield pd.Series(_sigmoid(sums + model.bias))
    return docs.withColumn(name, of(F.col(text)))
