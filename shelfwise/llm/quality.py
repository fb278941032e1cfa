"""Document quality: fixed rules, then an isolation forest over the statistics behind such rules.

Single rules miss documents that are odd in several mild ways. An isolation forest cuts the space of
statistics by random splits until a document stands alone; odd documents do so after few
splits. The forest grows from documents labelled good, and the path length under which a document is
rejected comes from all labelled documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.columns import columns_but, spare_name
from shelfwise.llm.staging import staged

SPACES, SYMBOLS, MARKS = " \t\n\v\f\r", "#*$%&|<>", "!?"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WINDOW = 3
#: Trees, documents per tree, and steps of the calibrated score.
TREES, SUBSAMPLE, STEPS = 100, 256, 1000


def rule_statistics(text: str | None) -> tuple[tuple[int, ...], tuple[float, ...]]:
    """The counts of ``COUNTS`` and the ratios that the forest splits on.

    Words are runs between ASCII white space. ``n_dup_lines`` counts lines with a word that equal an earlier one,
    ``n_repeat_words`` the words in three-word windows that the text holds more than once.
    """
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    n = len(words)
    chars = len(text) - sum(map(text.count, SPACES))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    repeated = _repeated(words)
    counts = (n, chars, symbols, len(lines) - len(set(lines)), repeated)
    upper = sum(map(str.isupper, text))
    per_word, per_char = 1 / max(n, 1), 1 / max(chars, 1)
    ratios = (chars * per_word, symbols * per_word, counts[3] / max(len(lines), 1), repeated * per_word,
              upper * per_char, sum(map(text.count, MARKS)) * per_word, text.count("|") * per_word,
              len(set(words)) / math.sqrt(max(n, 1)))
    return counts, ratios


def _repeated(words: list[bytes]) -> int:
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    again = np.fromiter((times[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for i in range(WINDOW):
        covered[i:i + len(again)] |= again
    return int(covered.sum())


class Forest(NamedTuple):
    """Trees as arrays, a row per tree: split feature (-1 at a leaf), split value and path length.

    The children of node i are the nodes 2i+1 and 2i+2.
    """

    feature: np.ndarray
    value: np.ndarray
    depth: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly score per row, 0 to 1: 2 to the power of minus the mean path length over the expected one."""
        total = np.zeros(len(rows))
        for feature, value, depth in zip(*self):
            node = np.zeros(len(rows), np.int64)
            while (inner := feature[node] >= 0).any():
                at = np.flatnonzero(inner)
                here = node[at]
                node[at] = 2 * here + 1 + (rows[at, feature[here]] >= value[here])
            total += depth[node]
        return 2.0 ** (-total / len(self.feature) / _expected_path(SUBSAMPLE))


def _expected_path(n: int) -> float:
    """Mean path length of an unsuccessful search in a binary tree of ``n`` rows."""
    return 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else float(n == 2)


def grow_forest(rows: np.ndarray, low: np.ndarray, high: np.ndarray, seed: int = 0) -> Forest:
    """An isolation forest over a bounded sample of good documents' statistics.

    Splits fall anywhere between ``low`` and ``high``, the range over all documents, so a statistic that
    good documents never show still separates those that do.
    """
    rng = np.random.default_rng(seed)
    levels = math.ceil(math.log2(SUBSAMPLE))
    shape = (TREES, 2 ** (levels + 1) - 1)
    forest = Forest(np.full(shape, -1), np.zeros(shape), np.zeros(shape))
    for tree in range(TREES if len(rows) else 0):
        open_nodes = [(0, 0, rows[rng.permutation(len(rows))[:SUBSAMPLE]], low, high)]
        while open_nodes:
            node, level, own, low_here, high_here = open_nodes.pop()
            if level == levels or len(own) <= 1:
                forest.depth[tree, node] = level + _expected_path(len(own))
                continue
            feature = rng.integers(len(low))
            value = rng.uniform(low_here[feature], high_here[feature])
            forest.feature[tree, node], forest.value[tree, node] = feature, value
            right, bound = own[:, feature] >= value, np.arange(len(low)) == feature
            open_nodes += [(2 * node + 1, level + 1, own[~right], low_here, np.where(bound, value, high_here)),
                           (2 * node + 2, level + 1, own[right], np.where(bound, value, low_here), high_here)]
    return forest


def fit_forest(docs: DataFrame, labels: DataFrame, most: int = 4000, seed: int = 0, key: str = "doc_id",
               text: str = "text", quality: str = "quality") -> Forest:
    """A forest from at most ``most`` labelled rows of ``docs``, those with the smallest hash of their key.

    Of rows that share a key one is learned from; a key labelled both ways counts as bad.
    """
    chosen = (labels.select(F.col(key).alias("id"), F.col(quality).alias("good")).dropna()
              .groupBy("id").agg(F.min("good").alias("good")).orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(most))
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")

    def ratios(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "good": batch["good"] == 1, "ratios": [rule_statistics(t)[1] for t in batch["text"]]})

    kind = rows.schema["id"].dataType.simpleString()
    found = (rows.select("id", "good", "text").mapInPandas(ratios, f"id {kind}, good boolean, ratios array<double>")
             .groupBy("id", "good").agg(F.min("ratios").alias("ratios")).orderBy("id").collect())
    if not found:
        return grow_forest(np.zeros((0, 1)), np.zeros(1), np.ones(1), seed)
    every = np.array([r["ratios"] for r in found], float)
    return grow_forest(every[[r["good"] for r in found]], every.min(axis=0), every.max(axis=0), seed)


def with_statistics(docs: DataFrame, forest: Forest, text: str = "text") -> DataFrame:
    """``docs`` with the counts of ``COUNTS`` as long columns and the forest's ``anomaly`` score, 0 to 1.

    Columns of ``docs`` with one of these names are replaced.
    """
    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS) + ", anomaly double")
    def of(texts: pd.Series) -> pd.DataFrame:
        found = [rule_statistics(t) for t in texts]
        out = pd.DataFrame(np.array([f[0] for f in found], "int64").reshape(-1, len(COUNTS)), columns=COUNTS)
        out["anomaly"] = forest.score(np.array([f[1] for f in found])) if found else 0.0
        return out
    found = spare_name(docs, "found")
    return docs.withColumn(found, of(F.col(text))).select(*columns_but(docs, *COUNTS, "anomaly"), f"{found}.*")


def anomaly_limit(scored: DataFrame, labels: DataFrame, key: str = "doc_id", quality: str = "quality") -> float:
    """The score that best tells bad from good over all labelled rows, in ``STEPS`` steps.

    It maximises the share of bad rows above plus the share of good rows not above; between equally
    good limits it takes the middle one. Without both kinds of labels nothing is above.
    """
    known = labels.select(F.col(key).alias("_id"), F.col(quality).alias("_good")).dropna()
    steps = (scored.join(known, scored[key] == known["_id"])
             .groupBy(F.floor(F.col("anomaly") * STEPS).cast("int").alias("step"))
             .agg(F.sum("_good").alias("good"), F.sum(1 - F.col("_good")).alias("bad")).collect())
    good, bad = np.zeros(STEPS + 1), np.zeros(STEPS + 1)
    for step in steps:
        good[step["step"]], bad[step["step"]] = step["good"], step["bad"]
    if not good.sum() or not bad.sum():
        return math.inf
    gain = np.cumsum(good) / good.sum() - np.cumsum(bad) / bad.sum()
    best = np.flatnonzero(gain >= gain.max() - 1e-12)
    run = best[:1 + int(np.argmax(np.r_[np.diff(best) > 1, True]))]
    return float(run[len(run) // 2] + 1) / STEPS


def judge_quality(docs: DataFrame, labels: DataFrame, most: int = 4000, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """A verdict per row of ``docs``: ``(key, COUNTS, anomaly, base_failed, kept)``.

    ``base_failed`` marks texts of under 50 words and those with over half their words in repeated windows; others
    are kept unless their anomaly score is above the calibrated limit. Null texts have no words and fail,
    texts of any length count whole, repeated rows are judged each, other columns are left out, and an
    empty table gives an empty result. ``most`` bounds the labelled rows that the forest grows from.
    """
    forest = fit_forest(docs, labels, most, key=key, text=text)
    rows = with_statistics(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), forest, "text").drop("text")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    scored = staged(rows.withColumnRenamed("key", key).withColumn("base_failed", failed), "quality")
    limit = anomaly_limit(scored.where(~F.col("base_failed")), labels, key)
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") < limit))
