"""The hidden Markov model against plain sums over all state paths, and its scores against plain word counts."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import jobs, language_model
from shelfwise.llm.language_model import HiddenMarkov, expected_counts, log_likelihoods


@pytest.fixture
def model():
    rng = np.random.default_rng(7)

    def shares(*shape):
        drawn = rng.random(shape)
        return drawn / drawn.sum(-1, keepdims=True)
    return HiddenMarkov(shares(3, 5).T.copy(), shares(3, 3), shares(3), shares(3))


def paths(model, text, start):
    """Every path of states through a text, with its likelihood."""
    for path in product(range(len(start)), repeat=len(text)):
        p = start[path[0]]
        for t, (state, symbol) in enumerate(zip(path, text)):
            p *= model.emit[symbol, state] * (model.move[path[t - 1], state] if t else 1)
        yield path, p


TEXTS = [np.array(t) for t in ([4], [0, 1, 2, 3, 4], [2, 2], [1, 0, 4, 4], [3])]


def test_likelihood_sums_all_paths(model):
    expected = [np.log10(sum(p for _, p in paths(model, t, model.first))) for t in TEXTS]
    assert np.allclose(log_likelihoods(model, TEXTS), expected)
    long = np.tile(TEXTS[1], 4000)
    assert np.isfinite(log_likelihoods(model, [long, TEXTS[0]])).all()


def test_expected_counts_sum_all_paths(model):
    fresh = np.array([True, True, False, True, False])
    emitted, moved, first, later = np.zeros((5, 3)), np.zeros((3, 3)), np.zeros(3), np.zeros(3)
    for text, begins in zip(TEXTS, fresh):
        found = list(paths(model, text, model.first if begins else model.later))
        whole = sum(p for _, p in found)
        for path, p in found:
            (first if begins else later)[path[0]] += p / whole
            for t, (state, symbol) in enumerate(zip(path, text)):
                emitted[symbol, state] += p / whole
                if t:
                    moved[path[t - 1], state] += p / whole
    for got, want in zip(expected_counts(model, TEXTS, fresh), (emitted, moved, first, later)):
        assert np.allclose(got, want, atol=1e-5)


def test_counts_and_base_score(spark, folder, odd):
    docs = spark.read.parquet(f"{folder}/documents.parquet").unionByName(odd)
    rows = {}
    for r in language_model.language_scores(docs, F.col("doc_id") % 3 > 0).collect():
        rows.setdefault(r["doc_id"], []).append(r)
    texts = [(r["doc_id"], [*(r["text"] or "").encode().lower().split(), b""]) for r in docs.collect()]
    seen = Counter(w for i, words in texts if i is not None and i % 3 for w in words)
    total = sum(seen.values())
    assert sum(map(len, rows.values())) == len(texts)
    for doc_id, words in texts:
        base = sum(np.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in words)
        known = sum(w in seen for w in words)
        assert any(r["n_tokens"] == len(words) and r["n_known"] == known and r["train_tokens"] == total
                   and np.isclose(r["base_score"], base) and np.isfinite(r["score"]) for r in rows[doc_id])


def test_rare_words_are_joined(spark, folder, monkeypatch):
    monkeypatch.setattr(language_model, "OWN", 2e-3)
    monkeypatch.setattr(language_model, "ROUNDS", 1)
    docs, sums = spark.read.parquet(f"{folder}/documents.parquet"), []
    for share in (1e-6, 1e-3):
        monkeypatch.setattr(language_model, "COMMON", share)
        found = language_model.language_scores(docs, F.lit(True))
        sums.append(found.agg(F.sum("base_score"), F.sum("score"), F.sum("n_known"), F.sum("n_tokens")).first())
        assert sums[-1][2] == sums[-1][3]
    assert np.allclose(*sums)


def test_model_beats_word_frequencies_on_unseen_texts(spark, folder):
    found = jobs.document_language_scores(spark, folder).where("held_out").agg(
        F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")).first()[0]
    assert found > 0.2


def test_without_training_texts(spark, odd):
    found = language_model.language_scores(odd, F.lit(None).cast("boolean")).collect()
    assert len(found) == odd.count() and all(r["n_known"] == 0 and r["train_tokens"] == 0 and r["base_score"] == 0 for r in found)
    assert language_model.language_scores(odd.limit(0), F.lit(True)).count() == 0
