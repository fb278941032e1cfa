"""Phrase counts and scores against plain counting of every run of words."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfwise.llm import phrases


def plain_counts(rows, longest):
    """``lang -> phrase -> occurrences``; the empty phrase counts all words."""
    found = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            found[lang or "und"][""] += len(words)
            found[lang or "und"].update(" ".join(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    return found


def plain_collocations(rows, least, longest, best):
    out = []
    for lang, f in plain_counts(rows, longest).items():
        known = {p: n for p, n in f.items() if " " in p and n >= least}
        scored = []
        for p, a in known.items():
            if any(n >= a and p != q and f" {p} " in f" {q} " for q, n in known.items()):
                continue
            w = p.split(" ")
            score, k = min((1000 * a * f[""] // (f[" ".join(w[:k])] * f[" ".join(w[k:])]), k) for k in range(1, len(w)))
            scored.append((-score, -a, p.encode(), f[" ".join(w[:k])], f[" ".join(w[k:])]))
        out += [(lang, i, p.decode(), -a, l, r, f[""], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


@pytest.fixture
def rows(folder, spark):
    found = [(r["lang"], r["text"]) for r in spark.read.parquet(f"{folder}/documents.parquet").limit(150).collect()]
    # Made-up texts with repeats that overlap, and characters of every kind.
    odd = ["a a a a a A a", "a b c. a b, c d!\x00 a \x00 b\ta b\x0bc é É", None, "", " . , ", "new york city hall " * 40, "new york\x1cx new york"]
    return found + [(lang, t) for lang in ("en", None, "xx") for t in odd] * 2


@pytest.mark.parametrize("shards", [1, 2, 3])
def test_counts_of_all_frequent_phrases(spark, rows, shards):
    places = 300 if shards == 2 else phrases.PLACES
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, phrase int").repartition(3)
    got = {(r["lang"], r["phrase"].decode()): r["n"] for r in phrases.frequent_phrases(docs, 6, 4, shards=shards, places=places).collect() if r["n"] >= 6}
    assert got == {(lang, p): n for lang, f in plain_counts(rows, 4).items() for p, n in f.items() if n >= 6}


def test_collocations(spark, rows):
    docs = spark.createDataFrame(rows, "lang string, text string")
    got = sorted(map(tuple, phrases.collocations(docs, least=5, best=40).collect()))
    assert got == plain_collocations(rows, 5, 5, 40)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_phrases_that_share_a_hash_stay_apart():
    numbers = np.array([1, 2, 1, 3, 1, 2])
    at, times = phrases._distinct(numbers, np.array([0, 2, 4]), np.zeros(3, np.uint64), 2)
    assert sorted(zip(at.tolist(), times.tolist())) == [(0, 2), (2, 1)]
