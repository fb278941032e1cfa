"""The mix meets its targets, repeats itself, and matches targets found by resharing step by step."""

import re
from collections import defaultdict

import pytest

from shelfwise.llm import mixing

WEIGHTS = [3.0, 1.0, 2.0]


def plain_targets(sizes, share=1.5, most=2):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: WEIGHTS[i % 3] for i, s in enumerate(order)}
    target, free, left = {}, set(order), share * sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > most * sizes[s]}
        for s in full or free:
            target[s] = most * sizes[s] if full else level * weight[s]
            left -= target[s] if full else 0
        free -= full or free
    return target


@pytest.fixture(scope="module")
def rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return {r["doc_id"]: r for r in docs.collect()}, mixing.mix_plan(docs, WEIGHTS)


def test_plan(rows):
    docs, plan = rows
    found = plan.collect()
    assert len(found) == len(docs)
    sizes, taken, targets, largest = defaultdict(int), defaultdict(int), {}, defaultdict(int)
    for r in found:
        source = docs[r["doc_id"]]["source"]
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", docs[r["doc_id"]]["text"] or ""))
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        sizes[source] += r["size"]
        taken[source] += r["taken"]
        largest[source] = max(largest[source], r["size"])
        targets[source] = r["target"]
    assert targets == pytest.approx(plain_targets(sizes))
    assert all(abs(taken[s] - targets[s]) <= largest[s] for s in sizes)
    assert sum(taken.values()) <= 1.5 * sum(sizes.values())
    assert sorted(found) == sorted(plan.collect())


def test_reruns_agree(spark, folder, rows):
    again = mixing.mix_plan(spark.read.parquet(f"{folder}/documents.parquet").repartition(7), WEIGHTS)
    key = lambda r: (r["doc_id"], r["taken"])
    assert sorted(map(key, again.collect())) == sorted(map(key, rows[1].collect()))


def test_mixed_rows(spark, folder, rows):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = mixing.mixed(docs, WEIGHTS)
    assert out.columns == docs.columns
    times = {r["doc_id"]: len(r["finish"]) for r in rows[1].collect()}
    assert {r["doc_id"]: r["count"] for r in out.groupBy("doc_id").count().collect()} == {k: n for k, n in times.items() if n}


def test_odd_rows_and_no_python(odd):
    plan = mixing.mix_plan(odd, WEIGHTS)
    assert plan.count() == odd.count()
    assert plan.where("doc_id = 9 and taken = 0").count() == 1
    assert mixing.mixed(odd, WEIGHTS).columns == odd.columns
    assert mixing.mix_plan(odd.limit(0), WEIGHTS).count() == 0
    assert mixing.mixed(odd.limit(0), WEIGHTS).count() == 0
    assert "Python" not in plan._jdf.queryExecution().executedPlan().toString()
