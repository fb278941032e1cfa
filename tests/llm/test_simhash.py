"""Fingerprints and near-duplicate groups against a plain search over all pairs."""

import re

import numpy as np
import pytest
import xxhash

from shelfwise.llm import simhash
from shelfwise.llm.components import connected_components


def plain_fingerprint(text, words=4):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(found[i:i + words]) for i in range(max(1, len(found) - words + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values, near):
    parent = {v: v for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v
    for a in values:
        for b in values:
            if a < b and near(a, b):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {v: root(v) for v in values}


def test_fingerprints(odd):
    for row in odd.collect():
        assert simhash.fingerprint(row["text"], 4) % 2 ** 64 == plain_fingerprint(row["text"])


def test_groups_match_all_pairs(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = simhash.near_duplicates(docs, 4, 4).collect()
    prints = {r["doc_id"]: r["fingerprint"] % 2 ** 64 for r in rows}
    assert len(rows) == docs.count()
    groups = plain_components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {r["doc_id"]: r["component_id"] for r in rows} == groups
    assert len(set(groups.values())) < len(groups)


@pytest.mark.parametrize("part_rows", [64, 1 << 17])
def test_dense_groups_lose_no_link(spark, monkeypatch, part_rows):
    monkeypatch.setattr(simhash, "PART_ROWS", part_rows)
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 1 << 64, 4, np.uint64)
    values = {int(c) for c in centres}
    for c in centres:
        for _ in range(150):
            value = int(c)
            for b in rng.choice(64, rng.integers(1, 8), replace=False):
                value ^= 1 << int(b)
            values.add(value)
    signed = sorted(v - 2 ** 64 if v >> 63 else v for v in values)
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 4)
    assert links.where("bit_count(a ^ b) > 4").count() == 0
    found = {r["node"]: r["component"] for r in connected_components(links, "a", "b").collect()}
    expected = plain_components(signed, lambda a, b: ((a ^ b) % 2 ** 64).bit_count() <= 4)
    assert {v: found.get(v, v) for v in signed} == expected


def test_odd_rows_and_empty_table(odd):
    rows = simhash.near_duplicates(odd, 4, 4).collect()
    assert len(rows) == odd.count()
    by_key = {r["doc_id"]: r["component_id"] for r in rows}
    assert by_key[1] == by_key[2] == by_key[6] == by_key[9] == 1
    kept = simhash.keep_one(odd, 4, 4)
    assert kept.columns == odd.columns
    assert sorted(r["doc_id"] for r in kept.where("doc_id is not null").collect()) == sorted(
        {c for c in by_key.values() if c is not None})
    assert simhash.near_duplicates(odd.limit(0), 4, 4).count() == 0
    assert simhash.keep_one(odd.limit(0), 4, 4).count() == 0


def test_different_texts_stay_whatever_their_keys(table):
    rivers, roads = "Boats go down the river to the sea", "Nobody repairs the old road over the hills"
    docs = table([(None, rivers), (None, roads), (None, roads), (4, "Rain fell on the garden all night long"),
                  (4, "Seven musicians play in the square today"), (None, "Bread is baked before the town wakes up"),
                  (6, "Bread is baked before the town wakes up")])
    kept = sorted((r["doc_id"] or 0, r["text"]) for r in simhash.keep_one(docs, 4, 4).collect())
    assert kept == sorted({(r["doc_id"] or 0, r["text"]) for r in docs.collect()} - {(0, "Bread is baked before the town wakes up")})


def test_components_of_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 500), (None, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(chain, "a", "b").collect()}
    assert found == {**dict.fromkeys(range(201), 0), 500: 500}
