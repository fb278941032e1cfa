"""Clusters against plain k-means in Python integers, and the bounded search against all distances."""

import hashlib
import math

import numpy as np
import pytest

from shelfwise.llm import centroids, jobs


def plain_clusters(rows, size, many, rounds):
    """K-means as stated, one vector and centroid at a time."""
    kept = [(k, [math.floor(1024 * x) for x in v]) for k, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    found = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:many]]

    def assigned():
        return [min((sum((x - y) ** 2 for x, y in zip(v, c)), i) for i, c in enumerate(found)) for _, v in kept]
    for _ in range(rounds):
        at = assigned()
        for i in range(len(found)):
            if mine := [v for (_, v), (_, c) in zip(kept, at) if c == i]:
                found[i] = [sum(x) // len(mine) for x in zip(*mine)]
    at = assigned()
    return sorted((k, c, min(centroids.LONGEST, d), min(centroids.LONGEST, sum(e for e, o in at if o == c)), min(centroids.LONGEST, sum(e for e, _ in at)),
                   hashlib.sha256(",".join(map(str, found[c])).encode()).hexdigest()) for (k, _), (d, c) in zip(kept, at))


def test_clusters_of_embeddings(spark, folder):
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    assert sorted(map(tuple, jobs.vector_clusters(spark, folder).collect())) == plain_clusters(rows, 64, 8, 10)


SCHEMA = "vec_id long, embedding array<float>, cluster string"


@pytest.mark.parametrize("wide", [1.0, 3e6])
def test_clusters_of_odd_rows(spark, wide):
    rng = np.random.default_rng(4)
    rows = [(i, (wide * rng.integers(-3, 4, 4) / 2).tolist()) for i in range(60)]
    rows += [rows[0], rows[0], (100, None), (101, []), (102, [1.0] * 3), (103, [1.0, None, 0.0, 0.0]),
             (104, [math.nan] * 4), (105, [math.inf, 0.0, 0.0, 0.0]), (106, [0.0] * 4)]
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)
    found = centroids.cluster_vectors(table, size=4, many=5, rounds=4)
    assert sorted(map(tuple, found.collect())) == plain_clusters(rows, 4, 5, 4)
    few = spark.createDataFrame([(None, [1.0, 2.0], ""), (1, [3.0, 3e38], "")], SCHEMA)
    assert centroids.cluster_vectors(few, size=2).count() == 2
    assert centroids.cluster_vectors(few, size=64).count() == 0
    assert centroids.cluster_vectors(few.limit(0)).count() == 0


def test_search_finds_the_nearest_and_skips_distances():
    rng = np.random.default_rng(1)
    centres = rng.integers(-900, 900, (40, 16)) + rng.integers(-900, 900, (40, 1))
    centres[7] = centres[3]
    vectors = centres[rng.integers(0, 40, 3000)] + rng.integers(-20, 20, (3000, 16))
    vectors[:50] = (centres[3] + centres[9]) // 2
    whole = ((vectors[:, None] - centres) ** 2).sum(2)
    found, distance, worked = centroids.nearest(vectors, centres)
    assert (found == whole.argmin(1)).all() and (distance == whole.min(1)).all()
    assert worked < 0.2 * whole.size
