"""K-means over integer vectors, exact to the last digit, whose search for the nearest centroid skips most distances.

Two figures of a vector, the mean of its components and its deviation from that mean, bound its distance to any
other: for n components, ``distance**2 >= n * (difference of means)**2 + (difference of deviations)**2``, where the
deviation is the length of what is left after taking the mean off. Centroids are sorted by mean. Each vector starts
at the centroid next to its own mean and looks outward; a centroid is passed over if its mean alone, or mean and
deviation together, put it farther away than the best so far. On either side means only get farther, so the search
ends there at the first one too far. What remains is compared in whole numbers.

Each round broadcasts the centroids, sums vectors by cluster within every task, and adds the sums up in Spark:
the driver gets one number a cluster and component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.staging import staged

#: Components become ``floor(SCALE * x)``.
SCALE = 1024
#: Beyond this, numbers are handled as Python integers, since squares no longer fit 64 bits.
WIDE = 1 << 27
#: Components are held to this, so that sums over any table fit 38 digits.
LARGEST = 1 << 80
LONGEST = (1 << 63) - 1


def integer_vectors(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of a batch's vectors of ``size`` finite components, and those vectors as integers."""
    column = batch.column("vector")
    lengths = column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    of_size = np.flatnonzero(lengths == size)
    values = column.take(pa.array(of_size)).flatten().cast(pa.float64())
    # A null component reads as NaN.
    read = values.to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    kept = np.isfinite(read).all(1)
    scaled = np.floor(np.clip(read[kept], -LARGEST, LARGEST) * SCALE)
    if scaled.size and np.abs(scaled).max() >= WIDE:
        exact = [max(-LARGEST, min(LARGEST, int(x))) for x in scaled.ravel()]
        return of_size[kept], np.array(exact, object).reshape(scaled.shape)
    return of_size[kept], scaled.astype(np.int64)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Each vector's nearest centroid, the smaller number where two are as near, and the squared distance.

    The third value is how many distances were worked out.
    """
    size = vectors.shape[1]
    if vectors.dtype == object or (np.abs(centroids) >= WIDE).any():
        vectors, centroids = vectors.astype(object), centroids.astype(object)
    else:
        centroids = centroids.astype(np.int64)
    spots, places = _figures(vectors), _figures(centroids)
    order = np.argsort(places[0], kind="stable")
    means, deviations = places[0][order], places[1][order]
    start = np.searchsorted(means, spots[0])
    # Rounding in the bounds stays below one part in 10**9 of the vectors' own lengths.
    slack = 1e-9 * (1 + size * (np.abs(spots[0]) + np.abs(means).max()) ** 2 + (spots[1] + deviations.max()) ** 2)
    best = np.full(len(vectors), -1)
    least = np.full(len(vectors), np.inf)
    exact = np.zeros(len(vectors), vectors.dtype)
    worked = 0
    below, above = np.arange(len(vectors)), np.arange(len(vectors))
    for step in range(len(means)):
        for side in (0, 1):
            rows = above if side else below
            at = start[rows] + step if side else start[rows] - 1 - step
            rows, at = rows[inside := (at >= 0) & (at < len(means))], at[inside]
            apart = size * (spots[0][rows] - means[at]) ** 2
            near = apart <= least[rows] + slack[rows]
            rows, at, apart = rows[near], at[near], apart[near]
            above, below = (rows, below) if side else (above, rows)
            near = apart + (spots[1][rows] - deviations[at]) ** 2 <= least[rows] + slack[rows]
            rows, at = rows[near], order[at[near]]
            found = ((vectors[rows] - centroids[at]) ** 2).sum(1) if len(rows) else exact[:0]
            worked += len(rows)
            better = (best[rows] < 0) | (found < exact[rows]) | ((found == exact[rows]) & (at < best[rows]))
            rows = rows[better]
            best[rows], exact[rows], least[rows] = at[better], found[better], found[better].astype(float)
    return best, exact, worked


def _figures(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each vector."""
    values = vectors.astype(float)
    means = values.mean(1)
    return means, np.sqrt(((values - means[:, None]) ** 2).sum(1))


def _first_centroids(rows: DataFrame, size: int, many: int, seed: int) -> np.ndarray:
    """The vectors with the smallest hashes of ``seed:key``; of rows with one key, each may be chosen."""
    def usable(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, vectors = integer_vectors(batch, size)
            keys = batch.column("key").take(pa.array(at)).to_pylist()
            ranked = sorted((hashlib.sha256(f"{seed}:{'' if k is None else k}".encode()).hexdigest(), v)
                            for k, v in zip(keys, vectors.tolist()))[:many]
            yield pa.RecordBatch.from_pydict({"rank": pa.array([r for r, _ in ranked], pa.string()),
                                              "vector": pa.array([",".join(map(str, v)) for _, v in ranked], pa.string())})
    chosen = rows.mapInArrow(usable, "rank string, vector string").orderBy("rank", "vector").limit(many).collect()
    return np.array([[int(x) for x in r["vector"].split(",")] for r in chosen], object).reshape(-1, size)


def _move(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: the floor of each cluster's mean, or the old one where a cluster is empty."""
    many, size = centroids.shape

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((many, size + 1), object)
        for batch in batches:
            _, vectors = integer_vectors(batch, size)
            cluster, _, _ = nearest(vectors, centroids)
            for c in np.unique(cluster):
                mine = vectors[cluster == c]
                total[c] += np.array([*mine.sum(0).tolist(), len(mine)], object)
        used = [(c, i, str(total[c, i])) for c in range(many) if total[c, size] for i in range(size + 1)]
        clusters, parts, sums = zip(*used) if used else ((),) * 3
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(clusters, pa.int32()), "part": pa.array(parts, pa.int32()),
                                          "total": pa.array(sums, pa.string())})
    sums = (rows.mapInArrow(add, "cluster int, part int, total string").groupBy("cluster", "part")
            .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect())
    found = {(r["cluster"], r["part"]): int(r["total"]) for r in sums}
    moved = centroids.copy()
    for cluster, part in found:
        if part < size:
            moved[cluster, part] = found[cluster, part] // found[cluster, size]
    return moved


def cluster_vectors(table: DataFrame, size: int = 64, many: int = 8, rounds: int = 10, seed: int = 3,
                    key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Cluster vectors by ``rounds`` rounds of k-means, then assign them once more.

    One row per row whose vector has exactly ``size`` components, none null, infinite or not a number: ``key``,
    ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all) and ``centroid_sha256``, a hash of the centroid's components as decimal numbers joined by commas.
    Repeated rows count as often as they occur, and null keys are kept. With fewer than ``many`` usable vectors
    there are as many clusters as vectors; an empty table gives no rows. Other columns are ignored. Components are
    held to +-2**80 and distances and sums to the largest long.
    """
    rows = table.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    centroids = _first_centroids(rows, size, many, seed)
    for _ in range(rounds if len(centroids) else 0):
        moved = _move(rows, centroids)
        if (moved == centroids).all():
            break
        centroids = moved
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if hashes else ():
            at, vectors = integer_vectors(batch, size)
            cluster, distance, _ = nearest(vectors, centroids)
            yield pa.RecordBatch.from_pydict({
                "key": batch.column("key").take(pa.array(at)), "cluster": pa.array(cluster, pa.int32()),
                "distance": pa.array([min(d, LONGEST) for d in distance.tolist()], pa.int64()),
                "centroid_sha256": pa.array([hashes[c] for c in cluster], pa.string())})
    kind = rows.schema["key"].dataType.simpleString()
    assigned = staged(rows.mapInArrow(assign, f"key {kind}, cluster int, distance long, centroid_sha256 string"), "clusters")
    # One row a cluster: few enough to sum in one task and to broadcast.
    sums = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("own"))
    longest = F.lit(LONGEST).cast("decimal(38,0)")
    inertia = sums.select("cluster", F.least("own", longest).cast("long").alias("cluster_inertia"),
                          F.least(F.sum("own").over(Window.partitionBy()), longest).cast("long").alias("inertia"))
    return assigned.join(F.broadcast(inertia), "cluster").select(
        F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
