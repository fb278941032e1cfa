"""Near-duplicate documents by SimHash fingerprints, searched with pivot distance tables.

A fingerprint summarises a document's word shingles in 64 bits; similar documents get
fingerprints that differ in few bits. Linking every pair within a bit distance goes in steps:

1. *Distinct fingerprints.* Exact copies collapse to one row before any search.
2. *Blocks.* The 64 bits are cut into blocks. Two fingerprints within the distance agree on
   some ``SHARED`` blocks whole, so each fingerprint goes to one bucket per choice of blocks.
3. *Pivot distance table.* A task first notes every fingerprint's distances to reference
   fingerprints. By the triangle inequality two fingerprints within ``max_bits`` differ by at
   most ``max_bits`` in every such distance: the largest difference discards most pairs, and
   only survivors have their bits compared.
4. *Connected groups.* In a bucket a fingerprint leaves the search once it is linked, so a
   dense group of near copies yields one link per member and never all its pairs.

Pivots alone would have to look at every pair of the corpus; the blocks bound the pairs looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.columns import spare_name
from shelfwise.llm.components import connected_components
from shelfwise.llm.staging import staged

SEED = 42
BITS = 64
#: Blocks beyond the bit distance: that many stay equal, and together they select a bucket.
SHARED = 2
#: Fingerprints searched together in one task; fuller buckets are split into pairs of parts.
PART_ROWS = 1 << 17
#: Buckets of up to so many fingerprints are compared by whole columns, larger ones by search.
SMALL_BUCKET = 32
#: Reference fingerprints of random bits.
PIVOTS = np.random.default_rng(SEED).integers(0, 1 << BITS, 8, dtype=np.uint64).view(np.int64)


def fingerprint(text: str | None, words: int) -> int:
    """Signed 64-bit SimHash of the text's word shingles; 0 without words.

    ASCII letters are lower-cased, words are runs between ASCII white space, and a text of
    fewer words than a shingle counts as one shingle. Repeated shingles count each time.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = ends[min(words, len(found)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], SEED) for s, e in zip(starts, last)), np.uint64, len(last))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 4096):
        part = hashes[at:at + 4096].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, words: int, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of column ``text`` as long column ``name``."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")
    return docs.withColumn(name, of(F.col(text)))


def block_masks(max_bits: int) -> list[int]:
    """Signed masks, one per choice of ``SHARED`` of the ``max_bits + SHARED`` blocks."""
    edges = np.linspace(0, BITS, max_bits + SHARED + 1).round().astype(int).tolist()
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, SHARED)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def links_within(bucket: np.ndarray, prints: np.ndarray, pivots: np.ndarray,
                 max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs that connect, in each bucket, exactly what links of ``max_bits`` connect.

    ``bucket`` is sorted; ``pivots`` holds a row per pivot, with every fingerprint's distance to it.
    """
    starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(bucket) else np.array([], int)
    sizes = np.diff(np.r_[starts, len(bucket)])
    left = np.repeat(np.where(sizes <= SMALL_BUCKET, sizes, 0), sizes)
    place = np.arange(len(bucket)) - np.repeat(starts, sizes)
    for step in range(1, SMALL_BUCKET):
        one = np.flatnonzero(place + step < left)
        if not len(one):
            break
        near = _near(prints, pivots, one, one + step, max_bits)
        yield one[near], one[near] + step
    for start, size in zip(starts[sizes > SMALL_BUCKET], sizes[sizes > SMALL_BUCKET]):
        yield from _search(start + np.argsort(pivots[0, start:start + size], kind="stable"), prints, pivots, max_bits)


def _near(prints: np.ndarray, pivots: np.ndarray, a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Positions at which ``a`` and ``b`` are within ``max_bits``: pivot distances first, then the bits."""
    a, b = np.broadcast_arrays(a, b)
    kept = np.arange(len(a))
    for distance in pivots:
        kept = kept[np.abs(distance[a[kept]] - distance[b[kept]]) <= max_bits]
    return kept[np.bitwise_count(prints[a[kept]] ^ prints[b[kept]]) <= max_bits]


def _search(left: np.ndarray, prints: np.ndarray, pivots: np.ndarray,
            max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Grow groups from seeds; ``left``, by distance to the first pivot, loses whatever gets linked."""
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            lo, hi = np.searchsorted(pivots[0, left], [pivots[0, at] - max_bits, pivots[0, at] + max_bits + 1])
            near = lo + _near(prints, pivots, left[lo:hi], np.array([at]), max_bits)
            if len(near):
                found = left[near]
                yield np.full(len(found), at), found
                queue.extend(found.tolist())
                left = np.delete(left, near)


def fingerprint_links(prints: DataFrame, max_bits: int, sure_bits: int | None = None, pivots: int = len(PIVOTS)) -> DataFrame:
    """``(a, b)`` links that connect the distinct long ``fingerprint`` values within ``max_bits``.

    The links leave out pairs that other links already connect; the connected groups are
    those of all pairs within the distance. With ``sure_bits`` below ``max_bits`` only pairs up to
    the former are all found, and of the others those that agree on enough blocks. More ``pivots`` pay where
    ``max_bits`` is small; they don't change the result.
    """
    masks = F.array(*[F.lit(m) for m in block_masks(max_bits if sure_bits is None else sure_bits)])
    rows = _split_full(prints.select("fingerprint", F.explode(masks).alias("mask"), F.lit(0).cast("long").alias("part")))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = pd.concat([rest, batch]) if rest is not None else batch
            buckets = batch["bucket"].to_numpy()
            cut = int(np.searchsorted(buckets, buckets[-1])) if len(buckets) else 0
            rest = batch.iloc[cut:]
            if cut:
                yield linked(batch.iloc[:cut])
        if rest is not None and len(rest):
            yield linked(rest)

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        values = rows["fingerprint"].to_numpy()
        table = np.bitwise_count((values ^ PIVOTS[:pivots, None]).view(np.uint64)).astype(np.int16)
        found = list(links_within(rows["bucket"].to_numpy(), values.view(np.uint64), table, max_bits))
        a, b = (np.concatenate([f[i] for f in found]) if found else np.array([], int) for i in (0, 1))
        return pd.DataFrame({"a": values[a], "b": values[b]})

    # The bucket follows from the row, so the shuffle doesn't carry it.
    return (rows.repartition(_bucket()).select("fingerprint", _bucket().alias("bucket")).sortWithinPartitions("bucket")
            .mapInPandas(search, "a long, b long").distinct())


def _bucket() -> Column:
    """Where a row ``(fingerprint, mask, part)`` meets those that agree on the mask's bits, and on a full bucket's part."""
    return F.xxhash64("mask", F.expr("fingerprint & mask"), "part")


def _split_full(rows: DataFrame) -> DataFrame:
    """Give the rows of a bucket of over ``PART_ROWS`` fingerprints one ``part`` per pair of the bucket's parts.

    Buckets are first counted in cells of many, which shuffles a few counts instead of all buckets. A cell within
    the limit has no full bucket, so only the others' rows are counted by bucket.
    """
    cell = F.pmod(_bucket(), F.lit(1 + 8 * rows.count() // PART_ROWS)).alias("cell")
    cells = staged(rows.groupBy(cell).agg(F.count("*").alias("n")).where(F.col("n") > PART_ROWS).select("cell"), "full-cells")
    if cells.isEmpty():
        return rows
    rows = rows.select("fingerprint", "mask", _bucket().alias("bucket"), cell)
    full = staged(rows.join(cells, "cell", "left_semi").groupBy("bucket").agg(F.count("*").alias("n"))
                  .where(F.col("n") > PART_ROWS).select("bucket", F.ceil(2 * F.col("n") / PART_ROWS).alias("parts")), "full-buckets")
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda i: F.xxhash64(F.least(i, part), F.greatest(i, part)))
    whole = F.array(F.lit(0).cast("long"))
    return (rows.join(full, "bucket", "left")
            .select("fingerprint", "mask", F.explode(F.when(F.col("parts").isNull(), whole).otherwise(pairs)).alias("part")))


def _components(rows: DataFrame, least: Column, max_bits: int) -> DataFrame:
    """``(fingerprint, least, component)``: each distinct fingerprint, ``least`` of its rows, and its linked group."""
    prints = staged(rows.groupBy("fingerprint").agg(least.alias("least")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(prints, max_bits), "a", "b")
    return (prints.join(groups, prints.fingerprint == groups.node, "left")
            .select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")))


def near_duplicates(docs: DataFrame, words: int, max_bits: int, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``(key, fingerprint, component_id)`` for every row of ``docs``.

    Documents link when their fingerprints differ in at most ``max_bits`` bits, and
    ``component_id`` is the smallest key that links reach. Null and empty texts have
    fingerprint 0 and link like any other; a null key never names a component unless all keys
    of the group are null; repeated rows stay repeated; other columns of ``docs`` are left out.
    An empty table gives an empty result.
    """
    rows = staged(with_fingerprint(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), words)
                  .select("key", "fingerprint"), "fingerprints")
    named = _components(rows, F.min("key"), max_bits)
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    of_print = staged(named.join(least, "component").select("fingerprint", "component_id"), "near-duplicates")
    return (rows.join(of_print, "fingerprint")
            .select(F.col("key").alias(key), "fingerprint", "component_id"))


def keep_one(docs: DataFrame, words: int, max_bits: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest key.

    Rows with a null key come last, and rows with one key go by a hash of their text, so different texts stay
    whatever their keys. Of repeated rows with that key and text one stays. Every column is kept.
    """
    rows = with_fingerprint(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), words)
    order = F.struct(F.col("key").isNull().alias("no_key"), "key", F.xxhash64("text").alias("content"))
    rows = staged(rows.select("fingerprint", order.alias("row")), "fingerprints")
    first = (_components(rows, F.min("row"), max_bits).groupBy("component").agg(F.min("least").alias("row"))
             .select(F.col("row.key").alias("kept"), F.col("row.content").alias("kept_content")))
    content = spare_name(docs, "content")
    marked = docs.withColumn(content, F.xxhash64(text))
    kept = marked.join(first, marked[key].eqNullSafe(first["kept"]) & (marked[content] == first["kept_content"]), "left_semi")
    return kept.dropDuplicates([key, content]).drop(content)
