"""Phrases whose words stand together far more often than chance, found by dynamic itemset counting.

Counting every run of two to five words would shuffle several times the corpus for phrases that turn up once. A phrase
can only be frequent if the phrases without its first and without its last word are. Instead of one whole scan a length,
texts are dealt into shards that are scanned in turn, over and over, and every scan counts phrases of all lengths: a
longer phrase joins in right after the scan in which both of its parts reached the threshold, and leaves after one full
cycle, when every shard has been counted once. Counts are therefore exact, and the search ends when no phrase is left.

Which phrases have reached the threshold, and after which scan, is told to tasks by a table of fixed size, indexed by
hash. Where two phrases share a place, some phrases are counted in vain, over a full cycle like any other, so results
don't depend on it. Phrases themselves, frequent or not, stay in Spark.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.staging import staged
from shelfwise.session import new_run_root

#: Shards that one cycle of scans goes through.
SHARDS = 3
#: Places of the table of phrases that reached the threshold, and what it holds where none did.
PLACES, NEVER = 1 << 22, 255
#: Bytes of text counted at once, and words remembered by a task.
CHUNK, HELD_WORDS = 8 << 20, 500_000
#: Parts into which the candidates of one language are dealt to find the best.
PARTS = 64
#: Ends of pieces become line ends, letters A-Z lower case.
PIECES = bytes(10 if c in b".,;:!?\n\v\f\r" else c for c in bytes(range(256)).lower())
#: Stands between pieces; no word holds a capital.
GAP = b"A"
_FACTOR, _SPREAD, _WHOLE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93), (1 << 64) - 1


class Words(dict):
    """``word -> number``, given at first sight, with each word's hash in a language. Number 0 is the gap."""

    def __init__(self, lang: str):
        super().__init__()
        self.seed, self.words, self.hashes = xxhash.xxh64_intdigest(lang), [], []
        self[GAP]

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self.words)
        self.words.append(word)
        self.hashes.append(xxhash.xxh64_intdigest(word, self.seed))
        return number


def _longer(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word."""
    return (hashes * _FACTOR + np.uint64(1)) ^ following


def _place(hashes: np.ndarray, places: int) -> np.ndarray:
    return (((hashes ^ hashes >> np.uint64(32)) * _SPREAD >> np.uint64(32)) % np.uint64(places)).astype(np.int64)


def phrase_place(lang: str, phrase: bytes, places: int) -> int:
    """Where a table of so many places keeps a phrase. Plain numbers, as arrays take far longer for a single phrase."""
    seed = xxhash.xxh64_intdigest(lang)
    first, *rest = (xxhash.xxh64_intdigest(w, seed) for w in phrase.split(b" "))
    for following in rest:
        first = (first * int(_FACTOR) + 1 & _WHOLE) ^ following
    return (((first ^ first >> 32) * int(_SPREAD) & _WHOLE) >> 32) % places


def _distinct(numbers: np.ndarray, at: np.ndarray, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First place and count of each different phrase among those at ``at``."""
    _, first, group, times = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    chosen = at[first]
    if all((numbers[at + k] == numbers[chosen[group] + k]).all() for k in range(size)):
        return chosen, times
    # Two phrases share a hash.
    _, first, times = np.unique(np.stack([numbers[at + k] for k in range(size)], 1), axis=0, return_index=True, return_counts=True)
    return at[first], times


def count_phrases(texts: list[bytes], known: Words, reached: np.ndarray, step: int, longest: int,
                  shards: int) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray, int]]:
    """Phrases to count in scan ``step``: the phrases, how often each occurs, the scan it started in, its length.

    The empty phrase stands for any word.
    """
    numbers = np.fromiter(map(known.__getitem__, b"\n".join(texts).translate(PIECES).replace(b"\n", b" A ").split()), np.int64)
    word_hashes = np.array(known.hashes, np.uint64)
    if step < shards:
        times = np.bincount(numbers, minlength=len(word_hashes))[1:]
        seen = np.flatnonzero(times)
        yield [known.words[i + 1] for i in seen.tolist()], times[seen], np.zeros(len(seen), int), 1
        yield [b""], times.sum(keepdims=True), np.zeros(1, int), 0
    since = reached[_place(word_hashes, len(reached))]
    since[0] = NEVER
    # Of the phrases one word shorter: where those that reached the threshold begin, since when, and their hashes.
    scan, hashes = since[numbers], word_hashes[numbers]
    at = np.flatnonzero(scan < NEVER)
    scan, hashes = scan[at], hashes[at]
    for size in range(2, longest + 1):
        both = np.flatnonzero(np.diff(at) == 1)
        start = np.maximum(scan[both], scan[both + 1]).astype(int) + 1
        at = at[both]
        hashes = _longer(hashes[both], word_hashes[numbers[at + size - 1]])
        now = np.flatnonzero((start <= step) & (step < start + shards))
        if len(now):
            chosen, times = _distinct(numbers, at[now], hashes[now], size)
            parts = [map(known.words.__getitem__, numbers[chosen + k].tolist()) for k in range(size)]
            yield [b" ".join(p) for p in zip(*parts)], times, start[np.searchsorted(at, chosen)], size
        # No phrase reached the threshold before it was counted; an earlier scan is that of another one in its place.
        scan = reached[_place(hashes, len(reached))]
        on = scan < NEVER
        at, scan, hashes = at[on], np.maximum(scan, start)[on], hashes[on]


class Frequent(dict):
    """``word -> word``, or a line end for words that didn't reach the threshold and so end every phrase."""

    def __init__(self, lang: str, reached: np.ndarray):
        super().__init__({GAP: b"\n"})
        self.lang, self.reached = lang, reached

    def __missing__(self, word: bytes) -> bytes:
        kept = word if self.reached[phrase_place(self.lang, word, len(self.reached))] < NEVER else b"\n"
        if len(self) < HELD_WORDS:
            self[word] = kept
        return kept


def _frequent_words(texts: DataFrame, reached: np.ndarray) -> DataFrame:
    """The texts without the words that no frequent phrase holds."""
    shared = texts.sparkSession.sparkContext.broadcast(reached)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, Frequent] = {}
        for batch in batches:
            kept = []
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                words = known.get(lang) or known.setdefault(lang, Frequent(lang, shared.value))
                kept.append(b" ".join(map(words.__getitem__, text.as_py().translate(PIECES).replace(b"\n", b" A ").split())))
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(kept, pa.binary()))
    return texts.mapInArrow(keep, texts.schema)


def _sharded(texts: DataFrame, name: str) -> DataFrame:
    """Write texts by shard, so that a scan reads only its own."""
    path = new_run_root(texts.sparkSession, name)
    texts.write.partitionBy("shard").option("compression", "zstd").parquet(path)
    return texts.sparkSession.read.schema("lang string, text binary, shard long").parquet(path)


def _scan(shard: DataFrame, reached: np.ndarray, step: int, longest: int, shards: int) -> DataFrame:
    """``(lang, phrase, size, start, n)`` of one shard's phrases; a phrase may have several rows."""
    shared = shard.sparkSession.sparkContext.broadcast(reached)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, Words] = {}
        for batch in batches:
            held: dict[str, list[bytes]] = {}
            sizes: dict[str, int] = {}
            rows = zip(batch.column("lang").to_pylist(), batch.column("text"))
            for lang, text in [*rows, *((lang, None) for lang in set(batch.column("lang").to_pylist()))]:
                if text is not None:
                    held.setdefault(lang, []).append(text.as_py())
                    sizes[lang] = sizes.get(lang, 0) + len(held[lang][-1])
                    if sizes[lang] < CHUNK:
                        continue
                if sum(map(len, known.values())) > HELD_WORDS:
                    known = {}
                words = known.get(lang) or known.setdefault(lang, Words(lang))
                for phrases, times, start, size in count_phrases(held.pop(lang, []), words, shared.value, step, longest, shards):
                    yield pa.RecordBatch.from_pydict({
                        "lang": pa.array([lang] * len(phrases), pa.string()), "phrase": pa.array(phrases, pa.binary()),
                        "size": pa.array([size] * len(phrases), pa.int32()), "start": pa.array(start, pa.int32()),
                        "n": pa.array(times, pa.int64())})
                sizes[lang] = 0
    return shard.select("lang", "text").mapInArrow(scan, "lang string, phrase binary, size int, start int, n long")


def frequent_phrases(docs: DataFrame, least: int, longest: int, lang: str = "lang", text: str = "text",
                     shards: int = SHARDS, places: int = PLACES) -> DataFrame:
    """``(lang, phrase, size, n)``: how often each phrase of up to ``longest`` words occurs, if ``least`` times or more.

    A row of size 0 gives all words of a language. Texts without a language count as ``und``, null texts as empty,
    repeated rows as often as they occur.
    """
    texts = _sharded(
        docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
        .withColumn("shard", F.pmod(F.xxhash64("text"), F.lit(shards)).cast("long")), "phrase-shards")

    @F.pandas_udf("long")
    def place(langs: pd.Series, phrases: pd.Series) -> pd.Series:
        return pd.Series([phrase_place(lang, phrase, places) for lang, phrase in zip(langs, phrases)], dtype="int64")

    reached = np.full(places, NEVER, np.uint8)
    frequent, counted, last = F.col("n") >= least, None, -1
    for step in count():
        found = _scan(texts.where(F.col("shard") == step % shards), reached, step, longest, shards).withColumn("since", F.lit(None).cast("int"))
        found = ((found if counted is None else found.unionByName(counted)).groupBy("lang", "phrase", "size", "start")
                 .agg(F.sum("n").alias("n"), F.min("since").alias("since"))
                 .withColumn("since", F.coalesce("since", F.when(frequent, F.lit(step)))))
        # Phrases that went through a full cycle stay only if they are frequent.
        counted = staged(found.where(frequent | (F.col("start") + shards - 1 > step) | (F.col("size") == 0)), "phrases")
        new = counted.where((F.col("since") == step) & F.col("size").between(1, longest - 1))
        found = np.array([r[0] for r in new.select(place("lang", "phrase").alias("place")).distinct().collect()], np.int64)
        reached[found[reached[found] == NEVER]] = step
        last = step if len(found) else last
        if step == shards - 1:
            # All words are counted, so later scans can do without the rare ones.
            texts = _sharded(_frequent_words(texts, reached), "frequent-words")
        # What started after that scan has now been counted in every shard.
        if step == last + shards:
            return counted.drop("start", "since")


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, best: int = 2000, part_of: int = 100,
                 lang: str = "lang", text: str = "text") -> DataFrame:
    """The ``best`` phrases of each language by how much more often they occur than their two parts would by chance.

    Texts are split at ``.,;:!?`` and line ends into pieces and these at spaces and tabs into words, with A-Z in lower
    case. Of the ways to cut a phrase of 2 to ``longest`` words in two, the one with the lowest score counts, the
    earlier of equal ones: ``1000 * a * n / (l * r)`` rounded down, for ``a`` occurrences of the phrase, ``l`` and ``r``
    of its parts and ``n`` words in all. A phrase is left out if it occurs fewer than ``least`` times, or if a
    longer phrase around it has at least ``part_of`` percent of its occurrences. Equal scores rank by ``a``, then
    by the phrase's bytes. Columns: ``lang, rank, phrase, a, l, r, n, score``. An empty table gives no rows.
    """
    found = frequent_phrases(docs, least, longest, lang, text).withColumn("phrase", F.col("phrase").cast("string"))
    whole = found.where("size = 0").select("lang", F.col("n").alias("all"))
    counts = found.where("size > 0").select("lang", F.col("phrase").alias("part"), "n")
    phrases = found.where("size > 1")

    # Around any longer phrase that covers this one lies one of a single word more that occurs at least as often.
    without_last = F.expr("substring_index(phrase, ' ', size - 1)")
    without_first = F.expr("substring_index(phrase, ' ', 1 - size)")
    covering = (phrases.where("size > 2").select("lang", F.explode(F.array(without_last, without_first)).alias("phrase"), "n")
                .groupBy("lang", "phrase").agg(F.max("n").alias("around")))
    alone = phrases.join(covering, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (F.col("around") * 100 < F.col("n") * part_of))

    cuts = alone.select("lang", "phrase", F.col("n").alias("a"), "size", F.explode(F.expr("sequence(1, size - 1)")).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", F.expr("substring_index(phrase, ' ', cut)").alias("left"),
                       F.expr("substring_index(phrase, ' ', cut - size)").alias("right"))
    exact = "decimal(38,0)"
    scored = (cuts.join(counts.select("lang", F.col("part").alias("left"), F.col("n").alias("l")), ["lang", "left"])
              .join(counts.select("lang", F.col("part").alias("right"), F.col("n").alias("r")), ["lang", "right"])
              .join(whole, "lang")
              .withColumn("score", F.expr(f"(cast(1000 * a as {exact}) * cast(all as {exact})) div (cast(l as {exact}) * cast(r as {exact}))"))
              .groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "l", "r", "a", "all")).alias("cut"))
              .select("lang", "phrase", "cut.a", "cut.l", "cut.r", F.col("cut.all").alias("n"), "cut.score"))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of each part first, so that no task sorts all phrases of a language.
    few = (scored.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
           .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= best))
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= best).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
