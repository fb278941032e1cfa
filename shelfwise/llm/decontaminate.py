"""Documents that give away benchmark questions, also with other numbers, names and units.

Questions are often copied with new parameters: "Tom buys 5 kg of rice" becomes "Ann buys 7 lb of rice".
So texts are compared as templates. Numbers, names (capitalised words inside a sentence) and units become
typed placeholders, and windows of five template words are hash-joined with those of
the benchmark. Copies in lower case or capitals don't show what is a name, so windows are also read with names as
plain words, and either reading counts. A document gives away an item if, in a stretch of about the item's length, it holds at least the
given share of the item's windows, and if it fills the placeholders consistently: each value of
the item is replaced by the same value throughout. Values are compared between windows that lie at the same
offset, since a phrase that the item repeats with other values also matches its own repeats. Windows of nothing but
placeholders keep their values: otherwise every table of numbers would match every other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shelfwise.llm.staging import staged
from shelfwise.llm.word_ids import Remembered

WINDOW = 5
SIMILARITY = 0.8
MARKS = ".,;:!?\"'()[]{}"
NUMBER = re.compile(r"[-+]?[$€£]?\d[\d.,/]*(st|nd|rd|th|%)?")
#: Units by name; short ones that are also words or letters are left out.
UNITS = frozenset("""mm cm km inch inches ft foot feet yd yards mile miles mg g kg lb lbs oz ton tons ml liter liters
litre litres gallon gallons sec seconds minute minutes hour hours day days week weeks month months year years
cent cents dollar dollars euro euros pound pounds percent mph kmh degrees""".split())
#: Bits of a word's code beside its hash: what it may stand for, by where it stands.
NAME, UNIT, ENDS, CODE = 1, 2, 4, ~7
#: Codes of the placeholders for a number, a name and a unit.
HOLES = np.array([8, 16, 24])
#: Size of the table that tells which windows can't be the benchmark's; it has this many entries for any benchmark.
SIEVE = 1 << 22


def word_code(word: str) -> int:
    """Hash of the word without marks and case, or a number's placeholder, with the bits above."""
    bare = word.strip(MARKS)
    ends = ENDS if word[-1:] in ".!?:" else 0
    if NUMBER.fullmatch(bare):
        return int(HOLES[0]) | ends
    low = bare.lower()
    kind = (NAME if bare[:1].isupper() else 0) | (UNIT if low in UNITS else 0)
    code = xxhash.xxh64_intdigest(low.encode("utf-8", "surrogatepass")) >> 1
    return max(code & CODE, 32) | kind | ends


def template(codes: np.ndarray) -> np.ndarray:
    """Template words of a text: word hashes, with placeholders for numbers, units, and names inside sentences."""
    if not len(codes):
        return codes
    before = np.r_[ENDS, codes[:-1]]
    plain = codes & CODE
    plain = np.where(codes & UNIT > 0, HOLES[2], plain)
    return np.where((codes & NAME > 0) & (before & ENDS == 0) & (plain != HOLES[2]), HOLES[1], plain)


def _runs(codes: np.ndarray) -> np.ndarray:
    """Hash of every run of ``WINDOW`` codes."""
    n = max(len(codes) - WINDOW + 1, 0)
    total = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        total = (total ^ codes[i:i + n].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total.view(np.int64)


def windows(shown: np.ndarray, words: list[str]) -> np.ndarray:
    """Hash of every run of ``WINDOW`` template words; where all are placeholders, of the ``words`` in their place."""
    hashes = _runs(shown)
    holes = np.r_[0, np.cumsum(shown <= HOLES[-1])]
    bare = np.flatnonzero(holes[WINDOW:] - holes[:-WINDOW] == WINDOW)
    if len(bare):
        places = np.unique(bare[:, None] + np.arange(WINDOW))
        valued = shown.copy()
        valued[places] = [xxhash.xxh64_intdigest(filling(words[i]).encode("utf-8", "surrogatepass")) >> 1 for i in places.tolist()]
        hashes[bare] = _runs(valued)[bare]
    return hashes


def filling(word: str) -> str:
    """A word as the value of a placeholder: without marks and case."""
    return word.strip(MARKS).lower()


def _window_rows(rows: DataFrame, sieve: np.ndarray | None, first_as_name: bool) -> DataFrame:
    """``(id, at, size, window, filled)`` per window and reading of each text, those that the sieve lets through.

    ``filled`` holds the words at placeholders. ``first_as_name`` adds the first window as it looks when the text
    stands inside a sentence.
    """
    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes_of = Remembered(word_code)
        for batch in batches:
            out = {name: [] for name in ("id", "at", "size", "window", "filled")}
            for key, text in zip(batch["id"], batch["text"]):
                words = (text or "").split()
                codes = np.fromiter(map(codes_of.__getitem__, words), np.int64, len(words))
                shown = template(codes)
                hashes = windows(shown, words)
                _collect(out, key, words, shown, hashes, np.arange(len(hashes)), sieve)
                if (shown == HOLES[1]).any():
                    shown = template(codes & ~NAME)
                    plain = windows(shown, words)
                    _collect(out, key, words, shown, plain, np.flatnonzero(plain != hashes), sieve)
                if first_as_name and len(codes) >= WINDOW and codes[0] & NAME:
                    shown = np.r_[HOLES[1], template(codes)[1:WINDOW]]
                    _collect(out, key, words, shown, windows(shown, words), np.arange(1), sieve)
            if out["id"]:
                yield pd.DataFrame(out)
    return rows.mapInPandas(found, "id long, at long, size long, window long, filled array<string>")


def _collect(out: dict[str, list], key: int, words: list[str], shown: np.ndarray, hashes: np.ndarray,
             at: np.ndarray, sieve: np.ndarray | None) -> None:
    at = at if sieve is None else at[sieve[hashes[at] & (SIEVE - 1)]]
    for i in at.tolist():
        out["id"].append(key)
        out["at"].append(i)
        out["size"].append(len(hashes))
        out["window"].append(hashes[i])
        out["filled"].append([filling(words[i + j]) for j in range(WINDOW) if shown[i + j] in HOLES])


def same_values(hits: list[Row], size: int, similarity: float) -> bool:
    """Whether a stretch fills the placeholders of an item of ``size`` windows consistently.

    A hit is ``(item_at, offset, old, new)``: a window of the item, how far on it stands in the document, and the
    words at its placeholders in both.
    """
    found: dict[int, dict[int, set]] = {}
    for hit in hits:
        found.setdefault(hit["offset"], {}).setdefault(hit["item_at"], set()).update(zip(hit["old"], hit["new"]))
    whole = [offset for offset, at in found.items() if len(at) >= similarity * size]
    return any(_consistent(found, first, similarity * size, similarity)
               for first in whole or [max(found, key=lambda offset: len(found[offset]))])


def _consistent(found: dict[int, dict[int, set]], first: int, enough: float, similarity: float) -> bool:
    """Compare values at the offset ``first``, and at others for windows that it lacks.

    Words put in or left out shift the rest of the text, so other offsets join, the fullest first. Once ``enough``
    windows are compared, up to ``WINDOW`` more at an offset are left out: one changed word breaks as many, and what
    matches in their place are repeats.
    """
    pairs, seen, offset = set(), set(), first
    while more := found[offset].keys() - seen:
        if len(seen) >= enough and len(more) <= WINDOW:
            break
        pairs.update(*(found[offset][at] for at in more))
        seen |= more
        offset = max(found, key=lambda other: (len(found[other].keys() - seen), -abs(other - first)))
    return len({old for old, _ in pairs}) >= similarity * len(pairs)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, key: str = "doc_id",
                    item: str = "item_id", text: str = "text") -> DataFrame:
    """``(key, item, share)`` for every document that gives away a benchmark item, once each.

    ``share`` is the part of the item's windows found together. Items of fewer than five words have no
    window and documents without one match nothing; null and empty texts and rows with a null key
    are passed over; repeated rows give one result; other columns are left out.
    """
    def keyed(table: DataFrame, column: str) -> DataFrame:
        return table.select(F.col(column).cast("long").alias("id"), F.col(text).alias("text")).dropna()

    items = staged(_window_rows(keyed(benchmark, item), None, True)
                   .select(F.col("id").alias("item"), F.col("at").alias("item_at"), "size", "window",
                           F.col("filled").alias("item_filled")), "benchmark-windows")
    size = items.groupBy("item").agg(F.max("size").alias("size"))
    items = items.drop("size").join(size, "item")
    sieve = np.zeros(SIEVE, bool)
    known = items.select(F.expr(f"cast(window & {SIEVE - 1} as int)").alias("entry")).distinct().toPandas()
    sieve[known["entry"].to_numpy(dtype="int64")] = True

    hits = _window_rows(keyed(docs, key), sieve, False).drop("size").join(items, "window")
    # A stretch of twice the item's length starts at each multiple of it, so one holds the whole passage.
    stretch = F.floor(F.col("at") / F.col("size"))
    hits = hits.withColumn("stretch", F.explode(F.array(stretch, stretch - 1)))
    hit = F.struct("item_at", (F.col("at") - F.col("item_at")).alias("offset"), F.col("item_filled").alias("old"),
                   F.col("filled").alias("new"))
    consistent = F.udf(lambda hits, size: same_values(hits, size, similarity), "boolean")
    found = (hits.groupBy("id", "item", "stretch")
             .agg(F.count_distinct("item_at").alias("windows"), F.first("size").alias("size"),
                  F.collect_set(hit).alias("hits"))
             .where(F.col("windows") >= similarity * F.col("size"))
             .where(consistent("hits", "size")))
    return (found.groupBy(F.col("id").alias(key), F.col("item").alias(item))
            .agg(F.max(F.col("windows") / F.col("size")).alias("share")))


def without_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """``docs`` without the documents that give away a benchmark item; rows with a null key stay."""
    leaks = benchmark_leaks(docs, benchmark, similarity, key, text=text).select(F.col(key).alias("_leak")).distinct()
    return docs.join(leaks, docs[key] == leaks["_leak"], "left_anti")
