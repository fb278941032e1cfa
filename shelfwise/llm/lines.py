"""Repeated lines across documents, also where their wording differs a little.

Menus, licences and notices repeat in many documents with small changes. Lines are normalised, equal ones
are counted as one, and all pairs within an edit similarity, counted in words, are linked. Connected lines form a
group, of which the first occurrence stays.

An edit of a word changes two of a line's pairs of neighbouring words at most. So lines within the similarity have most
of these pairs in common, and at least one among the rarest few of each. Lines meet where they share such a pair;
the sizes and parities of their words settle most meetings, the edit distance the others. Where very many lines share
a pair of words, those near in SimHash are grouped first, and only lines of different groups are compared after that.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.joins import broadcast_if_small
from shelfwise.llm.columns import columns_but, spare_name
from shelfwise.llm.components import connected_components
from shelfwise.llm.simhash import fingerprint_links
from shelfwise.llm.staging import staged

LEAST_WORDS = 5
SIMILARITY = 0.8
#: Where more lines than ``CROWD`` meet, they are grouped by fingerprint first. Fingerprints that differ in up to
#: ``SURE_BITS`` always do so, none beyond ``MAX_BITS``; lines that this leaves apart are compared afterwards.
CROWD, SURE_BITS, MAX_BITS = 64, 4, 10
#: Cells in which words are counted, by hash, and the part of all lines that is counted, to tell rare words from others.
CELL_BITS, COUNTED_PART = 18, 16
#: 64-bit numbers that tell which words a line has an odd number of, once it has a possible partner.
PARITIES = 8
#: Meetings are compared in so many parts, one after the other, since each takes its lines' features along.
PARTS = 4
#: Bytes of text whose words are handled as one array.
CHUNK = 1 << 20
#: ASCII characters that aren't white space, letters or digits.
MARKS = bytes(c for c in range(128) if not chr(c).isspace() and not chr(c).isalnum())
#: Digits become 0 and white space other than a line's end a space.
PLAIN = bytes(48 if 48 <= c < 58 else 32 if c < 128 and c != 10 and chr(c).isspace() else c for c in range(256))
#: A byte's eight bits, each in a byte of its own.
LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64).ravel()
#: Random value of each byte, and the factor between places, for the hash of a word.
VALUES = np.random.default_rng(42).integers(1, 1 << 64, 256, dtype=np.uint64)
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


def normal_text(text: str) -> bytes:
    """The text in lower case, without punctuation, each digit a 0, and with all its line ends, as UTF-8."""
    text = text.lower()
    if not text.isascii():
        for c in set(text):
            if c > "\x7f" and not c.isalpha():
                text = text.replace(c, " " if c.isspace() else "0" if c.isdecimal() else c if c.isalnum() else "")
    return text.encode().translate(PLAIN, MARKS)


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n, base, np.uint64)])


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word of a normal text, and the number of its line, from 0."""
    hashes, line_numbers, start, line = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0, 0
    up, down = _powers(FACTOR, CHUNK), _powers(INVERSE, CHUNK)
    while start < len(text):
        end = start + CHUNK
        if end < len(text):
            space = max(text.rfind(b" ", start, end), text.rfind(b"\n", start, end))
            # A word longer than a chunk is cut, at the same places wherever it begins a chunk.
            end = space + 1 if space >= 0 else end
        part = np.frombuffer(text, np.uint8, min(end, len(text)) - start, start)
        edges = np.flatnonzero(np.diff(np.r_[False, part > 32, False].view(np.int8)))
        begins, ends = edges[::2], edges[1::2]
        sums = np.r_[np.uint64(0), np.cumsum(VALUES[part] * up[:len(part)])]
        found = (sums[ends] - sums[begins]) * down[begins]
        found = (found ^ (found >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        hashes.append(found ^ (found >> np.uint64(32)))
        breaks = np.flatnonzero(part == 10)
        line_numbers.append(line + np.searchsorted(breaks, begins))
        start, line = start + len(part), line + len(breaks)
    return np.concatenate(hashes), np.concatenate(line_numbers)


def line_prints(text: bytes, least_words: int, hashed: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, ...]:
    """Of a normal text's lines with enough words: their numbers, hashes, SimHashes, sizes in words and parities.

    The parities are 128 bits: whether the words that hash to each of 128 values are odd in number. An edit of a
    word changes two at most. ``hashed`` is the text's ``word_hashes``, if at hand.
    """
    words, owner = hashed or word_hashes(text)
    sizes = np.bincount(owner, minlength=1)
    long = np.flatnonzero(sizes >= max(least_words, 1))
    if not len(long):
        return (long,) * 6
    words, sizes = words[(sizes >= max(least_words, 1))[owner]], sizes[long]
    starts = np.cumsum(sizes) - sizes
    place = (np.arange(len(words)) - np.repeat(starts, sizes)).astype(np.uint64)
    mixed = (words ^ (place * np.uint64(FACTOR))) * np.uint64(0xC2B2AE3D27D4EB4F)
    line = np.add.reduceat(mixed ^ (mixed >> np.uint64(31)), starts).view(np.int64)
    bit, upper = np.uint64(1) << (words & np.uint64(63)), (words & np.uint64(64)) > 0
    odd = [np.bitwise_xor.reduceat(np.where(half, bit, np.uint64(0)), starts).view(np.int64) for half in (upper, ~upper)]
    # A lane of eight bits counts up to 255 words, so longer lines are summed in parts.
    parts = np.flatnonzero(place % np.uint64(255) == 0)
    lanes = [np.add.reduceat(LANES[column], parts) for column in words.view(np.uint8).reshape(-1, 8).T]
    ones = np.add.reduceat(np.stack(lanes, axis=1).view(np.uint8), np.searchsorted(parts, starts), axis=0, dtype=np.int32)
    return long, line, np.packbits(2 * ones > sizes[:, None], axis=1, bitorder="little").view(np.int64).ravel(), sizes, *odd


def edit_distance(a: Sequence, b: Sequence) -> int:
    """Levenshtein distance, a column of the usual table at a time as the bits of whole numbers."""
    start, end = 0, min(len(a), len(b))
    while start < end and a[start] == b[start]:
        start += 1
    same_end = 0
    while same_end < end - start and a[-1 - same_end] == b[-1 - same_end]:
        same_end += 1
    a, b = a[start:len(a) - same_end], b[start:len(b) - same_end]
    if not a or not b:
        return len(a) + len(b)
    places: dict = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    every, last, distance = (1 << len(a)) - 1, 1 << (len(a) - 1), len(a)
    up, down = every, 0
    for y in b:
        same = places.get(y, 0)
        level = (((same & up) + up) ^ up) | same | down
        right_up, right_down = down | ~(level | up) & every, up & level
        distance += bool(right_up & last) - bool(right_down & last)
        right_up, right_down = right_up << 1 | 1, right_down << 1
        up, down = (right_down | ~(level | right_up)) & every, right_up & level & every
    return distance


def similar_words(a: list, b: list, similarity: float) -> bool:
    """Whether the edits from ``a`` to ``b``, in words, leave at least the share ``similarity`` of the longer one.

    Words that only one side has need an edit each, which settles most pairs before the distance is computed.
    """
    longest = max(len(a), len(b))
    most = int((1 - similarity) * longest + 1e-9)
    return longest - (Counter(a) & Counter(b)).total() <= most and edit_distance(a, b) <= most


def rarest_runs(words: np.ndarray, sizes: np.ndarray, levels: np.ndarray, similarity: float, run: int) -> tuple[np.ndarray, np.ndarray]:
    """Of lines given as word hashes and sizes: the runs of ``run`` words (1 or 2) to meet others by, and each one's line.

    Similar lines share at least one. ``levels`` says how frequent words are; it decides which runs are taken, the same
    in all lines, but not which lines are found.
    """
    level, line = levels[words >> np.uint32(32 - CELL_BITS)].astype(np.uint64), np.repeat(np.arange(len(sizes)), sizes)
    runs = words * np.uint32(0x9E3779B1)
    if run == 2:
        inside = np.flatnonzero(line[1:] == line[:-1])
        runs = (runs[inside] ^ runs[inside] >> np.uint32(15)) * np.uint32(0x85EBCA77) + words[inside + 1]
        level, line = level[inside] + level[inside + 1], line[inside]
    order = np.sort(line.astype(np.uint64) << np.uint64(40) | level << np.uint64(32) | runs)
    counts = sizes - run + 1
    place = np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts)
    few = np.floor(run * (1 - similarity) * sizes + 1 + 1e-9)
    order = order[(place < np.repeat(few, counts)) & np.r_[True, order[1:] != order[:-1]][:len(order)]]
    return order.astype(np.uint32).view(np.int32), (order >> np.uint64(40)).astype(np.int64)


def _lines(docs: DataFrame, least_words: int) -> DataFrame:
    """Every line with enough words: its place ``(id, at)``, the hash ``line`` of its normal form, features and word hashes."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(pa.RecordBatch.to_pandas, batches):
            # Short texts are handled together, as one text.
            for _, part in batch.groupby(batch["text"].str.len().cumsum() // CHUNK):
                counts = part["text"].str.count("\n").to_numpy() + 1
                text = normal_text("\n".join(part["text"]))
                words, owner = word_hashes(text)
                long, line, prints, sizes, odd_1, odd_2 = line_prints(text, least_words, (words, owner))
                kept = np.zeros(max(owner.max(initial=0), long.max(initial=0)) + 1, bool)
                kept[long] = True
                firsts = np.cumsum(counts) - counts
                doc = np.searchsorted(firsts, long, side="right") - 1
                ends = np.r_[0, np.cumsum(4 * sizes)].astype(np.int32)
                held = (words[kept[owner]] >> np.uint64(32)).astype(np.uint32)
                yield pa.RecordBatch.from_pydict({
                    "id": part["id"].to_numpy()[doc], "at": long - firsts[doc], "line": line.astype(np.int64), "fingerprint": prints.astype(np.int64),
                    "size": sizes.astype(np.int64), "odd_1": odd_1.astype(np.int64), "odd_2": odd_2.astype(np.int64),
                    "words": pa.Array.from_buffers(pa.binary(), len(long), [None, pa.py_buffer(ends), pa.py_buffer(held)])})
    return docs.mapInArrow(read, "id long, at long, line long, fingerprint long, size long, odd_1 long, odd_2 long, words binary")


def _held(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All word hashes of a batch of lines, and how many each line has."""
    held = batch.column("words").to_pylist()
    return np.frombuffer(b"".join(held), np.uint32), np.fromiter(map(len, held), np.int64, len(held)) // 4


def _levels(lines: DataFrame) -> np.ndarray:
    """How frequent the words of each cell are, as a small number that grows with the logarithm of their count."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << CELL_BITS, np.int64)
        for batch in batches:
            counts += np.bincount(_held(batch)[0] >> np.uint32(32 - CELL_BITS), minlength=len(counts))
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"cell": cells, "n": counts[cells]})
    part = lines.where(F.pmod("line", F.lit(COUNTED_PART)) == 0).select("words").mapInArrow(tally, "cell long, n long")
    counts = part.groupBy("cell").agg(F.sum("n").alias("n")).where("n > 1").toPandas()
    levels = np.zeros(1 << CELL_BITS, np.uint8)
    levels[counts["cell"].to_numpy(np.int64)] = np.minimum(4 * np.log2(counts["n"].to_numpy(float)), 127)
    return levels


def _meetings(lines: DataFrame, similarity: float, least_words: int) -> DataFrame:
    """``(run, line, crowd)``: lines that share one of their rarest runs of words with another, and how many do."""
    # Lines so short or unlike that no two neighbouring words need be the same meet by single words.
    run = 2 if max(least_words, 1) * (2 * similarity - 1) > 1 + 1e-9 else 1
    levels = lines.sparkSession.sparkContext.broadcast(_levels(lines))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, line = rarest_runs(*_held(batch), levels.value, similarity, run)
            yield pa.RecordBatch.from_pydict({"run": found, "line": batch.column("line").to_numpy()[line]})
    same = Window.partitionBy("run")
    return (lines.select("line", "words").mapInArrow(runs, "run int, line long")
            .select("run", "line", F.min("line").over(same).alias("least"), F.max("line").over(same).alias("most"))
            .where("least < most").select("run", "line").distinct().withColumn("crowd", F.count("*").over(same)))


def word_parities(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Of lines given as word hashes and sizes: which of ``64 * PARITIES`` cells hold an odd number of the line's words.

    A row of ``PARITIES`` 64-bit numbers per line. As an edit of a word changes two bits at most, long lines that differ
    in too many words show it here without their words being compared.
    """
    cells = 64 * PARITIES
    odd = np.zeros((len(sizes), cells), bool)
    # Few lines at a time, since the counts take eight bytes a cell.
    for start in range(0, len(sizes), 1024):
        part, first = sizes[start:start + 1024], int(sizes[:start].sum())
        place = np.repeat(np.arange(len(part)) * cells, part) + words[first:first + part.sum()] % np.uint32(cells)
        odd[start:start + 1024] = (np.bincount(place, minlength=len(part) * cells) & 1).reshape(-1, cells)
    return np.packbits(odd, axis=1).view(np.int64)


def _similar(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``(line_a, line_b)`` whose lines are within the edit similarity."""
    # Written first, so that its size is known and a short list spares shuffling the words of all lines.
    wanted = staged(pairs.select(F.explode(F.array("line_a", "line_b")).alias("line")).distinct(), "wanted-lines")
    odd = [f"odd_{i}" for i in range(PARITIES)]

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, sizes = _held(batch)
            yield pa.RecordBatch.from_arrays([*batch.select(["line", "words"]).columns, pa.array(sizes), *map(pa.array, word_parities(words, sizes).T)],
                                             ["line", "words", "size", *odd])
    words = staged(lines.select("line", "words").join(broadcast_if_small(wanted), "line", "left_semi").dropDuplicates(["line"])
                   .mapInArrow(features, f"line long, words binary, size long, {', '.join(f'{c} long' for c in odd)}"), "line-words")

    # Each pair takes the words of both lines along, so those that can't be similar are left out before.
    of_a, of_b = (words.select(F.col("line").alias(f"line_{c}"), F.struct("size", *odd).alias(c)) for c in "ab")
    uneven = F.expr(" + ".join(f"bit_count(a.{c} ^ b.{c})" for c in odd))
    likely = staged(pairs.join(of_a, "line_a").join(of_b, "line_b").where(uneven <= 2 * _most_edits(similarity))
                    .select("line_a", "line_b"), "likely-pairs")

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([similar_words(*(np.frombuffer(x, np.uint32).tolist() for x in pair), similarity) for pair in zip(a, b)], dtype=bool)

    of_a, of_b = (words.select(F.col("line").alias(f"line_{c}"), F.col("words").alias(f"words_{c}")) for c in "ab")
    # Pairs take little room, but each may take long to compare.
    tasks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return likely.repartition(tasks, "line_b", "line_a").join(of_a, "line_a").join(of_b, "line_b").where(similar("words_a", "words_b")).select("line_a", "line_b")


def _most_edits(similarity: float) -> Column:
    """How many edits lines ``a`` and ``b`` may be apart."""
    return F.floor((1 - similarity) * F.greatest("a.size", "b.size") + 1e-9)


def _in_parts(meetings: DataFrame, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The distinct pairs that ``compare`` finds among the meetings, a part of the runs at a time."""
    parts = [staged(compare(meetings.where(F.pmod("run", F.lit(PARTS)) == i)).distinct(), "met-pairs") for i in range(PARTS)]
    return staged(reduce(DataFrame.union, parts).distinct(), "line-pairs")


def line_groups(docs: DataFrame, similarity: float, least_words: int) -> tuple[DataFrame, DataFrame]:
    """All lines of ``docs`` (id, text), and the group of each line that has one: ``(line, group)``."""
    lines = staged(_lines(docs, least_words), "lines")
    features = ["size", "odd_1", "odd_2"]
    meetings = staged(_meetings(lines, similarity, least_words), "line-meetings")
    distinct = staged(lines.join(meetings.select("line").distinct(), "line", "left_semi")
                      .groupBy("line").agg(*[F.min(c).alias(c) for c in ["fingerprint", *features]]), "distinct-lines")
    most = _most_edits(similarity)
    uneven = F.expr("bit_count(a.odd_1 ^ b.odd_1) + bit_count(a.odd_2 ^ b.odd_2)")
    # Edits at least make up for the difference in size and in parities, so only other pairs need their words.
    possible = (F.abs(F.col("a.size") - F.col("b.size")) <= most) & (uneven <= 2 * most)
    ends = [F.col("a.line").alias("line_a"), F.col("b.line").alias("line_b")]

    crowded = staged(distinct.join(meetings.where(F.col("crowd") > CROWD).select("line").distinct(), "line", "left_semi"), "crowded-lines")
    if crowded.isEmpty():
        def met(part: DataFrame) -> DataFrame:
            members = part.join(distinct.drop("fingerprint"), "line")
            return members.alias("a").join(members.alias("b"), "run").where((F.col("a.line") < F.col("b.line")) & possible).select(*ends)
        links = _similar(_in_parts(meetings, met), lines, similarity)
    else:
        first = staged(crowded.groupBy("fingerprint").agg(F.min_by(F.struct("line", *features), "line").alias("a")), "line-prints")
        near = fingerprint_links(first.select("fingerprint"), MAX_BITS, SURE_BITS, pivots=1)
        of_a, of_b = (first.select(F.col("fingerprint").alias(c), F.col("a").alias(f"of_{c}")) for c in "ab")
        near = near.join(of_a, "a").join(of_b, "b").select(F.col("of_a").alias("a"), F.col("of_b").alias("b"))
        alike = crowded.select("fingerprint", F.struct("line", *features).alias("b")).join(first, "fingerprint").where("a.line <> b.line")
        near = staged(_similar(staged(near.union(alike.select("a", "b")).where(possible).select(*ends), "near-lines"), lines, similarity), "near-links")
        groups = staged(connected_components(near, "line_a", "line_b"), "near-groups").withColumnRenamed("node", "line")
        grouped = staged(distinct.drop("fingerprint").join(groups, "line", "left").withColumn("component", F.coalesce("component", "line")), "grouped-lines")
        # In a crowd the largest group's lines are compared with the others only.
        main = staged(meetings.where(F.col("crowd") > CROWD).join(grouped, "line").groupBy("run", "component").agg(F.count("*").alias("n"))
                      .groupBy("run").agg(F.max_by("component", F.struct("n", "component")).alias("main")), "main-groups")
        apart = F.expr("a.component <> b.component and (a.line < b.line or b.component <=> a.main)")

        def met_apart(part: DataFrame) -> DataFrame:
            members = part.drop("crowd").join(grouped, "line")
            others = members.join(main, "run", "left").where("main is null or component <> main")
            return (others.alias("a").join(members.alias("b"), "run").where(apart & possible)
                    .select(F.least(*ends).alias("line_a"), F.greatest(*ends).alias("line_b")))
        links = near.union(_similar(_in_parts(meetings, met_apart), lines, similarity))
    groups = connected_components(links, "line_a", "line_b")
    return lines, staged(groups.select(F.col("node").alias("line"), F.col("component").alias("group")), "line-groups")


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY, least_words: int = LEAST_WORDS,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, removed)``: the numbers, from 0, of each document's lines that repeat an earlier one.

    The first occurrence, by key and line number, stays. Lines of fewer than ``least_words`` words stay always.
    Documents without such lines, null and empty texts and rows with a null key are not listed. Rows
    with one key count as one document.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).dropna()
    lines, groups = line_groups(rows, similarity, least_words)
    placed = staged(lines.join(groups, "line", "left")
                    .select("id", "at", F.coalesce("group", "line").alias("group")), "line-places")
    # A join with a written table can be split where one line is very frequent; one with an aggregate can't.
    first = staged(placed.groupBy("group").agg(F.min(F.struct("id", "at")).alias("first"), F.count("*").alias("n"))
                   .where("n > 1"), "first-lines")
    again = placed.join(first, "group").where(F.struct("id", "at") != F.col("first"))
    return again.groupBy(F.col("id").alias(key)).agg(F.array_sort(F.collect_set("at")).alias("removed"))


def without_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY, least_words: int = LEAST_WORDS,
                           key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with only the first occurrence of each line left, and the numbers of those taken out in ``removed``.

    Every row is a document of its own, whatever its key: of rows with one key those with the smaller text hash
    come first, and rows with a null key come last. Rows and other columns stay as they are, but for one named
    ``removed``; a text that loses all its lines becomes empty.
    """
    row = spare_name(docs, "row")
    ordered = (docs.select(*columns_but(docs, "removed"))
               .repartitionByRange(F.col(key).asc_nulls_last(), F.xxhash64(text))
               .sortWithinPartitions(F.col(key).asc_nulls_last(), F.xxhash64(text)))
    # Written once, so that rows keep their numbers.
    rows = staged(ordered.withColumn(row, F.monotonically_increasing_id()), "numbered-rows")
    removed = repeated_lines(rows, similarity, least_words, row, text)
    kept = F.filter(F.split(text, "\n", -1), lambda _, i: ~F.array_contains("removed", i.cast("long")))
    return (rows.join(removed, row, "left").drop(row)
            .withColumn(text, F.when(F.col("removed").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")))
            .withColumn("removed", F.coalesce("removed", F.array().cast("array<long>"))))
