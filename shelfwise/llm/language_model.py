"""How likely each text is under a hidden Markov language model learned from the corpus.

A latent state follows each word: it settles on a language, a register or a kind of page and favours the
words that go with it. States don't choose among all words, whose number grows with the corpus, but among
symbols: a frequent word is a symbol of its own, other words share one with those of the same ending. Within
a symbol, words are drawn by how often they occur in the whole corpus. The likelihood of a text is therefore
that of its symbols, by the forward recursion, times that of each word within its symbol.

* Word counts cover every training text. They stay a table; only frequent words, at most ``1 / COMMON``, reach
  every task, and the other words of a text find their counts in a join.
* Baum-Welch: each round, tasks work out the expected use of states and symbols in their texts, Spark adds
  these up by symbol, and the driver gets one row a symbol, at most ``1 / OWN + ENDINGS`` and a few.
* Forward recursions take many texts side by side, one step a word, and rescale at every step.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.staging import staged

STATES, ROUNDS = 8, 5
#: Share of all tokens from which a word is a symbol of its own, and from which every task knows its count.
OWN, COMMON = 5e-5, 1e-6
#: Symbols shared by words of like endings, and how many last bytes tell endings apart.
ENDINGS, ENDING_BYTES = 4096, 3
#: Words counted in a task before their counts are passed on.
HELD_WORDS = 500_000
#: In training, texts are cut into stretches of this many tokens, and so many tokens are handled at once.
STRETCH, BATCH_TOKENS = 512, 1 << 18
#: Occurrences of the corpus-wide symbol frequencies that smooth each state's.
SMOOTHING = 100
#: What stands in for the end of a text; no word is empty.
END = b""


@dataclass(frozen=True)
class HiddenMarkov:
    """``emit[symbol, state]``, ``move[from, to]``, and the first state of a text and of a later stretch."""

    emit: np.ndarray
    move: np.ndarray
    first: np.ndarray
    later: np.ndarray


def initial_model(mass: np.ndarray, states: int = STATES) -> HiddenMarkov:
    """States that prefer random symbols and seldom change; ``mass`` holds the symbols' frequencies."""
    emit = mass[:, None] * np.exp(0.5 * np.random.default_rng(42).standard_normal((len(mass), states)))
    move = np.full((states, states), 0.02 / max(states - 1, 1))
    np.fill_diagonal(move, 0.98)
    even = np.full(states, 1 / states)
    return HiddenMarkov(emit / emit.sum(0), move / move.sum(1, keepdims=True), even, even)


def reestimate(mass: np.ndarray, emitted: np.ndarray, moved: np.ndarray, first: np.ndarray, later: np.ndarray) -> HiddenMarkov:
    """The model that fits expected counts best, smoothed so that every symbol stays possible."""
    def shares(counts: np.ndarray) -> np.ndarray:
        return (counts + 1) / (counts + 1).sum(-1, keepdims=True)
    emit = emitted + SMOOTHING * (mass / mass.sum())[:, None]
    return HiddenMarkov(emit / emit.sum(0), shares(moved), shares(first), shares(later))


def log_likelihoods(model: HiddenMarkov, texts: list[np.ndarray]) -> np.ndarray:
    """Log10 likelihood of each sequence of symbols; every sequence has at least one."""
    sizes = np.array([len(t) for t in texts], np.int64)
    order = np.argsort(-sizes, kind="stable")
    starts, lengths, flat = (np.cumsum(sizes) - sizes)[order], -sizes[order], np.concatenate(texts)
    found = np.zeros(len(texts))
    state = np.broadcast_to(model.first, (len(texts), len(model.first)))
    for at in range(-lengths[0]):
        live = np.searchsorted(lengths, -at)
        state = (state[:live] @ model.move if at else state) * model.emit[flat[starts[:live] + at]]
        scale = state.sum(1)
        found[:live] += np.log10(scale)
        state /= scale[:, None]
    result = np.empty(len(texts))
    result[order] = found
    return result


def expected_counts(model: HiddenMarkov, stretches: list[np.ndarray], fresh: np.ndarray) -> tuple[np.ndarray, ...]:
    """Expected uses of symbols, moves and first states; ``fresh`` marks stretches that begin a text."""
    sizes = np.array([len(s) for s in stretches])
    order = np.argsort(-sizes, kind="stable")
    steps, many, states = sizes[order[0]], len(stretches), len(model.first)
    live = np.searchsorted(-sizes[order], -np.arange(steps))
    fresh, symbols = fresh[order], np.zeros((steps, many), np.int64)
    for at, i in enumerate(order):
        symbols[:sizes[i], at] = stretches[i]
    emit, move = model.emit.astype(np.float32), model.move.astype(np.float32)
    use, scale = np.zeros((steps, many, states), np.float32), np.ones((steps, many, 1), np.float32)
    for t, n in enumerate(live):
        now = use[t, :n]
        np.multiply(use[t - 1, :n] @ move if t else np.where(fresh[:, None], model.first, model.later),
                    emit[symbols[t, :n]], out=now, casting="same_kind")
        scale[t, :n] = now.sum(1, keepdims=True)
        now /= scale[t, :n]
    after, moved = np.ones((many, states), np.float32), np.zeros((states, states))
    for t in range(steps - 1, 0, -1):
        n = live[t]
        ahead = emit[symbols[t, :n]] * after[:n] / scale[t, :n]
        moved += use[t - 1, :n].T @ ahead
        use[t, :n] *= after[:n]
        after[:n] = ahead @ move.T
    use[0] *= after
    present = np.arange(many) < live[:, None]
    seen, weights = symbols[present], use[present]
    emitted = np.stack([np.bincount(seen, weights[:, k], len(emit)) for k in range(states)], 1)
    return emitted, moved * model.move, use[0][fresh].sum(0), use[0][~fresh].sum(0)


def word_counts(texts: DataFrame) -> DataFrame:
    """``(word, n)`` of the binary column ``text``, each text followed by an ``END``."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            seen[END] += batch.num_rows
            for text in batch.column(0):
                seen.update((text.as_py() or b"").lower().split())
                if len(seen) > HELD_WORDS:
                    yield _columns(word=pa.array(list(seen), pa.binary()), n=pa.array(list(seen.values()), pa.int64()))
                    seen = Counter()
        if seen:
            yield _columns(word=pa.array(list(seen), pa.binary()), n=pa.array(list(seen.values()), pa.int64()))
    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _columns(**columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns)


def language_scores(docs: DataFrame, trains: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text by a model learned from the rows where ``trains`` holds.

    One row per row of ``docs``, repeated rows and null keys included: ``key``; ``trained``, whether the model
    learned from it; ``n_tokens``, its words between ASCII white space, with A-Z in lower case, and one end;
    ``n_known``, how many of them the training texts hold; ``train_tokens``, the tokens of all training texts;
    ``base_score``, the log10 likelihood by smoothed word frequencies alone; ``score``, that by the model. A
    null text is empty and a null ``trains`` false; without training texts no word is known. Other columns of
    ``docs`` are ignored. Repeated runs agree but for the last digits, since sums of floats depend on their order.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.coalesce(trains, F.lit(False)).alias("trained"),
                       F.col(text).cast("binary").alias("text"))
    counts = staged(word_counts(rows.where("trained")), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = sorted(((bytes(w), n) for w, n in counts.where(F.col("n") >= COMMON * total).collect()), key=lambda c: (-c[1], c[0]))
    own = sum(n >= OWN * total for _, n in common)
    mass = _symbol_mass(counts.where(F.col("n") < OWN * total), np.array([n for _, n in common[:own]]))

    encoded = staged(_encode(rows, common, own), "encoded-texts")
    model = initial_model(mass)
    for _ in range(ROUNDS if total else 0):
        model = _learn(encoded.where("trained").select("symbols"), model, mass)

    # A rare word takes part in few texts, so no key of this join is hot.
    unseen = F.log10(F.lit(0.5))
    rare = (encoded.select("row", F.explode("rare").alias("r")).select("row", "r.word", "r.times")
            .join(counts.where(F.col("n") < COMMON * total), "word").groupBy("row")
            .agg(F.sum("times").alias("known"), F.sum(F.col("times") * (F.log10(F.col("n") + 0.5) - unseen)).alias("gain")))
    found = _score(encoded.drop("rare"), model, np.log10(mass)).join(rare, "row", "left")
    words = F.col("logs") + F.coalesce("gain", F.lit(0.0))
    return found.select(
        F.col("key").alias(key), "trained", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (words - F.col("n_tokens") * float(np.log10(total + 0.5 * (distinct + 1)))).alias("base_score"),
        (words + F.col("symbol_score")).alias("score"))


def _symbol_mass(others: DataFrame, own: np.ndarray) -> np.ndarray:
    """Smoothed occurrences of every symbol; shared ones keep room for a word never seen."""
    mass = np.concatenate([own + 0.5, np.full(ENDINGS, 0.5)])
    ending = F.crc32(F.substring("word", -ENDING_BYTES, ENDING_BYTES)) % ENDINGS
    for at, n in others.groupBy(ending).agg(F.sum(F.col("n") + 0.5)).collect():
        mass[len(own) + at] += n
    return mass


def _encode(rows: DataFrame, common: list[tuple[bytes, int]], own: int) -> DataFrame:
    """Each text as symbols, with the log counts of its common words added up and its rare words listed."""
    shared = rows.sparkSession.sparkContext.broadcast(common)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = {word: i for i, (word, _) in enumerate(shared.value)}
        symbols = np.array([i if i < own else own + zlib.crc32(word[-ENDING_BYTES:]) % ENDINGS
                            for word, i in places.items()], "<u2")
        # The last place stands for words that aren't common; their symbol is filled in and their count joined.
        symbols, logs = np.append(symbols, 0).astype("<u2"), np.log10([*(n + 0.5 for _, n in shared.value), 0.5])
        row, other = TaskContext.get().partitionId() << 40, len(places)
        for batch in batches:
            out, rare, ends = [], Counter(), [0]
            words_of, times_of = [], []
            for text in batch.column("text"):
                words = [*(text.as_py() or b"").lower().split(), END]
                at = np.fromiter(map(places.get, words, repeat(other)), np.int64, len(words))
                found, strange = symbols[at], np.flatnonzero(at == other)
                if len(strange):
                    rest = [words[i] for i in strange.tolist()]
                    found[strange] = [own + zlib.crc32(w[-ENDING_BYTES:]) % ENDINGS for w in rest]
                    rare = Counter(rest)
                    words_of += rare
                    times_of += rare.values()
                ends.append(len(words_of))
                out.append((found.tobytes(), len(words), len(words) - len(strange), float(logs[at].sum())))
            entries = pa.StructArray.from_arrays([pa.array(words_of, pa.binary()), pa.array(times_of, pa.int64())], ["word", "times"])
            coded, sizes, known, sums = zip(*out) if out else ((),) * 4
            yield _columns(row=pa.array(range(row, row + len(out)), pa.int64()), key=batch.column("key"),
                           trained=batch.column("trained"), symbols=pa.array(coded, pa.binary()),
                           n_tokens=pa.array(sizes, pa.int64()), n_known=pa.array(known, pa.int64()), logs=pa.array(sums, pa.float64()),
                           rare=pa.ListArray.from_arrays(pa.array(ends, pa.int32()), entries))
            row += len(out)
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(encode, f"row long, key {kind}, trained boolean, symbols binary, n_tokens long, n_known long, "
                                   "logs double, rare array<struct<word: binary, times: long>>")


def _learn(texts: DataFrame, model: HiddenMarkov, mass: np.ndarray) -> HiddenMarkov:
    """One round of Baum-Welch over all texts."""
    symbols, states = model.emit.shape
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def expect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows after the symbols' hold the moves out of each state and the two kinds of first state.
        total, held, fresh, size = np.zeros((symbols + states + 2, states)), [], [], 0

        def add() -> None:
            emitted, moved, first, later = expected_counts(shared.value, held, np.array(fresh))
            total[:] += np.vstack([emitted, moved, first, later])
        for batch in batches:
            for text in batch.column(0):
                coded = np.frombuffer(text.as_buffer(), "<u2")
                for start in range(0, len(coded), STRETCH):
                    held.append(coded[start:start + STRETCH])
                    fresh.append(start == 0)
                    size += len(held[-1])
                    if size >= BATCH_TOKENS:
                        add()
                        held, fresh, size = [], [], 0
        if held:
            add()
        used = np.flatnonzero(total.any(1))
        yield _columns(place=pa.array(used, pa.int64()),
                       **{f"s{k}": pa.array(total[used, k], pa.float32(), safe=False) for k in range(states)})
    sums = [F.sum(f"s{k}") for k in range(states)]
    found = texts.mapInArrow(expect, "place long, " + ", ".join(f"s{k} float" for k in range(states)))
    total = np.zeros((symbols + states + 2, states))
    for place, *row in found.groupBy("place").agg(*sums).collect():
        total[place] = row
    return reestimate(mass, total[:symbols], total[symbols:-2], total[-2], total[-1])


def _score(encoded: DataFrame, model: HiddenMarkov, log_mass: np.ndarray) -> DataFrame:
    """Replace each text's symbols by their log10 likelihood less the log masses that words are a part of."""
    shared = encoded.sparkSession.sparkContext.broadcast((model, log_mass))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = [np.frombuffer(s.as_buffer(), "<u2") for s in batch.column("symbols")]
            if coded:
                found = log_likelihoods(shared.value[0], coded) - [shared.value[1][c].sum() for c in coded]
                at = batch.schema.get_field_index("symbols")
                yield batch.set_column(at, "symbol_score", pa.array(found, pa.float64()))
    fields = ["symbol_score double" if f.name == "symbols" else f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema]
    return encoded.mapInArrow(score, ", ".join(fields))
