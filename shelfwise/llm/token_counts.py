"""Token counts of whole texts, encoding only the words that are not a token by themselves.

A SentencePiece model writes a space as a mark that no piece holds after another character, so no
merge ever joins a word to the space behind it: a text's token count is the sum over its words, each
with the spaces before it. Which vocabulary strings the model encodes as the one token they are is
settled once, by encoding each of them. Words among these count 1 without the library; the others
are encoded once and their count is remembered.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shelfwise.llm.word_ids import Remembered

#: How the model's pieces spell a space.
SPACE = "▁"
WORD = re.compile(r" *[^ ]+| +")


def whole_tokens(model: SentencePieceProcessor) -> list[str]:
    """Words, without the space before them, that the model encodes as a single token."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any(SPACE in p.lstrip(SPACE) for p in pieces):
        raise ValueError("the model has pieces that span words, so texts can't be counted by word")
    words = [p[1:] for p in pieces if p.startswith(SPACE) and SPACE not in p[1:] and len(p) > 1]
    return [w for w, ids in zip(words, model.encode(words, num_threads=1)) if len(ids) == 1]


@cache
def token_counter(path: str) -> Callable[[str], int]:
    """A function from a text to the number of tokens the model at ``path`` gives it."""
    model = SentencePieceProcessor(model_file=path)
    if len(model.encode(" a")) != len(model.encode("a")) + 1:
        raise ValueError("the model drops spaces, so texts can't be counted by word")
    single = dict.fromkeys(whole_tokens(model), 1)

    def merged(word: str) -> int:
        return single.get(word) or len(model.encode(word))

    counts = Remembered(merged)

    def count(text: str) -> int:
        if not text:
            return 0
        text = text.replace(SPACE, " ")
        if "  " in text or text[0] == " " or text[-1] == " ":
            # The model itself puts a space before the first word, and before any word given to it.
            return sum(counts[w[1:]] if len(w) > 1 else 1 for w in WORD.findall(" " + text))
        return sum(map(counts.__getitem__, text.split(" ")))

    return count


def with_token_count(docs: DataFrame, model: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """``docs`` with the token count of column ``text`` as long column ``name``.

    ``model`` is the path of a SentencePiece model that every executor can open. No begin or end tokens
    count. Null texts count as empty, with 0 tokens; texts of any length count whole; rows and other
    columns stay as they are.
    """
    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = token_counter(model)
        for batch in texts:
            yield pd.Series([count(t) if t else 0 for t in batch], dtype="int64")
    return docs.withColumn(name, of(F.col(text)))
