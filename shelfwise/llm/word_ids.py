"""Whole texts to token ids, remembering the ids of words already seen.

A tokenizer that drops white space gives each word the same ids wherever it stands, so a text's ids
are those of its words in order. Most words of a corpus repeat, and a lookup costs a small part of
an encoding.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable
from functools import cache

import numpy as np
import regex
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Words remembered per Python worker, some 150 bytes each.
REMEMBERED = 1_000_000
#: Of words whose ids are remembered, half as many, since these entries are larger.
REMEMBERED_IDS = REMEMBERED // 2
#: Longer words seldom repeat.
LONGEST = 64
#: Characters whose normal form and lower case are the same in every library: printable Latin-1.
PLAIN = regex.compile(r"[\x21-\x7e\xa1-\xff]+")
#: Normalisers after which a plain word is its lower case.
LOWER_CASE = ["NFC", "Replace", "Lowercase"]


class Remembered(dict):
    """``word -> value``, computed at first sight and bounded in size.

    Half the bound holds the words met since it last filled, the other half those before: what is met
    again moves over, and the rest is forgotten.
    """

    def __init__(self, compute: Callable[[str], object], bound: int = REMEMBERED):
        super().__init__()
        self.compute, self.bound, self.before = compute, bound, {}

    def __missing__(self, word: str) -> object:
        value = self.before.get(word)
        if value is None:
            value = self.compute(word)
        if len(word) <= LONGEST:
            if 2 * len(self) >= self.bound:
                self.before = dict(self)
                self.clear()
            self[word] = value
        return value


def _split_pattern(tokenizer: Tokenizer) -> regex.Pattern | None:
    """The pattern of word parts, if the tokenizer lower-cases, drops white space, splits by it and has no special words."""
    spec = json.loads(tokenizer.to_str())
    steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    known = ([n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])] == LOWER_CASE
             and [s["type"] for s in steps] == ["Split", "ByteLevel"]
             and steps[0]["invert"] and steps[0]["behavior"] == "Removed"
             and not any(t["content"].isalpha() for t in spec["added_tokens"]))
    return regex.compile(steps[0]["pattern"]["Regex"]) if known else None


@cache
def word_encoder(path: str) -> Callable[[str], bytes]:
    """A function from a text to its ids as little-endian unsigned 32-bit integers.

    The result equals the library's encoding without added special tokens; a tokenizer whose words
    depend on the white space around them is used as it is.
    """
    tokenizer = Tokenizer.from_file(path)

    def whole(text: str) -> bytes:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    pattern = _split_pattern(tokenizer)
    if pattern is None:
        return whole
    special = regex.compile("|".join(regex.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()) or "$.")
    model, as_bytes = tokenizer.model, ByteLevel(add_prefix_space=False, use_regex=False)
    spelled = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xA1, 0x100)}

    def word_ids(word: str) -> bytes:
        if word.isascii() and word.isalpha():
            parts = [word.lower()]
        elif not PLAIN.fullmatch(word) or special.search(word):
            return whole(word) if word else b""
        else:
            parts = pattern.findall(word.lower())
        if parts != [word]:
            # A part has the same ids as a word of its own.
            return b"".join(map(words.__getitem__, parts))
        return array("I", [t.id for t in model.tokenize(word if word.isascii() else word.translate(spelled))]).tobytes()

    words = Remembered(word_ids, REMEMBERED_IDS)
    return lambda text: b"".join(map(words.__getitem__, text.replace("\n", " ").split(" ")))
