"""Token counts and token files equal what the tokenizer libraries give whole texts."""

import os
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfwise.llm import token_counts, token_files
from shelfwise.llm.word_ids import word_encoder
from shelfwise.session import new_run_root

# Made-up texts in which words, spaces and case are hard to tell apart.
TEXTS = ["", " ", "  ", "a ", " a", "a  b", "\n", "a\n b\t c", "▁x", "a▁b", "<s> a </s>", "don't I'LL 12,5€ ²½ª \x85 \x1c z",
         "ΑΣ ΣΑΣ. ΌΔΟΣ", "İstanbul ǅ", "ﬁ ① é ́x", "x<|endoftext|>y  <|startoftext|>", "\U0001f600\U0001f44d\U0001f3fd 漢字かな 한국어", "\x00a"]


def texts_of(spark, folder):
    return TEXTS + [r[0] for r in spark.read.parquet(f"{folder}/documents.parquet").select("text").dropna().collect()]


def test_word_ids_equal_library(spark, folder, tokenizers):
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        path = os.path.join(tokenizers, name)
        encode, library = word_encoder(path), Tokenizer.from_file(path)
        for text in texts_of(spark, folder)[:300]:
            assert np.frombuffer(encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_counts_equal_library(spark, folder, tokenizers):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    count, library = token_counts.token_counter(path), SentencePieceProcessor(model_file=path)
    for text in texts_of(spark, folder):
        assert count(text) == len(library.encode(text)), text[:80]


def test_count_column_on_odd_rows(odd, tokenizers):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    rows = token_counts.with_token_count(odd, path).collect()
    assert len(rows) == odd.count()
    assert all(r["n_tokens"] == len(library.encode(r["text"] or "")) for r in rows)
    assert token_counts.with_token_count(odd.limit(0), path).count() == 0


@pytest.mark.parametrize("shard_bytes", [1, 8 << 20])
def test_files_read_back(spark, odd, tokenizers, shard_bytes, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_BYTES", shard_bytes)
    path, root = os.path.join(tokenizers, "word_bpe_49k.json"), f"{new_run_root(spark, 'test')}/files"
    token_files.write_token_files(odd, root, path, end_id=1)
    library, start = Tokenizer.from_file(path), 0
    rows = token_files.token_file_index(spark, root).orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == [None, 1, 2, 3, 3, 5, 6, 7, 8, 9, 10]
    texts = {r["doc_id"]: r["text"] or "" for r in odd.collect()}
    for row in rows:
        ids = np.array([*library.encode(texts[row["doc_id"]], add_special_tokens=False).ids, 1], "<u4")
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    chosen = token_files.read_documents(spark, root, [8, 2, 99]).collect()
    assert sorted(r["doc_id"] for r in chosen) == [2, 8]
    assert {r["doc_id"]: r["tokens"] for r in chosen}[2] == [1]


def test_empty_table_gives_no_documents(spark, odd, tokenizers):
    root = f"{new_run_root(spark, 'test')}/files"
    token_files.write_token_files(odd.limit(0), root, os.path.join(tokenizers, "word_bpe_49k.json"))
    assert token_files.token_file_index(spark, root).count() == 0


def test_damaged_frame_is_noticed():
    shard = token_files.ShardWriter(0, 0)
    for i in range(3):
        shard.add(i, np.arange(50 + i, dtype="<u4").tobytes())
    content = bytearray(shard.content() + token_files.CLOSING_MAGIC.to_bytes(4, "little"))
    reader = token_files.ShardReader(bytes(content))
    assert reader.tokens(2).tolist() == list(range(52))
    content[-9 - 12 * 4 + 12 * 2 + 8] ^= 1  # the checksum of the second document
    with pytest.raises(ValueError, match="checksum"):
        token_files.ShardReader(bytes(content)).tokens(1)
    assert token_files.ShardReader(bytes(content)).tokens(0).tolist() == list(range(50))
