"""Token ids as binary files of independent Zstandard frames, one frame per document.

File layout (little-endian), readable by any Zstandard tool as a seekable archive:

* a skippable frame with the document index: format version, the shard's place in the whole
  (task, number within it), the number of documents, then per document an int64 id and one byte
  that is 1 where the id is null;
* one Zstandard frame per document, holding its token ids as unsigned 32-bit integers;
* a seek table in a last skippable frame: compressed size, decompressed size and checksum (low 32
  bits of the content's XXH64) of every frame before it, then the number of frames, a flag byte and the
  closing magic number.

A reader takes the seek table from the end of the file and decompresses the frames of the
documents it wants, checking each one's checksum.

Spark's own text writer puts the files in place: a shard is one value, and the closing magic number
is the writer's record separator. Tasks that are retried or run twice therefore leave whole files, once.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.staging import staged
from shelfwise.llm.word_ids import word_encoder

INDEX_MAGIC, TABLE_MAGIC, CLOSING_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
CHECKSUM_FLAG = 0x80
VERSION = 1
#: Compressed bytes after which a shard is closed; a shard is held in memory while it is written.
SHARD_BYTES = 8 << 20


class ShardWriter:
    """Collects documents' token ids and gives the bytes of one file, without its closing magic number."""

    def __init__(self, task: int, number: int):
        self.place, self.ids, self.frames, self.entries, self.size = (task, number), [], [], [], 0
        self.compress = zstandard.ZstdCompressor(level=3).compress

    def add(self, doc_id: int | None, tokens: bytes) -> None:
        frame = self.compress(tokens)
        self.ids.append(doc_id)
        self.frames.append(frame)
        self.entries.append((len(frame), len(tokens), xxhash.xxh64_intdigest(tokens) & 0xFFFFFFFF))
        self.size += len(frame)

    def content(self) -> bytes:
        nulls = bytes(i is None for i in self.ids)
        index = struct.pack("<4I", VERSION, *self.place, len(self.ids)) + np.array(
            [i or 0 for i in self.ids], "<i8").tobytes() + nulls
        head = struct.pack("<2I", INDEX_MAGIC, len(index)) + index
        entries = [(len(head), 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF), *self.entries]
        table = np.array(entries, "<u4").tobytes() + struct.pack("<IB", len(entries), CHECKSUM_FLAG)
        return b"".join([head, *self.frames, struct.pack("<2I", TABLE_MAGIC, len(table) + 4), table])


class ShardReader:
    """Random access to the documents of one file's bytes."""

    def __init__(self, content: bytes):
        self.content = memoryview(content)
        n, flag, magic = struct.unpack("<IBI", self.content[-9:])
        if magic != CLOSING_MAGIC or flag != CHECKSUM_FLAG:
            raise ValueError("not a token file: its end holds no seek table")
        self.entries = np.frombuffer(self.content[-9 - 12 * n:-9], "<u4").reshape(n, 3).astype(np.int64)
        self.starts = np.r_[0, np.cumsum(self.entries[:, 0])]
        version, task, number, docs = struct.unpack("<4I", self.content[8:24])
        if version != VERSION:
            raise ValueError(f"token file version {version} is not {VERSION}")
        self.place = (task, number)
        ids = np.frombuffer(self.content[24:24 + 8 * docs], "<i8").tolist()
        self.doc_ids = [None if null else i for i, null in zip(ids, self.content[24 + 8 * docs:24 + 9 * docs])]
        self.decompress = zstandard.ZstdDecompressor().decompress

    def tokens(self, at: int) -> np.ndarray:
        """Token ids of the file's document number ``at``; no other document is decompressed."""
        size, checksum = self.entries[at + 1, 1:]
        frame = self.content[self.starts[at + 1]:self.starts[at + 2]]
        found = self.decompress(frame, max_output_size=int(size)) if size else b""
        if len(found) != size or xxhash.xxh64_intdigest(found) & 0xFFFFFFFF != checksum:
            raise ValueError(f"document {self.doc_ids[at]} does not match its checksum")
        return np.frombuffer(found, "<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int | None = None,
                      key: str = "doc_id", text: str = "text") -> None:
    """Write every row's token ids below ``path``, in ascending order of ``key``, nulls first.

    ``tokenizer`` is the path of a tokenizers JSON file that every executor can open; no begin
    or end tokens are added but ``end_id``, which closes each document. Null texts count as
    empty, repeated rows are written as often as they occur, other columns are ignored, and an
    empty table gives a folder without documents. Of rows with the same key those with the smaller
    text hash come first.
    """
    end = b"" if end_id is None else struct.pack("<I", end_id)

    def shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, number = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
        shard = ShardWriter(task, number)
        for batch in batches:
            for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                shard.add(doc_id, encode(value.as_py() or "") + end)
                if shard.size >= SHARD_BYTES:
                    yield _row(shard)
                    number += 1
                    shard = ShardWriter(task, number)
        if shard.ids:
            yield _row(shard)

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", F.xxhash64("text"))
    (ordered.mapInArrow(shards, "shard binary").select(F.col("shard").cast("string"))
     .write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1")
     .option("lineSep", struct.pack("<I", CLOSING_MAGIC).decode("latin-1")).text(path))


def _row(shard: ShardWriter) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"shard": pa.array([shard.content()], pa.binary())})


def _read(spark: SparkSession, path: str, of_shard: Callable[[ShardReader], dict], schema: str) -> DataFrame:
    """One batch of rows per file below ``path``, made from its reader."""
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column(0):
                yield pa.RecordBatch.from_pydict(of_shard(ShardReader(value.as_buffer())))
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    return files.mapInArrow(read, schema)


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """``(doc_id, tokens)`` of the requested documents; the others stay compressed."""
    wanted = frozenset(doc_ids)

    def of_shard(shard: ShardReader) -> dict:
        at = [i for i, d in enumerate(shard.doc_ids) if d in wanted]
        return {"doc_id": pa.array([shard.doc_ids[i] for i in at], pa.int64()),
                "tokens": pa.array([shard.tokens(i).astype("i8") for i in at], pa.list_(pa.int64()))}
    return _read(spark, path, of_shard, "doc_id long, tokens array<long>")


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files below ``path``, read back and checked against its checksum.

    ``(doc_id, start, n_tokens, ids_crc32)``: ``start`` is the number of ids of all documents
    before it, ``ids_crc32`` the CRC-32 of its ids as little-endian unsigned 32-bit integers.
    """
    def of_shard(shard: ShardReader) -> dict:
        found = [shard.tokens(i) for i in range(len(shard.doc_ids))]
        sizes = np.array([len(t) for t in found], np.int64)
        return {"task": pa.array([shard.place[0]] * len(found), pa.int64()),
                "number": pa.array([shard.place[1]] * len(found), pa.int64()),
                "doc_id": pa.array(shard.doc_ids, pa.int64()), "before": pa.array(np.cumsum(sizes) - sizes),
                "n_tokens": pa.array(sizes), "ids_crc32": pa.array([zlib.crc32(t) for t in found], pa.int64())}

    docs = staged(_read(spark, path, of_shard, "task long, number long, doc_id long, before long, n_tokens long, "
                                               "ids_crc32 long"), "token-index")
    shards = docs.groupBy("task", "number").agg(F.sum("n_tokens").alias("size"))
    # One row per file, each holding many documents: few enough to order in one task.
    in_order = Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("task", "number", F.coalesce(F.sum("size").over(in_order), F.lit(0)).alias("offset"))
    return (docs.join(offsets, ["task", "number"])
            .select("doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"))
