"""Jobs over a folder of source tables, each ``(spark, folder) -> DataFrame`` with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (centroids, chat, credentials, decontaminate, language_model, lines, mixing, phrases, quality,
                           simhash, token_counts, token_files, toxicity)
from shelfwise.session import new_run_root

#: Documents of more tokens than this are reported as over the limit.
TOKEN_LIMIT = 4096
#: Weights that sources take in turn when they are mixed.
SOURCE_WEIGHTS = [3.0, 1.0, 2.0]
#: The id that closes every document in token files.
END_ID = 1
#: Shingle length in words and bits that near-duplicate fingerprints may differ in.
SHINGLE_WORDS, MAX_BITS = 4, 4


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(key: Column) -> Column:
    """Whether a document is kept for measuring a classifier: a fifth of all, by the checksum of the id."""
    return F.crc32(key.cast("string")) % 5 == 0


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations as training windows and sum up what the formatted text gives back.

    Per conversation: its number of turns, hashes of all turns and of the text under the loss mask, both read
    back from the windows, the characters under the mask, and those of the formatted text.
    """
    read = chat.read_back(chat.chat_windows(conversations))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    targets = F.array_join("targets", "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                       F.length(targets).cast("long").alias("loss_chars"), F.sha2(targets, 256).alias("loss_sha256"),
                       "formatted_chars")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and list them as read back: place, length and checksum."""
    path = f"{new_run_root(spark, 'token-files')}/files"
    token_files.write_token_files(_table(spark, folder, "documents"), path, tokenizer_path("word_bpe_49k.json"), END_ID)
    return token_files.token_file_index(spark, path)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by fixed rules and an isolation forest over its statistics."""
    found = quality.judge_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return found.select("doc_id", *quality.COUNTS, "base_failed", "kept", "anomaly")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Find secrets in every document, and the parts of credentials that stand together."""
    found = credentials.scan_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"] < len(credentials.PLAIN))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == credentials.KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(credentials.span_text(base), 256).alias("base_sha256"),
                        credentials.span_text(F.col("secrets")).alias("spans"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and name its group of near-duplicates by the smallest id."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BITS)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity with a model that never saw the held-out fifth's labels."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels")
    model = toxicity.fit_toxicity(docs.where(~held_out(F.col("doc_id"))), labels.where(~held_out(F.col("doc_id"))))
    return (toxicity.with_toxicity(docs, model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bytes and tokens of every document and mark those over the token limit."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.with_token_count(docs, tokenizer_path("piece_bpe_32k.model"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents to their sources' target shares and list what the mix takes of each."""
    plan = mixing.mix_plan(_table(spark, folder, "documents"), SOURCE_WEIGHTS)
    return plan.select("doc_id", "size", "source_size", "target", "taken")


def document_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """List the documents that give away benchmark items, also with other numbers, names or units."""
    return decontaminate.benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """List, for every document, its lines that repeat, exactly or nearly, an earlier line of any document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    removed = lines.repeated_lines(docs)
    return docs.select("doc_id").join(removed, "doc_id", "left").select(
        "doc_id", F.coalesce("removed", F.array().cast("array<long>")).alias("removed"))


def document_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a language model that never saw a fifth of them, chosen by the checksum of the id."""
    learns = F.crc32(F.col("doc_id").cast("string")) % 5 != 1
    found = language_model.language_scores(_table(spark, folder, "documents"), learns)
    return found.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster all embeddings by exact k-means and list each one's cluster, distance and centroid."""
    return centroids.cluster_vectors(_table(spark, folder, "embeddings"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """List the phrases of each language whose words stand together far more often than chance."""
    return phrases.collocations(_table(spark, folder, "documents"))
