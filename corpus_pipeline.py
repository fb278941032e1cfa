"""From raw documents to token files: filter, remove duplicates and leaks, mix sources, tokenize.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame that is written as Parquet and read
again as the next stage's ``docs``. ``folder`` holds the tables that stages look things up in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import decontaminate, jobs, mixing, simhash, token_files, toxicity
from shelfwise.llm.columns import spare_name
from shelfwise.llm.staging import staged
from shelfwise.session import new_run_root


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are likelier clean than toxic."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    score = spare_name(docs, "score")
    return toxicity.with_toxicity(docs, model, name=score).where(F.col(score) < 0.5).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one(docs, jobs.SHINGLE_WORDS, jobs.MAX_BITS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that give away no benchmark item."""
    return decontaminate.without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in mixed order, repeated as their sources' target shares ask."""
    return mixing.mixed(docs, jobs.SOURCE_WEIGHTS)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of all documents, listed as read back, with the folder that holds them."""
    path = f"{new_run_root(spark, 'corpus-tokens')}/files"
    token_files.write_token_files(docs, path, jobs.tokenizer_path("word_bpe_49k.json"), jobs.END_ID)
    return token_files.token_file_index(spark, path).withColumn("path", F.lit(path))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; the result lists the documents in the token files."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, folder)
