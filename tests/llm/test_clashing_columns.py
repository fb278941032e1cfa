"""Operators that keep a table's columns do so whatever those are called."""

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import credentials, decontaminate, lines, mixing, quality, simhash, token_counts, toxicity

#: Names that operators use or might use for columns of their own.
NAMES = ["id", "key", "row", "tag", "finish", "content", "kept", "kept_content", "found", "place", "at", "size", "leak", "_leak", "window",
         "_key", "_tag", "_content", "component", "fingerprint", "group", "line"]
TEXTS = [(1, "the first text of all has words enough to be a line"), (2, "another text\nwith two lines in it, both of them short"), (3, None)]


@pytest.fixture(scope="module")
def docs(table):
    return table(TEXTS).withColumns({n: F.concat(F.lit(f"{n} of "), F.col("doc_id").cast("string")) for n in NAMES})


def whole(docs, out, *brought):
    """Whether ``out`` has the columns of ``docs`` and those brought anew, once each, with the old values."""
    assert sorted(out.columns) == sorted({*docs.columns, *brought})
    kept = [c for c in docs.columns if c not in brought]
    assert {tuple(r) for r in out.select(*kept).collect()} == {tuple(r) for r in docs.select(*kept).collect()}


def test_filters(spark, docs):
    benchmark = spark.createDataFrame([(1, "an item that no text gives away at all")], "item_id long, text string")
    whole(docs, simhash.keep_one(docs, 4, 4))
    whole(docs, decontaminate.without_leaks(docs, benchmark))
    whole(docs, mixing.mixed(docs, [1.0]))
    removed = docs.withColumn("removed", F.lit("old"))
    whole(removed, lines.without_repeated_lines(removed), "removed")


def test_scores(spark, docs, tokenizers):
    labels = spark.createDataFrame([(1, 1, 1), (2, 0, 0)], "doc_id long, toxic int, quality int")
    scored = docs.withColumns({"score": F.lit("old"), "n_tokens": F.lit("old"), "n_words": F.lit("old")})
    whole(scored, toxicity.with_toxicity(scored, toxicity.fit_toxicity(scored, labels)), "score")
    whole(scored, token_counts.with_token_count(scored, f"{tokenizers}/piece_bpe_32k.model"), "n_tokens")
    whole(scored, quality.with_statistics(scored, quality.fit_forest(scored, labels)), *quality.COUNTS, "anomaly")


def test_secrets(docs):
    found = docs.withColumn("secrets", F.lit("old"))
    whole(found.drop("text"), credentials.scan_secrets(found), "secrets")
