"""The corpus pipeline end to end: what each stage decides takes effect."""

import corpus_pipeline


def test_pipeline(spark, folder):
    docs = first = spark.read.parquet(f"{folder}/documents.parquet")
    from shelfwise.llm.staging import staged
    counts = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = staged(stage(spark, docs, folder), "stage")
        assert out.columns == first.columns
        if name != "source mix":
            assert out.count() == out.select("doc_id").distinct().count() <= docs.count()
        docs = out
        counts.append(out.count())
    assert first.count() > counts[0] > counts[1] > counts[2] > 0.5 * first.count()
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert tokens.count() == counts[3]


def test_pipeline_of_odd_rows(spark, folder, odd):
    for docs in (odd, odd.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, folder)
        docs.count()
