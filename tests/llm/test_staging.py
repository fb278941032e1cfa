"""What a written intermediate table leaves on disk."""

from pyspark.sql import functions as F

from shelfwise.llm.staging import staged


def shuffle_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
    return {f for f in files.split("\n") if "/shuffle_" in f}


def test_only_the_table_itself_stays_on_disk(spark):
    before = shuffle_files(spark)
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    written = staged(counts, "counts")
    assert not shuffle_files(spark) - before
    # The source can still be read and written again.
    assert sorted(counts.collect()) == sorted(written.collect()) == sorted(staged(counts, "counts").collect())
