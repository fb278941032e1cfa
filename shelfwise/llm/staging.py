"""Intermediate tables that outlive the executors which computed them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwise.session import new_run_root

#: Removes a query's shuffle files when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Later steps then read files every executor reaches, so a lost executor costs a re-read
    and not a recomputation, and the plan of an iterative job stays short. Nothing reads the shuffle files
    of the written result again, so they are given up at once and don't add up over the steps of a job.
    """
    spark = df.sparkSession
    path, before = new_run_root(spark, name), spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
