"""Applying customer extracts to the type-2 history as they land.

All rows of one extract date land in one drop, in any number of files. Each micro-batch
applies one drop, its extract dates in ascending order, writing the snapshot table once per
extract. An extract dated at or before the last applied one is stale: it is ignored and
reported. A log of applied extracts, keyed by drop, makes a replayed drop a no-op rather
than a stale report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.plans.customers import _applied_through, refresh_history
from shelfwise.sources.tables import TableStore, safe_tag
from shelfwise.streaming.common import extract_schema, start

APPLIED = ("intermediate", "customer_extract_log")

LOG_SCHEMA = "drop_path string, extract_date date, status string"


def start_customer_stream(drops: DataFrame, store: TableStore, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Apply each landed extract to the history in date order. ``drops`` streams the paths of
    completed drops (``read_drops``)."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        for drop in batch.collect():
            _apply_drop(store, drop["path"])

    return start(drops.writeStream.foreachBatch(apply), store.spark, checkpoint, available_now)


def _apply_drop(store: TableStore, path: str) -> None:
    extracts = store.spark.read.schema(extract_schema()).parquet(path)
    done = set(store.batch_tags(*APPLIED))
    for day in sorted(r[0] for r in extracts.select("extract_date").dropna().distinct().collect()):
        tag = f"{path}-{day.isoformat()}"
        if safe_tag(tag) in done:
            continue
        through = _applied_through(store)
        status = "stale" if through is not None and day <= through else "applied"
        if status == "applied":
            refresh_history(store, extracts.where(F.col("extract_date") == F.lit(day)))
        store.append(*APPLIED, store.spark.createDataFrame([(path, day, status)], LOG_SCHEMA), tag=tag)


def extract_log(spark: SparkSession, store: TableStore) -> DataFrame:
    """Every extract seen by the stream with whether it was applied or stale."""
    return store.read_appended(*APPLIED, spark.createDataFrame([], LOG_SCHEMA).schema)
