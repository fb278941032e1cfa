"""Loading stock files as they land.

Each landed drop holds all lines of its stock files, itself in any number of files. A
micro-batch takes one drop, its stock files oldest first; a
file name seen before is ignored; otherwise its rejected lines join the quarantine and,
when it is newer than the file loaded last, its valid rows replace the stock table. Every
step is keyed by the file name, so a replayed batch changes nothing and no file is
processed twice or skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.plans.inventory import QUARANTINE, STOCK, _file_tag
from shelfwise.sources import stock_file
from shelfwise.sources.tables import TableStore, safe_tag
from shelfwise.streaming.common import FEED_SCHEMA, start

PROCESSED = ("raw", "inventory_files_processed")

PROCESSED_SCHEMA = "file_name string, landed_at timestamp_ntz, loaded boolean"


def start_inventory_stream(drops: DataFrame, store: TableStore, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Keep the stock table equal to the newest landed file's valid rows. ``drops`` streams the paths
    of completed drops (``read_drops``)."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        for drop in batch.collect():
            feed = store.spark.read.schema(FEED_SCHEMA).parquet(drop["path"])
            files = feed.groupBy("file_name").agg(F.max("landed_at").alias("landed_at")).collect()
            for landed_at, name in sorted((r["landed_at"], r["file_name"]) for r in files):
                _process_file(store.spark, store, feed, name, landed_at)

    return start(drops.writeStream.foreachBatch(apply), store.spark, checkpoint, available_now)


def _process_file(spark: SparkSession, store: TableStore, batch: DataFrame, name: str, landed_at) -> None:
    tag = safe_tag(_file_tag(name))
    if tag in store.batch_tags(*PROCESSED):
        return
    processed = store.read_appended(*PROCESSED, spark.createDataFrame([], PROCESSED_SCHEMA).schema)
    last = (processed.where("loaded").agg(F.max(F.struct("landed_at", "file_name")).alias("m"))
            .collect()[0]["m"])
    newer = last is None or (landed_at, name) > (last["landed_at"], last["file_name"])
    lines = stock_file.classify(batch.where(F.col("file_name") == F.lit(name)))
    if tag not in store.batch_tags(*QUARANTINE):
        store.append(*QUARANTINE, stock_file.rejected_lines(lines), tag=_file_tag(name))
    current = store.current(*STOCK)
    if newer and (current is None or current[1] != tag):
        store.write(*STOCK, stock_file.valid_rows(lines), tag=_file_tag(name))
    store.append(*PROCESSED, spark.createDataFrame([(name, landed_at, newer)], PROCESSED_SCHEMA),
                 tag=_file_tag(name))
