"""Pieces shared by the streaming jobs: declared source schemas, file-stream readers and
exactly-once table updates from ``foreachBatch``.

Every micro-batch writes its table changes as a new committed version tagged with the
stream's own id and the batch number. If a batch is replayed after a failure (its output committed but its progress
not yet recorded), the tag shows it was already applied and the replay writes nothing,
so no row is counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import (DataType, DateType, DecimalType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from shelfwise.operators.history import ATTRIBUTES, KEY, history_schema
from shelfwise.operators.sales import CHANNELS
from shelfwise.sources.tables import TableStore, day_bucket


def sales_schema(channel: str) -> StructType:
    """Declared schema of one channel's sales table."""
    p = CHANNELS[channel]
    return StructType([
        StructField(p + "sold_date_sk", LongType()), StructField(p + "item_sk", LongType()),
        StructField(p + "order_number", LongType()), StructField(p + "warehouse_sk", LongType()),
        StructField(p + "bill_customer_sk", LongType()), StructField(p + "quantity", LongType()),
        StructField(p + "sales_price", DecimalType(7, 2)), StructField(p + "net_profit", DecimalType(7, 2)),
        StructField(p + "loaded_at", TimestampNTZType()),
    ])


FEED_SCHEMA = StructType([
    StructField("file_name", StringType()), StructField("line_no", LongType()),
    StructField("line", StringType()), StructField("landed_at", TimestampNTZType()),
])


def extract_schema() -> StructType:
    """Declared schema of the customer extract: its date, then the 18 source columns."""
    hist = history_schema()
    return StructType([StructField("extract_date", DateType()), hist[KEY]] + [hist[c] for c in ATTRIBUTES])


def read_files(spark: SparkSession, folder: str, schema: StructType,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream with a declared schema; files are taken oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def announce_drop(spark: SparkSession, path: str, markers: str, name: str) -> None:
    """Tell streams of ``read_drops`` that the drop at ``path`` is complete: a small marker
    file ``<markers>/<name>/part-*.json`` written after the drop's data."""
    spark.createDataFrame([(path,)], "path string").coalesce(1).write.json(f"{markers}/{name}")


def read_drops(spark: SparkSession, markers: str) -> DataFrame:
    """Paths of completed drops as a stream, oldest first, one drop per micro-batch.

    A drop may hold any number of files. Its marker lands after them, so a micro-batch
    always sees the whole drop."""
    return (spark.readStream.schema("path string").option("maxFilesPerTrigger", 1)
            .json(f"{markers}/*/*.json"))


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def start(writer: DataStreamWriter, spark: SparkSession, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a stream that keeps its state on the executors' disks instead of their memory.

    A query copies the session's settings when it starts, so the caller's are put back."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        writer = writer.option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)


def batch_tag(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """Names one micro-batch of one stream. Batch numbers start anew with each checkpoint,
    so the tag also has the id that the stream keeps in its checkpoint."""
    stream = spark.read.schema("id string").json(f"{checkpoint}/metadata").first()["id"]
    return f"batch-{stream}-{batch_id}"


def key_match(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Null-safe equality on ``keys``; a NULL warehouse matches a NULL warehouse."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def upsert(store: TableStore, table: tuple[str, str], keys: list[str], changed: DataFrame,
           tag: str, removed: DataFrame | None = None) -> bool:
    """Replace the rows of ``changed``'s keys (and drop ``removed``'s keys) in one new version.

    Returns False when the micro-batch that ``tag`` names was already applied.
    """
    if store.has_tag(*table, tag):
        return False
    current = store.read(*table)
    if current is None:
        new = changed
    else:
        gone = changed.select(*keys)
        if removed is not None:
            gone = gone.unionByName(removed.select(*keys))
        new = current.join(gone, key_match(current, gone, keys), "left_anti").unionByName(changed)
    store.write(*table, new, tag=tag)
    return True


def add_up(store: TableStore, table: tuple[str, str], totals: StructType, rows: DataFrame, tag: str, bucket_key: str,
           finish: Callable[[DataFrame], DataFrame] = lambda found: found) -> set[int]:
    """Add a micro-batch's ``rows`` to a bucketed table of running totals, and return the buckets they fall in.

    ``totals`` holds the table's keys, then its sums, which ``rows`` has as columns to add. ``finish`` may add
    columns to the new totals. Only the buckets of ``rows`` are read and written. When the micro-batch that
    ``tag`` names was already applied, nothing is written.
    """
    touched = {r[0] for r in rows.select(day_bucket(bucket_key)).distinct().collect()}
    if store.has_tag(*table, f"part-{tag}", f"full-{tag}"):
        return touched
    current = store.read_bucketed(*table, totals, only=touched)
    rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in totals])
    keys = [f.name for f in totals if not f.metadata.get("sum")]
    new = ((rows if current is None else current.unionByName(rows)).groupBy(*keys)
           .agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in totals if f.metadata.get("sum")]))
    store.write_bucketed(*table, finish(new).withColumn("bucket", day_bucket(bucket_key)), tag=tag, full=current is None)
    return touched


def sum_field(name: str, kind: DataType) -> StructField:
    """A column that ``add_up`` adds up; the others are keys."""
    return StructField(name, kind, metadata={"sum": True})
