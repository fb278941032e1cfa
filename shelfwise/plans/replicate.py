"""Copying source database tables into the raw layer.

``replicate_tables`` replaces each raw copy with the source's current rows; a failed copy
leaves that table's previous copy readable and does not stop the others. Sources are read
either from Parquet folders or over JDBC in parallel slices (``jdbc_source``).

``replicate_new_rows`` keeps an append-only raw copy of an insert-only source current by
arrival time: it reads the copy's greatest ``loaded_at`` C and appends every source row
with ``loaded_at`` > C. A batch copies every row up to its own greatest arrival time, so
rows sharing C were all copied by the batch that saw C, and none is lost or doubled.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.columns import ntz
from shelfwise.plans.sources import Sources
from shelfwise.session import new_run_root
from shelfwise.sources.tables import TableStore

log = logging.getLogger(__name__)

SOURCE_TABLES = ["catalog_sales", "web_sales", "date_dim", "item", "warehouse", "customer_extract",
                 "customer_address", "customer_demographics", "household_demographics", "income_band"]

ARRIVAL = {"catalog_sales": "cs_loaded_at", "web_sales": "ws_loaded_at"}

DEFAULT_CUTOFF = "2001-01-01 00:00:00"


def jdbc_source(spark: SparkSession, url: str, table: str, split_column: str | None = None,
                slices: int = 8, properties: dict | None = None) -> DataFrame:
    """Read a database table over JDBC, in ``slices`` parallel range slices of a numeric
    ``split_column`` when given.

    Spark's range slicing sends rows whose split column is NULL to the first slice, so no
    row is dropped or read twice. The bounds come from one MIN/MAX query on the source.
    """
    props = dict(properties or {})
    if split_column is None:
        return spark.read.jdbc(url, table, properties=props)
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}) b",
        properties=props).collect()[0]
    if bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=split_column, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=slices, properties=props)


def replicate_tables(spark: SparkSession, read, tables: list[str], store: TableStore) -> DataFrame:
    """Copy each table returned by ``read(name)`` into the raw layer; one row per table with
    the copied row count, NULL when that copy failed."""
    results = []
    for name in tables:
        try:
            copy = store.write("raw", name, read(name), tag="copy")
            results.append((name, copy.count()))
        except Exception:  # one failed table must not stop the others
            log.exception("copy of %s failed; its previous copy stays", name)
            results.append((name, None))
    return spark.createDataFrame(results, "table_name string, row_count bigint")


def replicate_new_rows(store: TableStore, name: str, source: DataFrame, arrival: str,
                       before: dt.datetime | None = None) -> tuple[int, DataFrame]:
    """Append source rows that arrived after the copy's latest arrival (and, with
    ``before``, before that moment). Returns the appended row count and the whole copy."""
    copy = store.read_appended("raw", name, source.schema)
    cursor = copy.agg(F.max(arrival).alias("c")).collect()[0]["c"]
    fresh = source
    if cursor is not None:
        fresh = fresh.where(F.col(arrival) > ntz(cursor))
    if before is not None:
        fresh = fresh.where(F.col(arrival) < ntz(before))
    batch = store.append("raw", name, fresh, tag=f"after-{cursor}".replace(" ", "T"))
    return batch.count(), store.read_appended("raw", name, source.schema)


def source_table_replicate(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Replace the raw copy of every source table; one row per table with its row count."""
    store = store or TableStore(spark, new_run_root(spark, "source_table_replicate"))
    src = Sources(spark, folder)
    return replicate_tables(spark, src.table, SOURCE_TABLES, store)


def sales_incremental_replicate(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF,
                                store: TableStore | None = None) -> DataFrame:
    """Two copy runs per sales table: rows loaded before ``cutoff``, then every newer row."""
    store = store or TableStore(spark, new_run_root(spark, "sales_incremental_replicate"))
    src = Sources(spark, folder)
    results = []
    for name, arrival in ARRIVAL.items():
        source = src.table(name)
        n1, _ = replicate_new_rows(store, name, source, arrival, before=dt.datetime.fromisoformat(cutoff))
        n2, copy = replicate_new_rows(store, name, source, arrival)
        results.append((name, n1, n2, copy.count()))
    return spark.createDataFrame(results, "table_name string, rows_run1 bigint, rows_run2 bigint, row_count bigint")
