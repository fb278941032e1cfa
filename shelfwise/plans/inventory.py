"""Stock file jobs: load the newest file into the raw stock table, quarantine bad lines,
compare the two newest files, and the ordered nightly refresh of every table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans import customers, facts
from shelfwise.plans.sources import Sources
from shelfwise.session import new_run_root
from shelfwise.sources import stock_file
from shelfwise.sources.tables import TableStore, safe_tag

STOCK = ("raw", "inventory")
QUARANTINE = ("raw", "inventory_quarantine")


def _file_tag(name: str) -> str:
    return "file=" + name


def load_stock_file(store: TableStore, feed: DataFrame, file_name: str) -> DataFrame:
    """Replace the stock table with the valid rows of one file and append its rejected lines
    to the quarantine. Loading a file already loaded changes nothing."""
    current = store.current(*STOCK)
    if current is not None and current[1] == safe_tag(_file_tag(file_name)):
        return store.read(*STOCK)
    lines = stock_file.classify(feed.where(F.col("file_name") == F.lit(file_name)))
    if safe_tag(_file_tag(file_name)) not in store.batch_tags(*QUARANTINE):
        store.append(*QUARANTINE, stock_file.rejected_lines(lines), tag=_file_tag(file_name))
    return store.write(*STOCK, stock_file.valid_rows(lines), tag=_file_tag(file_name))


def newest_files(feed: DataFrame, n: int = 1) -> list[str]:
    """Names of the ``n`` newest files, newest first (one small row per file)."""
    ranked = stock_file.files_newest_first(feed).where(F.col("recency") <= n)
    return [r["file_name"] for r in ranked.orderBy("recency").collect()]


def inventory_file_load(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Replace the stock table with the valid rows of the newest stock file."""
    store = store or TableStore(spark, new_run_root(spark, "inventory_file_load"))
    feed = Sources(spark, folder).table("inventory_feed")
    names = newest_files(feed)
    if not names:
        return spark.createDataFrame([], stock_file.INVENTORY_SCHEMA)
    return load_stock_file(store, feed, names[0])


def inventory_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every stock file that cannot be loaded, with the reason."""
    feed = Sources(spark, folder).table("inventory_feed")
    return stock_file.rejected_lines(stock_file.classify(feed))


def stock_file_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots added, removed or changed between the two newest stock files."""
    feed = Sources(spark, folder).table("inventory_feed")
    ranked = stock_file.files_newest_first(feed).where(F.col("recency") <= 2).select("file_name", "recency")
    rows = (stock_file.classify(feed.join(F.broadcast(ranked), "file_name"))
            .where(~F.col("skip") & F.col("reason").isNull())
            .select("recency", "inv_date_sk", "inv_item_sk", "inv_warehouse_sk", "inv_quantity_on_hand")
            .distinct())
    keys = ["inv_date_sk", "inv_item_sk", "inv_warehouse_sk"]
    new = rows.where("recency = 1").select(*keys, F.col("inv_quantity_on_hand").alias("new_qty"),
                                           F.lit(True).alias("in_new"))
    old = rows.where("recency = 2").select(*keys, F.col("inv_quantity_on_hand").alias("old_qty"),
                                           F.lit(True).alias("in_old"))
    joined = new.join(old, keys, "full_outer")
    change = (F.when(F.col("in_old").isNull(), F.lit("added"))
              .when(F.col("in_new").isNull(), F.lit("removed"))
              .when(~F.col("old_qty").eqNullSafe(F.col("new_qty")), F.lit("changed")))
    return (joined.withColumn("change", change).where(F.col("change").isNotNull())
            .select(*keys, "change", "old_qty", "new_qty"))


def refresh_all(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """The nightly refresh in order: stock file, daily fact, weekly fact (over the stock
    just loaded), customer history, customer dimension. Each table is written as a new
    committed version, so readers see it wholly old or wholly new; every step is a refresh
    from its own target's state, so rerunning after a stop finishes the run and a second
    run on the same inputs leaves every table's rows unchanged."""
    store = store or TableStore(spark, new_run_root(spark, "refresh_all"))
    src = Sources(spark, folder)
    counts = []
    stock = inventory_file_load(spark, folder, store)
    counts.append(("inventory", stock.count()))
    cal = src.calendar()
    daily = facts.refresh_daily(store, src.lines(), cal, tag="nightly")
    counts.append(("daily_aggregated_sales", daily.count()))
    weekly = facts.refresh_weekly(store, None, stock, cal, tag="nightly")
    counts.append(("weekly_sales_inventory", weekly.count()))
    history = customers.refresh_history(store, src.table("customer_extract"))
    counts.append(("customer_snapshot", history.count()))
    dim = customers.rebuild_dim(store, history, src)
    counts.append(("customer_dim", dim.count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def declare_tables(store: TableStore) -> list[str]:
    """Create the three layers with their tables empty and typed: raw stock, the daily fact,
    the customer history, the customer dimension and the weekly fact. Tables that already
    have a version are left alone. Returns the tables created."""
    from shelfwise.operators.customer_dim import DIM_COLUMNS
    from shelfwise.operators.history import history_schema
    from shelfwise.operators.sales import DAILY_SCHEMA
    from shelfwise.operators.weekly import WEEKLY_SCHEMA
    spark = store.spark
    hist = history_schema()
    dim = _dim_schema(hist, DIM_COLUMNS)
    tables = {STOCK: stock_file.INVENTORY_SCHEMA, customers.DIM: dim}
    created = []
    for (layer, name), schema in tables.items():
        if not store.exists(layer, name):
            store.write(layer, name, spark.createDataFrame([], schema), tag="declared")
            created.append(f"{layer}.{name}")
    for table, schema in ((facts.DAILY, DAILY_SCHEMA), (facts.WEEKLY, WEEKLY_SCHEMA), (customers.SNAPSHOT, hist)):
        if not store.exists(*table):
            empty = spark.createDataFrame([], schema).withColumn("bucket", F.lit(None).cast("bigint"))
            store.write_bucketed(*table, empty, tag="declared", full=True)
            created.append(".".join(table))
    return created


def _dim_schema(hist, columns):
    from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType
    longs = {"cd_dep_employed_count", "cd_dep_count", "cd_purchase_estimate", "cd_dep_college_count",
             "hd_dep_count", "hd_vehicle_count", "hd_income_band_sk", "ib_lower_bound", "ib_upper_bound"}
    fields = []
    for c in columns:
        if c in hist.fieldNames():
            fields.append(hist[c])
        elif c == "ca_gmt_offset":
            fields.append(StructField(c, DoubleType()))
        else:
            fields.append(StructField(c, LongType() if c in longs else StringType()))
    return StructType(fields)
