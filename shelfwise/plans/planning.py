"""Jobs that help decide what to order, move and promote, and whom to address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from shelfwise.operators import buyers, items, quality, reports, stock_flow
from shelfwise.operators.calendar import week_starts
from shelfwise.operators.history import apply_extracts
from shelfwise.operators.inventory import closing_stock
from shelfwise.operators.sales import DAILY_KEYS, daily_fact, kept_lines, lines_with_week, with_amount
from shelfwise.operators.weekly import weekly_fact_from_lines, weekly_groups_from_lines
from shelfwise.plans.sources import Sources
from shelfwise.session import new_run_root
from shelfwise.sources.tables import TableStore


def _store(spark: SparkSession, job: str, store: TableStore | None) -> TableStore:
    return store or TableStore(spark, new_run_root(spark, job))


def stock_transfer_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Per week and item, transfers that cover warehouses short of a week's sales from spare stock elsewhere."""
    src = Sources(spark, folder)
    cal = src.calendar()
    weekly = weekly_fact_from_lines(src.lines(), src.inventory(), cal)
    dead = reports.dead_stock_weeks(closing_stock(src.inventory(), cal), lines_with_week(src.lines(), cal))
    return stock_flow.transfer_plan(weekly, dead.join(week_starts(cal), ["yr_num", "wk_num"]), src.table("warehouse"))


def stock_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Between successive stock counts, what was sold and what else came or went."""
    src = Sources(spark, folder)
    return stock_flow.stock_movements(src.lines(), src.inventory(), src.calendar(require_weeks=False))


def inventory_turnover(spark: SparkSession, folder: str, weeks: int = 13) -> DataFrame:
    """Quantity sold over mean closing stock across the last ``weeks`` weeks."""
    src = Sources(spark, folder)
    cal = src.calendar()
    return stock_flow.inventory_turnover(weekly_groups_from_lines(src.lines(), cal), closing_stock(src.inventory(), cal), cal, weeks)


def items_bought_together(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Pairs of items bought in one order, and how much more often than chance.

    Each order's items are written once, since pairs, items and orders are all counted from them."""
    store = _store(spark, "items_bought_together", store)
    found = store.write("intermediate", "order_items", items.order_items(Sources(spark, folder).lines()))
    return items.items_bought_together(found)


def item_abc_classes(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Items classed A, B or C by their part in total sales; writes items in order of sales."""
    store = _store(spark, "item_abc_classes", store)
    sales = (with_amount(kept_lines(Sources(spark, folder).lines())).groupBy("item_sk")
             .agg(F.sum("sales_amt").cast("decimal(38,2)").alias("sales_amt")).withColumn("below", -F.col("sales_amt")))
    return items.abc_classes(store.write_sorted("analytics", "items_by_sales", sales, ["below"]).drop("below"))


def customer_segments(spark: SparkSession, folder: str, segments: int = 5, store: TableStore | None = None) -> DataFrame:
    """Buyers grouped by recency, frequency and spending; the features are written once, then read each round."""
    store = _store(spark, "customer_segments", store)
    src = Sources(spark, folder)
    totals = store.write("intermediate", "buyer_totals", buyers.buyer_totals(lines_with_week(src.lines(), src.calendar(require_weeks=False))))
    found = buyers.segments(store.write("intermediate", "buyer_features", buyers.scaled_features(totals)), segments)
    return found.select("bill_customer_sk", "recency_days", "lines", "sales_amt", "segment")


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the buyers who first bought in a month, how many buy again in each later month."""
    src = Sources(spark, folder)
    return buyers.cohort_retention(lines_with_week(src.lines(), src.calendar(require_weeks=False)))


def sales_fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw sales line by whether it reaches the weekly fact or where it is lost."""
    src = Sources(spark, folder)
    return quality.line_fates(src.lines(), src.calendar())


def daily_fact_sorted_write(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Write the daily fact sorted by warehouse, item and day, and list each file's rows and first and last keys.

    A calendar with a repeated day key is refused before anything is written."""
    src = Sources(spark, folder)
    daily = daily_fact(src.lines(), src.calendar(require_weeks=False))
    store = _store(spark, "daily_fact_sorted_write", store)
    written = store.write_sorted("intermediate", "daily_sales_sorted", daily, DAILY_KEYS)
    # A null key sorts last, so it takes part as the greatest value.
    key = F.struct(*[part for k in DAILY_KEYS for part in (F.col(k).isNull().alias(f"no_{k}"), F.col(k))])
    files = written.groupBy("part").agg(F.count("*").alias("row_count"), F.min(key).alias("first"), F.max(key).alias("last")).collect()
    # One row a file: few enough for the driver to number.
    rows = [(i, f["row_count"], *[f[end][k] for end in ("first", "last") for k in DAILY_KEYS])
            for i, f in enumerate(sorted(files, key=lambda f: f["part"]), 1)]
    schema = StructType([StructField("file_no", IntegerType()), StructField("row_count", LongType())]
                        + [StructField(f"{end}_{k}", LongType()) for end in ("first", "last") for k in DAILY_KEYS])
    return spark.createDataFrame(rows, schema)


def stock_age(spark: SparkSession, folder: str) -> DataFrame:
    """How long each warehouse's latest stock has been there, if what came first left first."""
    src = Sources(spark, folder)
    return stock_flow.stock_age(src.lines(), src.inventory(), src.calendar(require_weeks=False))


def reorder_plan(spark: SparkSession, folder: str, weeks: int = 13, cover_weeks: float = 3, safety: float = 1.645) -> DataFrame:
    """How much of each item to order for each warehouse to last until the next delivery."""
    src = Sources(spark, folder)
    cal = src.calendar()
    return stock_flow.reorder_plan(weekly_groups_from_lines(src.lines(), cal), closing_stock(src.inventory(), cal), cal, weeks, cover_weeks, safety)


def split_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Orders sent from several warehouses, and one warehouse that had the stock to send all of each."""
    src = Sources(spark, folder)
    return stock_flow.split_shipments(src.lines(), src.inventory(), src.calendar(require_weeks=False))


def customer_channel_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What part of their lines and amount each current customer bought through each channel."""
    src = Sources(spark, folder)
    current = apply_extracts(None, src.table("customer_extract")).where("end_date IS NULL")
    return buyers.channel_mix(current, src.lines())


def customer_sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly sales by customer version, to compare sales by attributes as they stood at the sale."""
    src = Sources(spark, folder)
    lines_wk = lines_with_week(src.lines(), src.calendar(require_weeks=False))
    return buyers.sales_by_version(lines_wk, apply_extracts(None, src.table("customer_extract")))
