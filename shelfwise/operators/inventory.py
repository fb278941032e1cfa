"""Weekly stock from inventory snapshots.

Inventory holds stock on hand per day, item and warehouse, usually one snapshot a week.
A week's closing stock is its last snapshot; a week may have none, or two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.calendar import day_weeks, week_starts

# Keys of weekly stock, in the order (and types) of the weekly sales groups, so the join
# of the two aggregates reuses both sides' hash partitioning without another shuffle.
STOCK_KEYS = ["warehouse_sk", "item_sk", "sold_yr_num", "sold_wk_num"]


def inventory_weeks(inventory: DataFrame, calendar: DataFrame) -> DataFrame:
    """Snapshots with their week; snapshots dated outside the calendar drop."""
    cal = day_weeks(calendar).select(
        F.col("d_date_sk").alias("inv_date_sk"), F.col("yr_num").cast("bigint").alias("sold_yr_num"),
        F.col("wk_num").cast("bigint").alias("sold_wk_num"), "day_of_wk_num")
    return (inventory.select("inv_date_sk", F.col("inv_item_sk").alias("item_sk"),
                             F.col("inv_warehouse_sk").alias("warehouse_sk"),
                             F.col("inv_quantity_on_hand").alias("qty"))
            .join(cal, "inv_date_sk", "inner"))


def weekly_closing(inventory: DataFrame, calendar: DataFrame) -> DataFrame:
    """Last snapshot per warehouse, item and week, keyed like the weekly sales groups.

    ``max_by`` keeps the latest day's quantity (NULL stays NULL; exact repeats agree), and
    the number of distinct snapshot days is the number of bits set in a mask of the days'
    weekday numbers (0 to 6 and distinct within a week in a checked calendar). Both are
    fixed-width buffers,
    so Spark runs one hash aggregation, partial on the map side, with no distinct expansion.
    """
    day_bit = F.expr("shiftleft(1L, day_of_wk_num)")
    return (inventory_weeks(inventory, calendar)
            .groupBy(*STOCK_KEYS)
            .agg(F.max_by("qty", "inv_date_sk").alias("closing_qty"),
                 F.max("inv_date_sk").alias("closing_date_sk"),
                 F.bit_count(F.bit_or(day_bit)).cast("bigint").alias("snapshots")))


def closing_stock(inventory: DataFrame, calendar: DataFrame) -> DataFrame:
    """Last snapshot of each item, warehouse and week, and how many snapshot days it had."""
    return weekly_closing(inventory, calendar).select(
        "item_sk", "warehouse_sk", F.col("sold_yr_num").cast("int").alias("yr_num"),
        F.col("sold_wk_num").cast("int").alias("wk_num"), "closing_date_sk", "closing_qty", "snapshots")


def all_snapshot_stock(inventory: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per warehouse, item and week: the number of snapshot rows (repeats included) and
    their quantities summed with NULL read as 0. This is what joining every snapshot to
    the weekly sales and regrouping adds up to, without materialising the join."""
    return (inventory_weeks(inventory, calendar)
            .groupBy(*STOCK_KEYS)
            .agg(F.count(F.lit(1)).alias("snapshot_rows"),
                 F.sum(F.coalesce("qty", F.lit(0))).alias("stock_all")))


def snapshot_gaps(inventory: DataFrame, calendar: DataFrame) -> DataFrame:
    """Runs of weeks with no snapshot between an item-warehouse's first and last snapshot
    week. Weekly Sunday keys are 7 days apart, so a gap is a step of more than 7 between
    consecutive snapshot weeks; the window holds one item-warehouse's weeks."""
    starts = week_starts(calendar).select(
        "sold_wk_sk", F.col("yr_num").cast("bigint").alias("sold_yr_num"),
        F.col("wk_num").cast("bigint").alias("sold_wk_num"))
    weeks = (weekly_closing(inventory, calendar).select(*STOCK_KEYS)
             .join(starts, ["sold_yr_num", "sold_wk_num"], "inner"))
    w = Window.partitionBy("warehouse_sk", "item_sk").orderBy("sold_wk_sk")
    nxt = F.lead("sold_wk_sk").over(w)
    return (weeks.select("item_sk", "warehouse_sk", "sold_wk_sk", nxt.alias("next_wk_sk"))
            .where(F.col("next_wk_sk") - F.col("sold_wk_sk") > 7)
            .select("item_sk", "warehouse_sk",
                    (F.col("sold_wk_sk") + 7).alias("first_missing_wk_sk"),
                    (F.col("next_wk_sk") - 7).alias("last_missing_wk_sk"),
                    ((F.col("next_wk_sk") - F.col("sold_wk_sk")) / 7 - 1).cast("int").alias("missing_weeks")))
