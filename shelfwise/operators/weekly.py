"""The weekly sales and stock fact.

Sales roll up by warehouse, item, week and year; the week is named by its Sunday key;
closing stock joins on warehouse, item and week; groups with no net sales drop; and three
stock metrics follow: average daily quantity, weeks of supply and a low-stock flag.

Both the weekly sales sums and the closing stock are aggregated on the same four keys, in
the same order and types, so their join is planned on the partitioning the aggregations
already produced: two shuffles in all, each after a map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DecimalType, DoubleType, LongType, StructField, StructType

from shelfwise.functions.columns import money_from_double, money_to_double, ratio6, zero_fill
from shelfwise.operators.calendar import week_starts
from shelfwise.operators.inventory import STOCK_KEYS, all_snapshot_stock, weekly_closing
from shelfwise.operators.sales import kept_lines, with_amount

WEEK_KEYS = STOCK_KEYS

WEEKLY_COLUMNS = ["warehouse_sk", "item_sk", "sold_wk_sk", "sold_wk_num", "sold_yr_num",
                  "sum_qty_wk", "sum_amt_wk", "sum_profit_wk", "avg_qty_dy", "inv_qty_wk",
                  "wks_sply", "low_stock_flg_wk"]


WEEKLY_SCHEMA = StructType(
    [StructField(c, LongType()) for c in WEEKLY_COLUMNS[:6]]
    + [StructField("sum_amt_wk", DoubleType()), StructField("sum_profit_wk", DoubleType()),
       StructField("avg_qty_dy", DecimalType(38, 6)), StructField("inv_qty_wk", LongType()),
       StructField("wks_sply", DecimalType(38, 6)), StructField("low_stock_flg_wk", BooleanType())])


def weekly_sums_from_daily(daily: DataFrame) -> DataFrame:
    """Weekly sums of the daily fact's rows that have a week.

    Stored daily money is read back as exact cents so sums do not depend on order."""
    return (daily.where(F.col("sold_wk_num").isNotNull())
            .groupBy(*WEEK_KEYS)
            .agg(F.sum("daily_qty").alias("sum_qty_wk"),
                 F.sum(money_from_double("daily_sales_amt")).alias("amt_exact"),
                 F.sum(money_from_double("daily_net_profit")).alias("profit_exact")))


def weekly_sums_from_lines(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """The same weekly sums straight from the sales lines: the day's week comes from a
    broadcast calendar on the map side, and one aggregation replaces the daily and weekly
    ones (a sum of daily sums is the sum of the lines)."""
    cal = calendar.select(F.col("d_date_sk").alias("sold_date_sk"),
                          F.col("yr_num").cast("bigint").alias("sold_yr_num"),
                          F.col("wk_num").cast("bigint").alias("sold_wk_num"))
    return (with_amount(kept_lines(lines)).join(cal, "sold_date_sk", "inner")
            .groupBy(*WEEK_KEYS)
            .agg(F.sum("quantity").alias("sum_qty_wk"),
                 F.sum("sales_amt").alias("amt_exact"),
                 F.sum("net_profit").alias("profit_exact")))


def name_weeks(sums: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the week's Sunday key; a week with no Sunday row drops (the check rejects it)."""
    starts = week_starts(calendar).select(
        "sold_wk_sk", F.col("yr_num").cast("bigint").alias("sold_yr_num"),
        F.col("wk_num").cast("bigint").alias("sold_wk_num"))
    return sums.join(starts, ["sold_yr_num", "sold_wk_num"], "inner")


def weekly_groups(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Weekly sums of the daily fact with the Sunday key, before the positive filter."""
    return name_weeks(weekly_sums_from_daily(daily), calendar)


def weekly_groups_from_lines(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Weekly sums of the sales lines with the Sunday key, before the positive filter."""
    return name_weeks(weekly_sums_from_lines(lines, calendar), calendar)


def with_metrics(df: DataFrame, qty: str, stock: str, prefix_cols: list[str]) -> DataFrame:
    """Keep groups with positive quantity and add average, supply and flag."""
    return (df.where(F.col(qty) > 0)
            .select(*prefix_cols,
                    ratio6(F.col(qty), F.lit(7)).alias("avg_qty_dy"),
                    F.col(stock),
                    ratio6(F.col(stock), F.col(qty)).alias("wks_sply"),
                    (F.col(qty) > F.col(stock) * 7).alias("low_stock_flg_wk")))


def fact_from_sums(sums: DataFrame, inventory: DataFrame, calendar: DataFrame) -> DataFrame:
    """Weekly fact from weekly sums: closing stock is the week's last snapshot, 0 when
    unknown; plain equality on the warehouse means a NULL warehouse never finds stock."""
    stock = weekly_closing(inventory, calendar).select(*WEEK_KEYS, "closing_qty")
    joined = name_weeks(sums.join(stock, WEEK_KEYS, "left"), calendar).select(
        "warehouse_sk", "item_sk", "sold_wk_sk", "sold_wk_num", "sold_yr_num",
        F.col("sum_qty_wk").cast("bigint").alias("sum_qty_wk"),
        money_to_double("amt_exact").alias("sum_amt_wk"),
        money_to_double("profit_exact").alias("sum_profit_wk"),
        zero_fill("closing_qty").cast("bigint").alias("inv_qty_wk"))
    return with_metrics(joined, "sum_qty_wk", "inv_qty_wk", WEEKLY_COLUMNS[:8]).select(*WEEKLY_COLUMNS)


def weekly_fact(daily: DataFrame, inventory: DataFrame, calendar: DataFrame) -> DataFrame:
    """Weekly fact over the daily fact (the nightly refresh's input)."""
    return fact_from_sums(weekly_sums_from_daily(daily), inventory, calendar)


def weekly_fact_from_lines(lines: DataFrame, inventory: DataFrame, calendar: DataFrame) -> DataFrame:
    """Weekly fact straight from sales lines; equal to building the daily fact first."""
    return fact_from_sums(weekly_sums_from_lines(lines, calendar), inventory, calendar)


def weekly_fact_all_snapshots(daily: DataFrame, inventory: DataFrame, calendar: DataFrame) -> DataFrame:
    """Weekly fact joined to every snapshot of the week (see ``all_snapshots_from_sums``)."""
    return all_snapshots_from_sums(weekly_sums_from_daily(daily), inventory, calendar)


def all_snapshots_from_sums(sums: DataFrame, inventory: DataFrame, calendar: DataFrame) -> DataFrame:
    """Weekly fact joined to every snapshot of the week, as a row-by-row join would do:
    with n snapshot rows the sales sums count n times and the stock is their total."""
    stock = all_snapshot_stock(inventory, calendar)
    times = F.coalesce(F.col("snapshot_rows"), F.lit(1))
    joined = name_weeks(sums.join(stock, WEEK_KEYS, "left"), calendar).select(
        "warehouse_sk", "item_sk", "sold_wk_sk", "sold_wk_num", "sold_yr_num",
        (F.col("sum_qty_wk") * times).cast("bigint").alias("sum_qty_wk"),
        money_to_double(F.col("amt_exact") * times).alias("sum_amt_wk"),
        money_to_double(F.col("profit_exact") * times).alias("sum_profit_wk"),
        zero_fill("stock_all").cast("bigint").alias("inv_qty_wk"))
    return with_metrics(joined, "sum_qty_wk", "inv_qty_wk", WEEKLY_COLUMNS[:8]).select(*WEEKLY_COLUMNS)
