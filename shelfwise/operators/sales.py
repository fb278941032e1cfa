"""Sales lines of both channels and the daily sales fact.

A sales line is kept for the facts when its sale day, quantity and unit price are known;
a missing warehouse, missing profit or a negative quantity (a return) keeps the line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from shelfwise.functions.columns import line_amount, money_to_double

CHANNELS = {"catalog": "cs_", "web": "ws_"}

LINE_COLUMNS = ["sold_date_sk", "item_sk", "order_number", "warehouse_sk", "bill_customer_sk",
                "quantity", "sales_price", "net_profit", "loaded_at"]

DAILY_KEYS = ["warehouse_sk", "item_sk", "sold_date_sk"]

DAILY_SCHEMA = StructType(
    [StructField(c, LongType()) for c in ["warehouse_sk", "item_sk", "sold_date_sk", "sold_wk_num",
                                           "sold_yr_num", "daily_qty"]]
    + [StructField("daily_sales_amt", DoubleType()), StructField("daily_net_profit", DoubleType())])


def conform_channel(sales: DataFrame, channel: str) -> DataFrame:
    """Map a channel's prefixed columns (``cs_*`` or ``ws_*``) to one shape plus ``channel``."""
    prefix = CHANNELS[channel]
    return sales.select(F.lit(channel).alias("channel"),
                        *[F.col(prefix + c).alias(c) for c in LINE_COLUMNS])


def union_channels(catalog: DataFrame, web: DataFrame) -> DataFrame:
    """All lines of both channels, repeats kept. Filters placed above the union reach
    both Parquet scans, and unused columns are pruned from both."""
    return conform_channel(catalog, "catalog").unionByName(conform_channel(web, "web"))


def is_kept() -> Column:
    """The facts' line rule: day, quantity and price known."""
    return (F.col("sold_date_sk").isNotNull() & F.col("quantity").isNotNull()
            & F.col("sales_price").isNotNull())


def kept_lines(lines: DataFrame, since: int | None = None) -> DataFrame:
    """Lines the facts count, optionally only those sold on or after day ``since``."""
    cond = is_kept()
    if since is not None:
        cond = cond & (F.col("sold_date_sk") >= F.lit(since))
    return lines.where(cond)


def with_amount(lines: DataFrame) -> DataFrame:
    """Add ``sales_amt`` = price x quantity, exact decimal(28,2)."""
    return lines.withColumn("sales_amt", line_amount("sales_price", "quantity"))


def daily_groups(kept: DataFrame) -> DataFrame:
    """Exact daily sums per warehouse, item and day; a NULL warehouse is its own group.

    Spark aggregates partially on each map task before the shuffle, so a hot item costs
    one partial row per task and day rather than one shuffled row per line.
    """
    return (with_amount(kept)
            .groupBy(*DAILY_KEYS)
            .agg(F.sum("quantity").alias("daily_qty"),
                 F.sum("sales_amt").alias("amt_exact"),
                 F.sum("net_profit").alias("profit_exact")))


def attach_week(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Left join to the calendar: an unknown day keeps its row with NULL week and year."""
    cal = calendar.select(F.col("d_date_sk").alias("sold_date_sk"),
                          F.col("wk_num").cast("bigint").alias("sold_wk_num"),
                          F.col("yr_num").cast("bigint").alias("sold_yr_num"))
    return daily.join(cal, "sold_date_sk", "left")


def daily_fact(lines: DataFrame, calendar: DataFrame, since: int | None = None) -> DataFrame:
    """The daily sales fact over all kept lines (or those sold on or after ``since``)."""
    daily = attach_week(daily_groups(kept_lines(lines, since)), calendar)
    return daily.select(
        "warehouse_sk", "item_sk", "sold_date_sk", "sold_wk_num", "sold_yr_num",
        F.col("daily_qty").cast("bigint").alias("daily_qty"),
        money_to_double("amt_exact").alias("daily_sales_amt"),
        money_to_double("profit_exact").alias("daily_net_profit"))


def lines_with_week(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Kept lines whose day is in the calendar, with ``yr_num``, ``wk_num`` and ``d_date``."""
    cal = calendar.select(F.col("d_date_sk").alias("sold_date_sk"), "yr_num", "wk_num", "d_date")
    return kept_lines(lines).join(cal, "sold_date_sk", "inner")
