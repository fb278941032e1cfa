"""Approximate and frequency aggregates over sales and the weekly fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ distinct counts: 1% keeps nearly every
# estimate within a few percent of the exact count at a few kilobytes of state per group.
BUYERS_RSD = 0.01

# Rank accuracy of the quantile sketch: the returned value's rank is within n / accuracy
# of the requested rank, well inside 1% of n.
QUANTILE_ACCURACY = 10_000


def approx_weekly_buyers(lines_wk: DataFrame) -> DataFrame:
    """Estimated distinct buyers and exact lines per week and channel."""
    return (lines_wk.where(F.col("bill_customer_sk").isNotNull())
            .groupBy(F.col("yr_num").cast("int").alias("yr_num"), F.col("wk_num").cast("int").alias("wk_num"),
                     "channel")
            .agg(F.approx_count_distinct("bill_customer_sk", BUYERS_RSD).cast("bigint").alias("buyers"),
                 F.count(F.lit(1)).alias("lines")))


def approx_supply_quantiles(weekly: DataFrame) -> DataFrame:
    """Per week: rows, and sketch-estimated median and 90th percentile of weeks of supply.

    Each estimate is one of the week's actual values."""
    q = F.percentile_approx("wks_sply", [0.5, 0.9], QUANTILE_ACCURACY)
    return (weekly.groupBy("sold_wk_sk")
            .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q"))
            .select("sold_wk_sk", "n_rows", F.col("q")[0].cast("decimal(38,6)").alias("p50"),
                    F.col("q")[1].cast("decimal(38,6)").alias("p90")))


def heavy_hitter_items(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Items holding at least ``share`` of a channel's lines, with their line count.

    Counting lines per channel and item is one aggregation that Spark combines on each
    map task before the shuffle, so even an item holding a third of all lines costs one
    partial row per task. The counts are therefore exact, which meets any approximate
    threshold; the per-channel totals add up the same counts, so Spark reuses their shuffle, and
    are a one-row-per-channel side joined by broadcast.
    """
    per_item = lines.groupBy("channel", "item_sk").agg(F.count(F.lit(1)).alias("lines"))
    totals = per_item.groupBy("channel").agg(F.sum("lines").alias("n"))
    return (per_item.join(F.broadcast(totals), "channel")
            .where(F.col("lines") >= F.col("n") * F.lit(share))
            .select("channel", "item_sk", "lines", (F.col("lines") / F.col("n")).alias("share")))
