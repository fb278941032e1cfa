"""Data-quality profiles of the raw sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.joins import broadcast_if_small
from shelfwise.operators.sales import is_kept, with_amount


def sales_line_quality(lines: DataFrame, calendar: DataFrame, warehouse: DataFrame,
                       item: DataFrame) -> DataFrame:
    """Lines per channel and defect; a line counts under every defect it has.

    Calendar and warehouse are small lookups joined by broadcast after a size check. The
    counts are first taken per channel and item, so the item lookup joins one row
    per item rather than one per line, and all defects come from one scan.
    """
    cal = calendar.select(F.col("d_date_sk").alias("sold_date_sk"), F.lit(True).alias("day_known"))
    wh = broadcast_if_small(warehouse.select(F.col("w_warehouse_sk").alias("warehouse_sk"),
                                             F.lit(True).alias("wh_known")))
    flagged = (lines.join(cal, "sold_date_sk", "left")
               .join(wh, "warehouse_sk", "left"))
    checks = {
        "all_lines": F.lit(True),
        "null_date": F.col("sold_date_sk").isNull(),
        "unknown_date": F.col("sold_date_sk").isNotNull() & F.col("day_known").isNull(),
        "null_quantity": F.col("quantity").isNull(),
        "null_price": F.col("sales_price").isNull(),
        "null_profit": F.col("net_profit").isNull(),
        "negative_quantity": F.col("quantity") < 0,
        "null_warehouse": F.col("warehouse_sk").isNull(),
        "unknown_warehouse": F.col("warehouse_sk").isNotNull() & F.col("wh_known").isNull(),
        "null_customer": F.col("bill_customer_sk").isNull(),
    }
    per_item = flagged.groupBy("channel", "item_sk").agg(
        *[F.count(F.when(cond, 1)).alias(name) for name, cond in checks.items()])
    known = item.select(F.col("i_item_sk").alias("item_sk"), F.lit(True).alias("item_known")).distinct()
    counts = (per_item.join(known, "item_sk", "left")
              .withColumn("unknown_item", F.when(F.col("item_known").isNull(), F.col("all_lines")))
              .groupBy("channel").agg(*[F.sum(name).alias(name) for name in [*checks, "unknown_item"]]))
    stacked = counts.select("channel", F.explode(F.array(
        *[F.struct(F.lit(n).alias("reason"), F.col(n).alias("n")) for n in [*checks, "unknown_item"]])).alias("r"))
    return stacked.select("channel", "r.reason", F.col("r.n").cast("bigint").alias("n")).where(F.col("n") >= 1)


def sales_arrival_lag(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Lines and quantity per channel and days between sale and arrival in the raw layer."""
    cal = calendar.select(F.col("d_date_sk").alias("sold_date_sk"), "d_date")
    lagged = (lines.join(cal, "sold_date_sk", "inner")
              .withColumn("lag_days", F.datediff(F.to_date("loaded_at"), F.col("d_date")).cast("int")))
    return (lagged.groupBy("channel", "lag_days")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("qty")))


def sales_repeat_rows(lines: DataFrame) -> DataFrame:
    """Lines replicated more than once, by channel, item and order number."""
    return (lines.groupBy("channel", "item_sk", "order_number")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def line_fates(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Lines, quantity and amount per channel by whether they reach the weekly fact or where they are lost.

    A line is ``incomplete``, has ``no_week``, belongs to a ``cancelled_week`` whose quantities sum to zero or less
    over both channels, or is ``in_weekly_fact``. One scan sums lines by channel and week; a week's own fate
    follows from a window over those sums.
    """
    week = ["warehouse_sk", "item_sk", "yr_num", "wk_num"]
    cal = calendar.select(F.col("d_date_sk").alias("sold_date_sk"), "yr_num", "wk_num", F.lit(True).alias("known"))
    fate = F.when(~is_kept(), "incomplete").when(F.col("known").isNull(), "no_week")
    sums = (with_amount(lines).join(cal, "sold_date_sk", "left").withColumn("fate", fate)
            # Only lines that have a week need its key; the others add up to one row a channel.
            .groupBy("channel", "fate", *[F.when(F.col("fate").isNull(), F.col(c)).alias(c) for c in week])
            .agg(F.count("*").alias("lines"), F.sum("quantity").alias("quantity"), F.sum("sales_amt").alias("sales_amt")))
    net = F.sum("quantity").over(Window.partitionBy(F.col("fate").isNull(), *week))
    reached = F.when(net > 0, "in_weekly_fact").otherwise("cancelled_week")
    return (sums.withColumn("fate", F.coalesce("fate", reached)).groupBy("channel", "fate")
            .agg(F.sum("lines").alias("lines"), F.sum("quantity").cast("bigint").alias("quantity"),
                 F.sum("sales_amt").cast("decimal(38,2)").alias("sales_amt")))
