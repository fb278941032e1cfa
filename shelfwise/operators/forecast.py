"""Demand forecasts: exponential smoothing per item, weeks until stock runs out, and a
learned next-week quantity model per item and warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import zero_fill
from shelfwise.operators.calendar import week_starts

ALPHA = 0.3


def item_weekly_qty(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Quantity per item and week (named by its Sunday key) over all warehouses."""
    starts = week_starts(calendar).select(
        "sold_wk_sk", F.col("yr_num").cast("bigint").alias("sold_yr_num"),
        F.col("wk_num").cast("bigint").alias("sold_wk_num"))
    return (daily.where(F.col("sold_wk_num").isNotNull())
            .groupBy("item_sk", "sold_yr_num", "sold_wk_num").agg(F.sum("daily_qty").alias("q"))
            .join(starts, ["sold_yr_num", "sold_wk_num"], "inner")
            .select("item_sk", "sold_wk_sk", "q"))


def smoothing_forecast(weekly_qty: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Final level of s1 = q1, st = alpha*qt + (1-alpha)*s(t-1) per item, over consecutive
    weeks from the item's first week to the last week of the whole input (missing weeks 0).

    Unrolled, the final level after T weeks is alpha*(1-alpha)^(T-t)*qt summed over all t, plus what the
    first week counts beyond that, (1-alpha)^T*q1. Weights depend only on the distance to the last
    week, so this is one aggregation per item, and missing weeks need no rows. The last
    week of the input is one scalar, read first.
    """
    last = weekly_qty.agg(F.max("sold_wk_sk").alias("m")).collect()[0]["m"]
    last = F.lit(last).cast("bigint")
    keep = F.lit(1.0 - alpha)
    sums = weekly_qty.groupBy("item_sk").agg(
        F.sum(F.lit(alpha) * F.pow(keep, (last - F.col("sold_wk_sk")) / 7) * F.col("q")).alias("level"),
        ((last - F.min("sold_wk_sk")) / 7 + 1).cast("int").alias("weeks"), F.min_by("q", "sold_wk_sk").alias("first_q"))
    return sums.select("item_sk", "weeks", last.alias("last_wk_sk"),
                       (F.col("level") + F.pow(keep, F.col("weeks")) * F.col("first_q")).cast("double").alias("forecast"))


def weeks_to_stockout(forecast: DataFrame, closing: DataFrame, calendar: DataFrame) -> DataFrame:
    """Latest stock across warehouses (in the item's last forecast week) over forecast demand."""
    starts = week_starts(calendar)
    stock = (closing.join(starts, ["yr_num", "wk_num"], "inner")
             .groupBy("item_sk", F.col("sold_wk_sk").alias("last_wk_sk"))
             .agg(F.sum(zero_fill("closing_qty")).alias("stock")))
    return (forecast.join(stock, ["item_sk", "last_wk_sk"], "left")
            .select("item_sk", zero_fill("stock").cast("bigint").alias("stock"), "forecast",
                    F.when(F.col("forecast") > 0, zero_fill("stock") / F.col("forecast")).alias("weeks_left")))


LAGS = [1, 2, 3, 4]
FEATURES = [f"lag{k}" for k in LAGS] + ["mean4", "present4", "lag52", "week_of_year"]


def demand_features(weekly: DataFrame) -> DataFrame:
    """Per fact row (non-NULL warehouse): earlier weeks' quantities of the same warehouse
    and item as features. Range frames over the Sunday key pick exactly the week k*7 days
    back, so missing weeks read as 0; every feature uses earlier weeks only."""
    rows = weekly.where(F.col("warehouse_sk").isNotNull()).select(
        "warehouse_sk", "item_sk", "sold_wk_sk", "sold_wk_num", F.col("sum_qty_wk").cast("double").alias("qty"))
    w = Window.partitionBy("warehouse_sk", "item_sk").orderBy("sold_wk_sk")
    cols = {f"lag{k}": F.coalesce(F.sum("qty").over(w.rangeBetween(-7 * k, -7 * k)), F.lit(0.0)) for k in LAGS}
    cols["mean4"] = F.coalesce(F.sum("qty").over(w.rangeBetween(-28, -7)), F.lit(0.0)) / 4
    cols["present4"] = F.count("qty").over(w.rangeBetween(-28, -7)).cast("double")
    cols["lag52"] = F.coalesce(F.sum("qty").over(w.rangeBetween(-364, -364)), F.lit(0.0))
    cols["week_of_year"] = F.col("sold_wk_num").cast("double")
    return rows.withColumns(cols)


def holdout_start(weekly: DataFrame, weeks: int = 8) -> DataFrame:
    """One row: the first Sunday key of the last ``weeks`` weeks present in the fact."""
    present = weekly.where(F.col("warehouse_sk").isNotNull()).select("sold_wk_sk").distinct()
    w = Window.orderBy(F.desc("sold_wk_sk"))
    return (present.withColumn("r", F.row_number().over(w)).where(F.col("r") <= weeks)
            .agg(F.min("sold_wk_sk").alias("holdout_from")))


def fit_demand_model(train: DataFrame, seed: int = 7):
    """Gradient-boosted trees on the lag features, fitted to absolute error so that the
    typical (median-like) next-week quantity is learned rather than the mean."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="qty", lossType="absolute", maxIter=40,
                       maxDepth=5, stepSize=0.1, seed=seed)
    return Pipeline(stages=[assembler, gbt]).fit(train)


def predict_demand(model, rows: DataFrame) -> DataFrame:
    """Non-negative predicted quantity per row."""
    return (model.transform(rows)
            .select("warehouse_sk", "item_sk", "sold_wk_sk",
                    F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_qty")))
