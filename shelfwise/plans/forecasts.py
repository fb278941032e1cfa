"""Approximate reports and demand forecasts over the facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import forecast, sketches
from shelfwise.operators.inventory import closing_stock
from shelfwise.operators.sales import daily_fact, lines_with_week
from shelfwise.operators.weekly import weekly_fact_from_lines
from shelfwise.plans.sources import Sources
from shelfwise.session import new_run_root
from shelfwise.sources.tables import TableStore


def approx_weekly_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buyers and exact lines per week and channel."""
    src = Sources(spark, folder)
    return sketches.approx_weekly_buyers(lines_with_week(src.lines(), src.calendar(require_weeks=False)))


def approx_supply_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per week: rows and estimated median and 90th percentile of weeks of supply."""
    src = Sources(spark, folder)
    cal = src.calendar()
    return sketches.approx_supply_quantiles(weekly_fact_from_lines(src.lines(), src.inventory(), cal))


def heavy_hitter_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items with at least 1% of a channel's sales lines."""
    return sketches.heavy_hitter_items(Sources(spark, folder).lines())


def demand_smoothing_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next-week demand per item by exponential smoothing of weekly quantity."""
    src = Sources(spark, folder)
    cal = src.calendar()
    return forecast.smoothing_forecast(forecast.item_weekly_qty(daily_fact(src.lines(), cal), cal))


def weeks_to_stockout(spark: SparkSession, folder: str) -> DataFrame:
    """How many weeks each item's latest stock lasts at its forecast demand."""
    src = Sources(spark, folder)
    cal = src.calendar()
    fc = forecast.smoothing_forecast(forecast.item_weekly_qty(daily_fact(src.lines(), cal), cal))
    return forecast.weeks_to_stockout(fc, closing_stock(src.inventory(), cal), cal)


def weekly_demand_model(spark: SparkSession, folder: str, store: TableStore | None = None,
                        holdout_weeks: int = 8) -> DataFrame:
    """Fit a next-week quantity model on weeks before the last ``holdout_weeks`` weeks, save
    it, and predict every fact row of the held-out weeks.

    The feature table is written once so training and prediction read the same rows.
    """
    store = store or TableStore(spark, new_run_root(spark, "weekly_demand_model"))
    src = Sources(spark, folder)
    cal = src.calendar()
    weekly = weekly_fact_from_lines(src.lines(), src.inventory(), cal)
    features = store.write("analytics", "demand_features", forecast.demand_features(weekly), tag="features")
    start = forecast.holdout_start(features).collect()[0]["holdout_from"]
    train = features.where(F.col("sold_wk_sk") < F.lit(start))
    model = forecast.fit_demand_model(train)
    model.write().overwrite().save(f"{store.root}/models/weekly_demand")
    return forecast.predict_demand(model, features.where(F.col("sold_wk_sk") >= F.lit(start)))
