"""Streaming daily fact and low-stock alerts from sales files as they land.

Sales lines stream in arrival order. The target tables hold each group's running totals, and
each micro-batch adds its lines to the buckets of days it changes: one aggregation, and no second
copy of every group in a state store. Sums do not depend on the order or batching of lines, so the
final table equals a batch build over the same lines. A restart resumes from the checkpoint, and a
replayed micro-batch finds its own tag in the table, so no line counts twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DecimalType, LongType, StructField, StructType

from shelfwise.functions.columns import money_to_double
from shelfwise.operators.calendar import week_starts
from shelfwise.operators.sales import DAILY_KEYS, DAILY_SCHEMA, attach_week, conform_channel, is_kept, with_amount
from shelfwise.sources.tables import TableStore, day_bucket, empty_table
from shelfwise.streaming.common import add_up, batch_tag, read_files, sales_schema, start, sum_field, upsert

DAILY = ("intermediate", "daily_aggregated_sales")
DROPPED = ("intermediate", "daily_sales_dropped_lines")
WEEKLY = ("intermediate", "weekly_sold_quantities")
ALERTS = ("analytics", "low_stock_alerts")
ALERT_EVENTS = ("analytics", "low_stock_alert_events")

# Julian day number of 2000-01-02, for turning day keys into dates.
JULIAN_2000_01_02 = 2451546
ACCEPT_DAYS = 8


def line_stream(spark: SparkSession, catalog_dir: str, web_dir: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Both channels' landed sales files as one stream of conformed lines."""
    cat = read_files(spark, catalog_dir, sales_schema("catalog"), max_files_per_trigger)
    web = read_files(spark, web_dir, sales_schema("web"), max_files_per_trigger)
    return conform_channel(cat, "catalog").unionByName(conform_channel(web, "web"))


def accepted(lines: DataFrame) -> DataFrame:
    """Add ``on_time``: the line arrived before midnight starting sale day + 8."""
    deadline = F.date_add(F.lit(dt.date(2000, 1, 2)), (F.col("sold_date_sk") - JULIAN_2000_01_02 + ACCEPT_DAYS)
                          .cast("int")).cast("timestamp_ntz")
    return lines.withColumn("on_time", F.col("loaded_at") < deadline)


# The daily fact's exact running sums, kept beside its columns.
DAILY_TOTALS = StructType([DAILY_SCHEMA[k] for k in DAILY_KEYS] + [
    sum_field("daily_qty", LongType()), sum_field("amt_exact", DecimalType(38, 2)), sum_field("profit_exact", DecimalType(38, 2))])


def start_daily_stream(lines: DataFrame, calendar: DataFrame, store: TableStore, checkpoint: str,
                       cutoff: bool = False, available_now: bool = True) -> StreamingQuery:
    """Keep the daily fact current from a line stream.

    With ``cutoff`` only lines arriving within a week of their sale day count; later lines
    are counted per channel into a side table.
    """
    kept = lines.where(is_kept())
    if cutoff:
        kept = accepted(kept)
    added = with_amount(kept).select(*(["channel", "on_time"] if cutoff else []), *DAILY_KEYS, F.col("quantity").alias("daily_qty"), F.col("sales_amt").alias("amt_exact"),
                                     F.col("net_profit").alias("profit_exact"))

    def with_fact_columns(totals: DataFrame) -> DataFrame:
        return (attach_week(totals, calendar).withColumn("daily_sales_amt", money_to_double("amt_exact"))
                .withColumn("daily_net_profit", money_to_double("profit_exact")))

    def apply(batch: DataFrame, batch_id: int) -> None:
        tag = batch_tag(store.spark, checkpoint, batch_id)
        if cutoff:
            _count_dropped(store, batch.where(~F.col("on_time")), tag)
            batch = batch.where("on_time")
        add_up(store, DAILY, DAILY_TOTALS, batch, tag, "sold_date_sk", with_fact_columns)

    return start(added.writeStream.foreachBatch(apply), store.spark, checkpoint, available_now)


def _count_dropped(store: TableStore, late: DataFrame, tag: str) -> None:
    """Add a micro-batch's dropped lines to each channel's count."""
    counts, before = late.groupBy("channel").agg(F.count(F.lit(1)).alias("dropped_lines")), store.read(*DROPPED)
    if before is not None:
        counts = before.unionByName(counts).groupBy("channel").agg(F.sum("dropped_lines").alias("dropped_lines"))
    upsert(store, DROPPED, ["channel"], counts, tag)


ALERT_KEYS = ["warehouse_sk", "item_sk", "sold_wk_sk"]

# Alert table rows: current values, and whether the alert stands (False once withdrawn).
ALERT_SCHEMA = StructType([StructField(c, LongType()) for c in ALERT_KEYS + ["sum_qty_wk", "inv_qty_wk"]]
                          + [StructField("active", BooleanType())])

WEEKLY_TOTALS = StructType([StructField(c, LongType()) for c in ALERT_KEYS] + [sum_field("sum_qty_wk", LongType())])


def start_low_stock_alerts(lines: DataFrame, calendar: DataFrame, closing: DataFrame, store: TableStore,
                           checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep one alert per flagged warehouse, item and week as sales stream in.

    Weekly quantities are running totals in a table. Each batch recomputes the flag in the
    buckets of weeks it changed against closing stock (a static table): newly flagged weeks
    are emitted, changed ones updated, and weeks no longer flagged withdrawn (kept with
    ``active`` false). The totals, the alert table and the event log are each written once per
    batch id, and only the buckets holding changed weeks are rewritten.
    """
    starts = week_starts(calendar)
    days = calendar.select(F.col("d_date_sk").alias("sold_date_sk"), "yr_num", "wk_num")
    added = (lines.where(is_kept()).join(days, "sold_date_sk").join(starts, ["yr_num", "wk_num"])
             .select(*ALERT_KEYS, F.col("quantity").alias("sum_qty_wk")))
    # Stock without a warehouse, item or week belongs to no sales.
    stock = closing.join(starts, ["yr_num", "wk_num"]).select(*ALERT_KEYS, "closing_qty").dropna(subset=ALERT_KEYS)

    def apply(batch: DataFrame, batch_id: int) -> None:
        tag = batch_tag(store.spark, checkpoint, batch_id)
        touched = add_up(store, WEEKLY, WEEKLY_TOTALS, batch, tag, "sold_wk_sk")
        if store.has_tag(*ALERTS, f"part-{tag}", f"full-{tag}"):
            return
        totals = store.read_bucketed(*WEEKLY, WEEKLY_TOTALS, only=touched)
        before = store.read_bucketed(*ALERTS, ALERT_SCHEMA, only=touched)
        first = before is None
        if first:
            before = empty_table(store.spark, ALERT_SCHEMA)
        prev = before.select(*ALERT_KEYS, F.col("sum_qty_wk").alias("p_qty"), F.col("inv_qty_wk").alias("p_inv"),
                             F.col("active").alias("p_active"), F.lit(True).alias("known"))
        # Each table has a key once, so one grouping brings its rows together, also where a part of the key is null.
        flag = (F.col("sum_qty_wk") > 0) & (F.col("sum_qty_wk") > F.col("inv_qty_wk") * 7)
        joined = (totals.unionByName(stock.where(day_bucket("sold_wk_sk").isin(touched)), allowMissingColumns=True)
                  .unionByName(prev, allowMissingColumns=True).groupBy(*ALERT_KEYS)
                  .agg(F.max("sum_qty_wk").alias("sum_qty_wk"), F.coalesce(F.max("closing_qty"), F.lit(0)).cast("bigint").alias("inv_qty_wk"),
                       *[F.max(c).alias(c) for c in ("p_qty", "p_inv", "p_active", "known")])
                  .withColumn("flagged", flag).where(F.col("flagged") | F.col("known")).persist())
        try:
            if tag not in store.batch_tags(*ALERT_EVENTS):
                store.append(*ALERT_EVENTS, _alert_events(joined), tag=tag)
            # Totals list every week ever sold, so these rows are all that the touched buckets hold.
            alerts = joined.select(*ALERT_KEYS, "sum_qty_wk", "inv_qty_wk", F.col("flagged").alias("active"))
            store.write_bucketed(*ALERTS, alerts.withColumn("bucket", day_bucket("sold_wk_sk")), tag=tag, full=first)
        finally:
            joined.unpersist()

    return start(added.writeStream.foreachBatch(apply), store.spark, checkpoint, available_now)


def _alert_events(joined: DataFrame) -> DataFrame:
    """emitted / updated / withdrawn events for the weeks one batch changed.

    A week is emitted once; one that is flagged again after it was withdrawn is updated."""
    known = F.col("known").isNotNull()
    changed = ~F.col("p_active") | (F.col("p_qty") != F.col("sum_qty_wk")) | (F.col("p_inv") != F.col("inv_qty_wk"))
    event = (F.when(F.col("flagged") & ~known, F.lit("emitted"))
             .when(F.col("flagged") & changed, F.lit("updated"))
             .when(~F.col("flagged") & known & F.col("p_active"), F.lit("withdrawn")))
    return (joined.withColumn("event", event).where(F.col("event").isNotNull())
            .select(*ALERT_KEYS, "event", "sum_qty_wk", "inv_qty_wk"))


def current_alerts(store: TableStore) -> DataFrame | None:
    """Alerts that stand, with their latest quantities and stock."""
    alerts = store.read_bucketed(*ALERTS, ALERT_SCHEMA)
    return None if alerts is None else alerts.where("active").drop("active")


def daily_table(store: TableStore) -> DataFrame | None:
    """The streamed daily fact."""
    return store.read_bucketed(*DAILY, DAILY_SCHEMA)
