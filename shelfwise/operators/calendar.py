"""Calendar checks and week lookups.

The calendar holds one row per day, with ``day_of_wk_num`` 0 on the Sunday that starts a
week and ``wk_num``/``yr_num`` naming the week of that Sunday. A repeated day key
multiplies daily sales and a week without exactly one Sunday loses or doubles weekly
sales, so the weekly jobs refuse such a calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A calendar of up to this many days (about 270 years) is marked for broadcast to every task;
# a larger one is joined as Spark sees fit.
BROADCAST_DAYS = 100_000


class CalendarError(ValueError):
    """The calendar would lose or multiply sales."""


def calendar_faults(date_dim: DataFrame) -> DataFrame:
    """One row per fault: repeated day keys and weeks without exactly one Sunday."""
    dup = (date_dim.groupBy("d_date_sk").agg(F.count(F.lit(1)).alias("n"))
           .where(F.col("n") > 1)
           .select(F.lit("duplicate_day").alias("problem"), "d_date_sk",
                   F.lit(None).cast("int").alias("yr_num"), F.lit(None).cast("int").alias("wk_num"),
                   "n"))
    weeks = (date_dim.groupBy("yr_num", "wk_num")
             .agg(F.count(F.when(F.col("day_of_wk_num") == 0, 1)).alias("n"))
             .where(F.col("n") != 1)
             .select(F.lit("week_start").alias("problem"), F.lit(None).cast("bigint").alias("d_date_sk"),
                     F.col("yr_num").cast("int"), F.col("wk_num").cast("int"), "n"))
    return dup.unionByName(weeks).withColumn("n", F.col("n").cast("bigint"))


def checked_calendar(date_dim: DataFrame, require_weeks: bool = True) -> DataFrame:
    """Return ``date_dim``, marked for broadcast if it is small, after proving it free of repeated
    day keys and, with ``require_weeks``, fit for weekly facts: exactly one Sunday per week,
    weekdays numbered 0 to 6, and no week spanning more than seven days.

    All checks are one action over the calendar alone.
    """
    checks = date_dim.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("rows").alias("problem"), F.col("n").cast("bigint").alias("n"))
    faults = [calendar_faults(date_dim).where(F.lit(require_weeks) | (F.col("problem") == "duplicate_day")).select("problem", "n")]
    if require_weeks:
        faults.append(date_dim.groupBy("yr_num", "wk_num")
                      .agg((F.max("d_date_sk") - F.min("d_date_sk")).alias("n"))
                      .where(F.col("n") > 6).select(F.lit("wide_week").alias("problem"), "n"))
        faults.append(date_dim.where(~F.col("day_of_wk_num").between(0, 6))
                      .select(F.lit("bad_weekday").alias("problem"), F.col("d_date_sk").alias("n")))
    for problems in faults:
        checks = checks.unionByName(problems.limit(5))
    found = checks.collect()
    problems = [r.asDict() for r in found if r["problem"] != "rows"]
    if problems:
        raise CalendarError(f"calendar unfit for the facts: {problems}")
    rows = next(r["n"] for r in found if r["problem"] == "rows")
    return F.broadcast(date_dim) if rows <= BROADCAST_DAYS else date_dim


def week_starts(calendar: DataFrame) -> DataFrame:
    """Sunday key of each (yr_num, wk_num)."""
    return (calendar.where(F.col("day_of_wk_num") == 0)
            .select(F.col("d_date_sk").alias("sold_wk_sk"), "yr_num", "wk_num"))


def day_weeks(calendar: DataFrame) -> DataFrame:
    """Each day key with its week, year and weekday number (0 to 6 in a checked calendar,
    distinct within a week)."""
    return calendar.select("d_date_sk", "yr_num", "wk_num", "day_of_wk_num")
