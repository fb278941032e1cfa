"""Daily and weekly fact jobs: full builds, nightly incremental refreshes and backfills.

Both facts are bucketed tables: rows are grouped into buckets of 28 consecutive day keys
(of the sale day, or of the week's Sunday), and a version may rewrite only some buckets.
A refresh reads its high-water mark from the newest bucket, recomputes everything from the
mark on, keeps the earlier rows of the mark's own bucket, and commits just the buckets
from the mark's on as the next version; older buckets are not touched. Readers keep
seeing the previous version until the new one commits, so a stopped run changes nothing
and rerunning it gives the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.columns import ntz
from shelfwise.operators.sales import DAILY_SCHEMA, daily_fact
from shelfwise.operators.weekly import WEEKLY_SCHEMA, weekly_fact, weekly_fact_from_lines
from shelfwise.plans.sources import Sources
from shelfwise.session import new_run_root
from shelfwise.sources.tables import BUCKET_DAYS, TableStore, day_bucket

DAILY = ("intermediate", "daily_aggregated_sales")
WEEKLY = ("analytics", "weekly_sales_inventory")

# Default split between the first and second load in the incremental examples.
DEFAULT_CUTOFF = "2001-01-01 00:00:00"
# Default backfill day: Sunday 2000-07-02 as a julian day key.
DEFAULT_BACKFILL_DAY = 2451728


def high_water_mark(target: DataFrame | None, key: str) -> int | None:
    """Greatest ``key`` in the target; None when the target is absent or empty."""
    if target is None:
        return None
    return target.agg(F.max(key).alias("m")).collect()[0]["m"]


def _bucketed_mark(store: TableStore, table: tuple[str, str], key: str, schema) -> int | None:
    """The table's greatest ``key``, read from its newest bucket only."""
    buckets = store.buckets(*table)
    if not buckets:
        return None
    last = max(buckets)
    return high_water_mark(store.read_bucketed(*table, schema, from_bucket=last), key)


def _refresh_bucketed(store: TableStore, table: tuple[str, str], key: str, schema, bound: int,
                      fresh: DataFrame, tag: str) -> DataFrame:
    """Commit rows from ``bound`` on (``fresh``) plus the current rows of ``bound``'s bucket
    that lie before it; buckets before ``bound``'s are left as they are. A bucket from
    ``bound``'s on that has no rows any more, as when returns cancel a week, becomes empty.
    """
    first = bound // BUCKET_DAYS
    current = store.read_bucketed(*table, schema, from_bucket=first)
    full = current is None or bound <= 0
    if current is not None and not full:
        fresh = current.where(F.col(key) < bound).unionByName(fresh)
    return store.write_bucketed(*table, fresh.withColumn("bucket", day_bucket(key)),
                                tag=f"{tag}-from{bound}", full=full, replaces_from=first)


def refresh_daily(store: TableStore, lines: DataFrame, calendar: DataFrame,
                  since: int | None = None, tag: str = "daily") -> DataFrame:
    """Extend the daily fact from its mark M (0 when empty), redoing day M.

    With ``since`` the bound is min(since, M), so late lines of days from ``since`` on are
    counted again. Lines dated before the bound are never read: the day filter reaches the
    Parquet scans of both channels.
    """
    mark = _bucketed_mark(store, DAILY, "sold_date_sk", DAILY_SCHEMA) or 0
    bound = mark if since is None else min(since, mark)
    return _refresh_bucketed(store, DAILY, "sold_date_sk", DAILY_SCHEMA, bound,
                             daily_fact(lines, calendar, since=bound), tag)


def refresh_weekly(store: TableStore, daily: DataFrame | None, inventory: DataFrame,
                   calendar: DataFrame, tag: str = "weekly") -> DataFrame:
    """Extend the weekly fact from its last week W (0 when empty), redoing week W.

    Weeks are seven consecutive day keys starting on Sunday, so only daily rows and
    snapshots dated on or after W can reach a week at or after W; both inputs are
    filtered by that before aggregating. With ``daily`` None the store's daily table is
    read from W's bucket on, so earlier buckets are not even listed by the scan.
    """
    mark = _bucketed_mark(store, WEEKLY, "sold_wk_sk", WEEKLY_SCHEMA) or 0
    if daily is None:
        daily = store.read_bucketed(*DAILY, DAILY_SCHEMA, from_bucket=mark // BUCKET_DAYS)
        if daily is None:
            raise ValueError("the daily fact has no version yet; refresh it before the weekly fact")
    fresh = weekly_fact(daily.where(F.col("sold_date_sk") >= mark),
                        inventory.where(F.col("inv_date_sk") >= mark), calendar)
    return _refresh_bucketed(store, WEEKLY, "sold_wk_sk", WEEKLY_SCHEMA, mark,
                             fresh.where(F.col("sold_wk_sk") >= mark), tag)


def _store(spark: SparkSession, job: str, store: TableStore | None) -> TableStore:
    return store or TableStore(spark, new_run_root(spark, job))


def _loaded_before(lines: DataFrame, cutoff: str) -> DataFrame:
    stamp = dt.datetime.fromisoformat(cutoff)
    return lines.where(F.col("loaded_at") < ntz(stamp))


def daily_sales_full(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Daily fact over all sales; writes the intermediate daily_aggregated_sales table."""
    src = Sources(spark, folder)
    store = _store(spark, "daily_sales_full", store)
    daily = daily_fact(src.lines(), src.calendar(require_weeks=False))
    return store.write_bucketed(*DAILY, daily.withColumn("bucket", day_bucket("sold_date_sk")), tag="build",
                                full=True)


def daily_sales_incremental(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF,
                            since: int | None = None, store: TableStore | None = None) -> DataFrame:
    """Two nightly runs: lines loaded before ``cutoff``, then all lines from the mark on."""
    src = Sources(spark, folder)
    store = _store(spark, "daily_sales_incremental", store)
    cal = src.calendar(require_weeks=False)
    refresh_daily(store, _loaded_before(src.lines(), cutoff), cal, tag="run1")
    return refresh_daily(store, src.lines(), cal, since=since, tag="run2")


def daily_sales_backfill(spark: SparkSession, folder: str, backfill_day: int = DEFAULT_BACKFILL_DAY,
                         cutoff: str = DEFAULT_CUTOFF, store: TableStore | None = None) -> DataFrame:
    """As the incremental refresh, but recompute from ``backfill_day`` so late lines count."""
    return daily_sales_incremental(spark, folder, cutoff=cutoff, since=backfill_day,
                                   store=_store(spark, "daily_sales_backfill", store))


def weekly_sales_inventory_full(spark: SparkSession, folder: str,
                                store: TableStore | None = None) -> DataFrame:
    """Weekly sales and stock fact over all sales; refuses a faulty calendar and writes the
    analytics weekly_sales_inventory table."""
    src = Sources(spark, folder)
    store = _store(spark, "weekly_sales_inventory_full", store)
    cal = src.calendar()
    weekly = weekly_fact_from_lines(src.lines(), src.inventory(), cal)
    return store.write_bucketed(*WEEKLY, weekly.withColumn("bucket", day_bucket("sold_wk_sk")), tag="build",
                                full=True)


def weekly_sales_inventory_incremental(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF,
                                       store: TableStore | None = None) -> DataFrame:
    """Weekly refresh after each of the two daily refreshes of the incremental example."""
    src = Sources(spark, folder)
    store = _store(spark, "weekly_sales_inventory_incremental", store)
    cal = src.calendar()
    inv = src.inventory()
    refresh_daily(store, _loaded_before(src.lines(), cutoff), cal, tag="run1")
    refresh_weekly(store, None, inv, cal, tag="run1")
    refresh_daily(store, src.lines(), cal, tag="run2")
    return refresh_weekly(store, None, inv, cal, tag="run2")


def daily_fact_drift(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Where the incrementally refreshed daily fact differs from a full rebuild: keys on one
    side only, or with a different quantity or amount (late lines the refresh missed)."""
    from shelfwise.operators.reports import fact_drift
    src = Sources(spark, folder)
    incremental = daily_sales_incremental(spark, folder, cutoff=cutoff)
    full = daily_fact(src.lines(), src.calendar(require_weeks=False))
    out = fact_drift(incremental, full, ["warehouse_sk", "item_sk", "sold_date_sk"],
                     {"qty": "daily_qty", "amt": "daily_sales_amt"})
    return out.select("warehouse_sk", "item_sk", "sold_date_sk", "qty_incremental", "qty_full",
                      "amt_incremental", "amt_full")


def weekly_fact_drift(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Where the incrementally refreshed weekly fact differs from a full rebuild."""
    from shelfwise.operators.reports import fact_drift
    src = Sources(spark, folder)
    cal = src.calendar()
    incremental = weekly_sales_inventory_incremental(spark, folder, cutoff=cutoff)
    full = weekly_fact_from_lines(src.lines(), src.inventory(), cal)
    out = fact_drift(incremental, full, ["warehouse_sk", "item_sk", "sold_wk_num", "sold_yr_num"],
                     {"qty": "sum_qty_wk", "inv": "inv_qty_wk", "flag": "low_stock_flg_wk"},
                     carry=["sold_wk_sk"])
    return out.select("warehouse_sk", "item_sk", "sold_wk_num", "sold_yr_num", "sold_wk_sk",
                      "qty_incremental", "qty_full", "flag_incremental", "flag_full")
