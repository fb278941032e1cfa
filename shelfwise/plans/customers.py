"""Customer history jobs: the type-2 snapshot table, the wide dimension and the reports
built on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import customer_dim as dim_ops
from shelfwise.operators import history as hist
from shelfwise.operators.sales import lines_with_week, with_amount
from shelfwise.plans.sources import Sources
from shelfwise.session import new_run_root
from shelfwise.sources.tables import BUCKET_DAYS, TableStore

SNAPSHOT = ("intermediate", "customer_snapshot")
DIM = ("analytics", "customer_dim")
AS_WRITTEN = ("intermediate", "customer_snapshot_as_written")

DEFAULT_MOMENT = "2002-01-03 00:00:00"

_THROUGH = "through-"


def _applied_through(store: TableStore, table=SNAPSHOT) -> dt.date | None:
    """The last extract date folded into the stored history, from its version tag."""
    cur = store.current(*table)
    if cur is None:
        return None
    tag = cur[1].removeprefix("full-").removeprefix("part-")
    if not tag.startswith(_THROUGH):
        return None
    return dt.date.fromisoformat(tag[len(_THROUGH):])


# The history is a bucketed table: open versions share one bucket, and a closed version
# sits in the 28-day bucket of its end date. Closed versions never change, so a refresh
# rewrites only the open bucket and the buckets of the days it closes versions on.
OPEN_BUCKET = -1


def _history_bucket():
    closed = F.floor(F.unix_date(F.col("end_date").cast("date")) / BUCKET_DAYS).cast("bigint")
    return F.coalesce(closed, F.lit(OPEN_BUCKET).cast("bigint"))


def _day_bucket(day: dt.date) -> int:
    return (day - dt.date(1970, 1, 1)).days // BUCKET_DAYS


def read_history(store: TableStore) -> DataFrame | None:
    """Every stored customer version."""
    return store.read_bucketed(*SNAPSHOT, hist.history_schema())


def refresh_history(store: TableStore, extracts: DataFrame) -> DataFrame:
    """Apply every extract dated after the stored history's last one, in date order, and
    commit the changed buckets as the snapshot table's next version.

    Extracts already applied are skipped, so rerunning changes nothing. All pending
    extracts are applied in one pass over the open versions (see
    ``history.apply_extracts``); closed versions are neither read nor rewritten, except
    those sharing a bucket with the versions this run closes. The pending extract dates
    are collected: one small row per day.
    """
    schema = hist.history_schema()
    through = _applied_through(store)
    pending = extracts if through is None else extracts.where(F.col("extract_date") > F.lit(through))
    days = [r[0] for r in pending.select("extract_date").distinct().collect()]
    if not days:
        current = read_history(store)
        if current is not None:
            return current
        empty = hist.apply_extracts(None, pending).withColumn("bucket", _history_bucket())
        return store.write_bucketed(*SNAPSHOT, empty, tag="empty", full=True)
    tag = f"{_THROUGH}{max(days).isoformat()}"
    open_now = store.read_bucketed(*SNAPSHOT, schema, only={OPEN_BUCKET})
    versions = hist.apply_extracts(open_now, pending).withColumn("bucket", _history_bucket())
    if open_now is None:
        return store.write_bucketed(*SNAPSHOT, versions, tag=tag, full=True)
    closing = {_day_bucket(d) for d in days}
    neighbours = store.read_bucketed(*SNAPSHOT, schema, only=closing)
    return store.write_bucketed(*SNAPSHOT, neighbours.withColumn("bucket", _history_bucket())
                                .unionByName(versions), tag=tag)


def rebuild_dim(store: TableStore, history: DataFrame, src: Sources) -> DataFrame:
    """Replace the customer dimension with every version widened by today's lookups."""
    wide = dim_ops.customer_dim(history, src.table("customer_address"), src.table("customer_demographics"),
                                src.table("household_demographics"), src.table("income_band"))
    return store.write(*DIM, wide, tag="dim")


def _history(spark: SparkSession, folder: str) -> DataFrame:
    """The history after every extract, as a lazy DataFrame."""
    return hist.apply_extracts(None, Sources(spark, folder).table("customer_extract"))


def _dim(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    return dim_ops.customer_dim(_history(spark, folder), src.table("customer_address"),
                                src.table("customer_demographics"), src.table("household_demographics"),
                                src.table("income_band"))


def customer_history_scd2(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Type-2 history from all customer extracts; writes the customer_snapshot table."""
    store = store or TableStore(spark, new_run_root(spark, "customer_history_scd2"))
    return refresh_history(store, Sources(spark, folder).table("customer_extract"))


def customer_dim_build(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Refresh the history, then replace the customer_dim table with its widened versions."""
    store = store or TableStore(spark, new_run_root(spark, "customer_dim_build"))
    src = Sources(spark, folder)
    history = refresh_history(store, src.table("customer_extract"))
    return rebuild_dim(store, history, src)


def customer_current(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's open version with its main lookup attributes."""
    return dim_ops.current_customers(_dim(spark, folder))


def customer_as_of(spark: SparkSession, folder: str, moment: str = DEFAULT_MOMENT) -> DataFrame:
    """Customer attributes as they stood at ``moment``."""
    return (hist.as_of(_history(spark, folder), dt.datetime.fromisoformat(moment))
            .select(hist.KEY, "start_date", "end_date", "c_current_addr_sk", "c_email_address",
                    "c_preferred_cust_flag", "c_last_name"))


def customer_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Per extract: rows, keys and set-aside, new, changed, unchanged and absent customers."""
    return hist.change_log(None, Sources(spark, folder).table("customer_extract"))


def customer_attribute_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per change date and attribute: how many customers changed it."""
    return hist.attribute_changes(_history(spark, folder))


def customer_lookup_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup keys referenced by versions but missing from their lookup."""
    src = Sources(spark, folder)
    return dim_ops.lookup_orphans(_history(spark, folder), src.table("customer_address"),
                                  src.table("customer_demographics"), src.table("household_demographics"),
                                  src.table("income_band"))


def customer_history_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with two open versions, overlapping versions or empty intervals."""
    return hist.validation(_history(spark, folder))


def customer_extract_check(spark: SparkSession, folder: str) -> DataFrame:
    """Customer keys with conflicting rows within one extract."""
    return hist.conflicting_keys(Sources(spark, folder).table("customer_extract"))


def weekly_sales_by_household(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly sales by the buyer's current household buying potential and income band.

    Lines are first summed per week and buyer, so the customer join sees one row per
    buyer-week; each such row is one distinct buyer of its week.
    """
    src = Sources(spark, folder)
    per_buyer = (with_amount(lines_with_week(src.lines(), src.calendar(require_weeks=False)))
                 .groupBy("yr_num", "wk_num", "bill_customer_sk")
                 .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").alias("quantity"),
                      F.sum("sales_amt").alias("sales_amt")))
    current = dim_ops.with_household(_history(spark, folder).where("end_date IS NULL"), src.table("household_demographics"),
                                     src.table("income_band")).select(
        F.col(hist.KEY).alias("bill_customer_sk"), F.col(hist.KEY).alias("buyer"),
        "hd_buy_potential", "ib_lower_bound")
    return (per_buyer.join(current, "bill_customer_sk", "left")
            .groupBy(F.col("yr_num").cast("int").alias("yr_num"), F.col("wk_num").cast("int").alias("wk_num"),
                     "hd_buy_potential", "ib_lower_bound")
            .agg(F.sum("n_lines").cast("bigint").alias("n_lines"),
                 F.sum("quantity").cast("bigint").alias("quantity"),
                 F.sum("sales_amt").cast("decimal(38,2)").alias("sales_amt"),
                 F.count("buyer").alias("buyers")))


def customer_history_as_written(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """History merged extract by extract with plain-equality merge semantics, for
    comparison with ``customer_history_scd2``: NULLs in plainly compared columns never
    match, NULL and 0 count as equal in eight numeric ones, closed versions are matched
    and re-closed, and repeated source keys are not set aside.

    Each extract's merge result is written as a table version, which also cuts the lineage
    between extracts. The extract dates are collected: one small row per day.
    """
    store = store or TableStore(spark, new_run_root(spark, "customer_history_as_written"))
    extracts = Sources(spark, folder).table("customer_extract")
    history = store.read(*AS_WRITTEN, schema=hist.history_schema())
    through = _applied_through(store, AS_WRITTEN)
    dates = [r[0] for r in extracts.select("extract_date").distinct().orderBy("extract_date").collect()]
    for day in dates:
        if through is not None and day <= through:
            continue
        merged = hist.apply_extract_as_written(history, extracts.where(F.col("extract_date") == F.lit(day)), day)
        history = store.write(*AS_WRITTEN, merged, tag=f"{_THROUGH}{day.isoformat()}")
    return history
