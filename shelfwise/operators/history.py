"""Type-2 customer history from daily customer extracts.

Each extract is the source customer table on one day. Applying it: identical rows count
once; a customer with two or more different rows in the extract is set aside (treated as
absent); a usable row equal to the customer's open version changes nothing; a differing
row closes the open version at the extract's date and opens a new one; a customer with no
open version gets one. Customers absent from an extract keep their open version, and
closed versions never change. Equality is null-safe and exact: NULL equals NULL, NULL
differs from 0, and text differs by case or spaces.

Because a usable row either matches the open version or replaces it, the open version is
always the customer's last usable row. So the versions produced by applying several
extracts in date order are the runs of identical consecutive usable rows per customer,
which a window over each customer's rows finds in one pass (``apply_extracts``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from shelfwise.functions.columns import ntz

KEY = "c_customer_sk"

# The 17 customer attributes compared between versions, in the history table's order.
ATTRIBUTES = [
    "c_salutation", "c_preferred_cust_flag", "c_first_sales_date_sk", "c_login",
    "c_current_cdemo_sk", "c_first_name", "c_current_hdemo_sk", "c_current_addr_sk",
    "c_last_name", "c_customer_id", "c_last_review_date_sk", "c_birth_month",
    "c_birth_country", "c_birth_year", "c_birth_day", "c_email_address",
    "c_first_shipto_date_sk",
]

# Column order of the history table: the 18 source columns, then validity.
HISTORY_COLUMNS = ATTRIBUTES[:3] + [KEY] + ATTRIBUTES[3:] + ["start_date", "end_date"]

# Numeric attributes that the plain-equality merge compares with NULL read as 0.
ZERO_FILLED = ["c_first_sales_date_sk", "c_current_cdemo_sk", "c_current_hdemo_sk",
               "c_last_review_date_sk", "c_birth_month", "c_birth_year", "c_birth_day",
               "c_first_shipto_date_sk"]


def history_schema() -> StructType:
    """Schema of the history table: 18 source columns, then the validity bounds."""
    text = {"c_salutation", "c_preferred_cust_flag", "c_login", "c_first_name", "c_last_name",
            "c_customer_id", "c_birth_country", "c_email_address"}
    fields = [StructField(c, StringType() if c in text else LongType()) for c in HISTORY_COLUMNS[:-2]]
    return StructType(fields + [StructField("start_date", TimestampNTZType()),
                                StructField("end_date", TimestampNTZType())])


def stamp(day) -> Column:
    """An extract date as the zone-less midnight timestamp stored in the history."""
    return ntz(day) if not isinstance(day, Column) else day.cast("timestamp_ntz")


def extract_keys(extracts: DataFrame) -> DataFrame:
    """Per extract date and customer: its lines, whether all of them are the same row
    (``single``), and that row (``row``).

    The least and greatest row of the group are equal exactly when the group holds one
    distinct row, so the check needs two running values per group rather than the set of
    its rows, however many lines a customer has.
    """
    rows = F.struct(*[F.col(c) for c in ATTRIBUTES])
    g = (extracts.groupBy("extract_date", KEY)
         .agg(F.min(rows).alias("lo"), F.max(rows).alias("hi"), F.count(F.lit(1)).alias("n_lines")))
    single = F.lit(True)
    for c in ATTRIBUTES:
        single = single & F.col(f"lo.{c}").eqNullSafe(F.col(f"hi.{c}"))
    return g.select("extract_date", KEY, "n_lines", single.alias("single"), F.col("lo").alias("row"))


def conflicting_keys(extracts: DataFrame) -> DataFrame:
    """Customers with two or more different rows within one extract, and how many."""
    distinct_rows = extracts.select("extract_date", KEY, *ATTRIBUTES).dropDuplicates()
    return (distinct_rows.groupBy("extract_date", KEY).agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1))


def usable_rows(extracts: DataFrame) -> DataFrame:
    """One row per extract date and customer that is not set aside."""
    return extract_keys(extracts).where("single").select("extract_date", KEY, "row.*")


def _version_starts(history: DataFrame | None, usable: DataFrame) -> DataFrame:
    """The open versions (as seeds) and the pending usable rows, each marked ``starts``
    when it differs from the customer's previous row in time order."""
    pending = usable.select(KEY, *ATTRIBUTES, stamp(F.col("extract_date")).alias("ts"),
                            F.lit(False).alias("seed"))
    if history is not None:
        seeds = (history.where(F.col("end_date").isNull())
                 .select(KEY, *ATTRIBUTES, F.col("start_date").alias("ts"), F.lit(True).alias("seed")))
        pending = seeds.unionByName(pending)
    w = Window.partitionBy(KEY).orderBy("ts")
    same_as_prev = F.lit(True)
    for c in ATTRIBUTES:
        same_as_prev = same_as_prev & F.col(c).eqNullSafe(F.lag(c).over(w))
    first = F.lag("ts").over(w).isNull()
    return pending.withColumn("starts", first | ~same_as_prev).withColumn("had_prev", ~first)


def apply_extracts(history: DataFrame | None, extracts: DataFrame) -> DataFrame:
    """The history after applying every extract in ``extracts`` in date order.

    Only extracts dated after every version already in ``history`` may be passed. Closed
    versions pass through untouched; open versions are closed at the first later extract
    that changes the customer; each change opens a version that lasts until the next one.
    One shuffle by customer serves the window; no loop over extracts.
    """
    marked = _version_starts(history, usable_rows(extracts)).where("starts")
    w = Window.partitionBy(KEY).orderBy("ts")
    versions = (marked.withColumn("end_date", F.lead("ts").over(w))
                .select(*[c for c in HISTORY_COLUMNS if c not in ("start_date", "end_date")],
                        F.col("ts").alias("start_date"), "end_date"))
    versions = versions.select(*HISTORY_COLUMNS)
    if history is None:
        return versions
    closed = history.where(F.col("end_date").isNotNull()).select(*HISTORY_COLUMNS)
    return closed.unionByName(versions)


def change_log(history: DataFrame | None, extracts: DataFrame) -> DataFrame:
    """Per extract date: rows, keys, set-aside, new, changed, unchanged and absent customers
    when the extracts are applied in date order to ``history``."""
    keys = extract_keys(extracts)
    per_date = keys.groupBy("extract_date").agg(
        F.sum("n_lines").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_keys"),
        F.count(F.when(~F.col("single"), 1)).alias("n_set_aside"))
    marked = _version_starts(history, usable_rows(extracts)).where(~F.col("seed"))
    kinds = marked.groupBy(F.col("ts").alias("ts")).agg(
        F.count(F.when(~F.col("had_prev"), 1)).alias("n_new"),
        F.count(F.when(F.col("had_prev") & F.col("starts"), 1)).alias("n_changed"),
        F.count(F.when(F.col("had_prev") & ~F.col("starts"), 1)).alias("n_unchanged"))
    # customers open before each extract: the seeds plus every earlier first appearance
    firsts = marked.where(~F.col("had_prev")).groupBy("ts").agg(F.count(F.lit(1)).alias("firsts"))
    dates = per_date.select("extract_date", stamp(F.col("extract_date")).alias("ts"))
    cum = Window.orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    opened = (dates.join(firsts, "ts", "left")
              .withColumn("open_before", F.coalesce(F.sum("firsts").over(cum), F.lit(0))))
    if history is not None:
        n_seed = history.where(F.col("end_date").isNull()).select(KEY).distinct().count()
        opened = opened.withColumn("open_before", F.col("open_before") + F.lit(n_seed))
    out = (per_date.join(opened.select("extract_date", "ts", "open_before"), "extract_date")
           .join(kinds, "ts", "left")
           .fillna(0, ["n_new", "n_changed", "n_unchanged"]))
    return out.select(
        "extract_date", "n_rows", "n_keys", F.col("n_set_aside").cast("bigint"),
        F.col("n_new").cast("bigint"), F.col("n_changed").cast("bigint"),
        F.col("n_unchanged").cast("bigint"),
        (F.col("open_before") - F.col("n_changed") - F.col("n_unchanged")).cast("bigint").alias("n_absent"))


def apply_extract_as_written(history: DataFrame, extract: DataFrame, as_of: dt.date) -> DataFrame:
    """One extract merged with plain-equality merge semantics, quirks kept.

    First merge: a source row with no target row equal on all 18 columns is inserted, where
    eight numeric columns compare with NULL read as 0 and the other ten with plain equality,
    so a NULL there never matches and the row is inserted on every run; closed versions
    match too. Second merge: every target row, open or closed, whose key matches a source
    row that differs in any column (plain inequality, so a change to or from NULL is not a
    difference) gets ``end_date`` = the run date.
    """
    src = extract.select(KEY, *ATTRIBUTES).alias("s")

    def eq(c: str) -> Column:
        if c in ZERO_FILLED:
            return F.coalesce(F.col(f"t.{c}"), F.lit(0)) == F.coalesce(F.col(f"s.{c}"), F.lit(0))
        return F.col(f"t.{c}") == F.col(f"s.{c}")

    match = F.col(f"t.{KEY}") == F.col(f"s.{KEY}")
    for c in ATTRIBUTES:
        match = match & eq(c)
    target = history.alias("t")
    inserted = (src.join(target, match, "left_anti")
                .select(*[F.col(f"s.{c}") for c in [KEY] + ATTRIBUTES],
                        stamp(F.lit(as_of)).alias("start_date"),
                        F.lit(None).cast("timestamp_ntz").alias("end_date"))
                .select(*HISTORY_COLUMNS))
    merged = history.select(*HISTORY_COLUMNS).unionByName(inserted)
    # A target row differs from some source row of its key in column c exactly when the
    # row's value is known and the key's known source values either disagree among
    # themselves or differ from it. So the least and greatest source value per key and
    # column decide it: bounded state per key, combined on the map side, with no list of
    # a key's rows and no pairing of rows.
    def value(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)) if c in ZERO_FILLED else F.col(c)

    bounds = extract.groupBy(KEY).agg(
        *[agg(value(c)).alias(f"_{name}_{c}") for c in ATTRIBUTES
          for name, agg in (("lo", F.min), ("hi", F.max))])
    hit = F.lit(False)
    for c in ATTRIBUTES:
        lo, hi = F.col(f"_lo_{c}"), F.col(f"_hi_{c}")
        hit = hit | F.coalesce(value(c).isNotNull() & lo.isNotNull() & ((lo != hi) | (value(c) != lo)),
                               F.lit(False))
    return (merged.join(bounds, KEY, "left")
            .withColumn("end_date", F.when(hit, stamp(F.lit(as_of))).otherwise(F.col("end_date")))
            .select(*HISTORY_COLUMNS))


def attribute_changes(history: DataFrame) -> DataFrame:
    """Per change date and attribute: customers whose new version differs from the one it
    replaced (the same customer's version ending at the new version's start)."""
    prev = history.select(KEY, F.col("end_date").alias("start_date"),
                          *[F.col(c).alias(f"prev_{c}") for c in ATTRIBUTES]).where("start_date IS NOT NULL")
    pairs = history.join(prev, [KEY, "start_date"], "inner")
    diffs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), (~F.col(c).eqNullSafe(F.col(f"prev_{c}"))).alias("d"))
        for c in ATTRIBUTES]))
    return (pairs.select(F.col("start_date").alias("change_date"), diffs.alias("x"))
            .where("x.d").groupBy("change_date", F.col("x.column_name").alias("column_name"))
            .agg(F.count(F.lit(1)).alias("n")))


def as_of(history: DataFrame, moment) -> DataFrame:
    """The version of each customer valid at ``moment`` (half-open validity)."""
    t = ntz(moment)
    return history.where((F.col("start_date") <= t)
                         & (F.col("end_date").isNull() | (t < F.col("end_date"))))


def validation(history: DataFrame) -> DataFrame:
    """Broken rules per customer: two open versions, overlapping versions, and versions
    that end on or before they start. Overlaps are found by ordering each customer's
    versions by start: a version overlaps another exactly when it starts before the latest
    end among versions ordered before it, or ends after the next one starts."""
    far = ntz(dt.datetime(9999, 12, 31))
    v = history.select(KEY, "start_date", "end_date",
                       F.coalesce("end_date", far).alias("end_or_far"))
    bad = (F.col("end_date").isNotNull() & (F.col("end_date") <= F.col("start_date")))
    good = v.where(~bad)
    w = Window.partitionBy(KEY).orderBy("start_date", "end_or_far")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    flagged = good.select(
        KEY,
        ((F.col("start_date") < F.max("end_or_far").over(before))
         | (F.lead("start_date").over(w) < F.col("end_or_far"))).alias("overlaps"))
    overlap = (flagged.where("overlaps").groupBy(KEY).agg(F.count(F.lit(1)).alias("n"))
               .select(KEY, F.lit("overlap").alias("problem"), "n"))
    two_open = (history.where(F.col("end_date").isNull()).groupBy(KEY).agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1).select(KEY, F.lit("two_open").alias("problem"), "n"))
    bad_interval = (v.where(bad).groupBy(KEY).agg(F.count(F.lit(1)).alias("n"))
                    .select(KEY, F.lit("bad_interval").alias("problem"), "n"))
    return two_open.unionByName(overlap).unionByName(bad_interval).withColumn("n", F.col("n").cast("bigint"))
