"""Type-2 history: the one-pass window build against a plain extract-by-extract replay,
hand-built edge cases, incremental application, and the as-written merge."""

import datetime as dt

import pandas as pd
import pytest

import oracle
from shelfwise.operators import history as hist
from shelfwise.plans import customers
from shelfwise.session import new_run_root
from shelfwise.sources.tables import TableStore

A = hist.ATTRIBUTES


def _same(a, b):
    return all((pd.isna(a[c]) and pd.isna(b[c])) or (not pd.isna(a[c]) and not pd.isna(b[c]) and a[c] == b[c])
               for c in A)


def replay(extracts: pd.DataFrame) -> list[tuple]:
    """Apply extracts one by one, exactly as the rules read, in plain Python."""
    versions = []  # dicts with start/end
    for day in sorted(extracts["extract_date"].unique()):
        as_of = dt.datetime.combine(day, dt.time())
        rows = extracts[extracts["extract_date"] == day]
        for key, grp in rows.groupby(hist.KEY):
            distinct = []
            for _, r in grp.iterrows():
                if not any(_same(r, d) for d in distinct):
                    distinct.append(r)
            if len(distinct) != 1:
                continue
            row = distinct[0]
            open_v = [v for v in versions if v[hist.KEY] == key and v["end_date"] is None]
            if open_v and _same(open_v[0], row):
                continue
            if open_v:
                open_v[0]["end_date"] = as_of
            versions.append({**{c: row[c] for c in A}, hist.KEY: key, "start_date": as_of, "end_date": None})
    return oracle.rows_of([tuple(None if pd.isna(v[c]) else v[c] for c in hist.HISTORY_COLUMNS)
                           for v in versions])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_window_build_equals_replay(spark, scale):
    folder = oracle.data_dir(scale)
    pdf = pd.read_parquet(f"{folder}/customer_extract.parquet")
    pdf["extract_date"] = pd.to_datetime(pdf["extract_date"]).dt.date
    got = oracle.spark_rows(hist.apply_extracts(None, spark.read.parquet(f"{folder}/customer_extract.parquet"))
                            .select(*hist.HISTORY_COLUMNS))
    assert got == replay(pdf)


def _extract_rows(day, key, **over):
    base = {c: None for c in A}
    base.update({"c_customer_id": f"C{key}", "c_first_name": "Ana", "c_last_name": "Diaz",
                 "c_birth_month": None, "c_current_addr_sk": 1})
    base.update(over)
    return {"extract_date": day, hist.KEY: key, **base}


def _frame(spark, rows):
    from pyspark.sql.types import DateType, StructField, StructType
    schema = StructType([StructField("extract_date", DateType()), StructField(hist.KEY, hist.history_schema()[hist.KEY].dataType)]
                        + [hist.history_schema()[c] for c in A])
    return spark.createDataFrame([tuple(r[f.name] for f in schema) for r in rows], schema)


def test_edge_cases(spark):
    d1, d2, d3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    rows = [
        _extract_rows(d1, 1), _extract_rows(d2, 1, c_birth_month=0),          # NULL -> 0 is a change
        _extract_rows(d1, 2), _extract_rows(d2, 2, c_last_name="DIAZ"),       # case is a change
        _extract_rows(d3, 2),                                                  # and back again
        _extract_rows(d1, 3), _extract_rows(d1, 3),                            # exact repeat counts once
        _extract_rows(d2, 3, c_first_name=" Ana"), _extract_rows(d2, 3),       # conflicting: set aside
        _extract_rows(d1, 4),                                                  # absent later: stays open
        _extract_rows(d2, 5), _extract_rows(d3, 5),                            # first seen on day 2
    ]
    out = hist.apply_extracts(None, _frame(spark, rows)).collect()
    by_key = {}
    for r in out:
        by_key.setdefault(r[hist.KEY], []).append((r["start_date"].date(), r["end_date"] and r["end_date"].date()))
    assert sorted(by_key[1]) == [(d1, d2), (d2, None)]
    assert sorted(by_key[2]) == [(d1, d2), (d2, d3), (d3, None)]
    assert sorted(by_key[3]) == [(d1, None)]
    assert sorted(by_key[4]) == [(d1, None)]
    assert sorted(by_key[5]) == [(d2, None)]
    log = {r["extract_date"]: r.asDict() for r in hist.change_log(None, _frame(spark, rows)).collect()}
    assert log[d2]["n_set_aside"] == 1 and log[d2]["n_new"] == 1 and log[d2]["n_changed"] == 2
    assert log[d2]["n_absent"] == 2  # key 3 (set aside) and key 4
    assert log[d1]["n_rows"] == 5 and log[d1]["n_keys"] == 4


def test_incremental_equals_full_and_rerun_changes_nothing(spark):
    folder = oracle.data_dir("odd")
    extracts = spark.read.parquet(f"{folder}/customer_extract.parquet")
    store = TableStore(spark, new_run_root(spark, "test-history"))
    days = sorted(r[0] for r in extracts.select("extract_date").distinct().collect())
    for day in days:
        customers.refresh_history(store, extracts.where(extracts.extract_date <= day))
    again = customers.refresh_history(store, extracts)
    full = hist.apply_extracts(None, extracts)
    assert oracle.spark_rows(again) == oracle.spark_rows(full.select(*again.columns))
    assert len(store.tags(*customers.SNAPSHOT)) == len(days)


def test_validation_flags_bad_histories(spark):
    t = lambda d: dt.datetime(2024, 1, d)
    rows = [(1, t(1), None), (1, t(2), None),            # two open, overlapping
            (2, t(1), t(3)), (2, t(2), t(4)),            # overlap
            (3, t(1), t(2)), (3, t(2), None),            # fine
            (4, t(3), t(3))]                             # empty interval
    df = spark.createDataFrame(rows, "c_customer_sk bigint, start_date timestamp_ntz, end_date timestamp_ntz")
    got = sorted(tuple(r) for r in hist.validation(df).collect())
    assert got == [(1, "overlap", 2), (1, "two_open", 2), (2, "overlap", 2), (4, "bad_interval", 1)]


def test_as_written_keeps_null_quirk(spark):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    # a NULL in a plainly compared column never matches, so the row is inserted every run
    rows = [_extract_rows(d1, 1, c_login=None), _extract_rows(d2, 1, c_login=None)]
    frame = _frame(spark, rows)
    h = spark.createDataFrame([], hist.history_schema())
    h = hist.apply_extract_as_written(h, frame.where(frame.extract_date == d1), d1)
    h = hist.apply_extract_as_written(h, frame.where(frame.extract_date == d2), d2)
    assert h.count() == 2
    assert h.where("end_date IS NULL").count() == 2


def _as_written_by_pairs(history, extract, as_of):
    """Brute force of the as-written merge: every source row of a key is held in a list and
    compared with each target row of that key."""
    from pyspark.sql import functions as F
    src = extract.select(hist.KEY, *A).alias("s")

    def eq(c):
        if c in hist.ZERO_FILLED:
            return F.coalesce(F.col(f"t.{c}"), F.lit(0)) == F.coalesce(F.col(f"s.{c}"), F.lit(0))
        return F.col(f"t.{c}") == F.col(f"s.{c}")

    match = F.col(f"t.{hist.KEY}") == F.col(f"s.{hist.KEY}")
    for c in A:
        match = match & eq(c)
    inserted = (src.join(history.alias("t"), match, "left_anti")
                .select(*[F.col(f"s.{c}") for c in [hist.KEY] + A], hist.stamp(F.lit(as_of)).alias("start_date"),
                        F.lit(None).cast("timestamp_ntz").alias("end_date")).select(*hist.HISTORY_COLUMNS))
    merged = history.select(*hist.HISTORY_COLUMNS).unionByName(inserted)
    by_key = extract.groupBy(hist.KEY).agg(F.collect_list(F.struct(*A)).alias("_src"))

    def differs(s):
        out = F.lit(False)
        for c in A:
            ne = (F.coalesce(F.col(c), F.lit(0)) != F.coalesce(s[c], F.lit(0))) if c in hist.ZERO_FILLED \
                else (F.col(c) != s[c])
            out = out | F.coalesce(ne, F.lit(False))
        return out

    hit = F.coalesce(F.exists("_src", differs), F.lit(False))
    return (merged.join(by_key, hist.KEY, "left")
            .withColumn("end_date", F.when(hit, hist.stamp(F.lit(as_of))).otherwise(F.col("end_date")))
            .select(*hist.HISTORY_COLUMNS))


def test_as_written_merge_equals_pairwise_brute_force(spark):
    folder = oracle.data_dir("odd")
    extracts = spark.read.parquet(f"{folder}/customer_extract.parquet")
    days = sorted(r[0] for r in extracts.select("extract_date").distinct().collect())
    fast = slow = spark.createDataFrame([], hist.history_schema())
    for day in days:
        one = extracts.where(extracts.extract_date == day)
        fast = spark.createDataFrame(hist.apply_extract_as_written(fast, one, day).collect(), hist.history_schema())
        slow = spark.createDataFrame(_as_written_by_pairs(slow, one, day).collect(), hist.history_schema())
        assert oracle.spark_rows(fast) == oracle.spark_rows(slow)


def test_refresh_leaves_old_closed_buckets_alone(spark):
    import os
    days = [dt.date(2024, 1, 1), dt.date(2024, 4, 1), dt.date(2024, 7, 1)]
    rows = [_extract_rows(d, k, c_email_address=f"{k}.{i}@example.com")  # made-up addresses
            for i, d in enumerate(days) for k in (1, 2, 3)]
    frame = _frame(spark, rows)
    store = TableStore(spark, new_run_root(spark, "test-history-buckets"))
    for d in days:
        customers.refresh_history(store, frame.where(frame.extract_date <= d))
    _, _, newest = store.current(*customers.SNAPSHOT)
    written = {int(n.split("=")[1]) for n in os.listdir(newest.replace("file:", "")) if n.startswith("bucket=")}
    assert written == {customers.OPEN_BUCKET, customers._day_bucket(days[-1])}
    history = customers.read_history(store)
    assert history.count() == 9 and history.where("end_date IS NULL").count() == 3
