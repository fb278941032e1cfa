"""Refresh behaviour: reruns change nothing, failed writes leave the previous table, a
half-written version is ignored, and plans keep filters at the scans."""

import os

import pytest
from pyspark.sql import functions as F

import oracle
from shelfwise.operators.sales import DAILY_SCHEMA, daily_fact
from shelfwise.plans import facts, inventory
from shelfwise.plans.sources import Sources
from shelfwise.session import new_run_root
from shelfwise.sources import stock_file
from shelfwise.sources.tables import TableStore, safe_tag


def _store(spark, name):
    return TableStore(spark, new_run_root(spark, name))


def test_daily_and_weekly_rerun_change_nothing(spark):
    folder = oracle.data_dir("odd")
    store = _store(spark, "test-rerun")
    first = oracle.spark_rows(facts.weekly_sales_inventory_incremental(spark, folder, store=store))
    src = Sources(spark, folder)
    cal = src.calendar()
    daily = facts.refresh_daily(store, src.lines(), cal, tag="again")
    again = oracle.spark_rows(facts.refresh_weekly(store, daily, src.inventory(), cal, tag="again"))
    assert again == first


def test_backfill_from_before_first_sale_equals_full(spark):
    folder = oracle.data_dir("sf0.001")
    got = facts.daily_sales_backfill(spark, folder, backfill_day=0)
    src = Sources(spark, folder)
    assert oracle.spark_rows(got) == oracle.spark_rows(daily_fact(src.lines(), src.calendar(require_weeks=False)))


def test_failed_write_keeps_previous_version(spark):
    store = _store(spark, "test-failed-write")
    good = spark.range(5).withColumnRenamed("id", "k")
    store.write("raw", "t", good)
    bad = spark.range(5).withColumnRenamed("id", "k").withColumn(
        "k", F.when(F.col("k") == 3, F.raise_error(F.lit("boom"))).otherwise(F.col("k")))
    with pytest.raises(Exception):
        store.write("raw", "t", bad)
    assert sorted(r["k"] for r in store.read("raw", "t").collect()) == [0, 1, 2, 3, 4]
    assert len(store.tags("raw", "t")) == 1


def test_uncommitted_version_is_ignored(spark):
    store = _store(spark, "test-uncommitted")
    store.write("raw", "t", spark.range(3))
    base = store.table_path("raw", "t").replace("file:", "")
    half = os.path.join(base, "v000000000009-w-abcdef")
    os.makedirs(half)
    spark.range(100).write.parquet(half + "/data")  # files without the commit marker
    assert store.read("raw", "t").count() == 3


def test_stock_load_failure_keeps_previous_table(spark):
    folder = oracle.data_dir("sf0.001")
    store = _store(spark, "test-stock-fail")
    loaded = inventory.inventory_file_load(spark, folder, store)
    n = loaded.count()
    feed = Sources(spark, folder).table("inventory_feed")
    broken = feed.withColumn("line", F.when(F.col("line_no") > 0, F.raise_error(F.lit("disk gone"))))
    with pytest.raises(Exception):
        inventory.load_stock_file(store, broken, inventory.newest_files(feed, 2)[1])
    assert store.read(*inventory.STOCK).count() == n


def test_stock_line_rules(spark):
    # made-up stock file lines covering each rule
    rows = [("f", 1, "inv_date_sk, INV_ITEM_SK,inv_quantity_on_hand,inv_warehouse_sk"),
            ("f", 2, ""), ("f", 3, "   "),
            ("f", 4, " 2452250 , 1 ,649, 3\r"), ("f", 5, "2452250,2,,3"),
            ("f", 6, "2452250,4,858,1,1"), ("f", 7, "2452250,4"),
            ("f", 8, ",24,1006,1"), ("f", 9, "2452250,44,n/a,4"),
            ("f", 10, "2452250,44,+5,4"), ("f", 11, "2452250,44,99999999999999999999,4"),
            ("f", 12, "2452250,-3,7,4"), ("f", 13, "2452250,5,7,4\r\r")]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    c = stock_file.classify(df)
    reasons = {r["line_no"]: r["reason"] for r in stock_file.rejected_lines(c).collect()}
    assert reasons == {6: "field_count", 7: "field_count", 8: "null_key", 9: "not_integer",
                       10: "not_integer", 11: "not_integer", 13: "not_integer"}
    valid = sorted(tuple(r) for r in stock_file.valid_rows(c).collect())
    assert valid == [(2452250, -3, 7, 4), (2452250, 1, 649, 3), (2452250, 2, None, 3)]


def test_daily_plan_pushes_filters_and_broadcasts_calendar(spark):
    folder = oracle.data_dir("sf0.001")
    src = Sources(spark, folder)
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = daily_fact(src.lines(), src.calendar(require_weeks=False), since=2451000) \
        ._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(cs_sold_date_sk,2451000)" in plan
    assert "GreaterThanOrEqual(ws_sold_date_sk,2451000)" in plan
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "cs_order_number" not in plan  # pruned from the scan


def test_refresh_rewrites_only_buckets_from_the_mark(spark):
    folder = oracle.data_dir("sf0.001")
    store = _store(spark, "test-buckets")
    facts.daily_sales_incremental(spark, folder, store=store)
    _, tag, newest = store.current(*facts.DAILY)
    bound = int(tag.rsplit("from", 1)[1])
    written = sorted(int(d.split("=")[1]) for d in os.listdir(newest.replace("file:", "")) if d.startswith("bucket="))
    everything = sorted(store.buckets(*facts.DAILY))
    assert written and written[0] == bound // facts.BUCKET_DAYS
    assert len(written) < len(everything)


def test_stock_csv_round_trip_and_failures(spark, tmp_path):
    folder = oracle.data_dir("sf0.001")
    store = _store(spark, "test-stock-csv")
    inv = spark.read.parquet(f"{folder}/inventory.parquet")
    good = str(tmp_path / "good")
    inv.write.csv(good)
    loaded = stock_file.load_stock_csv(store, good)
    assert oracle.spark_rows(loaded) == oracle.spark_rows(inv)
    # made-up malformed extract: a text quantity
    bad = tmp_path / "bad.csv"
    bad.write_text("2452250,1,5,3\n2452250,2,n/a,3\n")
    with pytest.raises(Exception):
        stock_file.load_stock_csv(store, str(bad))
    missing_key = tmp_path / "missing.csv"
    missing_key.write_text("2452250,1,5,3\n,2,4,3\n")
    with pytest.raises(Exception):
        stock_file.load_stock_csv(store, str(missing_key))
    assert oracle.spark_rows(store.read(*inventory.STOCK)) == oracle.spark_rows(inv)


def test_declare_tables_creates_typed_empty_tables(spark):
    store = _store(spark, "test-declare")
    created = inventory.declare_tables(store)
    assert len(created) == 5
    assert inventory.declare_tables(store) == []
    assert store.read_bucketed(*facts.DAILY, DAILY_SCHEMA).count() == 0
    assert len(store.read("analytics", "customer_dim").columns) == 45


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_weekly_fact_plan_shape(spark):
    from shelfwise.operators.weekly import weekly_fact_from_lines
    # the plan as planned for large inputs: no runtime re-planning, no size-based broadcast
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        src = Sources(spark, oracle.data_dir("sf0.001"))
        plan = _plan(weekly_fact_from_lines(src.lines(), src.inventory(), src.calendar()))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # one shuffle for the weekly sales sums, one for closing stock; the join reuses both
    assert plan.count("Exchange hashpartitioning") == 2
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
    assert "SortAggregate" not in plan and "ObjectHashAggregate" not in plan


def test_top_k_uses_partial_window_limit(spark):
    from shelfwise.plans import reports
    plan = _plan(reports.top_bottom_items(spark, oracle.data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_no_python_evaluation_in_jobs(spark):
    from shelfwise.plans import customers, reports
    folder = oracle.data_dir("sf0.001")
    for job in (customers.customer_current, customers.customer_change_log, reports.sales_line_quality,
                reports.item_week_supply, reports.low_stock_streaks):
        plan = _plan(job(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_each_version_lists_the_live_buckets(spark):
    store = _store(spark, "test-live-buckets")
    schema = "k bigint, v string"

    def write(keys, value, **how):
        rows = spark.createDataFrame([(k, value) for k in keys], schema)
        store.write_bucketed("raw", "t", rows.withColumn("bucket", (rows.k / 10).cast("bigint")), tag=value, **how)
        return {r["k"]: r["v"] for r in store.read_bucketed("raw", "t", rows.schema).collect()}
    write([1, 11, 21, 31], "a", full=True)
    assert write([11], "b") == {1: "a", 11: "b", 21: "a", 31: "a"}
    assert write([22], "c", replaces_from=2) == {1: "a", 11: "b", 22: "c"}
    looked = []
    children, store._fs.children = store._fs.children, lambda path: looked.append(path) or children(path)
    assert len(store.buckets("raw", "t")) == 3
    assert len(looked) == 1  # the names of the versions, and no version's folders
    # A run that stopped before it listed its buckets leaves the table readable.
    newest, exists = store.current("raw", "t")[2], store._fs.exists
    store._fs.exists = lambda path: path != f"{newest}/_live-buckets" and exists(path)
    assert len(store.buckets("raw", "t")) == 3
