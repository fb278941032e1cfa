"""Planning jobs whose result is open in part, by the laws it must keep, and small cases worked by hand."""

import datetime as dt
import itertools
from collections import defaultdict
from decimal import Decimal

import pytest

import oracle
from shelfwise.operators import buyers, items, quality, stock_flow
from shelfwise.operators.calendar import CalendarError
from shelfwise.plans import facts, forecasts, planning, reports, sql
from shelfwise.session import new_run_root
from shelfwise.sources.tables import TableStore
from test_edge_cases import SUNDAY, calendar, inventory, lines

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_transfers_cover_what_they_can(spark, scale):
    folder = oracle.data_dir(scale)
    spare, short, given, got = (defaultdict(int) for _ in range(4))
    for week, item, place, qty in oracle.duck(folder).execute("WITH" + sql.WEEKLY + f""",
            dead AS ({sql.DEAD_STOCK_WEEKS_SQL})
            SELECT sold_wk_sk, item_sk, warehouse_sk, inv_qty_wk - sum_qty_wk FROM weekly
            WHERE warehouse_sk IN (SELECT w_warehouse_sk FROM warehouse)
            UNION ALL SELECT d_date_sk, item_sk, warehouse_sk, closing_qty FROM dead JOIN date_dim USING (yr_num, wk_num)
            WHERE day_of_wk_num = 0 AND warehouse_sk IN (SELECT w_warehouse_sk FROM warehouse)""").fetchall():
        (spare if qty > 0 else short)[week, item, place] += abs(qty)
    rows = planning.stock_transfer_plan(spark, folder).collect()
    assert rows and len({r[:4] for r in rows}) == len(rows) and all(r["qty"] >= 1 for r in rows)
    for r in rows:
        given[r["sold_wk_sk"], r["item_sk"], r["from_warehouse_sk"]] += r["qty"]
        got[r["sold_wk_sk"], r["item_sk"], r["to_warehouse_sk"]] += r["qty"]
    assert all(q <= spare[k] for k, q in given.items()) and all(q <= short[k] for k, q in got.items())

    def by_item(amounts):
        total = defaultdict(int)
        for (week, item, _), q in amounts.items():
            total[week, item] += q
        return total
    spares, shorts, moved = by_item(spare), by_item(short), by_item(given)
    assert all(moved[k] == min(spares[k], shorts[k]) for k in {*spares, *shorts})


def test_transfers_by_hand(spark):
    weekly = spark.createDataFrame([(7, 1, 1, 10, 4), (7, 1, 2, 0, 5), (7, 1, 3, 1, 6), (7, 1, 99, 0, 50), (7, 2, 1, 0, 3)],
                                   "sold_wk_sk long, item_sk long, warehouse_sk long, inv_qty_wk long, sum_qty_wk long")
    dead = spark.createDataFrame([(7, 1, 4, 2)], "sold_wk_sk long, item_sk long, warehouse_sk long, closing_qty long")
    places = spark.createDataFrame([(i,) for i in range(1, 5)], "w_warehouse_sk long")
    found = stock_flow.transfer_plan(weekly, dead, places).collect()
    assert sorted(map(tuple, found)) == [(7, 1, 1, 2, 5), (7, 1, 1, 3, 1), (7, 1, 4, 3, 2)]


def test_sales_on_the_days_of_counts(spark):
    sales = [(SUNDAY + d, 1, 1, q, "1.00", None) for d, q in [(0, 100), (1, 3), (7, 4), (7, -1), (8, 50), (14, 1), (15, 9)]]
    counts = [(SUNDAY, 1, 20, 1), (SUNDAY + 7, 1, 30, 1), (SUNDAY + 7, 1, 30, 1), (SUNDAY + 10, 1, None, 1), (SUNDAY + 14, 1, 0, 1)]
    found = stock_flow.stock_movements(lines(spark, sales[:4], sales[4:]), inventory(spark, counts), calendar(spark)).collect()
    assert sorted(map(tuple, found)) == [(1, 1, SUNDAY + 7, SUNDAY, 20, 6, 30, 16), (1, 1, SUNDAY + 14, SUNDAY + 7, 30, 51, 0, 21)]


def test_turnover_counts_weeks_without_stock(spark):
    groups = spark.createDataFrame([(1, 1, SUNDAY, 6), (1, 1, SUNDAY + 7, 4), (None, 1, SUNDAY, 99)],
                                   "warehouse_sk long, item_sk long, sold_wk_sk long, sum_qty_wk long")
    closing = spark.createDataFrame([(1, 1, 2000, 1, 10), (1, 1, 2000, 3, None)],
                                    "item_sk long, warehouse_sk long, yr_num int, wk_num int, closing_qty long")
    found = {r["wk_sk"]: tuple(r)[3:] for r in stock_flow.inventory_turnover(groups, closing, calendar(spark), weeks=3).collect()}
    assert found == {SUNDAY: (6, 1, 10.0, 0.6), SUNDAY + 14: (10, 1, 10.0, 1.0)}


def test_age_of_stock_by_hand(spark):
    days = calendar(spark).selectExpr("*", f"date_add(DATE'2000-01-02', cast(d_date_sk - {SUNDAY} as int)) AS d_date")
    # Item 1: 20 counted, 5 sold and 10 come by day 7, 8 sold and 4 come by day 14, which leaves 21. Item 2 is counted once, item 3 runs out.
    counts = [(SUNDAY, 1, 20, 1), (SUNDAY + 7, 1, 25, 1), (SUNDAY + 14, 1, 21, 1), (SUNDAY + 3, 2, 6, 1), (SUNDAY, 3, 5, 1), (SUNDAY + 7, 3, 0, 1)]
    sales = lines(spark, [(SUNDAY + 2, 1, 1, 5, "1.00", None), (SUNDAY + 9, 1, 1, 8, "1.00", None)])
    found = stock_flow.stock_age(sales, inventory(spark, counts), days).collect()
    assert sorted(map(tuple, found)) == [(1, 1, SUNDAY, 7, SUNDAY + 14, 14), (1, 1, SUNDAY + 7, 10, SUNDAY + 14, 7),
                                         (1, 1, SUNDAY + 14, 4, SUNDAY + 14, 0), (2, 1, SUNDAY + 3, 6, SUNDAY + 3, 0)]


def test_reorders_by_hand(spark):
    groups = spark.createDataFrame([(1, 1, SUNDAY, 6), (1, 1, SUNDAY + 14, 2), (1, 9, SUNDAY, 5), (None, 1, SUNDAY, 99), (1, 2, SUNDAY, -4)],
                                   "warehouse_sk long, item_sk long, sold_wk_sk long, sum_qty_wk long")
    closing = spark.createDataFrame([(1, 1, 2000, 1, SUNDAY, 3), (1, 1, 2000, 2, SUNDAY + 7, None), (2, 1, 2000, 1, SUNDAY, None)],
                                    "item_sk long, warehouse_sk long, yr_num int, wk_num int, closing_date_sk long, closing_qty long")
    found = {r["item_sk"]: tuple(r)[2:] for r in stock_flow.reorder_plan(groups, closing, calendar(spark), 2, 4, 1.0).collect()}
    # The window is the first two weeks: item 1 sold 6 and 0, so it needs 4 * 3 + 2 * 3.
    assert found == {1: (3, 3.0, 3.0, 18.0, 15), 2: (0, -2.0, 2.0, -4.0, 0)}


def test_split_orders_by_hand(spark):
    rows = [("web", 1, 1, 1, 5), ("web", 1, 2, 2, 5), ("web", 2, 1, 1, 5), ("web", 2, 1, 2, 50), ("web", 3, 1, 1, 5), ("web", 4, 1, 1, 1), ("web", 4, 3, 2, 1)]
    sales = spark.createDataFrame([(c, n, i, w, q, SUNDAY + 7, Decimal(1)) for c, n, i, w, q in rows],
                                  "channel string, order_number long, item_sk long, warehouse_sk long, quantity long, sold_date_sk long, sales_price decimal(7,2)")
    # Warehouse 3 has enough of items 1 and 2; warehouse 1 had, but not at the last count; counts of the day itself come too late.
    counts = [(SUNDAY, 1, 9, 3), (SUNDAY, 2, 5, 3), (SUNDAY, 1, 9, 1), (SUNDAY, 2, 9, 1), (SUNDAY + 6, 2, 4, 1), (SUNDAY + 7, 1, 99, 2), (SUNDAY + 6, 1, None, 3)]
    found = stock_flow.split_shipments(sales, inventory(spark, counts), calendar(spark)).collect()
    assert sorted(map(tuple, found)) == [("web", 1, 2, 2, 3), ("web", 2, 1, 2, None), ("web", 4, 2, 2, None)]


def test_sales_go_to_the_version_of_their_day(spark):
    first, second = dt.datetime(2000, 1, 5), dt.datetime(2000, 1, 8)
    history = spark.createDataFrame([(7, first, second), (7, second, None)], "c_customer_sk long, start_date timestamp_ntz, end_date timestamp_ntz")
    sales = spark.createDataFrame([(c, dt.date(2000, 1, d), 2000, 1, q, Decimal(2), None) for c, d, q in [(7, 1, 1), (7, 7, 10), (7, 8, 100), (8, 8, 5), (None, 8, 6)]],
                                  "bill_customer_sk long, d_date date, yr_num int, wk_num int, quantity long, sales_price decimal(7,2), net_profit decimal(7,2)")
    found = {r["start_date"]: (r["c_customer_sk"], r["n_lines"], r["sum_qty_wk"]) for r in buyers.sales_by_version(sales, history).collect()}
    assert found == {first: (7, 2, 11), second: (7, 1, 100), None: (None, 2, 11)}


@pytest.mark.parametrize("block", [2, 7, 200])
def test_pairs_of_a_huge_order(spark, block):
    orders = {("web", 1): range(60), ("web", 2): [3, 4], ("catalog", 1): [3, 4, 5], ("catalog", 2): [70]}
    rows = [(c, n, i, 1) for (c, n), of in orders.items() for i in of] + [("web", 2, 3, 5), ("web", 2, 9, -1), ("web", 2, 9, None)]
    found = items.items_bought_together(items.order_items(
        spark.createDataFrame(rows, "channel string, order_number long, item_sk long, quantity long")), block)
    want = defaultdict(int)
    for of in orders.values():
        for pair in itertools.combinations(of, 2):
            want[pair] += 1
    got = {(r["item_a_sk"], r["item_b_sk"]): r for r in found.collect()}
    assert {k: r["orders_both"] for k, r in got.items()} == want
    assert tuple(got[3, 4])[3:] == (3, 3, 3 * 4 / 9)


def test_more_pairs_are_listed_by_more_tasks(spark):
    found = spark.createDataFrame([("web", n, i) for n in range(20) for i in range(4)], "channel string, order_number long, item_sk long")
    pairs = items.items_bought_together(found, task_pairs=10)
    # 20 orders of 4 items have 120 pairs, and 80 items.
    assert "low#" in (plan := pairs._jdf.queryExecution().toString()) and ", 21), REPARTITION_BY_NUM" in plan
    assert {(r["orders_both"], r["lift"]) for r in pairs.collect()} == {(20, 1.0)}


@pytest.mark.parametrize("scale", SCALES)
def test_segments_hold_the_nearest_buyers(spark, scale):
    rows = planning.customer_segments(spark, oracle.data_dir(scale)).toPandas()
    features = buyers.scaled_features(spark.createDataFrame(rows)).toPandas()
    points = features[buyers.FEATURES].to_numpy()
    assert abs(points.mean(0)).max() < 1e-6 and set(features["segment"]) == {1, 2, 3, 4, 5}
    centres = features.groupby("segment")[buyers.FEATURES].mean().to_numpy()
    apart = ((points[:, None] - centres) ** 2).sum(2)
    own = apart[range(len(points)), features["segment"] - 1]
    assert (apart.min(1) < own - 1e-9).mean() <= 0.01


@pytest.mark.parametrize("different", [1, 2, 5, 9])
def test_segments_of_few_different_buyers(spark, different):
    rows = [(i, (i % different) ** 2, 1 + i % different, Decimal(-5)) for i in range(200)]
    totals = spark.createDataFrame(rows, "bill_customer_sk long, recency_days long, lines long, sales_amt decimal(38,2)")
    found = buyers.segments(buyers.scaled_features(totals))
    assert found.select("segment").distinct().count() == min(different, 5)
    assert buyers.segments(buyers.scaled_features(totals.limit(0))).count() == 0


def test_classes_of_tied_items(spark):
    amounts = [(1, 50), (2, 20), (3, 20), (4, 6), (5, 4), (6, 0), (7, -9)]
    ordered = spark.createDataFrame([(i, Decimal(a), p) for p, (i, a) in zip([0, 1, 1, 2, 2, 3, 4], amounts)],
                                    "item_sk long, sales_amt decimal(38,2), part int")
    found = {r["item_sk"]: (r["share_above"], r["abc_class"]) for r in items.abc_classes(ordered).collect()}
    assert found == {1: (0.0, "A"), 2: (0.5, "A"), 3: (0.5, "A"), 4: (0.9, "B"), 5: (0.96, "C"), 6: (1.0, "C"), 7: (1.0, "C")}
    assert [tuple(r)[2:] for r in items.abc_classes(ordered.where("sales_amt <= 0")).collect()] == [(None, "C")] * 2


def test_cohorts_start_whole(spark):
    rows = planning.customer_cohort_retention(spark, oracle.data_dir("odd")).collect()
    assert any(r["month_no"] for r in rows)
    assert all(r["buyers"] == r["cohort_buyers"] for r in rows if not r["month_no"])


def test_every_line_has_one_fate(spark):
    sales = [(SUNDAY, 1, 1, 5, "2.00", None), (SUNDAY, 1, None, 2, "1.00", None), (SUNDAY, 2, 1, 1, "1.00", None),
             (1, 1, 1, 1, "1.00", None), (SUNDAY, 1, 1, None, "1.00", None), (None, 1, 1, 1, None, None)]
    returned = [(SUNDAY + 6, 2, 1, -1, "1.00", None)]
    found = quality.line_fates(lines(spark, sales, returned), calendar(spark)).collect()
    assert sorted(map(tuple, found)) == [
        ("catalog", "cancelled_week", 1, 1, Decimal("1.00")), ("catalog", "in_weekly_fact", 2, 7, Decimal("12.00")),
        ("catalog", "incomplete", 2, 1, None), ("catalog", "no_week", 1, 1, Decimal("1.00")),
        ("web", "cancelled_week", 1, -1, Decimal("-1.00"))]


@pytest.mark.parametrize("scale", SCALES)
def test_sorted_files_follow_each_other(spark, scale):
    folder = oracle.data_dir(scale)
    store = TableStore(spark, new_run_root(spark, "test-sorted"))
    # Small files would be joined into one.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        files = planning.daily_fact_sorted_write(spark, folder, store).orderBy("file_no").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    written = store.read("intermediate", "daily_sales_sorted")
    oracle.assert_same(written, folder, sql.DAILY_SALES_FULL_SQL)

    def key(row, prefix=""):
        return tuple((row[prefix + k] is None, row[prefix + k] or 0) for k in ("warehouse_sk", "item_sk", "sold_date_sk"))
    keys = sorted(key(r) for r in written.collect())
    assert len(files) > 1 and [f["file_no"] for f in files] == list(range(1, len(files) + 1))
    assert all(key(a, "last_") < key(b, "first_") for a, b in zip(files, files[1:]))
    for f in files:
        assert f["row_count"] == sum(key(f, "first_") <= k <= key(f, "last_") for k in keys)


def test_daily_jobs_refuse_a_repeated_day(spark):
    folder = new_run_root(spark, "test-repeated-day")
    calendar(spark, extra=[(SUNDAY, 0, 1, 2000)]).write.parquet(f"{folder}/date_dim.parquet")
    sale = spark.createDataFrame([(SUNDAY, 1, 1, 1, 1, 1, Decimal(1), None, dt.datetime(2000, 1, 3))], ", ".join(
        f"{c} long" for c in ["d", "i", "o", "w", "b", "q"]) + ", p decimal(7,2), n decimal(7,2), l timestamp_ntz")
    for name, prefix in (("catalog_sales", "cs_"), ("web_sales", "ws_")):
        columns = ["sold_date_sk", "item_sk", "order_number", "warehouse_sk", "bill_customer_sk", "quantity", "sales_price", "net_profit", "loaded_at"]
        sale.toDF(*[prefix + c for c in columns]).write.parquet(f"{folder}/{name}.parquet")
    for number, job in enumerate((facts.daily_sales_full, facts.daily_sales_incremental, facts.daily_sales_backfill, planning.daily_fact_sorted_write)):
        store = TableStore(spark, f"{folder}/store-{number}")
        with pytest.raises(CalendarError, match="duplicate_day"):
            job(spark, folder, store=store)
        assert not store._fs.exists(store.root)


@pytest.mark.parametrize("job", [reports.item_year_over_year, reports.sales_line_quality, forecasts.heavy_hitter_items])
def test_sales_are_read_once(spark, job):
    found = job(spark, oracle.data_dir("sf0.001"))
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan parquet [cs_") == 1
