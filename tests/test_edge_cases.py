"""Hand-computed cases for the daily and weekly facts, built from small made-up rows in
the week starting Sunday 2000-01-02 (day key 2451546)."""

import datetime as dt
from decimal import Decimal

import pytest

from shelfwise.operators.calendar import CalendarError, checked_calendar
from shelfwise.operators.sales import daily_fact, union_channels
from shelfwise.operators.weekly import weekly_fact, weekly_fact_all_snapshots, weekly_fact_from_lines

SUNDAY = 2451546
SALES = ("{p}sold_date_sk bigint, {p}item_sk bigint, {p}order_number bigint, {p}warehouse_sk bigint, "
         "{p}bill_customer_sk bigint, {p}quantity bigint, {p}sales_price decimal(7,2), "
         "{p}net_profit decimal(7,2), {p}loaded_at timestamp_ntz")
LOADED = dt.datetime(2000, 1, 10)


def calendar(spark, weeks=3, extra=()):
    rows = []
    for d in range(weeks * 7):
        rows.append((SUNDAY + d, d % 7, 1 + d // 7, 2000))
    rows.extend(extra)
    return spark.createDataFrame(rows, "d_date_sk bigint, day_of_wk_num int, wk_num int, yr_num int")


def lines(spark, catalog=(), web=()):
    def frame(rows, p):
        full = [(d, i, n, w, 1, q, None if price is None else Decimal(price),
                 None if profit is None else Decimal(profit), LOADED)
                for n, (d, i, w, q, price, profit) in enumerate(rows)]
        return spark.createDataFrame(full, SALES.format(p=p))
    return union_channels(frame(catalog, "cs_"), frame(web, "ws_"))


def inventory(spark, rows=()):
    return spark.createDataFrame(list(rows), "inv_date_sk bigint, inv_item_sk bigint, "
                                             "inv_quantity_on_hand bigint, inv_warehouse_sk bigint")


def weekly_row(spark, cat=(), web=(), inv=(), snapshots="last"):
    cal = calendar(spark)
    daily = daily_fact(lines(spark, cat, web), cal)
    build = weekly_fact if snapshots == "last" else weekly_fact_all_snapshots
    return [r.asDict() for r in build(daily, inventory(spark, inv), cal).collect()]


def test_two_channels_same_day(spark):
    d = daily_fact(lines(spark, [(SUNDAY, 1, 1, 3, "10.00", "5.00")], [(SUNDAY, 1, 1, 4, "2.50", None)]),
                   calendar(spark)).collect()
    assert len(d) == 1
    assert (d[0]["daily_qty"], d[0]["daily_sales_amt"], d[0]["daily_net_profit"]) == (7, 40.0, 5.0)


def test_identical_lines_and_incomplete_lines(spark):
    rows = [(SUNDAY, 1, 1, 2, "1.00", "0.10")]
    incomplete = [(SUNDAY, 2, 1, None, "1.00", None), (SUNDAY, 3, 1, 1, None, None), (None, 4, 1, 1, "1.00", None)]
    d = daily_fact(lines(spark, rows + incomplete, rows), calendar(spark)).collect()
    assert [(r["item_sk"], r["daily_qty"]) for r in d] == [(1, 4)]


def test_unknown_day_keeps_daily_row_but_no_weekly_row(spark):
    cal = calendar(spark)
    daily = daily_fact(lines(spark, [(SUNDAY - 1000, 1, 1, 5, "1.00", None)]), cal)
    d = daily.collect()
    assert len(d) == 1 and d[0]["sold_wk_num"] is None and d[0]["sold_yr_num"] is None
    assert weekly_fact(daily, inventory(spark), cal).count() == 0


def test_week_named_by_sunday(spark):
    [r] = weekly_row(spark, [(SUNDAY + 2, 1, 1, 3, "1.00", None)])
    assert r["sold_wk_sk"] == SUNDAY


@pytest.mark.parametrize("qty,stock,avg,supply,flag", [
    (14, 2, "2.000000", "0.142857", False),
    (15, 2, "2.142857", "0.133333", True),
    (128, 1, "18.285714", "0.007813", True),
    (7, None, "1.000000", "0.000000", True),
])
def test_stock_metrics(spark, qty, stock, avg, supply, flag):
    inv = [] if stock is None else [(SUNDAY + 4, 1, stock, 1)]
    [r] = weekly_row(spark, [(SUNDAY + 1, 1, 1, qty, "1.00", None)], inv=inv)
    assert r["avg_qty_dy"] == Decimal(avg)
    assert r["wks_sply"] == Decimal(supply)
    assert r["low_stock_flg_wk"] is flag
    assert r["inv_qty_wk"] == (stock or 0)


def test_net_zero_and_stock_only_give_no_row(spark):
    assert weekly_row(spark, [(SUNDAY, 1, 1, 5, "1.00", None), (SUNDAY + 1, 1, 1, -5, "1.00", None)],
                      inv=[(SUNDAY + 4, 2, 9, 1)]) == []


def test_two_snapshots(spark):
    sales = [(SUNDAY + 1, 1, 1, 7, "1.00", None)]
    inv = [(SUNDAY + 1, 1, 10, 1), (SUNDAY + 4, 1, 4, 1)]
    [last] = weekly_row(spark, sales, inv=inv)
    assert (last["sum_qty_wk"], last["inv_qty_wk"]) == (7, 4)
    [every] = weekly_row(spark, sales, inv=inv, snapshots="all")
    assert (every["sum_qty_wk"], every["inv_qty_wk"]) == (14, 14)


def test_null_stock_and_null_warehouse(spark):
    rows = weekly_row(spark, [(SUNDAY + 1, 1, 1, 3, "1.00", None), (SUNDAY + 1, 1, None, 3, "1.00", None)],
                      inv=[(SUNDAY + 4, 1, None, 1)])
    by_wh = {r["warehouse_sk"]: r for r in rows}
    assert by_wh[1]["inv_qty_wk"] == 0 and by_wh[1]["low_stock_flg_wk"]
    assert by_wh[None]["inv_qty_wk"] == 0 and by_wh[None]["low_stock_flg_wk"]


def test_lines_and_daily_paths_agree(spark):
    cal = calendar(spark)
    cat = [(SUNDAY + d % 14, 1 + d % 3, 1 + d % 2, (d % 5) - 1, "1.25", None if d % 4 else "0.50") for d in range(40)]
    inv = [(SUNDAY + 4 + 7 * w, i, 3 * i + w, wh) for w in range(2) for i in (1, 2, 3) for wh in (1, 2)]
    via_daily = weekly_fact(daily_fact(lines(spark, cat), cal), inventory(spark, inv), cal)
    direct = weekly_fact_from_lines(lines(spark, cat), inventory(spark, inv), cal)
    assert sorted(map(tuple, via_daily.collect()), key=str) == sorted(map(tuple, direct.collect()), key=str)


def test_bad_calendars_are_refused(spark):
    with pytest.raises(CalendarError):
        checked_calendar(calendar(spark, extra=[(SUNDAY, 0, 1, 2000)]))           # repeated day key
    with pytest.raises(CalendarError):
        checked_calendar(calendar(spark, extra=[(SUNDAY + 100, 0, 1, 2000)]))     # second Sunday
    with pytest.raises(CalendarError):
        checked_calendar(calendar(spark, extra=[(SUNDAY + d, d % 7, 1 + d // 7, 2000) for d in range(14)]))
    checked_calendar(calendar(spark))
