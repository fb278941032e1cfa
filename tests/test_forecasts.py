"""Approximate reports against exact counts, and forecasts against brute-force
recurrences and a held-out naive baseline."""

import math

import pytest

import oracle
from shelfwise.plans import forecasts, sql

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_buyers_within_tolerance(spark, scale):
    folder = oracle.data_dir(scale)
    got = {(r["yr_num"], r["wk_num"], r["channel"]): (r["buyers"], r["lines"])
           for r in forecasts.approx_weekly_buyers(spark, folder).collect()}
    exact = oracle.duck(folder).execute("WITH" + sql.LINES + """
        SELECT yr_num, wk_num, channel, COUNT(DISTINCT bill_customer_sk), COUNT(*)
        FROM kept_wk WHERE bill_customer_sk IS NOT NULL GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    close = 0
    for yr, wk, ch, buyers, lines in exact:
        est, n = got[(yr, wk, ch)]
        assert n == lines
        assert abs(est - buyers) <= 0.10 * buyers
        close += abs(est - buyers) <= 0.05 * buyers
    assert close >= 0.95 * len(exact)


@pytest.mark.parametrize("scale", SCALES)
def test_supply_quantiles_positions(spark, scale):
    folder = oracle.data_dir(scale)
    values = {}
    for wk, v in oracle.duck(folder).execute("WITH" + sql.WEEKLY + " SELECT sold_wk_sk, wks_sply FROM weekly").fetchall():
        values.setdefault(wk, []).append(v)
    got = forecasts.approx_supply_quantiles(spark, folder).collect()
    assert len(got) == len(values)
    for r in got:
        vals = sorted(values[r["sold_wk_sk"]])
        n = len(vals)
        assert r["n_rows"] == n
        slack = math.ceil(0.01 * n)
        for p, est in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(p * n)
            window = vals[max(0, target - 1 - slack): target + slack]
            assert est in window


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_hitters_exact(spark, scale):
    folder = oracle.data_dir(scale)
    got = {(r["channel"], r["item_sk"]): r["lines"] for r in forecasts.heavy_hitter_items(spark, folder).collect()}
    rows = oracle.duck(folder).execute("WITH" + sql.LINES + """,
        per AS (SELECT channel, item_sk, COUNT(*) AS c, SUM(COUNT(*)) OVER (PARTITION BY channel) AS n
                FROM lines GROUP BY channel, item_sk)
        SELECT channel, item_sk, c, n FROM per""").fetchall()
    for ch, item, c, n in rows:
        if c >= 0.01 * n:
            assert abs(got[(ch, item)] - c) <= 0.001 * n
        elif c < 0.009 * n:
            assert (ch, item) not in got


def _series(folder):
    out = {}
    q = "WITH" + sql.WEEKLY + """
        SELECT item_sk, sold_wk_sk, SUM(qty) FROM weekly_groups GROUP BY item_sk, sold_wk_sk"""
    for item, wk, qty in oracle.duck(folder).execute(q).fetchall():
        out.setdefault(item, {})[wk] = float(qty)
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_smoothing_matches_recurrence(spark, scale):
    folder = oracle.data_dir(scale)
    series = _series(folder)
    last = max(wk for s in series.values() for wk in s)
    got = {r["item_sk"]: r for r in forecasts.demand_smoothing_forecast(spark, folder).collect()}
    assert set(got) == set(series)
    for item, s in series.items():
        wk, level, weeks = min(s), None, 0
        while wk <= last:
            q = s.get(wk, 0.0)
            level = q if level is None else 0.3 * q + 0.7 * level
            weeks += 1
            wk += 7
        r = got[item]
        assert r["weeks"] == weeks and r["last_wk_sk"] == last
        assert math.isclose(r["forecast"], level, rel_tol=1e-9, abs_tol=1e-6)


def test_weeks_to_stockout(spark):
    folder = oracle.data_dir("odd")
    fc = {r["item_sk"]: r for r in forecasts.demand_smoothing_forecast(spark, folder).collect()}
    stock = dict(oracle.duck(folder).execute("WITH" + sql.CLOSING + """
        SELECT c.item_sk, SUM(COALESCE(c.closing_qty, 0)) FROM closing c
        JOIN date_dim s ON s.day_of_wk_num = 0 AND s.yr_num = c.yr_num AND s.wk_num = c.wk_num
        WHERE s.d_date_sk = (SELECT MAX(sold_wk_sk) FROM (""" + "WITH" + sql.WEEKLY.replace("\n", "\n ") +
        " SELECT sold_wk_sk FROM weekly_groups)) GROUP BY c.item_sk").fetchall())
    for r in forecasts.weeks_to_stockout(spark, folder).collect():
        f = fc[r["item_sk"]]["forecast"]
        assert r["stock"] == stock.get(r["item_sk"], 0)
        if f > 0:
            assert math.isclose(r["weeks_left"], r["stock"] / f, rel_tol=1e-9)
        else:
            assert r["weeks_left"] is None


def test_demand_model_beats_previous_week(spark):
    folder = oracle.data_dir("sf0.01")
    pred = {(r[0], r[1], r[2]): r[3] for r in forecasts.weekly_demand_model(spark, folder).collect()}
    rows = oracle.duck(folder).execute("WITH" + sql.WEEKLY + """,
        f AS (SELECT * FROM weekly WHERE warehouse_sk IS NOT NULL),
        h AS (SELECT MIN(sold_wk_sk) AS s FROM (SELECT DISTINCT sold_wk_sk FROM f ORDER BY sold_wk_sk DESC LIMIT 8))
        SELECT a.warehouse_sk, a.item_sk, a.sold_wk_sk, a.sum_qty_wk, COALESCE(b.sum_qty_wk, 0)
        FROM f a LEFT JOIN f b ON b.warehouse_sk = a.warehouse_sk AND b.item_sk = a.item_sk
                              AND b.sold_wk_sk = a.sold_wk_sk - 7
        WHERE a.sold_wk_sk >= (SELECT s FROM h)""").fetchall()
    assert len(rows) == len(pred)
    model_err = sum(abs(pred[(w, i, k)] - q) for w, i, k, q, _ in rows) / len(rows)
    naive_err = sum(abs(prev - q) for _, _, _, q, prev in rows) / len(rows)
    assert all(v >= 0 for v in pred.values())
    assert model_err <= naive_err
