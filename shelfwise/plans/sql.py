"""Reference SQL (DuckDB dialect) stating what each report returns.

The tests run these over the same source tables, registered as views under their own
names, and compare them with the Spark jobs. The common steps are written once as
common-table-expression fragments and combined per query.
"""

# Sales lines of both channels in one shape, every row kept.
LINES = """
lines AS (
    SELECT 'catalog' AS channel, cs_warehouse_sk AS warehouse_sk, cs_item_sk AS item_sk,
           cs_sold_date_sk AS sold_date_sk, cs_order_number AS order_number,
           cs_bill_customer_sk AS bill_customer_sk, cs_quantity AS quantity,
           cs_sales_price AS sales_price, cs_net_profit AS net_profit, cs_loaded_at AS loaded_at
    FROM catalog_sales
    UNION ALL
    SELECT 'web', ws_warehouse_sk, ws_item_sk, ws_sold_date_sk, ws_order_number,
           ws_bill_customer_sk, ws_quantity, ws_sales_price, ws_net_profit, ws_loaded_at
    FROM web_sales
),
kept AS (
    SELECT *, sales_price * quantity AS sales_amt FROM lines
    WHERE sold_date_sk IS NOT NULL AND quantity IS NOT NULL AND sales_price IS NOT NULL
),
kept_wk AS (
    SELECT k.*, d.yr_num, d.wk_num, d.d_date FROM kept k JOIN date_dim d ON k.sold_date_sk = d.d_date_sk
)"""

# The daily fact.
DAILY = LINES + """,
daily_groups AS (
    SELECT warehouse_sk, item_sk, sold_date_sk, SUM(quantity) AS qty, SUM(sales_amt) AS amt,
           SUM(net_profit) AS profit
    FROM kept GROUP BY warehouse_sk, item_sk, sold_date_sk
),
daily AS (
    SELECT g.warehouse_sk, g.item_sk, g.sold_date_sk,
           CAST(d.wk_num AS BIGINT) AS sold_wk_num, CAST(d.yr_num AS BIGINT) AS sold_yr_num,
           CAST(g.qty AS BIGINT) AS daily_qty, CAST(g.amt AS DOUBLE) AS daily_sales_amt,
           CAST(g.profit AS DOUBLE) AS daily_net_profit, g.amt AS amt_exact, g.profit AS profit_exact
    FROM daily_groups g LEFT JOIN date_dim d ON g.sold_date_sk = d.d_date_sk
)"""

# Closing stock: the last snapshot of each item, warehouse and week.


def _closing_from(source: str, name: str = "closing") -> str:
    return f"""
{name}_snaps AS (
    SELECT i.inv_item_sk AS item_sk, i.inv_warehouse_sk AS warehouse_sk, d.yr_num, d.wk_num,
           i.inv_date_sk, i.inv_quantity_on_hand AS qty,
           ROW_NUMBER() OVER (PARTITION BY i.inv_item_sk, i.inv_warehouse_sk, d.yr_num, d.wk_num
                              ORDER BY i.inv_date_sk DESC) AS rn,
           COUNT(DISTINCT i.inv_date_sk) OVER (PARTITION BY i.inv_item_sk, i.inv_warehouse_sk,
                                               d.yr_num, d.wk_num) AS snapshots
    FROM {source} i JOIN date_dim d ON i.inv_date_sk = d.d_date_sk
),
{name} AS (
    SELECT item_sk, warehouse_sk, CAST(yr_num AS INT) AS yr_num, CAST(wk_num AS INT) AS wk_num,
           inv_date_sk AS closing_date_sk, qty AS closing_qty, CAST(snapshots AS BIGINT) AS snapshots
    FROM {name}_snaps WHERE rn = 1
)"""


CLOSING = _closing_from("inventory")

# Weekly groups before the positive filter, and the weekly fact.
WEEKLY = DAILY + "," + CLOSING + """,
weekly_groups AS (
    SELECT g.warehouse_sk, g.item_sk, s.d_date_sk AS sold_wk_sk, g.sold_wk_num, g.sold_yr_num,
           g.qty, g.amt, g.profit
    FROM (SELECT warehouse_sk, item_sk, sold_wk_num, sold_yr_num, SUM(daily_qty) AS qty,
                 SUM(amt_exact) AS amt, SUM(profit_exact) AS profit
          FROM daily WHERE sold_wk_num IS NOT NULL
          GROUP BY warehouse_sk, item_sk, sold_wk_num, sold_yr_num) g
    JOIN date_dim s ON s.day_of_wk_num = 0 AND s.yr_num = g.sold_yr_num AND s.wk_num = g.sold_wk_num
),
weekly_joined AS (
    SELECT w.warehouse_sk, w.item_sk, w.sold_wk_sk, w.sold_wk_num, w.sold_yr_num,
           CAST(w.qty AS BIGINT) AS sum_qty_wk, CAST(w.amt AS DOUBLE) AS sum_amt_wk,
           CAST(w.profit AS DOUBLE) AS sum_profit_wk, w.amt AS amt_exact,
           CAST(COALESCE(c.closing_qty, 0) AS BIGINT) AS inv_qty_wk
    FROM weekly_groups w
    LEFT JOIN closing c ON c.item_sk = w.item_sk AND c.warehouse_sk = w.warehouse_sk
                       AND c.yr_num = w.sold_yr_num AND c.wk_num = w.sold_wk_num
    WHERE w.qty > 0
),
weekly AS (
    SELECT warehouse_sk, item_sk, sold_wk_sk, sold_wk_num, sold_yr_num, sum_qty_wk, sum_amt_wk,
           sum_profit_wk,
           CAST((2 * CAST(sum_qty_wk AS HUGEINT) * 1000000 + 7) // 14 AS DECIMAL(38,0))
               * CAST(0.000001 AS DECIMAL(38,6)) AS avg_qty_dy,
           inv_qty_wk,
           CAST((2 * CAST(inv_qty_wk AS HUGEINT) * 1000000 + sum_qty_wk) // (2 * sum_qty_wk) AS DECIMAL(38,0))
               * CAST(0.000001 AS DECIMAL(38,6)) AS wks_sply,
           sum_qty_wk > 7 * inv_qty_wk AS low_stock_flg_wk,
           amt_exact
    FROM weekly_joined
)"""

WEEKLY_COLUMNS = """warehouse_sk, item_sk, sold_wk_sk, sold_wk_num, sold_yr_num, sum_qty_wk, sum_amt_wk,
       sum_profit_wk, avg_qty_dy, inv_qty_wk, wks_sply, low_stock_flg_wk"""

DAILY_SALES_FULL_SQL = "WITH" + DAILY + """
SELECT warehouse_sk, item_sk, sold_date_sk, sold_wk_num, sold_yr_num, daily_qty, daily_sales_amt,
       daily_net_profit
FROM daily"""

WEEKLY_SALES_INVENTORY_FULL_SQL = "WITH" + WEEKLY + f"\nSELECT {WEEKLY_COLUMNS} FROM weekly"

CLOSING_STOCK_WEEKLY_SQL = "WITH" + CLOSING + "\nSELECT * FROM closing"

CHANNEL_SALES_UNION_SQL = "WITH" + LINES + """
SELECT channel, warehouse_sk, item_sk, sold_date_sk, quantity,
       CAST(sales_price * quantity AS DECIMAL(28,2)) AS sales_amt, net_profit
FROM lines"""

CALENDAR_CHECK_SQL = """
SELECT 'duplicate_day' AS problem, d_date_sk, CAST(NULL AS INT) AS yr_num, CAST(NULL AS INT) AS wk_num,
       CAST(COUNT(*) AS BIGINT) AS n
FROM date_dim GROUP BY d_date_sk HAVING COUNT(*) > 1
UNION ALL
SELECT 'week_start', CAST(NULL AS BIGINT), CAST(yr_num AS INT), CAST(wk_num AS INT),
       CAST(COUNT(*) FILTER (WHERE day_of_wk_num = 0) AS BIGINT)
FROM date_dim GROUP BY yr_num, wk_num HAVING COUNT(*) FILTER (WHERE day_of_wk_num = 0) <> 1"""

LOW_STOCK_ITEMS_SQL = "WITH" + WEEKLY + """
SELECT w.warehouse_sk, w.item_sk, w.sold_wk_sk, w.sold_wk_num, w.sold_yr_num, w.sum_qty_wk,
       w.inv_qty_wk, h.w_warehouse_name, i.i_product_name
FROM weekly w
LEFT JOIN item i ON i.i_item_sk = w.item_sk
LEFT JOIN warehouse h ON h.w_warehouse_sk = w.warehouse_sk
WHERE w.low_stock_flg_wk"""

WEEKLY_SALES_INVENTORY_AS_WRITTEN_SQL = "WITH" + DAILY + """,
wg AS (
    SELECT g.warehouse_sk, g.item_sk, s.d_date_sk AS sold_wk_sk, g.sold_wk_num, g.sold_yr_num,
           g.qty, g.amt, g.profit
    FROM (SELECT warehouse_sk, item_sk, sold_wk_num, sold_yr_num, SUM(daily_qty) AS qty,
                 SUM(amt_exact) AS amt, SUM(profit_exact) AS profit
          FROM daily WHERE sold_wk_num IS NOT NULL
          GROUP BY warehouse_sk, item_sk, sold_wk_num, sold_yr_num) g
    JOIN date_dim s ON s.day_of_wk_num = 0 AND s.yr_num = g.sold_yr_num AND s.wk_num = g.sold_wk_num
),
inv AS (
    SELECT i.inv_item_sk, i.inv_warehouse_sk, d.yr_num, d.wk_num, i.inv_quantity_on_hand
    FROM inventory i JOIN date_dim d ON i.inv_date_sk = d.d_date_sk
),
j AS (
    SELECT wg.warehouse_sk, wg.item_sk, wg.sold_wk_sk, wg.sold_wk_num, wg.sold_yr_num,
           SUM(wg.qty) AS qty, SUM(wg.amt) AS amt, SUM(wg.profit) AS profit,
           SUM(COALESCE(inv.inv_quantity_on_hand, 0)) AS stock
    FROM wg LEFT JOIN inv ON inv.inv_item_sk = wg.item_sk AND inv.inv_warehouse_sk = wg.warehouse_sk
                         AND inv.yr_num = wg.sold_yr_num AND inv.wk_num = wg.sold_wk_num
    GROUP BY wg.warehouse_sk, wg.item_sk, wg.sold_wk_sk, wg.sold_wk_num, wg.sold_yr_num
    HAVING SUM(wg.qty) > 0
)
SELECT warehouse_sk, item_sk, sold_wk_sk, sold_wk_num, sold_yr_num, CAST(qty AS BIGINT) AS sum_qty_wk,
       CAST(amt AS DOUBLE) AS sum_amt_wk, CAST(profit AS DOUBLE) AS sum_profit_wk,
       CAST((2 * CAST(qty AS HUGEINT) * 1000000 + 7) // 14 AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(38,6)) AS avg_qty_dy,
       CAST(stock AS BIGINT) AS inv_qty_wk,
       CAST((2 * CAST(stock AS HUGEINT) * 1000000 + qty) // (2 * qty) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(38,6)) AS wks_sply,
       qty > 7 * stock AS low_stock_flg_wk
FROM j"""

ITEM_WEEK_SUPPLY_BODY = WEEKLY + """,
supply_sales AS (
    SELECT item_sk, sold_wk_sk, sold_wk_num, sold_yr_num, SUM(qty) AS qty, SUM(amt) AS amt
    FROM weekly_groups GROUP BY item_sk, sold_wk_sk, sold_wk_num, sold_yr_num
),
supply_stock AS (
    SELECT item_sk, yr_num, wk_num, SUM(COALESCE(closing_qty, 0)) AS stock
    FROM closing GROUP BY item_sk, yr_num, wk_num
),
supply AS (
    SELECT s.item_sk, s.sold_wk_sk, s.sold_wk_num, s.sold_yr_num, CAST(s.qty AS BIGINT) AS sum_qty_wk,
           CAST(s.amt AS DOUBLE) AS sum_amt_wk,
           CAST((2 * CAST(s.qty AS HUGEINT) * 1000000 + 7) // 14 AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(38,6)) AS avg_qty_dy,
           CAST(COALESCE(t.stock, 0) AS BIGINT) AS inv_on_hand_qty_wk,
           CAST((2 * CAST(COALESCE(t.stock, 0) AS HUGEINT) * 1000000 + s.qty) // (2 * s.qty) AS DECIMAL(38,0))
               * CAST(0.000001 AS DECIMAL(38,6)) AS wks_sply,
           s.qty > 7 * COALESCE(t.stock, 0) AS low_stock_flg_wk
    FROM supply_sales s
    LEFT JOIN supply_stock t ON t.item_sk = s.item_sk AND t.yr_num = s.sold_yr_num AND t.wk_num = s.sold_wk_num
    WHERE s.qty > 0
)"""

ITEM_WEEK_SUPPLY_SQL = "WITH" + ITEM_WEEK_SUPPLY_BODY + "\nSELECT * FROM supply"

LOW_SUPPLY_ITEMS_SQL = "WITH" + ITEM_WEEK_SUPPLY_BODY + """
SELECT s.item_sk, s.sold_wk_sk, s.sum_qty_wk, s.inv_on_hand_qty_wk, s.wks_sply, i.i_product_name
FROM supply s LEFT JOIN item i ON i.i_item_sk = s.item_sk
WHERE s.wks_sply < 1"""

TOP_BOTTOM_ITEMS_SQL = "WITH" + WEEKLY + """,
per_item AS (
    SELECT sold_wk_sk, item_sk, CAST(SUM(sum_qty_wk) AS BIGINT) AS sum_qty,
           CAST(SUM(amt_exact) AS DECIMAL(38,2)) AS sum_amt
    FROM weekly GROUP BY sold_wk_sk, item_sk
),
ranked AS (
    SELECT sold_wk_sk, 'amount' AS measure, 'top' AS direction, item_sk, sum_qty, sum_amt,
           RANK() OVER (PARTITION BY sold_wk_sk ORDER BY sum_amt DESC) AS rank FROM per_item
    UNION ALL
    SELECT sold_wk_sk, 'amount', 'bottom', item_sk, sum_qty, sum_amt,
           RANK() OVER (PARTITION BY sold_wk_sk ORDER BY sum_amt ASC) FROM per_item
    UNION ALL
    SELECT sold_wk_sk, 'quantity', 'top', item_sk, sum_qty, sum_amt,
           RANK() OVER (PARTITION BY sold_wk_sk ORDER BY sum_qty DESC) FROM per_item
    UNION ALL
    SELECT sold_wk_sk, 'quantity', 'bottom', item_sk, sum_qty, sum_amt,
           RANK() OVER (PARTITION BY sold_wk_sk ORDER BY sum_qty ASC) FROM per_item
)
SELECT r.sold_wk_sk, r.measure, r.direction, r.item_sk, CAST(r.rank AS INT) AS rank, r.sum_qty,
       r.sum_amt, i.i_product_name
FROM ranked r LEFT JOIN item i ON i.i_item_sk = r.item_sk
WHERE r.rank <= 5"""

LOW_STOCK_STREAKS_SQL = "WITH" + WEEKLY + """,
flagged AS (
    SELECT warehouse_sk, item_sk, sold_wk_sk, sum_qty_wk,
           sold_wk_sk - 7 * ROW_NUMBER() OVER (PARTITION BY warehouse_sk, item_sk ORDER BY sold_wk_sk) AS run
    FROM weekly WHERE warehouse_sk IS NOT NULL AND low_stock_flg_wk
)
SELECT warehouse_sk, item_sk, MIN(sold_wk_sk) AS first_wk_sk, MAX(sold_wk_sk) AS last_wk_sk,
       CAST(COUNT(*) AS INT) AS weeks, CAST(SUM(sum_qty_wk) AS BIGINT) AS total_qty
FROM flagged GROUP BY warehouse_sk, item_sk, run HAVING COUNT(*) >= 3"""

WAREHOUSE_WEEKLY_SUMMARY_SQL = "WITH" + WEEKLY + """
SELECT warehouse_sk, sold_wk_sk, COUNT(*) AS items,
       COUNT(*) FILTER (WHERE low_stock_flg_wk) AS flagged_items,
       CAST(SUM(sum_qty_wk) AS BIGINT) AS sum_qty, CAST(SUM(amt_exact) AS DOUBLE) AS sum_amt,
       CAST(SUM(inv_qty_wk) AS BIGINT) AS stock
FROM weekly GROUP BY warehouse_sk, sold_wk_sk"""

CATEGORY_WEEKLY_SALES_SQL = "WITH" + LINES + """,
per_cat AS (
    SELECT k.yr_num, k.wk_num, i.i_category, COUNT(DISTINCT k.item_sk) AS items,
           CAST(SUM(k.quantity) AS BIGINT) AS sum_qty, CAST(SUM(k.sales_amt) AS DECIMAL(38,2)) AS sum_amt
    FROM kept_wk k LEFT JOIN item i ON i.i_item_sk = k.item_sk
    GROUP BY k.yr_num, k.wk_num, i.i_category
)
SELECT CAST(yr_num AS INT) AS yr_num, CAST(wk_num AS INT) AS wk_num, i_category, items, sum_qty, sum_amt,
       CAST(RANK() OVER (PARTITION BY yr_num, wk_num ORDER BY sum_amt DESC) AS INT) AS rank_amt
FROM per_cat"""

CHANNEL_WEEKLY_SPLIT_SQL = "WITH" + LINES + """
SELECT CAST(yr_num AS INT) AS yr_num, CAST(wk_num AS INT) AS wk_num, channel, COUNT(*) AS lines,
       CAST(SUM(quantity) AS BIGINT) AS quantity, CAST(SUM(sales_amt) AS DECIMAL(38,2)) AS sales_amt,
       CAST(SUM(net_profit) AS DECIMAL(38,2)) AS net_profit
FROM kept_wk GROUP BY yr_num, wk_num, channel"""

DEAD_STOCK_WEEKS_SQL = "WITH" + LINES + "," + CLOSING + """
SELECT c.item_sk, c.warehouse_sk, c.yr_num, c.wk_num, c.closing_qty
FROM closing c
WHERE c.closing_qty > 0 AND NOT EXISTS (
    SELECT 1 FROM kept_wk k WHERE k.item_sk = c.item_sk AND k.warehouse_sk = c.warehouse_sk
                              AND k.yr_num = c.yr_num AND k.wk_num = c.wk_num)"""

SALES_WITHOUT_STOCK_SQL = "WITH" + WEEKLY + """
SELECT w.warehouse_sk, w.item_sk, w.sold_wk_sk, w.sum_qty_wk, w.low_stock_flg_wk
FROM weekly w
WHERE NOT EXISTS (SELECT 1 FROM closing c WHERE c.item_sk = w.item_sk AND c.warehouse_sk = w.warehouse_sk
                                            AND c.yr_num = w.sold_yr_num AND c.wk_num = w.sold_wk_num)"""

ITEM_YEAR_OVER_YEAR_SQL = "WITH" + DAILY + """,
q AS (
    SELECT item_sk, sold_yr_num, sold_wk_num, CAST(SUM(daily_qty) AS BIGINT) AS qty
    FROM daily WHERE sold_wk_num IS NOT NULL GROUP BY item_sk, sold_yr_num, sold_wk_num
)
SELECT a.item_sk, a.sold_yr_num, a.sold_wk_num, a.qty, COALESCE(b.qty, 0) AS prev_qty,
       a.qty - COALESCE(b.qty, 0) AS change
FROM q a LEFT JOIN q b ON b.item_sk = a.item_sk AND b.sold_yr_num = a.sold_yr_num - 1
                      AND b.sold_wk_num = a.sold_wk_num"""

RETURNS_WEEKLY_SQL = "WITH" + LINES + """
SELECT item_sk, CAST(yr_num AS INT) AS yr_num, CAST(wk_num AS INT) AS wk_num,
       CAST(COALESCE(SUM(quantity) FILTER (WHERE quantity > 0), 0) AS BIGINT) AS sold_qty,
       CAST(COALESCE(SUM(-quantity) FILTER (WHERE quantity < 0), 0) AS BIGINT) AS returned_qty,
       CAST(COALESCE(SUM(quantity) FILTER (WHERE quantity > 0), 0)
            - COALESCE(SUM(-quantity) FILTER (WHERE quantity < 0), 0) AS BIGINT) AS net_qty,
       COUNT(*) FILTER (WHERE quantity < 0) AS return_lines
FROM kept_wk GROUP BY item_sk, yr_num, wk_num"""

ITEM_ROLLING_DEMAND_SQL = "WITH" + WEEKLY + """
SELECT a.warehouse_sk, a.item_sk, a.sold_wk_sk, CAST(SUM(b.sum_qty_wk) AS BIGINT) AS qty_4wk,
       CAST(COUNT(*) AS INT) AS weeks_present, CAST(SUM(b.amt_exact) AS DOUBLE) AS amt_4wk
FROM weekly a JOIN weekly b ON b.warehouse_sk = a.warehouse_sk AND b.item_sk = a.item_sk
                           AND b.sold_wk_sk BETWEEN a.sold_wk_sk - 21 AND a.sold_wk_sk
GROUP BY a.warehouse_sk, a.item_sk, a.sold_wk_sk"""

LOW_STOCK_BY_CATEGORY_SQL = "WITH" + WEEKLY + """
SELECT w.sold_wk_sk, i.i_category, COUNT(*) AS fact_rows,
       COUNT(*) FILTER (WHERE w.low_stock_flg_wk) AS flagged_rows,
       COUNT(DISTINCT w.item_sk) FILTER (WHERE w.low_stock_flg_wk) AS flagged_items,
       CAST(COALESCE(SUM(w.sum_qty_wk) FILTER (WHERE w.low_stock_flg_wk), 0) AS BIGINT) AS flagged_qty
FROM weekly w LEFT JOIN item i ON i.i_item_sk = w.item_sk
GROUP BY w.sold_wk_sk, i.i_category"""

FACT_HIGH_WATER_MARKS_SQL = "WITH" + WEEKLY + """
SELECT 'daily_aggregated_sales' AS table_name, CAST(MAX(sold_date_sk) AS BIGINT) AS mark FROM daily
UNION ALL
SELECT 'weekly_sales_inventory', CAST(MAX(sold_wk_sk) AS BIGINT) FROM weekly"""

SALES_LINE_QUALITY_SQL = "WITH" + LINES + """,
flags AS (
    SELECT l.channel,
           l.sold_date_sk IS NULL AS null_date,
           l.sold_date_sk IS NOT NULL AND d.d_date_sk IS NULL AS unknown_date,
           l.quantity IS NULL AS null_quantity, l.sales_price IS NULL AS null_price,
           l.net_profit IS NULL AS null_profit, COALESCE(l.quantity < 0, FALSE) AS negative_quantity,
           l.warehouse_sk IS NULL AS null_warehouse,
           l.warehouse_sk IS NOT NULL AND h.w_warehouse_sk IS NULL AS unknown_warehouse,
           l.bill_customer_sk IS NULL AS null_customer,
           i.i_item_sk IS NULL AS unknown_item
    FROM lines l
    LEFT JOIN date_dim d ON d.d_date_sk = l.sold_date_sk
    LEFT JOIN warehouse h ON h.w_warehouse_sk = l.warehouse_sk
    LEFT JOIN item i ON i.i_item_sk = l.item_sk
),
counts AS (
    UNPIVOT (SELECT channel, COUNT(*) AS all_lines,
                    COUNT(*) FILTER (WHERE null_date) AS null_date,
                    COUNT(*) FILTER (WHERE unknown_date) AS unknown_date,
                    COUNT(*) FILTER (WHERE null_quantity) AS null_quantity,
                    COUNT(*) FILTER (WHERE null_price) AS null_price,
                    COUNT(*) FILTER (WHERE null_profit) AS null_profit,
                    COUNT(*) FILTER (WHERE negative_quantity) AS negative_quantity,
                    COUNT(*) FILTER (WHERE null_warehouse) AS null_warehouse,
                    COUNT(*) FILTER (WHERE unknown_warehouse) AS unknown_warehouse,
                    COUNT(*) FILTER (WHERE null_customer) AS null_customer,
                    COUNT(*) FILTER (WHERE unknown_item) AS unknown_item
             FROM flags GROUP BY channel)
    ON COLUMNS(* EXCLUDE (channel)) INTO NAME reason VALUE n
)
SELECT channel, reason, CAST(n AS BIGINT) AS n FROM counts WHERE n >= 1"""

SALES_ARRIVAL_LAG_SQL = "WITH" + LINES + """
SELECT l.channel, CAST(CAST(l.loaded_at AS DATE) - d.d_date AS INT) AS lag_days, COUNT(*) AS n_lines,
       CAST(COALESCE(SUM(l.quantity), 0) AS BIGINT) AS qty
FROM lines l JOIN date_dim d ON d.d_date_sk = l.sold_date_sk
GROUP BY l.channel, CAST(CAST(l.loaded_at AS DATE) - d.d_date AS INT)"""

SALES_REPEAT_ROWS_SQL = "WITH" + LINES + """
SELECT channel, item_sk, order_number, COUNT(*) AS copies
FROM lines GROUP BY channel, item_sk, order_number HAVING COUNT(*) > 1"""

CUSTOMER_PURCHASE_SPAN_SQL = "WITH" + LINES + """
SELECT bill_customer_sk, MIN(sold_date_sk) AS first_sale_date_sk, MAX(sold_date_sk) AS last_sale_date_sk,
       COUNT(*) FILTER (WHERE channel = 'catalog') AS catalog_lines,
       COUNT(*) FILTER (WHERE channel = 'web') AS web_lines,
       CAST(SUM(sales_amt) AS DECIMAL(38,2)) AS sales_amt
FROM kept WHERE bill_customer_sk IS NOT NULL GROUP BY bill_customer_sk"""

# ---------------------------------------------------------------------------------------
# Customer history. The attribute lists are the 17 compared customer columns.

_ATTRS = ["c_salutation", "c_preferred_cust_flag", "c_first_sales_date_sk", "c_login",
          "c_current_cdemo_sk", "c_first_name", "c_current_hdemo_sk", "c_current_addr_sk",
          "c_last_name", "c_customer_id", "c_last_review_date_sk", "c_birth_month",
          "c_birth_country", "c_birth_year", "c_birth_day", "c_email_address",
          "c_first_shipto_date_sk"]
_HIST = _ATTRS[:3] + ["c_customer_sk"] + _ATTRS[3:]
_SAME_AS_PREV = " AND ".join(
    f"{c} IS NOT DISTINCT FROM LAG({c}) OVER (PARTITION BY c_customer_sk ORDER BY extract_date)"
    for c in _ATTRS)

# Usable extract rows (keys with one distinct row per extract), each marked when it starts
# a new version, i.e. differs from the customer's previous usable row.
HISTORY = f"""
distinct_rows AS (SELECT DISTINCT * FROM customer_extract),
key_rows AS (
    SELECT extract_date, c_customer_sk, COUNT(*) AS n_rows FROM distinct_rows GROUP BY 1, 2
),
usable AS (
    SELECT d.* FROM distinct_rows d JOIN key_rows k USING (extract_date, c_customer_sk) WHERE k.n_rows = 1
),
marked AS (
    SELECT *,
           LAG(extract_date) OVER (PARTITION BY c_customer_sk ORDER BY extract_date) IS NOT NULL AS had_prev,
           COALESCE(LAG(extract_date) OVER (PARTITION BY c_customer_sk ORDER BY extract_date) IS NOT NULL
                    AND {_SAME_AS_PREV}, FALSE) AS same_as_prev
    FROM usable
),
history AS (
    SELECT {", ".join(_HIST)}, CAST(extract_date AS TIMESTAMP) AS start_date,
           CAST(LEAD(extract_date) OVER (PARTITION BY c_customer_sk ORDER BY extract_date) AS TIMESTAMP) AS end_date
    FROM marked WHERE NOT same_as_prev
)"""

CUSTOMER_HISTORY_SCD2_SQL = "WITH" + HISTORY + "\nSELECT * FROM history"

CUSTOMER_AS_OF_SQL = "WITH" + HISTORY + """
SELECT c_customer_sk, start_date, end_date, c_current_addr_sk, c_email_address, c_preferred_cust_flag,
       c_last_name
FROM history
WHERE start_date <= TIMESTAMP '2002-01-03 00:00:00'
  AND (end_date IS NULL OR TIMESTAMP '2002-01-03 00:00:00' < end_date)"""

CUSTOMER_EXTRACT_CHECK_SQL = """
SELECT extract_date, c_customer_sk, COUNT(*) AS n_rows
FROM (SELECT DISTINCT * FROM customer_extract) d
GROUP BY extract_date, c_customer_sk HAVING COUNT(*) > 1"""

DIM = HISTORY + """,
dim AS (
    SELECT h.* EXCLUDE (start_date, end_date),
           a.ca_street_name, a.ca_suite_number, a.ca_state, a.ca_location_type, a.ca_country,
           a.ca_address_id, a.ca_county, a.ca_street_number, a.ca_zip, a.ca_city, a.ca_gmt_offset,
           cd.cd_dep_employed_count, cd.cd_dep_count, cd.cd_credit_rating, cd.cd_education_status,
           cd.cd_purchase_estimate, cd.cd_marital_status, cd.cd_dep_college_count, cd.cd_gender,
           hd.hd_buy_potential, hd.hd_dep_count, hd.hd_vehicle_count, hd.hd_income_band_sk,
           ib.ib_lower_bound, ib.ib_upper_bound, h.start_date, h.end_date
    FROM history h
    LEFT JOIN customer_address a ON a.ca_address_sk = h.c_current_addr_sk
    LEFT JOIN customer_demographics cd ON cd.cd_demo_sk = h.c_current_cdemo_sk
    LEFT JOIN household_demographics hd ON hd.hd_demo_sk = h.c_current_hdemo_sk
    LEFT JOIN income_band ib ON ib.ib_income_band_sk = hd.hd_income_band_sk
)"""

CUSTOMER_DIM_BUILD_SQL = "WITH" + DIM + "\nSELECT * FROM dim"

CUSTOMER_CURRENT_SQL = "WITH" + DIM + """
SELECT c_customer_sk, c_customer_id, c_first_name, c_last_name, c_email_address, c_preferred_cust_flag,
       ca_city, ca_state, cd_gender, hd_buy_potential, ib_lower_bound, ib_upper_bound, start_date
FROM dim WHERE end_date IS NULL"""

CUSTOMER_ATTRIBUTE_CHANGES_SQL = "WITH" + HISTORY + ",\npairs AS (\n    SELECT n.start_date AS change_date, " + ", ".join(
    f"n.{c} IS DISTINCT FROM p.{c} AS {c}" for c in _ATTRS) + """
    FROM history n JOIN history p ON p.c_customer_sk = n.c_customer_sk AND p.end_date = n.start_date
),
diffs AS (UNPIVOT pairs ON COLUMNS(* EXCLUDE (change_date)) INTO NAME column_name VALUE d)
SELECT change_date, column_name, COUNT(*) AS n FROM diffs WHERE d GROUP BY change_date, column_name"""

CUSTOMER_LOOKUP_ORPHANS_SQL = "WITH" + HISTORY + """
SELECT 'address' AS lookup, c_current_addr_sk AS key_value, COUNT(*) AS n_versions FROM history
WHERE c_current_addr_sk IS NOT NULL
  AND c_current_addr_sk NOT IN (SELECT ca_address_sk FROM customer_address) GROUP BY 2
UNION ALL
SELECT 'demographics', c_current_cdemo_sk, COUNT(*) FROM history
WHERE c_current_cdemo_sk IS NOT NULL
  AND c_current_cdemo_sk NOT IN (SELECT cd_demo_sk FROM customer_demographics) GROUP BY 2
UNION ALL
SELECT 'household', c_current_hdemo_sk, COUNT(*) FROM history
WHERE c_current_hdemo_sk IS NOT NULL
  AND c_current_hdemo_sk NOT IN (SELECT hd_demo_sk FROM household_demographics) GROUP BY 2
UNION ALL
SELECT 'income_band', hd.hd_income_band_sk, COUNT(*) FROM history h
JOIN household_demographics hd ON hd.hd_demo_sk = h.c_current_hdemo_sk
WHERE hd.hd_income_band_sk IS NOT NULL
  AND hd.hd_income_band_sk NOT IN (SELECT ib_income_band_sk FROM income_band) GROUP BY 2"""

CUSTOMER_HISTORY_VALIDATION_SQL = "WITH" + HISTORY + """,
v AS (SELECT c_customer_sk, start_date, COALESCE(end_date, TIMESTAMP '9999-12-31') AS e, end_date,
             ROW_NUMBER() OVER () AS id FROM history)
SELECT c_customer_sk, 'two_open' AS problem, COUNT(*) AS n FROM history WHERE end_date IS NULL
GROUP BY c_customer_sk HAVING COUNT(*) > 1
UNION ALL
SELECT a.c_customer_sk, 'overlap', COUNT(DISTINCT a.id) FROM v a JOIN v b
  ON a.c_customer_sk = b.c_customer_sk AND a.id <> b.id AND a.start_date < b.e AND b.start_date < a.e
 AND a.start_date < a.e AND b.start_date < b.e
GROUP BY a.c_customer_sk
UNION ALL
SELECT c_customer_sk, 'bad_interval', COUNT(*) FROM history WHERE end_date <= start_date GROUP BY 1"""

CUSTOMER_CHANGE_LOG_SQL = "WITH" + HISTORY + """,
per_date AS (
    SELECT extract_date, COUNT(*) AS n_rows, COUNT(DISTINCT c_customer_sk) AS n_keys FROM customer_extract
    GROUP BY extract_date
),
set_aside AS (SELECT extract_date, COUNT(*) AS n FROM key_rows WHERE n_rows > 1 GROUP BY extract_date),
kinds AS (
    SELECT extract_date, COUNT(*) FILTER (WHERE NOT had_prev) AS n_new,
           COUNT(*) FILTER (WHERE had_prev AND NOT same_as_prev) AS n_changed,
           COUNT(*) FILTER (WHERE had_prev AND same_as_prev) AS n_unchanged
    FROM marked GROUP BY extract_date
),
firsts AS (SELECT c_customer_sk, MIN(extract_date) AS first_date FROM usable GROUP BY 1)
SELECT p.extract_date, p.n_rows, p.n_keys, CAST(COALESCE(s.n, 0) AS BIGINT) AS n_set_aside,
       CAST(COALESCE(k.n_new, 0) AS BIGINT) AS n_new, CAST(COALESCE(k.n_changed, 0) AS BIGINT) AS n_changed,
       CAST(COALESCE(k.n_unchanged, 0) AS BIGINT) AS n_unchanged,
       CAST((SELECT COUNT(*) FROM firsts f WHERE f.first_date < p.extract_date)
            - COALESCE(k.n_changed, 0) - COALESCE(k.n_unchanged, 0) AS BIGINT) AS n_absent
FROM per_date p LEFT JOIN set_aside s USING (extract_date) LEFT JOIN kinds k USING (extract_date)"""

WEEKLY_SALES_BY_HOUSEHOLD_SQL = "WITH" + LINES + "," + DIM + """,
cur AS (SELECT c_customer_sk, hd_buy_potential, ib_lower_bound FROM dim WHERE end_date IS NULL)
SELECT CAST(k.yr_num AS INT) AS yr_num, CAST(k.wk_num AS INT) AS wk_num, c.hd_buy_potential, c.ib_lower_bound,
       COUNT(*) AS n_lines, CAST(SUM(k.quantity) AS BIGINT) AS quantity,
       CAST(SUM(k.sales_amt) AS DECIMAL(38,2)) AS sales_amt, COUNT(DISTINCT c.c_customer_sk) AS buyers
FROM kept_wk k LEFT JOIN cur c ON c.c_customer_sk = k.bill_customer_sk
GROUP BY k.yr_num, k.wk_num, c.hd_buy_potential, c.ib_lower_bound"""

# ---------------------------------------------------------------------------------------
# Incremental refreshes: run 1 reads lines loaded before 2001-01-01, run 2 reads all lines.


def _daily_from(name: str, kept: str) -> str:
    return f"""
{name} AS (
    SELECT g.warehouse_sk, g.item_sk, g.sold_date_sk,
           CAST(d.wk_num AS BIGINT) AS sold_wk_num, CAST(d.yr_num AS BIGINT) AS sold_yr_num,
           CAST(g.qty AS BIGINT) AS daily_qty, CAST(g.amt AS DOUBLE) AS daily_sales_amt,
           CAST(g.profit AS DOUBLE) AS daily_net_profit, g.amt AS amt_exact, g.profit AS profit_exact
    FROM (SELECT warehouse_sk, item_sk, sold_date_sk, SUM(quantity) AS qty, SUM(sales_amt) AS amt,
                 SUM(net_profit) AS profit
          FROM {kept} GROUP BY warehouse_sk, item_sk, sold_date_sk) g
    LEFT JOIN date_dim d ON g.sold_date_sk = d.d_date_sk
)"""


def _weekly_from(name: str, daily: str, closing: str = "closing") -> str:
    return f"""
{name}_g AS (
    SELECT g.warehouse_sk, g.item_sk, s.d_date_sk AS sold_wk_sk, g.sold_wk_num, g.sold_yr_num,
           g.qty, g.amt, g.profit
    FROM (SELECT warehouse_sk, item_sk, sold_wk_num, sold_yr_num, SUM(daily_qty) AS qty,
                 SUM(CAST(daily_sales_amt AS DECIMAL(38,2))) AS amt,
                 SUM(CAST(daily_net_profit AS DECIMAL(38,2))) AS profit
          FROM {daily} WHERE sold_wk_num IS NOT NULL
          GROUP BY warehouse_sk, item_sk, sold_wk_num, sold_yr_num) g
    JOIN date_dim s ON s.day_of_wk_num = 0 AND s.yr_num = g.sold_yr_num AND s.wk_num = g.sold_wk_num
),
{name} AS (
    SELECT w.warehouse_sk, w.item_sk, w.sold_wk_sk, w.sold_wk_num, w.sold_yr_num,
           CAST(w.qty AS BIGINT) AS sum_qty_wk, CAST(w.amt AS DOUBLE) AS sum_amt_wk,
           CAST(w.profit AS DOUBLE) AS sum_profit_wk,
           CAST((2 * CAST(w.qty AS HUGEINT) * 1000000 + 7) // 14 AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(38,6)) AS avg_qty_dy,
           CAST(COALESCE(c.closing_qty, 0) AS BIGINT) AS inv_qty_wk,
           CAST((2 * CAST(COALESCE(c.closing_qty, 0) AS HUGEINT) * 1000000 + w.qty) // (2 * w.qty) AS DECIMAL(38,0))
               * CAST(0.000001 AS DECIMAL(38,6)) AS wks_sply,
           w.qty > 7 * COALESCE(c.closing_qty, 0) AS low_stock_flg_wk
    FROM {name}_g w
    LEFT JOIN {closing} c ON c.item_sk = w.item_sk AND c.warehouse_sk = w.warehouse_sk
                       AND c.yr_num = w.sold_yr_num AND c.wk_num = w.sold_wk_num
    WHERE w.qty > 0
)"""


_DAILY_COLS = ("warehouse_sk, item_sk, sold_date_sk, sold_wk_num, sold_yr_num, daily_qty, daily_sales_amt, "
               "daily_net_profit")

_RUNS = LINES + """,
kept_run1 AS (SELECT * FROM kept WHERE loaded_at < TIMESTAMP '2001-01-01 00:00:00'),""" + _daily_from(
    "daily_run1", "kept_run1") + "," + _daily_from("daily_all", "kept") + """,
daily_mark AS (SELECT COALESCE(MAX(sold_date_sk), 0) AS m FROM daily_run1)"""


def _daily_incremental(bound: str) -> str:
    return _RUNS + f""",
daily_bound AS (SELECT {bound} AS b FROM daily_mark),
daily_incr AS (
    SELECT {_DAILY_COLS} FROM daily_run1 WHERE sold_date_sk < (SELECT b FROM daily_bound)
    UNION ALL
    SELECT {_DAILY_COLS} FROM daily_all WHERE sold_date_sk >= (SELECT b FROM daily_bound)
)"""


DAILY_SALES_INCREMENTAL_SQL = "WITH" + _daily_incremental("m") + "\nSELECT * FROM daily_incr"

DAILY_SALES_BACKFILL_SQL = "WITH" + _daily_incremental("LEAST(m, 2451728)") + "\nSELECT * FROM daily_incr"

DAILY_FACT_DRIFT_SQL = "WITH" + _daily_incremental("m") + """
SELECT COALESCE(i.warehouse_sk, f.warehouse_sk) AS warehouse_sk, COALESCE(i.item_sk, f.item_sk) AS item_sk,
       COALESCE(i.sold_date_sk, f.sold_date_sk) AS sold_date_sk, i.daily_qty AS qty_incremental,
       f.daily_qty AS qty_full, i.daily_sales_amt AS amt_incremental, f.daily_sales_amt AS amt_full
FROM daily_incr i FULL OUTER JOIN daily_all f
  ON i.warehouse_sk IS NOT DISTINCT FROM f.warehouse_sk AND i.item_sk = f.item_sk AND i.sold_date_sk = f.sold_date_sk
WHERE i.item_sk IS NULL OR f.item_sk IS NULL OR i.daily_qty IS DISTINCT FROM f.daily_qty
   OR i.daily_sales_amt IS DISTINCT FROM f.daily_sales_amt"""

_WEEKLY_RUNS = _daily_incremental("m") + "," + CLOSING + "," + _weekly_from("weekly_run1", "daily_run1") + "," + \
    _weekly_from("weekly_run2", "daily_incr") + "," + _weekly_from("weekly_all", "daily_all") + """,
weekly_mark AS (SELECT COALESCE(MAX(sold_wk_sk), 0) AS w FROM weekly_run1),
weekly_incr AS (
    SELECT * FROM weekly_run1 WHERE sold_wk_sk < (SELECT w FROM weekly_mark)
    UNION ALL
    SELECT * FROM weekly_run2 WHERE sold_wk_sk >= (SELECT w FROM weekly_mark)
)"""

WEEKLY_SALES_INVENTORY_INCREMENTAL_SQL = "WITH" + _WEEKLY_RUNS + "\nSELECT * FROM weekly_incr"

WEEKLY_FACT_DRIFT_SQL = "WITH" + _WEEKLY_RUNS + """
SELECT COALESCE(i.warehouse_sk, f.warehouse_sk) AS warehouse_sk, COALESCE(i.item_sk, f.item_sk) AS item_sk,
       COALESCE(i.sold_wk_num, f.sold_wk_num) AS sold_wk_num, COALESCE(i.sold_yr_num, f.sold_yr_num) AS sold_yr_num,
       COALESCE(i.sold_wk_sk, f.sold_wk_sk) AS sold_wk_sk,
       i.sum_qty_wk AS qty_incremental, f.sum_qty_wk AS qty_full,
       i.low_stock_flg_wk AS flag_incremental, f.low_stock_flg_wk AS flag_full
FROM weekly_incr i FULL OUTER JOIN weekly_all f
  ON i.warehouse_sk IS NOT DISTINCT FROM f.warehouse_sk AND i.item_sk = f.item_sk
 AND i.sold_wk_num = f.sold_wk_num AND i.sold_yr_num = f.sold_yr_num
WHERE i.item_sk IS NULL OR f.item_sk IS NULL OR i.sum_qty_wk IS DISTINCT FROM f.sum_qty_wk
   OR i.inv_qty_wk IS DISTINCT FROM f.inv_qty_wk OR i.low_stock_flg_wk IS DISTINCT FROM f.low_stock_flg_wk"""

_COPY_COUNTS = """
SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM {t}"""

SOURCE_TABLE_REPLICATE_SQL = " UNION ALL ".join(_COPY_COUNTS.format(t=t) for t in [
    "catalog_sales", "web_sales", "date_dim", "item", "warehouse", "customer_extract", "customer_address",
    "customer_demographics", "household_demographics", "income_band"])

SALES_INCREMENTAL_REPLICATE_SQL = """
SELECT 'catalog_sales' AS table_name,
       CAST(COUNT(*) FILTER (WHERE cs_loaded_at < TIMESTAMP '2001-01-01 00:00:00') AS BIGINT) AS rows_run1,
       CAST(COUNT(*) FILTER (WHERE cs_loaded_at >= TIMESTAMP '2001-01-01 00:00:00') AS BIGINT) AS rows_run2,
       CAST(COUNT(*) AS BIGINT) AS row_count
FROM catalog_sales
UNION ALL
SELECT 'web_sales',
       CAST(COUNT(*) FILTER (WHERE ws_loaded_at < TIMESTAMP '2001-01-01 00:00:00') AS BIGINT),
       CAST(COUNT(*) FILTER (WHERE ws_loaded_at >= TIMESTAMP '2001-01-01 00:00:00') AS BIGINT),
       CAST(COUNT(*) AS BIGINT)
FROM web_sales"""

# ---------------------------------------------------------------------------------------
# Stock files.

STOCK_LINES = """
stock_lines AS (
    SELECT file_name, line_no, line, landed_at,
           regexp_replace(line, '\\r$', '') AS body
    FROM inventory_feed
),
stock_fields AS (
    SELECT *, string_split(body, ',') AS f,
           trim(body) = '' OR lower(replace(body, ' ', '')) = 'inv_date_sk,inv_item_sk,inv_quantity_on_hand,inv_warehouse_sk' AS skip
    FROM stock_lines
),
stock_checked AS (
    SELECT *,
           CASE WHEN len(f) <> 4 THEN 'field_count'
                WHEN trim(f[1]) = '' OR trim(f[2]) = '' OR trim(f[4]) = '' THEN 'null_key'
                WHEN list_bool_or([trim(x) <> '' AND (NOT regexp_full_match(trim(x), '-?[0-9]+')
                                                      OR TRY_CAST(trim(x) AS BIGINT) IS NULL) for x in f])
                     THEN 'not_integer'
           END AS reason
    FROM stock_fields
),
stock_valid AS (
    SELECT file_name, landed_at, CAST(trim(f[1]) AS BIGINT) AS inv_date_sk, CAST(trim(f[2]) AS BIGINT) AS inv_item_sk,
           TRY_CAST(NULLIF(trim(f[3]), '') AS BIGINT) AS inv_quantity_on_hand, CAST(trim(f[4]) AS BIGINT) AS inv_warehouse_sk
    FROM stock_checked WHERE NOT skip AND reason IS NULL
),
stock_files AS (
    SELECT file_name, ROW_NUMBER() OVER (ORDER BY MAX(landed_at) DESC, file_name DESC) AS recency
    FROM inventory_feed GROUP BY file_name
)"""

INVENTORY_LINE_QUARANTINE_SQL = "WITH" + STOCK_LINES + """
SELECT file_name, line_no, line, reason FROM stock_checked WHERE NOT skip AND reason IS NOT NULL"""

INVENTORY_FILE_LOAD_SQL = "WITH" + STOCK_LINES + """
SELECT inv_date_sk, inv_item_sk, inv_quantity_on_hand, inv_warehouse_sk
FROM stock_valid WHERE file_name = (SELECT file_name FROM stock_files WHERE recency = 1)"""

STOCK_FILE_DIFF_SQL = "WITH" + STOCK_LINES + """,
new_rows AS (SELECT DISTINCT inv_date_sk, inv_item_sk, inv_warehouse_sk, inv_quantity_on_hand AS new_qty
             FROM stock_valid WHERE file_name = (SELECT file_name FROM stock_files WHERE recency = 1)),
old_rows AS (SELECT DISTINCT inv_date_sk, inv_item_sk, inv_warehouse_sk, inv_quantity_on_hand AS old_qty
             FROM stock_valid WHERE file_name = (SELECT file_name FROM stock_files WHERE recency = 2)),
j AS (
    SELECT COALESCE(n.inv_date_sk, o.inv_date_sk) AS inv_date_sk, COALESCE(n.inv_item_sk, o.inv_item_sk) AS inv_item_sk,
           COALESCE(n.inv_warehouse_sk, o.inv_warehouse_sk) AS inv_warehouse_sk,
           CASE WHEN o.inv_date_sk IS NULL THEN 'added' WHEN n.inv_date_sk IS NULL THEN 'removed'
                WHEN o.old_qty IS DISTINCT FROM n.new_qty THEN 'changed' END AS change,
           o.old_qty, n.new_qty
    FROM new_rows n FULL OUTER JOIN old_rows o
      ON n.inv_date_sk = o.inv_date_sk AND n.inv_item_sk = o.inv_item_sk AND n.inv_warehouse_sk = o.inv_warehouse_sk
)
SELECT * FROM j WHERE change IS NOT NULL"""

REFRESH_ALL_SQL = "WITH" + STOCK_LINES + """,
stock_loaded AS (
    SELECT inv_date_sk, inv_item_sk, inv_quantity_on_hand, inv_warehouse_sk
    FROM stock_valid WHERE file_name = (SELECT file_name FROM stock_files WHERE recency = 1)
),""" + _closing_from("stock_loaded", "closing_loaded") + "," + LINES + "," + _daily_from("daily_all", "kept") + \
    "," + _weekly_from("weekly_loaded", "daily_all", "closing_loaded") + "," + HISTORY + """
SELECT 'inventory' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM stock_loaded
UNION ALL SELECT 'daily_aggregated_sales', CAST(COUNT(*) AS BIGINT) FROM daily_all
UNION ALL SELECT 'weekly_sales_inventory', CAST(COUNT(*) AS BIGINT) FROM weekly_loaded
UNION ALL SELECT 'customer_snapshot', CAST(COUNT(*) AS BIGINT) FROM history
UNION ALL SELECT 'customer_dim', CAST(COUNT(*) AS BIGINT) FROM history"""

HEAVY_HITTER_ITEMS_SQL = "WITH" + LINES + """,
per AS (SELECT channel, item_sk, COUNT(*) AS lines, SUM(COUNT(*)) OVER (PARTITION BY channel) AS n
        FROM lines GROUP BY channel, item_sk)
SELECT channel, item_sk, lines, CAST(lines AS DOUBLE) / CAST(n AS DOUBLE) AS share
FROM per WHERE lines >= n * 0.01"""

STOCK_SNAPSHOT_GAPS_SQL = "WITH" + CLOSING + """,
weeks AS (
    SELECT c.item_sk, c.warehouse_sk, s.d_date_sk AS wk,
           LEAD(s.d_date_sk) OVER (PARTITION BY c.warehouse_sk, c.item_sk ORDER BY s.d_date_sk) AS nxt
    FROM closing c JOIN date_dim s ON s.day_of_wk_num = 0 AND s.yr_num = c.yr_num AND s.wk_num = c.wk_num
)
SELECT item_sk, warehouse_sk, wk + 7 AS first_missing_wk_sk, nxt - 7 AS last_missing_wk_sk,
       CAST((nxt - wk) / 7 - 1 AS INT) AS missing_weeks
FROM weeks WHERE nxt - wk > 7"""

ITEMS_BOUGHT_TOGETHER_SQL = "WITH" + LINES + """,
order_items AS (SELECT DISTINCT channel, order_number, item_sk FROM lines WHERE quantity > 0),
counts AS (SELECT item_sk, COUNT(*) AS orders FROM order_items GROUP BY item_sk),
pairs AS (
    SELECT a.item_sk AS item_a_sk, b.item_sk AS item_b_sk, COUNT(*) AS orders_both
    FROM order_items a JOIN order_items b USING (channel, order_number) WHERE a.item_sk < b.item_sk GROUP BY 1, 2
)
SELECT item_a_sk, item_b_sk, orders_both, a.orders AS orders_a, b.orders AS orders_b,
       orders_both * CAST((SELECT COUNT(*) FROM (SELECT DISTINCT channel, order_number FROM order_items)) AS DOUBLE)
       / (CAST(a.orders AS DOUBLE) * b.orders) AS lift
FROM pairs JOIN counts a ON a.item_sk = item_a_sk JOIN counts b ON b.item_sk = item_b_sk"""

MOVEMENTS = LINES + """,
snaps AS (
    SELECT DISTINCT inv_item_sk AS item_sk, inv_warehouse_sk AS warehouse_sk, inv_date_sk AS day, inv_quantity_on_hand AS qty
    FROM inventory WHERE inv_quantity_on_hand IS NOT NULL AND inv_date_sk IN (SELECT d_date_sk FROM date_dim)
),
spans AS (
    SELECT *, LAG(day) OVER w AS opening, LAG(qty) OVER w AS opening_qty
    FROM snaps WINDOW w AS (PARTITION BY item_sk, warehouse_sk ORDER BY day)
),
sold AS (
    SELECT s.item_sk, s.warehouse_sk, s.day, CAST(COALESCE(SUM(k.quantity), 0) AS BIGINT) AS sold_qty
    FROM spans s LEFT JOIN kept k ON k.item_sk = s.item_sk AND k.warehouse_sk = s.warehouse_sk
                                 AND k.sold_date_sk > s.opening AND k.sold_date_sk <= s.day
    GROUP BY ALL
),
moves AS (
    SELECT item_sk, warehouse_sk, day, opening, opening_qty, sold_qty, qty, qty - opening_qty + sold_qty AS came
    FROM spans JOIN sold USING (item_sk, warehouse_sk, day) WHERE opening IS NOT NULL
)"""

STOCK_MOVEMENTS_SQL = "WITH" + MOVEMENTS + "\nSELECT * FROM moves"

ITEM_ABC_CLASSES_SQL = "WITH" + LINES + """,
items AS (SELECT item_sk, CAST(SUM(sales_amt) AS DECIMAL(38,2)) AS amt FROM kept GROUP BY item_sk),
shares AS (
    SELECT item_sk, amt, (SELECT SUM(amt) FROM items WHERE amt > 0) AS whole,
           COALESCE((SELECT SUM(o.amt) FROM items o WHERE o.amt > 0 AND o.amt > i.amt), 0) AS above
    FROM items i
)
SELECT item_sk, amt, CAST(above AS DOUBLE) / CAST(whole AS DOUBLE),
       CASE WHEN whole IS NULL THEN 'C' WHEN above * 100 < whole * 80 THEN 'A' WHEN above * 100 < whole * 95 THEN 'B' ELSE 'C' END
FROM shares"""

CUSTOMER_COHORT_RETENTION_SQL = "WITH" + LINES + """,
months AS (
    SELECT bill_customer_sk, CAST(DATE_TRUNC('month', d_date) AS DATE) AS month, SUM(sales_amt) AS amt
    FROM kept_wk WHERE quantity > 0 AND bill_customer_sk IS NOT NULL GROUP BY 1, 2
),
firsts AS (SELECT bill_customer_sk, MIN(month) AS cohort FROM months GROUP BY 1),
sizes AS (SELECT cohort, COUNT(*) AS n FROM firsts GROUP BY 1)
SELECT cohort, CAST(DATE_DIFF('month', cohort, month) AS INT), COUNT(DISTINCT bill_customer_sk), ANY_VALUE(n),
       CAST(SUM(amt) AS DECIMAL(38,2))
FROM months JOIN firsts USING (bill_customer_sk) JOIN sizes USING (cohort) GROUP BY 1, 2"""

SALES_FACT_RECONCILIATION_SQL = "WITH" + LINES + """,
weeks AS (
    SELECT warehouse_sk, item_sk, yr_num, wk_num, SUM(quantity) AS net FROM kept_wk GROUP BY ALL
),
fates AS (
    SELECT l.channel, l.quantity, l.sales_price * l.quantity AS amt,
           CASE WHEN l.sold_date_sk IS NULL OR l.quantity IS NULL OR l.sales_price IS NULL THEN 'incomplete'
                WHEN d.d_date_sk IS NULL THEN 'no_week' WHEN w.net > 0 THEN 'in_weekly_fact' ELSE 'cancelled_week' END AS fate
    FROM lines l LEFT JOIN date_dim d ON d.d_date_sk = l.sold_date_sk
    LEFT JOIN weeks w ON w.warehouse_sk IS NOT DISTINCT FROM l.warehouse_sk AND w.item_sk = l.item_sk
                     AND w.yr_num = d.yr_num AND w.wk_num = d.wk_num
)
SELECT channel, fate, COUNT(*), CAST(SUM(quantity) AS BIGINT), CAST(SUM(amt) AS DECIMAL(38,2)) FROM fates GROUP BY 1, 2"""

INVENTORY_TURNOVER_SQL = "WITH" + LINES + "," + CLOSING + """,
starts AS (SELECT yr_num, wk_num, d_date_sk AS wk_sk FROM date_dim WHERE day_of_wk_num = 0),
stock AS (SELECT c.item_sk, c.warehouse_sk, s.wk_sk, c.closing_qty FROM closing c JOIN starts s USING (yr_num, wk_num)),
sold AS (
    SELECT item_sk, warehouse_sk, wk_sk, SUM(quantity) AS qty FROM kept_wk JOIN starts USING (yr_num, wk_num) GROUP BY 1, 2, 3
)
SELECT item_sk, warehouse_sk, wk_sk, CAST(COALESCE(sold_qty, 0) AS BIGINT), CAST(stock_weeks AS INT), avg_stock,
       CASE WHEN avg_stock <> 0 THEN COALESCE(sold_qty, 0) / avg_stock END
FROM (
    SELECT t.*, (SELECT SUM(qty) FROM sold s WHERE s.item_sk = t.item_sk AND s.warehouse_sk = t.warehouse_sk
                 AND s.wk_sk BETWEEN t.wk_sk - 84 AND t.wk_sk) AS sold_qty,
           COUNT(closing_qty) OVER w AS stock_weeks, AVG(closing_qty) OVER w AS avg_stock
    FROM stock t WINDOW w AS (PARTITION BY item_sk, warehouse_sk ORDER BY wk_sk RANGE BETWEEN 84 PRECEDING AND CURRENT ROW)
)"""

STOCK_AGE_SQL = "WITH" + MOVEMENTS + """,
latest AS (SELECT item_sk, warehouse_sk, MIN(day) AS first_day, MAX(day) AS last_day, ARG_MAX(qty, day) AS stock FROM snaps GROUP BY 1, 2),
receipts AS (SELECT * FROM moves WHERE came > 0),
parts AS (
    SELECT r.item_sk, r.warehouse_sk, r.day, l.last_day, LEAST(r.came, l.stock - COALESCE((
               SELECT SUM(o.came) FROM receipts o WHERE o.item_sk = r.item_sk AND o.warehouse_sk = r.warehouse_sk AND o.day > r.day), 0)) AS qty
    FROM receipts r JOIN latest l USING (item_sk, warehouse_sk)
    UNION ALL
    SELECT item_sk, warehouse_sk, first_day, last_day, stock - COALESCE((
               SELECT SUM(o.came) FROM receipts o WHERE o.item_sk = l.item_sk AND o.warehouse_sk = l.warehouse_sk), 0)
    FROM latest l
)
SELECT item_sk, warehouse_sk, day, CAST(qty AS BIGINT), last_day, CAST(DATE_DIFF('day', a.d_date, b.d_date) AS INT)
FROM parts JOIN date_dim a ON a.d_date_sk = day JOIN date_dim b ON b.d_date_sk = last_day WHERE qty > 0"""

REORDER_PLAN_SQL = "WITH" + LINES + "," + CLOSING + """,
starts AS (SELECT yr_num, wk_num, d_date_sk AS wk_sk FROM date_dim WHERE day_of_wk_num = 0),
ends AS (SELECT MAX(wk_sk) AS last_wk FROM closing JOIN starts USING (yr_num, wk_num)),
places AS (
    SELECT item_sk, warehouse_sk, COALESCE(ARG_MAX(closing_qty, closing_date_sk) FILTER (WHERE closing_qty IS NOT NULL), 0) AS stock_qty
    FROM closing GROUP BY 1, 2
),
sold AS (SELECT item_sk, warehouse_sk, wk_sk, SUM(quantity) AS qty FROM kept_wk JOIN starts USING (yr_num, wk_num) GROUP BY 1, 2, 3),
demand AS (
    SELECT p.item_sk, p.warehouse_sk, p.stock_qty, AVG(COALESCE(s.qty, 0)) AS mean_qty, STDDEV_POP(COALESCE(s.qty, 0)) AS sd_qty
    FROM places p CROSS JOIN (SELECT last_wk - 7 * n AS wk_sk FROM ends, RANGE(13) r(n)) w
    LEFT JOIN sold s ON s.item_sk = p.item_sk AND s.warehouse_sk = p.warehouse_sk AND s.wk_sk = w.wk_sk
    GROUP BY 1, 2, 3
)
SELECT *, mean_qty * 3 + 1.645 * sd_qty * SQRT(3) AS need_qty,
       CAST(GREATEST(CEIL(mean_qty * 3 + 1.645 * sd_qty * SQRT(3) - 0.000001 - stock_qty), 0) AS BIGINT)
FROM demand"""

SPLIT_SHIPMENTS_SQL = "WITH" + LINES + """,
sent AS (
    SELECT DISTINCT channel, order_number, item_sk, warehouse_sk, quantity, sold_date_sk FROM kept
    WHERE quantity > 0 AND warehouse_sk IS NOT NULL
),
split AS (
    SELECT channel, order_number, COUNT(DISTINCT item_sk) AS items, COUNT(DISTINCT warehouse_sk) AS warehouses
    FROM sent GROUP BY 1, 2 HAVING COUNT(DISTINCT warehouse_sk) > 1
),
wanted AS (SELECT s.*, ROW_NUMBER() OVER () AS line FROM sent s SEMI JOIN split USING (channel, order_number)),
held AS (
    SELECT w.channel, w.order_number, w.line, i.inv_warehouse_sk AS place, w.quantity, ARG_MAX(i.inv_quantity_on_hand, i.inv_date_sk) AS stock
    FROM wanted w JOIN inventory i ON i.inv_item_sk = w.item_sk AND i.inv_date_sk < w.sold_date_sk
    WHERE i.inv_quantity_on_hand IS NOT NULL AND i.inv_date_sk IN (SELECT d_date_sk FROM date_dim) GROUP BY 1, 2, 3, 4, 5
),
able AS (SELECT channel, order_number, place, COUNT(*) AS n FROM held WHERE stock >= quantity GROUP BY 1, 2, 3),
needed AS (SELECT channel, order_number, COUNT(*) AS n FROM wanted GROUP BY 1, 2)
SELECT channel, order_number, items, warehouses, (
    SELECT MIN(a.place) FROM able a JOIN needed n USING (channel, order_number, n)
    WHERE a.channel = split.channel AND a.order_number = split.order_number)
FROM split"""

CUSTOMER_CHANNEL_MIX_SQL = "WITH" + LINES + "," + HISTORY + """,
sums AS (
    SELECT c_customer_sk, COUNT(*) FILTER (WHERE channel = 'catalog') AS cl, COUNT(*) FILTER (WHERE channel = 'web') AS wl,
           COALESCE(SUM(sales_amt) FILTER (WHERE channel = 'catalog'), 0) AS ca, COALESCE(SUM(sales_amt) FILTER (WHERE channel = 'web'), 0) AS wa
    FROM history LEFT JOIN kept ON bill_customer_sk = c_customer_sk WHERE end_date IS NULL GROUP BY 1
)
SELECT c_customer_sk, cl, wl, CAST(ca AS DECIMAL(38,2)), CAST(wa AS DECIMAL(38,2)), cl / NULLIF(cl + wl, 0), wl / NULLIF(cl + wl, 0),
       CASE WHEN ca + wa > 0 THEN CAST(ca AS DOUBLE) / CAST(ca + wa AS DOUBLE) END,
       CASE WHEN ca + wa > 0 THEN CAST(wa AS DOUBLE) / CAST(ca + wa AS DOUBLE) END
FROM sums"""

CUSTOMER_SALES_FACT_SQL = "WITH" + LINES + "," + HISTORY + """,
versions AS (
    SELECT c_customer_sk, start_date, end_date,
           CASE WHEN start_date = MIN(start_date) OVER (PARTITION BY c_customer_sk) THEN TIMESTAMP '0001-01-01' ELSE start_date END AS since
    FROM history
)
SELECT c_customer_sk, start_date, CAST(yr_num AS INT), CAST(wk_num AS INT), COUNT(*), CAST(SUM(quantity) AS BIGINT),
       CAST(SUM(sales_amt) AS DECIMAL(38,2)), CAST(SUM(net_profit) AS DECIMAL(38,2))
FROM kept_wk LEFT JOIN versions ON c_customer_sk = bill_customer_sk AND since <= d_date AND (end_date IS NULL OR d_date < end_date)
GROUP BY 1, 2, 3, 4"""
