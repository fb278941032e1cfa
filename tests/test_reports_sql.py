"""Each fact and report job against its reference SQL, on the test tables and on the
copy with nulls, repeated rows and repeated keys."""

import pytest

import oracle
from shelfwise.plans import customers, facts, forecasts, inventory, planning, replicate, reports, sql

QUERIES = [
    (facts, "daily_sales_full"), (facts, "weekly_sales_inventory_full"),
    (reports, "closing_stock_weekly"), (reports, "channel_sales_union"), (reports, "calendar_check"),
    (reports, "low_stock_items"), (reports, "weekly_sales_inventory_as_written"),
    (reports, "item_week_supply"), (reports, "low_supply_items"), (reports, "top_bottom_items"),
    (reports, "low_stock_streaks"), (reports, "warehouse_weekly_summary"),
    (reports, "category_weekly_sales"), (reports, "channel_weekly_split"),
    (reports, "dead_stock_weeks"), (reports, "sales_without_stock"),
    (reports, "item_year_over_year"), (reports, "returns_weekly"),
    (reports, "item_rolling_demand"), (reports, "low_stock_by_category"),
    (reports, "fact_high_water_marks"), (reports, "sales_line_quality"),
    (reports, "sales_arrival_lag"), (reports, "sales_repeat_rows"),
    (reports, "customer_purchase_span"),
    (customers, "customer_history_scd2"), (customers, "customer_dim_build"),
    (customers, "customer_current"), (customers, "customer_as_of"),
    (customers, "customer_change_log"), (customers, "customer_attribute_changes"),
    (customers, "customer_lookup_orphans"), (customers, "customer_history_validation"),
    (customers, "customer_extract_check"), (customers, "weekly_sales_by_household"),
    (facts, "daily_sales_incremental"), (facts, "daily_sales_backfill"),
    (facts, "weekly_sales_inventory_incremental"), (facts, "daily_fact_drift"),
    (facts, "weekly_fact_drift"), (replicate, "source_table_replicate"),
    (replicate, "sales_incremental_replicate"), (inventory, "inventory_file_load"),
    (inventory, "inventory_line_quarantine"), (inventory, "stock_file_diff"),
    (inventory, "refresh_all"), (forecasts, "heavy_hitter_items"),
    (reports, "stock_snapshot_gaps"), (planning, "items_bought_together"), (planning, "stock_movements"),
    (planning, "item_abc_classes"), (planning, "customer_cohort_retention"),
    (planning, "sales_fact_reconciliation"), (planning, "inventory_turnover"),
    (planning, "stock_age"), (planning, "reorder_plan"), (planning, "split_shipments"),
    (planning, "customer_channel_mix"), (planning, "customer_sales_fact"),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", QUERIES, ids=[q[1] for q in QUERIES])
def test_matches_reference_sql(spark, scale, module, name):
    folder = oracle.data_dir(scale)
    df = getattr(module, name)(spark, folder)
    oracle.assert_same(df, folder, getattr(sql, name.upper() + "_SQL"))
