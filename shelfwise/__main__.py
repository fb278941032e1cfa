"""Run one job from the command line.

    python -m shelfwise refresh_all /data/raw
    python -m shelfwise low_stock_items /data/raw --out /data/reports/low_stock --master local[8]

The job reads the source tables of the folder; its result is written as Parquet to
``--out`` or, without it, its first rows are shown.
"""

from __future__ import annotations

import argparse

from shelfwise.plans import customers, facts, forecasts, inventory, planning, replicate, reports
from shelfwise.session import build_session

JOBS = {
    "daily_sales_full": facts.daily_sales_full,
    "daily_sales_incremental": facts.daily_sales_incremental,
    "daily_sales_backfill": facts.daily_sales_backfill,
    "weekly_sales_inventory_full": facts.weekly_sales_inventory_full,
    "weekly_sales_inventory_incremental": facts.weekly_sales_inventory_incremental,
    "daily_fact_drift": facts.daily_fact_drift,
    "weekly_fact_drift": facts.weekly_fact_drift,
    "customer_history_scd2": customers.customer_history_scd2,
    "customer_dim_build": customers.customer_dim_build,
    "customer_current": customers.customer_current,
    "customer_as_of": customers.customer_as_of,
    "customer_change_log": customers.customer_change_log,
    "customer_attribute_changes": customers.customer_attribute_changes,
    "customer_lookup_orphans": customers.customer_lookup_orphans,
    "customer_history_validation": customers.customer_history_validation,
    "customer_extract_check": customers.customer_extract_check,
    "customer_history_as_written": customers.customer_history_as_written,
    "weekly_sales_by_household": customers.weekly_sales_by_household,
    "inventory_file_load": inventory.inventory_file_load,
    "inventory_line_quarantine": inventory.inventory_line_quarantine,
    "stock_file_diff": inventory.stock_file_diff,
    "refresh_all": inventory.refresh_all,
    "source_table_replicate": replicate.source_table_replicate,
    "sales_incremental_replicate": replicate.sales_incremental_replicate,
    "approx_weekly_buyers": forecasts.approx_weekly_buyers,
    "approx_supply_quantiles": forecasts.approx_supply_quantiles,
    "heavy_hitter_items": forecasts.heavy_hitter_items,
    "demand_smoothing_forecast": forecasts.demand_smoothing_forecast,
    "weeks_to_stockout": forecasts.weeks_to_stockout,
    "weekly_demand_model": forecasts.weekly_demand_model,
}
JOBS.update({name: getattr(reports, name) for name in [
    "calendar_check", "closing_stock_weekly", "channel_sales_union", "weekly_sales_inventory_as_written",
    "item_week_supply", "low_stock_items", "top_bottom_items", "low_supply_items", "low_stock_streaks",
    "warehouse_weekly_summary", "category_weekly_sales", "channel_weekly_split", "dead_stock_weeks",
    "sales_without_stock", "item_year_over_year", "returns_weekly", "item_rolling_demand",
    "low_stock_by_category", "fact_high_water_marks", "sales_line_quality", "sales_arrival_lag",
    "sales_repeat_rows", "customer_purchase_span", "stock_snapshot_gaps"]})
JOBS.update({name: getattr(planning, name) for name in [
    "stock_transfer_plan", "stock_movements", "inventory_turnover", "stock_age", "reorder_plan", "split_shipments",
    "items_bought_together", "item_abc_classes", "customer_segments", "customer_cohort_retention", "customer_channel_mix",
    "customer_sales_fact", "sales_fact_reconciliation", "daily_fact_sorted_write"]})


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m shelfwise", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("folder", help="folder holding <table>.parquet source tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)
    spark = build_session(f"shelfwise-{args.job}", master=args.master)
    result = JOBS[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
