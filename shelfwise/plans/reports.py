"""Report jobs over the sales and stock facts. Each takes a session and the folder of
source tables and returns the report as a DataFrame; nothing is collected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import quality, reports
from shelfwise.operators.calendar import calendar_faults
from shelfwise.operators.inventory import closing_stock, snapshot_gaps
from shelfwise.operators.sales import daily_fact, kept_lines, lines_with_week, union_channels
from shelfwise.operators.weekly import (all_snapshots_from_sums, weekly_fact_from_lines, weekly_groups_from_lines,
                                        weekly_sums_from_lines)
from shelfwise.plans.sources import Sources


class _Facts:
    """The facts of one folder, built lazily as DataFrames for the reports."""

    def __init__(self, spark: SparkSession, folder: str):
        self.src = Sources(spark, folder)
        self.cal = self.src.calendar()

    def daily(self) -> DataFrame:
        return daily_fact(self.src.lines(), self.cal)

    def weekly(self) -> DataFrame:
        return weekly_fact_from_lines(self.src.lines(), self.src.inventory(), self.cal)

    def weekly_groups(self) -> DataFrame:
        return weekly_groups_from_lines(self.src.lines(), self.cal)

    def closing(self) -> DataFrame:
        return closing_stock(self.src.inventory(), self.cal)

    def lines_wk(self) -> DataFrame:
        return lines_with_week(self.src.lines(), self.cal)


def calendar_check(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar faults that would lose or multiply sales; empty when fit for the weekly fact."""
    return calendar_faults(Sources(spark, folder).table("date_dim"))


def closing_stock_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Each week's last stock snapshot per item and warehouse."""
    return _Facts(spark, folder).closing()


def channel_sales_union(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines of both channels in one shape with their exact line amount."""
    src = Sources(spark, folder)
    lines = union_channels(src.table("catalog_sales"), src.table("web_sales"))
    return lines.select("channel", "warehouse_sk", "item_sk", "sold_date_sk", "quantity",
                        (F.col("sales_price") * F.col("quantity")).alias("sales_amt"), "net_profit")


def weekly_sales_inventory_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly fact joined to every stock snapshot of the week, for comparison."""
    f = _Facts(spark, folder)
    return all_snapshots_from_sums(weekly_sums_from_lines(f.src.lines(), f.cal), f.src.inventory(), f.cal)


def item_week_supply(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly sales, closing stock across warehouses and stock metrics per item."""
    f = _Facts(spark, folder)
    return reports.item_week_supply(f.weekly_groups(), f.closing())


def low_stock_items(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged low-stock rows labelled with item and warehouse names."""
    f = _Facts(spark, folder)
    return reports.low_stock_items(f.weekly(), f.src.table("item"), f.src.table("warehouse"))


def top_bottom_items(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Best and worst k items of each week by amount and by quantity."""
    f = _Facts(spark, folder)
    return reports.top_bottom_items(f.weekly(), f.src.table("item"), k)


def low_supply_items(spark: SparkSession, folder: str, below: float = 1) -> DataFrame:
    """Item-weeks whose weeks of supply across warehouses fall below ``below``."""
    f = _Facts(spark, folder)
    supply = reports.item_week_supply(f.weekly_groups(), f.closing())
    return reports.low_supply_items(supply, f.src.table("item"), below)


def low_stock_streaks(spark: SparkSession, folder: str, min_weeks: int = 3) -> DataFrame:
    """Runs of at least ``min_weeks`` consecutive flagged weeks per warehouse and item."""
    return reports.low_stock_streaks(_Facts(spark, folder).weekly(), min_weeks)


def warehouse_weekly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per warehouse and week: items, flagged items, quantity, amount and stock."""
    return reports.warehouse_weekly_summary(_Facts(spark, folder).weekly())


def category_weekly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly sales per item category with the category's rank in the week."""
    f = _Facts(spark, folder)
    return reports.category_weekly_sales(f.lines_wk(), f.src.table("item"))


def channel_weekly_split(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly lines, quantity, amount and profit per channel."""
    return reports.channel_weekly_split(_Facts(spark, folder).lines_wk())


def dead_stock_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Item-warehouse-weeks with stock on hand and no sales."""
    f = _Facts(spark, folder)
    return reports.dead_stock_weeks(f.closing(), f.lines_wk())


def sales_without_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly fact rows with no stock snapshot, read as zero stock and flagged."""
    f = _Facts(spark, folder)
    return reports.sales_without_stock(f.weekly(), f.closing())


def item_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each item's weekly quantity against the same week of the previous year."""
    return reports.item_year_over_year(reports.item_week_qty(_Facts(spark, folder).lines_wk()))


def returns_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly sold and returned quantity per item."""
    return reports.returns_weekly(_Facts(spark, folder).lines_wk())


def item_rolling_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing four-week quantity and amount per warehouse and item."""
    return reports.item_rolling_demand(_Facts(spark, folder).weekly())


def low_stock_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Per week and category: fact rows and flagged rows, items and quantity."""
    f = _Facts(spark, folder)
    return reports.low_stock_by_category(f.weekly(), f.src.table("item"))


def fact_high_water_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Where the next incremental refresh of each fact starts."""
    f = _Facts(spark, folder)
    return reports.high_water_marks(f.daily(), f.weekly())


def sales_line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines per channel and defect."""
    src = Sources(spark, folder)
    return quality.sales_line_quality(src.lines(), src.calendar(require_weeks=False),
                                      src.table("warehouse"), src.table("item"))


def sales_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Days from sale to arrival in the raw layer, per channel."""
    src = Sources(spark, folder)
    return quality.sales_arrival_lag(src.lines(), src.calendar(require_weeks=False))


def sales_repeat_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sales rows replicated more than once."""
    return quality.sales_repeat_rows(Sources(spark, folder).lines())


def customer_purchase_span(spark: SparkSession, folder: str) -> DataFrame:
    """Per buyer: first and last sale day, lines per channel and exact amount."""
    lines = kept_lines(Sources(spark, folder).lines()).where(F.col("bill_customer_sk").isNotNull())
    return (lines.groupBy("bill_customer_sk")
            .agg(F.min("sold_date_sk").alias("first_sale_date_sk"),
                 F.max("sold_date_sk").alias("last_sale_date_sk"),
                 F.count(F.when(F.col("channel") == "catalog", 1)).alias("catalog_lines"),
                 F.count(F.when(F.col("channel") == "web", 1)).alias("web_lines"),
                 F.sum(F.col("sales_price") * F.col("quantity")).cast("decimal(38,2)").alias("sales_amt")))


def stock_snapshot_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of weeks with no stock snapshot inside an item-warehouse's snapshot history;
    the weekly fact reads those weeks as zero stock."""
    f = _Facts(spark, folder)
    return snapshot_gaps(f.src.inventory(), f.cal)
