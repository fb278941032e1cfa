"""Weekly reports over the facts: best and worst items, low supply and low stock, streaks,
summaries per warehouse, category and channel, dead stock, returns and trends.

Every report aggregates before it joins labels, so label joins see one row per group
rather than one per sales line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import money_from_double, money_to_double, ratio6, zero_fill
from shelfwise.operators.sales import with_amount


def _labels(item: DataFrame) -> DataFrame:
    return item.select(F.col("i_item_sk").alias("item_sk"), "i_product_name")


def low_stock_items(weekly: DataFrame, item: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Flagged weekly rows with item and warehouse names (NULL when absent)."""
    wh = warehouse.select(F.col("w_warehouse_sk").alias("warehouse_sk"), "w_warehouse_name")
    return (weekly.where("low_stock_flg_wk")
            .join(_labels(item), "item_sk", "left")
            .join(wh, "warehouse_sk", "left")
            .select("warehouse_sk", "item_sk", "sold_wk_sk", "sold_wk_num", "sold_yr_num",
                    "sum_qty_wk", "inv_qty_wk", "w_warehouse_name", "i_product_name"))


def top_bottom_items(weekly: DataFrame, item: DataFrame, k: int = 5) -> DataFrame:
    """The k best and worst items of each week by amount and by quantity.

    Each (week, item) row is fanned out to its four (measure, direction) rankings so one
    window ranks them all; ``rank() <= k`` lets Spark keep only the top k of each window
    partition on the map side before the shuffle. Ties share a rank.
    """
    per_item = (weekly.groupBy("sold_wk_sk", "item_sk")
                .agg(F.sum("sum_qty_wk").cast("bigint").alias("sum_qty"),
                     F.sum(money_from_double("sum_amt_wk")).cast("decimal(38,2)").alias("sum_amt")))
    fan = F.explode(F.array(
        *[F.struct(F.lit(m).alias("measure"), F.lit(d).alias("direction"),
                   ((-1 if d == "top" else 1) * F.col(col).cast("decimal(38,2)")).alias("score"))
          for m, col in (("amount", "sum_amt"), ("quantity", "sum_qty"))
          for d in ("top", "bottom")]))
    ranked = (per_item.select("*", fan.alias("r"))
              .select("sold_wk_sk", "item_sk", "sum_qty", "sum_amt", "r.*")
              .withColumn("rank", F.rank().over(
                  Window.partitionBy("sold_wk_sk", "measure", "direction").orderBy("score")))
              .where(F.col("rank") <= k))
    return (ranked.join(_labels(item), "item_sk", "left")
            .select("sold_wk_sk", "measure", "direction", "item_sk",
                    F.col("rank").cast("int").alias("rank"), "sum_qty", "sum_amt", "i_product_name"))


def item_week_supply(groups: DataFrame, closing: DataFrame) -> DataFrame:
    """Per item and week across all warehouses (NULL warehouse included): sales from the
    weekly groups before their positive filter, closing stock, and stock metrics."""
    sales = (groups
             .groupBy("item_sk", "sold_wk_sk", "sold_wk_num", "sold_yr_num")
             .agg(F.sum("sum_qty_wk").alias("sum_qty_wk"), F.sum("amt_exact").alias("amt_exact")))
    stock = (closing.groupBy("item_sk", F.col("yr_num").cast("bigint").alias("sold_yr_num"),
                             F.col("wk_num").cast("bigint").alias("sold_wk_num"))
             .agg(F.sum(zero_fill("closing_qty")).alias("stock")))
    joined = (sales.where(F.col("sum_qty_wk") > 0)
              .join(stock, ["item_sk", "sold_yr_num", "sold_wk_num"], "left")
              .withColumn("inv_on_hand_qty_wk", zero_fill("stock").cast("bigint")))
    return joined.select(
        "item_sk", "sold_wk_sk", "sold_wk_num", "sold_yr_num",
        F.col("sum_qty_wk").cast("bigint").alias("sum_qty_wk"),
        money_to_double("amt_exact").alias("sum_amt_wk"),
        ratio6("sum_qty_wk", F.lit(7)).alias("avg_qty_dy"),
        "inv_on_hand_qty_wk",
        ratio6("inv_on_hand_qty_wk", "sum_qty_wk").alias("wks_sply"),
        (F.col("sum_qty_wk") > F.col("inv_on_hand_qty_wk") * 7).alias("low_stock_flg_wk"))


def low_supply_items(supply: DataFrame, item: DataFrame, below: float = 1) -> DataFrame:
    """Item-weeks whose weeks of supply fall below ``below``."""
    return (supply.where(F.col("wks_sply") < F.lit(below))
            .join(_labels(item), "item_sk", "left")
            .select("item_sk", "sold_wk_sk", "sum_qty_wk", "inv_on_hand_qty_wk", "wks_sply",
                    "i_product_name"))


def low_stock_streaks(weekly: DataFrame, min_weeks: int = 3) -> DataFrame:
    """Maximal runs of flagged weeks 7 days apart per warehouse and item.

    Within one warehouse and item, ``sold_wk_sk - 7 * row_number`` is constant along a run
    of consecutive flagged weeks and changes at every gap, so it names the run; the window
    holds one item-warehouse's flagged weeks only.
    """
    flagged = weekly.where(F.col("warehouse_sk").isNotNull() & F.col("low_stock_flg_wk"))
    w = Window.partitionBy("warehouse_sk", "item_sk").orderBy("sold_wk_sk")
    runs = (flagged.withColumn("run", F.col("sold_wk_sk") - F.row_number().over(w) * 7)
            .groupBy("warehouse_sk", "item_sk", "run")
            .agg(F.min("sold_wk_sk").alias("first_wk_sk"), F.max("sold_wk_sk").alias("last_wk_sk"),
                 F.count(F.lit(1)).cast("int").alias("weeks"),
                 F.sum("sum_qty_wk").cast("bigint").alias("total_qty")))
    return runs.where(F.col("weeks") >= min_weeks).drop("run")


def warehouse_weekly_summary(weekly: DataFrame) -> DataFrame:
    """Per warehouse (NULL its own group) and week: rows, flagged rows, sales and stock."""
    return (weekly.groupBy("warehouse_sk", "sold_wk_sk")
            .agg(F.count(F.lit(1)).alias("items"),
                 F.count(F.when(F.col("low_stock_flg_wk"), 1)).alias("flagged_items"),
                 F.sum("sum_qty_wk").cast("bigint").alias("sum_qty"),
                 money_to_double(F.sum(money_from_double("sum_amt_wk"))).alias("sum_amt"),
                 F.sum("inv_qty_wk").cast("bigint").alias("stock")))


def _category(item: DataFrame) -> DataFrame:
    return item.select(F.col("i_item_sk").alias("item_sk"), "i_category")


def category_weekly_sales(lines_wk: DataFrame, item: DataFrame) -> DataFrame:
    """Weekly sales per item category, ranked by amount within the week.

    Lines are first summed per week and item, so the category lookup joins one row per
    item-week and distinct items become a plain count.
    """
    per_item = (with_amount(lines_wk).groupBy("yr_num", "wk_num", "item_sk")
                .agg(F.sum("quantity").alias("qty"), F.sum("sales_amt").alias("amt")))
    per_cat = (per_item.join(_category(item), "item_sk", "left")
               .groupBy("yr_num", "wk_num", "i_category")
               .agg(F.count(F.lit(1)).alias("items"), F.sum("qty").cast("bigint").alias("sum_qty"),
                    F.sum("amt").cast("decimal(38,2)").alias("sum_amt")))
    w = Window.partitionBy("yr_num", "wk_num").orderBy(F.desc("sum_amt"))
    return per_cat.select(F.col("yr_num").cast("int"), F.col("wk_num").cast("int"), "i_category",
                          "items", "sum_qty", "sum_amt", F.rank().over(w).cast("int").alias("rank_amt"))


def channel_weekly_split(lines_wk: DataFrame) -> DataFrame:
    """Weekly lines, quantity, exact amount and profit per channel."""
    return (with_amount(lines_wk).groupBy("yr_num", "wk_num", "channel")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("quantity"),
                 F.sum("sales_amt").cast("decimal(38,2)").alias("sales_amt"),
                 F.sum("net_profit").cast("decimal(38,2)").alias("net_profit"))
            .select(F.col("yr_num").cast("int"), F.col("wk_num").cast("int"), "channel", "lines",
                    "quantity", "sales_amt", "net_profit"))


def dead_stock_weeks(closing: DataFrame, lines_wk: DataFrame) -> DataFrame:
    """Item-warehouse-weeks holding stock with no kept sales line that week.

    The sold keys are deduplicated first (map-side), so a hot item ships one row per task
    and week to the anti join rather than every line."""
    sold = lines_wk.select("item_sk", "warehouse_sk", "yr_num", "wk_num").distinct()
    return (closing.where(F.col("closing_qty") > 0)
            .join(sold, ["item_sk", "warehouse_sk", "yr_num", "wk_num"], "left_anti")
            .select("item_sk", "warehouse_sk", "yr_num", "wk_num", "closing_qty"))


def sales_without_stock(weekly: DataFrame, closing: DataFrame) -> DataFrame:
    """Weekly fact rows with no snapshot that week; a NULL warehouse never has one."""
    stock = closing.select("item_sk", "warehouse_sk",
                           F.col("yr_num").cast("bigint").alias("sold_yr_num"),
                           F.col("wk_num").cast("bigint").alias("sold_wk_num"))
    return (weekly.join(stock, ["warehouse_sk", "item_sk", "sold_yr_num", "sold_wk_num"], "left_anti")
            .select("warehouse_sk", "item_sk", "sold_wk_sk", "sum_qty_wk", "low_stock_flg_wk"))


def item_week_qty(lines_wk: DataFrame) -> DataFrame:
    """Quantity per item, year and week of the kept lines whose day is in the calendar:
    the same sums as the daily fact's rows with a week, in one aggregation."""
    return (lines_wk.groupBy("item_sk", F.col("yr_num").cast("bigint").alias("sold_yr_num"),
                             F.col("wk_num").cast("bigint").alias("sold_wk_num"))
            .agg(F.sum("quantity").cast("bigint").alias("qty")))


def item_year_over_year(qty: DataFrame) -> DataFrame:
    """Each item's weekly quantity against the same week number a year earlier (0 if none).

    A window holds one item's years of one week number."""
    year_before = Window.partitionBy("item_sk", "sold_wk_num").orderBy("sold_yr_num").rangeBetween(-1, -1)
    return (qty.select("item_sk", "sold_yr_num", "sold_wk_num", "qty",
                       zero_fill(F.sum("qty").over(year_before)).cast("bigint").alias("prev_qty"))
            .withColumn("change", F.col("qty") - F.col("prev_qty")))


def returns_weekly(lines_wk: DataFrame) -> DataFrame:
    """Weekly sold and returned quantity per item; returns are negative lines."""
    q = F.col("quantity")
    return (lines_wk.groupBy("item_sk", "yr_num", "wk_num")
            .agg(F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("bigint").alias("sold_qty"),
                 F.coalesce(F.sum(F.when(q < 0, -q)), F.lit(0)).cast("bigint").alias("returned_qty"),
                 F.count(F.when(q < 0, 1)).alias("return_lines"))
            .select("item_sk", F.col("yr_num").cast("int"), F.col("wk_num").cast("int"),
                    "sold_qty", "returned_qty",
                    (F.col("sold_qty") - F.col("returned_qty")).alias("net_qty"), "return_lines"))


def item_rolling_demand(weekly: DataFrame) -> DataFrame:
    """Trailing four-week quantity and amount per warehouse and item (this week and the
    three Sundays before it, 21 days back); missing weeks add nothing."""
    w = (Window.partitionBy("warehouse_sk", "item_sk").orderBy("sold_wk_sk")
         .rangeBetween(-21, 0))
    return (weekly.where(F.col("warehouse_sk").isNotNull())
            .select("warehouse_sk", "item_sk", "sold_wk_sk",
                    F.sum("sum_qty_wk").over(w).cast("bigint").alias("qty_4wk"),
                    F.count(F.lit(1)).over(w).cast("int").alias("weeks_present"),
                    money_to_double(F.sum(money_from_double("sum_amt_wk")).over(w)).alias("amt_4wk")))


def low_stock_by_category(weekly: DataFrame, item: DataFrame) -> DataFrame:
    """Per week and item category: fact rows, flagged rows, flagged items and quantity."""
    flag = F.col("low_stock_flg_wk")
    return (weekly.join(_category(item), "item_sk", "left")
            .groupBy("sold_wk_sk", "i_category")
            .agg(F.count(F.lit(1)).alias("fact_rows"),
                 F.count(F.when(flag, 1)).alias("flagged_rows"),
                 F.count_distinct(F.when(flag, F.col("item_sk"))).alias("flagged_items"),
                 F.coalesce(F.sum(F.when(flag, F.col("sum_qty_wk"))), F.lit(0)).cast("bigint")
                 .alias("flagged_qty")))


def high_water_marks(daily: DataFrame, weekly: DataFrame) -> DataFrame:
    """Where the next incremental refresh of each fact starts (NULL for an empty fact)."""
    d = daily.agg(F.max("sold_date_sk").alias("mark")).select(
        F.lit("daily_aggregated_sales").alias("table_name"), F.col("mark").cast("bigint"))
    w = weekly.agg(F.max("sold_wk_sk").alias("mark")).select(
        F.lit("weekly_sales_inventory").alias("table_name"), F.col("mark").cast("bigint"))
    return d.unionByName(w)


def _drift_side(df: DataFrame, keys: list[str], cols: dict[str, str], side: str) -> DataFrame:
    return df.select(*keys, *[F.col(c).alias(f"{n}_{side}") for n, c in cols.items()],
                     F.lit(True).alias(f"in_{side}"))


def fact_drift(incremental: DataFrame, full: DataFrame, keys: list[str],
               compare: dict[str, str], carry: list[str] | None = None) -> DataFrame:
    """Keys present on one side only, or whose compared columns differ (null-safely).

    A full outer join on the keys, null-safe so a NULL warehouse matches NULL.
    """
    carry = carry or []
    inc = _drift_side(incremental, keys, {**compare, **{c: c for c in carry}}, "incremental")
    ful = _drift_side(full, keys, {**compare, **{c: c for c in carry}}, "full")
    cond = None
    for k in keys:
        c = inc[k].eqNullSafe(ful[k])
        cond = c if cond is None else cond & c
    joined = inc.join(ful, cond, "full_outer")
    differs = F.lit(False)
    for n in compare:
        differs = differs | ~F.col(f"{n}_incremental").eqNullSafe(F.col(f"{n}_full"))
    one_side = F.col("in_incremental").isNull() | F.col("in_full").isNull()
    return joined.where(one_side | differs).select(
        *[F.coalesce(inc[k], ful[k]).alias(k) for k in keys],
        *[F.coalesce(F.col(f"{c}_incremental"), F.col(f"{c}_full")).alias(c) for c in carry],
        *[F.col(f"{n}_{s}") for n in compare for s in ("incremental", "full")])
