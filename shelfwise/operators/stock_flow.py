"""Where stock goes: transfers that would cover shortages, movements between counts, turnover, age and reorders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.calendar import week_starts
from shelfwise.operators.sales import kept_lines


def transfer_plan(weekly: DataFrame, dead: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Per week and item, what warehouses short of a week's sales get from those with stock to spare.

    ``weekly`` is the weekly fact, ``dead`` holds stock without sales (``item_sk, warehouse_sk, sold_wk_sk,
    closing_qty``); only warehouses of the ``warehouse`` table take part. All that is spare lies on one line, givers
    end to end, and all that is short on another. Laid side by side, each stretch between two ends has one giver
    and one receiver, which makes it a transfer. One window finds them, without pairing warehouses.
    """
    need = weekly.select("sold_wk_sk", "item_sk", "warehouse_sk", (F.col("inv_qty_wk") - F.col("sum_qty_wk")).alias("spare"))
    idle = dead.select("sold_wk_sk", "item_sk", "warehouse_sk", F.col("closing_qty").alias("spare"))
    known = warehouse.select(F.col("w_warehouse_sk").alias("warehouse_sk"))
    places = need.unionByName(idle).where("spare <> 0").join(known, "warehouse_sk", "left_semi")

    side = places.withColumn("gives", F.col("spare") > 0)
    along = Window.partitionBy("sold_wk_sk", "item_sk", "gives").orderBy("warehouse_sk")
    ends = side.withColumn("end", F.sum(F.abs("spare")).over(along.rowsBetween(Window.unboundedPreceding, 0)))
    line = Window.partitionBy("sold_wk_sk", "item_sk").orderBy("end", "gives")
    ahead = line.rowsBetween(0, Window.unboundedFollowing)
    return (ends.select(
        "sold_wk_sk", "item_sk",
        F.first(F.when(F.col("gives"), F.col("warehouse_sk")), ignorenulls=True).over(ahead).alias("from_warehouse_sk"),
        F.first(F.when(~F.col("gives"), F.col("warehouse_sk")), ignorenulls=True).over(ahead).alias("to_warehouse_sk"),
        (F.col("end") - F.lag("end", 1, 0).over(line)).cast("bigint").alias("qty"))
        .where("qty > 0 AND from_warehouse_sk IS NOT NULL AND to_warehouse_sk IS NOT NULL"))


def _counts(lines: DataFrame, inventory: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each stock count with the running ``total`` of sales up to it and the count ``before``, per item and warehouse.

    Sales and counts are first summed by day, so that one pass in order of days carries the running total of sales
    from count to count; a window holds one item and warehouse, at most one row a day.
    """
    sold = (kept_lines(lines).where(F.col("warehouse_sk").isNotNull())
            .select("item_sk", "warehouse_sk", F.col("sold_date_sk").alias("day"), "quantity", F.lit(None).cast("bigint").alias("stock")))
    counted = (inventory.where(F.col("inv_quantity_on_hand").isNotNull())
               .join(calendar.select(F.col("d_date_sk").alias("inv_date_sk")), "inv_date_sk", "left_semi")
               .select(F.col("inv_item_sk").alias("item_sk"), F.col("inv_warehouse_sk").alias("warehouse_sk"),
                       F.col("inv_date_sk").alias("day"), F.lit(None).cast("bigint").alias("quantity"),
                       F.col("inv_quantity_on_hand").alias("stock")))
    days = (sold.unionByName(counted).groupBy("item_sk", "warehouse_sk", "day")
            .agg(F.sum("quantity").alias("quantity"), F.max("stock").alias("stock")))
    in_order = Window.partitionBy("item_sk", "warehouse_sk").orderBy("day")
    counts = days.withColumn("total", F.coalesce(F.sum("quantity").over(in_order), F.lit(0))).where(F.col("stock").isNotNull())
    return counts.withColumn("before", F.lag(F.struct("day", "stock", "total")).over(in_order))


def stock_movements(lines: DataFrame, inventory: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each stock count against the one before it and the sales in between, per item and warehouse."""
    sold_qty = (F.col("total") - F.col("before.total")).cast("bigint")
    return _counts(lines, inventory, calendar).where(F.col("before").isNotNull()).select(
        "item_sk", "warehouse_sk", F.col("day").alias("closing_date_sk"), F.col("before.day").alias("opening_date_sk"),
        F.col("before.stock").alias("opening_qty"), sold_qty.alias("sold_qty"), F.col("stock").alias("closing_qty"),
        (F.col("stock") - F.col("before.stock") + sold_qty).alias("received_qty"))


def inventory_turnover(groups: DataFrame, closing: DataFrame, calendar: DataFrame, weeks: int = 13) -> DataFrame:
    """Quantity sold over the mean closing stock of the last ``weeks`` weeks, for each week with a stock count.

    ``groups`` holds weekly sales by warehouse, item and ``sold_wk_sk``. Weeks without a count still add their
    sales; unknown stock stays out of the mean. Sales and stock share one window by the week's Sunday key.
    """
    starts = week_starts(calendar).select(F.col("sold_wk_sk").alias("wk_sk"), "yr_num", "wk_num")
    stock = closing.join(starts, ["yr_num", "wk_num"]).select(
        "item_sk", "warehouse_sk", "wk_sk", F.lit(None).cast("bigint").alias("sold"), "closing_qty", F.lit(True).alias("counted"))
    sold = groups.where(F.col("warehouse_sk").isNotNull()).select(
        "item_sk", "warehouse_sk", F.col("sold_wk_sk").alias("wk_sk"), F.col("sum_qty_wk").cast("bigint").alias("sold"),
        F.lit(None).cast("bigint").alias("closing_qty"), F.lit(None).cast("boolean").alias("counted"))
    last = Window.partitionBy("item_sk", "warehouse_sk").orderBy("wk_sk").rangeBetween(-7 * (weeks - 1), 0)
    found = stock.unionByName(sold).select(
        "item_sk", "warehouse_sk", "wk_sk", "counted", F.coalesce(F.sum("sold").over(last), F.lit(0)).cast("bigint").alias("sold_qty"),
        F.count("closing_qty").over(last).cast("int").alias("stock_weeks"), F.avg("closing_qty").over(last).alias("avg_stock"))
    return found.where("counted").drop("counted").withColumn("turnover", F.try_divide(F.col("sold_qty").cast("double"), F.col("avg_stock")))


def stock_age(lines: DataFrame, inventory: DataFrame, calendar: DataFrame) -> DataFrame:
    """Since when each warehouse's latest stock has been there, if what came first left first.

    Going back from the latest count, each receipt accounts for what it brought until no stock is left over;
    the first count accounts for the rest. One window by item and warehouse, over its counts.
    """
    in_order = Window.partitionBy("item_sk", "warehouse_sk").orderBy("day")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    came = F.greatest(F.col("stock") - F.col("before.stock") + F.col("total") - F.col("before.total"), F.lit(0))
    counts = (_counts(lines, inventory, calendar).withColumn("came", F.coalesce(came, F.lit(0)))
              .withColumn("later", F.coalesce(F.sum("came").over(in_order.rowsBetween(1, Window.unboundedFollowing)), F.lit(0)))
              .withColumn("last", F.last(F.struct("day", "stock")).over(whole)))
    rest = F.col("last.stock") - F.col("later")
    left = counts.select("item_sk", "warehouse_sk", F.col("day").alias("received_date_sk"),
                         F.when(F.col("before").isNull(), rest).otherwise(F.least(rest, "came")).cast("bigint").alias("left_qty"),
                         F.col("last.day").alias("stock_date_sk")).where("left_qty > 0")
    received, stock = (calendar.select(F.col("d_date_sk").alias(f"{c}_date_sk"), F.col("d_date").alias(f"{c}_date"))
                       for c in ("received", "stock"))
    return (left.join(received, "received_date_sk").join(stock, "stock_date_sk")
            .select("item_sk", "warehouse_sk", "received_date_sk", "left_qty", "stock_date_sk",
                    F.date_diff("stock_date", "received_date").alias("age_days")))


def reorder_plan(groups: DataFrame, closing: DataFrame, calendar: DataFrame, weeks: int = 13, cover_weeks: float = 3,
                 safety: float = 1.645) -> DataFrame:
    """How much of each item to order for each warehouse that has stock counts.

    Stock should last ``cover_weeks`` at the mean demand of the last ``weeks`` weeks, plus ``safety`` deviations of
    that demand. ``groups`` holds weekly sales by warehouse, item and ``sold_wk_sk``; weeks without sales count as 0.
    Sales and stock meet in one aggregation, and sums of squares are exact.
    """
    starts = week_starts(calendar)
    # One date: the window ends with the latest week that has a count.
    last = closing.select("yr_num", "wk_num").distinct().join(starts, ["yr_num", "wk_num"]).agg(F.max("sold_wk_sk")).first()[0]
    nothing = F.lit(None).cast("bigint")
    stock = closing.select("item_sk", "warehouse_sk", "closing_qty", F.when(F.col("closing_qty").isNotNull(), F.col("closing_date_sk")).alias("day"),
                           F.lit(True).alias("counted"), nothing.alias("qty"))
    sold = (groups.where(F.col("warehouse_sk").isNotNull() & (F.col("sold_wk_sk") > F.lit(last) - 7 * weeks) & (F.col("sold_wk_sk") <= F.lit(last)))
            .select("item_sk", "warehouse_sk", nothing.alias("closing_qty"), nothing.alias("day"),
                    F.lit(None).cast("boolean").alias("counted"), F.col("sum_qty_wk").cast("bigint").alias("qty")))
    exact = F.col("qty").cast("decimal(19,0)")
    found = (stock.unionByName(sold).groupBy("item_sk", "warehouse_sk")
             .agg(F.max("counted").alias("counted"), F.coalesce(F.max_by("closing_qty", "day"), F.lit(0)).cast("bigint").alias("stock_qty"),
                  F.coalesce(F.sum("qty"), F.lit(0)).alias("total"), F.coalesce(F.sum(exact * exact), F.lit(0)).alias("squares"))
             .where("counted"))
    spread = F.col("squares") * weeks - F.col("total").cast("decimal(19,0)") * F.col("total").cast("decimal(19,0)")
    need = F.col("mean_qty") * float(cover_weeks) + F.lit(float(safety)) * F.col("sd_qty") * F.sqrt(F.lit(float(cover_weeks)))
    return (found.select("item_sk", "warehouse_sk", "stock_qty", (F.col("total") / weeks).alias("mean_qty"),
                         (F.sqrt(spread.cast("double")) / weeks).alias("sd_qty"))
            .withColumn("need_qty", need)
            .withColumn("order_qty", F.greatest(F.ceil(F.col("need_qty") - 0.000001 - F.col("stock_qty")), F.lit(0)).cast("bigint")))


def split_shipments(lines: DataFrame, inventory: DataFrame, calendar: DataFrame) -> DataFrame:
    """Orders sent from several warehouses, and one warehouse that had the stock to send all of each.

    Wanted days of an item are laid among each warehouse's counts of it, and one pass in order of days carries the last
    count before each: work grows with items, warehouses and days, not with orders times counts. An order then
    needs a warehouse that could have sent as many of its lines as it has.
    """
    sent = kept_lines(lines).where((F.col("quantity") > 0) & F.col("warehouse_sk").isNotNull())
    order = ["channel", "order_number"]
    split = (sent.groupBy(*order).agg(F.count_distinct("item_sk").alias("items"), F.count_distinct("warehouse_sk").alias("warehouses"))
             .where("warehouses > 1"))
    # Of an order's lines for one item and day the largest decides.
    wanted = (sent.join(split.select(*order), order, "left_semi").groupBy(*order, "item_sk", F.col("sold_date_sk").alias("day"))
              .agg(F.max("quantity").alias("quantity")))
    counted = (inventory.where(F.col("inv_quantity_on_hand").isNotNull() & F.col("inv_warehouse_sk").isNotNull())
               .join(calendar.select(F.col("d_date_sk").alias("inv_date_sk")), "inv_date_sk", "left_semi")
               .groupBy(F.col("inv_item_sk").alias("item_sk"), F.col("inv_warehouse_sk").alias("place"), F.col("inv_date_sk").alias("day"))
               .agg(F.max("inv_quantity_on_hand").alias("stock")))
    asked = (wanted.select("item_sk", "day").distinct().join(counted.select("item_sk", "place").distinct(), "item_sk")
             .select("item_sk", "place", "day", F.lit(None).cast("bigint").alias("stock"), F.lit(True).alias("asked")))
    before = Window.partitionBy("item_sk", "place").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    stock = (counted.withColumn("asked", F.lit(False)).unionByName(asked)
             .withColumn("held", F.last("stock", ignorenulls=True).over(before)).where("asked AND held > 0")
             .select("item_sk", "place", "day", "held"))
    able = (wanted.join(stock, ["item_sk", "day"]).where("held >= quantity").groupBy(*order, "place").agg(F.count("*").alias("lines")))
    needed = wanted.groupBy(*order).agg(F.count("*").alias("lines"))
    single = able.join(needed, [*order, "lines"]).groupBy(*order).agg(F.min("place").alias("single_warehouse_sk"))
    return split.join(single, order, "left").select(*order, "items", "warehouses", "single_warehouse_sk")
