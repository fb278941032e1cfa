"""What sells most, and what sells together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Items of one order whose pairs are listed by one task; larger orders are dealt into blocks of about this size.
ORDER_BLOCK = 200
#: Pairs that one task lists and adds up before they are shuffled, which bounds its memory.
TASK_PAIRS = 1 << 19


def order_items(lines: DataFrame) -> DataFrame:
    """Each order's items, once each: those with a line of positive quantity."""
    return lines.where(F.col("quantity") > 0).select("channel", "order_number", "item_sk").distinct()


def items_bought_together(items: DataFrame, block: int = ORDER_BLOCK, task_pairs: int = TASK_PAIRS) -> DataFrame:
    """Every pair of items that share an order, with how much more often they do than chance would have it.

    ``items`` is the result of ``order_items``. An order with more than ``block`` items is dealt into blocks, and each
    pair of its blocks is a group of its own, so a huge order spreads over many tasks. Pairs are added up before
    they are shuffled, about ``task_pairs`` in a task, so more orders mean more tasks and not larger ones. Items'
    own counts are joined to finished pairs.
    """
    order = ["channel", "order_number"]
    size = F.col("size").cast("double")
    # An item counts as a pair with itself, so that orders of one item are spread too.
    orders, listed = (items.groupBy(*order).agg(F.count("*").alias("size"))
                      .agg(F.count("*"), F.coalesce(F.sum(size * (size + 1) / 2), F.lit(0.0))).first())
    tasks = 1 + int(listed // task_pairs)
    spread = items.repartition(tasks, *order)
    large = spread.groupBy(*order).agg(F.count("*").alias("size")).where(F.col("size") > block)
    parts = F.coalesce(F.ceil(F.col("size") / block), F.lit(1))
    dealt = spread.join(large, order, "left").withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("item_sk"), "parts"))
    group = [*order, "low", "high"]
    grouped = (dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
               .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
               .repartition(tasks, *group).groupBy(*group)
               .agg(F.array_sort(F.collect_list(F.struct("item_sk", "part"))).alias("members")))

    def later(member: Column) -> Column:
        return (member["item_sk"] > F.col("a.item_sk")) & ((F.col("low") == F.col("high")) | (member["part"] != F.col("a.part")))
    pairs = (grouped.select("low", "high", "members", F.explode("members").alias("a"))
             .select(F.col("a.item_sk").alias("item_a_sk"), F.explode(F.filter("members", later)).alias("b"))
             .groupBy("item_a_sk", F.col("b.item_sk").alias("item_b_sk")).agg(F.count("*").alias("orders_both")))
    counts = items.groupBy("item_sk").agg(F.count("*").alias("orders"))
    return (pairs.join(counts.select(F.col("item_sk").alias("item_a_sk"), F.col("orders").alias("orders_a")), "item_a_sk")
            .join(counts.select(F.col("item_sk").alias("item_b_sk"), F.col("orders").alias("orders_b")), "item_b_sk")
            .select("item_a_sk", "item_b_sk", "orders_both", "orders_a", "orders_b",
                    (F.col("orders_both") * float(orders) / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


def abc_classes(ordered: DataFrame, a_below: str = "0.80", b_below: str = "0.95") -> DataFrame:
    """Class items by the share of sales that better-selling items make.

    ``ordered`` holds ``item_sk``, ``sales_amt`` and ``part``: parts follow each other in descending order of amount
    and equal amounts share a part, as in a table written in sorted order. Totals run within parts, each a task of
    its own; only the parts' sums are added up in one place.
    """
    money = "decimal(38,2)"
    positive = F.greatest("sales_amt", F.lit(0)).cast(money)
    sums = ordered.groupBy("part").agg(F.sum(positive).cast(money).alias("sum"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("part", F.coalesce(F.sum("sum").over(before), F.lit(0)).cast(money).alias("offset"),
                          F.sum("sum").over(Window.partitionBy()).cast(money).alias("all"))
    upto = F.sum(positive).over(Window.partitionBy("part").orderBy(F.desc("sales_amt")))
    equal = F.sum(positive).over(Window.partitionBy("part", "sales_amt"))
    found = (ordered.select("*", (upto - equal).cast(money).alias("above")).join(offsets, "part")
             .withColumn("above", (F.col("above") + F.col("offset")).cast(money)))

    def below(limit: str) -> Column:
        return F.col("above") < F.col("all") * F.lit(limit).cast("decimal(6,4)")
    return found.select(
        "item_sk", "sales_amt", F.when(F.col("all") > 0, F.col("above").cast("double") / F.col("all").cast("double")).alias("share_above"),
        F.when(F.col("all") <= 0, "C").when(below(a_below), "A").when(below(b_below), "B").otherwise("C").alias("abc_class"))
