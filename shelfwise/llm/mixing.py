"""Mixing document sources to target shares by weighted fair queueing.

Every source is a queue of its documents in shuffled order, once per repeat. A document's virtual
finish time is the number of words its source has sent up to and including it, over the source's
target: all sources reach their target at time 1. Sorted by that time the queues interleave in
proportion at every point, and cutting the order where the total budget is spent gives the mix.

Running sums never need a source's rows in one task: each source is cut into random groups, sums
run within a group, and the groups' totals, one row each, give what came before it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.columns import spare_name
from shelfwise.llm.staging import staged
from shelfwise.llm.words import word_count

BEFORE = (Window.unboundedPreceding, -1)


def source_targets(sizes: DataFrame, weights: list[float], budget_share: float, most_repeats: int) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)``, one row per source.

    Sources take the ``weights`` in turn, ordered by code point with null last, and share
    ``budget_share`` of all sizes by them. A target stops at ``most_repeats`` times its source's
    size; what it leaves goes to the others by weight, until none is above.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    most = F.col("source_size") * float(most_repeats)
    ranked = sizes.withColumn("weight", weight).withColumn("most", most)
    # In the order of most / weight the sources that stop early come first: a source stops if its
    # share of what those before it leave is more than it may take.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * float(budget_share)
    left = budget - F.coalesce(F.sum("most").over(order.rowsBetween(*BEFORE)), F.lit(0.0))
    weights_left = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = ranked.withColumn("level", left / weights_left)
    free = F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct(F.col("most") / F.col("weight"),
                                                                                 "level"))).over(everything)
    return (level.withColumn("free", free["level"])
            .select("source", "source_size",
                    F.least("most", F.coalesce(F.col("free") * F.col("weight"), "most")).alias("target")))


def finish_times(docs: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Rows of ``docs`` (tag, source, size) with their source's size and target, and ``sent``: its words up to each."""
    rows = docs.count()
    groups = max(1, math.isqrt(rows))
    shuffled = docs.withColumn("place", F.xxhash64("tag", F.lit(seed))).withColumn("group", F.pmod("place", F.lit(groups)))
    same = F.struct(F.col("source").isNull(), F.coalesce("source", F.lit("")))
    totals = shuffled.groupBy("source", "group").agg(F.sum("size").alias("total"))
    earlier = F.sum("total").over(Window.partitionBy("source").orderBy("group").rowsBetween(*BEFORE))
    offsets = (totals.select(same.alias("same"), "group", F.coalesce(earlier, F.lit(0)).alias("offset"))
               .join(targets.select(same.alias("same"), "source_size", "target"), "same"))
    within = F.sum("size").over(Window.partitionBy("same", "group").orderBy("place"))
    return (shuffled.withColumn("same", same).withColumn("within", within).join(offsets, ["same", "group"])
            .withColumn("sent", F.col("within") + F.col("offset")).drop("same", "group", "place", "within", "offset"))


def cut_time(turns: DataFrame, budget: float) -> float:
    """The latest finish time at which all of ``turns`` (finish, size) up to it fit the budget."""
    slots = max(1, math.isqrt(turns.count()))
    slotted = turns.where("size > 0").withColumn("slot", F.least(F.floor(F.col("finish") * slots), F.lit(4 * slots)))
    totals = slotted.groupBy("slot").agg(F.sum("size").alias("total"), F.max("finish").alias("last"))
    upto = totals.withColumn("spent", F.sum("total").over(Window.orderBy("slot")))
    over = upto.where(F.col("spent") > budget).agg(F.min(F.struct("slot", "spent", "total"))).first()[0]
    if over is None:
        return math.inf
    before = over["spent"] - over["total"]
    running = F.sum("size").over(Window.orderBy("finish"))
    last = (slotted.where(F.col("slot") == over["slot"]).withColumn("spent", running)
            .where(F.col("spent") + before <= budget).agg(F.max("finish")).first()[0])
    earlier = upto.where(F.col("slot") < over["slot"]).agg(F.max("last")).first()[0]
    return max(t for t in (last, earlier, 0.0) if t is not None)


def mix_plan(docs: DataFrame, weights: list[float], budget_share: float = 1.5, most_repeats: int = 2,
             seed: int = 0, key: str = "doc_id", source: str = "source", text: str = "text",
             size: Column | None = None) -> DataFrame:
    """What the mix takes of each document: one row per row of ``docs``.

    ``(key, size, source_size, target, taken, finish, tag)``: ``taken`` is the size times the repeats
    that the mix takes, ``finish`` the array of their virtual finish times, ``tag`` the hash of key, source
    and text. ``size`` defaults to the number of words. Null texts have size 0, a null source is a
    source of its own, rows with one tag share their finish times, other columns are left out, and
    an empty table gives an empty result. Documents without words cost nothing and are taken once. Reruns give the same mix.
    """
    rows = staged(docs.select(F.col(key).alias("key"), F.col(source).alias("source"),
                              (word_count(F.col(text)) if size is None else size).alias("size"),
                              F.xxhash64(key, source, text).alias("tag")), "mix-sizes")
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, budget_share, most_repeats)
    queued = finish_times(rows, targets, seed)
    times = F.transform(F.sequence(F.lit(0), F.lit(most_repeats - 1)),
                        lambda i: (F.col("sent") + i * F.col("source_size")) / F.col("target"))
    times = F.when(F.col("size") > 0, times).otherwise(F.array(F.lit(0.0)))
    queued = staged(queued.withColumn("finish", times), "mix-queues")
    budget = rows.agg(F.sum("size")).first()[0] or 0
    cut = cut_time(queued.select("size", F.explode("finish").alias("finish")), budget * budget_share)
    taken = F.filter("finish", lambda t: t <= cut)
    return (queued.withColumn("finish", taken).withColumn("taken", F.col("size") * F.size("finish"))
            .select(F.col("key").alias(key), "size", "source_size", "target", "taken", "finish", "tag"))


def mixed(docs: DataFrame, weights: list[float], budget_share: float = 1.5, most_repeats: int = 2,
          seed: int = 0, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The mix itself: rows of ``docs``, repeated as taken, range-sorted by virtual finish time."""
    plan = mix_plan(docs, weights, budget_share, most_repeats, seed, key, source, text)
    tag, finish = spare_name(docs, "tag"), spare_name(docs, "finish")
    times = plan.select(F.col("tag").alias(tag), F.explode("finish").alias(finish)).distinct()
    return (docs.withColumn(tag, F.xxhash64(key, source, text)).join(times, tag)
            .repartitionByRange(finish).sortWithinPartitions(finish, tag).drop(tag, finish))
