"""Connected components of a link table, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.staging import staged


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node of ``links``; a component is named by its smallest node.

    Alternates two steps until nothing changes: every node points its larger neighbours at
    the smallest node it knows, then its smaller ones. Each step is a minimum per node,
    combined before the shuffle, and a join that adaptive execution may split, so a node
    with very many links is no single task's work. Links with a null end are ignored; a link
    from a node to itself yields the node as its own component.
    """
    known = links.select(F.col(a).alias("a"), F.col(b).alias("b")).dropna()
    edges = staged(
        known.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(), "links")
    loops = edges.where("hi = lo").select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    edges, before = edges.where("hi > lo"), None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            break
        before = mark
        edges = staged(_small_star(_large_star(edges)), "links")
    found = edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    roots = edges.select(F.col("lo").alias("node"), F.col("lo").alias("component"))
    return found.union(roots).union(loops).groupBy("node").agg(F.min("component").alias("component"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Larger neighbours of each node link to the smallest node among it and its neighbours."""
    lowest = edges.groupBy(F.col("hi").alias("lo")).agg(F.min("lo").alias("least"))
    return (edges.join(lowest, "lo", "left")
            .select("hi", F.coalesce("least", "lo").alias("lo")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Smaller neighbours of each node, and the node, link to the smallest of them."""
    lowest = edges.groupBy("hi").agg(F.min("lo").alias("least"))
    moved = (edges.join(lowest, "hi").where("lo > least")
             .select(F.col("lo").alias("hi"), F.col("least").alias("lo")))
    return moved.union(lowest.select("hi", "least")).distinct()
