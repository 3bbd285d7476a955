"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmatch.llm.workspace import saved


def _toward_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Replace each node's links by links from its neighbours to the smallest node around it."""
    if both_ways:
        sides = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = links
    smallest = sides.groupBy("a").agg(F.min("b").alias("m")) \
        .select(F.col("a").alias("node"), F.least("a", "m").alias("m"))
    moved = sides.where(F.col("b") > F.col("a")) if both_ways else sides
    joined = moved.join(smallest, moved["a"] == smallest["node"]).select("b", "m")
    if not both_ways:
        joined = joined.union(smallest.select(F.col("node").alias("b"), "m"))
    return joined.where(F.col("b") != F.col("m")) \
        .select(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b")).distinct()


def connected_components(links: DataFrame, label: str = "components") -> DataFrame:
    """``(node, component)`` for every node of ``links``; the component is its smallest node.

    ``links`` has two columns of one orderable type. Nulls and self-links are
    ignored, so a node without another link is absent from the result. The
    alternating large-star and small-star steps only aggregate and join by
    node: no node's neighbours are ever gathered in one place, and a hub's
    rows can be split among tasks. Each pass is saved, and the passes end when
    the links no longer change.
    """
    left, right = links.columns
    current = links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")) \
        .where(F.col(left).isNotNull() & F.col(right).isNotNull()).where("a != b").distinct()
    current = saved(current, label)
    mark = None
    while True:
        found = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(found) == mark or found[0] == 0:
            break
        mark = tuple(found)
        current = saved(_toward_smallest(_toward_smallest(current, True), False), label)
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .union(current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
