"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowgate.llm.blocks import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the `edges` (a, b); a component is named by its smallest node.

    Each step joins nodes only to their smallest neighbour, so no node's neighbours meet in one task.
    """
    edges = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        roots = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(roots, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = saved(small.union(roots.select("a", F.col("root").alias("b"))).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = state
