"""Connected components of an undirected graph, by rounds of joins that never gather a component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logcursor.workspace import cut_lineage


def smallest_reachable(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``; component is the smallest node reachable.

    Each round turns every node's links towards the smallest neighbour: first
    for the larger neighbours, then for the smaller ones. Rounds needed grow
    with the logarithm of the graph's size. A node with many links is
    aggregated map-side; its links are never collected.
    """
    edges = cut_lineage(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    for _ in range(max_rounds):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = cut_lineage(small.unionByName(lowest.select("a", F.col("low").alias("b"))).filter("a <> b").distinct())
        # Stars are all that is left once a round changes nothing.
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            heads = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(heads)
        before = state
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")
