"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.plans.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b); component is its smallest node.

    Each pass hangs the larger neighbours of every node, then the smaller ones, below the smallest
    node around it, until nothing changes. Passes grow with the logarithm of the longest chain. No
    neighbourhood is gathered in one task: it is reduced to its minimum and joined back.
    """

    def hang(edges: DataFrame) -> DataFrame:
        """`edges` with the smallest node around each a."""
        lowest = edges.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("low"))
        return edges.join(lowest, "a")

    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = hang(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        joined = hang(large)
        small = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(joined.select("a", F.col("low").alias("b")))
        edges = stored(small.where("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
