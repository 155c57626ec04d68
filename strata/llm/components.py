"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.shared import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """`node` and `component`, the smallest node reachable from it, for every node with a link.

    Alternates large-star and small-star steps: each node's neighbours are linked to its smallest
    neighbour, first the larger ones and then the smaller ones. The links become stars in a number
    of rounds that grows with the logarithm of the node count. Each round is a stored table.
    """
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).where("node != component").distinct()
    before = None
    while True:
        edges = stored(_small_star(_large_star(edges)), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("component").alias("node"), "component").distinct()
    return edges.unionByName(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("node").alias("u"), F.col("component").alias("v")).union(edges.select("component", "node"))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(smallest, "u").select(F.col("v").alias("node"), F.col("m").alias("component")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("node").agg(F.min("component").alias("m"))
    moved = edges.join(smallest, "node").where("component != m").select(F.col("component").alias("node"), F.col("m").alias("component"))
    return moved.union(smallest).distinct()
