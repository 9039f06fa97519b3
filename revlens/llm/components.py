"""Connected components of large graphs, by repeated star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.store import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of edges (u, v), where a component is named by its smallest node.

    Each round points the larger neighbours of a node to its smallest one, then the smaller ones. Only minima are gathered
    per node, so a node may have any number of neighbours. Rounds grow with the logarithm of the longest path, and each
    one's edges are written, so a lost executor costs no earlier round.
    """
    edges = stored(edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u")
        edges = stored(small.select("u", F.col("m").alias("v")).unionByName(
            small.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))).distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.toDF("node", "component").union(edges.select("v", F.col("v").alias("component")).distinct())
