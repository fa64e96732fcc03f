"""Connected components of a graph held in DataFrames.

Every round points each node's larger neighbours, then its smaller ones, at
the smallest node around it, until the graph is a set of stars. The number of
rounds grows with the logarithm of the longest path. Each round is written to
the shared checkpoint folder, so a lost executor costs no recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwatch.plans.workspace import checkpoint_root


def _point_at_smallest(edges: DataFrame) -> DataFrame:
    """For each node u of (u, v) rows, link u and all its v to the smallest of them."""
    smallest = edges.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
    linked = edges.join(smallest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return linked.unionByName(smallest.select("u", F.col("low").alias("v"))).where("u != v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (u, v); component is its smallest node.

    Direction, repeated edges and self-loops do not matter. Nodes must not be null.
    """
    checkpoint_root(edges.sparkSession)
    now = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u != v").distinct().checkpoint()
    state = None
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        large = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        now = _point_at_smallest(large).checkpoint()
        seen = now.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
