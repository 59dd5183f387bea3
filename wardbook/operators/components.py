"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges
never grows, and a path of n edges takes about log n iterations. Edges are stored as (`high`, `low`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.session import materialize


def connected_components(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each linked `node` with its `component` (minimum node id) and component `size`."""
    edges = links.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = materialize(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")

    sizes = edges.groupBy("low").agg((F.count("*") + 1).alias("size"))
    leaves = edges.join(_enable_skew_join(sizes), "low").select("high", "low", "size")
    return leaves.union(sizes.select("low", "low", "size")).toDF(
        "node", "component", "size"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_min_neighbours(edges, "high"), "high")
    node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(node.alias("high"), F.col("lowest").alias("low")).distinct()


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return _enable_skew_join(
        edges.groupBy("high").agg(F.min("low")).toDF(node_col, "lowest")
    )


def _enable_skew_join(node_stats: DataFrame) -> DataFrame:
    """Force a shuffle, since AQE only splits a skewed join if both sides are freshly shuffled."""
    return node_stats.hint("rebalance")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("n") > 1)).isEmpty()
