"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and a chain of n nodes converges in O(log n) iterations instead of O(n).
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.operators.joins import skew_aware_join
from stocklens.scratch import Workspace


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge table to ``root``, the smallest in its component.

    Root nodes have no row of their own in the result.
    """
    endpoints = edges.columns
    directed_edges = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    steps = cycle([_large_star, _small_star])
    with Workspace(edges.sparkSession) as workspace:
        links = workspace.table(
            directed_edges.filter(F.col("node") != F.col("root")).distinct()
        )
        while not _is_star_forest(links):
            prev_links, links = links, workspace.table(next(steps)(links).distinct())
            workspace.release(prev_links)
        return workspace.keep(links)


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _smallest_neighbours(links).withColumnRenamed("node", "root")
    joined_df = skew_aware_join(links, min_neighbours, ["root"], "node")
    return joined_df.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    joined_df = skew_aware_join(
        links, _smallest_neighbours(links), ["node"], "root", how="inner"
    )
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined_df.select(source_node.alias("node"), F.col("smallest").alias("root"))


def _smallest_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("smallest"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = links.unpivot([], ["node", "root"], "role", "id")
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("degree"),
        F.bool_or(F.col("role") == "node").alias("is_leaf"),
    )
    return degrees.filter(F.col("is_leaf") & (F.col("degree") > 1)).isEmpty()
