"""Connected components for Spark edge tables and for small edge lists within a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, struct

from crosscurrent.runtime import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edge_list`` has two node columns. Large-star and small-star steps alternate (Kiveris et al.,
    2014), so the number of steps is roughly logarithmic even for a long chain.
    """
    node_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("root")
    )
    edges = materialize(edges.filter("node <> root").distinct())
    while not _is_star_forest(edges):
        min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
        large_star = _join_min_neighbour(edges, "root", min_neighbours).selectExpr(
            "node", "coalesce(least, root) as root"
        )
        min_neighbours = large_star.groupBy("node").agg(F.min("root").alias("least"))
        siblings = (
            _join_min_neighbour(large_star, "node", min_neighbours)
            .select("root", "least")
            .filter("root <> least")
        )
        edges = materialize(
            min_neighbours.union(siblings).toDF("node", "root").distinct()
        )
    return edges


def _join_min_neighbour(
    edges: DataFrame, endpoint_col: str, min_neighbours: DataFrame
) -> DataFrame:
    """Left-join each edge to the minimum neighbour of the node in ``endpoint_col``.

    A struct join key forces a separate shuffle of the aggregated side, which lets adaptive query
    execution split the skewed partition at the hub of a large duplicate cluster.
    """
    keyed = min_neighbours.select(
        struct(col("node").alias(endpoint_col)).alias("key"), "least"
    )
    return edges.withColumn("key", struct(endpoint_col)).join(keyed, "key", "left")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) as (node, is_leaf)")
    degrees = endpoints.groupBy("node").agg(
        F.max("is_leaf").alias("is_leaf"), count("*").alias("n")
    )
    return degrees.filter("is_leaf and n > 1").count() == 0


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of ``left[i]`` and ``right[i]`` in place, labelling each by its minimum."""
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels[:] = parent_labels
