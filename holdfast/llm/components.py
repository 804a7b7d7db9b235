"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.runtime import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the smallest id in its component.

    That id is its ``root``; roots have no row of their own. Self-loops, duplicate edges and null
    endpoints are ignored. The iteration count is logarithmic in component diameter. Each step joins
    against materialized minimums, a join Spark can split, so high-degree nodes do not cause skew.
    """
    id_cols = input_edges.columns
    edges = input_edges.select(
        F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("root")
    )
    while True:
        edges = materialize(edges.filter(F.col("node") != F.col("root")).distinct())
        if _is_star_forest(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges)))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node")).toDF("centre", "neighbour")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(F.min("neighbour").alias("smallest"), F.count("*").alias("degree"))
    )
    return node_stats.filter("smallest < centre AND degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its closed neighbourhood."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    return edges.join(materialize(min_neighbours), "root", "left").select(
        "node", F.coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = materialize(
        edges.groupBy("node").agg(F.min("root").alias("smallest"))
    )
    new_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return edges.join(min_neighbours, "node").select(
        new_node.alias("node"), F.col("smallest").alias("root")
    )
