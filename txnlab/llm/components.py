"""Distributed connected components for graphs that are too large for one machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlab.llm.frames import salted_join, materialize


def find_connected_components(edges_df: DataFrame, folder: str) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots get no row.

    ``edges_df`` has two columns of the same sortable type. Large-star and small-star steps
    alternate until only stars remain (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014). No step increases the edge count or collects a node's adjacency list, and each
    iteration is materialized in ``folder``.
    """
    node = F.col("node")
    neighbour = F.col("other")
    min_neighbour = F.col("least")
    edges_df = _orient_edges(edges_df.toDF("node", "other"), node, neighbour)
    while True:
        edges_df = materialize(edges_df, "links", folder)
        reversed_df = edges_df.select(neighbour.alias("node"), node.alias("other"))
        node_stats_df = _aggregate_neighbours(edges_df.union(reversed_df))
        if node_stats_df.filter(
            (min_neighbour < node) & (F.col("degree") > 1)
        ).isEmpty():
            return edges_df.toDF("node", "root")

        # Large-star: connect a node's larger neighbours to the minimum of it and its neighbours.
        joined_df = salted_join(reversed_df, node_stats_df, "node", "degree", neighbour)
        edges_df = materialize(
            _orient_edges(joined_df, neighbour, F.least(node, min_neighbour)),
            "links",
            folder,
        )

        # Small-star: connect a node and its smaller neighbours to the minimum among them.
        joined_df = salted_join(
            edges_df, _aggregate_neighbours(edges_df), "node", "degree", neighbour
        )
        edges_df = _orient_edges(
            joined_df,
            F.when(neighbour == min_neighbour, node).otherwise(neighbour),
            min_neighbour,
        )


def _orient_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Return distinct edges oriented so that ``node`` > ``other``, dropping self-loops."""
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("other")
    return df.filter(src != dst).select(*endpoints).distinct()


def _aggregate_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(
        F.min("other").alias("least"), F.count("*").alias("degree")
    )
