"""Distributed connected components over an edge list DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.workspace import Workspace


def connected_components(edge_list: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row.

    ``edge_list`` has two columns of node IDs. Large-star and small-star steps (Kiveris et al., 2014)
    alternate until every component is a star, which takes a logarithmic number of steps even for a
    chain. Each step is a per-node minimum and a join, so adjacency lists are never collected.
    """
    node_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("root")
    )
    edges = workspace.store(edges.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges):
        edges = workspace.store(_small_star(workspace.store(_large_star(edges))))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    endpoints = edges.select("node", F.lit(1).alias("n_roots")).union(
        edges.select("root", F.lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("n_roots").alias("n_roots"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("n_roots") > 0) & (F.col("n") > 1)).count() == 0


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the smallest neighbour of each ``node``.

    The result is rebalanced because Spark's skew join optimization needs a shuffle on both sides.
    """
    return edges.groupBy("node").agg(F.min("root").alias("least")).hint("rebalance")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = edges.join(min_neighbours, "root", "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.select(
        source_node.alias("node"), F.col("least").alias("root")
    ).distinct()
