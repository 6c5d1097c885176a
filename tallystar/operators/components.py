"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is polylogarithmic, not linear, in the longest path, and the edge count never exceeds that of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least

from tallystar.operators.joins import hot_keys, salted_join
from tallystar.sources.scratch import stage, working_tables


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, link, link, node) AS (node, link)")


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    """Add each neighborhood's minimum id. It is pre-aggregated to avoid collecting neighbors, and hubs are salted."""
    min_neighbors = edges.groupBy("node").agg(
        F.min(least("node", "link")).alias("lowest")
    )
    return salted_join(
        edges, min_neighbors, "node", hot_keys(edges, "node"), spread_by="link"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum id in its neighborhood."""
    return (
        _with_min_neighbor(_symmetrize_edges(edges))
        .where("link > node")
        .selectExpr("link AS node", "lowest AS link")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum id among them."""
    return _with_min_neighbor(edges).selectExpr(
        "if(link = lowest, node, link) AS node", "lowest AS link"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("link").alias("lowest"), count("*").alias("links"))
    )
    return node_stats.where("lowest < node AND links > 1").isEmpty()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each connected ``node`` to ``root``, the minimum id in its component. Roots themselves have no row."""
    src_col, dst_col = pairs.columns
    directed_edges = pairs.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("link")
    )
    with working_tables(pairs.sparkSession) as materialize:
        edges = materialize(directed_edges.where("node != link").distinct())
        while not _is_star_forest(edges):
            edges = materialize(_large_star(edges).distinct())
            edges = materialize(_small_star(edges).distinct())
        return stage(edges.withColumnRenamed("link", "root"))
