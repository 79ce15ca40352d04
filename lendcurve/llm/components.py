"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, stack, when

from lendcurve.llm.lookups import with_group_min
from lendcurve.sources.scratch import checkpoint_rows


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has the columns ``high`` and ``low``, with ``high > low``. Large-star and small-star
    steps (Kiveris et al., 2014) alternate until every component is a star. The edge count never
    grows, and even a path graph converges in a logarithmic number of iterations.
    """
    edges = checkpoint_rows(edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpoint_rows(
            _large_star(checkpoint_rows(_small_star(edges))).distinct()
        )
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        stack(lit(2), "high", "low", "low", "high").alias("node", "neighbour")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min_df = with_group_min(edges, "lowest", key="high", value="low")
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return with_min_df.select(new_high.alias("high"), col("lowest").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest of the node and its neighbours."""
    with_min_df = with_group_min(
        _symmetrize_edges(edges), "lowest", key="node", value="neighbour"
    )
    return with_min_df.filter(col("neighbour") > col("node")).select(
        col("neighbour").alias("high"), least("node", "lowest").alias("low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has exactly one neighbour."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    bounds_df = by_node.agg(
        F.min("neighbour").alias("lowest"), F.max("neighbour").alias("highest")
    )
    return bounds_df.filter("lowest < node AND lowest < highest").count() == 0
