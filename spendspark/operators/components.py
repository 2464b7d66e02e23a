"""Connected components using the alternating large-star/small-star algorithm.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It never
increases the edge count, and the number of iterations grows only logarithmically with the longest path.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, stack, when

from spendspark.scratch import materialize_for_join, materialize


def find_component_roots(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots themselves get no row.

    Each row of ``edges`` connects ``node`` and ``other``. The ``graph_keys`` columns identify independent graphs.
    """
    ordered_endpoints = [
        greatest("node", "other").alias("node"),
        least("node", "other").alias("other"),
    ]
    edges = materialize(
        edges.where(col("node") != col("other"))
        .select(*graph_keys, *ordered_endpoints)
        .distinct()
    )
    while not _is_star_forest(edges, graph_keys):
        edges = materialize(
            _small_star(materialize(_large_star(edges, graph_keys)), graph_keys)
        )
    return edges.withColumnRenamed("other", "root")


def _symmetrize_edges(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    return edges.select(
        *graph_keys,
        stack(lit(2), "node", "other", "other", "node").alias("node", "other")
    )


def _is_star_forest(edges: DataFrame, graph_keys: Sequence[str]) -> bool:
    """Return whether every node with a smaller neighbor has degree 1."""
    by_node = _symmetrize_edges(edges, graph_keys).groupBy(*graph_keys, "node")
    degrees = by_node.agg(count("*").alias("degree"), F.min("other").alias("smallest"))
    return degrees.where(
        (col("smallest") < col("node")) & (col("degree") > 1)
    ).isEmpty()


def _with_min_neighbor(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Add ``smallest`` to each edge: the minimum of its ``node`` and that node's neighbors.

    The minima are materialized first, so Spark can either broadcast them or split a high-degree node's skewed partition.
    """
    min_neighbors = edges.groupBy(*graph_keys, "node").agg(
        F.min(least("node", "other")).alias("smallest")
    )
    return edges.join(materialize_for_join(min_neighbors), [*graph_keys, "node"])


def _large_star(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    larger_neighbors = _with_min_neighbor(
        _symmetrize_edges(edges, graph_keys), graph_keys
    ).where(col("other") > col("node"))
    return larger_neighbors.select(
        *graph_keys, col("other").alias("node"), col("smallest").alias("other")
    )


def _small_star(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    source_node = when(col("other") == col("smallest"), col("node")).otherwise(
        col("other")
    )
    return (
        _with_min_neighbor(edges, graph_keys)
        .select(*graph_keys, source_node.alias("node"), col("smallest").alias("other"))
        .distinct()
    )
