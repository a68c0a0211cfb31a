"""Connected components of a graph, by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size rather than with its diameter, and the
number of edges never increases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.operators.large_groups import with_group_minimum
from clickledger.sources.tables import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node id in its component.

    ``edges`` has two columns of node ids, in either order.
    """
    directed_edges = materialize(
        edges.select(F.greatest(*edges.columns), F.least(*edges.columns))
        .toDF("node", "root")
        .where(F.col("node") != F.col("root"))
        .distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = materialize(
            _small_star(materialize(_large_star(directed_edges)))
        )
    return directed_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.select(
        F.inline(F.array(_edge_struct("node", "root"), _edge_struct("root", "node")))
    )
    return (
        with_group_minimum(symmetric_edges, ["centre"], "neighbour", "least")
        .where(F.col("neighbour") > F.col("centre"))
        .select(
            F.col("neighbour").alias("node"), F.least("least", "centre").alias("root")
        )
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        with_group_minimum(edges, ["node"], "root", "least")
        .select(source_node.alias("node"), F.col("least").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("links")
    )
    return degrees.where((F.col("points") == 1) & (F.col("links") > 1)).isEmpty()


def _edge_struct(centre: str, neighbour: str) -> Column:
    return F.struct(F.col(centre).alias("centre"), F.col(neighbour).alias("neighbour"))
