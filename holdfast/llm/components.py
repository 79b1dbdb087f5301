"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and even a long chain converges in a logarithmic number of iterations. Each step is an
aggregation and a many-to-one join, so a node's full adjacency list is never collected in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.lookup import lookup_join
from holdfast.operators.staging import stage


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node. The root is a component's smallest node.

    ``raw_edges`` must have two columns of the same orderable type. Edge direction, duplicates,
    self-loops and edges with a null endpoint are ignored. Each iteration is staged to truncate
    the lineage.
    """
    pairs = raw_edges.toDF("a", "b").where("a != b")
    edges = stage(
        pairs.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").distinct()
    )
    while not _is_star_forest(edges):
        edges = stage(_small_star(stage(_large_star(edges))))
    return edges.toDF("node", "root")


def _find_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(
        edges, _find_parents(edges).toDF("low", "parent"), ["low"], "left"
    )
    return joined.select("high", F.coalesce("parent", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    new_high = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup_join(edges, _find_parents(edges), ["high"])
    return joined.select(
        new_high.alias("high"), F.col("parent").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    ends = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = ends.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return nodes.where("is_high AND links > 1").count() == 0
