"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Edges always point from a larger ``node`` to a smaller ``other``. Both steps preserve connectivity without
increasing the edge count, and together they flatten a chain of n nodes in about log n iterations. Partial
aggregation and salted joins keep the edges of a high-degree node from landing in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from periodburn.operators.joins import hot_keys, salted_join
from periodburn.sources.folders import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given (``node``, ``other``) edges, map each ``node`` to the smallest in its component, as ``root``.

    Root nodes are omitted from the result. Edges with a null endpoint are ignored.
    """
    edges = input_edges.filter("node <> other").selectExpr(
        "greatest(node, other)", "least(node, other)"
    )
    while True:
        edges = materialize(edges.toDF("node", "other").distinct())
        endpoints = edges.selectExpr(
            "stack(2, node, true, other, false) AS (node, points_on)"
        )
        convergence = endpoints.groupBy("node").agg(
            expr("count(*) > 1 AND any(points_on)").alias("unsettled")
        )
        if convergence.filter("unsettled").isEmpty():
            return edges.toDF("node", "root")
        salt_counts = hot_keys(endpoints, "node")
        edges = _small_star(_large_star(edges, salt_counts), salt_counts)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("least"))


def _large_star(edges: DataFrame, salt_counts: dict) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour, if that is smaller than the node."""
    joined = salted_join(
        edges,
        _min_neighbours(edges).toDF("other", "least"),
        "other",
        "left",
        salt_counts,
    )
    return joined.selectExpr("node", "coalesce(least, other) AS other")


def _small_star(edges: DataFrame, salt_counts: dict) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its smallest neighbour."""
    joined = salted_join(edges, _min_neighbours(edges), "node", "left", salt_counts)
    return joined.selectExpr("if(other = least, node, other) AS node", "least AS other")
