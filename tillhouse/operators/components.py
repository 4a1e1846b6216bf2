"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm
converges in a few iterations even for long chains, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import materialize
from tillhouse.operators.joins import Lookup, look_up


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    Roots and isolated nodes are omitted from the result.
    """
    directed_edges = _distinct_edges(
        edges.select(
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("other"),
        )
    )
    while True:
        symmetric_edges = directed_edges.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        neighbours = _neighbourhoods(symmetric_edges)
        if neighbours.table.filter("smallest < node AND degree > 1").isEmpty():
            return directed_edges.withColumnRenamed("other", "root")
        directed_edges = _small_star(_large_star(symmetric_edges, neighbours))


def _large_star(symmetric_edges: DataFrame, neighbours: Lookup) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = look_up(
        symmetric_edges.filter("other > node"), neighbours, spread_by="other"
    )
    return _distinct_edges(
        joined.selectExpr("other AS node", "least(node, smallest) AS other")
    )


def _small_star(directed_edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = look_up(directed_edges, _neighbourhoods(directed_edges), spread_by="other")
    new_edges = joined.selectExpr(
        "IF(other = smallest, node, other) AS node", "smallest AS other"
    )
    return _distinct_edges(new_edges)


def _neighbourhoods(edges: DataFrame) -> Lookup:
    summary = edges.groupBy("node").agg(
        F.min("other").alias("smallest"), F.count("*").alias("degree")
    )
    return Lookup(summary, ["node"])


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter("node <> other").distinct())
