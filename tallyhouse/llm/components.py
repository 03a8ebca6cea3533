"""Connected components by alternating large-star and small-star (Kiveris et al., 2014).

Edges run from the ``high`` id to the ``low`` one. Each node's minimum neighbour is aggregated and
joined back with a salted join, so no single task has to hold all of a node's neighbours.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyhouse.operators.joins import lookup
from tallyhouse.scratch import IterationCheckpoints, materialize


def connected_components(id_pairs: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the minimum id in its component.

    Root nodes are omitted. Each step's checkpoint replaces the previous one, so losing an executor
    recomputes at most one step, and at most two checkpoints are on disk.
    """
    oriented = id_pairs.toDF("a", "b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    checkpoints = IterationCheckpoints()
    with checkpoints.another():
        edges = materialize(oriented.where("high != low").distinct())
    while not _is_star_forest(edges):
        for step in (_large_star, _small_star):
            with checkpoints.another():
                edges = materialize(step(edges))
    return edges.toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    joined = lookup(edges, _get_min_neighbours(edges, "low"), ["low"], spread_by="high")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum among them."""
    joined = lookup(
        edges, _get_min_neighbours(edges, "high"), ["high"], spread_by="low"
    )
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _get_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(join_key, "lowest")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a lower neighbour has no other neighbour."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        expr("any(is_high) AND count(*) > 1 AS unsettled")
    )
    return nodes.where("unsettled").count() == 0
