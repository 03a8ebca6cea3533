"""Algorithms on bipartite graphs of *links* between members and hubs, such as accounts and devices.

Two members are neighbours when they share a hub. Neighbour pairs are never enumerated, so the cost
of a hub with millions of members stays linear in its links. Every iteration is materialized to
truncate lineage and allow recovery from executor loss. Only the latest checkpoints stay on disk.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64

from tallyhouse.operators.joins import Lookup, lookup, lookup_each
from tallyhouse.scratch import IterationCheckpoints, materialize, materialize_measured

# After this many hops, visited members are materialized separately so that the checkpoints for
# those hops can be deleted.
_HOPS_ON_DISK = 8


def filter_shared_links(links_df: DataFrame) -> DataFrame:
    """Keep links whose hub has multiple members. ``links_df`` must be distinct and materialized."""
    shared_hubs_df = links_df.groupBy("hub").count().where("count > 1")
    matched_df = lookup(links_df, shared_hubs_df, ["hub"], spread_by="member").where(
        "count IS NOT NULL"
    )
    return materialize(matched_df.select("member", "hub"))


def connected_components(links_df: DataFrame) -> DataFrame:
    """Label each linked ``member`` with its ``component``, identified by one of its member ids.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is merged into the node
    with the lowest seeded hash among itself and its neighbours. The graph shrinks by a constant
    factor per iteration, even along a chain, so the iteration count is logarithmic and the total
    work is linear.
    """
    centres_df = links_df.groupBy("hub").agg(F.min("member").alias("b"))
    star_edges_df = lookup(
        links_df, centres_df, ["hub"], spread_by="member"
    ).selectExpr("member AS a", "b")
    mappings, checkpoints = [], IterationCheckpoints()
    with checkpoints.another():
        edges_df, num_edges = materialize_measured(_to_undirected(star_edges_df))
    while num_edges:
        mapping_df = materialize(
            _pick_random_representatives(edges_df, seed=len(mappings))
        )
        mappings.append(mapping_df)
        endpoint_lookups = [
            (mapping_df.toDF(end, f"new_{end}"), [end]) for end in ("a", "b")
        ]
        hashed_df = edges_df.withColumn("edge", xxhash64("a", "b"))
        contracted_df = lookup_each(hashed_df, endpoint_lookups, "edge").selectExpr(
            "new_a AS a", "new_b AS b"
        )
        with checkpoints.another():
            edges_df, num_edges = materialize_measured(_to_undirected(contracted_df))

    labels_df = mappings.pop() if mappings else edges_df.toDF("member", "component")
    for mapping_df in reversed(mappings):
        joined_df = lookup(
            mapping_df, labels_df.toDF("component", "final"), ["component"], "member"
        )
        relabelled_df = joined_df.selectExpr(
            "member", "coalesce(final, component) AS component"
        )
        with checkpoints.another():
            labels_df = materialize(relabelled_df)
    return labels_df


def find_nearest_sources(links_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Return each ``member`` reachable from ``sources_df``, with its nearest ``source`` and the
    distance in ``hops``. Ties are broken by the lowest source id.

    Runs a multi-source breadth-first search with one iteration per hop. Links are pruned once
    traversed: a member's in the hop after it is reached, and a hub's in the hop that reaches it.
    """
    by_member = Lookup(links_df, ["member"], "hub")
    by_hub = Lookup(links_df, ["hub"], "member")
    levels = [sources_df.selectExpr("member", "member AS source", "0 AS hops")]
    recent_levels = []
    checkpoints = IterationCheckpoints(_HOPS_ON_DISK)
    with checkpoints.another():
        # A link has a non-null source if its member is in the current frontier.
        remaining_df = materialize(by_member.join(levels[0].drop("hops")))
    for hops in count(1):
        hubs_df = (
            remaining_df.where("source IS NOT NULL")
            .groupBy("hub")
            .agg(F.min("source").alias("offer"))
        )
        candidates_df = by_hub.join(
            hubs_df, onto=remaining_df.where("source IS NULL").drop("source")
        )
        frontier_df = (
            candidates_df.where("offer IS NOT NULL")
            .groupBy("member")
            .agg(F.min("offer"))
        )
        frontier_df = frontier_df.toDF("member", "source")
        untraversed_df = by_member.join(
            frontier_df, onto=candidates_df.where("offer IS NULL").drop("offer")
        )
        with checkpoints.another():
            # Store the frontier in the same checkpoint, as rows with a null hub.
            checkpoint_df, num_frontier_links = materialize_measured(
                untraversed_df.unionByName(frontier_df, allowMissingColumns=True),
                "count(hub, source)",
            )
        recent_levels.append(
            checkpoint_df.where("hub IS NULL").selectExpr(
                "member", "source", f"{hops} AS hops"
            )
        )
        if not num_frontier_links:
            return reduce(DataFrame.union, levels + recent_levels)
        if len(recent_levels) == _HOPS_ON_DISK:
            levels.append(
                materialize(reduce(DataFrame.union, recent_levels).hint("rebalance"))
            )
            recent_levels.clear()
        remaining_df = checkpoint_df.where("hub IS NOT NULL")


def _to_undirected(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _pick_random_representatives(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours."""
    rank_key = f"xxhash64({seed}, {{0}}), {{0}}".format
    representative = (
        f"IF(struct({rank_key('a')}) < struct({rank_key('b')}), a, b) AS leader"
    )
    return (
        edges_df.selectExpr("explode(array(a, b)) AS member", representative)
        .groupBy("member")
        .agg(expr(f"min_by(leader, struct({rank_key('leader')})) AS component"))
    )
