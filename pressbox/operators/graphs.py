"""Algorithms for graphs in which the members of each group form a clique.

The input is a bipartite (member, group) table. Paths go through the group instead of enumerating
its member pairs, so the work stays linear regardless of group size. Each iteration is
checkpointed, so losing an executor costs at most one iteration.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox.operators.joins import broadcast_if_small, measure_size, with_join_hint
from pressbox.operators.reshaping import explode_records, union_all
from pressbox.workspace import materialize


def connected_components(
    edges: DataFrame, keep: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Label each ``node`` of a two-column edge table with its ``component``'s representative node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the
    lowest-hashing node among itself and its neighbours, until no edges remain. Each iteration
    removes a constant fraction of the nodes, so even a long chain takes O(log n) iterations.
    ``keep`` materializes each iteration's result.
    """
    edges = keep(_symmetrize_edges(edges))
    contractions = []
    while (size := measure_size(edges)).rows:
        # There are no more nodes than edges, so the edge table's size bounds every table below.
        representatives = keep(_min_hash_neighbours(edges, seed=len(contractions)))
        contractions.append((representatives, size))
        lookup = with_join_hint(representatives, size)
        edges = keep(
            edges.join(lookup, "node")
            .join(lookup.toDF("other", "across"), "other")
            .where("component <> across")
            .selectExpr("component AS node", "across AS other")
            .distinct()
        )

    labels = edges.toDF("node", "component").limit(0)
    for representatives, iteration_size in reversed(contractions):
        final_labels = with_join_hint(labels.toDF("component", "final"), size)
        labels = representatives.join(final_labels, "component", "left").selectExpr(
            "node", "coalesce(final, component) AS component"
        )
        size = iteration_size
    return labels


def bipartite_components(memberships: DataFrame) -> DataFrame:
    """Return each ``member`` with the ``smallest`` member and ``size`` of its component."""
    memberships = materialize(memberships.toDF("member", "group").distinct())
    # Represent each group by its smallest member, and each member by the minimum over its groups.
    group_reps = memberships.groupBy("group").agg(F.min("member").alias("head"))
    member_edges = materialize(
        memberships.join(broadcast_if_small(group_reps), "group").drop("group")
    )
    member_reps = materialize(
        member_edges.groupBy("member").agg(F.min("head").alias("node"))
    )
    components = connected_components(
        member_edges.join(member_reps, "member").select("node", "head")
    )

    labelled = materialize(member_reps.join(broadcast_if_small(components), "node"))
    component_stats = labelled.groupBy("component").agg(
        F.min("member").alias("smallest"), F.count("*").alias("size")
    )
    return labelled.join(broadcast_if_small(component_stats), "component").select(
        "member", "smallest", "size"
    )


def bipartite_shortest_paths(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each ``member``'s minimum ``hops`` from any source and smallest predecessor, ``via``.

    Runs a breadth-first search until the frontier is empty. The memberships are shuffled only
    when a frontier is too large to broadcast.
    """
    memberships = materialize(memberships.toDF("member", "group").distinct())
    null_member = F.lit(None).cast(memberships.schema["member"].dataType)
    all_members = memberships.select("member").distinct()
    levels = [
        materialize(all_members.intersect(sources).withColumn("via", null_member))
    ]
    # A frontier is never larger than the memberships, so skip measuring it if they fit a broadcast.
    apply_hint = (
        F.broadcast if measure_size(memberships).fits_broadcast else broadcast_if_small
    )
    while not levels[-1].isEmpty():
        frontier = apply_hint(levels[-1].select("member"))
        groups = (
            memberships.join(frontier, "member")
            .groupBy("group")
            .agg(F.min("member").alias("via"))
        )
        neighbours = memberships.join(apply_hint(groups), "group").select(
            "member", "via"
        )
        # Neighbours are at most one level apart, so only the last two levels need checking.
        visited = [
            level.select("member", F.lit(True).alias("seen")) for level in levels[-2:]
        ]
        levels.append(
            materialize(
                union_all([neighbours, *visited])
                .groupBy("member")
                .agg(F.min("via").alias("via"), F.count("seen").alias("times_seen"))
                .where(F.col("times_seen") == 0)
                .drop("times_seen")
            )
        )
    reachable = union_all(
        level.withColumn("hops", F.lit(hops)) for hops, level in enumerate(levels)
    )
    return all_members.join(reachable, "member", "left").select("member", "hops", "via")


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = (
        f"struct(xxhash64({col}, {seed}) AS hash, {col} AS id)"
        for col in ("node", "other")
    )
    return edges.groupBy("node").agg(
        F.expr(f"min(least({', '.join(endpoints)})).id AS component")
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    src, dst = edges.columns
    directions = [{"node": src, "other": dst}, {"node": dst, "other": src}]
    return edges.select(explode_records(directions)).distinct()
