"""Link members within arbitrarily large groups by partitioning them into task-sized tiles."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox.functions.numbers import clamp, sum_or_zero
from pressbox.workspace import stored

Linker = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# The fringe pass splits a group into about _PARTS partitions, which is also the replication factor
# per member. More are used if a partition would otherwise exceed _MAX_TILES_PER_PART tiles.
_PARTS, _MAX_TILES_PER_PART = 10, 128


def find_spanning_edges(
    members: DataFrame, linker: Linker, tile_weight: int
) -> DataFrame:
    """Return edges (``node``, ``root``) with the same connected components as the in-group links.

    ``members`` must be cheap to rescan and have ``weight`` plus the columns for :func:`link_tiles`.

    A group whose weight exceeds ``tile_weight`` is hash-partitioned into tiles, with its most
    central member (the pivot) replicated to each. Members connected to the pivot form the *core*
    and need no further comparison with each other. Only the rest, the *fringe*, are then compared
    with every member, tile by tile, so no link is missed.
    """
    node = F.col("member.node")
    group_stats = stored(
        members.groupBy("group")
        .agg(
            F.least(F.ceil(F.sum("weight") / tile_weight), F.count("*") - 1).alias(
                "tiles"
            ),
            F.max(F.struct("centrality", node))["node"].alias("pivot"),
            F.count("*").alias("size"),
        )
        .where("size > 1")
    )
    members_with_stats = members.join(group_stats, "group")
    assigned_tile = F.array(F.pmod(F.xxhash64(node), "tiles"))
    tiles = F.when(node == F.col("pivot"), _index_range(F.col("tiles"))).otherwise(
        assigned_tile
    )
    forest = stored(link_tiles(members_with_stats, tiles, linker))
    if group_stats.where("tiles > 1").isEmpty():
        return forest.drop("group")
    large_group_members = members_with_stats.where("tiles > 1").withColumn("node", node)
    fringe_edges = _find_fringe_edges(
        large_group_members.join(forest, ["group", "node"], "left"), linker, tile_weight
    )
    return forest.unionByName(fringe_edges).drop("group")


def link_tiles(members: DataFrame, tiles: Column, linker: Linker) -> DataFrame:
    """Replicate each member to the given ``tiles`` of its group, then link members within each tile.

    ``members`` has ``group``, ``centrality`` and a ``member`` struct whose first field is ``node``.
    ``linker`` takes rows of ``group`` and ``members``, sorted by descending centrality, and returns
    a spanning forest as ``group``, ``node`` and ``root``. Candidate pairs are never materialized.
    """
    sorted_members = F.sort_array(
        F.collect_list(F.struct("centrality", "member")), asc=False
    )
    return (
        members.withColumn("tile", F.explode(tiles))
        .repartition("group", "tile")
        .groupBy("group", "tile")
        .agg(sorted_members["member"].alias("members"))
        .where("size(members) > 1")
        .drop("tile")
        .mapInArrow(linker, "group long, node long, root long")
    )


def _find_fringe_edges(
    members: DataFrame, linker: Linker, tile_weight: int
) -> DataFrame:
    """Link fringe members using partition pairs as tiles. Fringe partition ids precede core ids."""
    members = stored(
        members.withColumn("in_core", F.coalesce("root", "node") == F.col("pivot"))
    )
    partition_weight = clamp(
        F.sum("weight") / _PARTS, tile_weight, tile_weight * _MAX_TILES_PER_PART
    )

    def count_partitions(condition: Column) -> Column:
        return F.least(
            F.ceil(sum_or_zero("weight", condition) / partition_weight),
            F.count_if(condition),
        )

    partition_counts = members.groupBy("group").agg(
        count_partitions(~F.col("in_core")).alias("fringe_parts"),
        count_partitions(F.col("in_core")).alias("core_parts"),
    )
    node_hash = F.xxhash64("node")
    n_fringe = F.col("fringe_parts")
    n_core = F.col("core_parts")
    partition_id = F.when(
        F.col("in_core"), n_fringe + F.pmod(node_hash, n_core)
    ).otherwise(F.pmod(node_hash, n_fringe))
    paired_ids = _index_range(
        F.when(F.col("in_core"), n_fringe).otherwise(n_fringe + n_core)
    )
    tiles = F.transform(
        paired_ids, lambda other_id: F.sort_array(F.array(partition_id, other_id))
    )
    return link_tiles(
        members.join(stored(partition_counts.where(n_fringe > 0)), "group"),
        tiles,
        linker,
    )


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)
