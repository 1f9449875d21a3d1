"""Exact k-nearest-neighbour search for low-dimensional data.

Space is partitioned into cells with roughly equal point counts by splitting each axis in turn at
its quantiles. Each query point first searches its own cell, which bounds its search radius, and
then only the other cells within that radius.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressbox.operators import numeric_tasks
from pressbox.operators.joins import broadcast_if_small
from pressbox.workspace import materialize

POINTS_PER_CELL = 512
# Upper bound on the jitter added when assigning points to cells, which lets a split separate
# points that share a coordinate. The search radius is widened by the same amount.
_FLOAT_TOLERANCE = 1e-9


def nearest_neighbours(
    points: DataFrame, k: int, points_per_cell: int = POINTS_PER_CELL
) -> DataFrame:
    """Find the ``k`` nearest other rows to each row by Euclidean distance, breaking ties by id.

    ``points`` has a unique id followed by one column per axis, of finite numbers near unit scale.
    Returns ``id``, ``place`` (the 1-based rank), ``neighbour`` and ``distance``.
    """
    id_column, *axes = points.columns
    point = F.array(*(F.col(axis).cast("double") for axis in axes))
    all_points = materialize(
        points.select(F.col(id_column).alias("id"), point.alias("point"))
    )
    # Rows with identical coordinates share one search, which includes the self-match. Only the
    # first k + 1 duplicates can be a neighbour of any row, because ties go to the smaller id.
    limit = k + 1
    duplicate_rank = F.row_number().over(Window.partitionBy("point").orderBy("id"))
    eligible = materialize(
        all_points.withColumn("twin", duplicate_rank).where(F.col("twin") <= limit)
    )

    candidates, splits = _partition_into_cells(eligible, len(axes), points_per_cell)
    queries = candidates.where(F.col("twin") == 1)
    matches = _search_cells(queries, candidates, limit)
    if splits:
        matches = materialize(matches)
        matches = matches.unionByName(
            _search_cells(
                _find_candidate_cells(matches, splits, limit), candidates, limit
            )
        )

    nearest = matches.groupBy("point").agg(
        F.slice(
            F.sort_array(F.collect_list(F.struct("distance", "id"))), 1, limit
        ).alias("near")
    )
    neighbours = F.slice(
        F.filter("near", lambda neighbour: neighbour["id"] != F.col("id")), 1, k
    )
    return (
        all_points.join(materialize(nearest), "point")
        .select("id", F.posexplode(neighbours).alias("index", "other"))
        .select(
            "id",
            (F.col("index") + 1).alias("place"),
            F.col("other.id").alias("neighbour"),
            "other.distance",
        )
    )


def _partition_into_cells(
    points: DataFrame, n_axes: int, points_per_cell: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points with a ``cell`` column, and a table of each cell's splits per axis."""
    remaining_cells = points.count() / points_per_cell
    partitioned = points.withColumn("cell", F.lit(0).cast("bigint"))
    splits_by_axis = []
    for axis in range(n_axes):
        if remaining_cells <= 1:
            break
        n_buckets = math.ceil(remaining_cells ** (1 / (n_axes - axis)))
        remaining_cells /= n_buckets
        jittered = F.col("point")[axis] + F.xxhash64("id", F.lit(axis)) * (
            _FLOAT_TOLERANCE / 2.0**64
        )
        probabilities = [bucket / n_buckets for bucket in range(1, n_buckets)]
        quantiles = F.percentile_approx(
            jittered, probabilities, accuracy=20 * n_buckets
        )
        splits = broadcast_if_small(
            partitioned.groupBy("cell").agg(quantiles.alias("cuts"))
        )
        splits_by_axis.append(splits)
        partitioned = (
            partitioned.join(splits, "cell")
            .withColumn("cell", _subcell_index(jittered))
            .drop("cuts")
        )
    return materialize(partitioned), splits_by_axis


def _find_candidate_cells(
    matches: DataFrame, splits_by_axis: list[DataFrame], limit: int
) -> DataFrame:
    """For each point, find the other cells within the search radius set by its own cell's matches."""
    radius = F.when(
        F.count("*") == limit, F.max("distance") + _FLOAT_TOLERANCE
    ).otherwise(math.inf)
    probes = (
        matches.groupBy("point", F.col("cell").alias("home"))
        .agg(radius.alias("reach"))
        .withColumn("cell", F.lit(0).cast("bigint"))
    )
    for axis, splits in enumerate(splits_by_axis):
        centre = F.col("point")[axis]
        cell_range = F.sequence(
            _subcell_index(centre - F.col("reach")),
            _subcell_index(centre + F.col("reach")),
        )
        probes = (
            probes.join(splits, "cell")
            .withColumn("cell", F.explode(cell_range))
            .drop("cuts")
        )
    return probes.where(F.col("cell") != F.col("home"))


def _subcell_index(coordinate: Column) -> Column:
    """Return the index of the subcell containing a coordinate when ``cell`` is split at ``cuts``."""
    bucket = F.size(F.filter("cuts", lambda split: split < coordinate))
    return F.col("cell") * (F.size("cuts") + 1) + bucket


def _search_cells(queries: DataFrame, candidates: DataFrame, limit: int) -> DataFrame:
    def search_cell(cell_queries, cell_candidates):
        return numeric_tasks.nearest_in_cell(cell_queries, cell_candidates, limit)

    # Alias the columns to avoid ambiguous references when both sides come from the same DataFrame.
    queries = queries.select(*(F.col(name).alias(name) for name in ("point", "cell")))
    candidates = candidates.select("point", "cell", "id")
    schema = candidates.select(
        "point", "cell", F.lit(0.0).alias("distance"), "id"
    ).schema
    return (
        queries.groupBy("cell")
        .cogroup(candidates.groupBy("cell"))
        .applyInArrow(search_cell, schema)
    )
