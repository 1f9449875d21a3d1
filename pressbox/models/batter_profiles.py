"""Compare batters by their career strikeout, walk, hit and home run rates."""

from __future__ import annotations

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox.analytics.records import deduplicate_stat_lines
from pressbox.functions.baseball import is_regular_season
from pressbox.functions.numbers import safe_divide, sum_or_zero
from pressbox.operators.neighbours import nearest_neighbours
from pressbox.workspace import materialize, run_concurrently

RATES = {"k_rate": "b_k", "walk_rate": "b_w", "hit_rate": "b_h", "hr_rate": "b_hr"}
MIN_APPEARANCES = 50
PROFILES_PER_TASK = 200_000
MIN_TASKS = 4

# Floating-point sums vary slightly with task order. Round to this precision for reproducibility.
_ROUNDING_DECIMALS = 9


def career_profiles(
    batting: DataFrame, min_appearances: int = MIN_APPEARANCES
) -> DataFrame:
    """Return ``pa`` and the four rates for batters with enough regular-season plate appearances."""
    return (
        deduplicate_stat_lines(batting.where(is_regular_season()))
        .groupBy("id")
        .agg(
            sum_or_zero("b_pa").alias("pa"),
            *(
                safe_divide(sum_or_zero(stat), sum_or_zero("b_pa")).alias(name)
                for name, stat in RATES.items()
            ),
        )
        .where(F.col("pa") >= max(min_appearances, 1))
    )


def find_similar_batters(profiles: DataFrame, count: int = 5) -> DataFrame:
    """Find each batter's ``count`` exact nearest neighbours by Euclidean distance between rates."""
    neighbours = nearest_neighbours(profiles.select("id", *RATES), count)
    return neighbours.withColumnRenamed("neighbour", "similar_id")


def with_styles(profiles: DataFrame, n_styles: int = 4, restarts: int = 4) -> DataFrame:
    """Add a ``style`` label from k-means clustering of the rates scaled to unit variance.

    Uses the lowest-cost of several seeded runs. Styles are numbered by ascending strikeout rate.
    """
    profiles = materialize(profiles)
    n_batters, *stddevs = profiles.agg(
        F.count("*"),
        *(F.round(F.stddev_pop(name), _ROUNDING_DECIMALS) for name in RATES),
    ).first()
    scaled_rates = [
        F.col(name) / stddev
        for name, stddev in zip(RATES, stddevs, strict=True)
        if stddev
    ]
    if not scaled_rates:
        return profiles.withColumn("style", F.lit(0))

    # K-means initialization depends on partitioning and row order, so make both deterministic.
    n_partitions = max(MIN_TASKS, math.ceil(n_batters / PROFILES_PER_TASK))
    points = materialize(
        profiles.repartition(n_partitions, "id")
        .sortWithinPartitions("id")
        .select(array_to_vector(F.array(*scaled_rates)).alias("features"))
    )
    runs = [partial(_fit_kmeans, points, n_styles, seed) for seed in range(restarts)]
    _, centres = min(run_concurrently(profiles.sparkSession, runs))
    return profiles.withColumn("style", _nearest_centre(scaled_rates, centres))


def _fit_kmeans(
    points: DataFrame, n_styles: int, seed: int
) -> tuple[float, list[list[float]]]:
    model = KMeans(k=n_styles, seed=seed, maxIter=30, tol=0.01).fit(points)
    centres = sorted(
        centre.round(_ROUNDING_DECIMALS).tolist() for centre in model.clusterCenters()
    )
    return model.summary.trainingCost, centres


def _nearest_centre(features: list[Column], centres: list[list[float]]) -> Column:
    distances = F.array(
        *(
            sum(
                F.pow(value - coord, 2)
                for value, coord in zip(features, centre, strict=True)
            )
            for centre in centres
        )
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
