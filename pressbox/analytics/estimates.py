"""Low-cost summary statistics over the full play-by-play dataset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox.analytics.records import deduplicate_plays_by_game
from pressbox.functions.baseball import (
    ends_plate_appearance,
    is_best_estimate,
    is_regular_season,
)
from pressbox.functions.numbers import sum_or_zero
from pressbox.workspace import materialize

# 2**14 registers give a standard error of 0.8 percent in 16 KiB.
HLL_LG_CONFIG_K = 14
# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 1000


def approx_matchup_counts(plays: DataFrame) -> DataFrame:
    """Estimate distinct batters, pitchers and matchups per season and overall (period 'all').

    Plays are scanned once: the per-season HyperLogLog sketches are merged for the overall counts.
    """
    sketch_keys = {
        "batters": F.xxhash64("batter"),
        "pitchers": F.xxhash64("pitcher"),
        "matchups": F.xxhash64("batter", "pitcher"),
    }
    season_sketches = materialize(
        plays.where(
            ends_plate_appearance()
            & F.col("batter").isNotNull()
            & F.col("pitcher").isNotNull()
        )
        .groupBy(F.col("season").cast("string").alias("period"))
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.hll_sketch_agg(key, HLL_LG_CONFIG_K).alias(name)
                for name, key in sketch_keys.items()
            ),
        )
    )
    overall_sketches = season_sketches.agg(
        F.lit("all").alias("period"),
        sum_or_zero("n_rows").alias("n_rows"),
        *(F.hll_union_agg(name).alias(name) for name in sketch_keys),
    )
    return season_sketches.unionByName(overall_sketches).withColumns(
        {name: _estimate_cardinality(name) for name in sketch_keys}
    )


def starter_pitch_count_quantiles(
    plays: DataFrame, pitching: DataFrame, percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Compute approximate percentiles of starters' per-game pitch counts for each regular season.

    Starts with any null pitch count are excluded.
    """
    starts = (
        pitching.where(is_best_estimate() & (F.col("p_gs") == 1))
        .select("gid", F.col("id").alias("pitcher"))
        .distinct()
    )
    plate_appearances = plays.where(is_regular_season() & ends_plate_appearance())
    pitch_counts = (
        deduplicate_plays_by_game(plate_appearances, "pitcher", "season", "nump")
        .groupBy("gid", "pitcher")
        .agg(
            F.min("season").alias("season"),
            F.sum("nump").alias("length"),
            F.bool_and(F.col("nump").isNotNull()).alias("complete"),
        )
        .where("complete")
        .join(starts, ["gid", "pitcher"], "left_semi")
    )
    quantiles = F.percentile_approx(
        "length", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return pitch_counts.groupBy("season").agg(
        F.count("*").alias("n_starts"),
        *(
            quantiles[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
    )


def common_events(plays: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the event strings that account for at least ``min_share`` of non-null events.

    Event cardinality is low enough that each task's partial counts are as small as a sketch,
    and they merge in parallel. ``estimate`` is therefore an exact count.
    """
    counts = materialize(
        plays.where(F.col("event").isNotNull())
        .groupBy("event")
        .agg(F.count("*").alias("estimate"))
    )
    n_total = F.lit(counts.agg(sum_or_zero("estimate")).first()[0]).cast("bigint")
    is_common = F.try_divide("estimate", n_total) >= min_share
    return counts.where(is_common).withColumn("n_total", n_total)


def _estimate_cardinality(sketch_column: str) -> Column:
    """Estimate a sketch's distinct count. The self-union makes it independent of input order."""
    return F.hll_sketch_estimate(F.hll_union(sketch_column, sketch_column))
