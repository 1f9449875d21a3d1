"""Batting aging curves, computed from the same players' consecutive seasons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pressbox.functions.numbers import is_true, sum_or_zero
from pressbox.operators.reshaping import explode_records

# A player's age for a season is their age at the end of this month.
AGE_CUTOFF_MONTH = 6


def aging_curves(
    season_batting: DataFrame,
    people: DataFrame,
    stats: Sequence[str] = ("h", "hr", "bb", "so"),
) -> DataFrame:
    """Compute each stat's per-at-bat rate at each age and in the same players' next season.

    Each pair of seasons is weighted by the harmonic mean of its at-bats. Comparing players with
    themselves (the delta method) keeps player turnover from biasing ``curve``, which is the youngest
    age's rate plus the cumulative change. Players without a birth year are excluded.
    """
    year = F.col("year_id").cast("int")
    next_season = F.lead(F.struct("year_id", "ab", *stats)).over(
        Window.partitionBy("player_id").orderBy("year_id")
    )
    adjusted_birth_year = F.col("birth_year").cast("int") + is_true(
        F.col("birth_month") > AGE_CUTOFF_MONTH
    ).cast("int")
    rates = explode_records(
        {
            "stat": F.lit(stat),
            "before": F.col(stat) / F.col("ab"),
            "after": F.col(f"next.{stat}") / F.col("next.ab"),
        }
        for stat in stats
    )
    age_window = Window.partitionBy("stat").orderBy("age")
    cumulative_change = F.sum(F.col("rate_after") - F.col("rate_before")).over(
        age_window
    )
    return (
        season_batting.groupBy("player_id", "year_id")
        .agg(*(sum_or_zero(stat).alias(stat) for stat in ("ab", *stats)))
        .where("ab > 0")
        .withColumn("next", next_season)
        .where(F.col("next.year_id") == year + 1)
        .join(
            people.select("player_id", adjusted_birth_year.alias("born")).dropna(),
            "player_id",
        )
        .select(
            (year - F.col("born")).alias("age"),
            F.expr("2 / (1 / ab + 1 / next.ab) w"),
            rates,
        )
        .groupBy("stat", "age")
        .agg(
            F.count("*").alias("n_pairs"),
            *(
                F.expr(f"sum(w * {period}) / sum(w) AS rate_{period}")
                for period in ("before", "after")
            ),
        )
        .withColumn(
            "curve", F.first("rate_before").over(age_window) + cumulative_change
        )
    )
