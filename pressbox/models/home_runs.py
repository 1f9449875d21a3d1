"""Project next season's home runs per at-bat from batting history, age, weight and height."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressbox.functions.numbers import clamp, sum_or_zero, named_sums
from pressbox.models.regression import fit_ridge
from pressbox.workspace import materialize

# Lookback period. The latest season has weight 1, decreasing by 0.2 for each earlier season.
HISTORY_YEARS = 5
# Prior strength: league-average at-bats added to each batter's history before fitting.
PRIOR_AT_BATS = 300
# Ridge penalty, expressed as the number of at-bats at which a correction is shrunk by half.
PENALTY_AT_BATS = 2_000
# (centre, scale) for standardizing each trait, in years, pounds and inches respectively.
TRAIT_SCALING = {"age": (28, 4), "weight": (195, 20), "height": (73, 2.5)}


def project_home_runs(
    season_batting: DataFrame, people: DataFrame, last_year: int
) -> DataFrame:
    """Project next year's rate for everyone who batted in ``last_year``, without using later data.

    The baseline is the batter's recent rate shrunk towards the league rate. A correction for sample
    reliability, age, weight and height is fitted on earlier pairs of consecutive seasons.
    ``actual_rate`` is the observed outcome, where available.
    """
    player_years = materialize(_player_years(season_batting, people, last_year))
    home_runs, at_bats = player_years.agg(sum_or_zero("hr"), sum_or_zero("ab")).first()
    league_rate = home_runs / max(at_bats, 1)

    reliability = F.col("record_ab") / (F.col("record_ab") + PRIOR_AT_BATS)
    shrunk_deviation = reliability * (
        F.col("record_hr") / F.col("record_ab") - league_rate
    )
    baseline = league_rate + shrunk_deviation
    features = [
        F.lit(1.0),
        shrunk_deviation * 100,
        _standardize_trait("age"),
        (1 - reliability) * _standardize_trait("weight"),
        (1 - reliability) * _standardize_trait("height"),
    ]
    train_df = player_years.where(
        (F.col("year") < last_year) & F.col("next_ab").isNotNull()
    )
    next_rate = F.col("next_hr") / F.col("next_ab")
    correction = fit_ridge(
        train_df, features, next_rate - baseline, F.col("next_ab"), PENALTY_AT_BATS
    )
    return player_years.where(F.col("year") == last_year).select(
        "player_id",
        (F.col("hr") / F.col("ab")).alias("last_rate"),
        next_rate.alias("actual_rate"),
        clamp(baseline + correction, 0.0, 1.0).alias("projected_rate"),
    )


def _player_years(
    season_batting: DataFrame, people: DataFrame, last_year: int
) -> DataFrame:
    """Return totals, weighted history and next-year totals per player-year up to ``last_year``."""
    player_window = Window.partitionBy("player_id").orderBy("year")

    def sum_over_years(stat: str, start: int, end: int) -> Column:
        return F.sum(stat).over(player_window.rangeBetween(start, end))

    def sum_weighted_history(stat: str) -> Column:
        return (
            sum(sum_over_years(stat, -lag, 0) for lag in range(HISTORY_YEARS))
            / HISTORY_YEARS
        )

    is_valid = (F.col("ab") > 0) & F.col("hr").between(0, F.col("ab"))
    return (
        season_batting.where(is_valid & (F.col("year_id") <= last_year + 1))
        .distinct()
        .groupBy("player_id", F.col("year_id").cast("int").alias("year"))
        .agg(*named_sums(ab="ab", hr="hr"))
        .withColumns(
            {f"record_{stat}": sum_weighted_history(stat) for stat in ("ab", "hr")}
        )
        .withColumns(
            {f"next_{stat}": sum_over_years(stat, 1, 1) for stat in ("ab", "hr")}
        )
        .where(F.col("year") <= last_year)
        .join(
            people.select("player_id", "birth_year", "weight", "height"),
            "player_id",
            "left",
        )
        .withColumn("age", F.col("year") + 1 - F.col("birth_year"))
    )


def _standardize_trait(trait: str) -> Column:
    """Return the trait's z-score, imputing 0 for missing values and extreme outliers."""
    centre, scale = TRAIT_SCALING[trait]
    z_score = (F.col(trait).cast("double") - centre) / scale
    return F.when(F.abs(z_score) <= 5, z_score).otherwise(0.0)
