"""Standings, park factors and strength ratings computed from regular-season scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pressbox.analytics.records import team_games
from pressbox.functions.numbers import safe_divide, sum_or_zero, named_sums
from pressbox.operators.equations import solve_damped_laplacian
from pressbox.workspace import materialize

AVERAGE_RATING = 100


def standings(game_info: DataFrame) -> DataFrame:
    """Return each team's season record and Pythagorean expected winning percentage."""
    margin = F.col("scored") - F.col("allowed")
    runs_for_sq = F.pow("runs_for", 2)
    runs_against_sq = F.pow("runs_against", 2)
    return (
        team_games(game_info)
        .groupBy("season", "team")
        .agg(
            F.count("*").alias("games"),
            F.count_if(margin > 0).alias("wins"),
            F.count_if(margin < 0).alias("losses"),
            F.count_if(margin == 0).alias("ties"),
            *named_sums(runs_for="scored", runs_against="allowed"),
        )
        .withColumn("win_pct", safe_divide("wins", F.col("wins") + F.col("losses")))
        .withColumn(
            "expected_pct", safe_divide(runs_for_sq, runs_for_sq + runs_against_sq)
        )
    )


def home_scoring_factors(game_info: DataFrame, years: int = 3) -> DataFrame:
    """Return each team's ratio of home to road runs per game over a trailing ``years`` window."""
    runs = F.col("scored") + F.col("allowed")
    at_home = F.col("at_home")
    aggs = {
        "home_games": F.count_if(at_home),
        "road_games": F.count_if(~at_home),
        "home_runs": sum_or_zero(runs, at_home),
        "road_runs": sum_or_zero(runs, ~at_home),
    }
    window = (
        Window.partitionBy("team")
        .orderBy(F.col("season").cast("int"))
        .rangeBetween(1 - years, 0)
    )
    factor = safe_divide(
        safe_divide("home_runs", "home_games"), safe_divide("road_runs", "road_games")
    )
    return (
        team_games(game_info)
        .groupBy("team", "season")
        .agg(
            F.bool_or(at_home).alias("hosted"),
            *(agg.alias(name) for name, agg in aggs.items()),
        )
        .withColumns({name: F.sum(name).over(window) for name in aggs})
        .where("hosted")
        .select("team", "season", "home_games", "road_games", factor.alias("factor"))
    )


def strength_ratings(game_info: DataFrame, prior_games: float = 10.0) -> DataFrame:
    """Rate each season's teams by opponent-adjusted run differential; 100 is average.

    A team's strength is the sum over its games of run differential plus opponent strength, divided
    by its game count plus ``prior_games``. The prior shrinks small samples towards the average.
    """
    matchups = materialize(
        team_games(game_info)
        .where(F.col("team") != F.col("opponent"))
        .groupBy("season", "team", "opponent")
        .agg(
            F.count("*").alias("games"),
            F.sum(F.col("scored") - F.col("allowed")).alias("margin"),
        )
    )
    strengths = solve_damped_laplacian(
        matchups.toDF("system", "node", "other", "weight", "target"), prior_games
    ).toDF("season", "team", "strength")
    return (
        matchups.groupBy("season", "team")
        .agg(*named_sums(games="games", margin="margin"))
        .join(strengths, ["season", "team"])
        .withColumn("rating", AVERAGE_RATING + F.col("strength"))
        .drop("strength")
    )
