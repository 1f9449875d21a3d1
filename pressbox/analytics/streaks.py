"""Hitting streaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pressbox.functions.baseball import is_season_stat_row
from pressbox.functions.numbers import is_true

_PLAYER_SEASON_KEY = ["id", "season"]
_PLAYER_DAY_KEY = [*_PLAYER_SEASON_KEY, "date"]


def longest_hitting_streaks(batting: DataFrame) -> DataFrame:
    """Find each batter's longest hitting streak per regular season; ties go to the earliest.

    A game without an at-bat neither extends nor ends a streak. Games are ordered by date, then
    ``gid``. To avoid sorting all games of a skewed id in one task, games are pre-aggregated by day
    and only the daily summaries are sorted across the season.
    """
    daily_summaries = _summarize_days(_streak_eligible_games(batting))
    prior_days_window = (
        Window.partitionBy(*_PLAYER_SEASON_KEY)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Gaps and islands: segments preceded by the same number of hitless games form one streak.
    segments = (
        daily_summaries.withColumn(
            "misses_before",
            F.coalesce(F.sum("misses").over(prior_days_window), F.lit(0)),
        )
        .withColumn("piece", F.explode("pieces"))
        .where(F.col("piece.games") > 0)
    )
    streaks = segments.groupBy(
        *_PLAYER_SEASON_KEY, F.col("misses_before") + F.col("piece.misses")
    ).agg(
        F.sum("piece.games").alias("games"),
        F.min(F.struct("date", "piece.first_gid")).alias("start"),
        F.max_by("piece.last_gid", "date").alias("last_gid"),
    )
    streak = F.struct("games", "start.first_gid", "last_gid")
    return (
        streaks.groupBy(*_PLAYER_SEASON_KEY)
        .agg(F.min_by(streak, F.struct(-F.col("games"), "start")).alias("best"))
        .select(*_PLAYER_SEASON_KEY, "best.*")
    )


def _streak_eligible_games(batting: DataFrame) -> DataFrame:
    """Return the games that can extend or end a streak, with a boolean ``hit`` column."""
    has_hit = is_true(F.col("b_h") > 0)
    is_hitless = is_true((F.col("b_ab") > 0) & (F.col("b_h") == 0))
    return (
        batting.where(is_season_stat_row() & F.col("date").isNotNull())
        .groupBy(*_PLAYER_SEASON_KEY, "gid")
        .agg(
            F.min("date").alias("date"),
            F.bool_or(has_hit).alias("hit"),
            F.bool_or(is_hitless).alias("hitless"),
        )
        .where("hit OR hitless")
    )


def _summarize_days(games: DataFrame) -> DataFrame:
    """Aggregate each player-day into a hitless game count (``misses``) and streak segments (``pieces``).

    At most three segments are needed: the first, which may continue an earlier day's streak, the
    last, which may continue on a later day, and the longest.
    """
    cumulative_hitless = F.count_if(~F.col("hit")).over(
        Window.partitionBy(*_PLAYER_DAY_KEY).orderBy("gid")
    )
    segment = F.struct("misses", "games", "first_gid", "last_gid")
    longest_segment = F.min_by(segment, F.struct(-F.col("games"), "misses"))
    return (
        games.withColumn("misses", cumulative_hitless)
        .groupBy(*_PLAYER_DAY_KEY, "misses")
        .agg(
            F.count_if("hit").alias("games"),
            F.min(F.when(F.col("hit"), F.col("gid"))).alias("first_gid"),
            F.max("gid").alias("last_gid"),
        )
        .groupBy(*_PLAYER_DAY_KEY)
        .agg(
            F.max("misses").alias("misses"),
            F.array_distinct(
                F.array(F.min(segment), longest_segment, F.max(segment))
            ).alias("pieces"),
        )
    )
