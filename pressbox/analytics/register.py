"""Career totals and leaderboards from the season-level register, and id mapping for per-game records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pressbox.functions.numbers import safe_divide, sum_or_zero


def with_register_ids(
    stat_lines: DataFrame, people: DataFrame, id_column: str = "id"
) -> DataFrame:
    """Add the register's ``player_id`` and name to per-game rows.

    This is an inner join on ``retro_id``: unmatched rows are dropped and multiple matches fan out.
    ``people`` grows with the data, so Spark chooses the join strategy from its size estimate.
    """
    names = people.select("retro_id", "player_id", "name_first", "name_last")
    return stat_lines.join(names, F.col(id_column) == F.col("retro_id")).drop(
        "retro_id"
    )


def careers(season_batting: DataFrame, people: DataFrame) -> DataFrame:
    """Compute each player's career totals and best home run season; ties go to the earliest."""
    stats = ("ab", "h", "hr")
    is_season_total = F.col("year_id").isNotNull()
    best_season = F.max(
        F.when(
            is_season_total, F.struct("hr", -F.col("year_id").cast("int"), "year_id")
        )
    )
    return (
        season_batting.groupingSets(
            [["player_id", "year_id"], ["player_id", "team_id"]],
            "player_id",
            "year_id",
            "team_id",
        )
        .agg(*(sum_or_zero(stat).alias(stat) for stat in stats))
        .groupBy("player_id")
        .agg(
            F.count("year_id").alias("seasons"),
            F.min("year_id").alias("first_year"),
            F.max("year_id").alias("last_year"),
            F.count("team_id").alias("teams"),
            *(sum_or_zero(stat, is_season_total).alias(stat) for stat in stats),
            best_season.alias("best"),
        )
        .join(people.select("player_id", "name_last"), "player_id", "left")
        .select(
            *(
                "player_id",
                "name_last",
                "seasons",
                "first_year",
                "last_year",
                "teams",
                *stats,
            ),
            safe_divide("h", "ab").alias("batting_avg"),
            F.col("best.year_id").alias("best_year"),
            F.col("best.hr").alias("best_hr"),
        )
    )


def leaderboards(
    season_batting: DataFrame, people: DataFrame, stats: Sequence[str], places: int
) -> DataFrame:
    """Return the top ``places`` players per season, league and stat, including ties.

    Spark applies the rank limit within each task before the window's shuffle.
    """
    leaderboard_key = ["year_id", "lg_id", "stat"]
    return (
        season_batting.where(F.col("lg_id").isNotNull())
        .groupBy("year_id", "lg_id", "player_id")
        .agg(*(sum_or_zero(stat).alias(stat) for stat in stats))
        .unpivot(["year_id", "lg_id", "player_id"], list(stats), "stat", "total")
        .where(F.col("total") > 0)
        .withColumn(
            "place",
            F.rank().over(
                Window.partitionBy(*leaderboard_key).orderBy(F.desc("total"))
            ),
        )
        .where(F.col("place") <= places)
        .join(people.select("player_id", "name_last"), "player_id", "left")
        .select(*leaderboard_key, "player_id", "name_last", "total", "place")
    )
