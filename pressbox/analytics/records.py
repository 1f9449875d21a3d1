"""Deduplicated per-game records, used by most analyses.

Plays with the same ``gid`` and ``pn`` are exact duplicates, as are games with the same ``gid``,
so these two tables can be projected before deduplication. In the stat tables, rows with the same
key may differ, so deduplication must compare every column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pressbox.functions.baseball import is_best_estimate, is_regular_season
from pressbox.operators.reshaping import explode_records


def deduplicate_plays(plays: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per play, with ``gid``, ``pn`` and the given columns."""
    return plays.select("gid", "pn", *columns).distinct()


def deduplicate_plays_by_game(plays: DataFrame, *columns: Column | str) -> DataFrame:
    """Like :func:`deduplicate_plays`, but partitioned by game for windows and joins on ``gid``.

    A single shuffle deduplicates and partitions, with duplicates combined map-side. The set
    collected per game is small, and at worst bounded by the 65,536 possible values of ``pn``.
    """
    return (
        plays.groupBy("gid")
        .agg(F.collect_set(F.struct("pn", *columns)).alias("plays"))
        .select("gid", F.inline_outer("plays"))
    )


def play_order_window() -> WindowSpec:
    """Return a window partitioned by game and ordered by play number."""
    return Window.partitionBy("gid").orderBy("pn")


def deduplicate_stat_lines(stats: DataFrame) -> DataFrame:
    """Return a stat table's best-estimate rows with exact duplicates removed."""
    return stats.where(is_best_estimate()).distinct()


def final_scores(game_info: DataFrame, *columns: str) -> DataFrame:
    """Return one row per game, with ``gid``, ``vruns``, ``hruns`` and the given columns."""
    return game_info.select("gid", "vruns", "hruns", *columns).distinct()


def decided_games(game_info: DataFrame) -> DataFrame:
    """Return ``gid`` and ``home_won`` for each game, excluding ties and null scores."""
    decided = game_info.where(F.col("vruns") != F.col("hruns"))
    return decided.select(
        "gid", (F.col("hruns") > F.col("vruns")).alias("home_won")
    ).distinct()


def team_games(game_info: DataFrame) -> DataFrame:
    """Return one row per team for each regular-season game with non-null teams and score.

    The columns are ``season``, ``team``, ``opponent``, ``at_home``, ``scored`` and ``allowed``.
    """

    def build_team_record(
        team: str, opponent: str, scored: str, allowed: str
    ) -> dict[str, Column | str]:
        return {
            "team": team,
            "opponent": opponent,
            "at_home": F.lit(team == "hometeam"),
            "scored": F.col(scored).cast("int"),
            "allowed": F.col(allowed).cast("int"),
        }

    team_records = [
        build_team_record("hometeam", "visteam", "hruns", "vruns"),
        build_team_record("visteam", "hometeam", "vruns", "hruns"),
    ]
    games = final_scores(
        game_info.where(is_regular_season()), "season", "visteam", "hometeam"
    )
    return games.dropna().select("season", explode_records(team_records))
