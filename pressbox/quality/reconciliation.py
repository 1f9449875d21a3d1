"""Reconciliation of statistics recorded in more than one table.

When both sides are sums, they are unioned and aggregated in a single group-by. This finds the same
mismatches as a full outer join of two aggregates, with half the shuffles.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox.analytics.records import (
    deduplicate_stat_lines,
    deduplicate_plays,
    final_scores,
)
from pressbox.functions.baseball import (
    hits_on_play,
    is_best_estimate,
    is_regular_season,
)
from pressbox.functions.numbers import is_distinct_from, sum_or_zero
from pressbox.functions.text import row_digest, parse_unsigned_int
from pressbox.operators.reshaping import explode_records, union_all
from pressbox.sources.schemas import INNING_COLUMNS
from pressbox.workspace import materialize

# Batting, pitching and fielding counters that are reconciled against the team's stat line.
TEAM_COUNTERS = (("b_ab", "b_r", "b_h", "b_hr"), ("p_er", "p_k"), ("d_po", "d_e"))
# Line score placeholders for an inning that was not played.
UNPLAYED_INNING_MARKERS = ("", "x", "X")


def reconcile_team_totals(
    batting: DataFrame, pitching: DataFrame, fielding: DataFrame, team_stats: DataFrame
) -> DataFrame:
    """Return mismatches between summed player stats and team totals per game, team and counter.

    A value missing on one side is null, which counts as a mismatch against any number.
    """
    key_columns = ["gid", "team"]
    stats = [stat for counters in TEAM_COUNTERS for stat in counters]
    player_stats = [
        _prefix_stat_columns(
            "player_total", deduplicate_stat_lines(df), key_columns, counters
        )
        for df, counters in zip(
            (batting, pitching, fielding), TEAM_COUNTERS, strict=True
        )
    ]
    unioned = union_all(
        [
            *player_stats,
            _prefix_stat_columns(
                "team_total", deduplicate_stat_lines(team_stats), key_columns, stats
            ),
        ]
    )
    totals = unioned.groupBy(*key_columns).agg(
        *(F.sum(c).alias(c) for c in unioned.drop(*key_columns).columns)
    )
    return _unpivot_mismatches(
        totals, key_columns, stats, "player_total", "team_total"
    ).withColumn("difference", F.col("player_total") - F.col("team_total"))


def reconcile_plays_with_box_scores(plays: DataFrame, batting: DataFrame) -> DataFrame:
    """Return mismatches between box scores and summed plays per game, batter and stat.

    Only games with play-by-play data are compared.
    """
    key_columns = ["gid", "id"]
    flags = {"pa": "pa", "h": hits_on_play(), "hr": "hr", "w": "walk", "k": "k"}
    from_plays = deduplicate_plays(
        plays.where(F.col("batter").isNotNull()),
        F.col("batter").alias("id"),
        *(F.coalesce(flag, F.lit(0)).alias(stat) for stat, flag in flags.items()),
    )
    from_box = deduplicate_stat_lines(batting).withColumnsRenamed(
        {f"b_{stat}": stat for stat in flags}
    )
    unioned = union_all(
        [
            _prefix_stat_columns("from_plays", from_plays, key_columns, flags),
            _prefix_stat_columns("from_box", from_box, key_columns, flags),
        ]
    )
    totals = unioned.groupBy(*key_columns).agg(
        *(sum_or_zero(c).alias(c) for c in unioned.drop(*key_columns).columns)
    )
    games_with_plays = materialize(plays.select("gid").distinct())
    return _unpivot_mismatches(
        totals, key_columns, flags, "from_plays", "from_box"
    ).join(games_with_plays, "gid")


def reconcile_games_with_register(
    batting: DataFrame, season_batting: DataFrame, people: DataFrame
) -> DataFrame:
    """Return mismatches of register and regular-season game totals per player, season and stat.

    Only players with a game-level ID and seasons with game-level data are compared. A side
    with no rows is null, which counts as a mismatch against any number.
    """
    key_columns = ["player_id", "season"]
    stats = ("ab", "h", "hr")
    id_crosswalk = people.select("player_id", F.col("retro_id").alias("id")).dropna()
    # Seasons are smallints, which bounds the size of this broadcast.
    seasons = F.broadcast(batting.select("season").distinct())
    from_games = (
        deduplicate_stat_lines(batting.where(is_regular_season()))
        .groupBy("id", "season")
        .agg(*(sum_or_zero(f"b_{stat}").alias(f"from_games_{stat}") for stat in stats))
        .join(id_crosswalk, "id")
    )
    from_register = (
        season_batting.withColumnRenamed("year_id", "season")
        .join(seasons, "season", "left_semi")
        .distinct()
        .groupBy(*key_columns)
        .agg(*(sum_or_zero(stat).alias(f"from_register_{stat}") for stat in stats))
        .join(id_crosswalk, "player_id", "left_semi")
    )
    joined = from_games.join(from_register, key_columns, "full")
    return _unpivot_mismatches(
        joined, key_columns, stats, "from_games", "from_register"
    )


def reconcile_line_scores(team_stats: DataFrame, game_info: DataFrame) -> DataFrame:
    """Return line scores that have unparseable innings or don't sum to a known final score."""
    played_innings = F.filter(
        F.array(*INNING_COLUMNS),
        lambda inning: ~F.trim(inning).isin(*UNPLAYED_INNING_MARKERS),
    )
    inning_runs = F.array_compact(
        F.transform("played", lambda inning: parse_unsigned_int(inning, max_digits=3))
    )
    line_scores = (
        team_stats.where(is_best_estimate())
        .select(
            "gid",
            "team",
            played_innings.alias("played"),
            row_digest(team_stats.columns).alias("row"),
        )
        .withColumn("runs", inning_runs)
        .select(
            "gid",
            "team",
            F.size("runs").alias("innings"),
            F.aggregate("runs", F.lit(0), lambda acc, x: acc + x).alias("line_runs"),
            (F.size("played") - F.size("runs")).alias("unreadable"),
            "row",
        )
        .distinct()
        .drop("row")
    )
    final_runs = F.when(F.col("team") == F.col("visteam"), F.col("vruns")).when(
        F.col("team") == F.col("hometeam"), F.col("hruns")
    )
    return (
        line_scores.join(final_scores(game_info, "visteam", "hometeam"), "gid", "left")
        .select(*line_scores.columns, final_runs.cast("int").alias("final_runs"))
        .where((F.col("unreadable") > 0) | is_distinct_from("line_runs", "final_runs"))
    )


def _prefix_stat_columns(
    prefix: str, df: DataFrame, key_columns: Sequence[str], stats: Iterable[str]
) -> DataFrame:
    return df.select(
        *key_columns, *(F.col(stat).alias(f"{prefix}_{stat}") for stat in stats)
    )


def _unpivot_mismatches(
    totals: DataFrame,
    key_columns: Sequence[str],
    stats: Iterable[str],
    left: str,
    right: str,
) -> DataFrame:
    """Unpivot ``<side>_<stat>`` columns into one row per key and stat where the sides differ."""
    stat_pairs = explode_records(
        {"stat": F.lit(stat), left: f"{left}_{stat}", right: f"{right}_{stat}"}
        for stat in stats
    )
    return totals.select(*key_columns, stat_pairs).where(is_distinct_from(left, right))
