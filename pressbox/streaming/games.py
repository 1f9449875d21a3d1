"""Running totals and scores from streams of per-game records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox.analytics.records import final_scores
from pressbox.functions.baseball import is_season_stat_row
from pressbox.functions.numbers import is_true, coalesce_zero, named_sums
from pressbox.functions.text import row_digest
from pressbox.operators.joins import semi_join
from pressbox.sources.journal import UpsertTable
from pressbox.streaming.jobs import StreamJob, deduplicate_stream
from pressbox.workspace import materialize

_TEAM_WEEK_KEY = ["week_start", "team"]


def build_player_totals_job(batting: DataFrame, path: str) -> StreamJob:
    """Build a job that maintains each batter's regular-season totals, ignoring duplicate rows.

    The deduplication state stores a hash of each row rather than all forty columns.
    """
    stats_df = batting.where(is_season_stat_row()).select(
        F.unhex(row_digest(batting.columns)).alias("line"),
        *("id", "season", "date", "b_ab", "b_h", "b_hr"),
    )
    updates_df = (
        deduplicate_stream(stats_df, "line")
        .groupBy("id", "season")
        .agg(
            F.count("*").alias("n_lines"),
            *named_sums(ab="b_ab", h="b_h", hr="b_hr"),
            F.max("date").alias("last_date"),
        )
    )
    table = UpsertTable(
        batting.sparkSession, f"{path}/totals", updates_df.schema, ["season", "id"]
    )
    return StreamJob(updates_df, path, table.upsert, table.read)


def build_scoreboard_job(
    plays: DataFrame, game_info: DataFrame, path: str
) -> StreamJob:
    """Build a job that tracks each game's latest score and whether it matches the published final.

    The state is one row per game: the set of play numbers seen (smallints) and the latest play.
    """

    def score_after_play(score_column: str, side: int) -> Column:
        return F.col(score_column).cast("int") + coalesce_zero(
            F.when(F.col("vis_home") == side, F.col("runs"))
        )

    play = F.struct(
        F.col("pn").alias("last_pn"),
        "inning",
        score_after_play("score_v", 0).alias("visitor_score"),
        score_after_play("score_h", 1).alias("home_score"),
    )
    updates_df = (
        plays.groupBy("gid")
        .agg(
            F.size(F.collect_set("pn")).cast("bigint").alias("n_plays"),
            F.max(play).alias("last"),
        )
        .select("gid", "n_plays", "last.*")
    )
    schema = updates_df.withColumn("matches_final", F.lit(False)).schema
    table = UpsertTable(plays.sparkSession, f"{path}/games", schema, ["gid"])

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        games_df = materialize(batch_df)
        finals_df = final_scores(semi_join(game_info, games_df, "gid"))
        matches_final = (F.col("visitor_score") == F.col("vruns")) & (
            F.col("home_score") == F.col("hruns")
        )
        scoreboard_df = finals_df.join(games_df, "gid", "right").withColumn(
            "matches_final", is_true(matches_final)
        )
        table.upsert(scoreboard_df.select(*schema.names), batch_id)

    return StreamJob(updates_df, path, upsert_batch, table.read)


def build_weekly_team_totals_job(team_stats: DataFrame, path: str) -> StreamJob:
    """Build a job that maintains each team's weekly regular-season record.

    Weeks run Monday to Sunday by game date. Each game stat is the maximum across that game's rows,
    so a late row can change a game that was already aggregated. Per-game stats are therefore
    stored too, and each micro-batch recomputes the affected weeks.
    """
    stats_df = team_stats.where(
        is_season_stat_row() & F.col("date").isNotNull()
    ).select(
        F.trunc("date", "week").alias("week_start"), "team", "gid", "win", "b_r", "p_r"
    )
    spark = team_stats.sparkSession
    games_table = UpsertTable(
        spark, f"{path}/games", stats_df.schema, [*_TEAM_WEEK_KEY, "gid"]
    )
    weeks_table = UpsertTable(
        spark, f"{path}/weeks", _aggregate_by_week(stats_df).schema, _TEAM_WEEK_KEY
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(_aggregate_by_game(batch_df))
        existing_df = semi_join(
            games_table.read(),
            incoming_df.select("week_start").distinct(),
            "week_start",
        )
        affected_df = existing_df.join(
            incoming_df.select(*_TEAM_WEEK_KEY).distinct(), _TEAM_WEEK_KEY, "left_semi"
        )
        merged_df = materialize(
            _aggregate_by_game(affected_df.unionByName(incoming_df))
        )
        games_table.upsert(merged_df, batch_id)
        weeks_table.upsert(_aggregate_by_week(merged_df), batch_id)

    return StreamJob(stats_df, path, upsert_batch, weeks_table.read)


def _aggregate_by_game(stats_df: DataFrame) -> DataFrame:
    max_stats = (F.max(name).alias(name) for name in ("win", "b_r", "p_r"))
    return stats_df.groupBy(*_TEAM_WEEK_KEY, "gid").agg(*max_stats)


def _aggregate_by_week(games_df: DataFrame) -> DataFrame:
    return games_df.groupBy("team", "week_start").agg(
        F.count("*").alias("games"),
        *named_sums(wins="win", runs_for="b_r", runs_against="p_r"),
    )
