"""Streaming jobs that use a table's directory as a file source.

Each job processes all available files and returns its stored result. A rerun with the same
``out_dir`` reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pressbox.sources import schemas
from pressbox.sources.files import FileTable
from pressbox.sources.mirror import read_files, read_polls
from pressbox.sources.readers import read_table, table_path
from pressbox.streaming import games
from pressbox.streaming.ingest import IngestStore
from pressbox.streaming.jobs import read_parquet_stream
from pressbox.streaming.pointers import build_pointer_state_job
from pressbox.workspace import make_unique_path


def refresh_pointers_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each source's pointer and check status from the stream of polls."""
    polls = read_parquet_stream(
        spark, table_path(data_dir, "pointer_polls"), schemas.POINTER_POLLS
    )
    pointer_state = build_pointer_state_job(
        polls, out_dir or make_unique_path(spark, "pointers")
    ).catch_up()
    return pointer_state.drop("checked_at", "body")


def incremental_ingest_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest only changed files and return the latest valid version of each table and season."""
    manifests = read_parquet_stream(
        spark, table_path(data_dir, "manifests"), schemas.MANIFESTS
    )
    store = IngestStore(spark, out_dir or make_unique_path(spark, "ingest"))
    files = FileTable(read_files(spark, data_dir))
    return store.job(manifests, read_polls(spark, data_dir), files).catch_up()


def stream_player_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Each batter's season totals, from game lines that may be delivered more than once."""
    batting = read_parquet_stream(
        spark, table_path(data_dir, "batting"), schemas.BATTING
    )
    return games.build_player_totals_job(
        batting, out_dir or make_unique_path(spark, "totals")
    ).catch_up()


def stream_game_scoreboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each game's score from its plays and compare it with the published final score."""
    plays = read_parquet_stream(spark, table_path(data_dir, "plays"), schemas.PLAYS)
    game_info = read_table(spark, data_dir, "game_info")
    return games.build_scoreboard_job(
        plays, game_info, out_dir or make_unique_path(spark, "scores")
    ).catch_up()


def stream_weekly_team_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each team's weekly record from a stream that may contain late or duplicate rows."""
    team_stats = read_parquet_stream(
        spark, table_path(data_dir, "team_stats"), schemas.TEAM_STATS
    )
    return games.build_weekly_team_totals_job(
        team_stats, out_dir or make_unique_path(spark, "weeks")
    ).catch_up()
