"""Jobs that write tables to storage. Each reads its output back and returns a summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pressbox.functions.numbers import named_sums
from pressbox.plans.lookups import LAST_DECADE
from pressbox.quality.quarantine import quarantine_batting
from pressbox.releases.publishing import PublishedSource
from pressbox.sources.accessors import GameTables
from pressbox.sources.readers import read_raw_tables
from pressbox.sources.season_store import SeasonStore, SeasonTable
from pressbox.sources.specs import DECLARED_TABLES, GAME_TABLES
from pressbox.workspace import make_unique_path


def materialize_seasons(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the large game tables partitioned by season (2015-2024) and the small ones in full."""
    store = SeasonStore(spark, out_dir or make_unique_path(spark, "seasons"))
    store.store(read_raw_tables(spark, data_dir, GAME_TABLES), LAST_DECADE)
    return store.summary()


def read_stored_seasons(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write pitching by season, then read and aggregate only the two latest partitions."""
    store = SeasonStore(spark, out_dir or make_unique_path(spark, "seasons"))
    store.store(read_raw_tables(spark, data_dir, ["pitching"]))
    latest_seasons = sorted(store.table("pitching").season_folders(), key=int)[-2:]
    return _aggregate_team_pitching(GameTables(store).pitching(latest_seasons))


def publish_release(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish all nine tables as a release of the source ``house``, and return its manifest."""
    tag = "house-2026-11-01"
    source = PublishedSource(
        spark, out_dir or make_unique_path(spark, "releases"), "house"
    )
    source.publish(tag, "2025", read_raw_tables(spark, data_dir, DECLARED_TABLES))
    return source.entries(tag)


def load_published_release(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish pitching, then pin that version, verify its files and aggregate all its seasons."""
    source = PublishedSource(
        spark, out_dir or make_unique_path(spark, "releases"), "staff"
    )
    source.publish(
        "staff-2026-11-01", "2025", read_raw_tables(spark, data_dir, ["pitching"])
    )
    return _aggregate_team_pitching(
        GameTables(source).pitching(all_seasons=True, version="2025")
    )


def validate_and_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write clean batting rows by season, quarantine the rest, and count by season and verdict."""
    out_dir = out_dir or make_unique_path(spark, "validated")
    return quarantine_batting(
        **read_raw_tables(spark, data_dir, ["batting", "game_info"]),
        clean=SeasonTable(spark, f"{out_dir}/batting"),
        quarantine=SeasonTable(spark, f"{out_dir}/quarantine", season_column=None),
    )


def _aggregate_team_pitching(lines: DataFrame) -> DataFrame:
    return lines.groupBy("season", "team").agg(
        *named_sums(outs="p_ipouts", strikeouts="p_k")
    )
