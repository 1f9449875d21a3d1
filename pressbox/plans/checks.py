"""Data quality checks and profiling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pressbox.operators.reshaping import union_labelled
from pressbox.quality import (
    conditions,
    continuity,
    events,
    keys,
    profiling,
    reconciliation,
)
from pressbox.sources.readers import read_raw_tables, read_table, read_tables
from pressbox.sources.specs import DECLARED_TABLES, PARTITIONED_TABLES

_PLAYER_TABLES = ("batting", "pitching", "fielding")


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate or incomplete keys per table, separating exact duplicates from conflicts."""
    violations = {
        name: keys.find_key_violations(
            read_table(spark, data_dir, name), spec.primary_key
        )
        for name, spec in DECLARED_TABLES.items()
    }
    return union_labelled("table_name", violations)


def orphan_game_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games that have plays or stat rows but no row in the games table."""
    tables = {name: read_table(spark, data_dir, name) for name in PARTITIONED_TABLES}
    return keys.find_orphan_games(tables, read_table(spark, data_dir, "game_info"))


def crosswalk_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find per-game player ids with no match or multiple matches in the register."""
    *tables, people = read_tables(spark, data_dir, *_PLAYER_TABLES, "people")
    return keys.find_unresolved_player_ids(tables, people)


def team_total_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between summed player stats and team totals for each game."""
    tables = read_tables(spark, data_dir, *_PLAYER_TABLES, "team_stats")
    return reconciliation.reconcile_team_totals(*tables)


def plays_box_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between published batting lines and those derived from play-by-play."""
    tables = read_tables(spark, data_dir, "plays", "batting")
    return reconciliation.reconcile_plays_with_box_scores(*tables)


def cross_source_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the register's season totals and the summed per-game records."""
    tables = read_tables(spark, data_dir, "batting", "season_batting", "people")
    return reconciliation.reconcile_games_with_register(*tables)


def line_score_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find line scores that cannot be parsed or do not sum to the final score."""
    tables = read_tables(spark, data_dir, "team_stats", "game_info")
    return reconciliation.reconcile_line_scores(*tables)


def play_continuity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plays whose number, outs, runners or score do not follow from the previous play."""
    return continuity.find_continuity_violations(read_table(spark, data_dir, "plays"))


def parse_event_notation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each play's notation into outcome, fielders and advances, and flag mismatched columns."""
    return events.validate_events(read_table(spark, data_dir, "plays"))


def typed_game_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each game's attendance, weather, duration and resumption into typed columns."""
    return conditions.parse_game_conditions(read_table(spark, data_dir, "game_info"))


def distinct_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct seasons, games, game types and players per partitioned table."""
    counts = {}
    for name in PARTITIONED_TABLES:
        df = read_table(spark, data_dir, name)
        columns = [
            c for c in ("season", "gid", "gametype", "batter", "id") if c in df.columns
        ]
        counts[name] = profiling.profile_cardinality(df, columns)
    return union_labelled("table_name", counts)


def column_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and value range of each play-by-play column by season."""
    return profiling.profile_completeness(read_table(spark, data_dir, "plays"))


def content_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each season of the partitioned tables, ignoring row order and file layout."""
    tables = read_raw_tables(spark, data_dir, PARTITIONED_TABLES)
    return union_labelled(
        "table_name",
        {name: profiling.compute_fingerprints(df) for name, df in tables.items()},
    )
