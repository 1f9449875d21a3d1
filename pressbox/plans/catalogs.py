"""Read-only reports on sources, releases and the cache."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressbox.releases import audit, catalog, changes, inventory, pointers, resolution
from pressbox.sources.mirror import Mirror, read_manifests, read_polls
from pressbox.sources.specs import GAME_TABLES
from pressbox.workspace import materialize

REPORT_TIME = datetime(2026, 11, 1, tzinfo=UTC)


def catalog_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every release in each source's pointer and whether this client can read it."""
    return pointers.get_listed_releases(read_polls(spark, data_dir))


def catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every table in every release with its key, season column and declared size."""
    return catalog.build_table_catalog(Mirror.from_tables(spark, data_dir))


def resolve_latest_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each source's latest release for clients supporting schema v1, or v1 and v2."""
    states = pointers.get_source_states(read_polls(spark, data_dir))
    return resolution.resolve_latest(states, {"v1": [1], "v1_v2": [1, 2]})


def resolve_version_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve upstream versions 2023, 2024 and 2025 to a release for each source."""
    states = pointers.get_current_pointers(read_polls(spark, data_dir))
    return resolution.resolve_versions(states, ["2023", "2024", "2025"])


def resolve_date_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each source's release for each of its release dates and for 2025-12-31."""
    states = materialize(pointers.get_current_pointers(read_polls(spark, data_dir)))
    pins = (
        resolution.get_release_dates(read_manifests(spark, data_dir))
        .join(states, "source", "left_semi")
        .union(states.select("source", F.lit("2025-12-31")))
        .distinct()
    )
    return resolution.resolve_dates(states, pins)


def stale_sources(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Report each source's last and next poll, and whether its pointer is stale."""
    return pointers.compute_staleness(read_polls(spark, data_dir), now)


def source_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's latest cached release, latest published release and last poll."""
    return inventory.summarize_sources(Mirror.from_tables(spark, data_dir))


def cache_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cache contents by source, release and table, and when the next poll is due."""
    return inventory.cache_contents(Mirror.from_tables(spark, data_dir))


def season_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the published and cached season ranges for each release and table."""
    return inventory.summarize_season_ranges(Mirror.from_tables(spark, data_dir))


def unpublished_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requested seasons missing from the current releases, using metadata only."""
    seasons = [2024, "2023", 2001, "2024", 2000, 2026]
    return catalog.find_unpublished_seasons(
        Mirror.from_tables(spark, data_dir), seasons
    )


def partitions_to_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the season files that a refresh would have to fetch."""
    return inventory.build_fetch_plan(Mirror.from_tables(spark, data_dir))


def orphan_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cached season files that no cached release references, with their sizes."""
    return inventory.find_unreferenced_objects(Mirror.from_tables(spark, data_dir))


def verify_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify every published and cached file against its declared checksum."""
    return audit.audit_checksums(Mirror.from_tables(spark, data_dir))


def file_schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that differ between a published file's schema and its manifest."""
    return audit.audit_schemas(Mirror.from_tables(spark, data_dir))


def row_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every published file's row count and seasons against its manifest."""
    return audit.audit_row_counts(Mirror.from_tables(spark, data_dir))


def release_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published files with duplicate or incomplete values of the manifest's primary key."""
    return audit.audit_primary_keys(Mirror.from_tables(spark, data_dir))


def release_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns each release added, dropped or retyped, and whether that was declared."""
    return changes.diff_release_columns(read_manifests(spark, data_dir))


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables and seasons that each release added, removed or republished."""
    return changes.diff_release_files(read_manifests(spark, data_dir))


def release_row_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed of the batting rows that each release inserted, deleted or updated."""
    return changes.build_change_feed(
        Mirror.from_tables(spark, data_dir),
        "batting",
        GAME_TABLES["batting"].primary_key,
        deltas={"h_delta": "b_h", "hr_delta": "b_hr"},
    )
