"""Cache inventory: content summaries, fetch plans and purge plans."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox.functions.numbers import is_true
from pressbox.functions.text import describe_seasons, parent_path
from pressbox.operators.joins import broadcast_if_small
from pressbox.operators.reshaping import union_all
from pressbox.releases.catalog import (
    OBJECTS_DIR,
    RELEASE_KEY,
    PARTITION_KEY,
    all_entries,
    get_current_manifests,
    explode_table_entries,
    explode_manifest_tables,
    parse_manifests,
)
from pressbox.releases.pointers import POINTER_TTL, get_poll_schedule, get_source_states
from pressbox.sources.mirror import Mirror
from pressbox.sources.payloads import compute_checksums
from pressbox.workspace import materialize

KEPT = "kept"
RELEASE_REMOVED = "release_removed"
OBJECT_REMOVED = "object_removed"


def cache_contents(mirror: Mirror, ttl: timedelta = POINTER_TTL) -> DataFrame:
    """Return size and partition count per cached release and table, with the source's poll times.

    Files are not verified. A season file shared by several releases counts toward each of them,
    and ``n_partitions`` is null for an unpartitioned table.
    """
    cached_manifests = mirror.manifests.where("cached")
    sizes = materialize(mirror.files.cache_only().listing().select("path", "n_bytes"))
    folders = cached_manifests.select(
        *RELEASE_KEY, F.concat_ws("/", *RELEASE_KEY).alias("folder")
    )
    unpartitioned_files = (
        sizes.where(F.col("path").endswith(".parquet"))
        .select(
            parent_path("path").alias("folder"),
            F.regexp_extract("path", r"([^/]*)\.parquet\z", 1).alias("table_name"),
            "n_bytes",
        )
        .join(folders, "folder")
    )
    shared_tables = (
        _get_shared_entries(cached_manifests)
        .join(sizes, "path")
        .groupBy(*RELEASE_KEY, "table_name")
        .agg(
            F.sum("n_bytes").alias("n_bytes"),
            F.sum(F.when(F.col("is_split"), 1)).alias("n_partitions"),
        )
    )
    return (
        union_all([shared_tables, unpartitioned_files])
        .join(
            broadcast_if_small(get_poll_schedule(mirror.polls, ttl)), "source", "left"
        )
        .select(*shared_tables.columns, "last_checked", "next_check")
    )


def summarize_sources(mirror: Mirror) -> DataFrame:
    """Return each source's latest cached and published tags, published build time and poll time."""
    local = mirror.manifests.groupBy("source").agg(
        F.max(F.when(F.col("cached"), F.col("tag"))).alias("local_tag")
    )
    latest_releases = F.filter(
        "releases", lambda release: release["tag"] == F.col("latest")
    )
    published = get_source_states(mirror.polls).select(
        "source",
        F.col("latest").alias("latest_tag"),
        F.get(latest_releases, 0)["built_at"].alias("released"),
        F.col("checked_at").alias("last_checked"),
    )
    return local.join(published, "source", "full")


def summarize_season_ranges(mirror: Mirror) -> DataFrame:
    """Return published and cached season ranges as text, per release and partitioned table."""
    table_key = [*RELEASE_KEY, "table_name"]
    tables = explode_manifest_tables(parse_manifests(mirror.manifests)).where(
        "is_split"
    )
    cached_paths = (
        mirror.files.cache_only().listing().select(F.col("path").alias("cache_path"))
    )
    cached_seasons = (
        explode_table_entries(tables)
        .join(cached_paths, "cache_path", "left_semi")
        .groupBy(*table_key)
        .agg(F.collect_list("season_key").alias("stored"))
    )
    season_columns = ("published", "stored")
    return (
        tables.select(*table_key, F.map_keys("files").alias("published"))
        .join(cached_seasons, table_key, "left")
        .withColumn("stored", F.coalesce("stored", F.array()))
        .select(
            *table_key,
            *(describe_seasons(name).alias(name) for name in season_columns),
            *(
                F.size(name).cast("bigint").alias(f"n_{name}")
                for name in season_columns
            ),
        )
    )


def build_fetch_plan(mirror: Mirror) -> DataFrame:
    """List the season files of current releases that are missing or corrupt in the cache.

    A valid file cached for an earlier release is reused, so it is not listed.
    """
    entries = materialize(
        explode_table_entries(
            explode_manifest_tables(get_current_manifests(mirror)).where("is_split")
        ).select(
            *PARTITION_KEY,
            "tag",
            "url",
            "sha256",
            "declared_bytes",
            F.col("cache_path").alias("path"),
        )
    )
    checksums = compute_checksums(mirror.files.cache_only().at(entries)).withColumn(
        "present", F.lit(True)
    )
    reason = F.when(F.col("present"), "damaged").otherwise("missing")
    return (
        entries.join(checksums, "path", "left")
        .where(~is_true(F.col("actual_sha256") == F.col("sha256")))
        .select(
            *PARTITION_KEY,
            "tag",
            reason.alias("reason"),
            "url",
            "sha256",
            "declared_bytes",
        )
    )


def find_unreferenced_objects(mirror: Mirror) -> DataFrame:
    """Return cached season files not referenced by any cached release of their source."""
    return (
        _list_cached_files(mirror)
        .where(F.col("object_name").isNotNull())
        .join(
            _get_referenced_objects(mirror.manifests.where("cached")),
            "path",
            "left_anti",
        )
        .select(
            "path",
            "source",
            F.col("object_name").alias("sha256"),
            "n_bytes",
            "modified_at",
        )
    )


def get_oldest_cached_releases(mirror: Mirror) -> DataFrame:
    """Return the cached release with the lowest ``tag`` for each source."""
    return (
        mirror.manifests.where("cached")
        .groupBy("source")
        .agg(F.min("tag").alias("tag"))
    )


def build_purge_plan(mirror: Mirror, targets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the purge action for each cached file, and the releases to remove.

    ``targets`` has one ``tag`` per ``source``; a null tag means the source's entire cache. Purging
    a release removes its directory and every season file that no remaining release references.
    """
    targets = broadcast_if_small(
        targets.select("source", F.col("tag").alias("purged_tag"))
    )
    purge_all = F.col("purged_tag").isNull()
    releases = mirror.manifests.where("cached").join(targets, "source")
    is_purged = purge_all | (F.col("tag") == F.col("purged_tag"))
    referenced = _get_referenced_objects(releases.where(~is_purged)).withColumn(
        "in_use", F.lit(True)
    )
    release_prefix = F.concat("source", F.lit("/"), "purged_tag", F.lit("/"))
    action = (
        F.when(F.col("path").startswith(release_prefix), RELEASE_REMOVED)
        .when(
            F.col("object_name").isNotNull() & F.col("in_use").isNull(), OBJECT_REMOVED
        )
        .when(purge_all, RELEASE_REMOVED)
        .otherwise(KEPT)
    )
    files = (
        _list_cached_files(mirror)
        .join(targets, "source")
        .join(referenced, "path", "left")
        .select("path", "source", "purged_tag", action.alias("action"), "n_bytes")
    )
    return files, releases.where(is_purged).select(*RELEASE_KEY)


def _get_shared_entries(manifests: DataFrame) -> DataFrame:
    return (
        all_entries(manifests)
        .where("is_shared")
        .withColumnRenamed("cache_path", "path")
    )


def _get_referenced_objects(manifests: DataFrame) -> DataFrame:
    return _get_shared_entries(manifests).select("path").distinct()


def _list_cached_files(mirror: Mirror) -> DataFrame:
    files = mirror.files.cache_only().listing()
    return files.withColumn("object_name", _object_name())


def _object_name() -> Column:
    """Extract the name from ``<source>/objects/<name>.parquet``; null for any other path."""
    relative_path = F.substr("path", F.length("source") + 1)
    pattern = rf"(?s)\A/{OBJECTS_DIR}/(.*)\.parquet\z"
    is_object = F.col("path").startswith(F.col("source")) & relative_path.rlike(pattern)
    return F.when(is_object, F.regexp_extract(relative_path, pattern, 1))
