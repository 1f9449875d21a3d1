"""Validate published files against their manifests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pressbox.functions.numbers import is_distinct_from, is_true, sum_or_zero
from pressbox.functions.text import row_digest
from pressbox.operators.reshaping import explode_records
from pressbox.releases.catalog import all_entries
from pressbox.releases.serving import copy_failure_reason
from pressbox.sources.arrow_tasks import OTHER_TYPE
from pressbox.sources.files import CACHE, ORIGIN
from pressbox.sources.mirror import Mirror
from pressbox.sources.payloads import (
    compute_checksums,
    inspect_files,
    read_cells,
    read_columns,
)
from pressbox.workspace import materialize

ENTRY_KEY = ["tag", "table_name", "season_key"]
# Data types used by the per-game records. Schema audits report any other type in a file as 'Other'.
RECORD_TYPES = ("String", "Int8", "Int16", "Int32", "Date")


def audit_checksums(mirror: Mirror) -> DataFrame:
    """Verify the checksum of each entry's published copy and, for cached releases, its cached copy.

    ``status`` is ok, mismatch or missing. Each file is hashed once, in the task that reads it.
    """
    copies = explode_records(
        [
            {"place": F.lit(ORIGIN), "path": "url"},
            {"place": F.lit(CACHE), "path": "cache_path"},
        ]
    )
    expected = (
        all_entries(mirror.manifests)
        .select(*ENTRY_KEY, "cached", F.col("sha256").alias("declared_sha256"), copies)
        .where(F.col("cached") | (F.col("place") == ORIGIN))
    )
    checksums = compute_checksums(mirror.files.covering(expected)).withColumn(
        "present", F.lit(True)
    )
    status = (
        F.when(F.col("present").isNull(), "missing")
        .when(F.col("actual_sha256") == F.col("declared_sha256"), "ok")
        .otherwise("mismatch")
    )
    return expected.join(checksums, "path", "left").select(
        *ENTRY_KEY, "place", "declared_sha256", "actual_sha256", status.alias("status")
    )


def audit_schemas(mirror: Mirror) -> DataFrame:
    """Return the missing, unexpected or retyped columns in intact published Parquet files."""

    def get_column_type(columns: Column) -> Column:
        return F.get(F.filter(columns, lambda c: c["key"] == F.col("column_name")), 0)[
            "value"
        ]

    declared = F.coalesce(F.map_entries("columns"), F.array())
    actual = F.col("actual_columns")
    problem = (
        F.when(F.col("actual_type").isNull(), "missing")
        .when(F.col("declared_type").isNull(), "unexpected")
        .otherwise("retyped")
    )
    reported_type = F.when(
        ~F.col("actual_type").isin(*RECORD_TYPES), OTHER_TYPE
    ).otherwise(F.col("actual_type"))
    return (
        _inspect_published_copies(mirror, decode=False)
        .where((copy_failure_reason() == "columns") & actual.isNotNull())
        .withColumn(
            "column_name", F.explode(F.array_union(declared["key"], actual["key"]))
        )
        .withColumns(
            {
                "declared_type": get_column_type(declared),
                "actual_type": get_column_type(actual),
            }
        )
        .where(is_distinct_from("declared_type", "actual_type"))
        .select(
            *ENTRY_KEY,
            "column_name",
            problem.alias("problem"),
            "declared_type",
            reported_type.alias("actual_type"),
        )
    )


def audit_row_counts(mirror: Mirror) -> DataFrame:
    """Check each verified published file's row count and season range against its manifest.

    Seasons must fall within the table's declared year range, and a season file must contain only
    its own season. Only the season column is decoded, once per file.
    """
    verified = _get_verified_copies(
        mirror, "season_column", "is_split", "min_year", "max_year", "declared_rows"
    )
    file_key = ["path", "season_column"]
    seasons = read_columns(
        mirror.files.fetch(verified.select(*file_key).dropna().distinct()),
        file_key,
        StructType().add("season", "string"),
        names=F.array("season_column"),
    )
    season = F.col("season").try_cast("bigint")
    season_ranges = seasons.groupBy(*file_key).agg(
        F.min(season).alias("first"), F.max(season).alias("last")
    )

    def is_invalid_season(bound: Column) -> Column:
        wrong_partition = F.col("is_split") & (
            bound.cast("string") != F.col("season_key")
        )
        return (
            (bound < F.col("min_year")) | (bound > F.col("max_year")) | wrong_partition
        )

    return verified.join(materialize(season_ranges), file_key, "left").select(
        *ENTRY_KEY,
        "declared_rows",
        F.col("n_rows").alias("actual_rows"),
        is_true(F.col("n_rows") == F.col("declared_rows")).alias("rows_ok"),
        F.col("first").try_cast("smallint").alias("min_season"),
        F.col("last").try_cast("smallint").alias("max_season"),
        (
            ~is_true(
                is_invalid_season(F.col("first")) | is_invalid_season(F.col("last"))
            )
        ).alias("seasons_ok"),
    )


def audit_primary_keys(mirror: Mirror) -> DataFrame:
    """Return the verified published files with duplicates or nulls in the declared primary key.

    ``n_repeated`` counts duplicate rows after the first for each key, and ``n_incomplete`` counts
    rows with a null key column. Only key columns are decoded, once per file.
    """
    verified = _get_verified_copies(mirror, "primary_key").where(
        "size(primary_key) > 0"
    )
    requests = verified.withColumn("file", F.unhex(row_digest(["path", "primary_key"])))
    distinct_requests = requests.select("file", "path", "primary_key").distinct()
    rows = read_cells(
        mirror.files.fetch(distinct_requests), ["file"], F.col("primary_key")
    )
    violations = materialize(
        rows.groupBy("file", F.map_values("cells").alias("key"))
        .agg(F.count("*").alias("copies"))
        .groupBy("file")
        .agg(
            sum_or_zero(F.col("copies") - 1).alias("n_repeated"),
            sum_or_zero("copies", F.exists("key", lambda value: value.isNull())).alias(
                "n_incomplete"
            ),
        )
        .where("n_repeated > 0 OR n_incomplete > 0")
    )
    return requests.join(violations, "file").select(
        *ENTRY_KEY, "n_rows", "n_repeated", "n_incomplete"
    )


def _get_verified_copies(mirror: Mirror, *manifest_columns: str) -> DataFrame:
    copies = _inspect_published_copies(mirror, decode=True).where(
        copy_failure_reason().isNull()
    )
    return materialize(copies.select(*ENTRY_KEY, "path", "n_rows", *manifest_columns))


def _inspect_published_copies(mirror: Mirror, decode: bool) -> DataFrame:
    entries = all_entries(mirror.manifests).withColumnRenamed("url", "path")
    return entries.join(inspect_files(mirror.files.covering(entries), decode), "path")
