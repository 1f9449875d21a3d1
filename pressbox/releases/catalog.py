"""Parse manifests into DataFrames of releases, tables and file entries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox.functions.arguments import Seasons, normalize_season_keys
from pressbox.functions.numbers import is_true
from pressbox.releases.pointers import is_readable
from pressbox.releases.resolution import get_current_releases
from pressbox.sources.mirror import Mirror
from pressbox.sources.payloads import layout_signature

_FILE_SCHEMA = "url string, sha256 string, rows bigint, bytes bigint"
MANIFEST_SCHEMA = f"""
    schema_version bigint, built_at string, license string, attribution string,
    tables map<string, struct<
        columns map<string, string>, primary_key array<string>,
        season_column string, min_year bigint, max_year bigint,
        shared boolean, partitioned boolean, partitions map<string, struct<{_FILE_SCHEMA}>>,
        {_FILE_SCHEMA}
    >>
"""

# Season key for the single entry of an unpartitioned table.
WHOLE_FILE_KEY = ""
# Directory in a source's cache that holds the season files shared across its releases.
OBJECTS_DIR = "objects"
# Season files are content-addressed by checksum so that releases can share them. An unpartitioned
# table's file is content-addressed only if its manifest marks it as shared.
_CACHE_PATH_SQL = f"""
    source || if(is_shared, '/{OBJECTS_DIR}/' || sha256, '/' || tag || '/' || table_name) || '.parquet'
"""

RELEASE_KEY = ["source", "tag"]
# Columns that identify the same partition across a source's releases.
PARTITION_KEY = ["source", "table_name", "season_key"]


def parse_manifests(manifests: DataFrame) -> DataFrame:
    """Replace ``body`` with a ``readable`` flag and the parsed fields (null if unreadable)."""
    parsed = F.from_json(F.when(F.col("readable"), F.col("body")), MANIFEST_SCHEMA)
    return (
        manifests.withColumn("readable", is_readable())
        .select("*", F.inline_outer(F.array(parsed)))
        .drop("body")
    )


def unpack_table_metadata(releases: DataFrame) -> DataFrame:
    """Flatten the ``table`` struct, one value of a manifest's ``tables`` map, into columns.

    ``files`` maps season keys to files, partitioned or not, so later steps handle both uniformly.
    """
    whole_file_sql = f"map('{WHOLE_FILE_KEY}', struct(table.url, table.sha256, table.rows, table.bytes))"
    files_sql = (
        f"if(table.partitioned, coalesce(table.partitions, map()), {whole_file_sql})"
    )
    return releases.select(
        *(name for name in releases.columns if name not in ("table", "tables")),
        *("table.columns", "table.primary_key"),
        *("table.season_column", "table.min_year", "table.max_year"),
        layout_signature(F.map_entries("table.columns")).alias("layout"),
        F.expr("table.partitioned IS TRUE AS is_split"),
        F.expr("(table.partitioned OR table.shared) IS TRUE AS is_shared"),
        F.expr(f"{files_sql} AS files"),
    )


def explode_manifest_tables(releases: DataFrame) -> DataFrame:
    """Return one row per parsed manifest and table. Table names need not be known in advance."""
    return unpack_table_metadata(
        releases.select("*", F.explode("tables").alias("table_name", "table"))
    )


def get_current_manifests(mirror: Mirror) -> DataFrame:
    """Return the parsed manifest of each source's current release."""
    return parse_manifests(
        mirror.manifests.join(
            get_current_releases(mirror.polls), RELEASE_KEY, "left_semi"
        )
    )


def has_split_table() -> Column:
    """Check whether a parsed manifest declares any table partitioned by season."""
    return is_true(F.array_contains(F.map_values("tables")["partitioned"], True))


def requested_season_keys(seasons: Sequence[str] | None) -> Column:
    """Return the season keys to read for a table. Unpartitioned tables ignore ``seasons``."""
    published_keys = F.map_keys("files")
    if seasons is None:
        return published_keys
    return F.when(F.col("is_split"), F.lit(list(seasons))).otherwise(published_keys)


def explode_table_entries(
    tables: DataFrame, seasons: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per table and file, or per requested season for partitioned tables.

    Adds ``season_key``, ``request_pos`` (1-based), ``published`` (false for a requested season
    without a file), the declared ``url``, ``sha256``, ``declared_rows`` and ``declared_bytes``,
    and ``cache_path``, the file's location in the cache.
    """
    exploded = tables.select(
        "*", F.posexplode(requested_season_keys(seasons)).alias("index", "season_key")
    )
    return exploded.selectExpr(
        "* EXCEPT (files, index)",
        "index + 1 AS request_pos",
        "map_contains_key(files, season_key) AS published",
        "files[season_key].url AS url",
        "files[season_key].sha256 AS sha256",
        "files[season_key].rows AS declared_rows",
        "files[season_key].bytes AS declared_bytes",
    ).withColumn("cache_path", F.expr(_CACHE_PATH_SQL))


def all_entries(manifests: DataFrame) -> DataFrame:
    """Return the file entries of all readable manifests."""
    return explode_table_entries(explode_manifest_tables(parse_manifests(manifests)))


def build_table_catalog(mirror: Mirror) -> DataFrame:
    """List each declared table's primary key, season column and size without opening data files."""

    def sum_file_field(field: str) -> Column:
        zero = F.lit(0).cast("bigint")
        values = F.map_values("files")[field]
        return F.aggregate(
            values, zero, lambda acc, value: acc + F.coalesce(value, zero)
        )

    current_releases = get_current_releases(mirror.polls).withColumn(
        "is_current", F.lit(True)
    )
    return (
        explode_manifest_tables(parse_manifests(mirror.manifests))
        .select(
            *RELEASE_KEY,
            "table_name",
            F.struct(
                "is_split",
                F.coalesce(F.array_size(F.map_keys("columns")), F.lit(0)).alias(
                    "n_columns"
                ),
                F.array_join("primary_key", ",").alias("primary_key"),
                "season_column",
                F.size("files").cast("bigint").alias("n_files"),
                sum_file_field("rows").alias("declared_rows"),
                sum_file_field("bytes").alias("declared_bytes"),
            ).alias("facts"),
        )
        .join(current_releases, RELEASE_KEY, "left")
        .select(
            *RELEASE_KEY,
            "table_name",
            is_true("is_current").alias("is_current"),
            "facts.*",
        )
    )


def find_unpublished_seasons(mirror: Mirror, seasons: Seasons) -> DataFrame:
    """Return the requested seasons missing from each partitioned table of a current release."""
    tables = explode_manifest_tables(get_current_manifests(mirror)).withColumn(
        "n_available", F.size("files").cast("bigint")
    )
    return (
        explode_table_entries(tables, normalize_season_keys(seasons))
        .where(~F.col("published"))
        .select(*PARTITION_KEY, "request_pos", "tag", "n_available")
    )
