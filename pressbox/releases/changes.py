"""File-, column- and row-level diffs between consecutive releases of a source."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox.functions.numbers import is_distinct_from, sum_or_zero
from pressbox.functions.text import row_digest
from pressbox.operators.ordering import with_lag
from pressbox.operators.reshaping import explode_records
from pressbox.releases.catalog import explode_manifest_tables, parse_manifests
from pressbox.releases.pointers import SUPPORTED_SCHEMAS, is_supported
from pressbox.releases.serving import validate_copies
from pressbox.sources.mirror import Mirror
from pressbox.sources.payloads import read_cells
from pressbox.workspace import materialize

_RELEASE_SEASON_KEY = ["tag", "season_key"]
_OLD, _NEW = -1, 1


def pair_consecutive_releases(releases: DataFrame) -> DataFrame:
    """Pair each readable release's ``tag`` with the ``previous_tag`` in its source's build order."""
    build_date = F.coalesce(F.substring("built_at", 1, len("YYYY-MM-DD")), F.lit(""))
    readable_releases = releases.where("readable").select("source", "tag", "built_at")
    pairs = with_lag(
        readable_releases,
        "source",
        ["built_at", "tag"],
        build_date,
        "tag",
        "previous_tag",
    )
    return pairs.select("tag", "previous_tag").dropna()


def diff_release_files(manifests: DataFrame) -> DataFrame:
    """Return the entries that each release added, removed or republished, with row count deltas."""
    change_type = (
        F.when(F.col("old").isNull(), "table_added")
        .when(F.col("new").isNull(), "table_removed")
        .when(~_has_season_file("old"), "season_added")
        .when(~_has_season_file("new"), "season_removed")
        .when(
            is_distinct_from(
                _get_season_file("old")["sha256"], _get_season_file("new")["sha256"]
            ),
            "changed",
        )
    )
    old_rows = _get_season_file("old")["rows"]
    new_rows = _get_season_file("new")["rows"]
    return (
        _join_entry_versions(parse_manifests(manifests), F.lit(True))
        .select(
            "tag",
            "table_name",
            "season_key",
            "previous_tag",
            change_type.alias("change"),
            old_rows.alias("old_rows"),
            new_rows.alias("new_rows"),
            (F.coalesce(new_rows, F.lit(0)) - F.coalesce(old_rows, F.lit(0))).alias(
                "row_delta"
            ),
        )
        .where(F.col("change").isNotNull())
    )


def diff_release_columns(manifests: DataFrame) -> DataFrame:
    """Return the added, dropped or retyped columns of tables present in consecutive releases.

    ``announced`` indicates whether the schema version also changed. If it did not, a dropped or
    retyped column can break clients that still consider the release compatible.
    """
    fields = ["schema_version", "columns"]
    old_type, new_type = (
        F.try_element_at(f"{side}.columns", F.col("column_name"))
        for side in ("old", "new")
    )
    change_type = F.when(old_type.isNull(), "added").when(new_type.isNull(), "dropped")
    return (
        _join_table_versions(parse_manifests(manifests), fields, F.lit(True))
        .where("old IS NOT NULL AND new IS NOT NULL")
        .withColumn("column_name", _explode_map_keys("columns"))
        .where(is_distinct_from(old_type, new_type))
        .select(
            *("tag", "table_name", "column_name", "previous_tag"),
            change_type.otherwise("retyped").alias("change"),
            old_type.alias("old_type"),
            new_type.alias("new_type"),
            is_distinct_from("old.schema_version", "new.schema_version").alias(
                "announced"
            ),
        )
    )


def build_change_feed(
    mirror: Mirror,
    table: str,
    key_columns: Sequence[str],
    deltas: Mapping[str, str],
    supported_schemas: Collection[int] = SUPPORTED_SCHEMAS,
) -> DataFrame:
    """Return the keys that each release inserted, deleted or updated in a partitioned table.

    A season is compared only if both releases have a verified published file, and only files whose
    checksum changed are opened. A key is updated if its rows or their duplicate counts differ; row
    and column order are ignored. Keys are returned as strings. ``deltas`` maps each output column
    to the metric column whose net change it holds.
    """
    cells = F.col("cells")
    rows = read_cells(
        _find_republished_files(mirror, table, supported_schemas),
        [*_RELEASE_SEASON_KEY, "sign"],
    ).select(
        *_RELEASE_SEASON_KEY,
        *(cells[name].alias(name) for name in key_columns),
        F.unhex(row_digest(["cells"])).alias("digest"),
        "sign",
        *(
            (cells[c].try_cast("bigint") * F.col("sign")).alias(name)
            for name, c in deltas.items()
        ),
    )
    delta_sums = [sum_or_zero(name).alias(name) for name in deltas]
    row_versions = rows.groupBy(*_RELEASE_SEASON_KEY, *key_columns, "digest").agg(
        F.count_if(F.col("sign") == _OLD).alias("n_old"),
        F.count_if(F.col("sign") == _NEW).alias("n_new"),
        *delta_sums,
    )
    change_type = (
        F.when(F.sum("n_old") == 0, "insert")
        .when(F.sum("n_new") == 0, "delete")
        .when(F.bool_or(F.col("n_old") != F.col("n_new")), "update")
    )
    return (
        row_versions.groupBy(*_RELEASE_SEASON_KEY, *key_columns)
        .agg(change_type.alias("change"), *delta_sums)
        .where(F.col("change").isNotNull())
    )


def _find_republished_files(
    mirror: Mirror, table: str, supported_schemas: Collection[int]
) -> DataFrame:
    """Return each changed season's old and new file, marked by ``sign``, if both pass verification."""
    releases = parse_manifests(mirror.manifests).where(
        is_supported("schema_version", supported_schemas)
    )
    file_versions = explode_records(
        {
            "sign": F.lit(sign),
            "path": _get_season_file(side)["url"],
            "sha256": _get_season_file(side)["sha256"],
            "layout": f"{side}.layout",
        }
        for side, sign in (("old", _OLD), ("new", _NEW))
    )
    republished = materialize(
        _join_entry_versions(
            releases, (F.col("table_name") == table) & F.col("is_split")
        )
        .where(_get_season_file("old")["sha256"] != _get_season_file("new")["sha256"])
        .select(*_RELEASE_SEASON_KEY, file_versions)
    )
    files = mirror.files.narrowed(republished)
    verified = materialize(
        validate_copies(files.rows, republished)
        .where("fault IS NULL")
        .groupBy(*_RELEASE_SEASON_KEY)
        .agg(F.collect_list(F.struct("sign", "path")).alias("sides"))
        .where(F.size("sides") == 2)
        .select(*_RELEASE_SEASON_KEY, F.inline("sides"))
    )
    return files.fetch(verified)


def _join_table_versions(
    releases: DataFrame, fields: list[str], predicate: Column
) -> DataFrame:
    """Return ``old`` and ``new`` structs of ``fields`` for each table in either release of a pair."""
    table_metadata = (
        explode_manifest_tables(releases)
        .where(predicate)
        .select(
            F.col("tag").alias("member"), "table_name", F.struct(*fields).alias("table")
        )
    )

    def get_table_version(tag_column: str) -> Column:
        return F.first(
            F.when(F.col("member") == F.col(tag_column), F.col("table")),
            ignorenulls=True,
        )

    return (
        pair_consecutive_releases(releases)
        .withColumn("member", F.explode(F.array("previous_tag", "tag")))
        .join(table_metadata, "member")
        .groupBy("tag", "previous_tag", "table_name")
        .agg(
            get_table_version("previous_tag").alias("old"),
            get_table_version("tag").alias("new"),
        )
    )


def _join_entry_versions(releases: DataFrame, predicate: Column) -> DataFrame:
    tables = _join_table_versions(releases, ["layout", "files"], predicate)
    return tables.withColumn("season_key", _explode_map_keys("files"))


def _explode_map_keys(field: str) -> Column:
    """Explode the union of the old and new table's keys in the map ``field``."""
    keys = (
        F.coalesce(F.map_keys(f"{side}.{field}"), F.array()) for side in ("old", "new")
    )
    return F.explode(F.array_union(*keys))


def _has_season_file(side: str) -> Column:
    return F.map_contains_key(f"{side}.files", F.col("season_key"))


def _get_season_file(side: str) -> Column:
    return F.try_element_at(f"{side}.files", F.col("season_key"))
