"""Streaming ingestion of release manifests into a store of each source's latest valid rows.

    <path>/rows/<table>-<layout>/_season=2024/_source=<source>/_sha256=<checksum>/*.parquet

Validated files are already typed Parquet, so each is copied unchanged into its own partition.
An update therefore writes only that file version. A journal tracks which versions are active.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from pressbox.functions.arguments import Seasons, normalize_season_keys
from pressbox.functions.text import parent_path, quoted
from pressbox.operators.joins import broadcast_if_small, semi_join
from pressbox.operators.reshaping import union_all
from pressbox.releases.catalog import (
    RELEASE_KEY,
    PARTITION_KEY,
    WHOLE_FILE_KEY,
    explode_table_entries,
    explode_manifest_tables,
    parse_manifests,
)
from pressbox.releases.pointers import (
    SUPPORTED_SCHEMAS,
    is_supported,
    get_withdrawn_releases,
)
from pressbox.releases.serving import validate_copies
from pressbox.sources.files import Files, FileTable
from pressbox.sources.folders import Folder, as_pattern
from pressbox.sources.journal import COMMIT, Journal
from pressbox.sources.payloads import copy_files
from pressbox.sources.schemas import widen_columns, manifest_schema, merge_column_types
from pressbox.streaming.jobs import StreamJob
from pressbox.workspace import materialize

# Keys for a file version of a table and season, and for a release's manifest entry for it.
_FILE_VERSION_KEY = [*PARTITION_KEY, "sha256"]
_ENTRY_KEY = [*PARTITION_KEY, "tag"]

_SLOT_SCHEMA = "source string, table_name string, season_key string"
_SCHEMAS = {
    "accepted": (
        f"{_SLOT_SCHEMA}, sha256 string, tag string, path string, layout string, "
        "columns map<string, string>, n_rows bigint"
    ),
    "stored": f"{_SLOT_SCHEMA}, sha256 string",
    "withdrawn": "source string, tag string",
    # Entries whose file failed validation on arrival (rejected) or on a later refetch (lost).
    "rejected": f"{_SLOT_SCHEMA}, tag string, reason string",
    "lost": f"{_SLOT_SCHEMA}, tag string, reason string",
}
_PARTITION_COLUMNS = {"_season": "season_key", "_source": "source", "_sha256": "sha256"}
# Spark's placeholder for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class IngestStore:
    """Stores rows by source, table and season, each from the highest tag with a valid file.

    If later releases omit a file or publish a corrupt copy, its last valid version is retained.
    Withdrawing a release rolls back to the previous valid version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self.journal = Journal(spark, f"{path}/store")
        self.data = Folder(spark, f"{path}/rows")

    def job(
        self,
        manifests: DataFrame,
        polls: DataFrame,
        files: Files,
        supported_schemas: Collection[int] = SUPPORTED_SCHEMAS,
    ) -> StreamJob:
        """Build the job that ingests a stream of ``manifests``.

        ``polls`` is checked for withdrawn releases at each startup and in each micro-batch.
        """

        def prepare() -> None:
            if self.journal.folders("accepted"):
                self.follow_pointers(polls, files)

        process_batch = partial(self._take, polls, files, supported_schemas)
        return StreamJob(manifests, self.path, process_batch, self.summary, prepare)

    def summary(self) -> DataFrame:
        """Return the latest ``tag``, ``sha256`` and ``n_rows`` per source, table and season.

        ``n_versions`` is the number of distinct valid versions.
        """
        return (
            self._standing(self._read("withdrawn"))
            .groupBy(*PARTITION_KEY)
            .agg(
                F.max(F.struct("tag", "sha256", "n_rows")).alias("newest"),
                F.count_distinct("sha256").alias("n_versions"),
            )
            .select(*PARTITION_KEY, "newest.*", "n_versions")
        )

    def rows(self, table: str, seasons: Seasons | None = None) -> DataFrame:
        """Return a table's current rows from all sources, with ``source`` and ``season_key`` first.

        Filters on those two columns use partition pruning. For a table partitioned by season,
        passing ``seasons`` also skips file listing for the other seasons.
        """
        predicate = F.col("table_name") == table
        if seasons is not None:
            predicate &= F.col("season_key").isin(
                WHOLE_FILE_KEY, *normalize_season_keys(seasons)
            )
        current = materialize(
            _get_latest_entries(
                self._standing(self._read("withdrawn")).where(predicate)
            )
        )
        types = merge_column_types(
            current.selectExpr("posexplode(columns) AS (position, name, type)")
        )
        layouts = current.groupBy(self._folder(levels=0).alias("folder")).agg(
            F.first("columns").alias("columns"),
            F.collect_set(self._folder(levels=1)).alias("seasons"),
        )
        scans = [self._scan(layout, types) for layout in layouts.collect()]
        if not scans:
            return current.select("source", "season_key")
        versions = broadcast_if_small(
            current.select(*_PARTITION_COLUMNS.values()).toDF(*_PARTITION_COLUMNS)
        )
        df = union_all(scans).join(versions, list(_PARTITION_COLUMNS), "left_semi")
        return df.selectExpr(
            "_source AS source", "_season AS season_key", *map(quoted, types)
        )

    def rejected(self) -> DataFrame:
        """Return the excluded releases and individual files, each with its rejection reason."""
        withdrawn = self._read("withdrawn").join(
            self._read("accepted"), RELEASE_KEY, "left_semi"
        )
        excluded_dfs = [self._read("rejected"), self._read("lost"), withdrawn]
        return union_all(excluded_dfs).fillna("withdrawn", "reason").distinct()

    def follow_pointers(self, polls: DataFrame, files: Files) -> None:
        """Sync the store with the releases that the pointers currently list as withdrawn.

        If a rollback needs a version that is not stored, it is refetched and revalidated. If that
        fails, it is marked as lost and the previous version is tried.
        """
        withdrawn = get_withdrawn_releases(polls)
        recorded = self._read("withdrawn")
        if self.journal.folders("accepted"):
            withdrawn = materialize(withdrawn)
            if (
                withdrawn.subtract(recorded)
                .union(recorded.subtract(withdrawn))
                .isEmpty()
            ):
                return
            while not (missing := self._unstored(self._standing(withdrawn))).isEmpty():
                available_files = files.narrowed(missing)
                checked = materialize(_validate_files(available_files, missing))
                copied = self._copy(available_files, checked.where("reason IS NULL"))
                lost = checked.select(*_ENTRY_KEY, "reason").dropna(subset="reason")
                self.journal.commit(append={"stored": copied, "lost": lost})
        self.journal.commit(replace={"withdrawn": withdrawn})

    def compact(self) -> DataFrame:
        """Expire superseded versions and return each one's ``folder``. No data is rewritten.

        The folders may be deleted before the store's next job starts.
        """
        current = _get_latest_entries(self._standing(self._read("withdrawn")))
        self.journal.commit(replace={"stored": current.select(*_FILE_VERSION_KEY)})
        folder = F.concat(F.lit(f"{self.data.uri}/"), parent_path("path")).alias(
            "folder"
        )
        return self.data.files().select(folder).subtract(current.select(self._folder()))

    def _take(
        self,
        polls: DataFrame,
        files: Files,
        supported_schemas: Collection[int],
        manifests: DataFrame,
        batch_id: int,
    ) -> None:
        if self.journal.has_applied(batch_id):
            return
        self.follow_pointers(polls, files)
        releases = materialize(_validate_manifests(manifests, supported_schemas))
        existing = self._sound()
        if self.journal.folders("accepted"):
            existing = materialize(semi_join(existing, releases, "source"))

        # Avoid rereading files that are already validated and stored.
        file_key = [*_FILE_VERSION_KEY, "path", "layout"]
        stored_files = existing.join(
            self._read("stored"), _FILE_VERSION_KEY, "left_semi"
        ).select(*file_key, "n_rows")
        entries = materialize(
            explode_table_entries(
                explode_manifest_tables(releases.where("reason IS NULL"))
            )
            .select(
                *_FILE_VERSION_KEY,
                "tag",
                F.col("url").alias("path"),
                "layout",
                "columns",
            )
            .join(stored_files.distinct(), file_key, "left")
        )
        new_entries = entries.where("n_rows IS NULL")
        known_entries = entries.where("n_rows IS NOT NULL")
        available_files = files.narrowed(new_entries)
        checked = materialize(
            union_all([_validate_files(available_files, new_entries), known_entries])
        )

        accepted = checked.where("reason IS NULL").select(
            *self._read("accepted").columns
        )
        active = accepted.unionByName(existing).join(
            self._read("withdrawn"), RELEASE_KEY, "left_anti"
        )
        rejected = union_all([checked, releases.select(*RELEASE_KEY, "reason")]).dropna(
            subset="reason"
        )
        changes = {
            "accepted": accepted,
            "stored": self._copy(available_files, self._unstored(active)),
            "rejected": rejected.select(*_ENTRY_KEY, "reason"),
        }
        self.journal.commit(append=changes, batch_id=batch_id)

    def _read(self, part: str) -> DataFrame:
        return self.journal.read(part, _SCHEMAS[part]).drop(COMMIT)

    def _sound(self) -> DataFrame:
        return self._read("accepted").join(self._read("lost"), _ENTRY_KEY, "left_anti")

    def _standing(self, withdrawn: DataFrame) -> DataFrame:
        return self._sound().join(withdrawn, RELEASE_KEY, "left_anti")

    def _unstored(self, entries: DataFrame) -> DataFrame:
        return materialize(
            _get_latest_entries(entries).join(
                self._read("stored"), _FILE_VERSION_KEY, "left_anti"
            )
        )

    def _copy(self, files: Files, versions: DataFrame) -> DataFrame:
        """Return the version keys. Evaluating the result copies their files, idempotently."""
        to_copy = versions.select(*_FILE_VERSION_KEY, "path", "layout")
        path_prefix = F.concat(self._folder(), F.lit("/part"))
        return copy_files(files.fetch(to_copy), _FILE_VERSION_KEY, path_prefix).select(
            *_FILE_VERSION_KEY
        )

    def _folder(self, levels: int = len(_PARTITION_COLUMNS)) -> Column:
        """Build a version's directory path from the first ``levels`` partition columns."""
        segments = [
            F.concat_ws("-", F.url_encode("table_name"), F.substring("layout", 1, 16))
        ]
        for partition_col, source_col in list(_PARTITION_COLUMNS.items())[:levels]:
            # Escape twice because Spark unescapes once during partition discovery.
            escaped = F.regexp_replace(F.url_encode(source_col), "%", "%25")
            value = F.when(escaped != "", escaped).otherwise(_HIVE_DEFAULT_PARTITION)
            segments.append(F.concat(F.lit(f"{partition_col}="), value))
        return F.concat_ws("/", F.lit(self.data.uri), *segments)

    def _scan(self, layout: Row, types: dict[str, DataType]) -> DataFrame:
        """Read the stored versions that share a schema, cast to the table's merged column types."""
        schema = manifest_schema(
            {**layout.columns, **dict.fromkeys(_PARTITION_COLUMNS, "String")}
        )
        reader = self.spark.read.schema(schema).option("basePath", layout.folder)
        df = reader.parquet(*map(as_pattern, layout.seasons))
        partition_cols = (
            F.url_decode(F.coalesce(name, F.lit(""))).alias(name)
            for name in _PARTITION_COLUMNS
        )
        return df.select(*partition_cols, *widen_columns(df, types))


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    value_struct = F.struct(
        *(name for name in entries.columns if name not in PARTITION_KEY)
    )
    return (
        entries.groupBy(*PARTITION_KEY)
        .agg(F.max_by(value_struct, "tag").alias("rest"))
        .select(*PARTITION_KEY, "rest.*")
    )


def _validate_manifests(
    manifests: DataFrame, supported_schemas: Collection[int]
) -> DataFrame:
    """Parse the manifests and set ``reason`` where the entire release is rejected."""
    reason = F.when(~F.col("readable"), "unreadable_manifest").when(
        ~is_supported("schema_version", supported_schemas), "unsupported"
    )
    return parse_manifests(manifests).withColumn("reason", reason)


def _validate_files(files: FileTable, entries: DataFrame) -> DataFrame:
    """Validate each entry's file, setting ``n_rows`` and, on failure, ``reason``."""
    checked = validate_copies(files.rows, entries.drop("n_rows"))
    return checked.select(*entries.columns, F.col("fault").alias("reason"))
