"""Publish tables of any size as immutable releases in the standard client layout.

    <root>/<source>/latest-0000000002.json       the highest number is the current pointer
    <root>/<source>/<tag>/manifest.json          present only when the release is complete
    <root>/<source>/<tag>/<table>-<run>/...      Parquet, partitioned by season for split tables

A season may be far too large for one task, so an entry's ``url`` points to a directory and its
``sha256`` combines the checksums of the files in it. For a single file, it is that file's SHA-256.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pressbox.errors import RequestError, require_known
from pressbox.functions.text import serialize_row, unordered_digest
from pressbox.releases.catalog import WHOLE_FILE_KEY, all_entries
from pressbox.releases.client import ReleaseClient, SourceReader
from pressbox.releases.pointers import SUPPORTED_SCHEMAS
from pressbox.releases.resolution import DATE_PATTERN
from pressbox.sources.folders import CommitLog, Folder
from pressbox.sources.mirror import MANIFEST_FILE, POINTER_STEM
from pressbox.sources.payloads import inspect_files
from pressbox.sources.readers import ReadResult, TableRequest, filter_by_seasons
from pressbox.sources.schemas import to_manifest_type
from pressbox.sources.specs import DECLARED_TABLES, TableSpec
from pressbox.workspace import run_concurrently

Document = dict[str, Any]

# Partition split tables by a copy of the season column so the original stays in the data files.
_SEASON_KEY = "season_key"


class PublishedSource:
    """A source's releases in a publisher's directory, readable by accessors with any pin.

    ``url`` is the address clients use for ``root``. It defaults to the directory's own URI.
    """

    options: ClassVar[tuple[str, ...]] = ("version",)

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        supported: tuple[int, ...] = SUPPORTED_SCHEMAS,
        url: str | None = None,
    ):
        self.spark = spark
        self.name = name
        self.supported = supported
        self.root = Folder(spark, root)
        self.url = (url or self.root.uri).removesuffix("/")
        self.pointers = CommitLog(spark, self.root.child(name), f"{POINTER_STEM}-")

    def publish(
        self,
        tag: str,
        version: str,
        tables: Mapping[str, DataFrame],
        specs: Mapping[str, TableSpec] = DECLARED_TABLES,
        schema_version: int = 1,
        terms: Mapping[str, str] | None = None,
    ) -> None:
        """Publish a release by writing the tables, then the manifest, and finally the pointer.

        Partitions and unpartitioned tables that are unchanged since the previous release are not
        rewritten. Their entries reuse its location and checksum, so client caches stay valid.

        An interrupted run is safe to retry: files it wrote are not reused unless it also wrote
        the manifest. A completed release is never modified. ``terms`` holds ``license`` and
        ``attribution``.
        """
        if not re.fullmatch(rf"{re.escape(self.name)}-{DATE_PATTERN}(-[0-9]+)?", tag):
            raise RequestError(
                f"A tag of this source has the form {self.name}-YYYY-MM-DD[-N]."
            )
        require_known("table", tables, specs)
        release_dir = self._release(tag)
        if not release_dir.holds(MANIFEST_FILE):
            table_manifests = self._write_tables(
                tag, {specs[name]: df for name, df in tables.items()}
            )
            header = {
                "source": self.name,
                "tag": tag,
                "version": version,
                "schema_version": schema_version,
                "built_at": datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%S.%fZ"),
            }
            release_dir.create_document(
                MANIFEST_FILE, {**header, **(terms or {}), "tables": table_manifests}
            )
        self._add_to_pointer(release_dir.read_document(MANIFEST_FILE))

    def withdraw(self, tag: str) -> None:
        """Mark a release as withdrawn, keeping its files so date-pinned jobs stay reproducible."""
        base_commit = self.pointers.latest()
        releases = base_commit.state.get("releases", [])
        require_known("release", [tag], (release["tag"] for release in releases))
        updated_releases = [
            {**r, "withdrawn": True} if r["tag"] == tag else r for r in releases
        ]
        if updated_releases != releases:
            self.pointers.advance(base_commit, self._pointer(updated_releases))

    def entries(self, tag: str) -> DataFrame:
        """Read a release's manifest as one row per entry."""

        def year_bound(col_name: str) -> Column:
            partition_year = F.when(
                F.col("is_split"), F.col("season_key").try_cast("bigint")
            )
            return F.coalesce(partition_year, col_name).cast("smallint").alias(col_name)

        manifests = self.client().base.with_published_manifests().manifests
        return all_entries(manifests.where(F.col("tag") == tag)).select(
            "table_name",
            "season_key",
            F.col("declared_rows").alias("n_rows"),
            F.size("columns").alias("n_columns"),
            year_bound("min_year"),
            year_bound("max_year"),
            F.col("declared_bytes").alias("n_bytes"),
            F.col("sha256").alias("checksum"),
        )

    def client(self, cache_dir: str | None = None, **settings: Any) -> ReleaseClient:
        """Create a standard release client for the publisher's directory."""
        settings = {"url": self.url, "supported": self.supported, **settings}
        return ReleaseClient.following(
            self.spark, self.root.path, cache_dir, **settings
        )

    def catalog(self) -> SourceReader:
        """Return a reader exposing this source's ``releases()``, ``version()`` and ``tables()``."""
        return self.client().source(self.name)

    def read(self, request: TableRequest, version: str | None = None) -> ReadResult:
        """Verify the requested seasons' checksums and columns, then scan their files in place."""
        return self.catalog().read(request, version)

    def _write_tables(
        self, tag: str, tables: Mapping[TableSpec, DataFrame]
    ) -> Document:
        """Write changed partitions and build the table manifests from the written files."""
        columns = {
            spec: {field.name: to_manifest_type(field.dataType) for field in df.schema}
            for spec, df in tables.items()
        }
        stats_tasks = [partial(_contents, spec, df) for spec, df in tables.items()]
        stats = dict(
            zip(tables, run_concurrently(self.spark, stats_tasks), strict=True)
        )
        previous_tables = self._latest_tables()
        run_id = uuid.uuid4().hex
        entries, new_entries, write_tasks = {}, [], []
        for spec, df in tables.items():
            entries[spec] = _find_unchanged_entries(
                previous_tables.get(spec.name), columns[spec], stats[spec]
            )
            changed_keys = [key for key in stats[spec] if key not in entries[spec]]
            table_dir = f"{self.name}/{tag}/{spec.name}-{run_id}"
            for key in changed_keys:
                url = f"{self.url}/{table_dir}" + (
                    f"/{_SEASON_KEY}={key}" if spec.split else ""
                )
                entries[spec][key] = {
                    "url": url,
                    "content_sha256": stats[spec][key].digest,
                }
                new_entries.append(entries[spec][key])
            if changed_keys:
                write_tasks.append(
                    partial(
                        _write_partitions,
                        spec,
                        df,
                        changed_keys,
                        self.root.child(table_dir),
                    )
                )
        run_concurrently(self.spark, write_tasks)
        self._measure(new_entries)
        return {
            s.name: _build_table_manifest(s, columns[s], stats[s], entries[s])
            for s in tables
        }

    def _measure(self, entries: list[Document]) -> None:
        """Update each entry in place with the checksum, size and row count a client will see."""
        entries_by_url = {entry["url"]: entry for entry in entries}
        path_col = F.explode(F.lit(list(entries_by_url)).cast("array<string>")).alias(
            "path"
        )
        files_df = self.client().base.files.fetch(
            self.spark.range(0, 1, 1, 1).select(path_col)
        )
        metadata_df = inspect_files(files_df, decode=False).selectExpr(
            "path", "struct(actual_sha256 AS sha256, n_bytes AS bytes, n_rows AS rows)"
        )
        for url, metadata in metadata_df.collect():
            entries_by_url[url].update(metadata.asDict())

    def _latest_tables(self) -> Document:
        tag = self.pointers.latest().state.get("latest")
        return self._release(tag).read_document(MANIFEST_FILE)["tables"] if tag else {}

    def _add_to_pointer(self, manifest: Document) -> None:
        base_commit = self.pointers.latest()
        releases = base_commit.state.get("releases", [])
        if all(release["tag"] != manifest["tag"] for release in releases):
            new_release = {
                key: manifest[key]
                for key in ("tag", "version", "schema_version", "built_at")
            }
            self.pointers.advance(
                base_commit,
                self._pointer([*releases, {**new_release, "withdrawn": False}]),
            )

    def _pointer(self, releases: list[Document]) -> Document:
        sorted_releases = sorted(releases, key=lambda release: release["built_at"])
        active_releases = [
            release for release in sorted_releases if not release["withdrawn"]
        ]
        return {
            "source": self.name,
            "latest": active_releases[-1]["tag"] if active_releases else None,
            "by_schema": {
                str(release["schema_version"]): release["tag"]
                for release in active_releases
            },
            "releases": sorted_releases,
        }

    def _release(self, tag: str) -> Folder:
        return Folder(self.spark, self.root.child(f"{self.name}/{tag}"))


def _contents(spec: TableSpec, rows: DataFrame) -> dict[str, Row]:
    """Return each season key's ``first`` and ``last`` year and order-independent row ``digest``."""
    season = (
        F.col(spec.season_column) if spec.season_column else F.lit(None).cast("int")
    )
    partition_key = season.cast("string") if spec.split else F.lit(WHOLE_FILE_KEY)
    row_hash = F.sha2(serialize_row(rows.schema), 256)
    stats = (
        rows.select(
            partition_key.alias("key"), season.alias("year"), row_hash.alias("row")
        )
        .groupBy("key")
        .agg(
            F.min("year").alias("first"),
            F.max("year").alias("last"),
            unordered_digest("row").alias("digest"),
        )
        .collect()
    )
    if any(row.key is None for row in stats):
        raise RequestError(
            f"Every row of {spec.name} needs a year in {spec.season_column}."
        )
    if not stats and not spec.split:
        stats = [Row(key=WHOLE_FILE_KEY, first=None, last=None, digest="0" * 64)]
    return {row.key: row for row in sorted(stats)}


def _find_unchanged_entries(
    previous_table: Document | None,
    columns: Mapping[str, str],
    stats: Mapping[str, Row],
) -> dict[str, Document]:
    """Return the table's previous entries whose schema and content digest are unchanged."""
    if previous_table is None or previous_table["columns"] != columns:
        return {}
    fields = ("url", "content_sha256", "sha256", "bytes", "rows")
    return {
        key: {field: entry[field] for field in fields}
        for key, entry in previous_table.get(
            "partitions", {WHOLE_FILE_KEY: previous_table}
        ).items()
        if key in stats and entry["content_sha256"] == stats[key].digest
    }


def _write_partitions(
    spec: TableSpec, rows: DataFrame, keys: list[str], path: str
) -> None:
    if not spec.split:
        rows.write.parquet(path)
        return
    filtered_df = filter_by_seasons(rows, spec.name, spec.season_column, keys)
    keyed_df = filtered_df.withColumn(_SEASON_KEY, F.col(spec.season_column))
    # Rebalance to avoid small files for small seasons and to spread large seasons across tasks.
    keyed_df.hint("rebalance", _SEASON_KEY).write.partitionBy(_SEASON_KEY).parquet(path)


def _build_table_manifest(
    spec: TableSpec,
    columns: Mapping[str, str],
    stats: Mapping[str, Row],
    entries: Mapping[str, Document],
) -> Document:
    years = {year for row in stats.values() for year in (row.first, row.last)} - {None}
    metadata = {
        "columns": columns,
        "primary_key": list(spec.primary_key),
        "season_column": spec.season_column,
        "min_year": min(years, default=None),
        "max_year": max(years, default=None),
        "rows": sum(entry["rows"] for entry in entries.values()),
    }
    if not spec.split:
        return {**metadata, "shared": True, **entries[WHOLE_FILE_KEY]}
    return {
        **metadata,
        "partitioned": True,
        "partitions": {key: entries[key] for key in stats},
    }
