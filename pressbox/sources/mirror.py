"""A mirror of release metadata and cached files from any number of publishers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressbox.operators.reshaping import empty_dataframe, union_all
from pressbox.sources import schemas
from pressbox.sources.files import FileFolders, Files, FileTable, source_from_path
from pressbox.sources.folders import Folder
from pressbox.sources.readers import table_path

# Pointer file name prefix. A source's current pointer is the matching file that sorts last.
POINTER_STEM = "latest"
MANIFEST_FILE = "manifest.json"
CHECKS_FILE = "metadata.json"


@dataclass(frozen=True)
class Mirror:
    """The read-only input to all release jobs.

    polls: one row per request for a source's release index (its *pointer*).
    manifests: one row per release; ``cached`` indicates whether the manifest is in the cache.
    files: published files keyed by URL and cached files keyed by relative path.
    publishers: folders with additional pointers and manifests. A client scans them when online
    and exposes the results through its ``mirror()``.
    """

    polls: DataFrame
    manifests: DataFrame
    files: Files
    publishers: tuple[Folder, ...] = ()

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> Mirror:
        """Load a mirror from the pointer_polls, manifests and data_files tables in ``data_dir``."""
        return cls(
            read_polls(spark, data_dir),
            read_manifests(spark, data_dir),
            FileTable(read_files(spark, data_dir)),
        )

    @classmethod
    def from_folders(
        cls,
        spark: SparkSession,
        cache_dir: str | None,
        origins: Mapping[str, str] | None = None,
    ) -> Mirror:
        """Load a mirror from folders. Only the cache is scanned at this point.

        ``cache_dir`` may be empty or None. It contains ``<source>/latest.json``, the cached files,
        ``<source>/<tag>/manifest.json``, and optionally ``metadata.json`` with each source's
        ``etag`` and ``last_checked``. ``origins`` maps URL prefixes to publisher folders, which
        contain ``<source>/latest*.json`` and ``[<source>/]<tag>/manifest.json``.
        """
        origins = origins or {}
        publishers = tuple(Folder(spark, path) for path in origins.values())
        roots = tuple(zip((f"{url.removesuffix('/')}/" for url in origins), publishers))
        if cache_dir is None:
            empty_dfs = empty_dataframe(spark, schemas.POINTER_POLLS), empty_dataframe(
                spark, schemas.MANIFESTS
            )
            return cls(*empty_dfs, FileFolders(spark, None, roots), publishers)
        cached = Folder(spark, cache_dir)
        files = FileFolders(spark, cached, roots)
        return cls(
            _read_cached_polls(cached),
            _read_folder_manifests(cached, cached=True),
            files,
            publishers,
        )

    def of_source(self, source: str | None) -> Mirror:
        """Filter polls and manifests to one source, or keep all if ``source`` is None."""
        if source is None:
            return self
        predicate = F.col("source") == source
        return replace(
            self,
            polls=self.polls.where(predicate),
            manifests=self.manifests.where(predicate),
        )

    def with_published_manifests(self) -> Mirror:
        """Return a copy that includes any new manifests currently in the publisher folders."""
        manifests_df = self.manifests
        for folder in self.publishers:
            new_df = _read_folder_manifests(folder, cached=False).join(
                manifests_df, "tag", "left_anti"
            )
            manifests_df = manifests_df.unionByName(new_df)
        return replace(self, manifests=manifests_df)

    def published_pointers(self) -> DataFrame:
        """Return the current pointer ``location`` for each ``source`` in the publisher folders."""
        pointer_dfs = (
            folder.files(f"*/{POINTER_STEM}*.json").select(
                F.substring_index("path", "/", 1).alias("source"),
                F.concat(F.lit(f"{folder.uri}/"), "path").alias("location"),
            )
            for folder in self.publishers
        )
        return (
            union_all(pointer_dfs)
            .groupBy("source")
            .agg(F.max("location").alias("location"))
        )


def read_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pointer polls table from ``data_dir``."""
    return spark.read.schema(schemas.POINTER_POLLS).parquet(
        table_path(data_dir, "pointer_polls")
    )


def read_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the release manifests table from ``data_dir``."""
    return spark.read.schema(schemas.MANIFESTS).parquet(
        table_path(data_dir, "manifests")
    )


def read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of published and cached files from ``data_dir``."""
    return spark.read.schema(schemas.DATA_FILES).parquet(
        table_path(data_dir, "data_files")
    )


def pointers_to_polls(pointers_df: DataFrame) -> DataFrame:
    """Convert stored pointers (one ``body`` per ``source``) to successful poll records."""
    poll_id = F.shiftrightunsigned(F.xxhash64("source"), 2)
    return pointers_df.withColumns({"poll_id": poll_id, "status": F.lit(200)}).to(
        schemas.POINTER_POLLS
    )


def _read_documents(folder: Folder, *patterns: str) -> DataFrame:
    return folder.files(*patterns).select(
        "path", F.col("content").cast("string").alias("body")
    )


def _read_folder_manifests(folder: Folder, cached: bool) -> DataFrame:
    return _read_documents(folder, f"*/{MANIFEST_FILE}", f"*/*/{MANIFEST_FILE}").select(
        F.split_part("path", F.lit("/"), F.lit(-2)).alias("tag"),
        source_from_path().alias("source"),
        F.lit(cached).alias("cached"),
        "body",
    )


def _read_cached_polls(cache: Folder) -> DataFrame:
    checks_by_source = F.from_json(
        "body", "map<string, struct<etag string, last_checked string>>"
    )
    checks_df = (
        _read_documents(cache, CHECKS_FILE)
        .select(F.explode(checks_by_source).alias("source", "check"))
        .select("source", "check.etag", F.col("check.last_checked").alias("checked_at"))
    )
    pointers_df = _read_documents(cache, f"*/{POINTER_STEM}.json").select(
        F.substring_index("path", "/", 1).alias("source"), "body"
    )
    return pointers_to_polls(pointers_df.join(checks_df, "source", "left"))
