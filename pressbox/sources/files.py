"""Access to published and cached files, backed by a table or by folders on a file system."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressbox.operators.joins import prefiltered_join, semi_join
from pressbox.operators.reshaping import empty_dataframe, union_all
from pressbox.sources.folders import Folder
from pressbox.sources.payloads import content_size, list_file_parts
from pressbox.workspace import materialize

ORIGIN = "origin"
CACHE = "cache"

_LISTING_SCHEMA = "path string, source string, place string, modified_at timestamp_ltz, n_bytes bigint"


class Files(ABC):
    """A file store that keys published files by URL and cached files by cache-relative path.

    DataFrames passed to these methods are evaluated more than once, so they should be cheap.
    """

    @abstractmethod
    def listing(self) -> DataFrame:
        """List each file's ``path``, ``source``, ``place``, ``modified_at`` and ``n_bytes``."""

    @abstractmethod
    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Return requests whose ``path`` exists, with ``modified_at`` and ``content`` or ``parts``."""

    @abstractmethod
    def cache_only(self) -> Files:
        """Return a store with only the cached files."""

    def at(self, paths_df: DataFrame) -> DataFrame:
        """Deduplicate the paths and :meth:`fetch` them."""
        return self.fetch(paths_df.select("path").distinct())

    def covering(self, paths_df: DataFrame) -> DataFrame:
        """Like :meth:`at`, but may return a superset, which is cheaper when most files are needed."""
        return self.at(paths_df)

    def narrowed(self, paths_df: DataFrame) -> FileTable:
        """Materialize a snapshot of the files at these paths, so later steps scan only those."""
        return FileTable(materialize(self.at(paths_df)))


@dataclass(frozen=True)
class FileTable(Files):
    """A table-backed file store. Content is not shuffled if the requests can be broadcast."""

    rows: DataFrame

    def listing(self) -> DataFrame:
        size = content_size().alias("n_bytes")
        return self.rows.select("path", "source", "place", "modified_at", size)

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        return prefiltered_join(self.covering(requests_df), requests_df, "path")

    def cache_only(self) -> Files:
        return FileTable(self.rows.where(F.col("place") == CACHE))

    def at(self, paths_df: DataFrame) -> DataFrame:
        return semi_join(self.covering(paths_df), paths_df, "path")

    def covering(self, paths_df: DataFrame) -> DataFrame:
        return self.rows.drop("source", "place")


@dataclass(frozen=True)
class FileFolders(Files):
    """A folder-backed file store. Tasks look up only requested paths, so cost scales with them.

    ``origins`` pairs each URL prefix with its root folder. All other paths resolve against
    ``cache``. A path may also point to a folder of Parquet parts, treated as one logical file.
    """

    spark: SparkSession
    cache: Folder | None = None
    origins: tuple[tuple[str, Folder], ...] = ()

    def listing(self) -> DataFrame:
        listings = [empty_dataframe(self.spark, _LISTING_SCHEMA)]
        if self.cache is not None:
            location_columns = {
                "source": F.substring_index("path", "/", 1),
                "place": F.lit(CACHE),
            }
            listings.append(self.cache.files().withColumns(location_columns))
        for url_prefix, folder in self.origins:
            path = F.concat(F.lit(url_prefix), "path")
            location_columns = {
                "path": path,
                "source": source_from_path(),
                "place": F.lit(ORIGIN),
            }
            listings.append(folder.files().withColumns(location_columns))
        return (
            union_all(listings)
            .where(F.col("path").endswith(".parquet"))
            .drop("content")
        )

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        path = F.col("path")
        roots = [*self.origins, *([] if self.cache is None else [("", self.cache)])]
        # Reject ".." segments to prevent path traversal from a manifest.
        location = F.when(path.rlike(r"(\A|/)\.\.(/|\z)"), F.lit(None).cast("string"))
        for url_prefix, folder in roots:
            relative_path = F.substr(path, F.lit(len(url_prefix) + 1))
            location = location.when(
                path.startswith(url_prefix),
                F.concat(F.lit(f"{folder.uri}/"), relative_path),
            )
        modified_at = F.expr("timestamp_micros(array_max(parts.modified_ns) div 1000)")
        return (
            requests_df.where(location.isNotNull())
            .withColumn("parts", list_file_parts(F.array(location)))
            .where("parts IS NOT NULL")
            .withColumn("modified_at", modified_at)
        )

    def cache_only(self) -> Files:
        return FileFolders(self.spark, self.cache)


def source_from_path() -> Column:
    """Extract the source from a published path, ``<tag>/<file>`` or ``<source>/<tag>/...``."""
    first_segment = F.substring_index("path", "/", 1)
    source_from_tag = F.regexp_replace(
        first_segment, r"-\d{4}-\d{2}-\d{2}(-\d+)?\z", ""
    )
    return F.when(F.col("path").like("%/%/%"), first_segment).otherwise(source_from_tag)
