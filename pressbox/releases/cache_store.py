"""A writable cache overlay for a read-only mirror."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressbox.operators.reshaping import union_all
from pressbox.releases.catalog import RELEASE_KEY
from pressbox.releases.serving import DECODED_BEFORE, FETCHED, ServedEntries
from pressbox.sources.files import CACHE, Files
from pressbox.sources.folders import Folder
from pressbox.sources.journal import COMMIT, Journal, get_latest_per_key
from pressbox.sources.mirror import Mirror
from pressbox.sources.payloads import PARTS_TYPE, copy_files, list_file_parts
from pressbox.workspace import materialize

_FILES = "files"
_MANIFESTS = "manifests"
_POLLS = "polls"
_KEYS = {_FILES: ["path"], _MANIFESTS: ["tag"], _POLLS: ["source"]}


class CacheStore:
    """Track the pointers, manifests and files added to or removed from a mirror's cache.

    Files are stored unmodified and become visible only on commit, so readers never see a partial
    write. The latest change per path takes precedence; a deletion is a tombstone with null parts.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.journal = Journal(spark, path, _KEYS)
        self.copies = Folder(spark, f"{path}/copies")

    def over(self, mirror: Mirror) -> Mirror:
        """Return the mirror with this store's changes applied."""
        if self.journal.folders(_POLLS):
            polls = self.journal.read(_POLLS).drop(COMMIT)
            mirror = replace(mirror, polls=mirror.polls.unionByName(polls))
        if self.journal.folders(_FILES):
            mirror = replace(
                mirror, files=_OverlayFiles(mirror.files, self._latest(_FILES))
            )
        if self.journal.folders(_MANIFESTS):
            changed = self._latest(_MANIFESTS)
            unchanged = mirror.manifests.join(changed, "tag", "left_anti")
            mirror = replace(mirror, manifests=unchanged.unionByName(changed))
        return mirror

    def record(self, polls: DataFrame) -> None:
        """Store polls that returned a pointer, including the time of each check."""
        if not polls.isEmpty():
            self.journal.commit(append={_POLLS: polls})

    def keep_manifests(self, mirror: Mirror, releases: DataFrame) -> None:
        """Store the manifests of any ``releases`` that are not ``cached`` yet."""
        if not releases.where("NOT cached").isEmpty():
            changes = _manifest_changes(mirror, releases, cached=True)
            self.journal.commit(append={_MANIFESTS: changes})

    def keep(self, mirror: Mirror, served: ServedEntries) -> None:
        """Store the files that were fetched for ``served`` and the manifests that declare them.

        Season files are deduplicated by checksum within each source. Storing a file replaces any
        corrupt copy at the same path.
        """
        was_fetched = F.col("outcome") == FETCHED
        has_new_files, has_new_manifests = served.entries.agg(
            F.bool_or(was_fetched), F.bool_or(~F.col("cached"))
        ).first()
        changes = {}
        if has_new_files:
            cache_key = ["cache_path", "source"]
            fetched = served.entries.where(was_fetched)
            requests = fetched.groupBy(*cache_key).agg(F.min("path").alias("path"))
            target_prefix = F.concat(
                F.lit(f"{self.copies.uri}/{uuid.uuid4().hex}/"), F.md5("cache_path")
            )
            changes[_FILES] = _file_changes(
                copy_files(served.files.fetch(requests), cache_key, target_prefix)
                .groupBy(F.col("cache_path").alias("path"), "source")
                .agg(F.sort_array(F.collect_list("part")).alias("parts"))
            )
        if has_new_manifests:
            changes[_MANIFESTS] = _manifest_changes(mirror, served.entries, cached=True)
        if changes:
            self.journal.commit(append=changes)

    def remove(self, mirror: Mirror, files: DataFrame, releases: DataFrame) -> None:
        """Evict files (``path``, ``source``) and release manifests (``source``, ``tag``)."""
        changes = {
            _FILES: _file_changes(
                files.withColumn("parts", F.lit(None).cast(PARTS_TYPE))
            ),
            _MANIFESTS: _manifest_changes(mirror, releases, cached=False),
        }
        if not all(df.isEmpty() for df in changes.values()):
            self.journal.commit(append=changes)

    def unused_files(self) -> DataFrame:
        """Return the ``location`` and ``n_bytes`` of each purged, replaced or orphaned copy.

        Deleting these files reclaims space without rewriting any data. Deletion is left to the
        caller, who must ensure that no job is still reading them.
        """
        location = F.concat(F.lit(f"{self.copies.uri}/"), "path").alias("location")
        stored = self.copies.files().select(location, "n_bytes")
        if not self.journal.folders(_FILES):
            return stored
        return stored.join(
            self._latest(_FILES).select(F.inline("parts")), "location", "left_anti"
        )

    def _latest(self, table: str) -> DataFrame:
        return get_latest_per_key(self.journal.read(table), _KEYS[table]).drop(COMMIT)


@dataclass(frozen=True)
class _OverlayFiles(Files):
    """Files with a store's changes applied. Paths are resolved before any content is read."""

    base: Files
    changes: DataFrame

    def listing(self) -> DataFrame:
        unchanged = self.base.listing().join(self.changes, "path", "left_anti")
        total_bytes = F.expr(
            "aggregate(parts, 0L, (total, part) -> total + part.n_bytes)"
        )
        stored = self.changes.withColumns(
            {"place": F.lit(CACHE), "n_bytes": total_bytes}
        )
        return unchanged.unionByName(
            stored.dropna(subset="parts").select(*unchanged.columns)
        )

    def fetch(self, requests: DataFrame) -> DataFrame:
        resolved = materialize(
            requests.join(self.changes.drop("source"), "path", "left")
        )
        unchanged = resolved.where("modified_at IS NULL").drop("modified_at", "parts")
        existing_parts = list_file_parts(F.col("parts.location"))
        stored = (
            resolved.dropna(subset="parts")
            .withColumns({"parts": existing_parts, "recorded": F.col("parts")})
            # Only verified files are ever stored.
            .withColumn(DECODED_BEFORE, F.col("parts") == F.col("recorded"))
            .drop("recorded")
        )
        return union_all([self.base.fetch(unchanged), stored.dropna(subset="parts")])

    def cache_only(self) -> Files:
        return replace(self, base=self.base.cache_only())


def _file_changes(files: DataFrame) -> DataFrame:
    return files.select(
        "path", "source", F.current_timestamp().alias("modified_at"), "parts"
    )


def _manifest_changes(mirror: Mirror, releases: DataFrame, cached: bool) -> DataFrame:
    return (
        mirror.manifests.where(F.col("cached") != cached)
        .join(releases.select(*RELEASE_KEY).distinct(), RELEASE_KEY, "left_semi")
        .select("tag", "source", F.lit(cached).alias("cached"), "body")
    )
