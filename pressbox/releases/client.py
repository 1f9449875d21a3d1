"""Client API for loading a mirror's releases.

>>> client = ReleaseClient(Mirror.from_tables(spark, "/data/mirror"), cache_dir="/data/cache")
>>> client.load("batting", [2023, 2024], columns=["id", "b_hr"]).rows()   # from every source
>>> client = ReleaseClient.following(spark, "/data/published", cache_dir="/data/cache")
>>> GameTables(client.source("house")).batting(2024, team="ROV", version="2025")
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pressbox.errors import RequestError, require_known
from pressbox.functions import arguments
from pressbox.functions.arguments import Seasons
from pressbox.releases import inventory, pointers, requests
from pressbox.releases.cache_store import CacheStore
from pressbox.releases.catalog import explode_table_entries, explode_manifest_tables
from pressbox.releases.loading import TableLoad, find_unserved_sources, with_type_errors
from pressbox.releases.notices import (
    report_findings,
    announce_stale,
    build_entry_findings,
)
from pressbox.releases.pointers import POINTER_TTL, SUPPORTED_SCHEMAS
from pressbox.releases.serving import OFFLINE, ReadPolicy, ServedEntries, serve
from pressbox.sources.folders import Folder
from pressbox.sources.mirror import Mirror
from pressbox.sources.readers import ReadResult, TableRequest
from pressbox.sources.specs import GAME_TABLES, REGISTER_TABLES
from pressbox.workspace import materialize

_KNOWN_TABLES = {**REGISTER_TABLES, **GAME_TABLES}


@dataclass(frozen=True)
class ReleaseClient:
    """Loads verified tables from one or all sources and manages the cache.

    cache_dir: directory for pointers, manifests, fetched files and purge records.
    offline: read only from the cache, without contacting any publisher.
    strict: raise instead of warning on a fallback, an outdated release or a failure.
    admissible_only: fall back only to older, supported releases that were not withdrawn.
    supported: the schema versions that the caller can read.
    ttl: how long a cached pointer stays valid before the publisher is polled again.
    refresh: poll immediately, ignoring the TTL.
    now: override for the current time; defaults to the system clock.
    report_dir: directory for failure and fallback reports; defaults to the shared directory.
    """

    base: Mirror
    cache_dir: str | None = None
    offline: bool = False
    strict: bool = False
    admissible_only: bool = False
    supported: Collection[int] = SUPPORTED_SCHEMAS
    ttl: timedelta = POINTER_TTL
    refresh: bool = False
    now: datetime | None = None
    report_dir: str | None = None

    def __post_init__(self) -> None:
        if self.ttl <= timedelta(0):
            raise RequestError(
                f"A pointer must be trusted for some time, not for {self.ttl}."
            )

    @classmethod
    def following(
        cls,
        spark: SparkSession,
        publisher_dir: str,
        cache_dir: str | None = None,
        url: str | None = None,
        **settings: Any,
    ) -> ReleaseClient:
        """Create a client for the sources in a publisher directory, starting with an empty cache.

        ``url`` is the base URL that the manifests use, if it differs from the directory's URI.
        """
        origins = {url or Folder(spark, publisher_dir).uri: publisher_dir}
        return cls(Mirror.from_folders(spark, None, origins), cache_dir, **settings)

    def mirror(self, source: str | None = None) -> Mirror:
        """Return the mirror with this client's cache and, when online, newly published releases.

        Missing or expired pointers are read from the publisher directories and then cached.
        """
        mirror = self._cached()
        if self.offline or not mirror.publishers:
            return mirror.of_source(source)
        mirror = mirror.with_published_manifests().of_source(source)
        published = mirror.published_pointers()
        if source is not None:
            published = published.where(F.col("source") == source)
        now = self.now or datetime.now(UTC)
        ttl = None if self.refresh else self.ttl
        polls = materialize(
            pointers.poll_due_sources(mirror.polls, published, now, ttl)
        )
        if self.cache_dir is not None:
            self.store().record(polls.where(pointers.is_readable()))
        return replace(mirror, polls=mirror.polls.unionByName(polls))

    def store(self) -> CacheStore:
        """Return the writable cache store."""
        if self.cache_dir is None:
            raise RequestError("This client has no cache_dir to write to.")
        return CacheStore(self.base.polls.sparkSession, self.cache_dir)

    def source(self, name: str) -> SourceReader:
        """Return a single-source reader for use with table accessors."""
        return SourceReader(self, name)

    def releases(
        self, source: str | None = None, version: str | None = None
    ) -> DataFrame:
        """Return each source's release and parsed manifest, or its failure; cache the manifests."""
        mirror = self.mirror(source)
        releases = materialize(self._choose(mirror, version))
        if self.cache_dir is not None:
            self.store().keep_manifests(mirror, _filter_successful(releases))
        return releases

    def load(
        self,
        table: str,
        seasons: Seasons | None = None,
        *,
        source: str | None = None,
        all_seasons: bool = False,
        columns: Iterable[str] | StructType | None = None,
        where: Mapping[str, Any] | None = None,
        version: str | None = None,
        split: bool | None = None,
    ) -> TableLoad:
        """Resolve and verify a table, fetching it if needed. Rows are decoded lazily.

        If ``source`` is given, any failure to serve it raises an error. Otherwise the table is
        loaded from all sources that can serve it and the rest are reported.

        columns: column names or a schema; a source fails if a value cannot be cast to the schema.
        where: mapping of column name to the value or values to filter on.
        version: an upstream version or a release date to pin.
        split: only sources that publish the table by season (True) or as a whole file (False).
        """
        schema = columns if isinstance(columns, StructType) else None
        request = TableRequest(
            table,
            _KNOWN_TABLES.get(table),
            arguments.normalize_season_keys(seasons, all_seasons),
            all_seasons,
            arguments.column_names(columns if schema is None else schema.names),
            filters=[
                ([name], arguments.one_or_many(values))
                for name, values in (where or {}).items()
            ],
            schema=schema,
            split=split,
        )
        return self.load_together([request], source, version)[table]

    def load_together(
        self,
        table_requests: Sequence[TableRequest],
        source: str | None = None,
        version: str | None = None,
    ) -> dict[str, TableLoad]:
        """Load several distinct tables from one release per source; a source serves all or none."""
        for request in table_requests:
            requests.validate_request(request)
        mirror = self.mirror(source)
        releases = self._choose(mirror, version)
        _require_known_tables(
            releases, [r.table for r in table_requests if r.table not in _KNOWN_TABLES]
        )
        selected = materialize(requests.select_tables(releases, table_requests))
        if source is not None:
            requests.require_served(selected, source)
        elif any(
            r.seasons is None and not r.all_seasons and r.split is None
            for r in table_requests
        ):
            requests.raise_first_failure(
                requests.get_source_failures(selected), requests.SEASONS_REQUIRED
            )

        entries = requests.get_requested_entries(
            _filter_successful(selected), table_requests
        )
        served = with_type_errors(self._serve(mirror, entries), table_requests)
        unserved = find_unserved_sources(served.entries)
        if source is not None:
            requests.raise_first_failure(unserved)
        report_path = self._announce(
            selected, served, requests.failures_to_findings(unserved)
        )
        return {
            r.table: TableLoad(r, selected, served, report_path, source)
            for r in table_requests
        }

    def acquire(
        self,
        source: str | None = None,
        tables: Iterable[str] | None = None,
        version: str | None = None,
        seasons: Seasons | None = None,
    ) -> ServedEntries:
        """Locate or fetch a verified copy of each entry in ``tables`` (default: all tables).

        ``seasons`` filters only tables partitioned by season. Entries are verified independently,
        so one file's failure doesn't stop the others.
        """
        season_keys = arguments.normalize_season_keys(seasons)
        names = [] if tables is None else arguments.one_or_many(tables)
        mirror = self.mirror(source)
        releases = materialize(self._choose(mirror, version))
        if source is not None:
            requests.require_served(releases, source)
        manifest_tables = explode_manifest_tables(_filter_successful(releases))
        if names:
            _require_known_tables(
                releases, [n for n in names if source or n not in _KNOWN_TABLES]
            )
            manifest_tables = manifest_tables.where(F.col("table_name").isin(names))
        served = self._serve(
            mirror, explode_table_entries(manifest_tables, season_keys)
        )
        self._announce(releases, served)
        return served

    def prefetch(
        self,
        source: str | None = None,
        tables: Iterable[str] | None = None,
        version: str | None = None,
        seasons: Seasons | None = None,
    ) -> DataFrame:
        """Warm the cache using :meth:`acquire`, so that later loads can run offline.

        Returns each entry with its ``outcome``. A rerun does not fetch files already cached.
        """
        self.store()
        return self.acquire(source, tables, version, seasons).entries

    def purge(self, source: str | None = None, tag: str | None = None) -> DataFrame:
        """Purge one release, one source or the entire cache; see :meth:`purge_releases`."""
        if source is None and tag is not None:
            raise RequestError("Name the source whose release is to be purged.")
        mirror = self._cached()
        files = mirror.files.cache_only().listing()
        sources = mirror.manifests.select("source").union(files.select("source"))
        if source is not None:
            sources = sources.where(F.col("source") == source)
        return self.purge_releases(
            sources.distinct().withColumn("tag", F.lit(tag).cast("string"))
        )

    def purge_releases(self, targets: DataFrame) -> DataFrame:
        """Purge one ``tag`` per ``source``, and the season files no other release references.

        Returns the action taken on each cached file of those sources. Pointers and poll times
        are retained, and the operation is idempotent.
        """
        store, mirror = self.store(), self._cached()
        files, releases = map(materialize, inventory.build_purge_plan(mirror, targets))
        store.remove(mirror, files.where(F.col("action") != inventory.KEPT), releases)
        return files

    def cache_contents(self) -> DataFrame:
        """Summarize the cache contents by source, release and table."""
        return inventory.cache_contents(self._cached(), self.ttl)

    def status(self) -> DataFrame:
        """Return each source's latest cached release and latest published one at the last poll."""
        return inventory.summarize_sources(self._cached())

    def _cached(self) -> Mirror:
        return self.base if self.cache_dir is None else self.store().over(self.base)

    def _choose(self, mirror: Mirror, version: str | None) -> DataFrame:
        return requests.select_releases(mirror, version, self.supported, self.offline)

    def _serve(self, mirror: Mirror, entries: DataFrame) -> ServedEntries:
        policy = (
            OFFLINE
            if self.offline
            else ReadPolicy(admissible_only=self.admissible_only)
        )
        served = serve(mirror, entries, policy, self.supported)
        if self.cache_dir is not None:
            self.store().keep(mirror, served)
        return served

    def _announce(
        self, selected: DataFrame, served: ServedEntries, *extra: DataFrame
    ) -> str:
        findings = [
            requests.build_source_findings(selected),
            build_entry_findings(served.entries),
            *extra,
        ]
        return report_findings(findings, self.strict, self.report_dir)


@dataclass(frozen=True)
class SourceReader:
    """Reads a single source through a :class:`ReleaseClient`."""

    client: ReleaseClient
    name: str

    options: ClassVar[tuple[str, ...]] = ("version", "offline", "refresh")

    def version(self, pinned_version: str | None = None) -> str:
        """Return the release tag that a load would use."""
        return self._release(pinned_version).select("tag").first()[0]

    def tables(self, pinned_version: str | None = None) -> list[str]:
        """Return the release's sorted table names, including those without an accessor."""
        return sorted(
            self._release(pinned_version).select(F.map_keys("tables")).first()[0] or []
        )

    def releases(self) -> DataFrame:
        """Return all releases listed in the source's pointer."""
        return pointers.get_listed_releases(
            self.client.mirror(self.name).polls, self.client.supported
        )

    def read(
        self,
        request: TableRequest,
        version: str | None = None,
        **overrides: bool | None,
    ) -> ReadResult:
        """Return a table's verified rows and their provenance."""
        client = replace(
            self.client, **{k: v for k, v in overrides.items() if v is not None}
        )
        load = client.load_together([request], self.name, version)[request.table]
        return ReadResult(load.rows(labels=()), load.provenance())

    def _release(self, pinned_version: str | None) -> DataFrame:
        release = self.client.releases(self.name, pinned_version)
        if notice := requests.require_served(release, self.name):
            announce_stale(notice, self.client.strict)
        return release


def _filter_successful(selected: DataFrame) -> DataFrame:
    return selected.where(F.col("failure").isNull()).drop("failure", "notice")


def _require_known_tables(releases: DataFrame, tables: list[str]) -> None:
    """Raise for tables that no release declares. Declared names are collected only on failure."""
    if not tables:
        return
    declared = releases.select(F.explode(F.map_keys("tables")).alias("name")).distinct()
    if declared.where(F.col("name").isin(tables)).count() == len(set(tables)):
        return
    if known_tables := sorted(row.name for row in declared.collect()):
        require_known("table", tables, known_tables)
