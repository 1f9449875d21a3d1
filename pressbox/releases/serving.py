"""Find a verified copy of each entry in the cache, at the origin, or in another release."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox.functions.numbers import is_true
from pressbox.operators.reshaping import union_all
from pressbox.releases.catalog import PARTITION_KEY, all_entries
from pressbox.releases.pointers import (
    SUPPORTED_SCHEMAS,
    is_supported,
    get_withdrawn_releases,
)
from pressbox.sources.files import FileTable
from pressbox.sources.mirror import Mirror
from pressbox.sources.payloads import inspect_files
from pressbox.workspace import materialize

CACHED = "cached"
FETCHED = "fetched"
FALLBACK = "fallback"
REFUSED = "refused"
UNAVAILABLE = "unavailable"
UNPUBLISHED = "unpublished"
UNSERVED_OUTCOMES = (REFUSED, UNAVAILABLE)

# Column that flags an unmodified copy of a file whose pages have all been decoded successfully.
DECODED_BEFORE = "decoded_before"

_OUTCOMES_BY_SEVERITY = [REFUSED, FALLBACK, FETCHED, CACHED]


@dataclass(frozen=True)
class ReadPolicy:
    """Locations that copies may be read from, in priority order: cache, origin, fallback.

    A fallback copy is the same table and season in another cached release, highest tag first.
    With ``admissible_only``, fallbacks that fail :func:`with_admissibility` are refused.
    """

    cache: bool = True
    origin: bool = True
    fallback: bool = True
    admissible_only: bool = False


ONLINE = ReadPolicy()
OFFLINE = ReadPolicy(origin=False, fallback=False)
OUTAGE = ReadPolicy(origin=False)
EMPTY_CACHE = ReadPolicy(cache=False, fallback=False)


@dataclass(frozen=True)
class ServedEntries:
    """Entries with their selected copies, and the subset of files that contains those copies."""

    entries: DataFrame
    files: FileTable

    def copies(self, *cols: str | Column) -> DataFrame:
        """Fetch the file for each entry that has a copy, including the entry's ``cols``."""
        return self.files.fetch(
            self.entries.where("path IS NOT NULL").select("path", *cols)
        )

    def where(self, condition: Column | str) -> ServedEntries:
        """Filter the entries by ``condition``."""
        return replace(self, entries=self.entries.where(condition))


def copy_failure_reason() -> Column:
    """Return why a copy failed validation (missing, checksum, columns or pages), else null."""
    return F.expr("""
        CASE WHEN n_bytes IS NULL THEN 'missing'
             WHEN (actual_sha256 = sha256) IS NOT TRUE THEN 'checksum'
             WHEN (actual_layout = layout) IS NOT TRUE THEN 'columns'
             WHEN NOT decodes THEN 'pages'
        END
        """)


def validate_copies(files: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add file metadata and ``fault`` to rows of ``path``, declared ``sha256`` and ``layout``.

    ``files`` holds the files at those paths, so each is opened once even if several candidates
    reference it. Every page is decoded so that a valid copy cannot fail a downstream read.
    For files flagged ``DECODED_BEFORE``, a matching checksum proves the pages still decode.
    """
    trusted_col = DECODED_BEFORE if DECODED_BEFORE in files.columns else None
    metadata_df = inspect_files(files, trusted=trusted_col).drop("actual_columns")
    return candidates.join(metadata_df, "path", "left").withColumn(
        "fault", copy_failure_reason()
    )


def serve(
    mirror: Mirror,
    entries: DataFrame,
    policy: ReadPolicy = ONLINE,
    supported: Collection[int] = SUPPORTED_SCHEMAS,
) -> ServedEntries:
    """Select the copy to serve for each entry. ``entries`` must come from one release per source.

    Adds ``outcome`` and, when a copy is found, its ``path``, ``modified_at``, ``n_bytes`` and
    ``n_rows``, plus its release's metadata in the ``served_*`` columns. ``cache_fault`` and
    ``origin_fault`` record why the entry's own copies failed validation. The origin copy is
    opened only if the cache has no verified copy. ``entries`` should be cheap to recompute.

    The mirror's files are scanned once for all candidates. Validation, storage and decoding use
    only that subset, so their cost scales with the request rather than the mirror.
    """
    candidates = _find_candidate_copies(mirror, entries, policy, supported)
    files = (mirror.files if policy.origin else mirror.files.cache_only()).narrowed(
        candidates
    )
    if not (policy.cache and policy.origin):
        return ServedEntries(
            _with_best_copy(entries, validate_copies(files.rows, candidates)), files
        )
    cache_candidates, other_candidates = (
        candidates.where(f"outcome {op} '{CACHED}'") for op in ("=", "<>")
    )
    validated_df = materialize(
        validate_copies(files.at(cache_candidates), cache_candidates)
    )
    remaining_df = materialize(
        other_candidates.join(
            validated_df.where("fault IS NULL"), PARTITION_KEY, "left_anti"
        )
    )
    validated_df = validated_df.unionByName(
        validate_copies(files.at(remaining_df), remaining_df)
    )
    return ServedEntries(_with_best_copy(entries, validated_df), files)


def resolve_cached_copies(
    mirror: Mirror, entries: DataFrame, policy: ReadPolicy
) -> DataFrame:
    """Like :func:`serve` for a policy without origin access, but return only entry metadata."""
    candidates = _find_candidate_copies(mirror, entries, policy, SUPPORTED_SCHEMAS)
    return _with_best_copy(
        entries, validate_copies(mirror.files.cache_only().at(candidates), candidates)
    )


def with_admissibility(
    served_df: DataFrame,
    polls: DataFrame,
    supported: Collection[int] = SUPPORTED_SCHEMAS,
) -> DataFrame:
    """Add ``admissible``: the copy's release is older than ``tag``, supported and not withdrawn.

    Any other fallback could contain data newer than the pin or withdrawn by its publisher.
    """
    withdrawn_df = get_withdrawn_releases(polls).selectExpr(
        "source", "tag AS served_tag", "true AS withdrawn"
    )
    is_usable = is_supported("served_schema_version", supported) & ~is_true("withdrawn")
    return (
        served_df.join(withdrawn_df, ["source", "served_tag"], "left")
        .withColumn("admissible", is_usable & (F.col("served_tag") < F.col("tag")))
        .drop("withdrawn")
    )


def _find_candidate_copies(
    mirror: Mirror, entries: DataFrame, policy: ReadPolicy, supported: Collection[int]
) -> DataFrame:
    """List copies in the policy's locations, with their release metadata and potential outcome."""

    def to_candidates(df: DataFrame, outcome: str, path_col: str) -> DataFrame:
        return df.selectExpr(
            *(
                *PARTITION_KEY,
                "sha256",
                "layout",
                f"{path_col} AS path",
                f"'{outcome}' AS outcome",
            ),
            *(
                f"{name} AS served_{name}"
                for name in ("tag", "schema_version", "columns")
            ),
        )

    published_df = entries.where("published")
    candidate_dfs = (
        [to_candidates(published_df, CACHED, "cache_path")] if policy.cache else []
    )
    if policy.origin:
        candidate_dfs.append(to_candidates(published_df, FETCHED, "url"))
    if policy.fallback:
        cached_copies = to_candidates(
            all_entries(mirror.manifests.where("cached")), FALLBACK, "cache_path"
        )
        fallback_df = cached_copies.join(
            published_df.select(*PARTITION_KEY, "tag"), PARTITION_KEY
        ).where("served_tag <> tag")
        if policy.admissible_only:
            fallback_df = with_admissibility(
                fallback_df, mirror.polls, supported
            ).withColumn(
                "outcome", F.when(F.col("admissible"), FALLBACK).otherwise(REFUSED)
            )
        candidate_dfs.append(fallback_df.select(*cached_copies.columns))
    return materialize(union_all(candidate_dfs))


def _with_best_copy(entries: DataFrame, validated_df: DataFrame) -> DataFrame:
    copy_metadata = F.struct(
        *("served_tag", "served_schema_version", "served_columns"),
        *("path", "modified_at", "n_bytes", "n_rows"),
    )
    candidate = F.struct(
        "outcome", F.when(F.col("outcome") != REFUSED, copy_metadata).alias("copy")
    )
    priority = F.struct(
        F.array_position(F.lit(_OUTCOMES_BY_SEVERITY), F.col("outcome")), "served_tag"
    )
    best_copies = validated_df.groupBy(*PARTITION_KEY).agg(
        F.max_by(candidate, F.when(F.isnull("fault"), priority)).alias("best"),
        F.max(F.when(F.col("outcome") == FETCHED, F.col("fault"))).alias(
            "origin_fault"
        ),
        F.max(F.when(F.col("outcome") == CACHED, F.col("fault"))).alias("cache_fault"),
    )
    default_outcome = F.when(F.col("published"), UNAVAILABLE).otherwise(UNPUBLISHED)
    outcome = F.coalesce("best.outcome", default_outcome).alias("outcome")
    served_df = entries.join(best_copies, PARTITION_KEY, "left").select(
        "*", outcome, "best.copy.*"
    )
    return materialize(served_df.drop("best"))
