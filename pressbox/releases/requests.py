"""Determine which sources can serve a request, using only pointers and manifests.

A source that cannot serve it gets a ``failure`` struct of ``reason`` and ``message`` instead of
raising an exception, so one failing source never blocks the others.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressbox.errors import DataUnavailableError, RequestError, UnsupportedReleaseError
from pressbox.functions.arguments import require_seasons, parse_season_years
from pressbox.functions.numbers import is_true
from pressbox.functions.text import describe_seasons
from pressbox.operators.reshaping import union_all
from pressbox.releases import resolution
from pressbox.releases.catalog import (
    RELEASE_KEY,
    explode_table_entries,
    unpack_table_metadata,
    parse_manifests,
    requested_season_keys,
)
from pressbox.releases.notices import DOUBTFUL, FAILED, SKIPPED
from pressbox.releases.pointers import is_supported
from pressbox.releases.serving import UNPUBLISHED
from pressbox.sources.mirror import Mirror
from pressbox.sources.readers import TableRequest

NO_MANIFEST = "no_manifest"
NOT_CACHED = "not_cached"
UNKNOWN_TABLE = "unknown_table"
LAYOUT_MISMATCH = "other_layout"
NO_SEASON_COLUMN = "no_season_column"
SEASONS_REQUIRED = "seasons_required"
NOT_A_YEAR = "not_a_year"
VALUE_RANGE = "value_range"

_RESOLUTION_MESSAGES = {
    resolution.NO_POINTER: "it has never delivered a pointer",
    resolution.UNSUPPORTED: "none of its releases has a supported schema version",
    resolution.NOT_FOUND: "it has no release of the pinned version",
    resolution.INCOMPATIBLE: "the pinned release has an unsupported schema version",
}
_ERRORS_BY_REASON = {
    resolution.UNSUPPORTED: UnsupportedReleaseError,
    resolution.INCOMPATIBLE: UnsupportedReleaseError,
    resolution.NOT_FOUND: RequestError,
    UNKNOWN_TABLE: RequestError,
    LAYOUT_MISMATCH: RequestError,
    NO_SEASON_COLUMN: RequestError,
    SEASONS_REQUIRED: RequestError,
    NOT_A_YEAR: RequestError,
}
# When querying many sources, some are expected not to publish the requested table.
_SKIP_REASONS = (UNKNOWN_TABLE, LAYOUT_MISMATCH)


def build_failure(reason: str, template: str, *format_args: Column | str) -> Column:
    """Build a source's failure struct, filling the ``%s`` placeholders from ``format_args``."""
    message = F.format_string(f"Source %s: {template}.", "source", *format_args)
    return F.struct(F.lit(reason).alias("reason"), message.alias("message"))


def select_releases(
    mirror: Mirror,
    version: str | None,
    supported: Collection[int],
    offline: bool = False,
) -> DataFrame:
    """Return the resolved release's parsed manifest and ``notice`` per source, or a ``failure``.

    A release missing from the pointer must declare a supported schema version in its manifest.
    If the pointer lists it as supported, an unsupported version in the manifest is only a notice.
    """
    is_unsupported = ~is_supported("schema_version", supported)
    failures = [
        *(
            F.when(F.col("status") == status, build_failure(status, message))
            for status, message in _RESOLUTION_MESSAGES.items()
        ),
        F.when(
            F.lit(offline) & ~is_true("cached"),
            build_failure(NOT_CACHED, "%s is not cached", "tag"),
        ),
        F.when(
            ~F.col("readable"),
            build_failure(NO_MANIFEST, "%s has no readable manifest", "tag"),
        ),
        F.when(
            is_unsupported & ~F.col("listed"),
            build_failure(
                resolution.INCOMPATIBLE, _RESOLUTION_MESSAGES[resolution.INCOMPATIBLE]
            ),
        ),
    ]
    mismatch_notice = F.expr(
        "tag || ' says that it has schema version ' || schema_version || '.'"
    )
    notice = F.coalesce(F.when(is_unsupported, mismatch_notice), "notice")
    resolved_df = resolution.resolve(mirror, version, supported)
    return (
        parse_manifests(resolved_df.join(mirror.manifests, RELEASE_KEY, "left"))
        .withColumns({"failure": F.coalesce(*failures), "notice": notice})
        .drop("status", "readable", "listed")
    )


def validate_request(request: TableRequest) -> None:
    """Raise if the request is invalid regardless of what the releases contain."""
    if request.split:
        require_seasons(request.table, request.seasons, request.all_seasons)
    if (
        request.spec
        and request.spec.season_column is None
        and request.seasons is not None
    ):
        raise RequestError(
            f"{request.table} has no season column, so it takes no seasons."
        )


def select_tables(releases: DataFrame, requests: Sequence[TableRequest]) -> DataFrame:
    """Explode the output of :func:`select_releases` to one row per source and requested table.

    A failure on any table fails the whole source.
    """
    table_name = F.col("table_name")
    available_tables = F.array_join(F.sort_array(F.map_keys("tables")), ", ")
    lookup_failure = build_failure(
        UNKNOWN_TABLE, "it has no table %s, only %s", table_name, available_tables
    )
    tables = (
        releases.withColumn(
            "table_name", F.explode(F.lit([request.table for request in requests]))
        )
        .withColumn("table", F.col("tables")[table_name])
        .withColumn(
            "failure",
            F.coalesce("failure", F.when(F.col("table").isNull(), lookup_failure)),
        )
    )
    table_failure = F.coalesce(
        "failure",
        *(F.when(table_name == r.table, _table_request_failure(r)) for r in requests),
    )
    source_failure = (
        F.max(table_failure).over(Window.partitionBy("source"))
        if len(requests) > 1
        else table_failure
    )
    return unpack_table_metadata(tables).withColumn("failure", source_failure)


def get_requested_entries(
    selected_df: DataFrame, requests: Sequence[TableRequest]
) -> DataFrame:
    """Return the requested manifest entries for the tables from :func:`select_tables`."""
    return union_all(
        explode_table_entries(
            selected_df.where(F.col("table_name") == request.table), request.seasons
        )
        for request in requests
    )


def get_source_failures(selected_df: DataFrame) -> DataFrame:
    """Return the ``source``, ``reason`` and ``message`` of each failed source."""
    failures_by_source = selected_df.dropna(subset="failure").groupBy("source")
    return failures_by_source.agg(F.min("failure").alias("failure")).select(
        "source", "failure.*"
    )


def failures_to_findings(failures: DataFrame) -> DataFrame:
    """Convert failures to report findings by adding a ``kind`` column."""
    reason = F.col("reason")
    kind = F.when(reason.isin(*_SKIP_REASONS), SKIPPED).when(
        reason == DOUBTFUL, DOUBTFUL
    )
    return failures.withColumn("kind", kind.otherwise(FAILED))


def build_source_findings(selected_df: DataFrame) -> DataFrame:
    """Build report findings for sources that failed or whose release has a notice."""
    notice = F.struct(F.lit(DOUBTFUL).alias("reason"), F.col("notice").alias("message"))
    finding = F.coalesce("failure", F.when(F.isnotnull("notice"), notice))
    return failures_to_findings(
        get_source_failures(selected_df.withColumn("failure", finding))
    )


def require_served(selected_df: DataFrame, source: str) -> str | None:
    """Raise if the single requested source is unknown or failed; otherwise return its notice."""
    row = selected_df.select("failure.*", "notice").first()
    if row is None:
        raise DataUnavailableError(f"Nothing is known of a source {source!r}.")
    if row.reason is not None:
        raise _ERRORS_BY_REASON.get(row.reason, DataUnavailableError)(row.message)
    return row.notice


def raise_first_failure(failures: DataFrame, reason: str | None = None) -> None:
    """Raise the first failure found, if any, optionally filtering by ``reason``."""
    row = (
        failures if reason is None else failures.where(F.col("reason") == reason)
    ).first()
    if row is not None:
        raise _ERRORS_BY_REASON.get(row.reason, DataUnavailableError)(row.message)


def _table_request_failure(request: TableRequest) -> Column:
    """Return a failure struct where a declared table cannot serve the request, otherwise null."""
    has_seasons = F.lit(request.seasons is not None)
    is_split = F.col("is_split")
    missing_seasons = F.array_except(
        requested_season_keys(request.seasons), F.map_keys("files")
    )
    non_year_keys = [
        key for key in request.seasons or () if not parse_season_years([key])
    ]
    return (
        F.when(
            is_true(is_split != F.lit(request.split)),
            build_failure(LAYOUT_MISMATCH, "its %s has the other layout", "table_name"),
        )
        .when(
            ~is_split & has_seasons & F.col("season_column").isNull(),
            build_failure(
                NO_SEASON_COLUMN, "its %s has no season column", "table_name"
            ),
        )
        .when(
            ~is_split & F.lit(bool(non_year_keys)),
            build_failure(
                NOT_A_YEAR, "%s is not a year", F.lit(", ".join(non_year_keys))
            ),
        )
        .when(
            is_split & ~has_seasons & F.lit(not request.all_seasons),
            build_failure(
                SEASONS_REQUIRED,
                "give seasons, or all_seasons=True, for %s",
                "table_name",
            ),
        )
        .when(
            F.size(missing_seasons) > 0,
            build_failure(
                UNPUBLISHED,
                "%s has no %s for %s, only for %s",
                *("tag", "table_name"),
                F.array_join(missing_seasons, ", "),
                describe_seasons("map_keys(files)"),
            ),
        )
    )
