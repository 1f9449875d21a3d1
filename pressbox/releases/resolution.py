"""Resolve each source to its latest supported release or to a pinned release.

A pin is an upstream version, such as ``2025``, or a release date, such as ``2026-09-28``.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox.functions.numbers import is_true
from pressbox.operators.reshaping import explode_records
from pressbox.releases.pointers import (
    SUPPORTED_SCHEMAS,
    get_current_pointers,
    is_supported,
    get_source_states,
)
from pressbox.sources.mirror import Mirror

DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

OK = "ok"
NO_POINTER = "no_pointer"
UNSUPPORTED = "unsupported"
NOT_FOUND = "not_found"
INCOMPATIBLE = "incompatible"


def resolve_latest(
    states: DataFrame, clients: Mapping[str, Collection[int]]
) -> DataFrame:
    """Return the latest release of the highest supported schema version per source and client."""
    requests = explode_records(
        {"client": F.lit(client), "supported": _versions(supported)}
        for client, supported in clients.items()
    )
    return _with_newest_supported(states.select("*", requests)).select(
        *("source", "client", "status", "schema_version", "tag"),
        F.when(F.col("status") == OK, _is_latest()).alias("is_latest"),
        F.col("latest").alias("latest_tag"),
    )


def resolve_versions(
    states: DataFrame,
    pins: Sequence[str],
    supported: Collection[int] = SUPPORTED_SCHEMAS,
) -> DataFrame:
    """Return the most recently built non-withdrawn release for each source and pinned version.

    Ties go to the release listed first. There is no fallback to an older release if the match is
    unsupported, so a pin resolves to the same release for every client.
    """

    def build_candidate(release: Column, position: Column) -> Column:
        is_eligible = (release["version"] == F.col("pin")) & ~is_true(
            release["withdrawn"]
        )
        sort_keys = release["built_at"].alias("built_at"), (-position).alias(
            "earliness"
        )
        return F.when(is_eligible, F.struct(*sort_keys, release.alias("release")))

    status = (
        F.when(F.col("chosen").isNull(), _status_or_no_pointer(NOT_FOUND))
        .when(is_supported("chosen.schema_version", supported), OK)
        .otherwise(INCOMPATIBLE)
    )
    return (
        states.withColumn("pin", F.explode(F.lit(list(pins))))
        .withColumn(
            "chosen", F.array_max(F.transform("releases", build_candidate))["release"]
        )
        .withColumns({"status": status, "tag": F.col("chosen.tag")})
        .withColumn("is_latest", F.when(F.col("status") == OK, _is_latest()))
        .select("source", "pin", "status", "tag", "is_latest")
    )


def resolve_dates(
    states: DataFrame, pins: DataFrame, supported: Collection[int] = SUPPORTED_SCHEMAS
) -> DataFrame:
    """Resolve rows of ``source`` and ``pin`` to the tag ``<source>-<pin>``.

    Withdrawn and unlisted releases also resolve, so past runs stay reproducible. A release is
    rejected only if the pointer lists it with an unsupported schema version. ``states`` is
    read twice.
    """
    listed_releases = (
        states.select("source", F.posexplode("releases").alias("position", "release"))
        .groupBy("source", F.col("release.tag").alias("tag"))
        .agg(F.min_by("release", "position").alias("release"))
    )
    is_listed = F.col("release").isNotNull()
    is_incompatible = is_listed & ~is_supported("release.schema_version", supported)
    return (
        pins.withColumn("tag", F.concat_ws("-", "source", "pin"))
        .join(listed_releases, ["source", "tag"], "left")
        .join(states.select("source", "latest"), "source", "left")
        .select(
            "source",
            "pin",
            "tag",
            is_listed.alias("listed"),
            is_true("release.withdrawn").alias("withdrawn"),
            F.when(is_incompatible, INCOMPATIBLE).otherwise(OK).alias("status"),
            _is_latest().alias("is_latest"),
        )
    )


def get_release_dates(manifests: DataFrame) -> DataFrame:
    """Return the ``source`` and date (as ``pin``) of each release with a date in its tag."""
    prefix = F.concat("source", F.lit("-"))
    date = F.substr("tag", F.length(prefix) + 1, F.lit(len("YYYY-MM-DD")))
    has_date = F.col("tag").startswith(prefix) & date.rlike(DATE_PATTERN)
    return manifests.where(has_date).select("source", date.alias("pin"))


def get_current_releases(
    polls: DataFrame, supported: Collection[int] = SUPPORTED_SCHEMAS
) -> DataFrame:
    """Return the ``source`` and ``tag`` used by unpinned loads, omitting unresolved sources."""
    pointers = get_current_pointers(polls).withColumn("supported", _versions(supported))
    return _with_newest_supported(pointers).select("source", "tag").dropna()


def resolve(
    mirror: Mirror,
    version: str | None = None,
    supported: Collection[int] = SUPPORTED_SCHEMAS,
) -> DataFrame:
    """Resolve each source's ``tag`` and ``status`` for an optional version or date pin.

    ``notice`` is set when the release is usable but may not be what the caller expects.
    ``listed`` is false when the pointer does not list the release.
    """
    states = get_source_states(mirror.polls)
    if version is None:
        resolved_df = _with_newest_supported(
            states.withColumn("supported", _versions(supported))
        )
        notice = F.when(
            ~_is_latest(), "is the newest readable release, but not the newest."
        ).when(
            ~F.col("reachable"),
            "may be outdated: the last check for a newer release failed.",
        )
    elif re.fullmatch(DATE_PATTERN, str(version)):
        sources = (
            mirror.polls.select("source")
            .union(mirror.manifests.select("source"))
            .distinct()
        )
        resolved_df = resolve_dates(
            states, sources.withColumn("pin", F.lit(str(version))), supported
        )
        notice = F.when(F.col("withdrawn"), "was withdrawn.")
    else:
        resolved_df = resolve_versions(states, [str(version)], supported)
        notice = F.lit(None)
    listed_col = (
        "listed" if "listed" in resolved_df.columns else F.lit(True).alias("listed")
    )
    return resolved_df.select(
        "source",
        "tag",
        "status",
        listed_col,
        F.concat("tag", F.lit(" "), notice).alias("notice"),
    )


def _versions(supported: Collection[int]) -> Column:
    return F.lit(sorted(supported)).cast("array<bigint>")


def _with_newest_supported(states: DataFrame) -> DataFrame:
    """Add the highest published ``schema_version`` in ``supported``, its tag and the status."""
    max_version_sql = "array_max(filter(supported, known -> map_contains_key(by_schema, string(known))))"
    status = F.when(F.isnotnull("schema_version"), OK).otherwise(
        _status_or_no_pointer(UNSUPPORTED)
    )
    return states.withColumn("schema_version", F.expr(max_version_sql)).withColumns(
        {"tag": F.expr("by_schema[string(schema_version)]"), "status": status}
    )


def _is_latest() -> Column:
    return is_true(F.col("tag") == F.col("latest"))


def _status_or_no_pointer(status: str) -> Column:
    return F.when(F.col("has_pointer"), status).otherwise(NO_POINTER)
