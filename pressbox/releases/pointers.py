"""Derive each source's current pointer and last poll time from the poll log."""

from __future__ import annotations

from collections.abc import Collection
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox.functions.numbers import as_column, is_true
from pressbox.functions.times import add_duration, parse_instant
from pressbox.sources.payloads import read_document_text
from pressbox.sources.schemas import POINTER_POLLS

SUPPORTED_SCHEMAS = (1,)
# How long a cached pointer stays valid after a successful poll.
POINTER_TTL = timedelta(days=7)

POINTER_SCHEMA = """
    latest string,
    by_schema map<string, string>,
    releases array<struct<
        tag string, version string, schema_version bigint, built_at string, withdrawn boolean
    >>
"""

_HTTP_OK = 200
_HTTP_NOT_MODIFIED = 304
_HTTP_NOT_FOUND = 404


def is_readable(body: str = "body") -> Column:
    """Check whether a document is a complete JSON object.

    Parsing alone is not enough, because Spark returns partial results for truncated JSON.
    """
    ends_with_brace = f"endswith(trim(TRAILING ' \t\r\n' FROM {body}), '}}')"
    return F.expr(
        f"({ends_with_brace} AND json_object_keys({body}) IS NOT NULL) IS TRUE"
    )


def with_poll_results(polls: DataFrame) -> DataFrame:
    """Add ``is_update`` (HTTP 200, readable pointer) and ``is_good`` (an update or HTTP 304)."""
    is_update = F.expr(f"status <=> {_HTTP_OK}") & is_readable()
    is_successful = F.expr(f"is_update OR status <=> {_HTTP_NOT_MODIFIED}")
    return polls.withColumn("is_update", is_update).withColumn("is_good", is_successful)


def latest_poll_value(condition: str, column: str) -> Column:
    """Aggregate to ``column`` of the latest poll (by ``poll_id``) that matches ``condition``."""
    return F.expr(f"max_by({column}, if({condition}, poll_id, NULL))")


def is_supported(schema_version: Column | str, supported: Collection[int]) -> Column:
    """Check whether a schema version is supported. A null version is unsupported."""
    return is_true(as_column(schema_version).isin(list(supported)))


def get_source_states(polls: DataFrame) -> DataFrame:
    """Return one row per polled source; failed polls never overwrite its pointer or poll time.

    Includes ``checked_at`` as a string, ``reachable`` (the most recent poll succeeded),
    ``has_pointer``, and the pointer's ``latest``, ``by_schema`` and ``releases``. Only the latest
    readable body is parsed.
    """
    return (
        with_poll_results(polls)
        .groupBy("source")
        .agg(
            latest_poll_value("is_update", "body").alias("body"),
            latest_poll_value("is_good", "checked_at").alias("checked_at"),
            F.max_by("is_good", "poll_id").alias("reachable"),
        )
        .select(
            "source",
            "checked_at",
            "reachable",
            F.col("body").isNotNull().alias("has_pointer"),
            F.inline_outer(F.array(F.from_json("body", POINTER_SCHEMA))),
        )
    )


def get_current_pointers(polls: DataFrame) -> DataFrame:
    """Return :func:`get_source_states` for the sources that have a pointer."""
    return get_source_states(polls.where(F.col("status") == _HTTP_OK)).where(
        "has_pointer"
    )


def get_listed_releases(
    polls: DataFrame, supported: Collection[int] = SUPPORTED_SCHEMAS
) -> DataFrame:
    """Return all releases listed in each source's pointer, flagging those the client supports."""
    return (
        get_current_pointers(polls)
        .select("source", F.inline("releases"))
        .withColumn("supported", is_supported("schema_version", supported))
    )


def get_withdrawn_releases(polls: DataFrame) -> DataFrame:
    """Return the ``source`` and ``tag`` of each release withdrawn by its publisher."""
    return (
        get_listed_releases(polls).where("withdrawn").select("source", "tag").distinct()
    )


def get_poll_schedule(polls: DataFrame, ttl: timedelta = POINTER_TTL) -> DataFrame:
    """Return each source's last successful poll time and next due time; null if unknown."""
    return (
        get_source_states(polls)
        .select("source", parse_instant("checked_at").alias("last_checked"))
        .withColumn("next_check", add_duration("last_checked", ttl))
    )


def compute_staleness(
    polls: DataFrame, now: datetime, ttl: timedelta = POINTER_TTL
) -> DataFrame:
    """Add ``stale`` to :func:`get_poll_schedule`: due at ``now`` (UTC if naive) or never checked."""
    is_fresh = is_true(F.col("next_check") > parse_instant(_iso_timestamp_literal(now)))
    return get_poll_schedule(polls, ttl).withColumn("stale", ~is_fresh)


def poll_due_sources(
    polls: DataFrame, published: DataFrame, now: datetime, ttl: timedelta | None
) -> DataFrame:
    """Poll each new or stale source, or every source if ``ttl`` is None.

    ``published`` has the ``location`` of each ``source``'s pointer. Only pointers that are due are
    read. A known source with no published pointer gets a failed poll (HTTP 404).
    """
    last_poll_ids = polls.groupBy("source").agg(F.max("poll_id").alias("poll_id"))
    due = last_poll_ids.join(published, "source", "full")
    if ttl is not None:
        due = due.join(
            compute_staleness(polls, now, ttl).where("NOT stale"), "source", "left_anti"
        )
    poll_columns = {
        "poll_id": F.coalesce(F.col("poll_id") + 1, F.lit(0)),
        "checked_at": _iso_timestamp_literal(now),
        "status": F.when(F.isnull("body"), _HTTP_NOT_FOUND).otherwise(_HTTP_OK),
    }
    responses = due.withColumn("body", read_document_text(F.col("location")))
    return responses.withColumns(poll_columns).to(POINTER_POLLS)


def _iso_timestamp_literal(timestamp: datetime) -> Column:
    return F.lit(
        (timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp).isoformat()
    )
