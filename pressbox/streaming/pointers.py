"""Track each source's release pointer and polling status from a stream of polls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox.functions.times import parse_instant
from pressbox.releases.pointers import (
    POINTER_SCHEMA,
    latest_poll_value,
    with_poll_results,
)
from pressbox.sources.journal import UpsertTable
from pressbox.streaming.jobs import StreamJob, deduplicate_stream


def build_pointer_state_job(polls: DataFrame, path: str) -> StreamJob:
    """Build a job that upserts each source's pointer, last check time and poll counts.

    Polls are ordered only by ``poll_id``, so a late-arriving poll never overwrites a newer one.
    A poll that finds the pointer unchanged advances only the check time; a failed poll changes
    neither the pointer nor the check time. The result can replace the full poll log via
    :func:`pressbox.sources.mirror.pointers_to_polls`.
    """
    poll_results = with_poll_results(polls).drop("status")
    body = latest_poll_value("is_update", "body")
    checked_at = latest_poll_value("is_good", "checked_at")
    updates = (
        deduplicate_stream(poll_results, "poll_id")
        .groupBy("source")
        .agg(
            latest_poll_value("is_update", "etag").alias("etag"),
            F.from_json(body, POINTER_SCHEMA)["latest"].alias("latest_tag"),
            parse_instant(checked_at).alias("last_checked"),
            F.count_if("is_update").alias("n_updates"),
            F.count_if(~F.col("is_good")).alias("n_failed"),
            checked_at.alias("checked_at"),
            body.alias("body"),
        )
    )
    table = UpsertTable(
        polls.sparkSession, f"{path}/sources", updates.schema, ["source"]
    )
    return StreamJob(updates, path, table.upsert, table.read)
