"""Warnings and reports for skipped data and fallbacks in multi-source jobs.

All findings are written to a report table with columns ``source``, ``table_name``, ``season_key``,
``kind``, ``reason`` and ``message``. Warnings summarize the report and include its path.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox.errors import (
    DataUnavailableError,
    StaleDataError,
    StaleDataWarning,
    SkippedDataWarning,
)
from pressbox.functions.text import describe_seasons
from pressbox.operators.reshaping import union_all
from pressbox.releases.catalog import PARTITION_KEY, WHOLE_FILE_KEY
from pressbox.releases.serving import FALLBACK, REFUSED, UNAVAILABLE
from pressbox.workspace import make_unique_path

# Source-level findings: the source failed, does not publish the requested data, or may be stale.
FAILED = "failed"
SKIPPED = "skipped"
DOUBTFUL = "doubtful"

_REPORT_COLUMNS = (*PARTITION_KEY, "kind", "reason", "message")
_ENTRY_MESSAGES = {
    FALLBACK: "another cached release stands in for",
    REFUSED: "only an inadmissible release could stand in for",
    UNAVAILABLE: "no verified copy of",
}


def format_season_keys(keys: str) -> Column:
    """Format an array of season keys as text. ``keys`` is a column name or SQL expression."""
    return describe_seasons(
        f"transform({keys}, k -> if(k = '{WHOLE_FILE_KEY}', 'whole file', k))"
    )


def announce_stale(message: str, strict: bool) -> None:
    """Warn that stale or fallback data is being served, or raise in strict mode."""
    if strict:
        raise StaleDataError(message)
    warnings.warn(message, StaleDataWarning, stacklevel=3)


def announce_unserved(message: str, strict: bool) -> None:
    """Warn that unavailable data is being skipped, or raise in strict mode."""
    if strict:
        raise DataUnavailableError(message)
    warnings.warn(message, SkippedDataWarning, stacklevel=3)


def build_entry_findings(entries: DataFrame) -> DataFrame:
    """Build report rows for entries that used a fallback or could not be served."""
    messages = F.create_map(
        *(F.lit(item) for pair in _ENTRY_MESSAGES.items() for item in pair)
    )
    details = (
        "tag",
        "table_name",
        messages[F.col("outcome")],
        format_season_keys("array(season_key)"),
    )
    fallback_note = F.concat(F.lit("It is "), "served_tag", F.lit("."))
    return entries.where(F.col("outcome").isin(*_ENTRY_MESSAGES)).select(
        *PARTITION_KEY,
        F.col("outcome").alias("kind"),
        F.coalesce("origin_fault", "cache_fault").alias("reason"),
        F.concat_ws(
            " ", F.format_string("%s %s: %s %s.", *details), fallback_note
        ).alias("message"),
    )


def report_findings(
    findings: Iterable[DataFrame], strict: bool = False, report_dir: str | None = None
) -> str:
    """Write a new report under ``report_dir`` (default: the shared directory) and return its path.

    Emits one warning per table for each of fallback, refused and unavailable seasons, and one per
    source failure reason. In strict mode, the first is raised as an error instead.
    """
    df = union_all(findings)
    spark = df.sparkSession
    path = make_unique_path(df.sparkSession, "report", report_dir)
    missing = {
        name: F.lit(None).cast("string")
        for name in _REPORT_COLUMNS
        if name not in df.columns
    }
    report = df.withColumns(missing).select(*_REPORT_COLUMNS)
    report.write.parquet(path)

    is_entry_finding = F.col("kind").isin(*_ENTRY_MESSAGES)
    summary = (
        spark.read.schema(report.schema)
        .parquet(path)
        .where(F.col("kind") != SKIPPED)
        .groupBy(
            "kind",
            F.when(is_entry_finding, F.col("table_name")).otherwise(F.col("reason")),
        )
        .agg(
            format_season_keys("collect_set(season_key)"),
            F.count("*"),
            F.min("message"),
        )
    )
    for kind, subject, seasons, count, sample_message in sorted(summary.collect()):
        if kind in _ENTRY_MESSAGES:
            text = f"{subject}: {_ENTRY_MESSAGES[kind]} {seasons}. All such files ({count})"
        else:
            text = f"{sample_message} All such sources ({count})"
        warn_or_raise = (
            announce_stale if kind in (FALLBACK, DOUBTFUL) else announce_unserved
        )
        warn_or_raise(f"{text} are listed in {path}", strict)
    return path
