"""End-to-end health checks for every source, simulating a new user with an empty cache."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pressbox.errors import CanaryError
from pressbox.functions.numbers import sum_or_zero
from pressbox.operators.reshaping import union_all
from pressbox.releases.catalog import (
    explode_table_entries,
    explode_manifest_tables,
    has_split_table,
)
from pressbox.releases.pointers import SUPPORTED_SCHEMAS
from pressbox.releases.requests import select_releases
from pressbox.releases.serving import (
    EMPTY_CACHE,
    FETCHED,
    UNPUBLISHED,
    ServedEntries,
    serve,
)
from pressbox.sources.mirror import Mirror
from pressbox.sources.payloads import read_columns
from pressbox.workspace import materialize

_TABLE = ["source", "table_name"]


@dataclass(frozen=True)
class ExpectedMetric:
    """A data quality expectation: ``counter`` must sum to ``expected`` over the matching rows.

    It is checked in every source that partitions ``table`` by season. ``where`` maps column names
    to the string values to filter on.
    """

    table: str
    counter: str
    where: Mapping[str, str]
    expected: int


def run_canary(mirror: Mirror, season: int, metric: ExpectedMetric) -> DataFrame:
    """Return one row per source and check, with ``ok``, ``observed`` and a ``message`` on failure.

    resolve: the source has a current release with a readable manifest; observed is the table count.
    load: the published file for a table, or for its ``season``, passes verification; observed is
    the row count, limited to that season if the source has any partitioned table.
    golden: ``metric`` matches its expected value for that season.

    A failing table doesn't stop the other checks.
    """
    releases = materialize(select_releases(mirror, None, SUPPORTED_SCHEMAS))
    is_resolved = F.col("failure").isNull()
    tables = explode_manifest_tables(
        releases.where(is_resolved)
        .drop("failure")
        .withColumn("by_season", has_split_table())
    )
    entries = explode_table_entries(tables, [str(season)]).withColumns(
        {
            "is_filtered": F.col("by_season") & ~F.col("is_split"),
            "is_golden": F.col("is_split") & (F.col("table_name") == metric.table),
        }
    )
    served = serve(mirror, entries, EMPTY_CACHE)
    totals = materialize(_measure(served, season, metric))
    table_stats = served.entries.join(totals, _TABLE, "left").fillna(
        0, ["in_season", "figure"]
    )

    n_tables = F.when(
        is_resolved, F.coalesce(F.array_size(F.map_keys("tables")), F.lit(0))
    )
    sources = releases.withColumn("table_name", F.lit(""))
    resolve_checks = _build_check_result(
        "resolve", sources, n_tables, F.col("failure.message")
    )
    return union_all(
        [resolve_checks, *_build_table_checks(table_stats, season, metric)]
    )


def require_healthy(report: DataFrame, max_examples: int = 20) -> None:
    """Raise :class:`CanaryError` if no checks ran or any failed, listing the first failures."""
    if report.isEmpty():
        raise CanaryError("No source was checked.")
    failed = report.where(~F.col("ok"))
    examples = failed.orderBy("source", "check_name", "table_name").take(max_examples)
    if examples:
        lines = (
            f"{r.source} {r.check_name} {r.table_name}: {r.message}" for r in examples
        )
        raise CanaryError("\n".join([f"{failed.count()} checks failed.", *lines]))


def _measure(served: ServedEntries, season: int, metric: ExpectedMetric) -> DataFrame:
    """Compute the season row count and metric total for tables that need more than footer metadata."""
    columns = [metric.counter, *metric.where]
    rows = read_columns(
        served.where("is_filtered OR is_golden").copies(*_TABLE, "season_column"),
        _TABLE,
        StructType([StructField(name, StringType()) for name in [*columns, "_season"]]),
        names=F.array_append(F.lit(columns), F.col("season_column")),
    )
    matches_filter = F.array(*metric.where) == F.lit(list(metric.where.values()))
    return rows.groupBy(*_TABLE).agg(
        F.count_if(F.col("_season") == str(season)).alias("in_season"),
        sum_or_zero(F.col(metric.counter).try_cast("bigint"), matches_filter).alias(
            "figure"
        ),
    )


def _build_table_checks(
    table_stats: DataFrame, season: int, metric: ExpectedMetric
) -> list[DataFrame]:
    n_rows = F.when(F.col("is_filtered"), F.col("in_season")).otherwise(F.col("n_rows"))
    is_loaded = F.col("outcome") == FETCHED
    load_error = F.when(
        F.col("outcome") == UNPUBLISHED, f"Season {season} is not published."
    ).when(
        ~is_loaded,
        F.format_string("The published file fails verification: %s.", "origin_fault"),
    )
    metric_error = F.when(
        F.col("figure") != metric.expected,
        F.format_string(
            f"The known figure is {metric.expected}, but the file gives %d.", "figure"
        ),
    )
    return [
        _build_check_result("load", table_stats, F.when(is_loaded, n_rows), load_error),
        _build_check_result(
            "golden",
            table_stats.where("is_golden"),
            F.when(is_loaded, F.col("figure")),
            F.coalesce(load_error, metric_error),
        ),
    ]


def _build_check_result(
    check_name: str, df: DataFrame, observed: Column, message: Column
) -> DataFrame:
    return df.select(
        "source",
        F.lit(check_name).alias("check_name"),
        "table_name",
        message.isNull().alias("ok"),
        observed.cast("bigint").alias("observed"),
        message.alias("message"),
    )
