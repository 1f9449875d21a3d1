"""The result of loading a table from releases: rows, provenance and failed sources."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pressbox.errors import require_known
from pressbox.functions.arguments import parse_season_years
from pressbox.functions.text import parent_path
from pressbox.operators.reshaping import empty_dataframe, union_all
from pressbox.releases.notices import format_season_keys
from pressbox.releases.requests import VALUE_RANGE, build_failure, get_source_failures
from pressbox.releases.serving import (
    FALLBACK,
    FETCHED,
    UNAVAILABLE,
    UNSERVED_OUTCOMES,
    ServedEntries,
)
from pressbox.sources.folders import as_pattern
from pressbox.sources.payloads import choice, find_cast_errors, read_columns
from pressbox.sources.readers import TableRequest, any_column_isin
from pressbox.sources.schemas import (
    widen_columns,
    manifest_schema,
    to_manifest_type,
    merge_column_types,
)
from pressbox.workspace import materialize

PROVENANCE_COLUMNS = ("source", "served_tag", "season_key", "from_cache")


@dataclass(frozen=True)
class TableLoad:
    """One table loaded from any number of sources. Loading is all-or-nothing per source.

    chosen: the selected release or the failure, per source and table in the same load.
    served: the requested entries, each with its resolved copy and any cast error (``misfit``).
    report: path of the report table listing every failed source and every fallback.
    source: the requested source, if the load was limited to one.
    """

    request: TableRequest
    chosen: DataFrame
    served: ServedEntries
    report: str
    source: str | None = None

    def files(self) -> DataFrame:
        """Return this table's served entries from sources whose entries are all usable."""
        is_usable = (
            ~F.col("outcome").isin(*UNSERVED_OUTCOMES) & F.col("misfit").isNull()
        )
        # A source's entries all come from one manifest, which bounds the window partition size.
        is_complete = F.bool_and(is_usable).over(Window.partitionBy("source"))
        return (
            self.served.entries.withColumn("complete", is_complete)
            .where(F.col("complete") & self._is_own())
            .drop("complete", "misfit")
            .withColumn("from_cache", F.col("outcome") != FETCHED)
        )

    def failures(self) -> DataFrame:
        """Return each source that could not be loaded, with its ``reason`` and ``message``."""
        return get_source_failures(self.chosen).unionByName(
            find_unserved_sources(self.served.entries)
        )

    def rows(self, labels: Sequence[str] = PROVENANCE_COLUMNS) -> DataFrame:
        """Return the requested data, prefixed with the ``labels`` columns from :meth:`files`.

        A single source's plain files use a native Spark scan, so later filters are pushed down.
        Otherwise tasks decode the requested columns, pruning row groups with the request's
        filters. Column types that differ across releases are widened to a common type, and
        columns missing from a release are null.
        """
        schema = self._schema()
        metadata_columns = dict.fromkeys(
            [*labels, "is_split", "season_column", "served_columns"]
        )
        copies = replace(self.served, entries=self.files()).copies(*metadata_columns)
        if self.source is not None and "parts" in copies.columns:
            # Safe to collect: these entries all come from one manifest.
            entries = copies.drop("content").collect()
            if all(entry.parts for entry in entries):
                return self._scan(entries, copies.select(*labels).schema, schema)
        return read_columns(
            copies, labels, schema, choices=_build_row_filters(self.request)
        )

    def provenance(self) -> DataFrame:
        """Return provenance per served source, with its files in request order as ``partitions``.

        ``tag`` is the highest tag served and ``fetched_at`` is the earliest copy's timestamp.
        ``from_cache`` is true if no file was fetched from the publisher. ``fallback_reason`` is
        the first non-null reason, and ``url`` is the parent directory of the first file.
        """
        reason = F.when(F.col("outcome") == FALLBACK, F.col("origin_fault"))
        partition = F.struct(
            *("request_pos", "season_key", "served_tag", "from_cache", "url"),
            reason.alias("fallback_reason"),
            "path",
        )
        return (
            self.files()
            .groupBy("source", "table_name", "license", "attribution")
            .agg(
                F.max("served_tag").alias("tag"),
                F.min("modified_at").alias("fetched_at"),
                F.bool_and("from_cache").alias("from_cache"),
                F.min_by(
                    reason, F.when(reason.isNotNull(), F.col("request_pos"))
                ).alias("fallback_reason"),
                parent_path(F.min_by("url", "request_pos")).alias("url"),
                F.sort_array(F.collect_list(partition)).alias("partitions"),
            )
        )

    def _is_own(self) -> Column:
        return F.col("table_name") == self.request.table

    def _schema(self) -> StructType:
        if self.request.schema is not None:
            return self.request.schema
        declared_columns = self.chosen.where(
            F.isnull("failure") & self._is_own()
        ).select(F.posexplode("columns").alias("position", "name", "type"))
        fallbacks = self.served.entries.where(
            (F.col("outcome") == FALLBACK) & self._is_own()
        )
        fallback_columns = fallbacks.select(
            F.explode("served_columns").alias("name", "type")
        )
        types = merge_column_types(union_all([declared_columns, fallback_columns]))
        names = list(types) if self.request.columns is None else self.request.columns
        if types:
            require_known(f"column of {self.request.table}", names, types)
        return StructType([StructField(n, types.get(n, StringType())) for n in names])

    def _scan(
        self, entries: list[Row], labels: StructType, schema: StructType
    ) -> DataFrame:
        """Union one Parquet scan per group of entries with the same schema and label values."""
        spark = self.chosen.sparkSession
        seasons = self.request.seasons
        groups = defaultdict(list)
        for entry in entries:
            key = frozenset(entry.served_columns.items()), *(
                entry[name] for name in labels.names
            )
            groups[key].append(entry)

        def scan_group(group: list[Row]) -> DataFrame:
            first = group[0]
            paths = (
                as_pattern(part.location) for entry in group for part in entry.parts
            )
            df = spark.read.schema(manifest_schema(first.served_columns)).parquet(
                *paths
            )
            filters = list(self.request.filters)
            if seasons is not None and not first.is_split:
                is_string = first.served_columns.get(first.season_column) == "String"
                years = seasons if is_string else parse_season_years(seasons)
                filters.append(([first.season_column], years))
            for columns, values in filters:
                df = df.where(
                    any_column_isin([c for c in columns if c in df.columns], values)
                )
            return df.select(
                *(F.lit(first[f.name]).cast(f.dataType).alias(f.name) for f in labels),
                *widen_columns(df, {field.name: field.dataType for field in schema}),
            )

        empty_df = empty_dataframe(spark, StructType([*labels, *schema]))
        return reduce(
            lambda acc, group: acc.union(scan_group(group)), groups.values(), empty_df
        )


def with_type_errors(
    served: ServedEntries, requests: Sequence[TableRequest]
) -> ServedEntries:
    """Add a ``misfit`` column with any error from casting an entry to its requested schema.

    Only files whose declared column types differ from the requested types are decoded.
    """
    typed_requests = [request for request in requests if request.schema]
    mismatches = [_has_type_mismatch(request) for request in typed_requests]
    if not mismatches or served.entries.where(reduce(or_, mismatches)).isEmpty():
        return replace(
            served, entries=served.entries.selectExpr("*", "string(NULL) AS misfit")
        )
    file_key = ["path", "table_name"]
    copies = (
        served.where(m).copies("table_name", "is_split", "season_column")
        for m in mismatches
    )
    errors = union_all(
        find_cast_errors(files, file_key, request.schema, _build_row_filters(request))
        for files, request in zip(copies, typed_requests, strict=True)
    )
    first_errors = errors.groupBy(*file_key).agg(F.min("error").alias("misfit"))
    return replace(
        served, entries=materialize(served.entries.join(first_errors, file_key, "left"))
    )


def find_unserved_sources(entries: DataFrame) -> DataFrame:
    """Return ``reason`` and ``message`` for each source with an unserved entry or a cast error."""
    is_unserved = F.col("outcome").isin(*UNSERVED_OUTCOMES)
    table_key = ("table_name", "tag")
    missing_failure = build_failure(
        UNAVAILABLE,
        "%s of %s has no verified copy of %s",
        *table_key,
        format_season_keys("keys"),
    )
    cast_failure = build_failure(
        VALUE_RANGE, "%s of %s does not fit its types: %s", *table_key, "misfit"
    )
    return get_source_failures(
        entries.where(is_unserved | F.col("misfit").isNotNull())
        .groupBy("source", *table_key)
        .agg(
            F.collect_list(F.when(is_unserved, F.col("season_key"))).alias("keys"),
            F.min("misfit").alias("misfit"),
        )
        .withColumn(
            "failure",
            F.when(F.size("keys") > 0, missing_failure).otherwise(cast_failure),
        )
    )


def _has_type_mismatch(request: TableRequest) -> Column:
    served_types = F.col("served_columns")
    mismatches = (
        served_types[f.name] != to_manifest_type(f.dataType) for f in request.schema
    )
    return (F.col("table_name") == request.table) & reduce(or_, mismatches)


def _build_row_filters(request: TableRequest) -> list[Column]:
    """Build the request's row filters. Only unpartitioned files are filtered by season column."""
    filters = [
        choice(F.lit(list(columns)), values) for columns, values in request.filters
    ]
    if request.seasons is not None:
        season_filter = choice(F.array("season_column"), request.seasons)
        filters.append(F.when(~F.col("is_split"), season_filter))
    return filters
