"""The table reader interface used by accessors, and a basic Parquet folder implementation."""

from __future__ import annotations

import warnings
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_
from typing import Any, ClassVar, NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pressbox.errors import (
    DataUnavailableError,
    RequestError,
    SchemaMismatchError,
    SkippedDataWarning,
    require_known,
)
from pressbox.functions.arguments import require_seasons, parse_season_years
from pressbox.functions.text import quoted
from pressbox.sources.folders import Folder
from pressbox.sources.specs import (
    DECLARED_TABLES,
    GAME_TABLES,
    REGISTER_TABLES,
    TableSpec,
)
from pressbox.workspace import run_concurrently

# A (columns, values) pair. A row matches if any of the columns equals any of the values.
Filter = tuple[Sequence[str], list]

TABLE_SUFFIX = ".parquet"


@dataclass(frozen=True)
class TableRequest:
    """A validated request to read one table.

    ``columns`` lists the required columns, or is None for all; a reader may return more.
    ``spec`` is None for a table unknown to the library.
    ``filters`` are predicates that a reader can push down to skip unneeded rows.
    ``span`` means that the seasons were given as a range, which may have gaps.
    ``schema`` and ``split`` enforce the types and partitioning of a table from a release.
    """

    table: str
    spec: TableSpec | None = None
    seasons: list[str] | None = None
    all_seasons: bool = False
    columns: list[str] | None = None
    filters: Sequence[Filter] = ()
    span: bool = False
    schema: StructType | None = None
    split: bool | None = None


class ReadResult(NamedTuple):
    """A table's rows and their provenance, if available."""

    rows: DataFrame
    provenance: DataFrame | None = None


class TableReader(Protocol):
    """A source of tables. ``options`` lists the extra keyword arguments that ``read`` accepts."""

    options: ClassVar[tuple[str, ...]]

    def read(self, request: TableRequest, **options: Any) -> ReadResult:
        """Read the requested seasons of a table."""


def any_column_isin(columns: Iterable[str], values: list) -> Column:
    """Return a predicate that is true where any of ``columns`` is in ``values``."""
    return reduce(
        or_, (F.col(quoted(column)).isin(values) for column in columns), F.lit(False)
    )


def filter_by_seasons(
    df: DataFrame, table: str, season_column: str | None, seasons: list[str] | None
) -> DataFrame:
    """Filter by season. Missing years match no rows; non-year values raise ``RequestError``."""
    if seasons is None:
        return df
    if season_column is None:
        raise RequestError(f"{table} has no season column, so it takes no seasons.")
    if invalid_keys := [key for key in seasons if not parse_season_years([key])]:
        raise RequestError(
            f"A season of {table} is a year, which {invalid_keys[0]!r} is not."
        )
    return df.where(F.col(season_column).isin(parse_season_years(seasons)))


def require_seasons_present(
    request: TableRequest, available_seasons: Collection[str]
) -> None:
    """Raise if a requested season is missing, so that totals are never silently incomplete.

    Historical data has gaps, so a range only warns unless all of its seasons are missing.
    """
    missing = [key for key in request.seasons or () if key not in available_seasons]
    if not missing:
        return
    available_text = ", ".join(sorted(available_seasons)) or "none"
    message = (
        f"{request.table} has no season {', '.join(missing)}. It has: {available_text}."
    )
    if not request.span or len(missing) == len(request.seasons):
        raise DataUnavailableError(message)
    warnings.warn(message, SkippedDataWarning, stacklevel=2)


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table}{TABLE_SUFFIX}"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    require_known("table", [table], DECLARED_TABLES)
    return spark.read.schema(DECLARED_TABLES[table].schema).parquet(
        table_path(data_dir, table)
    )


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several tables from ``data_dir``, in the order given."""
    return [read_table(spark, data_dir, table) for table in tables]


def read_raw_tables(
    spark: SparkSession, data_dir: str, tables: Collection[str]
) -> dict[str, DataFrame]:
    """Read tables with schemas inferred from their files, for validation and copy jobs."""

    def read(table: str) -> DataFrame:
        return spark.read.parquet(table_path(data_dir, table))

    dfs = run_concurrently(spark, [partial(read, table) for table in tables])
    return dict(zip(tables, dfs, strict=True))


@dataclass(frozen=True)
class ParquetFolder:
    """A reader for a folder with one ``<table>.parquet`` per table.

    Supports predicate pushdown and column pruning. A register table that shares its name with a
    per-game table is stored as ``season_<table>.parquet``. ``check_seasons`` scans a partitioned
    table's season column once to reject requests for missing seasons.
    """

    spark: SparkSession
    data_dir: str
    check_seasons: bool = True

    options: ClassVar[tuple[str, ...]] = ()

    def tables(self) -> list[str]:
        """Return the sorted names of the tables in the folder."""
        names = Folder(self.spark, self.data_dir).names()
        return [
            name.removesuffix(TABLE_SUFFIX)
            for name in names
            if name.endswith(TABLE_SUFFIX)
        ]

    def read(self, request: TableRequest) -> ReadResult:
        """Read the requested seasons of a table."""
        spec = request.spec or TableSpec(
            request.table, primary_key=(), season_column=None
        )
        if spec.split:
            require_seasons(spec.name, request.seasons, request.all_seasons)
        df = self._open(spec)
        if spec.split and request.seasons and self.check_seasons:
            # Safe to collect: the column's type bounds its cardinality.
            seasons_df = df.select(spec.season_column).dropna().distinct()
            matched_df = seasons_df.where(
                F.col(spec.season_column).isin(parse_season_years(request.seasons))
            )
            if len(matched_df.collect()) < len(request.seasons):
                require_seasons_present(
                    request, [str(season) for (season,) in seasons_df.collect()]
                )
        return ReadResult(
            filter_by_seasons(df, spec.name, spec.season_column, request.seasons)
        )

    def _open(self, spec: TableSpec) -> DataFrame:
        tables, name = self.tables(), spec.name
        has_name_collision = name in GAME_TABLES and spec is REGISTER_TABLES.get(name)
        if has_name_collision and f"season_{name}" in tables:
            name = f"season_{name}"
        require_known("table", [name], tables)
        if spec.schema is not None:
            return self.spark.read.schema(spec.schema).parquet(
                table_path(self.data_dir, name)
            )
        df = self.spark.read.parquet(table_path(self.data_dir, name))
        if missing_columns := [
            column for column in spec.primary_key if column not in df.columns
        ]:
            raise SchemaMismatchError(
                f"{name}{TABLE_SUFFIX} is some other table: it lacks {', '.join(missing_columns)}."
            )
        return df
