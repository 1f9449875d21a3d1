"""Helpers for building test DataFrames and comparing results."""

from __future__ import annotations

import math
import tomllib
from collections.abc import Iterable
from datetime import UTC, datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from pressbox.sources.specs import DECLARED_TABLES


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing columns with null."""
    schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def table(spark: SparkSession, name: str, rows: Iterable[dict], **shared) -> DataFrame:
    """Create a DataFrame for a declared table, defaulting to 2024 regular-season best estimates."""
    defaults = {"season": 2024, "gametype": "regular", "stattype": "value", **shared}
    return create_df(
        spark, DECLARED_TABLES[name].schema, [{**defaults, **row} for row in rows]
    )


def read_records(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet table from a data directory as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@cache
def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each table in a data directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def run_query(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against a data directory and return all rows."""
    return database(data_dir).cursor().execute(sql).fetchall()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as sorted tuples, with timestamps normalized to naive UTC."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    return _normalize_rows(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_rows_equal(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, with a float tolerance of 1e-9."""
    actual_rows = collect_sorted_rows(result)
    expected_rows = _normalize_rows(expected)
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if len(a) != len(b) or not all(map(_values_match, a, b))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first (found, expected): {mismatches[0]}"
    assert len(actual_rows) == len(expected_rows)


def assert_output_schema(job: str, schema: StructType) -> None:
    """Assert that column names, order and types match the job's schema contract, if it has one."""
    contracts = tomllib.loads(
        Path(__file__).with_name("job_columns.toml").read_text("utf-8")
    )
    columns = ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )
    assert columns.split() == contracts.get(job, columns).split(), columns


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, with pushed filters and read schema untruncated."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def _normalize_rows(rows: Iterable[tuple]) -> list[tuple]:
    def normalize_value(value):
        is_tz_aware = isinstance(value, datetime) and value.tzinfo
        return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value

    def sort_key(row: tuple) -> list:
        return [
            (value is not None, value)
            for value in row
            if not isinstance(value, list | dict)
        ]

    return sorted((tuple(map(normalize_value, row)) for row in rows), key=sort_key)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
