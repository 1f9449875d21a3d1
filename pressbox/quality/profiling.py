"""Table profiling: cardinality, completeness and content fingerprints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, ShortType, StructField

from pressbox.functions.text import (
    hex_slice_to_long,
    concat_columns,
    sql_string_literal,
    quoted,
    sum_modulo,
)
from pressbox.operators.reshaping import union_all

FINGERPRINT_BITS = 48
# At three aggregates per column, this stays within Spark's 100-field limit for whole-stage code
# generation. That is four times as fast as profiling all columns of the plays table at once.
COLUMNS_PER_SCAN = 30


def profile_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return row, null and exact distinct counts per column. Null counts as a distinct value."""
    labels_sql = ", ".join(
        f"if(grouping({quoted(c)}) = 0, {sql_string_literal(c)}, NULL)" for c in columns
    )
    value_counts = df.groupingSets([[column] for column in columns], *columns).agg(
        F.expr(f"coalesce({labels_sql}) AS _column"), F.expr("count(*) AS _rows")
    )
    return value_counts.selectExpr(
        f"inline(array({', '.join(map(_cardinality_sql, columns))}))"
    )


def profile_completeness(df: DataFrame, group_column: str = "season") -> DataFrame:
    """Return the row count, non-null count and integer min/max per group and non-grouping column.

    Parquet is columnar, so scanning columns in batches reads no more data than one full scan.
    """
    fields = [field for field in df.schema if field.name != group_column]
    field_batches = (
        fields[i : i + COLUMNS_PER_SCAN]
        for i in range(0, len(fields), COLUMNS_PER_SCAN)
    )
    return union_all(
        df.groupBy(group_column)
        .agg(
            F.expr(f"array({', '.join(map(_completeness_sql, batch))})").alias(
                "profiles"
            )
        )
        .select(group_column, F.inline("profiles"))
        for batch in field_batches
    )


def compute_fingerprints(df: DataFrame, group_column: str = "season") -> DataFrame:
    """Compute a content fingerprint per group that is independent of row order and file layout.

    It is the sum, modulo ``2 ** 48``, of the first 48 bits of the SHA-256 of each serialized row.
    """
    row_hash = hex_slice_to_long(
        F.sha2(concat_columns(df.columns), 256), 0, FINGERPRINT_BITS // 4
    )
    return (
        df.select(group_column, row_hash.alias("_number"))
        .groupBy(group_column)
        .agg(
            F.count("*").alias("n_rows"),
            sum_modulo(F.col("_number"), FINGERPRINT_BITS).alias("fingerprint"),
        )
    )


def _cardinality_sql(name: str) -> str:
    predicate = f"_column = {sql_string_literal(name)}"
    return f"""struct(
        {sql_string_literal(name)} AS column_name,
        coalesce(sum(_rows) FILTER (WHERE {predicate}), 0) AS n_rows,
        coalesce(sum(_rows) FILTER (WHERE {predicate} AND {quoted(name)} IS NULL), 0) AS n_null,
        count_if({predicate}) AS n_distinct
    )"""


def _completeness_sql(field: StructField) -> str:
    column = quoted(field.name)
    is_integer = isinstance(field.dataType, ByteType | ShortType | IntegerType)
    min_sql, max_sql = (
        (f"min({column})", f"max({column})") if is_integer else ("NULL", "NULL")
    )
    return f"""struct(
        {sql_string_literal(field.name)} AS column_name, count(*) AS n_rows, count({column}) AS n_filled,
        int({min_sql}) AS min_value, int({max_sql}) AS max_value
    )"""
