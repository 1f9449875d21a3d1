"""Arithmetic helpers for count columns, which use narrow integer types and are often null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col: Column | str) -> Column:
    """Convert a column name to a Column, passing expressions through unchanged."""
    return F.col(col) if isinstance(col, str) else col


def coalesce_zero(col: Column | str) -> Column:
    """Widen a count to int to avoid overflow on addition, and replace null with 0."""
    return F.coalesce(as_column(col).cast("int"), F.lit(0))


def sum_or_zero(col: Column | str, where: Column | None = None) -> Column:
    """Sum a column over rows matching ``where``, returning 0 if there are no non-null values."""
    value = col if where is None else F.when(where, as_column(col))
    return F.coalesce(F.sum(value), F.lit(0))


def named_sums(**columns: Column | str) -> list[Column]:
    """Return one :func:`sum_or_zero` aggregate per keyword argument, aliased to the keyword."""
    return [sum_or_zero(col).alias(name) for name, col in columns.items()]


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null unless the denominator is positive."""
    divisor = as_column(denominator)
    return F.when(divisor > 0, F.try_divide(as_column(numerator), divisor))


def is_distinct_from(left: Column | str, right: Column | str) -> Column:
    """Test for null-safe inequality, like SQL ``IS DISTINCT FROM``."""
    return ~as_column(left).eqNullSafe(as_column(right))


def is_true(condition: Column | str) -> Column:
    """Evaluate a condition, treating null as false."""
    return F.coalesce(as_column(condition), F.lit(False))


def clamp(value: Column | str, low: float, high: float) -> Column:
    """Clamp a non-null value between ``low`` and ``high``."""
    return F.greatest(F.least(as_column(value), F.lit(high)), F.lit(low))
