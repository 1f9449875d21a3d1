"""Date and timestamp parsing and arithmetic, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from pressbox.functions.numbers import as_column

_TIMESTAMP_PATTERN = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d{2}:\d{2})"


def parse_instant(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null if invalid."""
    value = as_column(text)
    with_offset = F.when(
        value.rlike(rf"{_TIMESTAMP_PATTERN}{_UTC_OFFSET_PATTERN}\z"), value
    ).when(value.rlike(rf"{_TIMESTAMP_PATTERN}\z"), F.concat(value, F.lit("Z")))
    return with_offset.try_cast("timestamp_ltz")


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact ``duration`` to a timestamp, unaffected by daylight saving transitions."""
    micros = duration // timedelta(microseconds=1)
    return F.timestamp_micros(F.unix_micros(as_column(timestamp)) + micros)


def date_from_digits(number: Column | str) -> Column:
    """Parse a yyyymmdd integer, returning null unless it is a valid eight-digit date."""
    digits = as_column(number).cast("string")
    pattern = r"\A(?!0000)(\d{4})(\d{2})(\d{2})\z"
    return F.when(
        digits.rlike(pattern),
        F.regexp_replace(digits, pattern, "$1-$2-$3").try_cast("date"),
    )
