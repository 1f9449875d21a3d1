"""Joins that choose a strategy from the measured, rather than estimated, size of a derived side.

Spark cannot tell at planning time that an aggregate or an exploded document is small. By the time
adaptive query execution (AQE) finds out, it has already shuffled the large side, which is
expensive when that side holds file contents or 178 columns. All size checks use the session's
``spark.sql.autoBroadcastJoinThreshold``.

A side above the threshold is joined from its checkpoint. This matters for skewed keys: AQE splits
a skewed partition only if both sides come directly from a shuffle, which is not the case for an
aggregate that is already grouped by the join key.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from pressbox.functions.text import quoted
from pressbox.workspace import materialize

# The Bloom filter has at most this many rows of two longs: 16 MiB, regardless of the key count.
SIEVE_WORDS = 2**20

_UNITS = "bkmgtp"


class DataFrameSize(NamedTuple):
    """The measured size of a DataFrame."""

    rows: int
    fits_broadcast: bool


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasts are disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.match(r"(-?\d+)([a-z]?)", setting).groups()
    return int(number) * 1024 ** _UNITS.index(unit)


def measure_size(rows: DataFrame) -> DataFrameSize:
    """Count rows and bytes in one pass. ``rows`` should be cheap to rescan."""
    row_bytes_sql = " + ".join(map(_field_bytes, rows.schema))
    n_rows, n_bytes = rows.selectExpr(
        "count(*)", f"coalesce(sum({row_bytes_sql}), 0)"
    ).first()
    return DataFrameSize(n_rows, n_bytes <= get_broadcast_threshold(rows.sparkSession))


def with_join_hint(rows: DataFrame, size: DataFrameSize) -> DataFrame:
    """Hint a broadcast join if ``rows`` fits, otherwise a sort-merge join, which can spill."""
    return F.broadcast(rows) if size.fits_broadcast else rows.hint("merge")


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize a join side and apply the join hint that suits its measured size."""
    materialized = materialize(rows)
    return with_join_hint(materialized, measure_size(materialized))


def semi_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs in ``lookup``, which should be cheap to rescan."""
    keys = lookup.select(key)
    size = measure_size(keys)
    if not size.fits_broadcast:
        rows = apply_bloom_filter(rows, keys, [key])
        keys = materialize(keys.distinct())
    return rows.join(with_join_hint(keys, size), key, "left_semi").select(
        *map(quoted, rows.columns)
    )


def prefiltered_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join ``rows`` to ``lookup``, shuffling few or none of the unmatched ``rows``."""
    size = measure_size(lookup)
    if not size.fits_broadcast:
        rows = apply_bloom_filter(rows, lookup, [key])
    return rows.join(with_join_hint(lookup, size), key)


def apply_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most rows whose ``keys`` do not occur in ``lookup``, without shuffling ``rows``.

    Uses a fixed-size Bloom filter: there are no false negatives, and the false positive rate grows
    with ``lookup``. Matching is null-safe. The keys must have the same types on both sides.
    """
    hash_sql = f"xxhash64({', '.join(map(quoted, keys))})"
    word_index = F.expr(f"pmod({hash_sql}, {SIEVE_WORDS})")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )
    bitmap = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bitmap), might_contain, "left_semi")


def flag_candidates(
    rows: DataFrame, lookup: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Add ``flag_column``, true if ``lookup`` may contain the row's key, without shuffling ``rows``.

    Keys are hashed into a bitmap of ``SIEVE_WORDS`` words, so there can be false positives but no
    false negatives. Equal keys get the same flag. The key must have the same type on both sides.
    """
    hash_sql = f"xxhash64({quoted(key)})"
    word_index = F.expr(f"pmod({hash_sql}, {SIEVE_WORDS})")
    mask = F.expr(f"shiftleft(1L, int(shiftright({hash_sql}, 40) & 63))")
    bitmap = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return (
        rows.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
        .withColumn(flag_column, F.coalesce("_bits", F.lit(0)).bitwiseAND(mask) != 0)
        .drop("_word", "_bits")
    )


def _field_bytes(field: StructField) -> str:
    value_sql = quoted(field.name)
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        value_sql = f"to_json({value_sql})"
    elif not isinstance(field.dataType, StringType | BinaryType):
        return "8L"
    return f"8L + coalesce(octet_length({value_sql}), 0)"
