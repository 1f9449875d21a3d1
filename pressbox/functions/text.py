"""String helpers for serializing and hashing rows, formatting seasons and parsing numbers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DateType,
    IntegerType,
    ShortType,
    StructType,
)

from pressbox.functions.numbers import as_column

SEPARATOR = "|"
NULL_TEXT = "<null>"

# Types that are bit-packed into a bigint, mapped to (bit width, SQL function converting to int).
_PACKED_TYPES = {
    BooleanType(): (1, "int"),
    ByteType(): (8, "int"),
    ShortType(): (16, "int"),
    IntegerType(): (32, "int"),
    DateType(): (32, "unix_date"),
}


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def concat_columns(columns: Iterable[str]) -> Column:
    """Concatenate ``columns`` with ``|``, using ``<null>`` for null values."""
    values = ", ".join(
        f"coalesce(string({quoted(name)}), '{NULL_TEXT}')" for name in columns
    )
    return F.expr(f"concat_ws('{SEPARATOR}', {values})")


def row_digest(columns: Iterable[str]) -> Column:
    """Return a hex SHA-256 row hash for comparing wide rows.

    Rows are serialized as JSON, so values cannot be confused with separators or nulls. The hash
    is independent of column order.
    """
    row = F.expr(f"struct({', '.join(map(quoted, sorted(columns)))})")
    json_options = {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timeZone": "UTC"}
    return F.sha2(F.to_json(row, json_options), 256)


def serialize_row(schema: StructType) -> Column:
    """Serialize a row of a flat ``schema`` to a compact, unambiguous string, ignoring column order.

    This is far cheaper to build and hash than JSON. Narrow values are bit-packed into bigints, each
    with an extra null bit. The separator and the sentinel for other nulls are invalid UTF-8 bytes.
    """
    words, string_exprs, free_bits = [], [], 0
    for field in sorted(schema, key=lambda field: field.name):
        identifier = quoted(field.name)
        if field.dataType not in _PACKED_TYPES:
            string_exprs.append(f"coalesce(string({identifier}), string(X'FE'))")
            continue
        bits, to_int = _PACKED_TYPES[field.dataType]
        if free_bits <= bits:
            words.append([])
            free_bits = 64
        free_bits -= bits + 1
        encoded = f"coalesce({to_int}({identifier}) & {2**bits - 1}L, {2**bits}L)"
        words[-1].append(f"shiftleft({encoded}, {free_bits})")
    packed_exprs = [f"hex({' | '.join(word)})" for word in words]
    return F.expr(f"concat_ws(string(X'FF'), {', '.join(packed_exprs + string_exprs)})")


def hex_slice_to_long(digest: Column | str, start: int, length: int) -> Column:
    """Parse up to 15 hex digits of a digest as a bigint, from zero-based offset ``start``."""
    return F.conv(F.substring(as_column(digest), start + 1, length), 16, 10).cast(
        "bigint"
    )


def sum_modulo(col: Column, bits: int) -> Column:
    """Sum a column modulo ``2 ** bits``, using decimal arithmetic to avoid overflow."""
    return (F.sum(col.cast("decimal(28, 0)")) % F.lit(2**bits)).cast("bigint")


def combined_digest(digest: str, bits: int = 256) -> Column:
    """Aggregate SHA-256 digests into one order-independent digest of the same format.

    Each 32-bit word is summed separately, so duplicates affect the result and a single digest is
    unchanged. The result is truncated to the first ``bits`` bits.
    """
    words = [
        sum_modulo(hex_slice_to_long(digest, start, 8), 32)
        for start in range(0, bits // 4, 8)
    ]
    return F.format_string("%08x" * len(words), *words)


def unordered_digest(digest: str) -> Column:
    """Aggregate digests into one order-independent SHA-256. Duplicates affect the result.

    Unlike :func:`combined_digest`, this avoids hex parsing, which costs more than hashing a row.
    """
    hashes = (
        F.xxhash64(F.lit(salt), digest).cast("decimal(28, 0)") for salt in range(4)
    )
    return F.sha2(F.concat_ws(SEPARATOR, *map(F.sum, hashes)), 256)


def parse_unsigned_int(text: Column | str, max_digits: int) -> Column:
    """Trim spaces and parse 1 to ``max_digits`` ASCII digits as an int, or null if invalid."""
    trimmed = F.trim(as_column(text))
    return F.when(
        trimmed.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), trimmed.try_cast("int")
    )


def parent_path(path: Column | str) -> Column:
    """Strip the last slash and everything after it from a path or URL."""
    return F.regexp_replace(as_column(path), r"/[^/]*\z", "")


def describe_seasons(keys: str) -> Column:
    """An array of season keys, named or given in SQL, as text such as ``1999-2001, 2023, 2024``.

    Years come first, in numeric order. Three or more consecutive years become a range, unless
    some key, such as ``undated``, is not a year.
    """
    year_sql = (
        "if(translate(key, '0123456789', '') = '', try_cast(key AS bigint), NULL)"
    )
    sorted_sql = f"""sort_array(transform(
        {keys}, key -> struct({year_sql} IS NULL AS is_text, {year_sql} AS year, key AS key)
    ))"""
    segments_sql = """transform(items, (item, i) -> CASE
        WHEN get(items, i + 1).year - get(items, i - 1).year = 2 THEN ''
        WHEN item.year - get(items, i - 2).year = 2 THEN '-' || item.year
        ELSE if(i = 0, '', ', ') || item.year
    END)"""
    # Wrap the sorted keys in a one-element array so the sort runs once, not once per reference.
    return F.expr(f"""transform(array({sorted_sql}), items -> if(
            array_contains(items.is_text, true),
            array_join(items.key, ', '),
            array_join({segments_sql}, '')
        ))[0]""")
