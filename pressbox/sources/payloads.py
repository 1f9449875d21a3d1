"""Inspect, decode and copy Parquet files that a DataFrame contains or references.

Each row has either the file's bytes in ``content`` or references to its part files in ``parts``.
Processing runs in the task that reads the bytes, so only narrow results are passed downstream.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from pressbox.functions.text import combined_digest
from pressbox.operators.reshaping import union_all
from pressbox.sources import arrow_tasks

cloudpickle.register_pickle_by_value(arrow_tasks)

_PART_TYPE = "struct<location string, n_bytes bigint, modified_ns bigint>"
PARTS_TYPE = f"array<{_PART_TYPE}>"
_ROW_FILTER_TYPE = "struct<columns array<string>, texts array<string>>"
# A Parquet file ends with a 4-byte little-endian footer length and a 4-byte magic number.
_TRAILER_BYTES = 8


def content_size() -> Column:
    """Return the size of ``content`` in bytes, or 0 if it is null."""
    return F.coalesce(F.length("content"), F.lit(0)).cast("bigint")


def layout_signature(columns: Column) -> Column:
    """Return an order-independent hash of (key, value) pairs of column name and type."""
    return F.sha2(F.to_json(F.sort_array(columns)), 256)


def list_file_parts(locations: Column) -> Column:
    """List the current ``parts`` at an array of locations without opening them; null if none."""
    return F.arrow_udf(arrow_tasks.list_parts, PARTS_TYPE).asNondeterministic()(
        locations
    )


def read_document_text(location: Column) -> Column:
    """Read the file at ``location`` as text, returning null if it is unreadable."""
    return F.arrow_udf(arrow_tasks.read_documents, "string").asNondeterministic()(
        location
    )


def choice(columns: Column, values: Iterable[object]) -> Column:
    """Build a :func:`read_columns` filter for rows where any of ``columns`` is in ``values``."""
    literals = F.array(
        *(F.lit(value).cast("string") for value in values if value is not None)
    )
    return F.struct(columns, literals).cast(_ROW_FILTER_TYPE)


def compute_checksums(files: DataFrame) -> DataFrame:
    """Return each file's ``path`` and ``actual_sha256`` (null if the file has no content)."""
    if "parts" in files.columns:
        return inspect_files(files, decode=False).select("path", "actual_sha256")
    return files.select("path", F.sha2("content", 256).alias("actual_sha256"))


def inspect_files(
    files: DataFrame, decode: bool = True, trusted: str | None = None
) -> DataFrame:
    """Compute each file's checksum, read its Parquet metadata and check that it decodes.

    Returns ``path``, ``modified_at``, ``n_bytes`` and ``actual_sha256``; the footer metadata
    ``n_rows``, ``actual_columns`` and ``actual_layout`` (null for non-Parquet files); and
    ``decodes``, which is true if every page decodes. Pages are assumed valid if ``decode`` is
    false or the column named by ``trusted`` is true for that file. Every byte is still hashed.

    Multiple parts are treated as one file with a combined checksum if their schemas match.
    """
    parts_df = _pieces(files).select(
        "path",
        "modified_at",
        F.coalesce("part.n_bytes", content_size()).alias("n_bytes"),
        F.sha2("content", 256).alias("content_sha256"),
        (F.col(trusted) if trusted else F.lit(False)).alias("trusted"),
        (F.col("content") if decode else _footer_bytes()).alias("content"),
        "part",
    )
    columns = F.arrays_zip("key", "value")
    metadata_df = parts_df.mapInArrow(
        partial(arrow_tasks.describe_pieces, decode=decode),
        "path string, modified_at timestamp_ltz, n_bytes long, content_sha256 string, "
        "trusted boolean, part_sha256 string, key array<string>, value array<string>, "
        "n_rows long, decodes boolean",
    ).select(
        *("path", "modified_at", "n_bytes", "n_rows", "decodes"),
        F.coalesce("content_sha256", "part_sha256").alias("actual_sha256"),
        columns.alias("actual_columns"),
        layout_signature(columns).alias("actual_layout"),
    )
    if "parts" not in files.columns:
        return metadata_df
    layout = F.coalesce("actual_layout", F.lit(""))
    return metadata_df.groupBy("path").agg(
        F.max("modified_at").alias("modified_at"),
        *(F.sum(column).alias(column) for column in ("n_bytes", "n_rows")),
        F.bool_and("decodes").alias("decodes"),
        combined_digest("actual_sha256").alias("actual_sha256"),
        F.max("actual_columns").alias("actual_columns"),
        F.when(F.min(layout) == F.max(layout), F.max("actual_layout")).alias(
            "actual_layout"
        ),
    )


def copy_files(
    files: DataFrame, id_columns: Sequence[str], path_prefix: Column
) -> DataFrame:
    """Lazily copy each file to part files named ``<path_prefix>-<number>.parquet``.

    Returns one row per part written, with ``id_columns`` and the new ``part``. Nothing is written
    until the result is evaluated.
    """
    target = F.format_string("%s-%05d.parquet", path_prefix, "part_number")
    parts_df = _pieces(files).select(
        *id_columns, "content", "part", target.alias("target")
    )
    return parts_df.mapInArrow(
        arrow_tasks.copy_pieces, parts_df.drop("content", "target").schema
    )


def read_columns(
    files: DataFrame,
    id_columns: Sequence[str],
    schema: StructType,
    names: Column | None = None,
    choices: Sequence[Column] = (),
) -> DataFrame:
    """Read verified files using ``schema``, prepending each file's ``id_columns`` to its rows.

    ``names`` is a per-file array of source column names, one per field, and defaults to the field
    names. Rows must match every :func:`choice` filter that is non-null for their file. Row groups
    that cannot match are skipped.
    """
    inputs = _prepare_task_inputs(
        files, id_columns, F.lit(schema.names) if names is None else names, choices
    )
    task = partial(arrow_tasks.decode_pieces, shape=_make_typed_converter(schema))
    return inputs.mapInArrow(
        task, StructType([*inputs.schema[: len(id_columns)], *schema])
    )


def find_cast_errors(
    files: DataFrame,
    id_columns: Sequence[str],
    schema: StructType,
    choices: Sequence[Column] = (),
) -> DataFrame:
    """Return ``id_columns`` and an ``error`` for each file that cannot be cast to ``schema``."""
    inputs = _prepare_task_inputs(files, id_columns, F.lit(schema.names), choices)
    task = partial(arrow_tasks.try_pieces, shape=_make_typed_converter(schema))
    results_df = inputs.mapInArrow(
        task, inputs.schema[: len(id_columns)].add("error", "string")
    )
    return results_df.where("error IS NOT NULL")


def read_cells(
    files: DataFrame,
    id_columns: Sequence[str],
    names: Column | None = None,
    choices: Sequence[Column] = (),
) -> DataFrame:
    """Read files like :func:`read_columns`, allowing their schemas to differ.

    Each row has a ``cells`` map from column name to string value. It covers ``names`` if given,
    otherwise all of the file's columns in sorted order.
    """
    inputs = _prepare_task_inputs(
        files, id_columns, F.lit(None) if names is None else names, choices
    )
    task = partial(arrow_tasks.decode_pieces, shape=arrow_tasks.as_text_map)
    cells_type = MapType(StringType(), StringType())
    return inputs.mapInArrow(
        task, inputs.schema[: len(id_columns)].add("cells", cells_type)
    )


def _make_typed_converter(schema: StructType) -> arrow_tasks.BatchConverter:
    return partial(arrow_tasks.as_typed_columns, types=to_arrow_schema(schema).types)


def _prepare_task_inputs(
    files: DataFrame,
    id_columns: Sequence[str],
    names: Column,
    choices: Sequence[Column],
) -> DataFrame:
    return _pieces(files).select(
        *id_columns,
        "content",
        "part",
        names.cast("array<string>").alias("names"),
        F.array_compact(F.array(*choices).cast(f"array<{_ROW_FILTER_TYPE}>")).alias(
            "choices"
        ),
    )


def _pieces(files: DataFrame) -> DataFrame:
    """Return one row per ``content`` or ``part``.

    Parts are repartitioned across tasks; inline content is never shuffled.
    """
    dfs = []
    if "content" in files.columns:
        inline_df = files.where("parts IS NULL") if "parts" in files.columns else files
        dfs.append(
            inline_df.withColumns(
                {"part_number": F.lit(0), "part": F.lit(None).cast(_PART_TYPE)}
            )
        )
    if "parts" in files.columns:
        num_partitions = int(
            files.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        exploded_df = files.select(
            "*", F.posexplode("parts").alias("part_number", "part")
        )
        parts_df = exploded_df.drop("content", "parts").repartition(
            num_partitions, "part.location"
        )
        dfs.append(parts_df.withColumn("content", F.lit(None).cast("binary")))
    return union_all(dfs)


def _footer_bytes() -> Column:
    """Extract the Parquet footer and trailer so that only those bytes are sent to Python."""
    length_expr = " || ".join(
        f"substr(content, {i - _TRAILER_BYTES}, 1)" for i in (3, 2, 1, 0)
    )
    tail_size = (
        f"try_cast(conv(hex({length_expr}), 16, 10) AS bigint) + {_TRAILER_BYTES}"
    )
    return F.expr(
        f"if({tail_size} <= length(content), substr(content, -try_cast({tail_size} AS int)), NULL)"
    )
