"""Executor-side functions for inspecting, decoding and copying release files.

A *piece* is an input row that holds file bytes in ``content`` or references a file in ``part``.
Spark's built-in readers accept neither bytes nor paths computed inside a task, so these functions
use Arrow. The module imports nothing from the package and is serialized with the task, so
executors need only pyarrow and numpy.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs

# Maps Arrow types to the type names used in manifests.
TYPE_NAMES = {
    pa.string(): "String",
    pa.large_string(): "String",
    pa.string_view(): "String",
    pa.int8(): "Int8",
    pa.int16(): "Int16",
    pa.int32(): "Int32",
    pa.int64(): "Int64",
    pa.float32(): "Float32",
    pa.float64(): "Float64",
    pa.bool_(): "Boolean",
    pa.date32(): "Date",
}
OTHER_TYPE = "Other"

# Target batch size in rows: large files are split and small files are combined.
BLOCK_ROWS = 16_384
# Buffer size for hashing and copying. Files are streamed, so they can be of any size.
BLOCK_BYTES = 2**22

# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_READ_ERRORS = (pa.ArrowException, OSError, ValueError)
_PART = pa.struct(
    {"location": pa.string(), "n_bytes": pa.int64(), "modified_ns": pa.int64()}
)
_FACTS = pa.struct(
    {
        "part_sha256": pa.string(),
        "key": pa.list_(pa.string()),
        "value": pa.list_(pa.string()),
        "n_rows": pa.int64(),
        "decodes": pa.bool_(),
    }
)
_file_systems: dict[str, tuple[fs.FileSystem, str]] = {}

BatchConverter = Callable[[pa.RecordBatch, list[str | None]], list[pa.Array]]


def list_parts(locations: pa.Array) -> pa.Array:
    """List the files for each list of locations, expanding folders into their Parquet files."""
    part_lists = (
        [part for uri in uris for part in _list_parts(uri)]
        for uris in locations.to_pylist()
    )
    return pa.array((parts or None for parts in part_lists), pa.list_(_PART))


def read_documents(locations: pa.Array) -> pa.Array:
    """Read the file at each location as text, returning null for unreadable files."""

    def read_text(location: str) -> str | None:
        filesystem, path = _resolve_filesystem(location)
        try:
            with filesystem.open_input_file(path) as file:
                return file.read().decode()
        except _READ_ERRORS:
            return None

    return pa.array(
        [uri and read_text(uri) for uri in locations.to_pylist()], pa.string()
    )


def describe_pieces(
    batches: Iterator[pa.RecordBatch], decode: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each piece with its checksum (``part`` only), schema, row count and decode status.

    Data pages are never decoded for pieces marked as ``trusted``.
    """
    for batch in batches:
        metadata = pa.array(
            [_inspect_part(piece, decode) for piece in batch.to_struct_array()], _FACTS
        )
        labels = batch.drop_columns(["content", "part"])
        yield pa.record_batch(
            [*labels.columns, *metadata.flatten()], labels.schema.names + _FACTS.names
        )


def copy_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Atomically copy each piece to its ``target`` and return the copy's metadata in ``part``."""
    for batch in batches:
        parts = pa.array([_copy(piece) for piece in batch.to_struct_array()], _PART)
        yield batch.drop_columns(["content", "part", "target"]).append_column(
            "part", parts
        )


def decode_pieces(
    batches: Iterator[pa.RecordBatch], shape: BatchConverter
) -> Iterator[pa.RecordBatch]:
    """Decode each piece into the rows that match the filters in its ``choices`` column.

    ``names`` lists the columns to decode, or is null for all. ``shape`` converts the decoded
    columns, and the remaining input columns are prepended to every output row.
    """
    for batch in batches:
        labels = batch.drop_columns(["content", "part", "names", "choices"])
        source_indices = []
        converted_chunks = []
        buffered_rows = 0
        for index, piece in enumerate(batch.to_struct_array()):
            for chunk, names in _read_filtered_batches(piece):
                source_indices.append(np.full(chunk.num_rows, index))
                converted_chunks.append(shape(chunk, names))
                buffered_rows += chunk.num_rows
                if buffered_rows >= BLOCK_ROWS:
                    yield _build_record_batch(labels, source_indices, converted_chunks)
                    source_indices = []
                    converted_chunks = []
                    buffered_rows = 0
        if buffered_rows:
            yield _build_record_batch(labels, source_indices, converted_chunks)


def try_pieces(
    batches: Iterator[pa.RecordBatch], shape: BatchConverter
) -> Iterator[pa.RecordBatch]:
    """Dry-run :func:`decode_pieces`, reporting each piece's conversion ``error``, if any."""

    def get_conversion_error(piece: pa.StructScalar) -> str | None:
        try:
            for chunk, names in _read_filtered_batches(piece):
                shape(chunk, names)
        except pa.ArrowException as error:
            return str(error)
        return None

    for batch in batches:
        errors = pa.array(
            map(get_conversion_error, batch.to_struct_array()), pa.string()
        )
        labels = batch.drop_columns(["content", "part", "names", "choices"])
        yield labels.append_column("error", errors)


def as_typed_columns(
    chunk: pa.RecordBatch, names: list[str | None], types: list[pa.DataType]
) -> list[pa.Array]:
    """Cast the named columns to the given types, filling missing columns with nulls."""
    available_columns = set(chunk.schema.names)
    return [
        (
            chunk[name].cast(dtype)
            if name in available_columns
            else pa.nulls(chunk.num_rows, dtype)
        )
        for name, dtype in zip(names, types, strict=True)
    ]


def as_text_map(chunk: pa.RecordBatch, names: list[str]) -> list[pa.Array]:
    """Pack the named columns into a single map array of column name to string value."""
    num_rows, num_cols = chunk.num_rows, len(names)
    columns = as_typed_columns(chunk, names, [pa.string()] * num_cols)
    row_major = np.arange(num_rows * num_cols).reshape(num_cols, num_rows).T.ravel()
    values = pa.chunked_array(columns, pa.string()).combine_chunks().take(row_major)
    keys = pa.array(names, pa.string()).take(np.tile(np.arange(num_cols), num_rows))
    return [
        pa.MapArray.from_arrays(
            np.arange(num_rows + 1, dtype=np.int32) * num_cols, keys, values
        )
    ]


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    scheme, host, path = re.fullmatch(
        r"(?s)([^:/]+):(?://([^/]*))?(/.*)", location
    ).groups("")
    root = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}/"
    if root not in _file_systems:
        _file_systems[root] = fs.FileSystem.from_uri(root)
    filesystem, base_path = _file_systems[root]
    return filesystem, base_path.rstrip("/") + path


def _build_part_metadata(location: str, info: fs.FileInfo) -> dict:
    return {"location": location, "n_bytes": info.size, "modified_ns": info.mtime_ns}


def _list_parts(location: str) -> list[dict]:
    filesystem, path = _resolve_filesystem(location)
    try:
        path_info = filesystem.get_file_info(path)
        if path_info.type != fs.FileType.Directory:
            return (
                [_build_part_metadata(location, path_info)] if path_info.is_file else []
            )
        entries = {
            info.base_name: info
            for info in filesystem.get_file_info(fs.FileSelector(path))
        }
    except _READ_ERRORS:
        return []
    names = sorted(name for name in entries if re.fullmatch(r"[^._].*\.parquet", name))
    return [_build_part_metadata(f"{location}/{name}", entries[name]) for name in names]


def _open(piece: pa.StructScalar) -> pa.NativeFile:
    part = piece["part"].as_py()
    if part is None:
        return pa.BufferReader(piece["content"].as_buffer() or b"")
    filesystem, path = _resolve_filesystem(part["location"])
    # Rows are decoded lazily, so a file may have been replaced since it was listed and verified.
    if _build_part_metadata(part["location"], filesystem.get_file_info(path)) != part:
        raise OSError(f"{part['location']} has changed since it was verified.")
    return filesystem.open_input_file(path)


def _inspect_part(piece: pa.StructScalar, decode: bool) -> dict:
    """Collect file metadata, returning partial results if a read error occurs."""
    metadata = {}
    decode = decode and not piece.get("trusted", pa.NA).as_py()
    try:
        with _open(piece) as source:
            if piece["part"].is_valid:
                digest = hashlib.sha256()
                while block := source.read(BLOCK_BYTES):
                    digest.update(block)
                metadata["part_sha256"] = digest.hexdigest()
            file = pq.ParquetFile(source)
            metadata["key"] = file.schema_arrow.names
            metadata["value"] = [
                TYPE_NAMES.get(dtype, OTHER_TYPE) for dtype in file.schema_arrow.types
            ]
            metadata["n_rows"] = remaining_rows = file.metadata.num_rows
            for chunk in (
                file.iter_batches(BLOCK_ROWS, use_threads=False) if decode else ()
            ):
                chunk.validate(full=True)
                remaining_rows -= chunk.num_rows
            metadata["decodes"] = remaining_rows == 0 or not decode
    except _READ_ERRORS:
        metadata["decodes"] = False
    return metadata


def _copy(piece: pa.StructScalar) -> dict:
    target = piece["target"].as_py()
    filesystem, path = _resolve_filesystem(target)
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    with _open(piece) as source, filesystem.open_output_stream(
        temp_path, compression=None
    ) as sink:
        while block := source.read(BLOCK_BYTES):
            sink.write(block)
    filesystem.move(temp_path, path)
    return _build_part_metadata(target, filesystem.get_file_info(path))


def _read_filtered_batches(
    piece: pa.StructScalar,
) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Yield batches of rows that match every filter in ``choices``.

    A filter matches when any of its ``columns``, cast to string, is in its ``texts``.
    """
    with _open(piece) as source:
        file = pq.ParquetFile(source)
        available_columns = file.schema_arrow.names
        names = (
            piece["names"].as_py()
            if piece["names"].is_valid
            else sorted(available_columns)
        )
        filters = [
            (
                set(predicate["columns"].as_py()).intersection(available_columns),
                predicate["texts"].values,
            )
            for predicate in piece["choices"]
        ]
        required_columns = set(names).union(
            *(filter_columns for filter_columns, _ in filters)
        )
        columns = [name for name in available_columns if name in required_columns]
        for group in range(file.num_row_groups):
            if not all(
                _row_group_may_match(file, group, *predicate) for predicate in filters
            ):
                continue
            for chunk in file.iter_batches(
                BLOCK_ROWS, [group], columns, use_threads=False
            ):
                for filter_columns, texts in filters:
                    masks = (
                        pc.is_in(chunk[name].cast(texts.type), texts)
                        for name in filter_columns
                    )
                    chunk = chunk.filter(reduce(pc.or_, masks))
                yield chunk, names


def _row_group_may_match(
    file: pq.ParquetFile, group: int, filter_columns: set[str], texts: pa.Array
) -> bool:
    """Check min/max statistics to see whether a row group may contain any filter value."""
    values = {str: texts.to_pylist()}
    values[int] = [int(text) for text in values[str] if re.fullmatch("-?[0-9]+", text)]
    for name in filter_columns:
        try:
            stats = (
                file.metadata.row_group(group)
                .column(file.schema.names.index(name))
                .statistics
            )
            low, high = (
                (stats.min, stats.max) if stats and stats.has_min_max else (None, None)
            )
        except (*_READ_ERRORS, OverflowError):
            return True
        if type(low) not in values or any(
            low <= value <= high for value in values[type(low)]
        ):
            return True
    return False


def _build_record_batch(
    labels: pa.RecordBatch,
    source_indices: list[np.ndarray],
    converted_chunks: list[list[pa.Array]],
) -> pa.RecordBatch:
    label_columns = labels.take(np.concatenate(source_indices)).columns
    arrays = [
        *label_columns,
        *(pa.concat_arrays(column) for column in zip(*converted_chunks)),
    ]
    return pa.RecordBatch.from_arrays(
        arrays, [str(index) for index in range(len(arrays))]
    )
