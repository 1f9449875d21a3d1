"""Edge case tests for column expressions and file decoding."""

from __future__ import annotations

import hashlib
from datetime import date, datetime
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from pressbox.errors import PressboxError
from pressbox.functions.text import describe_seasons, parent_path, parse_unsigned_int
from pressbox.functions.times import date_from_digits, parse_instant
from pressbox.releases.pointers import is_readable, compute_staleness
from pressbox.sources import payloads, schemas
from pressbox.workspace import make_unique_path, get_checkpoint_dir
from tests.support.frames import assert_rows_equal, create_df
from tests.support.publisher import to_parquet_bytes

NOON = datetime(2026, 3, 1, 12)
CASES = {
    "seasons": (
        "array<string>",
        describe_seasons,
        [
            (["2024", "1999", "2001", "2000", "2023"], "1999-2001, 2023, 2024"),
            (["8", "9", "10", "11", "13", "15", "16", "17"], "8-11, 13, 15-17"),
            (
                ["undated", "2025", "2023", "2024", "999"],
                "999, 2023, 2024, 2025, undated",
            ),
            (["2024"], "2024"),
            ([], ""),
        ],
    ),
    "instants": (
        "string",
        parse_instant,
        [
            *(
                (f"2026-03-01T{suffix}", NOON)
                for suffix in ("12:00:00", "12:00:00Z", "14:30:00+02:30")
            ),
            ("2026-03-01T07:00:00.25-05:00", NOON.replace(microsecond=250_000)),
            *(
                (text, None)
                for text in ("2026-03-01", "2026-03-01 12:00:00", "today", "", None)
            ),
            *(
                (text, None)
                for text in ("2026-02-30T12:00:00", "2026-03-01T12:00:00\n")
            ),
        ],
    ),
    "dates": (
        "int",
        date_from_digits,
        [
            (20240229, date(2024, 2, 29)),
            *((n, None) for n in (20230229, 2024011, -2024011, 0)),
        ],
    ),
    "numbers": (
        "string",
        lambda text: parse_unsigned_int(text, max_digits=3),
        [
            (" 007 ", 7),
            *((text, None) for text in ("1000", "-1", "1\n", "\t1", "٣", "1 1", "")),
        ],
    ),
    "parents": ("string", parent_path, [("a://b/c/d", "a://b/c"), ("plain", "plain")]),
    "documents": (
        "string",
        is_readable,
        [
            *((text, True) for text in ("{}", ' {"latest": 7}\n')),
            *(
                (text, False)
                for text in ('{"a": {"b": 1}', "[{}]", "{} x", "null", "", None)
            ),
        ],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_expression(spark, name):
    data_type, function, cases = CASES[name]
    input_df = create_df(
        spark,
        f"n int, value {data_type}",
        [(n, case[0]) for n, case in enumerate(cases)],
    )
    assert_rows_equal(
        input_df.select("n", function("value")),
        [(n, c[1]) for n, c in enumerate(cases)],
    )


def test_check_expires_after_exactly_one_week_across_dst_change(spark):
    polls = [
        (1, "due", "2026-03-01T12:00:00", 304),
        (2, "due", "2026-03-08T11:00:00", 503),
        (3, "fresh", "2026-03-01T12:00:01", 304),
        (4, "vague", "2026-03-08T11:00:00", 304),
        (5, "vague", "last week", 304),
    ]
    result = compute_staleness(
        create_df(spark, schemas.POINTER_POLLS, polls), now=datetime(2026, 3, 8, 12)
    )
    assert_rows_equal(
        result.select("source", "stale"),
        [("due", True), ("fresh", False), ("vague", True)],
    )


def files(spark, **contents: bytes | None):
    rows = [
        (path, None, content, hashlib.sha256(content or b"").hexdigest())
        for path, content in contents.items()
    ]
    return create_df(
        spark, "path string, modified_at timestamp, content binary, sha256 string", rows
    )


def test_inspect_files_tolerates_corrupt_files(spark):
    valid = to_parquet_bytes(pa.table({"a": [1, 2], "b": [[1], [2]]}))
    # Simulated corruption: truncated or empty files, and oversized or garbled footers.
    corrupt = {
        "cut": valid[:-9],
        "empty": b"",
        "null": None,
        "boastful": b"PAR1\xff\xff\xff\xffPAR1",
        "garbled": b"\xff" * (len(valid) - 8) + valid[-8:],
    }
    result = payloads.inspect_files(files(spark, sound=valid, **corrupt))
    assert_rows_equal(
        result.select("path", "n_rows", "actual_columns.value"),
        [("sound", 2, ["Int64", "Other"]), *((path, None, None) for path in corrupt)],
    )


def test_large_empty_and_schema_mismatched_files_are_fully_decoded(spark):
    sizes = {"large": 40_000, "empty": 0, "small": 3}
    contents = {
        name: to_parquet_bytes(pa.table({"a": pa.arange(0, size)}))
        for name, size in sizes.items()
    }
    files_df = files(
        spark, **contents, other=to_parquet_bytes(pa.table({"z": ["x", None]}))
    ).coalesce(1)
    decoded_df = payloads.read_columns(
        files_df, ["path"], DataType.fromDDL("a bigint, b string")
    )
    assert_rows_equal(
        decoded_df.groupBy("path").agg(F.count("*"), F.sum("a"), F.count("b")),
        [
            ("large", 40_000, sum(range(40_000)), 0),
            ("small", 3, 3, 0),
            ("other", 2, None, 0),
        ],
    )
    cells = payloads.read_cells(files_df.where("path = 'other'"), [], F.lit(["z", "a"]))
    assert [row.cells for row in cells.collect()] == [
        {"z": z, "a": None} for z in ("x", None)
    ]


def test_differing_types_are_widened():
    common_types = map(
        schemas.common_type, [["Int8", "Int32"], ["Date"], ["Int8", "Date"], ["Other"]]
    )
    assert [data_type.simpleString() for data_type in common_types] == [
        "int",
        "date",
        "string",
        "string",
    ]


def test_unique_paths_are_under_session_checkpoint_dir(spark):
    assert make_unique_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/job-"
    )


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(PressboxError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
