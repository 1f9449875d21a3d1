"""Tests for detecting changed seasons in a release by hashing their rows."""

from __future__ import annotations

import json
from datetime import date
from itertools import product

from pyspark.sql import functions as F

from pressbox import PublishedSource
from pressbox.functions.text import serialize_row
from tests.support.frames import assert_rows_equal, create_df

BOUNDARY_VALUES = {
    "boolean": [True, False],
    "tinyint": [0, 1, -1, -128, 127],
    "smallint": [0, -1, 256, -(2**15)],
    "int": [0, -1, 2**16, -(2**31)],
    "bigint": [0, -1, 2**63 - 1],
    "double": [0.0, 5e-324, float("nan")],
    "date": [date(1970, 1, 1), date(1969, 12, 31)],
    "string": ["", "|", "||", "<null>", "\0", "þ", "ÿ", "ÿÿ", "�"],
}


def test_distinct_rows_serialize_to_distinct_values(spark):
    columns = {
        f"{dtype} {n}": dtype
        for dtype in BOUNDARY_VALUES
        for n in range(9 if dtype == "tinyint" else 2)
    }
    cells = [
        (name, value)
        for name, dtype in columns.items()
        for value in BOUNDARY_VALUES[dtype]
    ]
    rows = [{}, *(dict([cell]) for cell in cells)]
    rows += [
        dict([left, right])
        for left, right in product(cells, cells)
        if left[0] < right[0]
    ]
    input_df = create_df(
        spark, ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items()), rows
    )
    assert_rows_equal(
        input_df.agg(F.count_distinct(F.sha2(serialize_row(input_df.schema), 256))),
        [(len(rows),)],
    )


def test_season_hashes_are_distinct_and_order_independent_without_json(
    spark, tmp_path, monkeypatch
):
    source = PublishedSource(spark, str(tmp_path), "house")
    original_to_json = F.to_json

    def guarded_to_json(column, *options):
        assert "b_hr" not in str(column)
        return original_to_json(column, *options)

    def publish(tag: str, df) -> dict:
        source.publish(tag, "2025", {"batting": df})
        manifest = json.loads((tmp_path / "house" / tag / "manifest.json").read_text())
        return manifest["tables"]["batting"]["partitions"]

    monkeypatch.setattr(F, "to_json", guarded_to_json)
    seasons = [
        [(1, None)],
        [(None, 1)],
        [(1, None)] * 3,
        [(1, 2), (3, 4)],
        [(1, 4), (3, 2)],
    ]
    rows = [(2000 + n, *row) for n, season in enumerate(seasons) for row in season]
    schema = "season smallint, b_h tinyint, b_hr tinyint"
    partitions = publish("house-2026-01-01", create_df(spark, schema, rows))
    assert len({entry["content_sha256"] for entry in partitions.values()}) == len(
        seasons
    )
    reordered_df = (
        create_df(spark, schema, rows[::-1])
        .select("b_hr", "season", "b_h")
        .repartition(3)
    )
    assert publish("house-2026-02-01", reordered_df) == partitions
