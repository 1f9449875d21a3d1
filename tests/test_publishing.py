"""Tests for publishing releases and reading them back."""

from __future__ import annotations

import hashlib
import json
import os
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pressbox import GameTables, PublishedSource, RegisterTables
from pressbox.errors import DataUnavailableError, RequestError, SchemaMismatchError
from pressbox.plans.storage import publish_release
from pressbox.releases import audit
from pressbox.releases.canary import ExpectedMetric, run_canary
from pressbox.releases.rollout import Delivery, roll_out
from pressbox.sources import arrow_tasks
from pressbox.sources.specs import DECLARED_TABLES
from tests.support.frames import (
    assert_rows_equal,
    get_physical_plan,
    read_records,
    collect_sorted_rows,
    table,
)
from tests.support.stops import fail_before_write

FIRST = "house-2026-01-01"
SECOND = "house-2026-01-01-2"


def batting(spark, home_runs: int) -> dict:
    rows = [{"season": season, "b_hr": home_runs} for season in (2023, 2024)]
    return {"batting": table(spark, "batting", rows)}


def compute_checksum(contents: list[bytes]) -> str:
    digest_words = [
        np.frombuffer(hashlib.sha256(content).digest(), ">u4") for content in contents
    ]
    return np.sum(digest_words, axis=0).astype(">u4").tobytes().hex()


@pytest.fixture
def small_files(spark):
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "400")
    yield
    spark.conf.unset("spark.sql.files.maxRecordsPerFile")


def test_manifest_matches_input_tables_and_published_files(
    spark, tiny_dir, tmp_path, small_files
):
    result = publish_release(spark, tiny_dir, str(tmp_path))
    manifest = json.loads(
        (tmp_path / "house/house-2026-11-01/manifest.json").read_text()
    )

    expected = []
    for name, spec in DECLARED_TABLES.items():
        entry = manifest["tables"][name]
        assert entry["primary_key"] == list(spec.primary_key)
        assert list(entry["columns"]) == spec.schema.names
        year_counts = Counter(
            row.get(spec.season_column) for row in read_records(tiny_dir, name)
        )
        partitions = (
            {str(year): {year: n} for year, n in year_counts.items()}
            if spec.split
            else {"": year_counts}
        )
        for key, counts in partitions.items():
            url = (entry["partitions"][key] if spec.split else entry)["url"]
            files = [
                path.read_bytes()
                for path in Path(url[len("file:") :]).glob("*.parquet")
            ]
            stats = sum(counts.values()), len(spec.schema), min(counts), max(counts)
            expected.append(
                (name, key, *stats, sum(map(len, files)), compute_checksum(files))
            )
    assert_rows_equal(result, expected)

    people = RegisterTables(PublishedSource(spark, str(tmp_path), "house")).people()
    assert_rows_equal(
        people, [tuple(row.values()) for row in read_records(tiny_dir, "people")]
    )


def test_releases_are_immutable_and_can_be_pinned(spark, tmp_path):
    source = PublishedSource(spark, str(tmp_path), "house")
    source.publish(FIRST, "2024", batting(spark, 1))
    source.publish(SECOND, "2025", batting(spark, 2))
    files = set(tmp_path.rglob("*"))
    source.publish(FIRST, "2026", batting(spark, 3))
    assert set(tmp_path.rglob("*")) == files

    games = GameTables(source)
    assert_rows_equal(games.batting(2024, columns=["b_hr"]), [(2,)])
    df, provenance = games.batting(
        2024, columns=["b_hr"], version="2024", return_provenance=True
    )
    assert_rows_equal(df, [(1,)])
    assert_rows_equal(
        provenance.select("tag", "partitions.season_key"), [(FIRST, ["2024"])]
    )
    with pytest.raises(DataUnavailableError, match="for 2O24, only for 2023, 2024"):
        games.batting([2023, "2O24"])

    source.withdraw(SECOND)
    assert source.catalog().version() == FIRST


def test_release_reads_push_down_filters_and_prune_columns(spark, tmp_path):
    source = PublishedSource(spark, str(tmp_path / "my [releases]"), "house")
    source.publish(FIRST, "2024", batting(spark, 1))
    df = GameTables(source).batting(2024, team="ROV", columns=["b_hr"])
    plan = get_physical_plan(df)
    assert "EqualTo(team,ROV)" in plan and "Arrow" not in plan
    assert "ReadSchema: struct<" in plan and "b_ab" not in plan
    assert ["season_key=2024" in file for file in df.inputFiles()] == [True]


def test_incremental_release_reuses_unchanged_partitions_and_passes_audits(
    spark, tmp_path
):
    def make_delivery(date: str, *records: tuple) -> Delivery:
        rows = [dict(zip(("season", "team", "b_hr"), record)) for record in records]
        tables = {"batting": rows, "game_info": [{"visteam": "ROV"}]}
        return Delivery(
            date, "2025", {name: table(spark, name, tables[name]) for name in tables}
        )

    unchanged = [(2022, "ROV", 1), (2022, None, None)]
    initial = make_delivery("2026-01-01", *unchanged, (2023, "ROV", 2))
    update = make_delivery(
        "2026-02-01",
        *unchanged[::-1],
        (2023, "ROV", 2),
        (2023, "ROV", 2),
        (2024, "A", 3),
    )
    source = PublishedSource(spark, str(tmp_path / "releases"), "house")
    old_tag = "house-2026-01-01"
    new_tag = "house-2026-02-01"
    assert_rows_equal(
        roll_out(source, str(tmp_path / "cache"), initial, update, "ROV").drop(
            "table_name"
        ),
        [
            ("", False, old_tag, 1, 1, 1),
            ("2022", False, old_tag, 2, 2, 1),
            ("2023", True, new_tag, 1, 2, 2),
            ("2024", True, new_tag, None, 1, 0),
        ],
    )
    assert len(list(tmp_path.glob("cache/copies/*/*"))) == 5

    client = source.client(str(tmp_path / "cache"))
    mirror = client.mirror()
    assert_rows_equal(audit.audit_checksums(mirror).select("status"), [("ok",)] * 14)
    assert_rows_equal(
        audit.audit_row_counts(mirror).select("rows_ok", "seasons_ok"),
        [(True, True)] * 7,
    )
    canary = run_canary(
        mirror, 2023, ExpectedMetric("batting", "b_hr", {"team": "ROV"}, 4)
    )
    assert_rows_equal(canary.select("ok"), [(True,)] * 4)

    [published] = tmp_path.glob(f"releases/house/{new_tag}/*/season_key=2023/*.parquet")
    content = published.read_bytes()
    for path in (published, *tmp_path.glob("cache/copies/*/*")):
        if path.read_bytes() == content:
            path.write_bytes(b"damaged for the test")
    load = client.load("batting", 2023, source="house", columns=["b_hr"])
    assert_rows_equal(load.rows(["served_tag"]), [(old_tag, 2)])


def test_unmodified_cached_file_is_hashed_but_not_decoded_again(
    spark, tmp_path, monkeypatch
):
    source = PublishedSource(spark, str(tmp_path / "releases"), "house")
    rows = [{"season": season} for season in (2022, 2023, 2024)]
    source.publish(FIRST, "2024", {"batting": table(spark, "batting", rows)})
    source.client(str(tmp_path / "cache")).prefetch("house")

    _, touched_file, corrupt_file = tmp_path.glob("cache/copies/*/*")
    os.utime(touched_file, (1, 1))
    # Simulate corruption while preserving the file's size and modification time.
    original_stat = corrupt_file.stat()
    corrupt_file.write_bytes(b"PAR1" + b"\xff" * 8 + corrupt_file.read_bytes()[12:])
    os.utime(corrupt_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    class Undecodable(pq.ParquetFile):
        def iter_batches(self, *args, **kwargs):
            raise OSError("refused by the test")

    monkeypatch.setattr(arrow_tasks, "pq", SimpleNamespace(ParquetFile=Undecodable))
    entries = source.client(str(tmp_path / "cache"), offline=True).prefetch("house")
    assert_rows_equal(
        entries.select("outcome", "cache_fault"),
        [("cached", None), ("unavailable", "pages"), ("unavailable", "checksum")],
    )


@pytest.mark.parametrize("place", ["manifest.json", "latest-"])
def test_interrupted_publish_is_not_visible_and_can_be_retried(spark, tmp_path, place):
    source = PublishedSource(spark, str(tmp_path), "house")
    with fail_before_write(place):
        source.publish(FIRST, "2024", batting(spark, 1))
    with pytest.raises(DataUnavailableError):
        source.catalog().version()
    source.publish(FIRST, "2024", batting(spark, 1))
    assert collect_sorted_rows(
        GameTables(source).batting(all_seasons=True, columns=["b_hr"])
    ) == [(1,), (1,)]


def test_retried_publish_uses_current_input(spark, tmp_path):
    source = PublishedSource(spark, str(tmp_path), "house")
    with fail_before_write("manifest.json"):
        source.publish(
            FIRST, "2024", {"batting": table(spark, "batting", [{"season": 2023}])}
        )
    source.publish(FIRST, "2024", batting(spark, 7))
    df = GameTables(source).batting(all_seasons=True, columns=["season", "b_hr"])
    assert_rows_equal(df, [(2023, 7), (2024, 7)])


def test_unexpected_file_in_release_fails_verification(spark, tmp_path):
    source = PublishedSource(spark, str(tmp_path), "house")
    source.publish(FIRST, "2024", batting(spark, 1))
    [file] = tmp_path.rglob("season_key=2023/*.parquet")
    file.with_name("copy.parquet").write_bytes(file.read_bytes())
    assert GameTables(source).batting(2024).count() == 1
    with pytest.raises(DataUnavailableError, match="no verified copy of 2023"):
        GameTables(source).batting(2023)


def test_invalid_releases_are_rejected_before_any_write(spark, tmp_path):
    source = PublishedSource(spark, str(tmp_path), "house")
    with pytest.raises(RequestError, match="house-YYYY-MM-DD"):
        source.publish("../elsewhere", "2024", batting(spark, 1))
    with pytest.raises(SchemaMismatchError, match="array"):
        source.publish(FIRST, "2024", {"people": spark.range(1).select(F.array("id"))})
    assert not list(tmp_path.iterdir())
