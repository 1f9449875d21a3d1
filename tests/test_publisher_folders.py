"""Tests for tracking a publisher directory: release pointers, poll intervals and file access."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

import pytest

from pressbox import Mirror, ReleaseClient
from pressbox.errors import StaleDataError, StaleDataWarning
from pressbox.releases import availability
from tests.support.frames import assert_rows_equal
from tests.support.publisher import (
    DOWNLOAD_BASE_URL,
    START_TIME,
    FakePublisher,
    batting,
)
from tests.support.reads import reads_below

OLD, NEW = "s-2026-01-01", "s-2026-02-01"


def test_pointer_is_refreshed_when_stale_or_on_request(spark, tmp_path):
    downloads = tmp_path / "downloads"
    publisher = FakePublisher().release(OLD, {"batting": {2024: batting(2024, 1)}})
    publisher.write_folders(tmp_path / "unused", downloads)

    def make_client(
        day_offset: int, cache_name: str = "cache", **settings
    ) -> ReleaseClient:
        directories = str(downloads), str(tmp_path / cache_name)
        now = START_TIME + timedelta(days=day_offset)
        return ReleaseClient.following(
            spark, *directories, DOWNLOAD_BASE_URL, now=now, **settings
        )

    assert_rows_equal(
        make_client(0).load("batting", 2024, columns=["b_hr"]).rows([]), [(1,)]
    )
    assert make_client(0, "other").source("s").version() == OLD
    publisher.release(NEW, {"batting": {2024: batting(2024, 2)}})
    publisher.write_folders(tmp_path / "unused", downloads)

    with reads_below(downloads, "latest.json") as files_read:
        assert make_client(6).source("s").version() == OLD
    assert files_read == []
    with reads_below(downloads, "*") as files_read:
        offline = make_client(99, offline=True).load(
            "batting", 2024, source="s", columns=["b_hr"]
        )
        assert_rows_equal(offline.rows(["from_cache"]), [(True, 1)])
    assert files_read == []
    assert make_client(1, "other", refresh=True).source("s").version() == NEW
    assert make_client(7).source("s").version() == NEW

    (downloads / "s/latest.json").write_text("cut short for the test {")
    with pytest.warns(StaleDataWarning, match="last check"):
        assert make_client(14).source("s").version() == NEW
    missing_origin_client = ReleaseClient.following(
        spark, str(tmp_path / "nowhere"), str(tmp_path / "cache")
    )
    with pytest.raises(StaleDataError, match="last check"):
        replace(missing_origin_client, strict=True, refresh=True).prefetch()


def test_large_load_reads_only_requested_files(spark, tmp_path):
    def make_season_partitions(home_runs: int) -> dict:
        return {year: batting(year, home_runs) for year in range(1700, 2000)}

    cache = tmp_path / "cache"
    downloads = tmp_path / "downloads"
    tables = {
        "batting": make_season_partitions(1),
        "pitching": make_season_partitions(2),
    }
    FakePublisher().release(OLD, tables, cached=True).write_folders(cache, downloads)
    origins = {DOWNLOAD_BASE_URL: str(downloads)}

    client = ReleaseClient(Mirror.from_folders(spark, str(tmp_path / "empty"), origins))
    with reads_below(downloads, "*.parquet") as files_read:
        assert client.load("batting", range(1800, 2000)).rows().count() == 200
    assert files_read == [f"{OLD}/batting{year}.parquet" for year in range(1800, 2000)]

    with reads_below(downloads, "*") as files_read:
        offline = availability.get_offline_availability(
            Mirror.from_folders(spark, str(cache), origins)
        )
        assert_rows_equal(offline.select("n_rows"), [(300,), (300,)])
    assert files_read == []


def test_manifest_url_path_traversal_is_blocked(spark, tmp_path):
    publisher = FakePublisher().release(
        OLD, {"batting": {2024: batting(2024, 1)}}, cached=True
    )
    entry = publisher.entry(OLD, "batting", 2024)
    entry["url"] = f"{DOWNLOAD_BASE_URL}/../private/{entry['cached_copy']}"
    publisher.write_folders(tmp_path / "private", tmp_path / "downloads")
    client = ReleaseClient.following(
        spark, str(tmp_path / "downloads"), url=DOWNLOAD_BASE_URL
    )
    assert_rows_equal(client.acquire().entries.select("origin_fault"), [("missing",)])
