"""Tests for loading, caching and purging releases, including publisher and cache failures."""

from __future__ import annotations

import json
import warnings
from dataclasses import replace
from datetime import timedelta

import pyarrow as pa
import pytest

from pressbox import GameTables, Mirror, RegisterTables, ReleaseClient
from pressbox.errors import (
    DataUnavailableError,
    PressboxWarning,
    RequestError,
    StaleDataError,
    StaleDataWarning,
    SkippedDataWarning,
    UnsupportedReleaseError,
)
from pressbox.releases import availability
from pressbox.sources.files import Files
from tests.support.frames import assert_rows_equal, create_df, collect_sorted_rows
from tests.support.publisher import (
    DOWNLOAD_BASE_URL,
    START_TIME,
    FakePublisher,
    batting,
)
from tests.support.reads import reads_below

OLD = "east-a-2026-01-01"
NEW = "east-a-2026-02-01"
# Simulates a server returning an error page instead of the requested file.
ERROR_PAGE = b"<html>made up for the test</html>"


def make_teams_table(*wins: int) -> pa.Table:
    return pa.table(
        {
            "team_id": pa.array(["ROV"] * len(wins), pa.large_string()),
            "year_id": pa.array(range(2023, 2023 + len(wins)), pa.int16()),
            "w": pa.array(wins, pa.int64()),
            "era": [3.5] * len(wins),
        }
    )


@pytest.fixture
def publisher() -> FakePublisher:
    """Publish an old, cached release and a new one that updates 2024 batting and the teams table."""
    old_tables = {
        "batting": {2023: batting(2023, 1), 2024: batting(2024, 2)},
        "teams": make_teams_table(70),
    }
    new_tables = {
        "batting": {2023: batting(2023, 1), 2024: batting(2024, 3, 4)},
        "teams": make_teams_table(70, 80),
    }
    return (
        FakePublisher()
        .release(OLD, old_tables, cached=True, version="2024")
        .release(NEW, new_tables)
    )


class RecordingFiles(Files):
    """``Files`` wrapper that records the requested paths."""

    def __init__(self, files: Files, requested_paths: list[str]):
        self.files, self.asked = files, requested_paths

    def cache_only(self):
        return RecordingFiles(self.files.cache_only(), self.asked)

    def listing(self):
        return self.files.listing()

    def fetch(self, requests):
        self.asked += [row.path for row in requests.select("path").collect()]
        return self.files.fetch(requests)

    def asked_publisher(self) -> list[str]:
        return sorted(
            {path for path in self.asked if path.startswith(DOWNLOAD_BASE_URL)}
        )


def with_recording_files(mirror: Mirror) -> Mirror:
    return replace(mirror, files=RecordingFiles(mirror.files, []))


def load_home_runs(client: ReleaseClient, seasons=(2023, 2024), **load_kwargs):
    return client.load("batting", seasons, columns=["b_hr"], **load_kwargs).rows(
        ["served_tag"]
    )


def test_fetches_only_changed_seasons_and_caches_them(spark, publisher, tmp_path):
    cache_dir = tmp_path / "cache"
    download_dir = tmp_path / "downloads"
    publisher.write_folders(cache_dir, download_dir)
    mirror = Mirror.from_folders(
        spark, str(cache_dir), {DOWNLOAD_BASE_URL: str(download_dir)}
    )
    client = ReleaseClient(mirror, str(tmp_path / "store"), now=START_TIME)
    with reads_below(download_dir, "*.parquet") as accessed_paths:
        first_load_df = client.load("batting", [2024, "2023"], columns=["b_hr"]).rows(
            ["from_cache"]
        )
        assert_rows_equal(first_load_df, [(True, 1), (False, 3), (False, 4)])
    assert accessed_paths == [f"{NEW}/batting2024.parquet"]

    warnings_as_errors = warnings.catch_warnings(
        action="error", category=PressboxWarning
    )
    with reads_below(download_dir, "*.parquet") as accessed_paths, warnings_as_errors:
        assert_rows_equal(load_home_runs(client), [(NEW, 1), (NEW, 3), (NEW, 4)])
    assert accessed_paths == []
    assert client.store().journal.log.latest().number == 1


def test_corrupt_cached_file_is_replaced(spark, publisher, tmp_path):
    publisher.files[publisher.entry(NEW, "batting", 2023)["cached_copy"]] = ERROR_PAGE
    client = ReleaseClient(publisher.mirror(spark), str(tmp_path))
    outcomes_df = client.prefetch("east-a", ["batting"], seasons=[2023, 1999])
    expected = [("2023", "fetched"), ("1999", "unpublished")]
    assert_rows_equal(outcomes_df.select("season_key", "outcome"), expected)
    assert_rows_equal(
        load_home_runs(replace(client, offline=True), 2023, source="east-a"), [(NEW, 1)]
    )


def test_publisher_failures_fall_back_and_record_reason_in_provenance(spark):
    publisher = FakePublisher()
    for source in ("missing", "checksum", "columns"):
        old_tables, new_tables = (
            {"batting": {2024: batting(2024, home_runs)}} for home_runs in (1, 2)
        )
        publisher.release(f"{source}-2026-01-01", old_tables, cached=True)
        publisher.release(f"{source}-2026-02-01", new_tables)
    del publisher.files[publisher.entry("missing-2026-02-01", "batting", 2024)["url"]]
    publisher.files[publisher.entry("checksum-2026-02-01", "batting", 2024)["url"]] = (
        ERROR_PAGE
    )
    publisher.entry("columns-2026-02-01", "batting")["columns"]["b_hr"] = "Int16"

    with pytest.warns(StaleDataWarning, match="batting: .* 2024") as caught:
        result = ReleaseClient(publisher.mirror(spark)).load(
            "batting", 2024, columns=["b_hr"]
        )
    assert [warning.category for warning in caught].count(StaleDataWarning) == 1
    assert_rows_equal(result.rows([]), [(1,)] * 3)
    assert_rows_equal(
        result.provenance().select("source", "tag", "fallback_reason"),
        [(source, f"{source}-2026-01-01", source) for source in publisher.pointers],
    )


def test_strict_mode_rejects_fallback(spark, publisher):
    del publisher.files[publisher.entry(NEW, "batting", 2024)["url"]]
    with pytest.raises(StaleDataError, match="2024"):
        load_home_runs(ReleaseClient(publisher.mirror(spark), strict=True))
    with pytest.raises(StaleDataError, match="2024"):
        availability.build_outage_plan(publisher.mirror(spark), strict=True)


def test_fallback_can_be_limited_to_admissible_releases(spark, publisher):
    v2_tables = {"batting": {2024: batting(2024, 300, hr_type=pa.int16())}}
    publisher.release("east-a-2026-03-01", v2_tables, cached=True, schema_version=2)
    del publisher.files[publisher.entry(NEW, "batting", 2024)["url"]]
    client = ReleaseClient(publisher.mirror(spark))
    assert_rows_equal(load_home_runs(client, 2024), [("east-a-2026-03-01", 300)])
    assert_rows_equal(
        load_home_runs(replace(client, admissible_only=True), 2024), [(OLD, 2)]
    )


def test_failed_sources_are_reported_without_affecting_others(spark, publisher):
    tables = {"batting": {2023: batting(2023, 5), 2024: batting(2024, 6)}}
    publisher.release("broken-2026-01-01", tables).release(
        "ahead-2026-01-01", tables, schema_version=2
    )
    publisher.release(
        "short-2026-01-01", {"batting": {year: batting(year) for year in (1, 2, 3)}}
    )
    publisher.release("register-2026-01-01", {"teams": make_teams_table(1)})
    publisher.release("lost-2026-01-01", tables).manifests.pop("lost-2026-01-01")
    publisher.files[publisher.entry("broken-2026-01-01", "batting", 2024)["url"]] = None

    with pytest.warns(SkippedDataWarning):
        result = ReleaseClient(publisher.mirror(spark)).load("batting", [2023, 2024])
    assert_rows_equal(result.rows().select("source").distinct(), [("east-a",)])
    failures = {
        source: details for source, *details in collect_sorted_rows(result.failures())
    }
    assert {source: reason for source, (reason, _) in failures.items()} == {
        "ahead": "unsupported",
        "broken": "unavailable",
        "lost": "no_manifest",
        "register": "unknown_table",
        "short": "unpublished",
    }
    assert failures["short"][1].endswith("has no batting for 2023, 2024, only for 1-3.")
    assert failures["broken"][1].endswith("no verified copy of 2024.")


def test_offline_loads_never_fetch_from_publisher(spark, publisher):
    client = ReleaseClient(with_recording_files(publisher.mirror(spark)), offline=True)
    with pytest.raises(DataUnavailableError, match=f"{NEW} is not cached"):
        load_home_runs(client, source="east-a")

    publisher.cached.add(NEW)
    client = ReleaseClient(with_recording_files(publisher.mirror(spark)), offline=True)
    with pytest.raises(DataUnavailableError, match="no verified copy of 2024"):
        load_home_runs(client, source="east-a")
    assert_rows_equal(
        availability.get_offline_availability(client.base).select(
            "table_name", "n_rows", "missing"
        ),
        [("batting", None, "2024"), ("teams", None, "whole file")],
    )
    assert client.base.files.asked_publisher() == []


def test_failed_poll_keeps_previous_pointer_and_warns(spark, publisher):
    mirror = publisher.mirror(spark)
    failed_poll_df = create_df(spark, mirror.polls.schema, [(99, "east-a", None, 503)])
    client = ReleaseClient(replace(mirror, polls=mirror.polls.union(failed_poll_df)))
    with pytest.warns(StaleDataWarning, match="last check"):
        assert client.source("east-a").version() == NEW
    strict_source = replace(client, strict=True).source("east-a")
    assert strict_source.version("2025") == NEW
    with pytest.raises(StaleDataError, match="last check"):
        strict_source.version()


def test_version_pins_resolve_to_releases(spark, publisher):
    publisher.release("east-a-2026-02-01-2", {}, version="2024", withdrawn=True)
    publisher.release("east-a-2026-02-15", {}, withdrawn=True)
    publisher.release("east-a-2026-03-01", {}, version="2026", schema_version=2)
    source = ReleaseClient(publisher.mirror(spark)).source("east-a")
    assert source.version("2024") == OLD
    assert source.version("2026-02-01") == NEW
    assert source.releases().count() == 5
    with pytest.warns(StaleDataWarning, match="not the newest"):
        assert source.tables() == ["batting", "teams"]
    with pytest.warns(StaleDataWarning, match="withdrawn"):
        assert source.version("2026-02-15") == "east-a-2026-02-15"
    for pin in ("2026", "2026-03-01"):
        with pytest.raises(UnsupportedReleaseError):
            source.version(pin)


@pytest.mark.parametrize(
    ("table", "request_", "error", "words"),
    [
        ("batting", {}, RequestError, "all_seasons"),
        ("batting", {"seasons": 2024, "all_seasons": True}, RequestError, "not both"),
        ("batting", {"seasons": 1999}, DataUnavailableError, "only for 2023, 2024"),
        (
            "batting",
            {"seasons": 2024, "version": "1850"},
            RequestError,
            "pinned version",
        ),
        (
            "batting",
            {"seasons": 2024, "source": "west"},
            DataUnavailableError,
            "'west'",
        ),
        (
            "battign",
            {"source": None},
            RequestError,
            "'batting' was meant.*batting, teams",
        ),
        ("pitching", {"seasons": 2024}, RequestError, "only batting, teams"),
        ("people", {"seasons": 2024}, RequestError, "no season column"),
    ],
)
def test_invalid_requests_fail_before_any_file_is_read(
    spark, publisher, table, request_, error, words
):
    mirror = with_recording_files(publisher.mirror(spark))
    with pytest.raises(error, match=words):
        ReleaseClient(mirror).load(table, **{"source": "east-a", **request_})
    assert mirror.files.asked == []


def test_date_pin_to_unlisted_release_cannot_bypass_schema_version_check(
    spark, publisher
):
    publisher.release(
        "east-a-2026-03-01", {"batting": {2024: batting(2024, 9)}}, schema_version=2
    )
    publisher.pointers["east-a"]["releases"].pop()
    publisher.manifests[OLD]["schema_version"] = 2
    client = ReleaseClient(publisher.mirror(spark))
    with pytest.raises(UnsupportedReleaseError):
        load_home_runs(client, 2024, source="east-a", version="2026-03-01")
    with pytest.raises(StaleDataError, match="has schema version 2"):
        replace(client, strict=True).source("east-a").version("2024")


def test_invalid_settings_are_rejected(spark, publisher):
    mirror = publisher.mirror(spark)
    with pytest.raises(RequestError):
        ReleaseClient(mirror, ttl=timedelta(0))
    with pytest.raises(RequestError, match="cache_dir"):
        ReleaseClient(mirror).prefetch()
    with pytest.raises(RequestError, match="Name the source"):
        ReleaseClient(mirror, "unused").purge(tag=OLD)


def test_accessors_read_pinned_release_with_provenance(spark, publisher):
    games = GameTables(ReleaseClient(publisher.mirror(spark)).source("east-a"))
    batting_df, provenance_df = games.batting(
        [2024, 2023],
        team="ROV",
        columns=["b_hr"],
        version="2024",
        return_provenance=True,
    )
    assert_rows_equal(batting_df, [(1,), (2,)])
    provenance_columns = [
        "tag",
        "from_cache",
        "url",
        "attribution",
        "partitions.season_key",
    ]
    expected = (
        OLD,
        True,
        f"{DOWNLOAD_BASE_URL}/{OLD}",
        "Scored by east-a",
        ["2024", "2023"],
    )
    assert_rows_equal(provenance_df.select(*provenance_columns), [expected])
    with pytest.raises(RequestError, match="'b_hr' was meant"):
        games.batting(2023, columns=["b_hrr"])


def test_empty_season_list_returns_empty_df_with_all_columns(spark, publisher):
    df = GameTables(ReleaseClient(publisher.mirror(spark)).source("east-a")).batting([])
    assert df.columns == batting(2024).column_names and df.isEmpty()


def test_new_register_table_infers_filters_from_columns(spark):
    publisher = FakePublisher().release(
        OLD, {"payrolls": make_teams_table(70, 80)}, cached=True
    )
    register = RegisterTables(ReleaseClient(publisher.mirror(spark)).source("east-a"))
    assert_rows_equal(
        register.load("payrolls", [2024, 1850], team_id="ROV"), [("ROV", 2024, 80, 3.5)]
    )
    with pytest.raises(RequestError, match="Choose from: team_id"):
        register.load("payrolls", player_id="x")


def test_purge_keeps_shared_partitions_and_is_idempotent(spark, publisher, tmp_path):
    client = ReleaseClient(publisher.mirror(spark), str(tmp_path))
    client.prefetch()
    actions = dict(
        collect_sorted_rows(client.purge("east-a", OLD).select("path", "action"))
    )
    assert actions[publisher.entry(OLD, "teams")["cached_copy"]] == "release_removed"
    assert (
        actions[publisher.entry(OLD, "batting", 2024)["cached_copy"]]
        == "object_removed"
    )
    assert actions[publisher.entry(OLD, "batting", 2023)["cached_copy"]] == "kept"

    latest_commit = client.store().journal.log.latest()
    assert_rows_equal(client.purge("east-a", OLD).select("action"), [("kept",)] * 3)
    assert client.store().journal.log.latest() == latest_commit

    assert client.store().unused_files().isEmpty()
    cache_contents_df = client.cache_contents().select(
        "tag", "table_name", "n_partitions", "last_checked"
    )
    assert_rows_equal(
        cache_contents_df,
        [(NEW, "batting", 2, START_TIME), (NEW, "teams", None, START_TIME)],
    )
    assert_rows_equal(
        load_home_runs(replace(client, offline=True)), [(NEW, 1), (NEW, 3), (NEW, 4)]
    )

    client.purge("east-a", NEW)
    purged_entries = [
        publisher.entry(NEW, "teams"),
        publisher.entry(NEW, "batting", 2024),
    ]
    assert_rows_equal(
        client.store().unused_files().select("n_bytes"),
        [(e["bytes"],) for e in purged_entries],
    )


def test_purge_removes_one_source_or_entire_cache(spark, publisher, tmp_path):
    publisher.release("west-2026-01-01", {"teams": make_teams_table(1)}, cached=True)
    client = ReleaseClient(publisher.mirror(spark), str(tmp_path))
    client.purge("east-a")
    expected = [("east-a", None, NEW), ("west", "west-2026-01-01", "west-2026-01-01")]
    assert_rows_equal(
        client.status().select("source", "local_tag", "latest_tag"), expected
    )
    client.purge()
    assert client.mirror().files.listing().where("place = 'cache'").isEmpty()
    assert client.base.files.listing().where("place = 'cache'").count() == 4


def test_mirror_reads_from_plain_directories(spark, publisher, tmp_path):
    cache_dir = tmp_path / "my cache+1"
    download_dir = tmp_path / "downloads"
    publisher.write_folders(cache_dir, download_dir)
    client = ReleaseClient(
        Mirror.from_folders(
            spark, str(cache_dir), {DOWNLOAD_BASE_URL: str(download_dir)}
        )
    )
    status_df = client.status().drop("released")
    assert_rows_equal(status_df, [("east-a", OLD, NEW, START_TIME.isoformat())])
    assert_rows_equal(load_home_runs(client), [(NEW, 1), (NEW, 3), (NEW, 4)])

    home_runs_df = load_home_runs(client, 2023)
    (cache_dir / publisher.entry(OLD, "batting", 2023)["cached_copy"]).write_text(
        json.dumps({})
    )
    with pytest.raises(Exception, match="changed since it was verified"):
        home_runs_df.collect()
