"""Tests that bad files and sources are all reported and do not block the others."""

from __future__ import annotations

import re
import warnings
from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pressbox import Mirror, ReleaseClient
from pressbox.errors import (
    DataUnavailableError,
    PressboxWarning,
    RequestError,
    StaleDataWarning,
)
from pressbox.plans import loads
from pressbox.releases import availability
from pressbox.releases.box_scores import build_team_box_scores
from pressbox.releases.canary import run_canary
from pressbox.sources.files import FileTable
from tests.support import brute_force
from tests.support.frames import assert_rows_equal, collect_sorted_rows
from tests.support.publisher import FakePublisher, batting


def get_referenced_report(spark, caught):
    """Read the single report referenced by the caught warnings."""
    messages = [
        str(item.message)
        for item in caught
        if issubclass(item.category, PressboxWarning)
    ]
    [path] = {re.search("listed in (.*)", message)[1] for message in messages}
    return spark.read.parquet(path)


def test_report_lists_all_failed_sources_and_fallbacks(spark, large_dir):
    with warnings.catch_warnings(record=True, action="always") as caught:
        loads.load_season_partitions(spark, large_dir)
    report_df = get_referenced_report(spark, caught)

    archive = brute_force.Archive(large_dir)
    expected_loads = list(archive.batting_loads(["2024", "2023"]))
    excluded_sources = archive.pointers.keys() - {
        load[0][0].source for load in expected_loads
    }
    excluded_df = report_df.where(
        "kind IN ('failed', 'skipped') AND message IS NOT NULL"
    )
    assert_rows_equal(
        excluded_df.select("source"), [(source,) for source in excluded_sources]
    )
    register_tags = [
        tag for tag in archive.current if "batting" not in archive.tables(tag)
    ]
    assert report_df.where("kind = 'failed'").count() == len(excluded_sources) - len(
        register_tags
    )
    fallbacks = {
        (e.source, e.key)
        for load in expected_loads
        for e, c in load
        if c.outcome == "fallback"
    }
    reported = collect_sorted_rows(
        report_df.where("kind = 'fallback'").select("source", "season_key")
    )
    assert fallbacks and fallbacks <= set(reported)


def test_warnings_and_suggestions_cover_all_tables_in_large_release(spark):
    table_names = [*(f"table{i:03}" for i in range(249)), "zebras"]
    publisher = FakePublisher()
    for tag, home_runs in [("s-2026-01-01", 1), ("s-2026-02-01", 2)]:
        tables = dict.fromkeys(table_names, {2024: batting(2024, home_runs)})
        publisher.release(tag, tables, cached=home_runs == 1)
    with pytest.warns(StaleDataWarning) as caught:
        availability.build_outage_plan(publisher.mirror(spark))
    stale_messages = [
        str(item.message) for item in caught if item.category is StaleDataWarning
    ]
    assert [message.split(":")[0] for message in stale_messages] == table_names
    report_df = get_referenced_report(spark, caught).select(
        "source", "table_name", "season_key"
    )
    assert_rows_equal(report_df, [("s", name, "2024") for name in table_names])
    with pytest.raises(RequestError, match="'zebras' was meant"):
        ReleaseClient(publisher.mirror(spark)).load("zebra", 2024)


def test_corrupt_pages_and_out_of_range_values_fail_only_affected_source(
    spark, tmp_path
):
    def make_tables(home_runs: int, **kwargs) -> dict:
        return {
            "batting": {
                year: batting(year, home_runs, **kwargs) for year in (2001, 2023, 2024)
            }
        }

    publisher = FakePublisher().release(
        "mended-2026-01-01", make_tables(1), cached=True
    )
    for source in ("healthy", "mended", "torn"):
        publisher.release(f"{source}-2026-02-01", make_tables(4))
    publisher.release("wide-2026-02-01", make_tables(4, hr_type=pa.int16()))
    publisher.release("too-wide-2026-02-01", make_tables(300, hr_type=pa.int16()))
    for source, season in [("mended", 2024), ("torn", 2024), ("torn", 2001)]:
        publisher.damage_pages(f"{source}-2026-02-01", "batting", season)

    with warnings.catch_warnings(record=True, action="always") as caught:
        loaded_df = loads.load_season_partitions(
            spark, publisher.write_tables(tmp_path)
        )
    totals_df = loaded_df.groupBy("source").agg(F.sum("b_hr"))
    assert_rows_equal(totals_df, [("healthy", 8), ("mended", 5), ("wide", 8)])
    assert_rows_equal(
        get_referenced_report(spark, caught).select("source", "kind", "reason"),
        [
            ("mended", "fallback", "pages"),
            ("too-wide", "failed", "value_range"),
            ("torn", "failed", "unavailable"),
            ("torn", "unavailable", "pages"),
        ],
    )

    canary_df = run_canary(
        publisher.mirror(spark), loads.CANARY_SEASON, loads.CANARY_FIGURE
    )
    failed_loads_df = canary_df.where("check_name = 'load' AND NOT ok").select(
        "source", "message"
    )
    assert_rows_equal(
        failed_loads_df, [("torn", "The published file fails verification: pages.")]
    )


def test_load_scans_file_table_once(spark, small_dir, tmp_path):
    mirror = Mirror.from_tables(spark, small_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    files_df = mirror.files.rows
    instrumented_mirror = replace(
        mirror, files=FileTable(files_df.mapInArrow(count_rows, files_df.schema))
    )
    assert (
        ReleaseClient(instrumented_mirror, str(tmp_path))
        .load("batting", [2023, 2024])
        .rows()
        .count()
        > 0
    )
    assert rows_read.value == files_df.count()


def test_pinned_load_rejects_and_reports_newer_fallback(spark):
    publisher = FakePublisher().release(
        "s-2026-01-01", {"batting": {2024: batting(2024, 1)}}
    )
    publisher.release(
        "s-2026-02-01", {"batting": {2024: batting(2024, 2)}}, cached=True
    )
    del publisher.files[publisher.entry("s-2026-01-01", "batting", 2024)["url"]]
    client = ReleaseClient(publisher.mirror(spark), admissible_only=True)
    load = client.load("batting", 2024, version="2026-01-01")
    assert load.rows().isEmpty()
    report_df = spark.read.parquet(load.report).select("kind", "reason")
    assert_rows_equal(report_df, [("failed", "unavailable"), ("refused", "missing")])


def test_box_scores_filter_by_game_id_and_list_available_seasons_on_error(
    spark, small_dir
):
    client = ReleaseClient(Mirror.from_tables(spark, small_dir))
    games = list(brute_force.load_team_box_scores(brute_force.Archive(small_dir)))
    source, gid = games[0][:2]
    box_score_df = build_team_box_scores(
        client, 2024, "ROV", source, game_id=gid, game_type="regular"
    )
    assert_rows_equal(
        box_score_df, [game for game in games if game[:2] == (source, gid)]
    )
    with pytest.raises(DataUnavailableError, match="for 1850, only for .*202"):
        build_team_box_scores(client, 1850, "ROV", source)
