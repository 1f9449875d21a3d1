"""Compare streaming and batch results under out-of-order files, duplicate delivery and restarts."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from pressbox.plans import streams
from pressbox.plans.sql import get_equivalent_sql
from pressbox.releases.pointers import get_listed_releases
from pressbox.sources import schemas
from pressbox.sources.mirror import pointers_to_polls
from pressbox.streaming import games
from pressbox.streaming.ingest import IngestStore
from pressbox.streaming.jobs import STATE_STORE_DEFAULTS, read_parquet_stream
from pressbox.streaming.pointers import build_pointer_state_job
from tests.support import brute_force
from tests.support.frames import (
    assert_rows_equal,
    create_df,
    get_physical_plan,
    run_query,
    collect_sorted_rows,
    table,
)
from tests.support.publisher import FakePublisher, batting
from tests.support.reads import reads_below
from tests.support.stops import fail_after_write, fail_before_write

# Maps each job to its input table and the commit directory that it writes last.
STREAMS = {
    "refresh_pointers_stream": ("pointer_polls", "sources/commits"),
    "incremental_ingest_stream": ("manifests", "store/commits"),
    "stream_player_totals": ("batting", "totals/commits"),
    "stream_game_scoreboard": ("plays", "games/commits"),
    "stream_weekly_team_totals": ("team_stats", "weeks/commits"),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_resumes_without_data_loss_or_double_counting(
    spark, messy_dir, tmp_path, name
):
    input_table, commit_dir = STREAMS[name]
    data_dir = tmp_path / "data"
    landing_dir = data_dir / f"{input_table}.parquet"
    landing_dir.mkdir(parents=True)
    for table_path in Path(messy_dir).iterdir():
        if table_path.name != landing_dir.name:
            (data_dir / table_path.name).symlink_to(table_path)

    def deliver_and_run(*parts: int):
        for part in parts:
            target_path = landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet"
            shutil.copy(
                f"{messy_dir}/{landing_dir.name}/part-{part}.parquet", target_path
            )
        return getattr(streams, name)(spark, str(data_dir), str(tmp_path / "out"))

    with fail_after_write(commit_dir):
        deliver_and_run(2)
    with fail_before_write(commit_dir):
        deliver_and_run(0)
    result_df = deliver_and_run(1, 2)

    if name in get_equivalent_sql():
        assert_rows_equal(result_df, run_query(messy_dir, get_equivalent_sql()[name]))
    else:
        assert_rows_equal(
            result_df, getattr(brute_force, name)(brute_force.Archive(messy_dir))
        )


def test_running_stream_starts_empty_and_processes_new_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    batting_stream = read_parquet_stream(spark, str(landing_dir), schemas.BATTING)
    job = games.build_player_totals_job(batting_stream, str(tmp_path / "out"))
    query = job.follow("100 milliseconds")
    try:
        query.processAllAvailable()
        assert_rows_equal(job.result(), [])
        table(spark, "batting", [{"id": "a", "b_h": 2}]).write.mode("append").parquet(
            str(landing_dir)
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(job.result(), [("a", 2024, 1, 0, 2, 0, None)])
    assert not any(spark.conf.get(name, None) for name in STATE_STORE_DEFAULTS)


def test_stored_pointers_yield_same_releases_as_poll_log(spark, messy_dir, tmp_path):
    path = f"{messy_dir}/pointer_polls.parquet"
    polls_stream = read_parquet_stream(
        spark, path, schemas.POINTER_POLLS, files_per_batch=1
    )
    stored_polls_df = pointers_to_polls(
        build_pointer_state_job(polls_stream, str(tmp_path)).catch_up()
    )
    assert_rows_equal(
        get_listed_releases(stored_polls_df),
        run_query(messy_dir, get_equivalent_sql()["catalog_releases"]),
    )


def test_ingest_stores_each_valid_version_once_and_records_rejections(spark, tmp_path):
    publisher = FakePublisher()
    for month, home_runs in enumerate([1, 2, 3, 4, 5, 6], start=1):
        seasons = {
            2023: batting(2023, 9, 9),
            2024: batting(2024, home_runs),
            2025: batting(2025),
        }
        release_options = {
            "withdrawn": month == 5,
            "schema_version": 2 if month == 6 else 1,
        }
        publisher.release(
            f"s-2026-0{month}-01", {"batting": seasons}, **release_options
        )
    publisher.files[publisher.entry("s-2026-04-01", "batting", 2024)["url"]] = b""
    manifests = [
        *publisher.rows()["manifests"],
        ("s-2026-07-01", "s", False, '{"tables": {'),
    ]
    mirror = publisher.mirror(spark)
    store = IngestStore(spark, str(tmp_path / "out"))
    landing_dir = str(tmp_path / "landing")

    def ingest_months(*months: int):
        manifests_df = create_df(
            spark, schemas.MANIFESTS, [manifests[month - 1] for month in months]
        )
        manifests_df.write.mode("append").parquet(landing_dir)
        stream = read_parquet_stream(spark, landing_dir, schemas.MANIFESTS)
        return store.job(stream, mirror.polls, mirror.files).catch_up()

    ingest_months(2)
    summary_df = ingest_months(1, 2, 3, 3, 4, 5, 6, 7).select(
        "season_key", "tag", "n_rows", "n_versions"
    )
    expected = [("2023", "04", 2, 1), ("2024", "03", 1, 3), ("2025", "04", 0, 1)]
    assert_rows_equal(
        summary_df,
        [(key, f"s-2026-{month}-01", *rest) for key, month, *rest in expected],
    )
    assert_rows_equal(
        store.rejected().select("tag", "season_key", "reason"),
        [
            ("s-2026-04-01", "2024", "checksum"),
            ("s-2026-05-01", None, "withdrawn"),
            ("s-2026-06-01", None, "unsupported"),
            ("s-2026-07-01", None, "unreadable_manifest"),
        ],
    )
    assert len(list(tmp_path.glob("out/rows/**/*.parquet"))) == 4
    [(superseded_path,)] = store.compact().collect()
    assert superseded_path.endswith(
        publisher.entry("s-2026-02-01", "batting", 2024)["sha256"]
    )
    batting_df = store.rows("batting").select("source", "season_key", "b_hr")
    assert batting_df.dtypes[-1] == ("b_hr", "tinyint")
    assert_rows_equal(
        batting_df, [("s", "2023", 9), ("s", "2023", 9), ("s", "2024", 3)]
    )

    season_df = batting_df.where("season_key = '2023'")
    assert "PartitionFilters" in get_physical_plan(season_df)
    with reads_below(tmp_path / "out/rows", "*.parquet") as read_paths:
        assert season_df.count() == store.rows("batting", 2023).count() == 2
    assert ["_season=2023" in path for path in read_paths] == [True]


def test_ingest_applies_withdrawals_and_skips_files_with_corrupt_pages(spark, tmp_path):
    publisher = FakePublisher().release("é b+%-2026-01-01", {"whole": batting(2024, 7)})
    tags = [f"s-2026-0{month}-01" for month in (1, 2, 3, 4)]
    for home_runs, tag in enumerate(tags):
        publisher.release(tag, {"batting": {2024: batting(2024, home_runs)}})
    publisher.damage_pages(tags[3], "batting", 2024)
    landing_dir = str(tmp_path / "landing")
    publisher.mirror(spark).manifests.write.parquet(landing_dir)
    store = IngestStore(spark, str(tmp_path / "out"))

    def run_ingest(target_store: IngestStore) -> list[tuple]:
        mirror = publisher.mirror(spark)
        stream = read_parquet_stream(spark, landing_dir, schemas.MANIFESTS)
        return collect_sorted_rows(
            target_store.job(stream, mirror.polls, mirror.files).catch_up()
        )

    assert run_ingest(store)[0][3] == tags[2]
    assert_rows_equal(
        store.rows("whole").select("source", "season_key", "b_hr"), [("é b+%", "", 7)]
    )

    publisher.pointers["s"]["releases"][2]["withdrawn"] = True
    del publisher.files[publisher.entry(tags[1], "batting", 2024)["url"]]
    assert run_ingest(store) == run_ingest(IngestStore(spark, str(tmp_path / "fresh")))
    assert_rows_equal(store.rows("batting").select("b_hr"), [(0,)])
    expected_rejections = zip(tags[1:], ["missing", "withdrawn", "pages"])
    assert_rows_equal(store.rejected().select("tag", "reason"), expected_rejections)
