"""Tests for table storage: round trips, reruns, and recovery from interrupted jobs."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pressbox import GameTables, SeasonStore
from pressbox.errors import (
    ConcurrentWriteError,
    DataUnavailableError,
    RequestError,
    SchemaMismatchError,
)
from pressbox.quality import quarantine
from pressbox.sources.folders import CommitLog
from pressbox.sources import journal
from pressbox.sources.journal import UpsertTable
from pressbox.sources.readers import read_raw_tables
from pressbox.sources.season_store import SeasonTable
from tests.support.frames import (
    assert_rows_equal,
    create_df,
    collect_sorted_rows,
    table,
)
from tests.support.stops import fail_before_write

LINES_SCHEMA = "season smallint, first string, second string"


def data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def test_stored_tables_round_trip(spark, tiny_dir, tmp_path):
    tables = read_raw_tables(spark, tiny_dir, ["plays", "game_info"])
    store = SeasonStore(spark, str(tmp_path))
    store.store(tables)
    assert store.tables() == ["game_info", "plays"]
    for name, df in tables.items():
        assert store.table(name).read().dtypes == df.dtypes
        assert_rows_equal(store.table(name).read(), collect_sorted_rows(df))


def test_rerun_overwrites_only_selected_seasons(spark, tmp_path):
    def make_tables(home_runs: int, *seasons: int):
        rows = [{"season": season, "b_hr": home_runs} for season in seasons]
        return {"batting": table(spark, "batting", rows)}

    store = SeasonStore(spark, str(tmp_path))
    store.store(make_tables(1, 2022, 2023, 2024))
    original_2022_dir = store.table("batting").season_folders()["2022"]
    store.store(make_tables(2, 2022, 2024), seasons=[2023, 2024])
    assert store.table("batting").season_folders()["2022"] == original_2022_dir
    assert len(store.table("batting").unused_folders()) == 2

    game_tables = GameTables(store)
    all_seasons_df = game_tables.batting(all_seasons=True, columns=["season", "b_hr"])
    assert_rows_equal(all_seasons_df, [(2022, 1), (2024, 2)])
    assert [path.split("/")[-2] for path in game_tables.batting(2024).inputFiles()] == [
        "season=2024"
    ]
    with pytest.raises(
        DataUnavailableError, match="no season 2023. It has: 2022, 2024"
    ):
        game_tables.batting([2023, 2024])


def test_schema_mismatch_in_any_table_prevents_all_writes(spark, tmp_path):
    mismatched_df = table(spark, "pitching", [{}]).withColumn("p_k", F.lit(1))
    tables = {"batting": table(spark, "batting", [{}]), "pitching": mismatched_df}
    with pytest.raises(SchemaMismatchError, match="p_k tinyint.*p_k int"):
        SeasonStore(spark, str(tmp_path)).store(tables)
    assert not data_files(tmp_path)


def test_rejects_rows_with_null_season(spark, tmp_path):
    season_table = SeasonTable(spark, str(tmp_path))
    for operation in (season_table.write, season_table.sync):
        with pytest.raises(RequestError, match="needs a year"):
            operation(create_df(spark, LINES_SCHEMA, [(None, "a", "b")]))
    assert not season_table.exists()


def test_season_accepts_full_smallint_range(spark, tmp_path):
    rows = [(-32768, "a", "b"), (0, "a", "b"), (32767, "a", "b")]
    season_table = SeasonTable(spark, str(tmp_path))
    season_table.sync(create_df(spark, LINES_SCHEMA, rows))
    assert_rows_equal(season_table.read(), rows)


def test_sync_rewrites_only_changed_seasons(spark, tmp_path):
    cases = {
        1: ([("a", "b"), ("c", None)], [("c", None), ("a", "b")], "kept"),
        2: ([("a", None)], [(None, "a")], "replaced"),
        3: ([("a|b", "c")], [("a", "b|c")], "replaced"),
        4: ([("a", None)], [("a", "<null>")], "replaced"),
        5: ([("a", "")] * 2 + [("b", "")], [("a", "")] + [("b", "")] * 2, "replaced"),
        6: ([("a", "b")], [], "dropped"),
        7: ([], [("a", "b")], "added"),
    }
    old_rows, new_rows = (
        [(s, *row) for s, case in cases.items() for row in case[i]] for i in (0, 1)
    )
    season_table = SeasonTable(spark, str(tmp_path))
    season_table.write(create_df(spark, LINES_SCHEMA, old_rows))
    files_before = data_files(tmp_path)

    report_df = season_table.sync(create_df(spark, LINES_SCHEMA, new_rows))
    assert_rows_equal(
        report_df,
        [(s, action, len(old), len(new)) for s, (old, new, action) in cases.items()],
    )
    assert_rows_equal(season_table.read(), new_rows)
    written_partitions = {
        path.parent.name for path in data_files(tmp_path) - files_before
    }
    assert written_partitions == {f"season={season}" for season in (2, 3, 4, 5, 7)}

    commit = season_table.log.latest()
    rerun_report_df = season_table.sync(
        create_df(spark, LINES_SCHEMA, new_rows).select("second", "season", "first")
    )
    assert_rows_equal(rerun_report_df.select("action"), [("kept",)] * 6)
    assert season_table.log.latest() == commit


def test_interrupted_sync_preserves_existing_data_and_can_be_retried(spark, tmp_path):
    old_rows = [(1, "old", ""), (2, "old", "")]
    new_rows = [(1, "new", ""), (3, "new", "")]
    season_table = SeasonTable(spark, str(tmp_path))
    season_table.write(create_df(spark, LINES_SCHEMA, old_rows))
    with fail_before_write("commits"):
        season_table.sync(create_df(spark, LINES_SCHEMA, new_rows))
    assert_rows_equal(season_table.read(), old_rows)
    season_table.sync(create_df(spark, LINES_SCHEMA, new_rows))
    assert_rows_equal(season_table.read(), new_rows)


def test_second_concurrent_writer_fails(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    for commit_number in range(11):
        base_commit = log.latest()
        assert base_commit.number == commit_number
        log.advance(base_commit, {"by": "first"})
    with pytest.raises(ConcurrentWriteError):
        log.advance(base_commit, {"by": "second"})
    assert log.latest().state == {"by": "first"}


def test_upsert_replaces_rows_skips_replayed_batches_and_compacts(spark, tmp_path):
    def make_df(*pairs: tuple):
        return create_df(spark, "value int, key string", pairs)

    upsert_table = UpsertTable(spark, str(tmp_path), make_df().schema, ["key"])
    assert_rows_equal(upsert_table.read(), [])
    upsert_table.upsert(make_df((1, "a"), (1, "b"), (1, None)), batch_id=0)
    upsert_table.upsert(make_df((None, "a")), batch_id=1)
    upsert_table.upsert(make_df((9, "a")), batch_id=1)
    upsert_table.upsert(make_df((3, None)), batch_id=2)
    assert_rows_equal(upsert_table.read(), [(None, "a"), (1, "b"), (3, None)])
    assert upsert_table.journal.unused_folders() == []


def test_journal_compacts_only_recent_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(journal, "FOLD_WIDTH", 2)
    upsert_table = UpsertTable(
        spark, str(tmp_path), create_df(spark, "key int, n int", []).schema, ["key"]
    )
    folders = []
    for batch_id in range(6):
        upsert_table.upsert(
            create_df(spark, "key int, n int", [(batch_id % 3, batch_id)]), batch_id
        )
        folders.append(upsert_table.journal.folders("rows"))
    assert (
        list(map(len, folders)) == [1, 1, 2, 1, 2, 2] and folders[3][0] == folders[5][0]
    )
    assert upsert_table.journal.read("rows").count() == 5
    assert_rows_equal(upsert_table.read(), [(0, 3), (1, 4), (2, 5)])


def test_quarantine_routes_each_batting_row_to_exactly_one_output(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(quarantine, "COPIES_PER_RUN", 2)
    rows_by_verdict = {
        "clean": {"b_pa": None, "b_ab": 4, "b_h": 0, "b_d": 1, "b_t": None},
        "rival_key": {"gid": "lost"},
        "unknown_game": {"gid": "lost", "b_k": -1},
        "negative": {"b_k": -1, "b_pa": 1, "b_ab": 2},
        "ab_over_pa": {"b_pa": 1, "b_ab": 2, "b_h": 3},
        "hits_over_ab": {"b_ab": 2, "b_h": 3},
        "extra_over_hits": {"b_h": 127, "b_d": 127, "b_t": 127, "b_hr": 127},
    }
    rows = [
        {"gid": "g", "id": verdict, **row} for verdict, row in rows_by_verdict.items()
    ]
    rows += [{**rows[1], "site": "elsewhere"}] + [rows[0]] * 5
    games_df = table(spark, "game_info", [{"gid": "g"}] * 2)
    clean_table = SeasonTable(spark, str(tmp_path / "clean"))
    quarantine_table = SeasonTable(spark, str(tmp_path / "others"), season_column=None)

    quarantine.quarantine_batting(
        table(spark, "batting", rows, team="A"), games_df, clean_table, quarantine_table
    )
    assert_rows_equal(
        clean_table.read(),
        collect_sorted_rows(table(spark, "batting", rows[:1], team="A")),
    )
    expected = [(name, name) for name in [*rows_by_verdict, "rival_key"][1:]] + [
        ("clean", "repeat")
    ] * 5
    assert_rows_equal(quarantine_table.read().select("id", "verdict"), expected)

    next_season_df = table(spark, "batting", rows[:1], team="A", season=2025)
    assert_rows_equal(
        quarantine.quarantine_batting(
            next_season_df, games_df, clean_table, quarantine_table
        ),
        [(2025, "clean", 1)],
    )
    with pytest.raises(SchemaMismatchError):
        quarantine.quarantine_batting(
            next_season_df.drop("b_k"), games_df, clean_table, quarantine_table
        )
