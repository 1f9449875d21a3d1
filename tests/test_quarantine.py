"""Tests for batting row validation, which shuffles only potentially invalid rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from pressbox.operators import joins
from pressbox.quality import quarantine
from pressbox.workspace import materialize
from tests.support.frames import assert_rows_equal, table


def get_verdicts(spark, rows: list[dict]):
    batting = table(spark, "batting", rows, gid="g", team="A")
    games = table(spark, "game_info", [{"gid": "g"}] * 2)
    return quarantine.classify_batting_rows(batting, games).select("id", "verdict")


def test_only_suspect_rows_are_compared_on_all_columns(
    spark, monkeypatch, no_broadcasts
):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialized := materialize(df))
        return materialized

    monkeypatch.setattr(quarantine, "materialize", materialize_spy)
    valid_ids = [str(n) for n in range(50)]
    result = get_verdicts(
        spark,
        [{"id": player_id} for player_id in [*valid_ids, "0"]]
        + [{"id": "x", "gid": "h"}],
    )
    assert_rows_equal(
        result,
        [(n, "clean") for n in valid_ids] + [("0", "repeat"), ("x", "unknown_game")],
    )
    [full_rows_df] = (df for df in materialized_dfs if "b_hr" in df.columns)
    assert_rows_equal(full_rows_df.select("id"), [("0",), ("x",)])


def test_hash_collisions_and_bloom_filter_false_positives_do_not_change_verdicts(
    spark, monkeypatch
):
    xxhash64 = F.xxhash64
    monkeypatch.setattr(F, "xxhash64", lambda *columns: xxhash64(*columns) % 50)
    monkeypatch.setattr(joins, "SIEVE_WORDS", 1)
    orphan_rows = [{"id": "lost", "gid": str(n)} for n in range(500)]
    rows = [{"id": str(n)} for n in range(20)] + [
        {"id": "r"},
        {"id": "r", "season": 2023},
    ]
    expected = [(str(n), "clean") for n in range(20)] + [("r", "rival_key")] * 2
    assert_rows_equal(
        get_verdicts(spark, rows + orphan_rows),
        expected + [("lost", "unknown_game")] * 500,
    )


def test_null_keys_can_be_duplicates_but_not_key_conflicts_or_orphans(spark):
    rows = [{"id": None}] * 2 + [{"id": None, "b_k": -1}, {"id": "a", "gid": None}]
    rows += [{"id": ""}, {"id": "", "site": ""}, {"id": "b", "gid": ""}]
    expected = [(None, "clean"), (None, "repeat"), (None, "negative"), ("a", "clean")]
    expected += [("", "rival_key"), ("", "rival_key"), ("b", "unknown_game")]
    assert_rows_equal(get_verdicts(spark, rows), expected)


def test_empty_input_returns_no_verdicts(spark):
    assert_rows_equal(get_verdicts(spark, []), [])
