"""Tests for statistics and data quality checks on inputs small enough to verify by hand."""

from __future__ import annotations

from datetime import date, timedelta

from pressbox.analytics import (
    batting,
    pitch_counts,
    pitching,
    run_values,
    streaks,
    teams,
)
from pressbox.analytics.win_values import win_chances_added
from pressbox.quality import continuity, keys, profiling, reconciliation
from tests.support.frames import (
    assert_rows_equal,
    create_df,
    collect_sorted_rows,
    table,
)


def make_date(day_offset: int) -> date:
    return date(2024, 5, 1) + timedelta(days=day_offset)


def create_game_plays_df(spark, plays: list[dict], **defaults):
    numbered_plays = [{"pn": pn, **play} for pn, play in enumerate(plays, start=1)]
    return table(
        spark,
        "plays",
        numbered_plays,
        **{"gid": "g", "inning": 1, "top_bot": 0, **defaults},
    )


def test_hitting_streaks_across_and_within_days(spark):
    # Each log has one token per day and one character per game: H = hit, 0 = hitless, - = no at-bat.
    stats_by_code = {
        "H": {"b_ab": 1, "b_h": 1},
        "0": {"b_ab": 1, "b_h": 0},
        "-": {"b_ab": 0, "b_h": 0},
    }
    game_logs = {
        "across": "0H H-H HH0H",
        "within": "H H0HHH0H H",
        "tied": "HH 0 HH",
        "never": "0 -",
    }
    rows = [
        {
            "id": player_id,
            "gid": f"{9 - day}{game}",
            "date": make_date(day),
            **stats_by_code[code],
        }
        for player_id, log in game_logs.items()
        for day, codes in enumerate(log.split())
        for game, code in enumerate(codes)
    ]
    expected = [
        ("across", 2024, 5, "91", "71"),
        ("within", 2024, 3, "82", "84"),
        ("tied", 2024, 2, "90", "91"),
    ]
    assert_rows_equal(
        streaks.longest_hitting_streaks(table(spark, "batting", rows * 2)), expected
    )


def test_workload_windows_include_bounds_and_exclude_current_day(spark):
    outings = [("a", 0, 10), ("b", 23, 20), ("c", 30, 1), ("d", 30, 2), ("e", 31, None)]
    rows = [
        {"gid": gid, "date": make_date(day), "p_bfp": faced}
        for gid, day, faced in outings
    ]
    result_df = pitching.rolling_workloads(table(spark, "pitching", rows * 2, id="p"))
    expected = [("a", None, 0, 0), ("b", 23, 0, 10), ("c", 7, 20, 30), ("d", 7, 20, 30)]
    assert_rows_equal(
        result_df.drop("id", "game_date", "faced"), [*expected, ("e", 1, 3, 23)]
    )


def test_detects_no_hitters_and_perfect_games(spark):
    last_batter_overrides = {
        "perfect": {},
        "walked": {"b_pa": 4, "b_w": 1},
        "hit": {"b_h": 1},
        "unknown": {"b_h": None},
        "rained_out": {"b_pa": 2},
    }
    batting_rows = [
        {"gid": gid, "id": str(slot), **(overrides if slot == 9 else {})}
        for gid, overrides in last_batter_overrides.items()
        for slot in range(1, 10)
    ]
    appearances = [
        ("H", "ace", 1),
        ("H", "closer", 2),
        ("H", "closer", 2),
        ("V", "a loser", 1),
    ]
    pitching_rows = [
        {"team": team, "id": name, "p_seq": seq} for team, name, seq in appearances
    ]
    result_df = pitching.no_hitters(
        table(spark, "batting", batting_rows * 2, team="V", b_pa=3, b_h=0),
        table(spark, "pitching", pitching_rows, gid="perfect"),
    )
    expected = [
        ("perfect", "V", 27, 0, True, 2, "ace"),
        ("walked", "V", 28, 1, False, 0, None),
    ]
    assert_rows_equal(result_df, expected)


def test_official_record_overrides_stats_per_column(spark):
    rows = [
        {"gid": "a", "b_h": 2, "b_hr": 1},
        {"gid": "a", "stattype": "official", "b_h": 3},
        {"gid": "b", "b_h": 1, "b_hr": 1},
        {"gid": "b", "stattype": "upper", "b_h": 9},
    ]
    result_df = batting.official_totals(
        table(spark, "batting", rows * 2, id="p", team="A")
    )
    assert_rows_equal(result_df, [("p", 2024, 1, 3, 2, 4, 2)])


def test_computes_run_expectancy_and_runs_added_per_batter(spark):
    plays = [
        {"batter": "a", "outs_pre": 0, "outs_post": 0, "br1_post": "a"},
        {"batter": "b", "outs_pre": 0, "outs_post": 0, "br1_pre": "a", "runs": 2},
        {"batter": "c", "outs_pre": 0, "outs_post": 3},
        {"batter": "d", "outs_pre": 0, "outs_post": 0, "runs": 1, "inning": 9},
    ]
    plays = create_game_plays_df(spark, plays, pa=1, batteam="A")
    expected = [(2024, 0, 0, 2, 1.0, 0.5), (2024, 0, 1, 1, 2.0, 1.0)]
    assert_rows_equal(run_values.run_expectancy(plays.union(plays)), expected)
    expected_runs_added = [
        ("a", 2024, 1, 1.0),
        ("b", 2024, 1, 1.0),
        ("c", 2024, 1, -1.0),
    ]
    assert_rows_equal(run_values.runs_added(plays), expected_runs_added)
    expected_markov = [("A", 0, 0, 3, (1 + 2 + 1 / 3) / 3), ("A", 0, 1, 1, 2 + 1 / 3)]
    assert_rows_equal(run_values.markov_expectancy(plays, steps=2), expected_markov)


def test_computes_win_probability_added(spark):
    situation = {"pn": 1, "pa": 1, "inning": 9, "vis_home": 1, "outs_pre": 2}
    last_plays = [
        {"gid": gid, "batter": gid, "score_v": 1, "score_h": 0} for gid in "abcd"
    ]
    final_scores = [
        {"gid": gid, "vruns": 1, "hruns": 2 * (gid == "a")} for gid in "abcd"
    ]
    result_df = win_chances_added(
        table(spark, "plays", last_plays, **situation),
        table(spark, "game_info", final_scores),
    )
    assert_rows_equal(
        result_df.select("batter", "wpa"),
        [("a", 0.75), *((name, -0.25) for name in "bcd")],
    )


def test_very_long_pitch_sequence_is_fully_parsed(spark):
    plays_df = create_game_plays_df(
        spark, [{"pitches": "B1C>.s*S" + "F" * 50_000 + "BBBBX", "hr": 1}], pa=1
    )
    result_df = pitch_counts.outcomes_by_count(plays_df).select(
        "balls", "strikes", "n_pitches", "swings"
    )
    expected = [
        (0, 0, 1, 0),
        (1, 0, 1, 0),
        (1, 1, 1, 1),
        (1, 2, 50_001, 50_000),
        (2, 2, 1, 0),
    ]
    assert_rows_equal(result_df, [*expected, (3, 2, 3, 1)])


def test_park_factor_window_uses_calendar_years(spark):
    games = [(2020, "A", "B", 100), (2022, "B", "A", 4), (2023, "A", "B", 6)]
    rows = [
        {
            "gid": str(season),
            "season": season,
            "hometeam": home,
            "visteam": away,
            "hruns": runs,
        }
        for season, home, away, runs in games
    ]
    result_df = teams.home_scoring_factors(table(spark, "game_info", rows, vruns=0))
    assert_rows_equal(
        result_df,
        [("A", 2020, 1, 0, None), ("B", 2022, 1, 1, 0.04), ("A", 2023, 1, 1, 1.5)],
    )


def test_detects_each_continuity_violation_type(spark):
    plays = [
        {"outs_pre": 0, "outs_post": 1, "br1_post": "a", "runs": 1},
        {"outs_pre": 2, "outs_post": 3},
        {"outs_pre": 0, "top_bot": 1, "br2_pre": "placed"},
        {"pn": 9, "outs_pre": 2},
    ]
    result_df = continuity.find_continuity_violations(
        create_game_plays_df(spark, plays, score_v=127, score_h=127, runs=0)
    )
    assert_rows_equal(
        result_df.drop("gid"), [(2, "outs"), (2, "runners"), (2, "score"), (9, "gap")]
    )


def test_line_score_reconciliation_handles_irregular_inning_values(spark):
    line_scores = [
        {"team": "V", "inn1": " 1", "inn2": "x", "inn3": "", "inn28": "002"},
        {"team": "H", "inn1": "(10)", "inn2": "4"},
        {"team": "neither", "inn1": "0"},
    ]
    games = [{"visteam": "V", "hometeam": "H", "vruns": 3, "hruns": 4}]
    result_df = reconciliation.reconcile_line_scores(
        table(spark, "team_stats", line_scores * 2, gid="g"),
        table(spark, "game_info", games * 2, gid="g"),
    )
    assert_rows_equal(
        result_df.drop("gid"), [("H", 1, 4, 1, 4), ("neither", 1, 0, 0, None)]
    )


def test_key_violations_distinguish_duplicates_from_conflicts(spark):
    rows = [
        ("a", 1, 0),
        ("b", 1, 0),
        ("b", 1, 0),
        ("c", 1, 0),
        ("c", 1, None),
        ("d", None, 0),
    ]
    result_df = keys.find_key_violations(
        create_df(spark, "k string, n int, value int", rows), ["k", "n"]
    )
    assert_rows_equal(
        result_df,
        [("b|1", 2, 1, False), ("c|1", 2, 2, False), ("d|<null>", 1, 1, True)],
    )


def test_fingerprint_depends_only_on_rows_in_its_season(spark):
    def collect_fingerprints(rows: list[tuple]) -> list[tuple]:
        return collect_sorted_rows(
            profiling.compute_fingerprints(
                create_df(spark, "season int, name string", rows)
            )
        )

    first = collect_fingerprints([(1, "a"), (1, "b"), (2, "a")])
    second = collect_fingerprints([(2, "A"), (1, "b"), (1, "a")])
    assert first[0] == second[0] and first[1] != second[1]
