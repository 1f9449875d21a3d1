"""Tests for parsing event notation and validating it against a play's columns."""

from __future__ import annotations

from pyspark.sql import functions as F

from pressbox.analytics.notation import with_parsed_event
from pressbox.plans.checks import parse_event_notation
from pressbox.quality.events import validate_events
from tests.support.frames import (
    assert_rows_equal,
    create_df,
    run_query,
    collect_sorted_rows,
    table,
)

# Notation, outcome, fielders, advances, runs and outs.
PARSE_CASES = [
    ("S8/G.2-H;1-3", "single", "8", "2-H;1-3;B-1", 1, 0),
    ("S7/L.2XH(72);B-2", "single", "7", "2XH;B-2", 0, 1),
    ("S9.1X3(9E5)", "single", "9", "1-3;B-1", 0, 0),
    ("DGR/L9LS.2-H", "double", None, "2-H;B-2", 1, 0),
    ("T9/F#", "triple", "9", "B-3", 0, 0),
    ("HR/F7.3-H;1-H(UR) ", "home_run", None, "3-H;1-H;B-H", 3, 0),
    ("K", "strikeout", "2", "BX1", 0, 1),
    ("K23", "strikeout", "23", "BX1", 0, 1),
    ("K+WP.B-1", "strikeout", "2", "B-1", 0, 0),
    ("K+CS2(26)/DP", "strikeout", "2", "1X2;BX1", 0, 2),
    ("W+SB3", "walk", None, "2-3;B-1", 0, 0),
    ("IW.1-2", "intentional_walk", None, "1-2;B-1", 0, 0),
    ("HP", "hit_by_pitch", None, "B-1", 0, 0),
    ("C/E2.1-2", "interference", None, "1-2;B-1", 0, 0),
    ("E6/G.3-H", "error", "6", "3-H;B-1", 1, 0),
    ("8!/SF.3-H", "out", "8", "3-H;BX1", 1, 1),
    ("64(1)3/GDP", "out", "643", "1X2;BX1", 0, 2),
    ("1(B)16(2)63(1)/LTP", "out", "11663", "2X3;1X2;BX1", 0, 3),
    ("54(1)/FO/G.2-3", "fielders_choice", "54", "2-3;1X2;B-1", 0, 1),
    ("FC5/G.3XH(52)", "fielders_choice", "5", "3XH;B-1", 0, 1),
    ("SBH;SB2", "stolen_base", None, "3-H;1-2", 1, 0),
    ("SB2.1-3(E2/TH)", "stolen_base", None, "1-3", 0, 0),
    ("CS2(2E4)", "caught_stealing", "24", "1-2", 0, 0),
    ("POCS2(136)", "caught_stealing", "136", "1X2", 0, 1),
    ("PO1(13)", "pickoff", "13", "1X1", 0, 1),
    ("PO1(E1/TH).1-2", "pickoff", "1", "1-2", 0, 0),
    ("BK.3-H", "balk", None, "3-H", 1, 0),
    ("NP", "no_play", None, "", 0, 0),
    ("rain delay", "unreadable", None, None, None, None),
    ("", "unreadable", None, None, None, None),
    ("(" * 5000, "unreadable", None, None, None, None),
    (None, None, None, None, None, None),
]


def test_parses_event_notation(spark):
    events = create_df(spark, "event string", [case[:1] for case in PARSE_CASES])
    parsed = with_parsed_event(events).select(
        "event",
        "outcome",
        "fielders",
        F.array_join("advances", ";"),
        "runs_scored",
        "outs_made",
    )
    assert_rows_equal(parsed, PARSE_CASES)


def test_reports_mismatched_columns(spark):
    valid_play = {
        **{
            "gid": "g",
            "event": "S8.2-H",
            "batter": "b",
            "br2_pre": "r",
            "br1_post": "b",
        },
        **{
            "pa": 1,
            "ab": 1,
            "single": 1,
            "hr": 0,
            "runs": 1,
            "outs_pre": 1,
            "outs_post": 1,
        },
    }
    cases = [
        ({}, ""),
        ({"single": None, "runs": None}, ""),
        ({"single": 0, "hr": 1}, "single,hr"),
        ({"runs": 0, "outs_post": 2}, "runs,outs"),
        ({"br1_post": None}, "runners"),
        ({"event": "?"}, None),
        ({"event": None}, None),
    ]
    plays = table(
        spark,
        "plays",
        [{"pn": pn, **row} for pn, (row, _) in enumerate(cases)],
        **valid_play,
    )
    result = validate_events(plays).select("pn", "disagreements")
    assert_rows_equal(
        result, [(pn, mismatches) for pn, (_, mismatches) in enumerate(cases)]
    )


def test_all_sample_events_parse_and_nearly_all_match_their_columns(spark, small_dir):
    [(n_plays, n_parsed, n_matching)] = collect_sorted_rows(
        parse_event_notation(spark, small_dir).agg(
            F.count("*"),
            F.count("disagreements"),
            F.count_if(F.col("disagreements") == ""),
        )
    )
    assert [(n_plays, n_parsed)] == run_query(
        small_dir, "SELECT count(*), count(event) FROM plays"
    )
    assert n_matching > 0.995 * n_parsed
