"""Tests for table accessor filters, defaults, request validation and pushdown."""

from __future__ import annotations

import numpy as np
import pytest

from pressbox import GameTables, RegisterTables
from pressbox.errors import (
    DataUnavailableError,
    RequestError,
    SchemaMismatchError,
    SkippedDataWarning,
)
from pressbox.plans import lookups, statistics
from pressbox.sources.readers import ReadResult, filter_by_seasons, read_raw_tables
from pressbox.sources.specs import DECLARED_TABLES, REGISTER_FILTERS, REGISTER_TABLES
from tests.support.frames import (
    assert_rows_equal,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    table,
)


class InMemoryReader:
    """Reader backed by DataFrames keyed by table name."""

    options = ()

    def __init__(self, **tables):
        self.tables = tables

    def read(self, request):
        df = self.tables[request.table]
        return ReadResult(
            filter_by_seasons(
                df, request.table, request.spec.season_column, request.seasons
            )
        )


@pytest.fixture(scope="module")
def games(spark) -> GameTables:
    game_info = [
        {"gid": "home", "visteam": "A", "hometeam": "ROV"},
        {"gid": "away", "visteam": "ROV", "season": 2023},
        {"gid": "both", "visteam": "ROV", "hometeam": "ROV"},
        {"gid": "other", "visteam": "rov", "hometeam": "R"},
        {"gid": "final", "visteam": "A", "gametype": "worldseries"},
        {"gid": "untyped", "visteam": "A", "gametype": None},
    ]
    fielding = [
        {"gid": str(position), "d_pos": position} for position in (2, 3, 6, None)
    ]
    fielding.append({"gid": "official", "d_pos": 6, "stattype": "official"})
    tables = {"game_info": game_info, "fielding": fielding}
    return GameTables(
        InMemoryReader(
            **{name: table(spark, name, rows) for name, rows in tables.items()}
        )
    )


def ids(df) -> str:
    return " ".join(gid for (gid,) in collect_sorted_rows(df.select("gid")))


@pytest.mark.parametrize(
    ("request_", "expected"),
    [
        ({}, "away both home other"),
        ({"game_type": None}, "away both final home other untyped"),
        ({"game_type": ["worldseries", "lcs"]}, "final"),
        ({"game_id": None, "team": "A"}, "home"),
        ({"game_id": ["home", "final", "untyped"]}, "final home untyped"),
        ({"game_id": ["home", "final", "untyped"], "game_type": "regular"}, "home"),
        ({"team": "ROV"}, "away both home"),
        ({"team": (name for name in ["R", "rov", None])}, "other"),
        ({"team": []}, ""),
        ({"seasons": "2023"}, "away"),
        ({"seasons": np.array([2023, 1850])}, "away"),
        ({"seasons": np.int16(2023)}, "away"),
        ({"seasons": range(0)}, ""),
    ],
)
def test_game_filters(games, request_, expected):
    assert ids(games.game_info(**request_)) == expected


@pytest.mark.parametrize(
    ("request_", "expected"),
    [
        ({}, "2 3 6 None"),
        ({"position": ["ss", "1B", 6, 12]}, "3 6"),
        ({"position": "SS", "stattype": None}, "6 official"),
        ({"stattype": "official"}, "official"),
    ],
)
def test_stat_filters(games, request_, expected):
    assert ids(games.fielding(2024, **request_)) == expected


def test_filter_values_can_be_a_dataframe(spark, games):
    filter_df = create_df(
        spark, "name string", [("ROV",), ("ROV",), (None,), ("final",)]
    )
    assert ids(games.game_info(team=filter_df)) == "away both home"
    assert ids(games.game_info(game_id=filter_df)) == "final"
    assert games.game_info(team=filter_df).columns == games.game_info().columns
    with pytest.raises(RequestError, match="one column"):
        games.game_info(team=games.game_info())


def test_load_applies_no_default_filters(games):
    assert games.load("game_info").count() == 6
    assert ids(games.load("fielding", position=6)) == "6 official"


def test_projection_keeps_requested_order_and_can_omit_filter_columns(games):
    df = games.game_info(2023, team="ROV", columns=("season", "gid"))
    assert df.columns == ["season", "gid"]
    assert_rows_equal(df, [(2023, "away")])


@pytest.mark.parametrize(
    ("accessor", "request_", "error", "words"),
    [
        ("plays", {"teem": "ROV"}, RequestError, "'team' was meant"),
        ("plays", {"version": "2025"}, RequestError, "Unknown filter"),
        (
            "all_players",
            {"game_type": "regular"},
            RequestError,
            "from: player_id, team",
        ),
        (
            "game_info",
            {"game_type": "world series"},
            RequestError,
            "'worldseries' was meant",
        ),
        ("fielding", {"position": "DH"}, RequestError, "Unknown position"),
        ("plays", {"columns": "gid"}, RequestError, "as a list"),
        ("plays", {"columns": ["gid", "gid"]}, RequestError, "more than once"),
        ("plays", {"seasons": 2024, "all_seasons": True}, RequestError, "not both"),
        ("plays", {"seasons": True}, TypeError, "whole number"),
        ("plays", {"seasons": 2024.0}, TypeError, "whole number"),
        ("plays", {"seasons": [2024, None]}, TypeError, "whole number"),
    ],
)
def test_invalid_requests_fail_before_reading(accessor, request_, error, words):
    with pytest.raises(error, match=words):
        getattr(GameTables(InMemoryReader()), accessor)(**request_)


def test_directory_reader_rejects_unknown_names_and_accidental_full_scans(
    spark, tiny_dir
):
    games = GameTables.at(spark, tiny_dir)
    with pytest.raises(RequestError, match="all_seasons"):
        games.plays(team="ROV")
    with pytest.raises(RequestError, match="'batter' was meant"):
        games.plays(2024, columns=["bater"])
    with pytest.raises(RequestError, match="'plays' was meant"):
        games.load("play")


def test_directory_reader_rejects_malformed_and_missing_seasons(spark, small_dir):
    games = GameTables.at(spark, small_dir)
    for seasons, missing in [
        ([2023, "2O24"], "2O24"),
        (1850, "1850"),
        (range(1, 3), "1, 2"),
    ]:
        with pytest.raises(
            DataUnavailableError, match=f"no season {missing}. It has: .*2023, 2024"
        ):
            games.batting(seasons)
    with pytest.warns(SkippedDataWarning, match="no season 2026"):
        assert not games.batting(range(2024, 2027)).isEmpty()
    with pytest.raises(RequestError, match="'2O24' is not"):
        games.game_info("2O24")
    assert games.game_info(1850).isEmpty()
    assert GameTables.at(spark, small_dir, check_seasons=False).batting(1850).isEmpty()


def test_register_never_reads_game_table_with_same_name(spark, tiny_dir):
    register = RegisterTables.at(spark, tiny_dir)
    assert (
        collect_sorted_rows(register.batting(2024))
        == collect_sorted_rows(register.season_batting(2024))
        != []
    )
    for accessor in (register.pitching, register.fielding):
        with pytest.raises(SchemaMismatchError, match="lacks player_id, year_id"):
            accessor()


@pytest.mark.parametrize("family", [GameTables, RegisterTables])
def test_every_table_has_a_documented_accessor(family):
    for name, spec in family.specs.items():
        assert ", ".join(spec.primary_key) in getattr(family, name).__doc__


@pytest.mark.parametrize("name", REGISTER_TABLES)
def test_register_tables_accept_only_declared_filters(spark, name):
    spec = REGISTER_TABLES[name]
    schema = f"{spec.season_column or 'n'} int, player_id string, team_id string, lg_id string"
    rows = [(1, "a", "a", "a"), (2, "a", "a", "a")]
    rows += [(1, None, "a", "a"), (1, "a", "b", "a"), (1, "a", "a", "A")]
    accessor = getattr(
        RegisterTables(InMemoryReader(**{name: create_df(spark, schema, rows)})), name
    )
    request = dict.fromkeys(spec.filters, "a") | (
        {"seasons": 1} if spec.season_column else {}
    )
    assert len(collect_sorted_rows(accessor(**request))) == len(rows) - len(request)
    for unsupported_filter in {"seasons", *REGISTER_FILTERS} - request.keys():
        with pytest.raises(RequestError):
            accessor(**{unsupported_filter: "1"})


def test_declared_schemas_match_sample_tables(spark, tiny_dir):
    for name, df in read_raw_tables(spark, tiny_dir, DECLARED_TABLES).items():
        assert df.schema == DECLARED_TABLES[name].schema


def test_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    plan = get_physical_plan(lookups.plays_for_team(spark, tiny_dir))
    assert "EqualTo(season,2024)" in plan and "EqualTo(gametype,regular)" in plan
    assert "Or(EqualTo(batteam,ROV),EqualTo(pitteam,ROV))" in plan
    assert "Exchange" not in plan

    plan = get_physical_plan(statistics.top_home_run_hitters(spark, tiny_dir))
    assert (
        "ReadSchema: struct<batter:string,hr:tinyint,gametype:string,season:smallint>"
        in plan
    )
    assert "In(season" in plan and "TakeOrderedAndProject" in plan
