"""Lookup jobs that query the tables through their accessors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressbox.functions.baseball import POSTSEASON
from pressbox.operators.reshaping import union_labelled
from pressbox.sources.accessors import GameTables, RegisterTables

# The team that the predefined jobs filter on.
CLUB = "ROV"
LAST_DECADE = range(2015, 2025)


def _load_game_tables(spark: SparkSession, data_dir: str) -> GameTables:
    """Load the game tables, allowing requested seasons to be missing from ``data_dir``."""
    return GameTables.at(spark, data_dir, check_seasons=False)


def plays_for_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all of the team's 2024 regular-season plays, both batting and pitching."""
    columns = ["event", "gid", "pn", "batter", "pitcher", "hr"]
    return _load_game_tables(spark, data_dir).plays(2024, team=CLUB, columns=columns)


def plays_by_game_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up plays by ID for the first game of each season and game type, with four filters.

    Passing game IDs disables the regular-season default, but an explicit game type still applies.
    """
    game_tables = _load_game_tables(spark, data_dir)
    first_games = (
        game_tables.load("plays", all_seasons=True)
        .groupBy("season", "gametype")
        .agg(F.min("gid"))
    )
    variants = {
        "omitted": {},
        "all": {"game_type": None},
        "regular": {"game_type": "regular"},
        "worldseries": {"game_type": "worldseries"},
    }
    return game_tables.side_by_side(
        "plays",
        variants,
        columns=["gid", "pn", "event", "gametype", "season"],
        all_seasons=True,
        game_id=first_games.drop("season", "gametype"),
    )


def games_for_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team's home and away regular-season and World Series games in selected seasons."""
    return _load_game_tables(spark, data_dir).game_info(
        [1850, 2001, 2024, 2025],
        team=CLUB,
        game_type=["regular", "worldseries"],
        columns="gid date visteam hometeam vruns hruns attendance gametype season".split(),
    )


def team_game_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team's stat line for each regular-season game in 2023 and 2024."""
    columns = "gid team opp date inn1 inn9 lob mgr b_r b_h p_er d_e win season".split()
    return _load_game_tables(spark, data_dir).team_stats(
        [2023, 2024], team=CLUB, columns=columns
    )


def batting_game_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return estimated and official career game logs for players on the team's 2024 roster."""
    game_tables = _load_game_tables(spark, data_dir)
    return game_tables.batting(
        all_seasons=True,
        player_id=game_tables.all_players(2024, team=CLUB, columns=["id"]),
        game_type=None,
        stattype=["value", "official"],
        columns="id gid team stattype gametype date b_pa b_ab b_h b_hr season".split(),
    )


def pitching_game_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all postseason pitching lines from 2015 to 2024."""
    columns = (
        "gid id team gametype p_seq p_ipouts p_h p_er p_k wp lp save season".split()
    )
    game_tables = _load_game_tables(spark, data_dir)
    return game_tables.pitching(LAST_DECADE, game_type=POSTSEASON, columns=columns)


def fielding_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team's fielding lines, filtered by a mix of position numbers and abbreviations."""
    return _load_game_tables(spark, data_dir).fielding(
        all_seasons=True,
        team=CLUB,
        position=["ss", 2, "Cf", "1b", 6, 12],
        columns="gid id d_seq d_pos d_ifouts d_po d_a d_e season".split(),
    )


def roster_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team's rosters from 2020 to 2025 with names, handedness and games by position."""
    columns = "id last first bat throw g g_p g_c g_of first_g last_g season".split()
    return _load_game_tables(spark, data_dir).all_players(
        range(2020, 2026), team=CLUB, columns=columns
    )


def season_batting_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query season batting with scalar filters, list filters, an empty list and no filter."""
    register = RegisterTables.at(spark, data_dir)
    left_handers = register.people().where(F.col("bats") == "L").select("player_id")
    requests = {
        "scalar": {"seasons": 2024, "team_id": CLUB},
        "lists": {
            "seasons": [2001, 2023, 2024],
            "lg_id": ["EAS", "WES"],
            "player_id": left_handers,
        },
        "empty": {"seasons": 2024, "team_id": []},
        "none": {},
    }
    columns = "player_id year_id stint team_id lg_id ab h hr".split()
    return union_labelled(
        "request",
        {
            name: register.season_batting(columns=columns, **filters)
            for name, filters in requests.items()
        },
    )
