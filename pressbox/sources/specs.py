"""Static table metadata: primary key, season column, partitioning and supported filters."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import StructType

from pressbox.sources import schemas


@dataclass(frozen=True, eq=False)
class TableSpec:
    """Metadata for one table.

    ``filters`` maps each keyword argument of the table's accessor to the columns it filters on; a
    row matches if any of them does. A ``split`` table is published and stored in season partitions.
    ``schema`` is None if the columns are declared only in a release's manifest.
    """

    name: str
    primary_key: tuple[str, ...]
    season_column: str | None = "season"
    filters: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    split: bool = False
    schema: StructType | None = None


def _index_by_name(*specs: TableSpec) -> dict[str, TableSpec]:
    return {spec.name: spec for spec in specs}


def _game_table_spec(
    name: str, key: str, schema: StructType, split: bool, **filters: tuple[str, ...]
) -> TableSpec:
    return TableSpec(name, tuple(key.split()), "season", filters, split, schema)


_GAME_FILTERS = {"game_id": ("gid",), "game_type": ("gametype",)}
_TEAM_LINE_FILTERS = {"team": ("team",), **_GAME_FILTERS, "stattype": ("stattype",)}
_PLAYER_LINE_FILTERS = {"player_id": ("id",), **_TEAM_LINE_FILTERS}

GAME_TABLES = _index_by_name(
    _game_table_spec(
        "plays",
        "gid pn",
        schemas.PLAYS,
        True,
        team=("batteam", "pitteam"),
        **_GAME_FILTERS,
    ),
    _game_table_spec(
        "batting", "gid id team stattype", schemas.BATTING, True, **_PLAYER_LINE_FILTERS
    ),
    _game_table_spec(
        "pitching",
        "gid id team stattype",
        schemas.PITCHING,
        True,
        **_PLAYER_LINE_FILTERS,
    ),
    _game_table_spec(
        "fielding",
        "gid id team d_seq d_pos stattype",
        schemas.FIELDING,
        True,
        **_PLAYER_LINE_FILTERS,
        position=("d_pos",),
    ),
    _game_table_spec(
        "team_stats",
        "gid team stattype",
        schemas.TEAM_STATS,
        True,
        **_TEAM_LINE_FILTERS,
    ),
    _game_table_spec(
        "game_info",
        "gid",
        schemas.GAME_INFO,
        False,
        team=("visteam", "hometeam"),
        **_GAME_FILTERS,
    ),
    _game_table_spec(
        "all_players",
        "id team season",
        schemas.ALL_PLAYERS,
        False,
        player_id=("id",),
        team=("team",),
    ),
)
PARTITIONED_TABLES = tuple(name for name, spec in GAME_TABLES.items() if spec.split)

# A season-level table supports each of these filters if it has a column with the same name.
REGISTER_FILTERS = ("player_id", "team_id", "lg_id")


def _register_table_spec(
    name: str,
    key: str,
    filters: tuple[str, ...] = (),
    season_column: str | None = "year_id",
    schema: StructType | None = None,
) -> TableSpec:
    filter_columns = {column: (column,) for column in filters}
    return TableSpec(
        name, tuple(key.split()), season_column, filter_columns, schema=schema
    )


_PLAYER_FILTERS = ("player_id",)
_PLAYER_LEAGUE_FILTERS = ("player_id", "lg_id")
_TEAM_LEAGUE_FILTERS = ("team_id", "lg_id")

# The season-level tables with their published primary keys.
REGISTER_TABLES = _index_by_name(
    _register_table_spec(
        "allstar_full",
        "player_id year_id game_num game_id team_id lg_id",
        REGISTER_FILTERS,
    ),
    _register_table_spec("appearances", "year_id team_id player_id", REGISTER_FILTERS),
    _register_table_spec(
        "awards_managers", "year_id award_id lg_id player_id", _PLAYER_LEAGUE_FILTERS
    ),
    _register_table_spec(
        "awards_players",
        "year_id award_id lg_id player_id notes",
        _PLAYER_LEAGUE_FILTERS,
    ),
    _register_table_spec(
        "awards_share_managers",
        "award_id year_id lg_id player_id",
        _PLAYER_LEAGUE_FILTERS,
    ),
    _register_table_spec(
        "awards_share_players",
        "award_id year_id lg_id player_id",
        _PLAYER_LEAGUE_FILTERS,
    ),
    _register_table_spec("batting", "player_id year_id stint", REGISTER_FILTERS),
    _register_table_spec("batting_post", "year_id round player_id", REGISTER_FILTERS),
    _register_table_spec(
        "college_playing", "player_id school_id year_id", _PLAYER_FILTERS
    ),
    _register_table_spec("fielding", "player_id year_id stint pos", REGISTER_FILTERS),
    _register_table_spec("fielding_of", "player_id year_id stint", _PLAYER_FILTERS),
    _register_table_spec(
        "fielding_of_split", "player_id year_id stint pos", REGISTER_FILTERS
    ),
    _register_table_spec(
        "fielding_post", "player_id year_id round pos", REGISTER_FILTERS
    ),
    _register_table_spec(
        "hall_of_fame", "player_id year_id voted_by category", _PLAYER_FILTERS
    ),
    _register_table_spec(
        "home_games", "year_key league_key team_key park_key", season_column="year_key"
    ),
    _register_table_spec("managers", "year_id team_id inseason", REGISTER_FILTERS),
    _register_table_spec(
        "managers_half", "player_id year_id team_id half", REGISTER_FILTERS
    ),
    _register_table_spec("parks", "id", season_column=None),
    _register_table_spec(
        "people",
        "player_id",
        _PLAYER_FILTERS,
        season_column=None,
        schema=schemas.PEOPLE,
    ),
    _register_table_spec("pitching", "player_id year_id stint", REGISTER_FILTERS),
    _register_table_spec("pitching_post", "player_id year_id round", REGISTER_FILTERS),
    _register_table_spec("salaries", "year_id team_id player_id", REGISTER_FILTERS),
    _register_table_spec("schools", "school_id", season_column=None),
    _register_table_spec(
        "season_batting",
        "player_id year_id stint",
        REGISTER_FILTERS,
        schema=schemas.SEASON_BATTING,
    ),
    _register_table_spec("series_post", "year_id round"),
    _register_table_spec("teams", "year_id team_id", _TEAM_LEAGUE_FILTERS),
    _register_table_spec("teams_franchises", "franch_id", season_column=None),
    _register_table_spec("teams_half", "year_id team_id half", _TEAM_LEAGUE_FILTERS),
)

# Tables whose schemas are declared in this package. The season-level batting table is named
# season_batting to avoid a collision with the per-game batting table.
DECLARED_TABLES = _index_by_name(
    *GAME_TABLES.values(), REGISTER_TABLES["people"], REGISTER_TABLES["season_batting"]
)
