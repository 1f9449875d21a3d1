"""Per-table accessors, with filters and defaults that keep aggregates correct.

>>> games = GameTables.at(spark, "/data/baseball")
>>> games.plays(2024, team="ROV", columns=["gid", "pn", "event"])
>>> RegisterTables(client.source("register")).teams(range(1990, 2000), lg_id="EAS")

A filter accepts a scalar, an iterable of values, a single-column DataFrame, or None to disable
it. An empty list matches no rows, and null never matches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import and_
from typing import Any, ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressbox.errors import RequestError, require_known
from pressbox.functions import arguments
from pressbox.functions.arguments import Seasons
from pressbox.functions.baseball import BEST_ESTIMATE, REGULAR_SEASON
from pressbox.functions.text import quoted
from pressbox.operators.joins import broadcast_if_small, semi_join
from pressbox.operators.reshaping import true_condition_names
from pressbox.sources.readers import (
    Filter,
    ParquetFolder,
    TableReader,
    TableRequest,
    any_column_isin,
)
from pressbox.sources.specs import (
    GAME_TABLES,
    REGISTER_FILTERS,
    REGISTER_TABLES,
    TableSpec,
)
from pressbox.workspace import materialize

FilterColumns = Mapping[str, tuple[str, ...]]
FilterValues = dict[str, list | DataFrame]

_VALUE_PARSERS = {
    "game_type": arguments.game_types,
    "position": arguments.position_numbers,
}


def resolve_filters(
    filter_columns: FilterColumns, requested: Mapping[str, Any]
) -> FilterValues:
    """Apply defaults and return the validated values for each filter.

    ``stattype`` defaults to the best estimate and ``game_type`` to the regular season. Filtering
    by ``game_id`` disables the ``game_type`` default, so those games match regardless of type.
    """
    defaults = {"stattype": BEST_ESTIMATE}
    if requested.get("game_id") is None:
        defaults["game_type"] = REGULAR_SEASON
    return {
        name: (
            values
            if isinstance(values, DataFrame)
            else _VALUE_PARSERS.get(name, arguments.one_or_many)(values)
        )
        for name, values in {**defaults, **requested}.items()
        if name in filter_columns and values is not None
    }


def get_pushdown_filters(
    filter_columns: FilterColumns, filters: FilterValues
) -> list[Filter]:
    """Return the list-valued filters in a form that can be pushed down to a reader."""
    return [
        (filter_columns[name], values)
        for name, values in filters.items()
        if isinstance(values, list)
    ]


def apply_filters(
    df: DataFrame, filter_columns: FilterColumns, filters: FilterValues
) -> DataFrame:
    """Return the rows that match all resolved filters."""
    for name, values in filters.items():
        if isinstance(values, DataFrame):
            df = _filter_by_lookup(df, filter_columns[name], values)
        else:
            df = df.where(any_column_isin(filter_columns[name], values))
    return df


def _filter_by_lookup(
    df: DataFrame, columns: tuple[str, ...], values_df: DataFrame
) -> DataFrame:
    if len(values_df.columns) != 1:
        raise RequestError(
            f"A DataFrame of filter values has one column, not {values_df.columns}."
        )
    if len(columns) == 1:
        return semi_join(
            df, materialize(values_df.toDF(*columns).distinct()), columns[0]
        )
    lookup_df = broadcast_if_small(values_df.distinct().select("*", F.lit(True)))
    match_flags = [f"_{column}_listed" for column in columns]
    flagged_df = df
    for column, flag in zip(columns, match_flags, strict=True):
        flagged_df = flagged_df.join(lookup_df.toDF(column, flag), column, "left")
    return flagged_df.where(F.coalesce(*match_flags)).select(*map(quoted, df.columns))


class _Tables:
    """A group of related tables backed by a folder, a store or a release source."""

    specs: ClassVar[Mapping[str, TableSpec]]
    filters_of_new_tables: ClassVar[FilterColumns] = {}

    def __init__(self, reader: TableReader):
        self.reader = reader

    @classmethod
    def at(cls, spark: SparkSession, data_dir: str, check_seasons: bool = True) -> Self:
        """Create a table group from a folder with one ``<table>.parquet`` per table.

        If ``check_seasons`` is False, a missing season partition yields no rows instead of an error.
        """
        return cls(ParquetFolder(spark, data_dir, check_seasons))

    def load(self, table: str, seasons: Seasons | None = None, **kwargs: Any) -> Any:
        """Load any table without default filters, including tables newer than this library.

        Accepts the same arguments as the table's accessor:

        seasons: one or more seasons. Season-partitioned tables need this or ``all_seasons=True``.
        columns: the columns to return, in order. Filters may reference other columns.
        return_provenance: return ``(df, provenance)``, if the reader tracks provenance.

        Other keyword arguments are table filters and reader options, such as ``version``.
        """
        filter_columns = self._offered(table)
        return self._select(
            table, seasons, **{**dict.fromkeys(filter_columns), **kwargs}
        )

    def side_by_side(
        self,
        table: str,
        variants: Mapping[str, Mapping[str, Any]],
        columns: Iterable[str],
        **common: Any,
    ) -> DataFrame:
        """Evaluate several variants of a request in a single scan.

        Each variant adds scalar or list filters to the ``common`` accessor arguments. A row is
        returned once per matching variant, with the variant name in the ``request`` column.
        """
        filter_columns = self._offered(table)
        conditions = {}
        for name, variant in variants.items():
            require_known(
                f"filter for {table}", variant, filter_columns.keys() - common.keys()
            )
            filters = resolve_filters(filter_columns, {**common, **variant})
            predicates = (
                any_column_isin(filter_columns[key], filters[key])
                for key in filters
                if key not in common
            )
            conditions[name] = reduce(and_, predicates, F.lit(True))
        request_col = F.explode(true_condition_names(conditions)).alias("request")
        return self.load(table, **common).select(request_col, *map(quoted, columns))

    def _offered(self, table: str) -> FilterColumns:
        spec = self.specs.get(table)
        return self.filters_of_new_tables if spec is None else spec.filters

    def _select(
        self,
        table: str,
        seasons: Seasons | None = None,
        *,
        all_seasons: bool = False,
        columns: Iterable[str] | None = None,
        return_provenance: bool = False,
        **kwargs: Any,
    ) -> Any:
        filter_columns = self._offered(table)
        require_known(
            f"filter for {table}", kwargs, [*filter_columns, *self.reader.options]
        )
        filters = resolve_filters(filter_columns, kwargs)
        predicate_columns = [
            column for name in filters for column in filter_columns[name]
        ]
        columns = arguments.column_names(columns)
        request = TableRequest(
            table,
            self.specs.get(table),
            arguments.normalize_season_keys(seasons, all_seasons),
            all_seasons,
            (
                None
                if columns is None
                else list(dict.fromkeys([*columns, *predicate_columns]))
            ),
            get_pushdown_filters(filter_columns, filters),
            span=isinstance(seasons, range),
        )
        options = {name: kwargs[name] for name in self.reader.options if name in kwargs}
        df, provenance = self.reader.read(request, **options)

        supported_filters = [
            name
            for name in filter_columns
            if set(filter_columns[name]) <= set(df.columns)
        ]
        require_known(f"filter for {table}", filters, supported_filters)
        require_known(f"column of {table}", columns or (), df.columns)
        df = apply_filters(df, filter_columns, filters)
        if columns is not None:
            df = df.select(*map(quoted, columns))
        return (df, provenance) if return_provenance else df


def _make_accessor(
    specs: Mapping[str, TableSpec], table: str, description: str
) -> Callable[..., Any]:
    spec = specs[table]

    def accessor(self: _Tables, seasons: Seasons | None = None, **kwargs: Any) -> Any:
        return self._select(table, seasons, **kwargs)

    filters = [*(["seasons"] if spec.season_column else []), *spec.filters]
    accessor.__name__ = accessor.__qualname__ = table
    accessor.__doc__ = (
        f"{description}\n\nKey: {', '.join(spec.primary_key)}. "
        f"Filters: {', '.join(filters) or 'none'}. For the other arguments see ``load``."
    )
    return accessor


def _make_game_accessor(table: str, description: str) -> Callable[..., Any]:
    return _make_accessor(GAME_TABLES, table, description)


def _make_register_accessor(table: str, description: str) -> Callable[..., Any]:
    return _make_accessor(REGISTER_TABLES, table, description)


class GameTables(_Tables):
    """Accessors for per-game tables. Filters default to the regular season and best estimates."""

    specs = GAME_TABLES

    plays = _make_game_accessor(
        "plays", "Every play. ``team`` matches the batting or the pitching side."
    )
    game_info = _make_game_accessor(
        "game_info", "Every game. ``team`` matches the visitor or the host."
    )
    team_stats = _make_game_accessor("team_stats", "A team's own line for each game.")
    batting = _make_game_accessor("batting", "A batter's line for each game.")
    pitching = _make_game_accessor("pitching", "A pitcher's line for each game.")
    fielding = _make_game_accessor(
        "fielding", "A fielder's line per game and ``position`` (6 or 'SS')."
    )
    all_players = _make_game_accessor(
        "all_players", "Each team's roster for each season."
    )


class RegisterTables(_Tables):
    """Accessors for the season-level register. A table's columns determine its filters."""

    specs = REGISTER_TABLES
    filters_of_new_tables = {column: (column,) for column in REGISTER_FILTERS}

    allstar_full = _make_register_accessor(
        "allstar_full", "Selections for all-star games."
    )
    appearances = _make_register_accessor(
        "appearances", "Games by position for each player, team and season."
    )
    awards_managers = _make_register_accessor(
        "awards_managers", "Awards that managers won."
    )
    awards_players = _make_register_accessor(
        "awards_players", "Awards that players won."
    )
    awards_share_managers = _make_register_accessor(
        "awards_share_managers", "Votes for managers' awards."
    )
    awards_share_players = _make_register_accessor(
        "awards_share_players", "Votes for players' awards."
    )
    batting = _make_register_accessor(
        "batting", "Batting for each player, season and stint."
    )
    batting_post = _make_register_accessor(
        "batting_post", "Batting in each postseason series."
    )
    college_playing = _make_register_accessor(
        "college_playing", "The years that players spent at colleges."
    )
    fielding = _make_register_accessor(
        "fielding", "Fielding for each player, season, stint and position."
    )
    fielding_of = _make_register_accessor(
        "fielding_of", "Games at each outfield position."
    )
    fielding_of_split = _make_register_accessor(
        "fielding_of_split", "Fielding at each outfield position."
    )
    fielding_post = _make_register_accessor(
        "fielding_post", "Fielding in each postseason series."
    )
    hall_of_fame = _make_register_accessor(
        "hall_of_fame", "Ballots for the hall of fame."
    )
    home_games = _make_register_accessor(
        "home_games", "Games and attendance for each team, park and season."
    )
    managers = _make_register_accessor(
        "managers", "Each manager's record with a team in a season."
    )
    managers_half = _make_register_accessor(
        "managers_half", "Managers' records in seasons played in halves."
    )
    parks = _make_register_accessor("parks", "The ballparks.")
    people = _make_register_accessor(
        "people", "Names, biographical facts and ids in other records."
    )
    pitching = _make_register_accessor(
        "pitching", "Pitching for each player, season and stint."
    )
    pitching_post = _make_register_accessor(
        "pitching_post", "Pitching in each postseason series."
    )
    salaries = _make_register_accessor(
        "salaries", "Pay for each player, team and season."
    )
    schools = _make_register_accessor("schools", "The colleges.")
    season_batting = _make_register_accessor(
        "season_batting", "``batting``, as named beside per-game records."
    )
    series_post = _make_register_accessor(
        "series_post", "The result of each postseason series."
    )
    teams = _make_register_accessor(
        "teams", "Each team's record and totals for a season."
    )
    teams_franchises = _make_register_accessor("teams_franchises", "The franchises.")
    teams_half = _make_register_accessor(
        "teams_half", "Teams' records in seasons played in halves."
    )
