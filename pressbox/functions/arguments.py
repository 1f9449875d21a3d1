"""Argument validation and normalization, applied before any data is read."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from numbers import Integral
from typing import Any

import numpy as np

from pressbox.errors import RequestError, require_known
from pressbox.functions.baseball import GAME_TYPES, POSITIONS

Seasons = int | str | Iterable[int | str]


def one_or_many(values: Any) -> list:
    """Convert a scalar or an iterable to a list of native Python values.

    Strings and bytes are treated as scalars.
    """
    is_collection = isinstance(values, Iterable) and not isinstance(values, str | bytes)
    return [
        value.item() if isinstance(value, np.generic) else value
        for value in (values if is_collection else [values])
    ]


def normalize_season_keys(
    seasons: Seasons | None, all_seasons: bool = False
) -> list[str] | None:
    """Return the seasons as deduplicated strings in request order, or None for no filter.

    ``2024`` and ``"2024"`` are the same season.
    """
    if seasons is None:
        return None
    if all_seasons:
        raise RequestError("Give seasons or all_seasons=True, but not both.")
    requested = one_or_many(seasons)
    invalid = [
        s for s in requested if isinstance(s, bool) or not isinstance(s, Integral | str)
    ]
    if invalid:
        raise TypeError(
            f"A season is a whole number or its digits, which {invalid[0]!r} is not."
        )
    return list(dict.fromkeys(map(str, requested)))


def parse_season_years(keys: Iterable[str]) -> list[int]:
    """Parse numeric season keys as years. Others, such as ``undated``, match no stored season."""
    return [int(key) for key in keys if re.fullmatch("-?[0-9]+", key)]


def require_seasons(table: str, keys: list[str] | None, all_seasons: bool) -> None:
    """Require a season filter or ``all_seasons`` to prevent an accidental full table scan."""
    if keys is None and not all_seasons:
        raise RequestError(
            f"{table} is split by season: give seasons, or all_seasons=True."
        )


def game_types(values: Any) -> list[str]:
    """Validate game types and return them as a list."""
    requested = one_or_many(values)
    require_known("game type", requested, GAME_TYPES)
    return requested


def position_numbers(values: Any) -> list[int]:
    """Map case-insensitive position abbreviations to numbers. Numeric inputs are not validated."""
    positions = [
        value.upper() if isinstance(value, str) else value
        for value in one_or_many(values)
    ]
    require_known(
        "position", [value for value in positions if isinstance(value, str)], POSITIONS
    )
    return [
        POSITIONS.index(value) + 1 if isinstance(value, str) else value
        for value in positions
    ]


def column_names(columns: Iterable[str] | None) -> list[str] | None:
    """Return a projection as a list of names, rejecting duplicates. None selects all columns."""
    if columns is None:
        return None
    if isinstance(columns, str | bytes):
        raise RequestError(f"Give columns as a list, such as [{columns!r}].")
    names = list(columns)
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise RequestError(f"Columns named more than once: {', '.join(duplicates)}.")
    return names
