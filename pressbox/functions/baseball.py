"""Baseball constants and column expressions for per-game records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pressbox.functions.numbers import coalesce_zero

# Valid values of the gametype column.
GAME_TYPES = (
    "regular",
    "worldseries",
    "lcs",
    "divisionseries",
    "wildcard",
    "allstar",
    "exhibition",
    "playoff",
    "championship",
)
# Abbreviations for fielding positions 1 to 9.
POSITIONS = ("P", "C", "1B", "2B", "3B", "SS", "LF", "CF", "RF")

REGULAR_SEASON = "regular"
POSTSEASON = ("wildcard", "divisionseries", "lcs", "worldseries")
BEST_ESTIMATE = "value"
OFFICIAL_RECORD = "official"

BASE_STATES = 8
OUTS_PER_INNING = 3
BASE_OUT_STATES = BASE_STATES * OUTS_PER_INNING


def is_regular_season() -> Column:
    """Match regular-season rows. A null game type does not match."""
    return F.col("gametype") == REGULAR_SEASON


def is_best_estimate() -> Column:
    """Match best-estimate stat rows. Including other stat types would double-count games."""
    return F.col("stattype") == BEST_ESTIMATE


def is_season_stat_row() -> Column:
    """Match the stat rows that count towards season totals."""
    return is_regular_season() & is_best_estimate()


def ends_plate_appearance() -> Column:
    """Match plays that end a plate appearance, as opposed to steals or wild pitches."""
    return F.col("pa") == 1


def hits_on_play() -> Column:
    """Sum a play's hit flags, treating null as 0."""
    return (
        coalesce_zero("single")
        + coalesce_zero("double")
        + coalesce_zero("triple")
        + coalesce_zero("hr")
    )


def occupied_bases(phase: str) -> Column:
    """Encode ``pre``- or ``post``-play runners as a bitmask: first = 1, second = 2, third = 4."""
    first, second, third = (
        F.col(f"br{base}_{phase}").isNotNull().cast("int") for base in (1, 2, 3)
    )
    return first + 2 * second + 4 * third


def base_out_state(phase: str) -> Column:
    """Encode outs and occupied bases as an int from 0 to 23; null unless there are 0 to 2 outs."""
    outs = F.col(f"outs_{phase}").cast("int")
    return F.when(
        outs.between(0, OUTS_PER_INNING - 1), outs * BASE_STATES + occupied_bases(phase)
    )


def decode_base_out_state(state_col: str) -> list[Column]:
    """Decode a base-out state into ``outs`` and ``bases`` columns."""
    return [
        F.floor(F.col(state_col) / BASE_STATES).cast("int").alias("outs"),
        (F.col(state_col) % BASE_STATES).alias("bases"),
    ]


def position_name(position_col: str) -> Column:
    """Return the abbreviation for a position from 1 to 9, otherwise null."""
    return F.get(F.lit(list(POSITIONS)), F.col(position_col).cast("int") - 1)
