"""Parsing of game conditions into typed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox.functions.text import parse_unsigned_int
from pressbox.functions.times import date_from_digits


def parse_game_conditions(game_info: DataFrame) -> DataFrame:
    """Return one row per game. Sentinel values and malformed text such as ``900?`` become null."""

    def parse_positive_int(column: str) -> Column:
        return F.nullif(parse_unsigned_int(column, max_digits=9), F.lit(0))

    def daynight_matches(value: str) -> Column:
        return F.trim("daynight").rlike(rf"(?i)\A{value}\z")

    return game_info.select(
        "gid",
        parse_positive_int("attendance").alias("attendance"),
        parse_positive_int("temp").alias("temperature"),
        F.when(F.col("timeofgame") > 0, F.col("timeofgame").cast("int")).alias(
            "minutes"
        ),
        F.when(F.col("windspeed") >= 0, F.col("windspeed").cast("int")).alias("wind"),
        F.when(daynight_matches("night"), True)
        .when(daynight_matches("day"), False)
        .alias("is_night"),
        date_from_digits("suspend").alias("resumed_on"),
    ).distinct()
