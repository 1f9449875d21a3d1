"""Win probability added (WPA) per batter, based on empirical win expectancy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox.analytics.records import (
    decided_games,
    play_order_window,
    deduplicate_plays_by_game,
)
from pressbox.functions.baseball import (
    ends_plate_appearance,
    is_regular_season,
    occupied_bases,
)
from pressbox.functions.numbers import clamp
from pressbox.operators.joins import broadcast_if_small
from pressbox.workspace import materialize

LAST_REGULAR_INNING = 9
# Cap the lead so that rare game states have a large enough sample.
MAX_LEAD = 5


def win_chances_added(plays: DataFrame, game_info: DataFrame) -> DataFrame:
    """Sum win probability added over plate appearances, per batter and season.

    A game state's win probability is the fraction of its plays, across all seasons, that occurred
    in games the home team won. Only regular-season games with a winner are included.
    """
    valid_plays = plays.where(
        is_regular_season() & F.col("vis_home").isin(0, 1)
    ).dropna(subset=["inning", "outs_pre", "score_v", "score_h"])
    transitions = materialize(
        deduplicate_plays_by_game(
            valid_plays,
            "season",
            "vis_home",
            F.when(ends_plate_appearance(), F.col("batter")).alias("batter"),
            _encode_game_state().alias("before"),
        )
        .join(decided_games(game_info), "gid")
        .select(
            *("season", "batter", "vis_home", "before"),
            F.lead("before").over(play_order_window()).alias("after"),
            F.col("home_won").cast("int").alias("result"),
        )
    )
    win_expectancy = broadcast_if_small(
        transitions.groupBy("before").agg(F.avg("result"))
    )
    home_wpa = F.coalesce("chance_after", "result") - F.col("chance_before")
    return (
        transitions.where(F.col("batter").isNotNull())
        .join(win_expectancy.toDF("before", "chance_before"), "before")
        .join(win_expectancy.toDF("after", "chance_after"), "after", "left")
        .groupBy("batter", "season")
        .agg(
            F.count("*").alias("n_plays"),
            F.sum(F.when(F.col("vis_home") == 1, home_wpa).otherwise(-home_wpa)).alias(
                "wpa"
            ),
        )
    )


def _encode_game_state() -> Column:
    """Pack inning, batting side, outs, runners and lead into a bigint, one byte each."""
    fields = [
        F.least("inning", F.lit(LAST_REGULAR_INNING)),
        F.col("vis_home"),
        F.col("outs_pre"),
        occupied_bases("pre"),
        clamp(F.col("score_h").cast("int") - F.col("score_v"), -MAX_LEAD, MAX_LEAD),
    ]
    return sum(
        (field.cast("bigint") * 256**i for i, field in enumerate(fields)), F.lit(0)
    )
