"""Predict the home team's win probability from the game state before each play."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox.analytics.records import decided_games, deduplicate_plays_by_game
from pressbox.analytics.win_values import LAST_REGULAR_INNING
from pressbox.functions.baseball import (
    OUTS_PER_INNING,
    is_regular_season,
    occupied_bases,
)
from pressbox.functions.numbers import clamp
from pressbox.models.regression import sigmoid, fit_logistic

REG_PARAM = 1e-3

_GAME_STATE_COLUMNS = ("inning", "home_bats", "outs", "bases", "lead")


def predict_home_wins(plays: DataFrame, game_info: DataFrame, season: int) -> DataFrame:
    """Score each play in the decided regular-season games of ``season``.

    The model is a logistic regression trained on earlier seasons. Training data is aggregated by
    game state and outcome, giving a few thousand rows regardless of the number of plays.
    """

    def get_game_states(condition: Column) -> DataFrame:
        game_states = deduplicate_plays_by_game(
            plays.where(is_regular_season() & condition), *_clean_game_state()
        )
        return game_states.join(decided_games(game_info), "gid")

    train_df = (
        get_game_states(F.col("season") < season)
        .groupBy(*_GAME_STATE_COLUMNS, "home_won")
        .count()
    )
    log_odds = fit_logistic(
        train_df, _build_features(), F.col("home_won"), F.col("count"), REG_PARAM
    )
    return get_game_states(F.col("season") == season).select(
        "gid", "pn", "home_won", sigmoid(log_odds).alias("p_home_win")
    )


def _clean_game_state() -> list[Column]:
    """Clamp game state inputs to their expected ranges, imputing midpoints for nulls."""

    def impute_and_clamp(value: Column, low: int, high: int, default: float) -> Column:
        return clamp(F.coalesce(value, F.lit(default)), low, high)

    values = (
        impute_and_clamp(F.col("inning"), 1, LAST_REGULAR_INNING, default=5),
        impute_and_clamp(F.coalesce("vis_home", "top_bot"), 0, 1, default=0.5),
        impute_and_clamp(F.col("outs_pre"), 0, OUTS_PER_INNING - 1, default=1),
        occupied_bases("pre"),
        impute_and_clamp(
            F.col("score_h").cast("int") - F.col("score_v"), -15, 15, default=0
        ),
    )
    return [
        value.alias(name)
        for name, value in zip(_GAME_STATE_COLUMNS, values, strict=True)
    ]


def _build_features() -> list[Column]:
    """Return components of the home team's expected final margin, scaled by its standard deviation.

    Future runs are a sum over the remaining half-innings, so their standard deviation is
    proportional to the square root of the number remaining.
    """
    current_half_left = 1 - F.col("outs") / OUTS_PER_INNING
    home_half_pending = 1 - F.col("home_bats")
    half_innings_left = (
        2 * (LAST_REGULAR_INNING - F.col("inning"))
        + home_half_pending
        + current_half_left
    )
    batting_sign = 2 * F.col("home_bats") - 1
    margin_terms = [
        F.col("lead"),
        batting_sign * current_half_left + home_half_pending,
        *(
            batting_sign * current_half_left * F.getbit("bases", F.lit(base))
            for base in range(3)
        ),
        half_innings_left / (2 * LAST_REGULAR_INNING),
    ]
    return [term / F.sqrt(half_innings_left + 0.5) for term in margin_terms]
