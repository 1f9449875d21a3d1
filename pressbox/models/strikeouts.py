"""Predict the strikeout probability of a plate appearance from the batter-pitcher matchup."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox.analytics.records import deduplicate_plays
from pressbox.functions.baseball import ends_plate_appearance, is_regular_season
from pressbox.functions.numbers import clamp, sum_or_zero
from pressbox.models.regression import COEFFICIENT_DECIMALS, sigmoid
from pressbox.operators.joins import measure_size, with_join_hint
from pressbox.operators.reshaping import explode_records
from pressbox.workspace import materialize

# Bounds on the prior strength: the league-average plate appearances added to each history.
MIN_PRIOR = 20.0
MAX_PRIOR = 100_000.0

_FACTORS = ("batter", "pitcher", "hands")


def predict_strikeouts(plays: DataFrame, season: int) -> DataFrame:
    """Score regular-season plate appearances in ``season`` with a model fitted on earlier seasons.

    The batter, pitcher and handedness matchup each add an effect to the league log odds. Effects
    come from historical rates shrunk towards the league rate, with the shrinkage estimated from
    each factor's variance (empirical Bayes). Unseen players have an effect of zero.
    """
    history = materialize(
        _plate_appearances(plays.where(F.col("season") < season))
        .select(
            "k",
            explode_records(
                {"factor": F.lit(factor), "who": factor} for factor in _FACTORS
            ),
        )
        .groupBy("factor", "who")
        .agg(F.count("*").alias("n"), sum_or_zero("k").alias("k"))
    )
    strikeouts, appearances = (
        history.where(F.col("factor") == "hands")
        .agg(sum_or_zero("k"), sum_or_zero("n"))
        .first()
    )
    league_rate = (strikeouts + 1) / (appearances + 2)
    effects = materialize(_log_odds_ratios(history, league_rate))

    scored_df = _plate_appearances(plays.where(F.col("season") == season))
    log_odds = F.lit(math.log(league_rate / (1 - league_rate)))
    for factor in _FACTORS:
        lookup_df = (
            effects.where(F.col("factor") == factor)
            .drop("factor")
            .toDF(factor, f"{factor}_shift")
        )
        # Broadcast handedness: with at most nine join keys, a shuffle would be heavily skewed.
        hinted_df = (
            F.broadcast(lookup_df)
            if factor == "hands"
            else with_join_hint(lookup_df, measure_size(lookup_df))
        )
        scored_df = scored_df.join(hinted_df, factor, "left")
        log_odds += F.coalesce(f"{factor}_shift", F.lit(0.0))
    return scored_df.select(
        "gid",
        "pn",
        (F.col("k") == 1).alias("struck_out"),
        sigmoid(log_odds).alias("p_strikeout"),
    )


def _plate_appearances(plays: DataFrame) -> DataFrame:
    valid_plays = plays.where(
        is_regular_season() & ends_plate_appearance() & F.col("k").isin(0, 1)
    )

    def normalize_hand(column: str) -> Column:
        return F.when(F.col(column).isin("L", "R"), F.col(column)).otherwise("?")

    return deduplicate_plays(
        valid_plays.dropna(subset=["batter", "pitcher"]),
        *("batter", "pitcher", "k"),
        F.concat(normalize_hand("bathand"), normalize_hand("pithand")).alias("hands"),
    )


def _log_odds_ratios(history: DataFrame, league_rate: float) -> DataFrame:
    """Return the smoothed log odds ratio against the league for each level of each factor."""
    sampling_var = league_rate * (1 - league_rate)
    squared_deviation = F.pow(F.col("k") - league_rate * F.col("n"), 2) / F.col("n")
    # Estimate between-level variance by subtracting sampling variance from the observed variance.
    between_var = F.sum(squared_deviation - sampling_var) / F.sum("n")
    prior_strength = sampling_var / clamp(
        between_var, sampling_var / MAX_PRIOR, sampling_var / MIN_PRIOR
    )
    priors = history.groupBy("factor").agg(F.round(prior_strength).alias("prior"))
    scaled_k = F.col("k") / league_rate + F.col("prior")
    scaled_non_k = (F.col("n") - F.col("k")) / (1 - league_rate) + F.col("prior")
    # Safe to broadcast: there is only one prior per factor.
    return history.join(F.broadcast(priors), "factor").select(
        "factor",
        "who",
        F.round(F.log(scaled_k / scaled_non_k), COEFFICIENT_DECIMALS).alias("shift"),
    )
