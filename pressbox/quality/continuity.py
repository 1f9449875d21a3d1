"""Checks that each play's starting state matches the previous play's ending state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox.analytics.records import play_order_window, deduplicate_plays_by_game
from pressbox.functions.numbers import is_distinct_from, is_true
from pressbox.operators.reshaping import true_condition_names


def find_continuity_violations(plays: DataFrame) -> DataFrame:
    """Return one row per play and continuity violation, identified in the ``problem`` column.

    gap: the previous play is missing, so the other checks are skipped.
    outs: the starting outs differ from the previous play's ending outs (0 in a new half-inning).
    runners: the baserunners differ from those after the previous play in the same half-inning.
    score: the total score differs from the previous play's starting score plus its runs.
    """
    total_score = F.col("score_v").cast("int") + F.col("score_h")
    play_states = deduplicate_plays_by_game(
        plays,
        F.struct("inning", "top_bot").alias("half"),
        "outs_pre",
        "outs_post",
        _runners_struct("pre"),
        _runners_struct("post"),
        total_score.alias("score_pre"),
        (total_score + F.col("runs")).alias("score_post"),
    )
    end_state = F.struct("pn", "half", "outs_post", "runners_post", "score_post")
    is_consecutive = is_true(F.col("before.pn").cast("int") + 1 == F.col("pn"))
    is_same_half = F.col("half") == F.col("before.half")
    expected_outs = F.when(is_same_half, F.col("before.outs_post")).otherwise(0)
    violations = true_condition_names(
        {
            "gap": ~is_consecutive & (F.col("pn") > 1),
            "outs": is_consecutive & is_distinct_from("outs_pre", expected_outs),
            "runners": is_consecutive
            & is_same_half
            & is_distinct_from("runners_pre", "before.runners_post"),
            "score": is_consecutive
            & is_distinct_from("score_pre", "before.score_post"),
        }
    )
    return play_states.withColumn(
        "before", F.lag(end_state).over(play_order_window())
    ).select("gid", "pn", F.explode(violations).alias("problem"))


def _runners_struct(suffix: str) -> Column:
    base_columns = (
        F.col(f"br{base}_{suffix}").alias(f"base{base}") for base in (1, 2, 3)
    )
    return F.struct(*base_columns).alias(f"runners_{suffix}")
