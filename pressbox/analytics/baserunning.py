"""Baserunning statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox.analytics.records import deduplicate_plays
from pressbox.functions.baseball import is_regular_season, occupied_bases
from pressbox.functions.numbers import is_true, safe_divide, sum_or_zero
from pressbox.operators.joins import broadcast_if_small
from pressbox.workspace import materialize

# Flag columns for the runner on first, second and third, respectively.
_BASERUNNING_FLAGS = {
    "steals": ("sb2", "sb3", "sbh"),
    "caught": ("cs2", "cs3", "csh"),
    "picked_off": ("pko1", "pko2", "pko3"),
}
# Extra-base opportunities: (starting base, hit type, destination columns that count as success).
_ADVANCE_OPPORTUNITIES = {
    "first_to_third": (1, "single", ("br3_post", "run1")),
    "second_to_home": (2, "single", ("run2",)),
    "first_to_home": (1, "double", ("run1",)),
}


def runner_advancement(plays: DataFrame) -> DataFrame:
    """Count steals, outs on the bases and extra bases taken on hits per season and runner.

    ``expected_taken`` applies the season's average advance rate for the same opportunity type and
    number of outs. Only regular-season games are included, and plays are deduplicated.
    """
    runners = F.array_compact(F.array(*map(_runner_struct, (1, 2, 3)))).alias("runners")
    plays_with_runners = plays.where(is_regular_season() & (occupied_bases("pre") > 0))
    advance_columns = [
        *_ADVANCE_OPPORTUNITIES,
        *(f"{kind}_taken" for kind in _ADVANCE_OPPORTUNITIES),
    ]
    counts_by_outs = materialize(
        deduplicate_plays(plays_with_runners, "season", "outs_pre", runners)
        .select(F.struct("season", "outs_pre").alias("situation"), F.inline("runners"))
        .groupBy("situation", "runner")
        .agg(
            *(
                F.count_if(name).alias(name)
                for name in [*_BASERUNNING_FLAGS, *advance_columns]
            )
        )
    )
    advance_rates = counts_by_outs.groupBy("situation").agg(
        *(
            safe_divide(F.sum(f"{kind}_taken"), F.sum(kind)).alias(f"{kind}_share")
            for kind in _ADVANCE_OPPORTUNITIES
        )
    )
    expected_taken = sum(
        sum_or_zero(F.col(kind) * F.col(f"{kind}_share"))
        for kind in _ADVANCE_OPPORTUNITIES
    )
    return (
        counts_by_outs.join(broadcast_if_small(advance_rates), "situation")
        .groupBy(F.col("situation.season").alias("season"), "runner")
        .agg(
            *(F.sum(name).alias(name) for name in _BASERUNNING_FLAGS),
            sum(F.sum(kind) for kind in _ADVANCE_OPPORTUNITIES).alias("chances"),
            sum(F.sum(f"{kind}_taken") for kind in _ADVANCE_OPPORTUNITIES).alias(
                "taken"
            ),
            expected_taken.alias("expected_taken"),
        )
    )


def _runner_struct(base: int) -> Column:
    """Build a struct of the pre-play runner on ``base`` and their outcome flags; null if unoccupied."""
    runner = F.col(f"br{base}_pre")
    conditions = {
        name: F.col(columns[base - 1]) == 1
        for name, columns in _BASERUNNING_FLAGS.items()
    }
    for kind, (start_base, hit_type, destinations) in _ADVANCE_OPPORTUNITIES.items():
        conditions[kind] = F.lit(start_base == base) & (F.col(hit_type) == 1)
        conditions[f"{kind}_taken"] = conditions[kind] & runner.isin(
            *map(F.col, destinations)
        )
    flags = (is_true(condition).alias(name) for name, condition in conditions.items())
    return F.when(runner.isNotNull(), F.struct(runner.alias("runner"), *flags))
