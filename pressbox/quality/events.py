"""Checks that each play's columns are consistent with its event notation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox.analytics.notation import BATTER_OUTCOMES, UNREADABLE, with_parsed_event
from pressbox.functions.numbers import is_distinct_from
from pressbox.operators.joins import broadcast_if_small

# Flag columns that can be derived from the outcome alone.
_OUTCOME_FLAGS = {
    "pa": [outcome for outcome, *_ in BATTER_OUTCOMES],
    "single": ["single"],
    "double": ["double"],
    "triple": ["triple"],
    "hr": ["home_run"],
    "walk": ["walk", "intentional_walk"],
    "iw": ["intentional_walk"],
    "hbp": ["hit_by_pitch"],
    "k": ["strikeout"],
    "xi": ["interference"],
    "roe": ["error"],
    "fc": ["fielders_choice"],
    "bk": ["balk"],
}
_AWARDED_BASE_OUTCOMES = ("walk", "intentional_walk", "hit_by_pitch", "interference")
_FIELDED_OUTCOMES = ("out", "fielders_choice", "caught_stealing", "pickoff")
# Flag columns whose uppercased name appears as a modifier or in the basic play, respectively.
_MODIFIER_FLAGS = ("sh", "sf", "gdp")
_PLAY_FLAGS = ("wp", "pb", "sb2", "sb3", "sbh", "cs2", "cs3", "csh")
_BASES = (1, 2, 3)


def validate_events(plays: DataFrame) -> DataFrame:
    """Return each row of ``plays`` with its parsed event and the columns that don't match it.

    ``disagreements`` is a comma-separated list of those columns, where 'outs' refers to the change
    in outs and 'runners' to a base not occupied by the runner who advanced to it. It is empty if
    all columns match and null if the event is missing or unparseable. Null flags are ignored.

    Each distinct event string is parsed only once.
    """
    expected_counters = _implied_counters()
    is_fielded_out = F.col("outcome").isin(*_FIELDED_OUTCOMES) & (
        F.col("outs_made") > 0
    )
    parsed_events = with_parsed_event(plays.select("event").dropna().distinct()).select(
        *("event", "outcome", "fielders", "runs_scored", "outs_made"),
        F.array_join("modifiers", "/").alias("modifiers"),
        F.array_join("advances", ";").alias("advances"),
        F.array(*expected_counters.values()).cast("array<tinyint>").alias("implied"),
        # The basic play does not list the fielders involved in an out on the bases.
        F.when(is_fielded_out & ~F.col("event").contains("X"), F.col("fielders")).alias(
            "sequence"
        ),
        *(_runner_advancing_to(base).alias(f"to_{base}") for base in _BASES),
    )

    def name_if_mismatched(name: Column, index: Column) -> Column:
        return F.when(F.col("recorded")[index] != F.col("implied")[index], name)

    mismatched_counters = F.transform(
        F.lit(list(expected_counters)), name_if_mismatched
    )
    mismatches = F.concat_ws(
        ",",
        F.when(F.col("recorded") != F.col("implied"), mismatched_counters),
        F.when(F.col("fseq") != F.col("sequence"), "fseq"),
        F.when(
            F.col("outs_post").cast("int") - F.col("outs_pre") != F.col("outs_made"),
            "outs",
        ),
        F.when(
            _has_runner_mismatch(1) | _has_runner_mismatch(2) | _has_runner_mismatch(3),
            "runners",
        ),
    )
    return (
        plays.withColumn("recorded", F.array(*expected_counters))
        .join(broadcast_if_small(parsed_events), "event", "left")
        .select(
            *("gid", "pn", "event", "outcome", "fielders", "modifiers", "advances"),
            *("runs_scored", "outs_made"),
            F.when(F.col("outcome") != UNREADABLE, mismatches).alias("disagreements"),
        )
    )


def _implied_counters() -> dict[str, Column]:
    """Return the expected value of each play counter, derived from the parsed event."""
    outcome = F.col("outcome")
    basic_play = F.col("basic_play")
    flags = {
        **{name: outcome.isin(outcomes) for name, outcomes in _OUTCOME_FLAGS.items()},
        **{
            name: F.array_contains("modifiers", name.upper())
            for name in _MODIFIER_FLAGS
        },
        **{name: basic_play.contains(name.upper()) for name in _PLAY_FLAGS},
    }
    flags["ab"] = (
        flags["pa"]
        & ~outcome.isin(*_AWARDED_BASE_OUTCOMES)
        & ~flags["sh"]
        & ~flags["sf"]
    )
    counters = {name: flag.cast("int") for name, flag in flags.items()}
    return {**counters, "runs": F.col("runs_scored")}


def _runner_advancing_to(base: int) -> Column:
    """Return the origin (``B`` or a base number) of the runner who advances safely to ``base``."""
    return F.expr(
        f"left(get(filter(advances, advance -> advance LIKE '_-{base}'), 0), 1)"
    )


def _has_runner_mismatch(base: int) -> Column:
    expected_runner = F.expr(f"""CASE to_{base} WHEN 'B' THEN batter
            WHEN '1' THEN br1_pre WHEN '2' THEN br2_pre WHEN '3' THEN br3_pre END""")
    return expected_runner.isNotNull() & is_distinct_from(
        expected_runner, f"br{base}_post"
    )
