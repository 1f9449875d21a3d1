"""Pitch and plate appearance outcomes by ball-strike count."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox.analytics.records import deduplicate_plays
from pressbox.functions.baseball import ends_plate_appearance, is_regular_season
from pressbox.operators.reshaping import explode_records

# Pitch sequence codes. Any other character denotes a non-pitch event.
BALL_CODES = "BI"
STRIKE_CODES = "CSF"
PITCH_CODES = "BICSFXH"
SWING_CODES = "SFX"
MAX_BALLS = 3
MAX_STRIKES = 2

_OUTCOME_FLAGS = {"strikeouts": "k", "walks": "walk", "home_runs": "hr"}


def outcomes_by_count(plays: DataFrame) -> DataFrame:
    """Aggregate pitches, swings and eventual plate appearance outcomes per regular season and count.

    Balls and strikes never decrease, so the pitches thrown at a count form a contiguous segment of
    the sequence. Each distinct sequence is split into segments once, in linear time.
    """
    plate_appearances = deduplicate_plays(
        plays.where(
            is_regular_season() & ends_plate_appearance() & F.col("pitches").isNotNull()
        ),
        *("season", "pitches", *_OUTCOME_FLAGS.values()),
    )
    sequences = plate_appearances.groupBy(
        "season", F.regexp_replace("pitches", f"[^{PITCH_CODES}]", "").alias("sequence")
    ).agg(
        F.count("*").alias("appearances"),
        *(
            F.count_if(F.col(flag) == 1).alias(name)
            for name, flag in _OUTCOME_FLAGS.items()
        ),
    )
    sequences = _with_count_boundaries(sequences, "ball", BALL_CODES, MAX_BALLS)
    sequences = _with_count_boundaries(sequences, "strike", STRIKE_CODES, MAX_STRIKES)
    segments = explode_records(
        {
            "balls": F.lit(balls),
            "strikes": F.lit(strikes),
            "start": F.greatest(f"ball_{balls}", f"strike_{strikes}"),
            "end": F.least(f"ball_{balls + 1}", f"strike_{strikes + 1}"),
        }
        for balls, strikes in product(range(MAX_BALLS + 1), range(MAX_STRIKES + 1))
    )
    n_pitches = F.col("end") - F.col("start")
    taken_pitches = F.translate(
        F.substr("sequence", F.col("start") + 1, n_pitches), SWING_CODES, ""
    )
    return (
        sequences.select("*", segments)
        .where(n_pitches > 0)
        .groupBy("season", "balls", "strikes")
        .agg(
            F.sum(n_pitches * F.col("appearances")).alias("n_pitches"),
            F.sum((n_pitches - F.length(taken_pitches)) * F.col("appearances")).alias(
                "swings"
            ),
            *(F.sum(name).alias(name) for name in ("appearances", *_OUTCOME_FLAGS)),
        )
    )


def _with_count_boundaries(
    sequences: DataFrame, prefix: str, codes: str, max_count: int
) -> DataFrame:
    """Add ``<prefix>_n``: the offset where the count reaches n, or the sequence length if never."""

    def offset_at_count(count: int) -> Column:
        pattern = rf"\A(?:[^{codes}]*+[{codes}]?){{{count}}}"
        return F.length(F.regexp_extract("sequence", pattern, 0))

    offsets = [
        F.lit(0),
        *map(offset_at_count, range(1, max_count + 1)),
        F.length("sequence"),
    ]
    return sequences.withColumns(
        {f"{prefix}_{count}": offset for count, offset in enumerate(offsets)}
    )
