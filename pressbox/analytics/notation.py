"""The scorer's notation for a play, such as ``S8/G.2-H;1-3``.

The basic play comes first, with ``+`` before something that happened on the same pitch. Modifiers
follow after ``/``, and the runners' advances after ``.``. An advance names the runner (``B`` or a
base), ``-`` for safe or ``X`` for out, and the base. Fielders are their position numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNREADABLE = "unreadable"

# Outcomes that end a plate appearance: (outcome, basic play regex, implied batter advance).
BATTER_OUTCOMES = (
    ("single", r"S\d*", "B-1"),
    ("double", r"(D|DGR)\d*", "B-2"),
    ("triple", r"T\d*", "B-3"),
    ("home_run", r"HR?\d*", "B-H"),
    ("walk", "W", "B-1"),
    ("intentional_walk", "IW?", "B-1"),
    ("hit_by_pitch", "HP", "B-1"),
    ("interference", "C", "B-1"),
    ("error", r"\d*E\d", "B-1"),
    ("fielders_choice", r"FC\d?|(\d++\([123]\))++", "B-1"),
    ("strikeout", r"K\d*", "BX1"),
    ("out", r"(\d++(\([B123]\))?+)++", "BX1"),
)
# Outcomes that occur during a plate appearance: (outcome, basic play regex).
OTHER_OUTCOMES = (
    ("stolen_base", "SB[23H].*"),
    ("caught_stealing", "(PO)?CS[23H].*"),
    ("pickoff", "PO[123].*"),
    ("wild_pitch", "WP"),
    ("passed_ball", "PB"),
    ("balk", "BK"),
    ("defensive_indifference", "DI"),
    ("other_advance", "OA"),
    ("foul_error", r"FLE\d"),
    ("no_play", "NP"),
)
# Runner advances implied by the basic play. A fielding error negates an out.
_ERROR_PATTERN = r"\(\d*E\d"
IMPLIED_ADVANCES = (
    ("3-H", f"SBH|CSH{_ERROR_PATTERN}"),
    ("2-3", f"SB3|CS3{_ERROR_PATTERN}"),
    ("1-2", f"SB2|CS2{_ERROR_PATTERN}"),
    ("3XH", rf"CSH(?!{_ERROR_PATTERN})|\A\d.*\(3\)"),
    ("2X3", rf"CS3(?!{_ERROR_PATTERN})|\A\d.*\(2\)"),
    ("1X2", rf"CS2(?!{_ERROR_PATTERN})|\A\d.*\(1\)"),
    ("3X3", f"PO3(?!{_ERROR_PATTERN})"),
    ("2X2", f"PO2(?!{_ERROR_PATTERN})"),
    ("1X1", f"PO1(?!{_ERROR_PATTERN})"),
)


def with_parsed_event(df: DataFrame, event_column: str = "event") -> DataFrame:
    """Add columns parsed from the event notation, ignoring ``#``, ``!``, ``?`` and whitespace.

    basic_play, modifiers: the first two parts of the notation; ``modifiers`` is an array.
    outcome: one of the outcomes above, or 'unreadable'; null if the event is null.
    fielders: the positions that handled the ball in the basic play, in order.
    advances: an array of explicit and implied advances, such as ``["2-H", "1-3", "B-1"]``.
    runs_scored, outs_made: counts derived from the advances.
    """
    cleaned_event = F.regexp_replace(event_column, r"[#!?\s]", "")
    play = F.substring_index(cleaned_event, ".", 1)
    basic_play = F.regexp_extract(play, r"\A([^/(]++|\([^)]*+\)?+)*+", 0)
    modifiers_text = F.substr(play, F.length("basic_play") + 1)

    def count_advances(pattern: str) -> Column:
        return F.array_size(F.filter("advances", lambda advance: advance.like(pattern)))

    return (
        df.withColumn("basic_play", basic_play)
        .withColumn("modifiers", F.array_remove(F.split(modifiers_text, "/"), ""))
        .withColumn("outcome", _parse_outcome())
        .withColumn("fielders", _when_parsed(_parse_fielders()))
        .withColumn(
            "advances",
            _when_parsed(_parse_advances(F.substr(cleaned_event, F.length(play) + 1))),
        )
        .withColumns(
            {"runs_scored": count_advances("_-H"), "outs_made": count_advances("_X_")}
        )
    )


def _when_parsed(value: Column) -> Column:
    return F.when(F.col("outcome") != UNREADABLE, value)


def _parse_main_play() -> Column:
    return F.rtrim(F.substring_index("basic_play", "+", 1), F.lit("-"))


def _parse_outcome() -> Column:
    main_play = _parse_main_play()
    return F.coalesce(
        *(
            F.when(main_play.rlike(rf"\A({pattern})\z"), outcome)
            for outcome, pattern, *_ in (*BATTER_OUTCOMES, *OTHER_OUTCOMES)
        ),
        F.when(main_play.isNotNull(), UNREADABLE),
    )


def _parse_fielders() -> Column:
    # Strip digits that denote bases: those after SB, CS and PO, or in parentheses after a fielder.
    without_bases = F.regexp_replace(
        _parse_main_play(), r"(SB|CS|PO)[123]\(?|\([123]\)", ""
    )
    digits = F.nullif(F.regexp_replace(without_bases, r"\D", ""), F.lit(""))
    return F.coalesce(digits, F.when(F.col("outcome") == "strikeout", "2"))


def _parse_advances(text: Column) -> Column:
    error_adjusted = F.regexp_replace(text, f"X(?=[123H]{_ERROR_PATTERN})", "-")
    explicit_advances = F.regexp_extract_all(
        error_adjusted, F.lit("(?<=[.;])[B123][-X][123H]"), 0
    )
    implied_advances = F.array(
        *(
            F.when(F.col("basic_play").rlike(pattern), advance)
            for advance, pattern in IMPLIED_ADVANCES
        ),
        *(
            F.when(F.col("outcome") == outcome, advance)
            for outcome, _, advance in BATTER_OUTCOMES
        ),
    )
    explicit_runners = F.transform(
        explicit_advances, lambda advance: F.left(advance, F.lit(1))
    )
    return F.concat(
        explicit_advances,
        F.filter(
            F.array_compact(implied_advances),
            lambda advance: ~F.array_contains(
                explicit_runners, F.left(advance, F.lit(1))
            ),
        ),
    )
