"""Batting totals and rates from per-game stat lines and play-by-play data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox.analytics.records import deduplicate_plays
from pressbox.functions.arguments import Seasons
from pressbox.functions.baseball import (
    OFFICIAL_RECORD,
    is_season_stat_row,
    ends_plate_appearance,
    hits_on_play,
    is_best_estimate,
    is_regular_season,
)
from pressbox.functions.numbers import safe_divide, sum_or_zero, named_sums
from pressbox.operators.ordering import top_n, with_rank
from pressbox.sources.accessors import GameTables


def home_run_leaders(games: GameTables, seasons: Seasons, count: int = 10) -> DataFrame:
    """Return the top ``count`` batters by regular-season home runs, from play-by-play data."""
    plays = games.plays(seasons, columns=["batter", "hr"]).where(
        F.col("batter").isNotNull()
    )
    return top_n(
        plays.groupBy("batter").agg(*named_sums(hr="hr")), "hr", "batter", count
    )


def season_batting_stats(batting: DataFrame) -> DataFrame:
    """Compute each batter's regular-season totals, rates and home run rank per season.

    Rows are summed without deduplication. A rate is null unless its denominator is positive.
    """
    walks_and_hbp = sum_or_zero("b_w") + sum_or_zero("b_hbp")
    total_bases = (
        sum_or_zero("b_h")
        + sum_or_zero("b_d")
        + 2 * sum_or_zero("b_t")
        + 3 * sum_or_zero("b_hr")
    )
    obp_denominator = sum_or_zero("b_ab") + walks_and_hbp + sum_or_zero("b_sf")
    season_stats = (
        batting.where(is_season_stat_row())
        .groupBy("id", "season")
        .agg(
            F.count_distinct("gid").alias("games"),
            *named_sums(pa="b_pa", ab="b_ab", h="b_h", hr="b_hr", walks="b_w"),
            safe_divide(sum_or_zero("b_h"), sum_or_zero("b_ab")).alias("batting_avg"),
            safe_divide(sum_or_zero("b_h") + walks_and_hbp, obp_denominator).alias(
                "on_base"
            ),
            safe_divide(total_bases, sum_or_zero("b_ab")).alias("slugging"),
        )
    )
    return with_rank(season_stats, ["season"], "hr", "hr_rank")


def home_runs_by_filter(batting: DataFrame) -> DataFrame:
    """Sum each batter's season home runs under the default filters and three alternatives."""
    filters = {
        "hr_regular": is_season_stat_row(),
        "hr_worldseries": is_best_estimate() & (F.col("gametype") == "worldseries"),
        "hr_all_games": is_best_estimate(),
        "hr_all_stattypes": is_regular_season(),
    }
    return batting.groupBy("id", "season").agg(
        *(
            sum_or_zero("b_hr", condition).alias(name)
            for name, condition in filters.items()
        )
    )


def season_row_counts(batting: DataFrame) -> DataFrame:
    """Count all rows, rows passing the default filters, and the latter's home runs per season."""
    return batting.groupBy("season").agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_season_stat_row()).alias("n_default_rows"),
        sum_or_zero("b_hr", is_season_stat_row()).alias("hr"),
    )


def official_totals(batting: DataFrame) -> DataFrame:
    """Compute season hits and home runs from both the best estimate and the official record.

    Official rows exist only where they differ, so missing official values fall back to the
    estimate. Only player-seasons with at least one official row are returned.
    """
    is_official = F.col("stattype") == OFFICIAL_RECORD
    stats = ("h", "hr")
    game_stats = (
        batting.where(is_regular_season() & (is_best_estimate() | is_official))
        .groupBy("id", "season", "gid", "team")
        .agg(
            F.bool_or(is_official).alias("on_record"),
            *(
                F.max(F.when(condition, F.col(f"b_{stat}"))).alias(
                    f"{stat_type}_{stat}"
                )
                for stat_type, condition in (
                    ("value", is_best_estimate()),
                    ("official", is_official),
                )
                for stat in stats
            ),
        )
    )
    return (
        game_stats.groupBy("id", "season")
        .agg(
            F.count_if("on_record").alias("official_lines"),
            *(sum_or_zero(f"value_{stat}").alias(f"value_{stat}") for stat in stats),
            *(
                sum_or_zero(F.coalesce(f"official_{stat}", f"value_{stat}")).alias(
                    f"official_{stat}"
                )
                for stat in stats
            ),
        )
        .where(F.col("official_lines") > 0)
    )


def splits_by_pitcher_hand(plays: DataFrame) -> DataFrame:
    """Compute each batter's regular-season career splits by pitcher hand (L, R or unknown)."""
    hand = F.when(F.col("pithand").isin("L", "R"), F.col("pithand")).otherwise(
        "unknown"
    )
    plate_appearances = deduplicate_plays(
        plays.where(
            is_regular_season() & ends_plate_appearance() & F.col("batter").isNotNull()
        ),
        *("batter", "ab", "hr", "walk", "k"),
        hand.alias("hand"),
        hits_on_play().alias("h"),
    )
    return (
        plate_appearances.groupBy("batter", "hand")
        .agg(
            F.count("*").alias("pa"),
            *named_sums(ab="ab", h="h", hr="hr", walks="walk", strikeouts="k"),
        )
        .withColumn("batting_avg", safe_divide("h", "ab"))
    )
