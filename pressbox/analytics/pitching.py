"""Season pitching statistics, rolling workloads and no-hitters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressbox.analytics.records import deduplicate_stat_lines
from pressbox.functions.baseball import is_season_stat_row, is_best_estimate
from pressbox.functions.numbers import (
    is_true,
    coalesce_zero,
    safe_divide,
    sum_or_zero,
    named_sums,
)
from pressbox.operators.joins import semi_join
from pressbox.workspace import materialize

OUTS_PER_GAME = 27


def season_pitching_stats(pitching: DataFrame) -> DataFrame:
    """Compute each pitcher's regular-season totals, ERA and WHIP."""
    outs = sum_or_zero("p_ipouts")
    return (
        pitching.where(is_season_stat_row())
        .groupBy("id", "season")
        .agg(
            F.count_distinct("gid").alias("games"),
            *named_sums(starts="p_gs", wins="wp", losses="lp", saves="save"),
            *named_sums(outs="p_ipouts", earned_runs="p_er", strikeouts="p_k"),
            safe_divide(OUTS_PER_GAME * sum_or_zero("p_er"), outs).alias("era"),
            safe_divide(3 * (sum_or_zero("p_h") + sum_or_zero("p_w")), outs).alias(
                "whip"
            ),
        )
    )


def rolling_workloads(pitching: DataFrame, spans: Sequence[int] = (7, 30)) -> DataFrame:
    """Compute days of rest and batters faced over each trailing span of days, per appearance.

    Same-day appearances are excluded from each other's totals. The windows run over daily totals
    rather than appearances, so partition size is bounded by the number of calendar days.
    """
    appearances = materialize(
        pitching.where(is_best_estimate() & F.col("date").isNotNull())
        .groupBy("id", "gid")
        .agg(
            F.min("date").alias("game_date"),
            coalesce_zero(F.max("p_bfp")).alias("faced"),
        )
    )
    date_window = Window.partitionBy("id").orderBy(F.unix_date("game_date"))

    def sum_batters_faced(days: int) -> Column:
        batters_faced = F.sum("day_faced").over(date_window.rangeBetween(-days, -1))
        return F.coalesce(batters_faced, F.lit(0)).alias(f"faced_{days}")

    daily_workloads = (
        appearances.groupBy("id", "game_date")
        .agg(F.sum("faced").alias("day_faced"))
        .select(
            "id",
            "game_date",
            F.datediff("game_date", F.lag("game_date").over(date_window)).alias(
                "days_since"
            ),
            *map(sum_batters_faced, spans),
        )
    )
    workload_columns = daily_workloads.drop("id", "game_date").columns
    return appearances.join(daily_workloads, ["id", "game_date"]).select(
        *appearances.columns, *workload_columns
    )


def no_hitters(batting: DataFrame, pitching: DataFrame) -> DataFrame:
    """Find full-length no-hitters, with a perfect game flag, the starter and the pitcher count.

    A column-pruned scan finds the few hitless teams, so full-row deduplication runs only on those games.
    """
    team_game_key = ["gid", "team"]
    hitless_teams = materialize(
        batting.where(is_best_estimate())
        .groupBy(*team_game_key)
        .agg(F.bool_and(is_true(F.col("b_h") == 0)).alias("hitless"))
        .where("hitless")
    )
    times_on_base = (
        sum_or_zero("b_w")
        + sum_or_zero("b_hbp")
        + sum_or_zero("b_roe")
        + sum_or_zero("b_xi")
    )
    games = (
        deduplicate_stat_lines(semi_join(batting, hitless_teams, "gid"))
        .groupBy(*team_game_key)
        .agg(sum_or_zero("b_pa").alias("pa"), times_on_base.alias("reached"))
        .where(F.col("pa") >= OUTS_PER_GAME)
        .join(hitless_teams, team_game_key, "left_semi")
        .withColumn("perfect", (F.col("pa") == OUTS_PER_GAME) & (F.col("reached") == 0))
    )
    pitchers = (
        semi_join(pitching.where(is_best_estimate()), hitless_teams, "gid")
        .select(F.col("gid").alias("game"), F.col("team").alias("staff"), "id", "p_seq")
        .distinct()
    )
    is_opposing_pitcher = (F.col("game") == F.col("gid")) & (
        F.col("staff") != F.col("team")
    )
    return (
        games.join(pitchers, is_opposing_pitcher, "left")
        .groupBy(*games.columns)
        .agg(
            F.count_distinct("id").alias("n_pitchers"),
            F.min(F.when(F.col("p_seq") == 1, F.col("id"))).alias("starter"),
        )
    )
