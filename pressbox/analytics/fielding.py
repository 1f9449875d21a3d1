"""Season fielding statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pressbox.functions.baseball import POSITIONS, is_season_stat_row, position_name
from pressbox.functions.numbers import safe_divide, named_sums


def season_fielding_stats(fielding: DataFrame) -> DataFrame:
    """Compute each fielder's regular-season totals per position.

    ``is_main`` flags the position with the most games; ties go to most outs, then lowest number.
    """
    successful_chances = F.col("putouts") + F.col("assists")
    playing_time_window = Window.partitionBy("id", "season").orderBy(
        F.desc("games"), F.desc("outs"), "d_pos"
    )
    return (
        fielding.where(is_season_stat_row() & F.col("d_pos").between(1, len(POSITIONS)))
        .groupBy("id", "season", "d_pos")
        .agg(
            F.count_distinct("gid").alias("games"),
            *named_sums(outs="d_ifouts", putouts="d_po", assists="d_a", errors="d_e"),
        )
        .select(
            "id",
            "season",
            position_name("d_pos").alias("pos"),
            *("games", "outs", "putouts", "assists", "errors"),
            safe_divide(successful_chances, successful_chances + F.col("errors")).alias(
                "fielding_pct"
            ),
            (F.row_number().over(playing_time_window) == 1).alias("is_main"),
        )
    )
