"""Validation of batting rows, with invalid rows quarantined for manual review."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox.operators.joins import broadcast_if_small, flag_candidates
from pressbox.operators.reshaping import union_all
from pressbox.sources.schemas import require_schema
from pressbox.sources.season_store import SeasonTable
from pressbox.sources.specs import GAME_TABLES
from pressbox.workspace import materialize, run_concurrently

CLEAN = "clean"
REPEAT = "repeat"
NEVER_NEGATIVE = (
    "b_pa",
    "b_ab",
    "b_r",
    "b_h",
    "b_d",
    "b_t",
    "b_hr",
    "b_rbi",
    "b_w",
    "b_k",
)
# A row's duplicates are regenerated in chunks of at most this size, distributed across tasks.
COPIES_PER_RUN = 10_000

_BATTING = GAME_TABLES["batting"]


def classify_batting_rows(batting: DataFrame, game_info: DataFrame) -> DataFrame:
    """Label each batting row with the first ``verdict`` that applies to it.

    rival_key: a different row has the same key. unknown_game: the game is not in ``game_info``.
    negative, ab_over_pa, hits_over_ab, extra_over_hits: the counters are invalid; null counters
    never fail a check. clean: all checks pass. repeat: an exact duplicate after the first copy.
    """
    require_schema(batting, _BATTING.schema, "batting")
    require_schema(game_info, GAME_TABLES["game_info"].schema, "game_info")
    hashed = batting.withColumn("key_hash", F.xxhash64(*_BATTING.primary_key))
    duplicate_hashes = hashed.groupBy("key_hash").count().where(F.col("count") > 1)
    # Use a sort-merge join: game IDs grow with the data, and Spark underestimates their size
    # from a compressed file.
    known_games = game_info.select("gid").distinct().hint("merge")
    unknown_games = (
        batting.select("gid").distinct().join(known_games, "gid", "left_anti")
    )
    duplicate_hashes, unknown_games = run_concurrently(
        batting.sparkSession,
        [partial(materialize, duplicate_hashes), partial(materialize, unknown_games)],
    )
    flagged = flag_candidates(hashed, duplicate_hashes, "key_hash", "has_rival")
    flagged = flag_candidates(flagged, unknown_games, "gid", "lacks_game")
    # Rows that are clean even if every candidate flag is a true positive skip the full comparison.
    is_clean = _verdict_expr() == CLEAN
    clean_rows = flagged.where(is_clean).select(
        *batting.columns, F.lit(CLEAN).alias("verdict")
    )
    suspect_rows = flagged.where(~is_clean).select(*batting.columns)
    return clean_rows.union(_classify_by_full_comparison(suspect_rows, unknown_games))


def quarantine_batting(
    batting: DataFrame,
    game_info: DataFrame,
    clean: SeasonTable,
    quarantine: SeasonTable,
) -> DataFrame:
    """Overwrite ``clean`` with the clean rows and ``quarantine`` with the rest and their verdicts.

    Returns row counts per season and verdict, read back from the written tables.
    """
    classified = classify_batting_rows(batting, game_info)
    is_clean = F.col("verdict") == CLEAN
    run_concurrently(
        batting.sparkSession,
        [
            partial(clean.write, classified.where(is_clean).drop("verdict")),
            partial(quarantine.write, classified.where(~is_clean)),
        ],
    )
    written_rows = union_all(
        [clean.read().withColumn("verdict", F.lit(CLEAN)), quarantine.read()]
    )
    return written_rows.groupBy("season", "verdict").agg(F.count("*").alias("n_rows"))


def _classify_by_full_comparison(batting: DataFrame, unknown: DataFrame) -> DataFrame:
    """Compute exact verdicts by shuffling full rows. The input must hold all rows for each key."""
    key_columns = list(_BATTING.primary_key)
    distinct_rows = materialize(
        batting.groupBy(*batting.columns).agg(F.count("*").alias("copies"))
    )
    conflicting_keys = (
        distinct_rows.groupBy(*key_columns)
        .agg((F.count("*") > 1).alias("has_rival"))
        .where("has_rival")
    )
    conflicting_keys, unknown = run_concurrently(
        batting.sparkSession,
        [
            partial(broadcast_if_small, conflicting_keys),
            partial(broadcast_if_small, unknown.withColumn("lacks_game", F.lit(True))),
        ],
    )
    first_occurrences = (
        distinct_rows.join(conflicting_keys, key_columns, "left")
        .join(unknown, "gid", "left")
        .select(*batting.columns, _verdict_expr().alias("verdict"))
    )
    duplicates = _get_duplicate_rows(distinct_rows).select(
        *batting.columns, F.lit(REPEAT).alias("verdict")
    )
    return first_occurrences.union(duplicates)


def _verdict_expr() -> Column:
    extra_base_hits = F.col("b_d").cast("int") + F.col("b_t") + F.col("b_hr")
    return (
        F.when(F.col("has_rival"), "rival_key")
        .when(F.col("lacks_game"), "unknown_game")
        .when(F.least(*NEVER_NEGATIVE) < 0, "negative")
        .when(F.col("b_ab") > F.col("b_pa"), "ab_over_pa")
        .when(F.col("b_h") > F.col("b_ab"), "hits_over_ab")
        .when(extra_base_hits > F.col("b_h"), "extra_over_hits")
        .otherwise(CLEAN)
    )


def _get_duplicate_rows(rows: DataFrame) -> DataFrame:
    """Expand each distinct row into its ``copies - 1`` duplicates."""
    chunk_starts = F.sequence(F.lit(1), F.col("copies") - 1, F.lit(COPIES_PER_RUN))
    chunk_size = F.least(F.col("copies") - F.col("start"), F.lit(COPIES_PER_RUN)).cast(
        "int"
    )
    return (
        rows.where(F.col("copies") > 1)
        .withColumn("start", F.explode(chunk_starts))
        .repartition(rows.sparkSession.sparkContext.defaultParallelism, "gid", "start")
        .withColumn("copy", F.explode(F.array_repeat(F.lit(0), chunk_size)))
    )
