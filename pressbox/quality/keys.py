"""Primary key and referential integrity checks."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox.functions.text import concat_columns, row_digest
from pressbox.operators.joins import apply_bloom_filter
from pressbox.operators.reshaping import union_all, union_labelled


def find_key_violations(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """The key values that occur more than once or hold a null.

    ``n_variants`` counts their different rows, so 1 means exact repeats only. A pass over the key
    alone finds the suspects, and whole rows are digested only if they pass a sieve of those.
    """
    has_null = _any_null(key_columns)
    is_violation = (F.col("n_rows") > 1) | has_null
    invalid_keys = (
        df.groupBy(*key_columns).agg(F.count("*").alias("n_rows")).where(is_violation)
    )
    return (
        apply_bloom_filter(df, invalid_keys, key_columns)
        .select(*key_columns, row_digest(df.columns).alias("_digest"))
        .groupBy(*key_columns)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("_digest").alias("n_variants"),
        )
        .where(is_violation)
        .select(
            concat_columns(key_columns).alias("key_text"),
            "n_rows",
            "n_variants",
            has_null.alias("has_null"),
        )
    )


def find_orphan_games(
    tables: Mapping[str, DataFrame], game_info: DataFrame
) -> DataFrame:
    """Return the games referenced by each table that are missing from ``game_info``."""
    game_refs = union_labelled(
        "table_name", {name: df.select("gid", "season") for name, df in tables.items()}
    )
    return (
        game_refs.groupBy("table_name", "gid")
        .agg(F.min("season").alias("season"), F.count("*").alias("n_rows"))
        .join(game_info.select("gid").distinct(), "gid", "left_anti")
        .select("table_name", "gid", "season", "n_rows")
    )


def find_unresolved_player_ids(
    tables: Iterable[DataFrame], people: DataFrame
) -> DataFrame:
    """Return the game-level player IDs with no match or multiple matches in the register."""
    id_usage = (
        union_all(df.select("id", "season") for df in tables)
        .groupBy("id")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("season").alias("first_season"),
            F.max("season").alias("last_season"),
        )
    )
    match_counts = people.groupBy(F.col("retro_id").alias("id")).agg(
        F.count("*").alias("n_people")
    )
    problem = F.when(F.col("n_people") == 0, "unmapped").otherwise("ambiguous")
    return (
        id_usage.join(match_counts, "id", "left")
        .fillna(0, "n_people")
        .where(F.col("n_people") != 1)
        .select(
            "id",
            problem.alias("problem"),
            "n_people",
            "n_rows",
            "first_season",
            "last_season",
        )
    )


def _any_null(columns: Sequence[str]) -> Column:
    return F.array_contains(F.array(*(F.isnull(name) for name in columns)), True)
