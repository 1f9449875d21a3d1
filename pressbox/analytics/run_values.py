"""Run expectancy by base-out state, and runs added per batter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressbox.analytics.records import deduplicate_plays, deduplicate_plays_by_game
from pressbox.functions.baseball import (
    BASE_OUT_STATES,
    OUTS_PER_INNING,
    base_out_state,
    ends_plate_appearance,
    is_regular_season,
    decode_base_out_state,
)
from pressbox.functions.numbers import coalesce_zero, named_sums
from pressbox.operators.joins import broadcast_if_small
from pressbox.workspace import materialize

# The absorbing state reached on the third out, numbered after the 24 base-out states.
_END_OF_INNING_STATE = BASE_OUT_STATES


def run_expectancy(plays: DataFrame) -> DataFrame:
    """Compute mean remaining runs in the half-inning and scoring probability per season and state."""
    return (
        _with_remaining_runs(plays)
        .groupBy("season", *decode_base_out_state("before"))
        .agg(
            F.count("*").alias("n_plays"),
            F.avg("remaining").alias("expected_runs"),
            F.avg((F.col("remaining") > 0).cast("int")).alias("score_share"),
        )
    )


def runs_added(plays: DataFrame) -> DataFrame:
    """Sum runs scored plus the change in run expectancy (RE24) per batter and season.

    A play is skipped if no play that season starts from its end state, as its value is undefined.
    """
    credited_batter = F.when(ends_plate_appearance(), F.col("batter")).alias("batter")
    transitions = materialize(
        _with_remaining_runs(plays, credited_batter).select(
            "season", "batter", "before", "after", "runs", "remaining"
        )
    )
    expectancy_by_season = (
        transitions.groupBy("season", "before")
        .agg(F.avg("remaining").alias("runs"))
        .groupBy("season")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("before", "runs"))).alias(
                "expected"
            )
        )
    )

    def get_expected_runs(state_column: str) -> Column:
        expectancy = F.try_element_at("expected", F.col(state_column))
        return F.when(F.col(state_column) == _END_OF_INNING_STATE, 0.0).otherwise(
            expectancy
        )

    run_value = F.col("runs") + get_expected_runs("after") - get_expected_runs("before")
    return (
        transitions.where(F.col("batter").isNotNull())
        .join(broadcast_if_small(expectancy_by_season), "season")
        .withColumn("worth", run_value)
        .groupBy("batter", "season")
        .agg(F.count("worth").alias("n_plays"), F.sum("worth").alias("run_value"))
        .where(F.col("n_plays") > 0)
    )


def markov_expectancy(plays: DataFrame, steps: int = 20) -> DataFrame:
    """Compute each team's expected runs per state within ``steps`` plays, from observed transitions.

    A team's Markov chain has at most 24 by 25 transition counts regardless of input size, so it
    fits in one row and the iterations need no further shuffle.
    """
    is_eligible = (
        is_regular_season()
        & F.col("batteam").isNotNull()
        & F.col("outs_post").isNotNull()
    )
    state_stats = F.struct("n_plays", "runs", "moves")
    chains = (
        deduplicate_plays(
            plays.where(
                is_eligible & F.col("outs_pre").between(0, OUTS_PER_INNING - 1)
            ),
            "batteam",
            "runs",
            base_out_state("pre").alias("before"),
            F.coalesce(base_out_state("post"), F.lit(_END_OF_INNING_STATE)).alias(
                "after"
            ),
        )
        .groupBy("batteam", "before", "after")
        .agg(F.count("*").alias("n_plays"), *named_sums(runs="runs"))
        .groupBy("batteam", "before")
        .agg(
            *named_sums(n_plays="n_plays", runs="runs"),
            F.sort_array(F.collect_list(F.struct("after", "n_plays"))).alias("moves"),
        )
        .groupBy("batteam")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("before", state_stats))).alias(
                "chain"
            )
        )
    )

    def update_values(values: Column, _: Column) -> Column:
        def compute_state_value(_: Column, state_index: Column) -> Column:
            source_state = F.try_element_at("chain", state_index)
            total_runs = F.aggregate(
                source_state["moves"],
                source_state["runs"].cast("double"),
                lambda acc, transition: acc
                + transition["n_plays"] * values[transition["after"]],
            )
            return F.coalesce(total_runs / source_state["n_plays"], F.lit(0.0))

        return F.transform(values, compute_state_value)

    initial_values = F.array_repeat(F.lit(0.0), BASE_OUT_STATES + 1)
    return (
        chains.withColumn(
            "values",
            F.aggregate(F.array_repeat(F.lit(0), steps), initial_values, update_values),
        )
        .select("batteam", "values", F.explode("chain").alias("before", "state"))
        .select(
            "batteam",
            *decode_base_out_state("before"),
            "state.n_plays",
            F.col("values")[F.col("before")].alias("expected_runs"),
        )
    )


def _with_remaining_runs(plays: DataFrame, *columns: Column) -> DataFrame:
    """Return plays with a valid starting state from completed regular-season half-innings.

    Adds the ``before`` and ``after`` states and the ``remaining`` runs, including the play's own.
    """
    half_inning_window = Window.partitionBy("gid", "inning", "top_bot")
    is_third_out = F.col("outs_post") == OUTS_PER_INNING
    end_state = F.when(is_third_out, _END_OF_INNING_STATE).otherwise(
        base_out_state("post")
    )
    return (
        deduplicate_plays_by_game(
            plays.where(
                is_regular_season()
                & F.col("inning").isNotNull()
                & F.col("top_bot").isNotNull()
            ),
            *("season", "inning", "top_bot"),
            coalesce_zero("runs").alias("runs"),
            base_out_state("pre").alias("before"),
            end_state.alias("after"),
            *columns,
        )
        .withColumns(
            {
                "remaining": F.sum("runs").over(
                    half_inning_window.orderBy(F.desc("pn"))
                ),
                "completed": F.max("after").over(half_inning_window)
                == _END_OF_INNING_STATE,
            }
        )
        .where(F.col("completed") & F.col("before").isNotNull())
    )
