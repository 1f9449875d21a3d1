"""Rank and lag operations that avoid sorting a whole group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressbox.operators.joins import broadcast_if_small
from pressbox.workspace import materialize


def top_n(df: DataFrame, score: str, tiebreaker: str, n: int) -> DataFrame:
    """Return the ``n`` rows with the highest ``score``, numbered from 1 in a ``place`` column."""
    top_rows = df.orderBy(F.desc(score), tiebreaker).limit(n)
    entry = F.struct(
        (-F.col(score)).alias("order"), tiebreaker, F.struct("*").alias("row")
    )
    return (
        top_rows.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select(F.posexplode("entries.row").alias("index", "row"))
        .select((F.col("index") + 1).alias("place"), "row.*")
    )


def with_rank(df: DataFrame, group: Sequence[str], score: str, name: str) -> DataFrame:
    """Add each row's SQL ``RANK`` within its group, by descending score, as bigint column ``name``.

    Only the histogram of scores is sorted, so this suits low-cardinality scores such as counts.
    The group and score columns must be non-null.
    """
    materialized = materialize(df)
    preceding = (
        Window.partitionBy(*group)
        .orderBy(F.desc(score))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = (
        materialized.groupBy(*group, score)
        .agg(F.count("*").alias("_rows"))
        .select(
            *group,
            score,
            (F.coalesce(F.sum("_rows").over(preceding), F.lit(0)) + 1).alias(name),
        )
    )
    return materialized.join(broadcast_if_small(ranks), [*group, score]).select(
        *df.columns, name
    )


def with_lag(
    df: DataFrame,
    group: str,
    order: Sequence[str],
    period: Column,
    value: str,
    name: str,
) -> DataFrame:
    """Add the previous row's ``value`` within the group as ``name``; null for the first row.

    ``period`` splits a group into partitions that are sorted independently. It must be
    non-decreasing along ``order``. The group, period and value must all be non-null.
    """
    materialized = materialize(df.withColumn("_period", period))
    boundary_values = (
        materialized.groupBy(group, "_period")
        .agg(F.max_by(value, F.struct(*order)).alias("_last"))
        .withColumn(
            "_carried",
            F.lag("_last").over(Window.partitionBy(group).orderBy("_period")),
        )
    )
    lag_in_period = F.lag(value).over(
        Window.partitionBy(group, "_period").orderBy(*order)
    )
    return (
        materialized.withColumn(name, lag_in_period)
        .join(boundary_values, [group, "_period"])
        .select(*df.columns, F.coalesce(name, "_carried").alias(name))
    )
