"""Tests that compare approximate aggregates with exact results."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pressbox.analytics import estimates
from pressbox.plans import statistics
from tests.support.frames import (
    assert_rows_equal,
    run_query,
    collect_sorted_rows,
    table,
)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact_rows = run_query(
        data_dir,
        """
        SELECT coalesce(season::VARCHAR, 'all') AS period, count(*),
               count(DISTINCT batter), count(DISTINCT pitcher), count(DISTINCT (batter, pitcher))
        FROM plays WHERE pa = 1 AND batter IS NOT NULL AND pitcher IS NOT NULL
        GROUP BY ROLLUP (season) ORDER BY period
        """,
    )
    approx_rows = collect_sorted_rows(
        statistics.approx_distinct_matchups(spark, data_dir)
    )
    for actual, expected in zip(approx_rows, exact_rows, strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.03, abs=2)


def test_approx_distinct_counts_ignore_duplicates_order_and_partitioning(spark):
    plays_df = spark.range(0, 60_000, numPartitions=1).select(
        F.lit(1).alias("pa"),
        F.lit(2024).alias("season"),
        (F.col("id") % 3_000).cast("string").alias("batter"),
        (F.col("id") % 20_011).cast("string").alias("pitcher"),
    )
    baseline = collect_sorted_rows(
        estimates.approx_matchup_counts(plays_df).drop("n_rows")
    )
    assert baseline[0][1:] == pytest.approx((3_000, 20_011, 60_000), rel=0.03)
    for variant_df in (
        plays_df.union(plays_df).repartition(7),
        plays_df.sortWithinPartitions(F.desc("pitcher")),
    ):
        assert (
            collect_sorted_rows(
                estimates.approx_matchup_counts(variant_df).drop("n_rows")
            )
            == baseline
        )


def test_empty_input_returns_zero_matchup_counts(spark):
    assert_rows_equal(
        estimates.approx_matchup_counts(table(spark, "plays", [])),
        [("all", 0, 0, 0, 0)],
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact_rows = run_query(
        data_dir,
        """
        SELECT season, list(length) FROM (
            SELECT min(season) AS season, sum(nump) AS length
            FROM (
                SELECT DISTINCT gid, pn, pitcher AS id, season, nump FROM plays
                WHERE gametype = 'regular' AND pa = 1
            )
            SEMI JOIN (FROM pitching WHERE stattype = 'value' AND p_gs = 1) USING (gid, id)
            GROUP BY gid, id HAVING count(nump) = count(*)
        )
        GROUP BY season ORDER BY season
        """,
    )
    approx_rows = collect_sorted_rows(
        statistics.approx_start_length_quantiles(spark, data_dir)
    )
    for (season, n_starts, *quantiles), (expected_season, lengths) in zip(
        approx_rows, exact_rows, strict=True
    ):
        assert (season, n_starts) == (expected_season, len(lengths))
        for probability, length in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            assert length in lengths
            assert np.mean(np.less(lengths, length)) <= probability + 0.01
            assert np.mean(np.less_equal(lengths, length)) >= probability - 0.01
