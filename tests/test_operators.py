"""Compare the generic operators with brute-force results on edge case inputs."""

from __future__ import annotations

import math
import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from pressbox.operators import joins
from pressbox.operators.neighbours import nearest_neighbours
from pressbox.operators.ordering import top_n, with_lag, with_rank
from pressbox.workspace import stored, materialize_result
from tests.support.frames import assert_rows_equal, create_df, get_physical_plan


@pytest.fixture
def numbers(spark, tmp_path):
    spark.range(10_000).withColumnRenamed("id", "key").write.parquet(
        str(tmp_path / "numbers")
    )
    return spark.read.parquet(str(tmp_path / "numbers"))


def keys(spark, values):
    return create_df(spark, "key bigint", [(value,) for value in values])


@pytest.mark.parametrize("values", [[3, 3, 5, None, -1], range(0, 20_000, 20)])
def test_semi_join_broadcasts_small_and_large_key_sets(spark, numbers, values):
    result = joins.semi_join(numbers, keys(spark, values), "key")
    assert "BroadcastHashJoin" in get_physical_plan(result)
    assert_rows_equal(
        result, [(key,) for key in set(range(10_000)).intersection(values)]
    )


def test_keys_over_broadcast_threshold_use_prefiltered_sort_merge_join(
    spark, numbers, no_broadcasts
):
    keys_df = keys(spark, [*range(0, 20_000, 20), 0, None])
    result = joins.semi_join(numbers, keys_df, "key")
    assert "SortMergeJoin" in get_physical_plan(result)
    assert_rows_equal(result, [(key,) for key in range(0, 10_000, 20)])
    assert joins.prefiltered_join(numbers, keys_df, "key").count() == 501


def test_broadcast_eligibility_depends_on_bytes_not_row_count(spark):
    wide_df = spark.range(3).select(
        F.array(F.repeat(F.lit("x"), 4 * 2**20)).alias("texts")
    )
    assert joins.measure_size(wide_df) == (3, False)
    assert joins.measure_size(spark.range(1000)) == (1000, True)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, numbers):
    df = numbers.union(keys(spark, [None]))
    expected = {*range(0, 10_000, 10), None}
    actual = {
        row.key
        for row in joins.apply_bloom_filter(
            df, keys(spark, expected), ["key"]
        ).collect()
    }
    assert expected <= actual and len(actual) < len(expected) + 10


def test_materialize_result_deletes_only_intermediate_files(spark):
    input_df = stored(spark.range(3))
    intermediates = []

    def compute():
        intermediates.append(stored(input_df.union(input_df)))
        intermediates.append(
            materialize_result(lambda: stored(intermediates[0]), "inner")
        )
        return intermediates[1]

    assert materialize_result(compute, "outer").count() == 6 and input_df.count() == 3
    files = [
        Path(urlparse(file).path) for df in intermediates for file in df.inputFiles()
    ]
    assert files and not any(file.exists() for file in files)


def test_top_n_breaks_ties_and_handles_fewer_than_n_rows(spark):
    df = create_df(
        spark, "name string, score int", [("b", 2), ("a", 2), ("c", 5), ("d", 1)]
    )
    assert_rows_equal(top_n(df, "score", "name", 2), [(1, "c", 5), (2, "a", 2)])
    assert top_n(df, "score", "name", 9).count() == 4
    assert top_n(df.limit(0), "score", "name", 9).count() == 0


def test_ties_share_a_rank(spark):
    df = create_df(
        spark, "league string, score int", [("x", 5), ("x", 5), ("x", -1), ("y", 0)]
    )
    expected = [("x", 5, 1), ("x", 5, 1), ("x", -1, 3), ("y", 0, 1)]
    assert_rows_equal(with_rank(df, ["league"], "score", "rank"), expected)


def test_lag_crosses_period_boundaries(spark):
    rows = [("a", 1), ("a", 2), ("a", 35), ("a", 71), ("a", 72), ("b", 36)]
    result = with_lag(
        create_df(spark, "name string, day int", rows),
        group="name",
        order=["day"],
        period=F.floor(F.col("day") / 10),
        value="day",
        name="before",
    )
    assert_rows_equal(
        result, [(*row, day) for row, day in zip(rows, [None, 1, 2, 35, 71, None])]
    )


def generate_points(shape: str) -> list[tuple]:
    rng = random.Random(shape)

    def sample_point(index: int) -> tuple:
        if shape == "lattice":
            return tuple(rng.randrange(4) / 4 for _ in range(3))
        if shape == "a third alike" and index % 3 == 0:
            return 0.5, 0.5, 0.5
        if shape == "line":
            return 0.0, 0.0, rng.random() ** 8
        return rng.gauss(0, 1), rng.random(), rng.expovariate(5)

    return [(f"p{index}", *sample_point(index)) for index in range(300)]


def compute_expected_neighbours(points: list[tuple], k: int) -> list[tuple]:
    expected = []
    for point_id, *coords in points:
        candidates = sorted(
            (
                math.sqrt(sum((a - b) ** 2 for a, b in zip(coords, other_coords))),
                other_id,
            )
            for other_id, *other_coords in points
            if other_id != point_id
        )
        expected += [
            (point_id, rank, other_id, dist)
            for rank, (dist, other_id) in enumerate(candidates[:k], start=1)
        ]
    return expected


@pytest.mark.parametrize(
    ("shape", "points_per_cell"),
    [("spread", 4), ("lattice", 20), ("a third alike", 20), ("line", 20)],
)
def test_neighbours_are_exact_across_cells(spark, shape, points_per_cell):
    points = create_df(
        spark, "id string, x double, y double, z double", generate_points(shape)
    )
    assert_rows_equal(
        nearest_neighbours(points, 5, points_per_cell),
        compute_expected_neighbours(generate_points(shape), 5),
    )


@pytest.mark.parametrize("n_points", [0, 1, 3])
def test_fewer_points_than_neighbours(spark, n_points):
    points = generate_points("spread")[:n_points]
    result = nearest_neighbours(
        create_df(spark, "id string, x double, y double, z double", points), 5
    )
    assert_rows_equal(result, compute_expected_neighbours(points, 5))
