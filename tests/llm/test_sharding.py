"""Tests for sharding: exact shard sizes, lossless round trips and shuffle uniformity."""

from __future__ import annotations

from collections import Counter
from math import comb
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from pressbox.llm import jobs
from pressbox.llm.distributions import hypergeometric
from pressbox.llm.sharding import (
    communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import (
    assert_no_python_udfs,
    assert_colliding_columns_preserved,
    write_input_tables,
    create_documents_df,
    make_edge_case_documents,
    add_colliding_columns,
)
from tests.support.frames import assert_rows_equal, create_df, collect_sorted_rows


def collect_samples(spark, n_samples: int, *params: int) -> list[int]:
    sample_col = hypergeometric(*(F.lit(n).cast("long") for n in params), F.col("id"))
    return [row[0] for row in spark.range(n_samples).select(sample_col).collect()]


def test_samples_follow_hypergeometric_distribution(spark):
    observed = Counter(collect_samples(spark, 20_000, 7, 20, 16))
    expected = {
        k: 20_000 * comb(7, k) * comb(13, 16 - k) / comb(20, 16) for k in range(3, 8)
    }
    assert observed.keys() == expected.keys()
    assert sum((observed[k] - mean) ** 2 / mean for k, mean in expected.items()) < 18.5


def test_large_population_samples_have_expected_mean_and_std(spark):
    samples = np.array(collect_samples(spark, 200, 10**10, 4 * 10**10, 10**5))
    expected_std = (10**5 * 0.25 * 0.75) ** 0.5
    assert abs(samples.mean() - 25_000) < 4 * expected_std / 200**0.5
    assert samples.std() == pytest.approx(expected_std, rel=0.2)


def test_communication_matrix_sums_match_partition_and_shard_sizes(spark):
    sizes = [(3 * i, 1 + i % 7 * 30) for i in range(70)]
    sizes_df = create_df(spark, "partition int, size long", sizes)
    matrix = dict(
        collect_sorted_rows(
            communication_matrix(sizes_df, len(sizes), shards=6, seed=1)
        )
    )
    assert [(partition, sum(quotas)) for partition, quotas in matrix.items()] == sizes
    total = sum(size for _, size in sizes)
    assert list(map(sum, zip(*matrix.values()))) == [
        len(range(n, total, 6)) for n in range(6)
    ]
    assert min(map(min, matrix.values())) >= 0


def test_shuffle_is_uniform_and_deterministic_per_seed(spark, many_tasks):
    df = spark.range(0, 6000, 1, 5)
    assignments = collect_sorted_rows(shuffle_into_shards(df, 6))
    assert assignments == collect_sorted_rows(shuffle_into_shards(df, 6))
    assert assignments != collect_sorted_rows(shuffle_into_shards(df, 6, seed=1))
    observed = Counter(
        (row_id // 1000, shard, slot // 500) for row_id, shard, slot in assignments
    )
    assert (
        25
        < sum((count - 6000 / 72) ** 2 / (6000 / 72) for count in observed.values())
        < 95
    )


@pytest.mark.parametrize("count", [0, 200])
def test_job_assigns_each_row_exactly_once(spark, tmp_path, count):
    rows = [*make_edge_case_documents(), *[(1, "same")] * count]
    result_df = jobs.shuffled_shards(spark, write_input_tables(tmp_path, rows))
    assert_no_python_udfs(result_df)
    actual = result_df.toArrow()
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(raw) + 8, crc32(raw), "rows", None) for doc_id, raw in encoded_rows
    ]
    assert_rows_equal(actual.drop_columns(["shard", "slot"]), expected)
    assert_rows_equal(
        actual.select(["slot", "shard"]), [divmod(n, 24) for n in range(len(rows))]
    )


def test_written_shards_preserve_all_rows_and_columns(spark, tmp_path):
    docs_df = add_colliding_columns(
        create_documents_df(spark, make_edge_case_documents()),
        "shard",
        "rank",
        "partition",
    )
    write_shards(shuffle_into_shards(docs_df, 2), str(tmp_path / "shards"))
    assert sorted(path.name for path in tmp_path.glob("shards/shard=*")) == [
        "shard=0",
        "shard=1",
    ]
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows_equal(written_df.select("doc_id", "text"), make_edge_case_documents())
    assert_colliding_columns_preserved(written_df.collect())
