"""A uniform shuffle into shards of exact sizes, using a hypergeometric communication matrix.

In a uniformly random permutation, the row counts sent from each partition to each shard follow a
multivariate hypergeometric distribution (Gustedt, 2003). Sampling those counts first leaves only
local permutations and one exchange, with no global sort or row numbering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressbox.errors import RequestError
from pressbox.llm.distributions import array_sum, multivariate_hypergeometric
from pressbox.llm.frames import nest_columns, let, unnest_columns
from pressbox.operators.joins import broadcast_if_small
from pressbox.workspace import stored

# Number of low bits that monotonically_increasing_id() uses for the row index in a partition.
_RANK_BITS = 33
# Number of recursive splits between repartitions while sampling the matrix.
_SPLITS_PER_STAGE = 6


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, 0-based ``slot`` within that shard.

    Shard sizes differ by at most one, with the larger shards first, and every such assignment is
    equally likely. The result is deterministic for a given seed and input partitioning.

    Assignment ignores row values, so nulls, long texts and duplicates need no special handling
    and cannot cause key skew. With fewer rows than shards, the last shards are empty.
    """
    if shards < 1:
        raise RequestError("There must be at least one shard.")
    # Materialize the local order so that a task retry cannot send a row to a different shard.
    permuted_df = stored(
        nest_columns(
            df, F.xxhash64(F.lit(seed), F.monotonically_increasing_id()).alias("draw")
        )
        .sortWithinPartitions("draw")
        .select(
            "row",
            F.spark_partition_id().alias("partition"),
            (F.monotonically_increasing_id() % 2**_RANK_BITS).alias("rank"),
        ),
        "permuted",
    )
    sizes_df = stored(
        permuted_df.groupBy("partition").agg(F.count("*").alias("size")), "sizes"
    )
    n_partitions = max(sizes_df.count(), 1)
    shard_boundaries = communication_matrix(
        sizes_df, n_partitions, shards, seed
    ).select("partition", _prefix_sums(F.col("quotas")).alias("cuts"))

    # A shard may be far too large for one task, so sort it in sections (ranges of the random key).
    random_key = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "partition", "rank"), 11) / 2.0**53
    )
    sharded_df = permuted_df.join(
        broadcast_if_small(shard_boundaries), "partition"
    ).select(
        "row",
        _binary_search_floor(F.col("cuts"), F.col("rank"), shards).alias("shard"),
        F.floor(random_key * _sections_per_shard(df, n_partitions, shards)).alias(
            "section"
        ),
        F.struct(random_key, "partition", "rank").alias("draw"),
    )
    offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("section")
    ) - F.col("count")
    offsets_df = (
        sharded_df.groupBy("shard", "section").count().withColumn("earlier", offset)
    )
    row_num = F.row_number().over(
        Window.partitionBy("shard", "section").orderBy("draw")
    )
    joined_df = sharded_df.join(offsets_df.drop("count"), ["shard", "section"])
    return unnest_columns(
        joined_df.withColumn("slot", F.col("earlier") + row_num - 1), "shard", "slot"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``, with each file sorted by ``slot``."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def communication_matrix(
    sizes_df: DataFrame, n_partitions: int, shards: int, seed: int
) -> DataFrame:
    """Sample the per-shard row counts (``quotas``) for each ``partition`` of a given ``size``.

    Shard sizes are split between two halves of the partitions with one draw, recursing down to
    single partitions. The halves are independent, so Spark samples them in parallel.
    """
    quota_sql = f"(sum(size) + {shards} - number) div {shards}"
    root_df = sizes_df.agg(
        F.sort_array(F.collect_list(F.struct("partition", "size"))).alias("members"),
        F.expr(f"transform(sequence(1, {shards}), number -> {quota_sql})").alias(
            "quotas"
        ),
    )
    halves = F.inline(_split_quotas(F.col("members"), F.col("quotas"), seed))
    splits_df = root_df.where(F.size("members") > 0)
    for depth in range(1, (n_partitions - 1).bit_length() + 1):
        splits_df = splits_df.select(halves)
        if depth % _SPLITS_PER_STAGE == 0:
            splits_df = splits_df.repartition(2**depth // 8)
    return splits_df.select(
        F.col("members")[0]["partition"].alias("partition"), "quotas"
    )


def _split_quotas(members: Column, quotas: Column, seed: int) -> Column:
    def build_split(split_members: Column, split_quotas: Column) -> Column:
        return F.struct(split_members.alias("members"), split_quotas.alias("quotas"))

    n_members = F.size(members)
    midpoint = F.shiftright(n_members, 1)
    left = F.slice(members, 1, midpoint)
    right = F.slice(members, midpoint + 1, n_members)
    split_seed = F.xxhash64(F.lit(seed), members)
    splits = let(
        multivariate_hypergeometric(quotas, array_sum(left["size"]), split_seed),
        lambda sample: F.array(
            build_split(left, sample),
            build_split(right, F.zip_with(quotas, sample, lambda a, b: a - b)),
        ),
    )
    return F.when(n_members > 1, splits).otherwise(
        F.array(build_split(members, quotas))
    )


def _sections_per_shard(df: DataFrame, n_partitions: int, shards: int) -> int:
    """Return the number of sections per shard needed to roughly balance the shuffle tasks."""
    n_tasks = max(
        n_partitions, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return -(-64 * n_tasks // shards)


def _prefix_sums(counts: Column) -> Column:
    """Return the cumulative sums of ``counts``, with a leading 0."""
    return F.aggregate(
        counts,
        F.array(F.lit(0).cast("long")),
        lambda acc, count: F.array_append(acc, F.element_at(acc, -1) + count),
    )


def _binary_search_floor(sorted_array: Column, value: Column, length: int) -> Column:
    """Binary search an ascending array for the index of the last element <= ``value``."""
    steps = F.lit([2**power for power in reversed(range(length.bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda i, step: F.when(
            F.get(sorted_array, i + step) <= value, i + step
        ).otherwise(i),
    )
