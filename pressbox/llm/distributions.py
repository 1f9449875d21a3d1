"""Binomial and hypergeometric distributions as column expressions, for counts of any size."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from pressbox.llm.frames import let


def binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """Return the probability of at most ``k`` successes in ``n`` trials by summing the PMF."""
    low, high = _tail_bounds(n * p, n * p * (1 - p))

    def pmf(i: Column) -> Column:
        log_comb = _log_factorial(n) - _log_factorial(i) - _log_factorial(n - i)
        return F.exp(log_comb + i * math.log(p) + (n - i) * math.log1p(-p))

    counts = F.sequence(F.least(F.greatest(low, F.lit(0)), k), F.least(high, k))
    return F.least(
        F.aggregate(counts, F.lit(0.0), lambda acc, i: acc + pmf(i)), F.lit(1.0)
    )


def hypergeometric(
    successes: Column, population: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in ``draws`` from ``population`` without replacement.

    Uses the Gumbel-max trick: each count gets an exponential variate with its probability as the
    rate, and the smallest is selected. This requires only the ratios of consecutive probabilities.
    """
    failures = population - successes
    mean = draws * (successes / F.greatest(population, F.lit(1)))
    low, high = _tail_bounds(mean, mean)
    counts = F.sequence(
        F.greatest(low, draws - failures, F.lit(0)), F.least(high, successes, draws)
    )

    def update_argmin(acc: Column, k: Column) -> Column:
        log_time = (
            F.log(-F.log(_bits_to_uniform(F.xxhash64(seed, k)))) - acc["log_rate"]
        )
        pmf_ratio = ((successes - k) / (k + 1)) * (
            (draws - k) / (failures - draws + k + 1)
        )
        best = F.least(
            acc["winner"], F.struct(log_time.alias("time"), k.alias("count"))
        )
        log_rate = acc["log_rate"] + F.log(pmf_ratio)
        return F.struct(log_rate.alias("log_rate"), best.alias("winner"))

    initial = F.expr(
        "struct(0D AS log_rate, struct(double('inf') AS time, 0L AS count) AS winner)"
    )
    return F.aggregate(counts, initial, update_argmin)["winner"]["count"]


def multivariate_hypergeometric(sizes: Column, draws: Column, seed: Column) -> Column:
    """Sample per-class counts for ``draws`` without replacement, given the class ``sizes``."""

    def sample_class(acc: Column, size: Column) -> Column:
        class_seed = F.xxhash64(seed, F.size(acc["drawn"]))
        return let(
            hypergeometric(size, acc["total"], acc["draws"], class_seed),
            lambda count: F.struct(
                (acc["total"] - size).alias("total"),
                (acc["draws"] - count).alias("draws"),
                F.array_append(acc["drawn"], count).alias("drawn"),
            ),
        )

    empty_counts = F.array().cast("array<long>").alias("drawn")
    initial = F.struct(
        array_sum(sizes).alias("total"), draws.alias("draws"), empty_counts
    )
    return F.aggregate(sizes, initial, sample_class)["drawn"]


def array_sum(counts: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(counts, F.lit(0).cast("long"), lambda acc, count: acc + count)


def _tail_bounds(mean: Column, variance: Column) -> tuple[Column, Column]:
    """Return bounds outside which the total probability mass is below double precision."""
    margin = 10 * F.sqrt(variance) + 30
    return F.floor(mean - margin), F.ceil(mean + margin)


def _bits_to_uniform(bits: Column) -> Column:
    return (F.shiftrightunsigned(bits, 12) + 0.5) / 2.0**52


def _log_factorial(n: Column) -> Column:
    x = n.cast("double")
    stirling = (
        x * F.log(x) - x + F.log(2 * math.pi * x) / 2 + 1 / (12 * x) - 1 / (360 * x**3)
    )
    return F.when(n <= 20, F.log(F.factorial(n.cast("int")))).otherwise(stirling)
