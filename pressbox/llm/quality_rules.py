"""Quality cutoffs with a guaranteed bound on the false rejection rate.

Implements *Learn then Test* (Angelopoulos et al., 2021). A cutoff for each signal is fitted on a
quarter of the labelled documents, then all cutoffs are relaxed into increasingly lenient levels.
The remaining labelled documents are used to select the strictest valid level for each stratum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressbox.errors import RequestError
from pressbox.llm.distributions import binomial_cdf
from pressbox.llm.frames import nest_columns, unnest_columns
from pressbox.operators.joins import broadcast_if_small
from pressbox.workspace import stored

# Proposed cutoffs are multiples of 1 / CUTOFF_GRID_SIZE.
CUTOFF_GRID_SIZE = 200
# Number of levels between the proposed cutoffs and a cutoff of 1, which rejects nothing.
NUM_CUTOFF_LEVELS = 20
# Cost of rejecting a good document relative to accepting a bad one, when proposing cutoffs.
FALSE_REJECTION_COST = 3


def calibrate_cutoffs(
    stats_df: DataFrame,
    labels: DataFrame,
    stratum: str,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Return one row of ``cutoffs`` for each ``stratum`` where a level passes the holdout test.

    ``stats_df`` comes from :func:`pressbox.llm.text_statistics.with_text_statistics`, and
    ``labels`` has ``doc_id`` and ``quality`` (1 for good). With the given confidence, *all* strata
    simultaneously reject at most ``max_false_rejection`` of the good documents that pass the base
    rules. ``n_good``, ``n_rejected`` and the exact binomial ``p_value`` report the test. Strata
    get a Bonferroni correction; the levels are nested, so they form a fixed sequence and need none.

    Null is treated as its own stratum. Null ids, null labels and conflicting labels are ignored,
    and duplicate rows count once.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise RequestError(
            "max_false_rejection and confidence must lie between 0 and 1."
        )
    examples = stored(_build_labelled_examples(stats_df, labels, stratum))
    is_train = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    levels = _build_cutoff_levels(_propose_cutoffs(examples.where(is_train)))

    rejections = [
        F.count_if(F.size(_signals_above_cutoffs(F.col("signals"), level)) > 0)
        for level in levels
    ]
    holdout_counts = stored(
        examples.where(~is_train & F.col("good"))
        .groupBy("stratum")
        .agg(F.count("*").alias("n_good"), F.array(*rejections).alias("rejections"))
    )
    p_value = binomial_cdf(F.col("n_rejected"), F.col("n_good"), max_false_rejection)
    return (
        holdout_counts.select(
            "stratum", "n_good", F.posexplode("rejections").alias("rung", "n_rejected")
        )
        .withColumn("p_value", p_value)
        .where(F.col("p_value") * holdout_counts.count() <= 1 - confidence)
        .groupBy("stratum")
        .agg(
            F.min(F.struct("rung", "n_good", "n_rejected", "p_value")).alias(
                "strictest"
            )
        )
        .select("stratum", "strictest.*")
        .withColumn("cutoffs", F.array(*levels)[F.col("rung")])
    )


def apply_cutoffs(
    stats_df: DataFrame, calibration: DataFrame, stratum: str
) -> DataFrame:
    """Add ``failed_rules`` (the signals above their cutoffs) and the ``kept`` flag.

    A document is kept if it passes the base rules and no signal strictly exceeds its cutoff.
    For strata missing from ``calibration``, only the base rules apply.
    """
    cutoffs = broadcast_if_small(
        calibration.select(F.col("stratum").alias("certified"), "cutoffs")
    )
    evaluated_df = (
        nest_columns(stats_df, F.col(stratum).alias("stratum"))
        .join(cutoffs, F.col("stratum").eqNullSafe(F.col("certified")), "left")
        .withColumn(
            "failed_rules",
            _signals_above_cutoffs(F.col("row.signals"), F.col("cutoffs")),
        )
    )
    passes_rules = ~F.col("row.base_failed") & (F.size("failed_rules") == 0)
    return unnest_columns(evaluated_df, "failed_rules", passes_rules.alias("kept"))


def _build_labelled_examples(
    stats_df: DataFrame, labels: DataFrame, stratum: str
) -> DataFrame:
    consistent_labels = (
        labels.groupBy("doc_id")
        .agg(F.min("quality").alias("worst"), F.max("quality").alias("best"))
        .where("worst = best")
        .select("doc_id", (F.col("best") == 1).alias("good"))
    )
    return (
        stats_df.where("NOT base_failed AND doc_id IS NOT NULL")
        .select(
            "doc_id",
            F.col(stratum).alias("stratum"),
            F.map_entries("signals").alias("pairs"),
        )
        .distinct()
        .join(consistent_labels, "doc_id")
        .select(
            "doc_id", "stratum", "good", F.map_from_entries("pairs").alias("signals")
        )
    )


def _propose_cutoffs(examples: DataFrame) -> dict[str, float]:
    """Return the midpoint of the best cutoff range for each signal with a positive gain."""
    signal_window = Window.partitionBy("signal").orderBy(F.desc("step"))
    next_step = F.lead("step").over(signal_window)
    best_cutoffs = (
        examples.select("good", F.explode("signals").alias("signal", "share"))
        .groupBy("signal", F.ceil(F.col("share") * CUTOFF_GRID_SIZE).alias("step"))
        .agg(
            F.sum(F.when(F.col("good"), -FALSE_REJECTION_COST).otherwise(1)).alias(
                "gain"
            )
        )
        .select(
            "signal",
            F.sum("gain").over(signal_window).alias("gain"),
            (F.floor((F.col("step") + next_step) / 2) / CUTOFF_GRID_SIZE).alias(
                "cutoff"
            ),
        )
        .where("gain > 0 AND cutoff IS NOT NULL")
        .groupBy("signal")
        .agg(F.max(F.struct("gain", "cutoff"))["cutoff"])
    )
    return dict(sorted(best_cutoffs.collect()))


def _build_cutoff_levels(proposed_cutoffs: dict[str, float]) -> list[Column]:
    def relax_cutoffs(slack: float) -> Column:
        cutoffs = [
            cutoff + (1 - cutoff) * slack for cutoff in proposed_cutoffs.values()
        ]
        return F.map_from_arrays(F.lit(list(proposed_cutoffs)), F.lit(cutoffs)).cast(
            "map<string, double>"
        )

    return [
        relax_cutoffs((level / NUM_CUTOFF_LEVELS) ** 2)
        for level in range(NUM_CUTOFF_LEVELS)
    ]


def _signals_above_cutoffs(signals: Column, cutoffs: Column) -> Column:
    return F.map_keys(F.map_filter(signals, lambda name, value: value > cutoffs[name]))
