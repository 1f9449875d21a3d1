"""Detect toxic sentences using multiple-instance learning on document-level labels."""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox.llm.frames import with_udf_fields, sanitized_text
from pressbox.llm.tasks import noisy_or
from pressbox.llm.tasks.noisy_or import ToxicityModel
from pressbox.workspace import stored

# Minimum ratio of a feature's rate in toxic texts to its rate in clean texts for it to be selected.
MIN_RATE_RATIO = 4
# It must also reach this log-likelihood ratio against the null hypothesis of equal rates.
MIN_FEATURE_SUPPORT = 8


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_example_bytes: int = 2**17,
    max_features: int = 4096,
) -> ToxicityModel:
    """Train a sentence-level toxicity model from document-level ``labels`` (doc_id, toxic).

    Training uses a random sample of at most ``max_examples`` labelled documents, excluding those
    longer than ``max_example_bytes``. Spark selects up to ``max_features`` character n-gram
    features and reduces each document to the sentences that contain one. Only the resulting lists
    of feature indices are collected to the driver for fitting.

    Null ids and labels are ignored, rows are deduplicated, and conflicting labels resolve to
    toxic. A model trained without toxic examples classifies nothing as toxic.
    """
    sampled_labels = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    train_df = stored(
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max(sanitized_text()).alias("text"))
        .where(F.octet_length("text") <= max_example_bytes)
    )
    features, priors = (
        column.to_numpy() for column in _select_features(train_df, max_features).columns
    )
    schema = "n_sentences long, instances array<array<int>>"
    bags = with_udf_fields(
        train_df, partial(noisy_or.bags, cues=features), schema
    ).drop("text")
    return noisy_or.fit(features, priors, bags.toArrow().sort_by("doc_id"))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add toxicity predictions for each document in a single pass without a shuffle.

    score: the probability that at least one sentence is toxic, from 0 to 1.
    toxic: whether the score is at least ``threshold``.
    offending: for toxic texts, the sentences that individually reach the threshold, or the
    highest-scoring ones if none do. Each has ``start`` and ``end`` in code points and a ``score``.

    Null or empty text gets the model's small baseline score. Scores depend only on the text, so
    identical texts get identical scores.
    """
    sentence_schema = "struct<start long, end long, score double>"
    schema = f"score double, toxic boolean, offending array<{sentence_schema}>"
    return with_udf_fields(docs, partial(model.score, threshold=threshold), schema)


def _select_features(train_df: DataFrame, max_features: int) -> pa.Table:
    """Select features (``cue``) and ``prior`` weights: log rate ratios, shrunk for weak evidence."""
    counts = stored(
        train_df.mapInArrow(noisy_or.count_cues, "cue long, clean int, toxic int")
        .groupBy("cue")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    totals = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    total_clean, total_toxic = ((count or 0) + 1 for count in totals)
    clean, toxic = F.col("clean"), F.col("toxic")
    rate_ratio = ((toxic + 0.5) / total_toxic) / ((clean + 0.5) / total_clean)
    pooled_rate = (clean + toxic) / (total_clean + total_toxic)
    llr = toxic * F.log(toxic / total_toxic / pooled_rate) + F.coalesce(
        clean * F.log(clean / total_clean / pooled_rate), F.lit(0)
    )
    return (
        counts.where((rate_ratio >= MIN_RATE_RATIO) & (llr >= MIN_FEATURE_SUPPORT))
        .orderBy(llr.desc(), "cue")
        .limit(max_features)
        .select(
            "cue", (F.log(rate_ratio) * (1 - MIN_FEATURE_SUPPORT / llr)).alias("prior")
        )
        .toArrow()
        .sort_by("cue")
    )
