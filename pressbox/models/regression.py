"""Linear models returned as column expressions, so scoring is a simple projection."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox.functions.numbers import clamp, sum_or_zero
from pressbox.workspace import materialize

# Floating-point sums vary slightly with task order. Rounding coefficients to this precision
# makes reruns exactly reproducible.
COEFFICIENT_DECIMALS = 6
# Keeps predicted probabilities strictly between 0 and 1.
MAX_LOG_ODDS = 9.0


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability strictly between 0 and 1."""
    return 1 / (1 + F.exp(-clamp(log_odds, -MAX_LOG_ODDS, MAX_LOG_ODDS)))


def fit_logistic(
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column,
    penalty: float,
) -> Column:
    """Fit the log odds of a boolean ``label`` with no intercept. Empty input gives log odds of 0."""
    observed_df = df.select(
        F.array(*features), label.cast("double"), weight.cast("double")
    )
    # The solver needs both classes. Dummy rows with all-zero features supply them but add no signal.
    dummy_df = df.sparkSession.range(0, 2, numPartitions=1).select(
        F.lit([0.0] * len(features)), "id", F.lit(1.0)
    )
    train_df = materialize(
        observed_df.union(dummy_df)
        .toDF("features", "label", "weight")
        .withColumn("features", array_to_vector(F.col("features")))
    )
    estimator = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", fitIntercept=False, regParam=penalty
    )
    return _weighted_sum(features, estimator.fit(train_df).coefficients.toArray())


def fit_ridge(
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column,
    penalty: float,
) -> Column:
    """Fit a weighted ridge regression in one aggregation and return the prediction of ``label``.

    ``penalty`` is the L2 regularization strength on the total loss. Unlike a penalty on the mean
    loss, its effect diminishes as the data grows. With no data, the prediction is 0.
    """
    terms_df = df.select(
        weight.alias("weight"), F.array(*features, label).alias("terms")
    )
    n_features = len(features)
    cross_products = terms_df.agg(
        *(
            sum_or_zero(F.expr(f"weight * terms[{row}] * terms[{column}]"))
            for row in range(n_features)
            for column in range(n_features + 1)
        )
    )
    normal_equations = np.array(cross_products.first()).reshape(
        n_features, n_features + 1
    )
    coefficients = np.linalg.solve(
        normal_equations[:, :n_features] + penalty * np.eye(n_features),
        normal_equations[:, n_features],
    )
    return _weighted_sum(features, coefficients)


def _weighted_sum(features: Sequence[Column], coefficients: Iterable[float]) -> Column:
    rounded = (round(float(coef), COEFFICIENT_DECIMALS) for coef in coefficients)
    return sum(
        (feature * coef for feature, coef in zip(features, rounded, strict=True)),
        F.lit(0.0),
    )
