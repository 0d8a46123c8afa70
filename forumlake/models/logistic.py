"""Logistic regression that returns the fitted model as a column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.functions.measures import row_count

# Distributed floating-point sums vary slightly with input partitioning; rounding the weights hides that noise.
_WEIGHT_DECIMALS = 4


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[Column], label_col: str
) -> Column:
    """Fit a model and return the probability that ``label_col`` is true, as an expression over ``features``.

    If the examples do not contain both classes, no coefficients can be estimated, so the
    Laplace-smoothed base rate is returned as a constant.
    """
    total, positives = examples.agg(row_count(), F.count_if(label_col)).first()
    if positives in (0, total):
        return F.lit((positives + 1) / (total + 2))
    training_df = examples.select(
        array_to_vector(
            F.array(*[feature.cast("double") for feature in features])
        ).alias("features"),
        F.col(label_col).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=max(1 / total, 1e-3)).fit(training_df)
    intercept, *weights = (
        round(float(value), _WEIGHT_DECIMALS)
        for value in (model.intercept, *model.coefficients)
    )
    log_odds = sum(
        (feature * weight for feature, weight in zip(features, weights)),
        F.lit(intercept),
    )
    return 1 / (1 + F.exp(-log_odds))
