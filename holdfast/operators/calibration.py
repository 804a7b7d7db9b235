"""Probability calibration (Platt scaling) for scores inflated by class weighting."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.values import sigmoid
from holdfast.runtime import materialize

# Scores are clipped to this range because log-odds are undefined at 0 and 1.
MIN_SCORE = 0.001
MAX_SCORE = 0.999


def recalibrate(scored: DataFrame) -> DataFrame:
    """Add ``calibrated_prob`` and the fitted ``intercept`` and ``slope``.

    The coefficients come from a logistic regression of ``churn_label`` on the log-odds of
    ``churn_prob``, so the mean calibrated probability equals the churn rate. All three columns are
    null if the regression has no unique finite solution.
    """
    score = F.least(F.greatest("churn_prob", F.lit(MIN_SCORE)), F.lit(MAX_SCORE))
    users = materialize(scored.withColumn("log_odds", F.log(score / (1 - score))))
    coefficients = (
        _fit_platt_scaling(users) if _classes_overlap(users) else (None, None)
    )
    intercept, slope = (F.lit(value).cast("double") for value in coefficients)
    return users.withColumns(
        {
            "calibrated_prob": sigmoid(intercept + slope * F.col("log_odds")),
            "intercept": intercept,
            "slope": slope,
        }
    ).drop("log_odds")


def _classes_overlap(users: DataFrame) -> bool:
    """Return whether the two classes' score ranges overlap; if not, the slope is unbounded."""
    ranges = (
        users.groupBy("churn_label")
        .agg(F.min("log_odds").alias("low"), F.max("log_odds").alias("high"))
        .collect()
    )
    return (
        len(ranges) == 2
        and ranges[0].low < ranges[1].high
        and ranges[1].low < ranges[0].high
    )


def _fit_platt_scaling(users: DataFrame) -> tuple[float, float]:
    training_df = users.select(
        array_to_vector(F.array("log_odds")).alias("features"),
        F.col("churn_label").alias("label"),
    )
    model = GeneralizedLinearRegression(family="binomial", maxIter=100, tol=1e-9).fit(
        training_df
    )
    return float(model.intercept), float(model.coefficients[0])
