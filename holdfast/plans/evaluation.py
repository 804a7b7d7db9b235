"""Jobs that evaluate stored churn scores against the labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.config import DEFAULT_SETTINGS, RISK_PERCENTS, Settings
from holdfast.functions.values import explode_records
from holdfast.operators import calibration, lookups, metrics
from holdfast.plans import outputs
from holdfast.plans.inputs import Inputs
from holdfast.runtime import materialize
from holdfast.sources import Results, SourceLike


def _load_labelled_scores(
    spark: SparkSession, source: SourceLike, settings: Settings
) -> DataFrame:
    inputs = Inputs(spark, source, settings)
    return inputs.with_labels(inputs.scores())


def score_metrics(
    spark: SparkSession,
    source: SourceLike,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute AUC, F1, precision, recall and confusion matrix counts for the current scores.

    Only the four headline metrics are written to the report.
    """
    scores = _load_labelled_scores(spark, source, settings)
    all_metrics = materialize(
        metrics.binary_metrics(scores, settings.decision_threshold)
    )
    headline_metrics = all_metrics.select(*metrics.HEADLINE_METRICS)
    Results(spark, output_dir).write_report(headline_metrics, outputs.METRICS)
    return all_metrics


def class_report(
    spark: SparkSession, source: SourceLike, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus accuracy and class averages."""
    scores = _load_labelled_scores(spark, source, settings)
    return metrics.class_report(scores, settings.decision_threshold)


def threshold_sweep(
    spark: SparkSession, source: SourceLike, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute precision and recall at each candidate threshold, to tune the high-risk cutoff."""
    return metrics.threshold_sweep(
        _load_labelled_scores(spark, source, settings), RISK_PERCENTS
    )


def risk_decile_lift(
    spark: SparkSession, source: SourceLike, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute predicted churn, observed churn and churners captured per risk decile."""
    return metrics.decile_lift(_load_labelled_scores(spark, source, settings))


def score_recalibration(
    spark: SparkSession, source: SourceLike, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Calibrate the class-weighted scores into probabilities that match observed churn."""
    return calibration.recalibrate(_load_labelled_scores(spark, source, settings))


def auc_by_group(
    spark: SparkSession, source: SourceLike, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the exact AUC of each scoring run: overall, by gender and by acquisition channel."""
    inputs = Inputs(spark, source, settings)
    genders = inputs.table("feature_store", "user_id", "gender")
    users = lookups.join_lookups(inputs.labels(), genders, inputs.channels())
    dimensions = {
        "all": "all",
        "gender": F.col("gender"),
        "acq_channel": F.col("acq_channel"),
    }
    groups = explode_records(
        {"dimension": name, "group_value": value} for name, value in dimensions.items()
    )
    scores = inputs.scoring_runs().join(users, "user_id")
    group_scores = scores.select("run_date", "churn_prob", "churn_label", groups)
    return metrics.roc_auc(group_scores, by=["run_date", "dimension", "group_value"])


def approx_score_auc(
    spark: SparkSession, source: SourceLike, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each scoring run's AUC to within 0.002, cheaply enough for routine monitoring."""
    inputs = Inputs(spark, source, settings)
    return metrics.estimate_auc(
        inputs.with_labels(inputs.scoring_runs()), by=["run_date"]
    )
