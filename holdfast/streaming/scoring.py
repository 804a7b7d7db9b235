"""Streaming churn scoring of incoming feature rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.config import DEFAULT_SETTINGS, Settings
from holdfast.functions import rules
from holdfast.model.scoring import score_users
from holdfast.operators.model_features import enrich_features
from holdfast.plans.inputs import Inputs
from holdfast.runtime import materialize
from holdfast.sources import SourceLike
from holdfast.streaming.runner import StreamRun


def stream_score_users(
    spark: SparkSession,
    source: SourceLike,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Append each incoming user's score to ``scores``, with high-risk and do-not-contact flags."""
    run = StreamRun(spark, "score_users", source, output_dir, files_per_batch)
    inputs = Inputs(spark, run.source, settings)
    # Materialize the static side of the stream-static join to avoid recomputing it per batch.
    channels_df = materialize(inputs.channels())
    features_df = enrich_features(
        run.stream("feature_store"), channels_df, settings.paid_channels
    )
    has_friction = rules.has_friction(settings.friction_limit)
    scores_df = score_users(inputs.model(), features_df).select(
        "user_id",
        "churn_prob",
        (F.col("churn_prob") >= settings.risk_threshold).alias("high_risk"),
        rules.is_frustrated(has_friction, settings.risk_threshold).alias(
            "do_not_contact"
        ),
    )
    return run.append(scores_df, "scores")
