"""Weekly retention pipeline, from raw logs to campaign system exports."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.config import DEFAULT_SETTINGS, Settings
from holdfast.functions.rules import FRICTION_RATES
from holdfast.model.scoring import score_users
from holdfast.operators import (
    campaigns,
    lookups,
    model_features,
    segments,
    window_features,
)
from holdfast.plans.inputs import Inputs
from holdfast.plans.outputs import ContactList
from holdfast.runtime import materialize
from holdfast.sources import BackfilledTable, Results, SourceLike

HISTORY_SCHEMA = "run_date date, user_id bigint, churn_prob double, uplift_segment string, operation string"


def weekly_retention_cycle(
    spark: SparkSession,
    source: SourceLike,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    runs: int = 4,
) -> DataFrame:
    """Rebuild features, score and segment users, and export contact changes for each weekly run.

    The last of the ``runs`` falls on the reference date. Each run uses only users registered and
    log rows loaded before its run date. It exports a diff against the stored contact list, applies
    it, and appends each user's score, segment and ``operation`` to ``score_history``, which is
    returned. Runs already in the history are skipped, so late-arriving rows only affect later
    runs, and an interrupted job resumes from the incomplete run.
    """
    inputs = Inputs(spark, source, settings)
    results = Results(spark, output_dir)
    history = BackfilledTable(
        spark, results.reserve("score_history"), HISTORY_SCHEMA, "run_date"
    )
    interval = timedelta(days=settings.scoring_interval_days)
    run_dates = [
        settings.reference_date - offset * interval for offset in reversed(range(runs))
    ]
    pending_dates = [
        run_date for run_date in run_dates if not history.is_finished(str(run_date))
    ]
    if not pending_dates:
        return history.read()

    contacts = ContactList(results)
    model = inputs.model()
    users = inputs.table("app_users", "user_id", "registration_date", "age", "gender")
    users = materialize(lookups.join_lookups(users, inputs.channels(), inputs.values()))
    for run_date in pending_dates:
        scored_df = score_users(
            model, _build_features_as_of(run_date, users, inputs)
        ).select("user_id", "churn_prob", "pltv_predicted", *FRICTION_RATES)
        segmented_df = segments.assign_segments(scored_df, settings)
        contacts_df = campaigns.contact_list(segmented_df)
        changes_df = contacts.synchronise(run_date, contacts_df).select(
            "user_id", "operation"
        )
        run_df = segmented_df.join(changes_df, "user_id", "left").fillna(
            {"operation": "none"}
        )
        history.finish_days(
            run_df.withColumn("run_date", F.lit(run_date)), {str(run_date)}
        )
    return history.read()


def _build_features_as_of(day: date, users: DataFrame, inputs: Inputs) -> DataFrame:
    anchor = window_features.BeforeCutoff(day)
    loaded_before_cutoff = F.col("load_date") < day
    registration_date = F.col("registration_date")
    features_df = window_features.feature_table(
        anchor.population(
            users.filter(registration_date.isNull() | (registration_date < day))
        ),
        inputs.feature_transactions().filter(loaded_before_cutoff),
        inputs.feature_events().filter(loaded_before_cutoff),
        inputs.table("user_products"),
        anchor,
    )
    return model_features.derive_features(features_df, inputs.settings.paid_channels)
