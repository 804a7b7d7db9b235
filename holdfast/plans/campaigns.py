"""Retention campaign jobs: target lists, contact schedules, budget allocation and CRM sync."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.columns import SCORED_USER_COLUMNS
from holdfast.config import DEFAULT_SETTINGS, Settings
from holdfast.operators import campaigns, insights, lookups, model_features, segments
from holdfast.plans import outputs
from holdfast.plans.inputs import Inputs
from holdfast.policy import POLICY_SEGMENTS, SLEEPING_DOGS
from holdfast.runtime import materialize
from holdfast.sources import Results, SourceLike

# Each target list is a single file and its users are broadcast. Use the full export for
# entire segments.
MAX_LIST_SIZE = 100_000


def retention_strategies(
    spark: SparkSession,
    source: SourceLike,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the retention policy with the number of users that each action applies to."""
    policy = campaigns.retention_strategies(
        Inputs(spark, source, settings).segmented_users()
    )
    return Results(spark, output_dir).write_report(policy, outputs.STRATEGIES)


def _join_user_profiles(inputs: Inputs, targets: DataFrame) -> DataFrame:
    """Join features, channel and label to the target users, filtering before aggregation."""
    target_ids = F.broadcast(targets.select("user_id"))
    stored_features, acquisitions = (
        inputs.table(name).join(target_ids, "user_id", "left_semi")
        for name in ("feature_store", "acquisition")
    )
    channels = lookups.first_channel_per_user(acquisitions)
    features = model_features.enrich_features(
        stored_features, channels, inputs.settings.paid_channels
    )
    return lookups.join_lookups(targets, features, inputs.labels(among=target_ids))


def campaign_list_export(
    spark: SparkSession,
    source: SourceLike,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    size: int = 200,
) -> DataFrame:
    """Export the most valuable users of each segment in the policy as ``<segment>_users.csv``."""
    if size > MAX_LIST_SIZE:
        raise ValueError(f"A target list holds at most {MAX_LIST_SIZE:,} users")
    inputs = Inputs(spark, source, settings)
    segmented = inputs.segmented_users().select(
        "user_id", "churn_prob", "pltv_predicted", "uplift_segment"
    )
    targets = materialize(campaigns.top_users(segmented, POLICY_SEGMENTS, size))
    profiles = materialize(
        _join_user_profiles(inputs, targets).select(*SCORED_USER_COLUMNS, "rank")
    )
    Results(spark, output_dir).write_reports(outputs.target_lists(profiles))
    segment_counts = segments.segment_counts(segmented)
    return profiles.join(
        F.broadcast(segment_counts), F.col("uplift_segment") == F.col("segment")
    ).select(
        "segment",
        "rank",
        F.col("users").alias("segment_users"),
        "user_id",
        "age",
        "gender",
        "acq_channel",
        "churn_prob",
        "pltv_predicted",
        "tx_cnt_7d",
        "evt_cnt_7d",
        "error_evt_rate",
        "product_depth",
    )


def contact_schedule(
    spark: SparkSession, source: SourceLike, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the next contact channel and date for each contactable user."""
    inputs = Inputs(spark, source, settings)
    segmented = inputs.segmented_users(inputs.labels().select("user_id", "last_active"))
    return campaigns.contact_schedule(segmented, settings.reference_date)


def retention_budget_allocation(
    spark: SparkSession,
    source: SourceLike,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    cashback_percent: float = 5,
    budget: float | None = None,
    budget_share: float = 0.5,
) -> DataFrame:
    """Allocate a cashback budget to retention targets in descending order of value.

    ``budget`` defaults to ``budget_share`` of the cost of making an offer to every target.
    """
    segmented = Inputs(spark, source, settings).segmented_users(features=["tx_vol_14d"])
    return campaigns.allocate_budget(segmented, cashback_percent, budget, budget_share)


def upsell_candidates(
    spark: SparkSession, source: SourceLike, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the cross-sell products that each low-risk, high-value user has never activated."""
    inputs = Inputs(spark, source, settings)
    held_products = campaigns.held_products(
        inputs.table("user_products", "user_id", "product_type")
    )
    return campaigns.upsell_candidates(inputs.segmented_users(held_products))


def error_hotspots(
    spark: SparkSession, source: SourceLike, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the event types where Sleeping Dogs users hit errors, to fix before any outreach."""
    inputs = Inputs(spark, source, settings)
    sleeping_dogs = inputs.segmented_users().filter(
        F.col("uplift_segment") == SLEEPING_DOGS
    )
    events = inputs.table("app_events", "event_id", "user_id", "event_type", "status")
    return insights.error_hotspots(events, sleeping_dogs)


def crm_segment_sync(
    spark: SparkSession,
    source: SourceLike,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Incrementally sync the CRM contact list with the changes since the previous run.

    Exports the changes under ``contact_changes`` and applies them to the stored ``contact_list``.
    The diff is computed against the stored list, which is bootstrapped from the previous run's
    scores only if it has no batches yet.
    """
    inputs = Inputs(spark, source, settings)
    contacts = outputs.ContactList(Results(spark, output_dir))
    if contacts.table.batches():
        current = inputs.segmented_users()
    else:
        previous, current = inputs.last_two_runs()
        contacts.synchronise(
            settings.previous_run_date, campaigns.contact_list(previous)
        )
    return contacts.synchronise(
        settings.reference_date, campaigns.contact_list(current)
    )
