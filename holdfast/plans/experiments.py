"""Enrolment and uplift measurement for a randomised offer experiment."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.config import DEFAULT_SETTINGS, Settings
from holdfast.operators import experiments
from holdfast.operators.segments import NOT_SCORED
from holdfast.plans.inputs import Inputs
from holdfast.policy import CONTACTABLE_SEGMENTS, SEGMENTS
from holdfast.runtime import materialize
from holdfast.sources import Results, SourceLike, VersionedTable
from holdfast.sources.schemas import SCHEMAS
from holdfast.sources.tables import collect_distinct_dates

PARTICIPANTS_SCHEMA = "user_id bigint, arm string, sent_on date, segment string"


def offer_enrolment(
    spark: SparkSession,
    source: SourceLike,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    eligible: Sequence[str] = CONTACTABLE_SEGMENTS,
) -> DataFrame:
    """Randomly assign eligible users to offer or control and store them in ``experiment_arms``.

    Each scoring run is processed once, oldest first. A user is enrolled by the first run that puts
    them in an ``eligible`` segment, and their assignment is immutable. Within each run and segment,
    half of the new users (rounded down) get the offer. Sleeping Dogs are enrolled only if listed
    in ``eligible``.
    """
    if unknown := set(eligible) - set(SEGMENTS):
        raise ValueError(f"There is no segment {', '.join(sorted(unknown))}")
    inputs = Inputs(spark, source, settings)
    path = Results(spark, output_dir).reserve("experiment_arms.parquet")
    arms_table = VersionedTable(spark, path, SCHEMAS["experiment_arms"])

    for run_date in sorted(
        collect_distinct_dates(inputs.scoring_runs(), "run_date")
        - set(arms_table.batches())
    ):
        segment = F.col("uplift_segment")
        new_users = (
            inputs.segmented_users(run_date=date.fromisoformat(run_date))
            .filter(segment.isin(*eligible))
            .select("user_id", segment.alias("segment"), "churn_prob")
            .withColumn("enrolled_on", F.lit(run_date).cast("date"))
            .join(arms_table.read(), "user_id", "left_anti")
        )
        arms_table.insert(run_date, experiments.assign_arms(new_users, settings.seed))
    return arms_table.read()


def offer_uplift_experiment(
    spark: SparkSession,
    source: SourceLike,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    settling_days: int = 3,
) -> DataFrame:
    """Measure the offer's uplift (reduction in churn) per segment.

    A user's arm comes from their first record in ``retention_offers`` after the reference date;
    later reminders are ignored. Their segment comes from ``experiment_arms`` if the source has that
    table, and otherwise from the segmentation on the reference date. Both are written once to
    ``experiment_participants``, so post-treatment changes cannot reassign a user.

    A user has churned if they have no rows in ``followup_activity`` from the offer date through
    ``churn_days`` later (reported as ``followup_days``). To allow for late-arriving data, they are
    counted in ``pending_users`` until the latest load date is ``settling_days`` past that window.

    Raises:
        ValueError: If there are participants but all of them are still pending.
    """
    inputs = Inputs(spark, source, settings)
    path = Results(spark, output_dir).reserve("experiment_participants")
    participants_table = VersionedTable(spark, path, PARTICIPANTS_SCHEMA)
    offers = experiments.get_first_offers(
        inputs.table("retention_offers"), settings.reference_date
    )
    new_users = materialize(
        offers.join(participants_table.read(), "user_id", "left_anti")
    )
    if not new_users.isEmpty():
        segmented = new_users.join(_load_pre_offer_segments(inputs), "user_id", "left")
        batch_name = participants_table.unused_batch_name("wave")
        participants_table.insert(
            batch_name, materialize(segmented.fillna({"segment": NOT_SCORED}))
        )

    followup = inputs.table(
        "followup_activity", "user_id", "activity_time", "load_date"
    )
    latest_load_date = max(collect_distinct_dates(followup, "load_date"), default=None)
    days_since_offer = F.datediff(F.lit(latest_load_date).cast("date"), "sent_on")
    is_settled = F.coalesce(
        days_since_offer >= settings.churn_days + settling_days, F.lit(False)
    )
    participants = participants_table.read()
    if participants.agg(F.bool_or(is_settled)).first()[0] is False:
        raise ValueError(
            f"No {settings.churn_days}-day follow-up is settled by the load {latest_load_date}"
        )
    outcomes = experiments.label_followup_churn(
        participants, followup, settings.churn_days, is_settled
    )
    uplift = experiments.measure_uplift(outcomes)
    return uplift.withColumn("followup_days", F.lit(settings.churn_days))


def _load_pre_offer_segments(inputs: Inputs) -> DataFrame:
    if inputs.source.has("experiment_arms"):
        return inputs.table("experiment_arms", "user_id", "segment")
    return inputs.segmented_users().select(
        "user_id", F.col("uplift_segment").alias("segment")
    )
