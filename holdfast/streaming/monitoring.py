"""Streaming user activity monitoring: churn labels, inactivity triggers and friction alerts."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.config import DEFAULT_SETTINGS, Settings
from holdfast.functions import rules
from holdfast.operators import activity
from holdfast.plans.incremental import upsert_last_activity
from holdfast.runtime import materialize
from holdfast.sources import SourceLike
from holdfast.sources.loads import count_loads, is_in_dates
from holdfast.sources.schemas import LOG_TABLES, SCHEMAS
from holdfast.sources.tables import collect_distinct_dates
from holdfast.streaming.runner import (
    StreamRun,
    add_loads,
    append_and_get_new_records,
    with_batch_column,
)

ACTIVITY_PERIODS_SCHEMA = "user_id bigint, first_active date, last_active date"
TRIGGERS_SCHEMA = (
    "user_id bigint, last_active date, trigger_date date, returned_on date"
)
ALERTS_SCHEMA = (
    "user_id bigint, window_end date, evt_cnt_7d bigint, error_evt_7d bigint, tx_cnt_7d bigint, "
    "failed_tx_7d bigint, error_evt_rate double, failed_tx_rate double"
)


def _read_activity_stream(run: StreamRun) -> DataFrame:
    return activity.build_activity_log(*map(run.stream, LOG_TABLES), "load_date")


def stream_churn_labels(
    spark: SparkSession,
    source: SourceLike,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Maintain ``last_activity`` and return each user's churn label as of the latest load date.

    Labels are computed on read because they change over time even for inactive users.
    Rows with a null user ID are aggregated into one stored row, as they also advance the load date.
    """
    run = StreamRun(spark, "churn_labels", source, output_dir, files_per_batch)
    table = run.versioned_table("last_activity.parquet", SCHEMAS["last_activity"])

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        add_loads(table, batch_df, batch)
        upsert_last_activity(table, batch, batch_df)

    run.for_each_batch(_read_activity_stream(run), process_batch)
    last_activity_df = table.read()
    last_active = F.col("last_active")
    as_of = F.col("as_of")
    return (
        last_activity_df.filter(F.col("user_id").isNotNull())
        .select(
            "user_id",
            F.to_date("last_any").alias("last_active"),
            last_activity_df.agg(F.max("last_load_date")).scalar().alias("as_of"),
        )
        .withColumns(
            {
                "idle_days": F.datediff(as_of, last_active),
                "churn_label": rules.churn_label(
                    last_active, as_of, settings.churn_days
                ),
            }
        )
    )


def _max_date_literal(days: Iterable[str]) -> Column:
    return F.lit(max(days, default=None)).cast("date")


def stream_inactivity_triggers(
    spark: SparkSession,
    source: SourceLike,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    silence_days: int = 14,
) -> DataFrame:
    """Maintain ``triggers``, with one row each time a user is inactive for ``silence_days``.

    State holds each user's activity periods rather than individual dates. A late-arriving row that
    closes a gap merges two periods and retracts the trigger between them. A batch rewrites only its
    own users and those who reach the inactivity threshold as it advances the latest load date.
    """
    run = StreamRun(spark, "inactivity_triggers", source, output_dir, files_per_batch)
    periods = run.versioned_table("spells", ACTIVITY_PERIODS_SCHEMA)
    triggers = run.versioned_table("triggers", TRIGGERS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        prior_loads = triggers.covered_loads()
        loads = prior_loads + count_loads(batch_df)
        triggers.expect_loads(batch, loads)
        active_df = materialize(activity.get_active_dates(batch_df).distinct())
        periods.upsert(
            batch,
            active_df,
            lambda df: activity.merge_activity_periods(df, active_df, silence_days),
        )

        due_on = F.date_add("last_active", silence_days)
        as_of = _max_date_literal(loads)
        newly_due_df = periods.read().filter(
            (due_on > _max_date_literal(prior_loads)) & (due_on <= as_of)
        )
        users_df = materialize(
            active_df.select("user_id").union(newly_due_df.select("user_id")).distinct()
        )
        triggers_df = activity.inactivity_triggers(
            periods.read(users_df), as_of, silence_days
        )
        triggers.upsert(batch, users_df, lambda _: triggers_df)

    run.for_each_batch(_read_activity_stream(run), process_batch)
    return triggers.read()


def _expand_date_windows(days: DataFrame, first: int, last: int) -> set[str]:
    window_dates = F.array(
        *(F.date_add("activity_date", offset) for offset in range(first, last + 1))
    )
    return collect_distinct_dates(
        days.select(F.explode(window_dates).alias("day")), "day"
    )


def stream_friction_alerts(
    spark: SparkSession,
    source: SourceLike,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Maintain ``alerts``, the rolling 7-day windows in which a user had many errors and failures.

    Each batch merges its new records into the daily totals, then recomputes only the windows that
    cover its users and dates. A late-arriving row can raise or retract an alert.
    """
    run = StreamRun(spark, "friction_alerts", source, output_dir, files_per_batch)
    stream = activity.build_activity_records(*map(run.stream, LOG_TABLES), "load_date")
    activity_log = run.landed_log(
        "records", with_batch_column(stream.schema), "activity_date"
    )
    daily = run.versioned_table(
        "daily", SCHEMAS["daily_activity"], "user_id", "activity_date"
    )
    alerts = run.versioned_table("alerts", ALERTS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        new_records_df = append_and_get_new_records(
            activity_log, batch_df, ["is_event", "record_id"], batch
        )
        new_totals_df = materialize(activity.daily_totals(new_records_df))
        daily.upsert(
            batch, new_totals_df, partial(activity.add_daily_totals, new=new_totals_df)
        )

        users_df = new_totals_df.select("user_id").distinct()
        is_affected = is_in_dates(
            "window_end", _expand_date_windows(new_totals_df, 0, 6)
        )
        daily_df = daily.read(users_df).filter(
            is_in_dates("activity_date", _expand_date_windows(new_totals_df, -6, 6))
        )
        alerts_df = activity.find_friction_weeks(
            daily_df, settings.friction_limit
        ).filter(is_affected)
        alerts.upsert(
            batch, users_df, lambda df: df.filter(~is_affected).unionByName(alerts_df)
        )

    run.for_each_batch(stream, process_batch)
    return alerts.read()
