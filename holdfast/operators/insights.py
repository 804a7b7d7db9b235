"""Observed churn and app errors, broken down by user attributes and behaviour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.config import MAX_AGE, MIN_AGE, Settings
from holdfast.functions import rules
from holdfast.functions.values import explode_records
from holdfast.operators.ordering import rank_rows


def _churn_count_aggs() -> list[Column]:
    return [F.count("*").alias("users"), F.sum("churn_label").alias("churned")]


def _churn_rate() -> Column:
    return (F.col("churned") / F.col("users")).alias("churn_rate")


def filter_valid_ages(
    users: DataFrame, min_age: int = MIN_AGE, max_age: int = MAX_AGE
) -> DataFrame:
    """Keep users aged between ``min_age`` and ``max_age``, inclusive."""
    return users.filter(F.col("age").between(min_age, max_age))


def churn_by_channel(labelled: DataFrame, settings: Settings) -> DataFrame:
    """Compute the churn rate and churned users' predicted value per ``acq_channel``."""
    churned_value = F.when(F.col("churn_label") == 1, F.col("pltv_predicted"))
    is_paid = rules.is_paid_channel(F.col("acq_channel"), settings.paid_channels)
    return (
        labelled.groupBy("acq_channel")
        .agg(
            *_churn_count_aggs(),
            F.coalesce(F.sum(churned_value), F.lit(0.0)).alias("churned_pltv"),
        )
        .select(
            "acq_channel",
            is_paid.alias("is_paid_channel"),
            "users",
            "churned",
            _churn_rate(),
            "churned_pltv",
        )
    )


def churn_by_demographics(labelled: DataFrame) -> DataFrame:
    """Compute a churn cube over ten-year age band, gender and city; null marks a subtotal.

    Pre-aggregating before the cube avoids expanding each user row into eight grouping sets.
    """
    dimensions = ("age_band", "gender", "city")
    return (
        filter_valid_ages(labelled)
        .withColumn("age_band", F.col("age") - F.col("age") % 10)
        .fillna(rules.UNKNOWN, ["gender", "city"])
        .groupBy(*dimensions)
        .agg(*_churn_count_aggs())
        .cube(*dimensions)
        .agg(F.sum("users").alias("users"), F.sum("churned").alias("churned"))
        .select("*", _churn_rate())
    )


def churn_by_signal(labelled: DataFrame, settings: Settings) -> DataFrame:
    """Compute churn rate and lift per risk signal and state (yes, no or unknown)."""
    signals = {
        "falling_events": rules.weekly_trend("evt_cnt") < 1,
        "falling_transactions": rules.weekly_trend("tx_cnt") < 1,
        "high_error_rate": rules.friction_rates()["error_evt_rate"]
        > settings.friction_limit,
        "not_monetised": F.col("proxy_ltv_90d") == 0,
    }
    signal_states = explode_records(
        {
            "signal": name,
            "state": F.when(condition, "yes")
            .when(~condition, "no")
            .otherwise("unknown"),
        }
        for name, condition in signals.items()
    )
    signal_window = Window.partitionBy("signal")
    overall_rate = F.sum("churned").over(signal_window) / F.sum("users").over(
        signal_window
    )
    return (
        labelled.select("churn_label", signal_states)
        .groupBy("signal", "state")
        .agg(*_churn_count_aggs())
        .select("*", _churn_rate())
        .withColumn("lift", F.try_divide("churn_rate", overall_rate))
    )


def error_hotspots(events: DataFrame, frustrated_users: DataFrame) -> DataFrame:
    """Rank event types by the number of frustrated users who hit an error in them.

    Events are pre-aggregated by type and affected user to avoid skew on the ``user_id`` join key.
    """
    is_error = F.col("status").eqNullSafe("error")
    frustrated_flags = frustrated_users.select(
        "user_id", F.lit(True).alias("frustrated")
    )
    event_type_stats = (
        events.select(
            "event_id",
            "event_type",
            is_error.alias("is_error"),
            F.when(is_error, F.col("user_id")).alias("user_id"),
        )
        .distinct()
        .groupBy("event_type", "user_id")
        .agg(F.count("*").alias("events"), F.count_if("is_error").alias("errors"))
        .join(frustrated_flags, "user_id", "left")
        .groupBy("event_type")
        .agg(
            F.sum("events").alias("events"),
            F.sum("errors").alias("errors"),
            (F.sum("errors") / F.sum("events")).alias("error_rate"),
            F.sum(F.when(F.col("frustrated"), F.col("errors")).otherwise(0)).alias(
                "frustrated_errors"
            ),
            F.count("frustrated").alias("frustrated_users"),
        )
    )
    ranking = rank_rows(
        event_type_stats, [F.desc("frustrated_users"), F.asc_nulls_last("event_type")]
    )
    return ranking.rows.select(F.col("rank").cast("int"), *event_type_stats.columns)
