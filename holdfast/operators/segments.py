"""Assign scored users to action segments and compute segment-level metrics."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast import policy
from holdfast.config import Settings
from holdfast.functions import rules
from holdfast.functions.values import (
    equal_width_bin,
    named,
    round_half_even,
    explode_records,
    threshold_bucket,
)
from holdfast.operators.lookups import TOP_TIERS
from holdfast.operators.quantiles import exact_percentiles
from holdfast.runtime import materialize, create_small_df

NOT_SCORED = "Not scored"

logger = logging.getLogger(__name__)


def _has_friction(scored: DataFrame, limit: float) -> Column:
    """Return the friction predicate, or false for all users if a rate column is missing."""
    if set(rules.FRICTION_RATES) <= set(scored.columns):
        return rules.has_friction(limit)
    logger.warning("A friction rate is absent, so no user is held back from contact")
    return F.lit(False)


def _materialize_with_default_value(scored: DataFrame) -> DataFrame:
    """Fill null ``pltv_predicted`` with 0 and materialize for reuse. Cutoffs include the zeros."""
    return materialize(scored.fillna({"pltv_predicted": 0.0}))


def assign_segments(scored: DataFrame, settings: Settings) -> DataFrame:
    """Add ``uplift_segment`` and its ``value_cut``, a percentile of these users' predicted value.

    ``scored`` has one row per user with ``churn_prob``, ``pltv_predicted`` and the friction rates.
    """
    users = _materialize_with_default_value(scored)
    cutoffs = exact_percentiles(users, "pltv_predicted", [settings.value_percentile])
    cutoff = F.lit(cutoffs.get(settings.value_percentile)).cast("double")
    has_friction = _has_friction(users, settings.friction_limit)
    return users.withColumns(
        {
            "value_cut": cutoff,
            "uplift_segment": rules.action_segment(
                has_friction, settings.risk_threshold, cutoff
            ),
        }
    )


def compute_value_cutoffs(scored: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Compute the exact value cutoff at each percentile and count the users at or above it."""
    users = _materialize_with_default_value(scored.select("pltv_predicted"))
    cutoffs = exact_percentiles(users, "pltv_predicted", percentiles)
    if not cutoffs:
        schema = "percentile int, value_cut double, high_value_users bigint"
        return create_small_df(scored.sparkSession, [], schema)
    high_value_counts = {
        f"p{pct}": F.count_if(F.col("pltv_predicted") >= cutoff)
        for pct, cutoff in cutoffs.items()
    }
    return users.agg(*named(high_value_counts)).select(
        explode_records(
            {
                "percentile": pct,
                "value_cut": cutoff,
                "high_value_users": F.col(f"p{pct}"),
            }
            for pct, cutoff in cutoffs.items()
        )
    )


def threshold_grid(
    scored: DataFrame,
    risk_percents: Sequence[int],
    value_percentiles: Sequence[int],
    friction_limit: float,
) -> DataFrame:
    """Compute segment size and value for every pair of risk threshold and value percentile.

    Users on the same side of every threshold and cutoff always share a segment. They are
    pre-aggregated into buckets, so the rule runs on a few hundred rows rather than on each user.
    """
    users = _materialize_with_default_value(
        scored.withColumn("friction", _has_friction(scored, friction_limit))
    )
    cutoffs = exact_percentiles(users, "pltv_predicted", value_percentiles)
    empty_segments = create_small_df(
        scored.sparkSession,
        [
            (*key, 0, 0.0)
            for key in product(risk_percents, value_percentiles, policy.SEGMENTS)
        ],
        "risk_pct int, value_percentile int, segment string, users bigint, total_pltv double",
    )
    if not cutoffs:
        return empty_segments
    segment = rules.action_segment(
        F.col("friction"), F.col("risk_pct") / 100, F.col("value_cut")
    )
    exploded_cutoffs = explode_records(
        {"value_percentile": pct, "value_cut": cutoff}
        for pct, cutoff in cutoffs.items()
    )
    return (
        _bucket_users_by_thresholds(users, risk_percents, cutoffs)
        .select(
            "*", explode_records({"risk_pct": percent} for percent in risk_percents)
        )
        .select("*", exploded_cutoffs)
        .withColumn("segment", segment)
        .select(empty_segments.columns)
        .union(empty_segments)
        .groupBy("risk_pct", "value_percentile", "segment")
        .agg(F.sum("users").alias("users"), F.sum("total_pltv").alias("total_pltv"))
    )


def _bucket_users_by_thresholds(
    users: DataFrame, risk_percents: Sequence[int], cutoffs: Mapping[int, float]
) -> DataFrame:
    risk = F.col("churn_prob")
    value = F.col("pltv_predicted")
    thresholds = [percent / 100 for percent in risk_percents]
    return users.groupBy(
        "friction",
        threshold_bucket(risk, thresholds),
        threshold_bucket(value, cutoffs.values()),
    ).agg(
        F.min(risk).alias("churn_prob"),
        F.min(value).alias("pltv_predicted"),
        F.count("*").alias("users"),
        F.sum(value).alias("total_pltv"),
    )


def segment_summary(segmented: DataFrame) -> DataFrame:
    """Compute user count, risk, value and error rate per segment.

    Metrics are rounded to three decimal places, and rows are sorted by total value, descending.
    """
    aggs = {
        "avg_churn_prob": F.avg("churn_prob"),
        "avg_pltv": F.avg("pltv_predicted"),
        "total_pltv": F.sum("pltv_predicted"),
        "avg_error_rate": F.avg("error_evt_rate"),
    }
    rounded_aggs = {
        name: round_half_even(agg_expr, 3) for name, agg_expr in aggs.items()
    }
    return (
        segmented.groupBy("uplift_segment")
        .agg(F.count("*").alias("users"), *named(rounded_aggs))
        .orderBy(F.desc("total_pltv"), "uplift_segment")
    )


def _aggregate_by_segment(
    segmented: DataFrame, agg_expr: Column, output_col: str
) -> DataFrame:
    grouped = segmented.groupBy(F.col("uplift_segment").alias("segment"))
    return grouped.agg(agg_expr.alias(output_col)).orderBy(
        F.desc(output_col), "segment"
    )


def segment_counts(segmented: DataFrame) -> DataFrame:
    """Count users per segment, sorted in descending order."""
    return _aggregate_by_segment(segmented, F.count("*"), "users")


def segment_value(segmented: DataFrame) -> DataFrame:
    """Sum predicted value per segment, sorted in descending order."""
    return _aggregate_by_segment(segmented, F.sum("pltv_predicted"), "total_pltv")


def segment_metrics(segmented: DataFrame) -> DataFrame:
    """Return user count, share, value, mean risk and cutoff for all five segments, even if empty."""

    def build_segment_stats(name: str) -> Column:
        in_segment = F.col("uplift_segment") == name
        total_value = F.sum(F.when(in_segment, F.col("pltv_predicted")))
        return F.struct(
            F.lit(name).alias("segment"),
            F.count_if(in_segment).alias("users"),
            F.try_divide(F.count_if(in_segment), F.count("*")).alias("share"),
            F.coalesce(total_value, F.lit(0.0)).alias("total_pltv"),
            F.avg(F.when(in_segment, F.col("churn_prob"))).alias("avg_churn_prob"),
            F.max("value_cut").alias("value_cut"),
        )

    segment_stats = F.array(*map(build_segment_stats, policy.SEGMENTS)).alias(
        "segments"
    )
    return segmented.agg(segment_stats).select(F.inline("segments"))


def segment_kpis(segmented: DataFrame) -> DataFrame:
    """Return one row of KPIs. ``lost`` counts both low-value segments, which receive no budget."""
    segment = F.col("uplift_segment")
    user_count = F.count("*")
    counts = {
        "persuadables": F.count_if(segment == policy.PERSUADABLES),
        "sure_things": F.count_if(segment == policy.SURE_THINGS),
        "sleeping_dogs": F.count_if(segment == policy.SLEEPING_DOGS),
    }
    return segmented.agg(
        user_count.alias("total"),
        *named(counts),
        F.count_if(segment.isin(policy.LOST_CAUSES, policy.LOW_VALUE_STABLE)).alias(
            "lost"
        ),
        *(
            F.try_divide(count, user_count).alias(f"{name}_share")
            for name, count in counts.items()
        ),
        F.avg("churn_prob").alias("avg_churn_prob"),
        F.max("value_cut").alias("value_cut"),
    )


def value_at_risk(
    segmented: DataFrame, segment: str = policy.PERSUADABLES
) -> DataFrame:
    """Return one segment's user count, total value and mean value, not weighted by risk."""
    return segmented.filter(F.col("uplift_segment") == segment).agg(
        F.lit(segment).alias("segment"),
        F.count("*").alias("users"),
        F.coalesce(F.sum("pltv_predicted"), F.lit(0.0)).alias("total_pltv"),
        F.avg("pltv_predicted").alias("avg_pltv"),
    )


def risk_histogram(segmented: DataFrame, bins: int = 60) -> DataFrame:
    """Count users per segment in equal-width bins of churn probability."""
    return (
        segmented.groupBy(
            F.col("uplift_segment").alias("segment"),
            equal_width_bin(F.col("churn_prob"), 0, 1, bins).alias("bin"),
        )
        .agg(F.count("*").alias("users"))
        .select(
            "segment",
            "bin",
            ((F.col("bin") - 1) / bins).alias("bin_low"),
            (F.col("bin") / bins).alias("bin_high"),
            "users",
        )
    )


def assign_tier_groups(best_tiers: DataFrame) -> DataFrame:
    """Return each user's ``tier``, mapping anything outside ``TOP_TIERS`` to 'Other'."""
    tier = F.col("segment")
    return best_tiers.select(
        "user_id", F.when(tier.isin(*TOP_TIERS), tier).otherwise("Other").alias("tier")
    )


def tier_crosstab(segmented: DataFrame) -> DataFrame:
    """Aggregate users and value by ``tier`` and segment, with each segment's share of its tier."""
    tier_users = F.sum("users").over(Window.partitionBy("tier"))
    return (
        segmented.fillna({"tier": "No tier"})
        .groupBy("tier", "uplift_segment")
        .agg(F.count("*").alias("users"), F.sum("pltv_predicted").alias("total_pltv"))
        .withColumn("tier_share", F.col("users") / tier_users)
    )


def segment_migration(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compute user count, value and mean risk per segment transition between two scoring runs."""

    def select_with_prefix(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            "user_id",
            F.col("uplift_segment").alias(f"{prefix}_segment"),
            F.col("churn_prob").alias(f"{prefix}_prob"),
            F.col("pltv_predicted").alias(f"{prefix}_value"),
        )

    return (
        select_with_prefix(old, "old")
        .join(select_with_prefix(new, "new"), "user_id", "full")
        .fillna(NOT_SCORED, ["old_segment", "new_segment"])
        .groupBy("old_segment", "new_segment")
        .agg(
            F.count("*").alias("users"),
            F.sum(F.coalesce("new_value", "old_value")).alias("total_pltv"),
            F.avg("old_prob").alias("avg_old_prob"),
            F.avg("new_prob").alias("avg_new_prob"),
        )
    )
