"""A randomised experiment that measures how much retention offers reduce churn."""

from __future__ import annotations

from datetime import date
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.values import flag, random_sort_key, translate
from holdfast.operators.ordering import rank_rows
from holdfast.policy import SEGMENTS

OFFER_ARM = "offer"
CONTROL = "control"


def assign_arms(users: DataFrame, seed: int) -> DataFrame:
    """Add ``arm``: 'offer' for a random half of each ``segment``, rounded down, else 'control'.

    Assignment is deterministic given the users and seed, regardless of row order or cluster size.
    """
    ranked = rank_rows(
        users, [random_sort_key("user_id", seed, "experiment"), "user_id"], "segment"
    )
    n_offers = translate(
        F.col("segment"), {name: size // 2 for name, size in ranked.sizes.items()}
    )
    arm = F.when(F.col("rank") <= n_offers, OFFER_ARM).otherwise(CONTROL)
    return ranked.rows.withColumn("arm", arm).drop("rank")


def get_first_offers(offers: DataFrame, cutoff_date: date) -> DataFrame:
    """Return ``arm`` and ``sent_on`` from each user's earliest record after ``cutoff_date``.

    The lowest ``offer_id`` breaks ties. Null users, null dates and unrecognized arms are excluded.
    """
    is_valid = F.col("user_id").isNotNull() & (F.col("sent_on") > cutoff_date)
    first_offer = F.min(F.struct("sent_on", "offer_id", "arm")).alias("first")
    users = (
        offers.filter(is_valid & F.col("arm").isin(OFFER_ARM, CONTROL))
        .groupBy("user_id")
        .agg(first_offer)
    )
    return users.select("user_id", "first.arm", "first.sent_on")


def label_followup_churn(
    participants: DataFrame, activity: DataFrame, followup_days: int, is_final: Column
) -> DataFrame:
    """Add ``churned``: 1 if not active from ``sent_on`` through ``followup_days`` later.

    The label is null unless ``is_final``. Activity is deduplicated by day to bound rows per user.
    """
    active_days = (
        activity.select("user_id", F.to_date("activity_time").alias("day"))
        .dropna()
        .distinct()
    )
    retained = (
        active_days.join(participants, "user_id")
        .filter(F.datediff("day", "sent_on").between(0, followup_days))
        .groupBy("user_id")
        .agg(F.lit(True).alias("stayed"))
    )
    churned = F.when(is_final, flag(F.col("stayed").isNull()))
    outcomes = participants.join(retained, "user_id", "left")
    return outcomes.withColumn("churned", churned).drop("stayed")


def measure_uplift(outcomes: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Compute each arm's churn rate and the ``uplift`` (control minus offer) per ``segment``.

    Uses the Agresti-Caffo interval, which adds one churned and one retained user to each arm to
    stay reliable for small segments. ``confidence`` is Bonferroni-corrected across action segments;
    uncorrected intervals would give a false positive in 20-25% of experiments. The estimate is
    null if either arm is empty. Users with a null outcome only count toward ``pending_users``.
    """
    z = NormalDist().inv_cdf(1 - (1 - confidence) / (2 * len(SEGMENTS)))

    def build_arm_metrics(arm: str) -> list[Column]:
        churned = F.when(F.col("arm") == arm, F.col("churned"))
        return [
            F.count(churned).alias(f"{arm}_users"),
            F.count_if(churned == 1).alias(f"{arm}_churned"),
            F.avg(churned).alias(f"{arm}_churn_rate"),
        ]

    def compute_adjusted_stats(arm: str) -> tuple[Column, Column]:
        adjusted_size = F.col(f"{arm}_users") + 2
        rate = (F.col(f"{arm}_churned") + 1) / adjusted_size
        return rate, rate * (1 - rate) / adjusted_size

    (offer_rate, offer_variance), (control_rate, control_variance) = map(
        compute_adjusted_stats, (OFFER_ARM, CONTROL)
    )
    uplift = F.col("control_churn_rate") - F.col("offer_churn_rate")
    midpoint = F.when(uplift.isNotNull(), control_rate - offer_rate)
    pending = F.count_if(F.col("churned").isNull()).alias("pending_users")
    margin = z * F.sqrt(offer_variance + control_variance)
    return (
        outcomes.groupBy("segment")
        .agg(*build_arm_metrics(OFFER_ARM), *build_arm_metrics(CONTROL), pending)
        .withColumns(
            {
                "uplift": uplift,
                "uplift_low": F.when(
                    uplift.isNotNull(), F.greatest(midpoint - margin, F.lit(-1.0))
                ),
                "uplift_high": F.when(
                    uplift.isNotNull(), F.least(midpoint + margin, F.lit(1.0))
                ),
                "is_significant": F.coalesce(F.abs(midpoint) > margin, F.lit(False)),
            }
        )
    )
