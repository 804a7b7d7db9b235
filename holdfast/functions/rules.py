"""Business rules as column expressions, shared by batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast import policy
from holdfast.columns import PRODUCT_FLAGS
from holdfast.functions.values import flag, number

UNKNOWN = "Unknown"
ORGANIC = "organic"

# Added to a trend's denominator to avoid division by zero when the prior week had no activity.
TREND_SMOOTHING = 0.5

# Maps each friction rate to its (failure count, total count) columns.
FRICTION_RATES = {
    "error_evt_rate": ("error_evt_7d", "evt_cnt_7d"),
    "failed_tx_rate": ("failed_tx_7d", "tx_cnt_7d"),
}


def churn_label(last_active: Column, as_of: Column, churn_days: int) -> Column:
    """Return 1 if inactive for over ``churn_days`` days; 0 if not or if ``last_active`` is null."""
    return flag(F.datediff(as_of, last_active) > churn_days)


def weekly_trend(metric: str) -> Column:
    """Return the smoothed week-over-week ratio of ``metric``; below 1 indicates a decline."""
    last_7d = number(f"{metric}_7d")
    last_14d = number(f"{metric}_14d")
    return F.try_divide(last_7d, last_14d - last_7d + TREND_SMOOTHING)


def smoothed_rate(count_col: str, total_col: str) -> Column:
    """Return ``count / (total + 1)``, so one failure doesn't inflate a low-activity user's rate."""
    return F.try_divide(number(count_col), number(total_col) + 1)


def friction_rates() -> dict[str, Column]:
    """Return the 7-day app error rate and failed transaction rate."""
    return {
        name: smoothed_rate(*count_cols) for name, count_cols in FRICTION_RATES.items()
    }


def digital_ratio() -> Column:
    """Return card purchases as a share of 7-day purchases, transfers and cash withdrawals."""
    purchases = number("purchase_7d")
    return F.try_divide(purchases, number("p2p_7d") + number("atm_7d") + purchases + 1)


def product_depth() -> Column:
    """Count the cross-sell products activated in the last 7 days; null if any flag is null."""
    return reduce(F.try_add, map(F.col, PRODUCT_FLAGS))


def is_paid_channel(channel: Column, paid_channels: Collection[str]) -> Column:
    """Return 1 if the channel exactly matches a paid channel, else 0."""
    return flag(channel.isin(*paid_channels))


def has_friction(threshold: float) -> Column:
    """Return whether both friction rates exceed ``threshold``; false if either is missing."""
    high_errors, high_failures = (
        F.nanvl(name, F.lit(0.0)) > threshold for name in FRICTION_RATES
    )
    return F.coalesce(high_errors & high_failures, F.lit(False))


def is_frustrated(friction: Column, risk_threshold: Column | float) -> Column:
    """Flag do-not-contact users: those with friction and risk strictly above the threshold."""
    return friction & (F.col("churn_prob") > risk_threshold)


def action_segment(
    friction: Column, risk_threshold: Column | float, value_threshold: Column
) -> Column:
    """Assign each user an action segment from ``churn_prob``, ``pltv_predicted`` and friction."""
    is_high_value = F.col("pltv_predicted") >= value_threshold
    high_risk_segment = F.when(is_high_value, policy.PERSUADABLES).otherwise(
        policy.LOST_CAUSES
    )
    low_risk_segment = F.when(is_high_value, policy.SURE_THINGS).otherwise(
        policy.LOW_VALUE_STABLE
    )
    return (
        F.when(is_frustrated(friction, risk_threshold), policy.SLEEPING_DOGS)
        .when(F.col("churn_prob") >= risk_threshold, high_risk_segment)
        .otherwise(low_risk_segment)
    )


def return_on_marketing(value: Column, cost: Column) -> Column:
    """Return percent ROI per acquired user where cost is positive; a null value counts as 0."""
    return F.when(cost > 0, (F.coalesce(value, F.lit(0.0)) - cost) / cost * 100)
