"""User activity metrics and churn labels derived from the event and transaction logs.

The logs are unioned and aggregated once rather than aggregated separately and joined. Every
aggregate uses map-side partial aggregation, so high-volume accounts do not cause shuffle skew.

``active_dates`` parameters take ``user_id`` and ``activity_date`` rows; duplicates are allowed.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions import rules
from holdfast.functions.values import flag, named
from holdfast.runtime import materialize

DAILY_MEASURES = ("evt_cnt", "error_evt", "tx_cnt", "failed_tx", "tx_vol")

# Each HyperLogLog sketch has 2 ** SKETCH_BITS registers.
SKETCH_BITS = 15


def build_activity_log(
    events: DataFrame, transactions: DataFrame, *shared_cols: str
) -> DataFrame:
    """Union both logs into ``user_id``, ``is_event``, ``active_at`` and the ``shared_cols``."""

    def normalize_log(log: DataFrame, time_col: str, is_event: bool) -> DataFrame:
        return log.select(
            "user_id",
            F.lit(is_event).alias("is_event"),
            F.col(time_col).alias("active_at"),
            *shared_cols,
        )

    return normalize_log(events, "event_timestamp", True).union(
        normalize_log(transactions, "tx_date", False)
    )


def get_active_dates(log: DataFrame) -> DataFrame:
    """Return ``user_id`` and ``activity_date`` for log entries where both are non-null."""
    return log.dropna(subset=["user_id", "active_at"]).select(
        "user_id", F.to_date("active_at").alias("activity_date")
    )


def last_activity(log: DataFrame) -> DataFrame:
    """Return each user's latest event, transaction and overall times, and load date if present."""
    time_exprs = {
        "last_event": F.when(F.col("is_event"), F.col("active_at")),
        "last_tx": F.when(~F.col("is_event"), F.col("active_at")),
        "last_any": F.col("active_at"),
    }
    if "load_date" in log.columns:
        time_exprs["last_load_date"] = F.col("load_date")
    return log.groupBy("user_id").agg(
        *(F.max(expr).alias(name) for name, expr in time_exprs.items())
    )


def merge_last_activity(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge two last-activity tables. Late or duplicate rows never move a timestamp backward."""
    time_cols = [name for name in stored.columns if name != "user_id"]
    combined = stored.unionByName(new)
    return combined.groupBy("user_id").agg(
        *(F.max(name).alias(name) for name in time_cols)
    )


def churn_labels(
    last_seen: DataFrame, reference_date: date, churn_days: int
) -> DataFrame:
    """Return ``last_active`` and ``churn_label`` for each user in a last-activity table.

    Activity after the reference date is not clipped. Users with no timestamp are not churned.
    """
    last_active = F.to_date("last_any")
    return last_seen.filter(F.col("user_id").isNotNull()).select(
        "user_id",
        last_active.alias("last_active"),
        rules.churn_label(last_active, F.lit(reference_date), churn_days).alias(
            "churn_label"
        ),
    )


def compute_churn_horizons(
    log: DataFrame, inactivity_days: Sequence[int] = (30, 14)
) -> DataFrame:
    """Estimate baseline churn without configuration, from inactivity as of the latest timestamp.

    Timestamps are not truncated to dates. Each log's null-user rows count as one additional user.
    """
    anonymous_source = F.when(F.col("user_id").isNull(), F.col("is_event"))
    last_seen = materialize(
        log.groupBy("user_id", anonymous_source)
        .agg(F.max("active_at").alias("last"))
        .select("last")
    )
    max_timestamp = last_seen.agg(F.max("last")).scalar()

    def is_inactive_for(days: int) -> Column:
        return F.col("last") < F.col("horizon") - F.make_dt_interval(F.lit(days))

    return last_seen.withColumn("horizon", max_timestamp).agg(
        F.count("*").alias("total"),
        *(
            F.count_if(is_inactive_for(days)).alias(f"churned_{days}d")
            for days in inactivity_days
        ),
        F.max("last").alias("reference_date"),
    )


def compute_churn_history(
    active_dates: DataFrame, end_date: date, n_weeks: int, churn_days: int
) -> DataFrame:
    """Return ``n_weeks`` weekly churn snapshots, with newly churned and reactivated user counts."""
    dates = [
        end_date - timedelta(weeks=weeks_ago) for weeks_ago in range(n_weeks, -1, -1)
    ]
    day = F.col("activity_date")
    recently_active = {
        str(as_of): F.bool_or(day.between(as_of - timedelta(days=churn_days), as_of))
        for as_of in dates
    }
    users = active_dates.groupBy("user_id").agg(
        F.min(day).alias("first_active"), *named(recently_active)
    )
    seen = [F.col("first_active") <= as_of for as_of in dates]
    churned = [is_seen & ~F.col(str(as_of)) for is_seen, as_of in zip(seen, dates)]

    def build_snapshot(week: int) -> Column:
        is_churned = churned[week]
        was_churned = churned[week - 1]
        return F.struct(
            F.lit(dates[week]).alias("reference_date"),
            F.count_if(seen[week]).alias("users"),
            F.count_if(is_churned).alias("churned"),
            F.try_divide(F.count_if(is_churned), F.count_if(seen[week])).alias(
                "churn_rate"
            ),
            F.count_if(is_churned & ~was_churned).alias("newly_churned"),
            F.count_if(was_churned & ~is_churned).alias("returned"),
        )

    history = users.agg(
        F.array(*map(build_snapshot, range(1, n_weeks + 1))).alias("weeks")
    )
    return history.select(F.inline("weeks"))


def build_activity_records(
    events: DataFrame, transactions: DataFrame, *shared_cols: str
) -> DataFrame:
    """Union both logs into the input schema for daily totals, dropping null users and timestamps.

    The record key is (``is_event``, ``record_id``); redelivered records are not deduplicated.
    """

    def normalize_log(log: DataFrame, time_col: str, **columns: Column) -> DataFrame:
        return log.dropna(subset=["user_id", time_col]).select(
            "user_id",
            F.to_date(time_col).alias("activity_date"),
            *named(columns),
            *shared_cols,
        )

    zero_amount = F.lit(0).cast("decimal(18,2)")
    return normalize_log(
        events,
        "event_timestamp",
        is_event=F.lit(True),
        record_id=F.col("event_id"),
        went_wrong=F.col("status").eqNullSafe("error"),
        size=zero_amount,
    ).union(
        normalize_log(
            transactions,
            "tx_date",
            is_event=F.lit(False),
            record_id=F.col("tx_id"),
            went_wrong=F.col("status").eqNullSafe("failed"),
            size=F.coalesce(F.abs("amount"), zero_amount),
        )
    )


def daily_totals(distinct_records: DataFrame) -> DataFrame:
    """Aggregate events, errors, transactions, failures and volume by user and ``activity_date``."""
    is_event = F.col("is_event")
    is_failure = F.col("went_wrong")
    return distinct_records.groupBy("user_id", "activity_date").agg(
        F.count_if(is_event).alias("evt_cnt"),
        F.count_if(is_event & is_failure).alias("error_evt"),
        F.count_if(~is_event).alias("tx_cnt"),
        F.count_if(~is_event & is_failure).alias("failed_tx"),
        F.sum("size").alias("tx_vol"),
    )


def add_daily_totals(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Sum two daily-totals tables. Their underlying records must be disjoint."""
    grouped = stored.unionByName(new).groupBy("user_id", "activity_date")
    return grouped.agg(*(F.sum(name).alias(name) for name in DAILY_MEASURES))


def compute_rolling_trends(daily: DataFrame) -> DataFrame:
    """Compute rolling 7-day and 14-day counts and their trends for each user's active dates.

    Window partitions hold one row per day, so the date range bounds their size for any user.
    """
    user_window = Window.partitionBy("user_id").orderBy("day_number")
    counts = {
        f"{measure}_{days}d": F.sum(measure).over(user_window.rangeBetween(1 - days, 0))
        for measure in ("tx_cnt", "evt_cnt")
        for days in (7, 14)
    }
    return (
        daily.withColumn("day_number", F.unix_date("activity_date"))
        .select("user_id", "activity_date", *named(counts))
        .withColumns(
            {
                "tx_trend": rules.weekly_trend("tx_cnt"),
                "evt_trend": rules.weekly_trend("evt_cnt"),
            }
        )
    )


def find_friction_weeks(daily: DataFrame, threshold: float) -> DataFrame:
    """Return rolling 7-day windows, by end date, where both friction rates exceed ``threshold``.

    A match must contain a failed transaction, so inactive dates are checked only 1-6 days after one.
    """
    day_offset = F.col("ahead")
    week_window = (
        Window.partitionBy("user_id").orderBy("day_number").rangeBetween(-6, 0)
    )
    counts = {
        f"{name}_7d": F.sum(F.when(day_offset == 0, F.col(name))).over(week_window)
        for name in ("evt_cnt", "error_evt", "tx_cnt", "failed_tx")
    }
    return (
        daily.withColumn(
            "ahead", F.explode(F.sequence(F.lit(0), 6 * flag(F.col("failed_tx") > 0)))
        )
        .withColumn("day_number", F.unix_date("activity_date") + day_offset)
        .select(
            "user_id",
            F.date_from_unix_date("day_number").alias("window_end"),
            *named(counts),
        )
        .withColumns(rules.friction_rates())
        .filter(rules.has_friction(threshold))
        .distinct()
    )


def merge_activity_periods(
    periods: DataFrame, active_dates: DataFrame, inactivity_days: int
) -> DataFrame:
    """Merge ``active_dates`` into each user's activity periods (gaps and islands).

    A period runs from ``first_active`` to ``last_active`` and closes after ``inactivity_days``
    inactive days. A late-arriving date can merge two periods; duplicate dates have no effect.
    """
    day = F.col("activity_date")
    intervals = periods.unionByName(
        active_dates.select(
            "user_id", day.alias("first_active"), day.alias("last_active")
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("first_active", "last_active")
    prev_end = F.max("last_active").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "after_silence", F.datediff("first_active", prev_end) > inactivity_days
        )
        .withColumn("spell", F.count_if("after_silence").over(user_window))
        .groupBy("user_id", "spell")
        .agg(
            F.min("first_active").alias("first_active"),
            F.max("last_active").alias("last_active"),
        )
        .drop("spell")
    )


def inactivity_triggers(
    periods: DataFrame, as_of: Column, inactivity_days: int
) -> DataFrame:
    """Return one trigger per period that timed out by ``as_of``, with any reactivation date."""
    user_window = Window.partitionBy("user_id").orderBy("first_active")
    return periods.select(
        "user_id",
        "last_active",
        F.date_add("last_active", inactivity_days).alias("trigger_date"),
        F.lead("first_active").over(user_window).alias("returned_on"),
    ).filter(F.col("trigger_date") <= as_of)


def compute_cohort_retention(users: DataFrame, active_dates: DataFrame) -> DataFrame:
    """Compute retention per weekly registration cohort, by weeks since each user registered."""
    registered = users.filter(F.col("registration_date").isNotNull()).select(
        "user_id",
        "registration_date",
        F.date_sub("registration_date", F.weekday("registration_date")).alias(
            "cohort_week"
        ),
    )
    tenure_days = F.datediff("activity_date", "registration_date")
    weekly_active = (
        registered.join(active_dates.distinct(), "user_id")
        .filter(tenure_days >= 0)
        .select(
            "user_id",
            "cohort_week",
            F.floor(tenure_days / 7).cast("int").alias("week_no"),
        )
        .distinct()
        .groupBy("cohort_week", "week_no")
        .agg(F.count("*").alias("active_users"))
    )
    cohort_sizes = registered.groupBy("cohort_week").agg(
        F.count("*").alias("cohort_users")
    )
    return weekly_active.join(cohort_sizes, "cohort_week").select(
        "cohort_week",
        "week_no",
        "cohort_users",
        "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"),
    )


def estimate_active_users(
    active_dates: DataFrame, window_days: Sequence[int]
) -> DataFrame:
    """Estimate distinct users in trailing windows ending on each active date (about 0.6% error).

    The input is scanned once into daily HyperLogLog sketches, which are unioned for each window.
    """
    sketch = F.hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch")
    daily_sketches = active_dates.groupBy("activity_date").agg(sketch)
    return (
        daily_sketches.withColumn("window_days", F.explode(F.lit(list(window_days))))
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.col("window_days") - 1)))
        .groupBy(
            F.date_add("activity_date", "ahead").alias("activity_date"), "window_days"
        )
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_users"),
            F.bool_or(F.col("ahead") == 0).alias("is_active_date"),
        )
        .filter("is_active_date")
        .drop("is_active_date")
    )
