"""Deduplicate lookup tables to one row per user and join them without fan-out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.rules import ORGANIC, UNKNOWN
from holdfast.functions.values import translate
from holdfast.runtime import materialize, run_concurrently

# Value tiers that take precedence over all others, highest priority first.
TOP_TIERS = ("VIP", "Medium")


class RowCountError(RuntimeError):
    """Raised when a step that must keep one row per user changes the row count."""


def max_value_per_user(predictions: DataFrame) -> DataFrame:
    """Return the maximum ``pltv_predicted`` for each user."""
    grouped = predictions.dropna(subset="user_id").groupBy("user_id")
    return grouped.agg(F.max("pltv_predicted").alias("pltv_predicted"))


def best_tier_per_user(
    tiers: DataFrame, priority: Sequence[str] = TOP_TIERS
) -> DataFrame:
    """Return each user's top ``segment``, ordered by ``priority``, then name, with nulls last."""
    tier = F.col("segment")
    rank_by_tier = {name: rank for rank, name in enumerate(priority)} | {
        None: len(priority) + 1
    }
    tier_rank = F.coalesce(translate(tier, rank_by_tier), F.lit(len(priority)))
    grouped = tiers.dropna(subset="user_id").groupBy("user_id")
    return grouped.agg(F.min(F.struct(tier_rank, tier))["segment"].alias("segment"))


def first_channel_per_user(touchpoints: DataFrame) -> DataFrame:
    """Return each user's first-touch marketing channel as ``acq_channel``, even if it is null."""
    grouped = touchpoints.dropna(subset="user_id").groupBy("user_id")
    return grouped.agg(F.min_by("channel", "id").alias("acq_channel"))


def join_lookups(users: DataFrame, *lookups: DataFrame) -> DataFrame:
    """Left-join per-user lookups, then fill null genders and channels with defaults.

    Every lookup scales with the user count, so none gets a broadcast hint. They are already
    grouped by ``user_id``, and the joins reuse that partitioning.
    """
    for lookup in lookups:
        users = users.join(lookup, "user_id", "left")
    defaults = {"gender": UNKNOWN, "acq_channel": ORGANIC}
    fill_values = {
        name: value for name, value in defaults.items() if name in users.columns
    }
    return users.fillna(fill_values) if fill_values else users


def join_lookups_checked(users: DataFrame, *lookups: DataFrame) -> DataFrame:
    """Run ``join_lookups``, materialize the result and check that the row count is unchanged.

    Raises:
        RowCountError: If duplicate join keys in a lookup cause fan-out. Reports both row counts.
    """
    input_count, enriched = run_concurrently(
        users.sparkSession,
        [users.count, lambda: materialize(join_lookups(users, *lookups))],
    )
    output_count = enriched.count()
    if output_count != input_count:
        raise RowCountError(f"Enrichment turned {input_count} rows into {output_count}")
    return enriched


def require_unique_users(df: DataFrame) -> None:
    """Raise ``RowCountError`` with the row and user counts if a ``user_id`` is duplicated."""
    ((row_count, user_count),) = df.agg(
        F.count("user_id"), F.count_distinct("user_id")
    ).collect()
    if row_count != user_count:
        raise RowCountError(f"Found {row_count} rows for {user_count} users")
