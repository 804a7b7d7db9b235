"""Exact and approximate percentiles that never load a whole column into one task or the driver."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from holdfast.functions.values import any_of, number, threshold_bucket

# The sketch's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000
BRACKET_MARGIN = 2 / SKETCH_ACCURACY
MAX_COLLECTED_VALUES = 50_000

Bracket = tuple[float, float]


def exact_percentiles(
    df: DataFrame, column: str, percents: Sequence[int]
) -> dict[int, float]:
    """Compute percentiles by linear interpolation at ``p * (n - 1) / 100``, ignoring nulls.

    Spark's built-in ``percentile`` holds every distinct value in one task. Here a sketch brackets
    each position, and a second pass counts the values below each bracket and collects the few
    inside it. Brackets too large to collect are narrowed recursively. ``df`` is scanned at least
    twice, so it should be materialized. Returns an empty dict if there are no values.
    """
    values = df.select(number(column).alias("value")).dropna()
    value_count, brackets = _estimate_brackets(
        values, [percent / 100 for percent in percents]
    )
    if not value_count:
        return {}
    positions = {
        percent: Fraction(percent) * (value_count - 1) / 100 for percent in percents
    }
    ranks = {
        round_fn(position)
        for position in positions.values()
        for round_fn in (math.floor, math.ceil)
    }
    value_by_rank = _select_values_at_ranks(values, value_count, brackets, ranks)

    def interpolate(position: Fraction) -> float:
        low, high = (
            Fraction(value_by_rank[round_fn(position)])
            for round_fn in (math.floor, math.ceil)
        )
        return float(low + (high - low) * (position % 1))

    return {percent: interpolate(position) for percent, position in positions.items()}


def _estimate_brackets(
    values: DataFrame, probabilities: Sequence[float]
) -> tuple[int, list[Bracket]]:
    """Return the value count and tight lower and upper bounds for each quantile."""
    bound_probabilities = [
        min(max(p + sign * BRACKET_MARGIN, 0.0), 1.0)
        for p in probabilities
        for sign in (-1, 1)
    ]
    sketch = F.percentile_approx("value", bound_probabilities, SKETCH_ACCURACY)
    ((value_count, bounds),) = values.agg(F.count("*"), sketch).collect()
    return value_count, list(zip(bounds[::2], bounds[1::2])) if value_count else []


def _collect_buckets(
    values: DataFrame, value_count: int, brackets: Sequence[Bracket]
) -> list[Row]:
    """Bucket the values and collect each bucket's min, max and row count in ascending order.

    Each bracket bound gets its own bucket, so a frequent value is never collected row by row.
    """
    value = F.col("value")
    group_keys = [
        threshold_bucket(value, {bound for bracket in brackets for bound in bracket})
    ]
    max_bracketed_values = (
        2 * (BRACKET_MARGIN + 1 / SKETCH_ACCURACY) * value_count * len(brackets)
    )
    if max_bracketed_values <= MAX_COLLECTED_VALUES:
        group_keys.append(
            F.when(any_of(value.between(*bracket) for bracket in brackets), value)
        )
    buckets = values.groupBy(*group_keys).agg(
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        F.count("*").alias("rows"),
    )
    return sorted(buckets.select("low", "high", "rows").collect())


def _select_values_at_ranks(
    values: DataFrame, value_count: int, brackets: Sequence[Bracket], ranks: set[int]
) -> dict[int, float]:
    """Return the values at the given 0-based ranks, ranking in ascending order."""
    value_by_rank, unresolved_ranks, bucket_filters = {}, {}, []
    first_rank = candidate_count = 0
    for bucket in _collect_buckets(values, value_count, brackets):
        last_rank = first_rank + bucket.rows - 1
        interior_ranks = {}
        for rank in (rank for rank in ranks if first_rank <= rank <= last_rank):
            if rank == first_rank or bucket.low == bucket.high:
                value_by_rank[rank] = bucket.low
            elif rank == last_rank:
                value_by_rank[rank] = bucket.high
            else:
                interior_ranks[rank] = candidate_count + rank - first_rank
        if interior_ranks:
            unresolved_ranks |= interior_ranks
            bucket_filters.append(F.col("value").between(bucket.low, bucket.high))
            candidate_count += bucket.rows
        first_rank = last_rank + 1

    if unresolved_ranks:
        candidates = values.filter(any_of(bucket_filters))
        _, refined_brackets = _estimate_brackets(
            candidates,
            [(rank + 0.5) / candidate_count for rank in unresolved_ranks.values()],
        )
        resolved = _select_values_at_ranks(
            candidates,
            candidate_count,
            refined_brackets,
            set(unresolved_ranks.values()),
        )
        value_by_rank |= {
            rank: resolved[candidate_rank]
            for rank, candidate_rank in unresolved_ranks.items()
        }
    return value_by_rank


def estimate_percentiles(
    df: DataFrame, columns: Sequence[str], percents: Sequence[int], rank_error: float
) -> DataFrame:
    """Return one row per column and percentile, estimated in one pass with mergeable sketches.

    ``estimate`` is a value from the column with a relative rank error of at most ``rank_error``.
    ``value_count``, ``min_value`` and ``max_value`` are exact. Nulls are ignored.
    """
    probabilities = F.lit([percent / 100 for percent in percents])
    accuracy = F.lit(math.ceil(2 / rank_error))

    def build_column_stats(name: str):
        value = number(name)
        return F.struct(
            F.lit(name).alias("feature"),
            F.percentile_approx(value, probabilities, accuracy).alias("estimates"),
            F.count(value).alias("value_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    return (
        df.agg(F.array(*map(build_column_stats, columns)).alias("summaries"))
        .select(F.inline("summaries"))
        .select("*", F.posexplode(F.lit(list(percents))).alias("index", "percentile"))
        .select(
            "feature",
            "percentile",
            F.get("estimates", "index").alias("estimate"),
            "value_count",
            "min_value",
            "max_value",
        )
    )
