"""General-purpose column expressions. All use Spark built-ins, so they stay within codegen."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def number(col_name: str) -> Column:
    """Cast a column to double so that arithmetic on counts cannot overflow."""
    return F.col(col_name).cast("double")


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def total(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns; null if any input is null."""
    return reduce(operator.add, columns)


def threshold_bucket(value: Column, thresholds: Iterable[float]) -> Column:
    """Return a bucket id shared by exactly the values that compare (<, =, >) the same way to every threshold."""
    return total(F.signum(value - threshold) for threshold in thresholds)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round to ``decimals`` places by scaling, rounding half to even, and scaling back.

    ``bround`` rounds a double's decimal representation instead, which differs at apparent ties.
    """
    scale = 10.0**decimals
    return F.rint(value * scale) / scale


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + F.exp(-log_odds))


def equal_width_bin(value: Column, low: float, high: float, n_bins: int) -> Column:
    """Return the 1-based bin of a value in ``[low, high]``; the last bin includes ``high``."""
    return (
        F.least(F.floor((value - low) * n_bins / (high - low)), F.lit(n_bins - 1)) + 1
    ).cast("int")


def date_literal(day: date) -> Column:
    """Build a date literal via a string. ``lit`` fails on or shifts dates as old as 0001-01-01."""
    return F.lit(day.isoformat()).cast("date")


def start_of_day(day: date) -> Column:
    """Return the start of the given day as a ``timestamp_ntz``."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def random_sort_key(key_col: str, seed: int, salt: str) -> Column:
    """Hash a key column to a deterministic, pseudorandom 64-bit sort key.

    Different salts give independent orderings, even with the same seed.
    """
    return F.xxhash64(F.lit(f"{salt}:{seed}"), F.col(key_col))


def translate(key: Column, mapping: Mapping[object, object]) -> Column:
    """Look up each key in a small mapping, returning null for unmatched keys."""
    return F.coalesce(
        *(F.when(key.eqNullSafe(map_key), value) for map_key, value in mapping.items()),
        F.lit(None),
    )


def long_array_literal(values: Sequence[int]) -> Column:
    """Build a constant array of longs, sent to Spark as one JSON literal regardless of length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Explode each row into one row per record; record values may be columns or literals."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return F.inline(F.array(*structs))


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column in a mapping with its key."""
    return [column.alias(name) for name, column in columns.items()]
