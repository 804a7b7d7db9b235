"""Column value frequencies. Nulls and empty strings are counted as distinct values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.config import MAX_AGE, MIN_AGE
from holdfast.functions.values import equal_width_bin, explode_records, translate
from holdfast.operators.insights import filter_valid_ages
from holdfast.operators.ordering import rank_rows


def frequency_sort_order(value_col: str) -> list[Column]:
    """Return the frequency table sort order: ``cnt`` descending, then value, nulls last."""
    return [F.desc("cnt"), F.asc_nulls_last(value_col)]


def value_counts(df: DataFrame, sections: Mapping[str, str]) -> DataFrame:
    """Compute ``section``, ``value`` and ``cnt`` in a single scan, with one section per column."""
    unpivoted = explode_records(
        {"section": name, "value": F.col(column)} for name, column in sections.items()
    )
    return (
        df.select(unpivoted).groupBy("section", "value").agg(F.count("*").alias("cnt"))
    )


def top_values(df: DataFrame, column: str, n: int) -> DataFrame:
    """Return the ``n`` most frequent values of a column."""
    counts = df.groupBy(column).agg(F.count("*").alias("cnt"))
    return counts.orderBy(*frequency_sort_order(column)).limit(n)


def rank_sections(
    counts: DataFrame, value_col: str, top: Mapping[str, int]
) -> DataFrame:
    """Add each value's ``rank`` within its section, applying the per-section limits in ``top``.

    Free-text columns can have one distinct value per row, so no section is ranked in a single task.
    """
    ranked = rank_rows(counts, frequency_sort_order(value_col), by="section").rows
    max_rank = F.coalesce(translate(F.col("section"), top), F.col("rank"))
    return ranked.filter(F.col("rank") <= max_rank).withColumn(
        "rank", F.col("rank").cast("int")
    )


def category_volume(transactions: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate transaction count and absolute volume for each non-empty category."""
    return (
        transactions.filter(F.col("category") != "")
        .groupBy(*group_cols, "category")
        .agg(F.count("*").alias("cnt"), F.sum(F.abs("amount")).alias("volume"))
    )


def age_histogram(users: DataFrame, bins: int = 30) -> DataFrame:
    """Count users with valid ages in equal-width bins numbered from 1; empty bins are omitted."""
    age_bin = equal_width_bin(F.col("age"), MIN_AGE, MAX_AGE, bins)
    return (
        filter_valid_ages(users)
        .groupBy(age_bin.alias("bin"))
        .agg(F.count("*").alias("cnt"))
    )
