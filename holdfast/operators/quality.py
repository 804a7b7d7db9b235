"""Table-level data quality metrics, each computed in a single scan per table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, timedelta
from functools import reduce
from itertools import accumulate
from operator import mul

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from holdfast.config import MAX_AGE, MIN_AGE
from holdfast.functions.values import start_of_day, named, explode_records, total
from holdfast.runtime import create_small_df

OUTCOME_VALID = "kept"
OUTCOME_MISSING_USER = "no_user"
OUTCOME_MISSING_TIME = "no_time"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching by name."""
    return reduce(DataFrame.unionByName, dfs)


def row_count(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row with the table name and exact row count."""
    return df.agg(
        F.lit(table_name).alias("table_name"), F.count("*").alias("row_count")
    )


def describe_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return each column's name, ordinal position and data type, with the table's row count."""
    column_metadata = explode_records(
        {
            "column_name": field.name,
            "ordinal": ordinal,
            "data_type": field.dataType.simpleString(),
        }
        for ordinal, field in enumerate(df.schema, start=1)
    )
    return row_count(df, table_name).select("table_name", column_metadata, "row_count")


def preview_rows(df: DataFrame, num_rows: int) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows.

    Uses ``take`` because writing a plain ``limit`` would launch a task for every file.
    """
    json_options = {
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    }
    json_rows = df.select(F.to_json(F.struct("*"), json_options)).take(num_rows)
    json_df = create_small_df(df.sparkSession, json_rows, "text string")
    return json_df.select(
        F.from_json("text", df.schema, json_options).alias("row")
    ).select("row.*")


def table_shape(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row with the table's row, column and null cell counts."""
    column_count = len(df.columns)
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.lit(column_count).alias("column_count"),
        (F.count("*") * column_count - total(map(F.count, df.columns))).alias(
            "null_cells"
        ),
    )


def date_range(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """Return one row with the earliest and latest value of a date or timestamp column."""
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.min(column).cast("timestamp_ntz").alias("earliest"),
        F.max(column).cast("timestamp_ntz").alias("latest"),
    )


def feature_store_stats(features: DataFrame) -> DataFrame:
    """Return one row of mean activity and inactive user counts. Nulls do not count as inactive."""
    is_inactive_7d = (F.col("tx_cnt_7d") == 0) & (F.col("evt_cnt_7d") == 0)
    return features.agg(
        F.count("*").alias("users"),
        F.avg("tx_cnt_7d").alias("avg_tx_7d"),
        F.avg("tx_vol_7d").alias("avg_vol_7d"),
        F.count_if(is_inactive_7d).alias("fully_inactive_7d"),
        F.count_if(F.col("tx_cnt_14d") == 0).alias("no_tx_14d"),
        F.avg("proxy_ltv_90d").alias("avg_pltv"),
    )


def range_rules(
    schema: StructType, max_date: date, allow_negative: bool = True
) -> dict[str, Column]:
    """Build per-column predicates that flag invalid ages, future dates and disallowed negatives."""
    out_of_range = {}
    for field in schema:
        value = F.col(field.name)
        if field.name == "age":
            out_of_range[field.name] = ~value.between(MIN_AGE, MAX_AGE)
        elif isinstance(field.dataType, DateType):
            out_of_range[field.name] = value > max_date
        elif isinstance(field.dataType, TimestampNTZType):
            out_of_range[field.name] = value >= start_of_day(
                max_date + timedelta(days=1)
            )
        elif isinstance(field.dataType, NumericType) and not allow_negative:
            out_of_range[field.name] = value < 0
    return out_of_range


def profile_missing_values(
    df: DataFrame, table_name: str, out_of_range: Mapping[str, Column]
) -> DataFrame:
    """Count null, empty and out-of-range values per column, with their combined share of rows."""
    zero = F.lit(0).cast("long")

    def build_column_stats(field: StructField) -> Column:
        value = F.col(field.name)
        rule = out_of_range.get(field.name)
        is_string = isinstance(field.dataType, StringType)
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(value)).alias("null_count"),
            (F.count_if(value == "") if is_string else zero).alias("empty_count"),
            (zero if rule is None else F.count_if(rule)).alias("out_of_range_count"),
        )

    invalid_count = (
        F.col("null_count") + F.col("empty_count") + F.col("out_of_range_count")
    )
    return (
        df.agg(F.array(*map(build_column_stats, df.schema)).alias("columns"))
        .select(F.lit(table_name).alias("table_name"), F.inline("columns"))
        .withColumn("bad_share", F.try_divide(invalid_count, "row_count"))
    )


def profile_duplicate_keys(df: DataFrame, table_name: str, key_col: str) -> DataFrame:
    """Return one row of duplicate statistics for ``key_col``; null keys are counted separately."""
    key_count = F.col("count")
    non_null_key_count = F.when(F.col(key_col).isNotNull(), key_count)
    aggs = {
        "row_count": F.sum(key_count),
        "null_key_rows": F.sum(F.when(F.col(key_col).isNull(), key_count)),
        "distinct_keys": F.count(key_col),
        "repeated_keys": F.count_if(non_null_key_count > 1),
        "max_rows_per_key": F.max(non_null_key_count),
    }
    return (
        df.groupBy(key_col)
        .count()
        .agg(
            F.lit(table_name).alias("table_name"),
            F.lit(key_col).alias("key_column"),
            *named(aggs),
        )
        .fillna(0)
    )


def rows_per_user(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each non-null ``user_id``'s rows in every table, using one shuffle and no joins."""
    tagged_user_ids = union_all(
        df.select("user_id", F.lit(index).alias("table"))
        for index, df in enumerate(tables.values())
    )
    counts = {
        name: F.count_if(F.col("table") == index) for index, name in enumerate(tables)
    }
    return (
        tagged_user_ids.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(*named(counts))
    )


def profile_user_coverage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the count and share of users for each combination of tables they appear in."""
    total_users = F.sum("users").over(Window.partitionBy())
    return (
        rows_per_user(tables)
        .groupBy(*((F.col(name) > 0).alias(name) for name in tables))
        .agg(F.count("*").alias("users"))
        .withColumn("share", F.col("users") / total_users)
    )


def join_fanout(base_counts: DataFrame, lookups: Iterable[str]) -> DataFrame:
    """Compute the cumulative fan-out from left-joining each raw lookup to the base users.

    ``base_counts`` holds each base user's row count per lookup, so the joins are never executed.
    ``raw_rows`` is a decimal because a single high-volume user can overflow a 64-bit integer.
    """
    lookups = list(lookups)
    fanouts = accumulate(
        (F.greatest(name, F.lit(1)).cast("decimal(38,0)") for name in lookups), func=mul
    )

    def build_step_stats(step: int, lookup: str, fanout: Column) -> Column:
        raw_rows = F.coalesce(F.sum(fanout), F.lit(0))
        return F.struct(
            F.lit(step).alias("step"),
            F.lit(lookup).alias("lookup"),
            F.count("*").alias("base_users"),
            F.count_if(F.col(lookup) > 0).alias("matched_users"),
            F.count_if(F.col(lookup) > 1).alias("multiplied_users"),
            raw_rows.cast("decimal(38,0)").alias("raw_rows"),
            (raw_rows == F.count("*")).alias("guard_passes"),
        )

    step_stats = [
        build_step_stats(step, *pair)
        for step, pair in enumerate(zip(lookups, fanouts), start=1)
    ]
    return base_counts.agg(F.array(*step_stats).alias("steps")).select(
        F.inline("steps")
    )


def is_valid_log_row(timestamp_col: str) -> Column:
    """Return whether a log row has a non-null ``user_id`` and timestamp."""
    return F.col("user_id").isNotNull() & F.col(timestamp_col).isNotNull()


def validation_outcome(timestamp_col: str) -> Column:
    """Return 'kept' for a valid log row, otherwise the rejection reason."""
    return (
        F.when(F.col("user_id").isNull(), OUTCOME_MISSING_USER)
        .when(F.col(timestamp_col).isNull(), OUTCOME_MISSING_TIME)
        .otherwise(OUTCOME_VALID)
    )


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate identical rows and add their occurrence count as ``copies``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
