"""Exploratory reports on user behaviour, acquisition channels and churn."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.config import DEFAULT_SETTINGS, Settings
from holdfast.operators import channels, frequencies, insights, lookups
from holdfast.plans.inputs import Inputs
from holdfast.runtime import run_concurrently
from holdfast.sources import Results, Source, SourceLike, open_source


def category_volume(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute the transaction count and absolute volume per category."""
    tables = open_source(spark, source)
    return frequencies.category_volume(
        tables.table("card_transactions", "category", "amount")
    )


def top_event_types(
    spark: SparkSession, source: SourceLike, *, size: int = 15
) -> DataFrame:
    """Return the most frequent app event types."""
    events = open_source(spark, source).table("app_events", "event_type")
    return frequencies.top_values(events, "event_type", size)


def age_histogram(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute the user age distribution, excluding out-of-range ages."""
    return frequencies.age_histogram(
        open_source(spark, source).table("app_users", "age")
    )


def channel_romi_ranking(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Rank the acquisition channels in ``channel_romi`` by return on marketing investment."""
    channel_romi = open_source(spark, source).table("channel_romi")
    return channels.rank_channels(channel_romi.drop("net_value_per_user"))


def _build_exploration_sections(tables: Source) -> DataFrame:
    def to_section(counts: DataFrame, column: str) -> DataFrame:
        return counts.withColumnRenamed(column, "label").withColumn(
            "section", F.lit(column)
        )

    spark = tables.spark
    products = tables.table("user_products", "product_type").groupBy("product_type")
    type_counts = to_section(top_event_types(spark, tables), "event_type").unionByName(
        to_section(products.agg(F.count("*").alias("cnt")), "product_type")
    )
    category_counts = to_section(category_volume(spark, tables), "category")
    age_counts = age_histogram(spark, tables).select(
        F.lit("age").alias("section"),
        F.col("bin").alias("rank"),
        F.col("bin").cast("string").alias("label"),
        "cnt",
    )
    counts = category_counts.unionByName(type_counts, allowMissingColumns=True)
    return (
        frequencies.rank_sections(counts, "label", top={})
        .unionByName(age_counts, allowMissingColumns=True)
        .select("section", "rank", "label", "cnt", "volume")
    )


def exploration_report(
    spark: SparkSession, source: SourceLike, *, output_dir: str | None = None
) -> DataFrame:
    """Build the exploration report: categories, top event types, product activations and ages.

    Writes each section under ``sections``. Also writes the channel ranking, which includes net
    value per user if ``channel_romi`` provides it.
    """
    tables = open_source(spark, source)
    results = Results(spark, output_dir)

    def write_sections() -> DataFrame:
        return results.write_table(
            _build_exploration_sections(tables), "sections", "section"
        )

    ranking = channels.rank_channels(tables.table("channel_romi"))
    write_channels = partial(results.write_report, ranking, "channel_romi_ranking.csv")
    return run_concurrently(spark, [write_sections, write_channels])[0]


def channel_economics(
    spark: SparkSession, source: SourceLike, *, output_dir: str | None = None
) -> DataFrame:
    """Compute user count, value, cost, net value and ROMI per channel from user-level data.

    The result is written as ``channel_romi`` so it can replace the table supplied by marketing.
    """
    inputs = Inputs(spark, source)
    economics = channels.compute_channel_economics(
        inputs.channels(), inputs.values(), inputs.table("channel_romi")
    )
    return Results(spark, output_dir).write_table(economics, "channel_romi.parquet")


def churn_by_channel(
    spark: SparkSession, source: SourceLike, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute observed churn and lost value for each paid and unpaid acquisition channel."""
    inputs = Inputs(spark, source, settings)
    labelled = lookups.join_lookups(inputs.labels(), inputs.channels(), inputs.values())
    return insights.churn_by_channel(labelled, settings)


def churn_by_demographics(
    spark: SparkSession, source: SourceLike, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute observed churn by age band, gender and city, with all subtotals."""
    inputs = Inputs(spark, source, settings)
    users = inputs.table("app_users", "user_id", "age", "gender", "city")
    return insights.churn_by_demographics(inputs.with_labels(users))


def churn_by_signal(
    spark: SparkSession, source: SourceLike, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare churn between users with and without each of the four risk signals."""
    inputs = Inputs(spark, source, settings)
    return insights.churn_by_signal(
        inputs.with_labels(inputs.table("feature_store")), settings
    )
