"""Getting to know a source: its tables, values, gaps, repeats and overlaps."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.columns import STORED_FEATURES
from holdfast.config import DEFAULT_SETTINGS, Settings
from holdfast.operators import activity, frequencies, quality, quantiles
from holdfast.plans.inputs import Inputs
from holdfast.runtime import run_concurrently, create_small_df
from holdfast.sources import SOURCE_TABLES, Results, SourceLike, open_source

EXAMPLE_ROWS = 3

# The column that dates each table's rows.
TIME_COLUMNS = {
    "app_events": "event_timestamp",
    "card_transactions": "tx_date",
    "user_products": "purchase_date",
    "app_users": "registration_date",
}

# The column that ought to identify each table's rows.
KEY_COLUMNS = {
    "app_users": "user_id",
    "feature_store": "user_id",
    "acquisition": "user_id",
    "pltv_predictions": "user_id",
    "user_segments": "user_id",
    "app_events": "event_id",
    "card_transactions": "tx_id",
}

# Per table, the sections of the profile and the coded column behind each.
PROFILE_SECTIONS = {
    "app_events": {"event_type": "event_type", "event_status": "status"},
    "card_transactions": {
        "tx_category": "category",
        "tx_status": "status",
        "terminal_type": "terminal_type",
    },
    "user_segments": {"segment": "segment"},
    "user_products": {"product_type": "product_type"},
    "acquisition": {"channel": "channel"},
}

# The long-tailed sections, with the number of ranks shown.
PROFILE_TOP_N = {"event_type": 20, "tx_status": 20}

# The lookups in the order in which they are attached to users.
LOOKUP_TABLES = ("pltv_predictions", "user_segments", "acquisition")

# The coverage report's flags and the table behind each.
COVERAGE_FLAGS = {
    "in_users": "app_users",
    "in_features": "feature_store",
    "in_events": "app_events",
    "in_transactions": "card_transactions",
    "in_predictions": "pltv_predictions",
    "in_acquisition": "acquisition",
}


def _profile_tables(
    spark: SparkSession, names: Iterable[str], measure: Callable[[str], DataFrame]
) -> DataFrame:
    """One measurement of each table, stacked. The tables are opened side by side."""
    return quality.union_all(
        run_concurrently(spark, [partial(measure, name) for name in names])
    )


def catalog_profile(
    spark: SparkSession,
    source: SourceLike,
    *,
    output_dir: str | None = None,
    names: Iterable[str] | None = SOURCE_TABLES,
) -> DataFrame:
    """List the columns, stored types and row counts of tables; with ``names=None``, of all.

    Also writes ``tables.csv`` and, under ``examples``, a few whole rows of each table.
    """
    tables = open_source(spark, source)
    results = Results(spark, output_dir)
    listed = tables.list_tables() if names is None else sorted(names)

    def describe(name: str) -> DataFrame:
        table = tables.stored(name)
        results.write_table(
            quality.preview_rows(table, EXAMPLE_ROWS), f"examples/{name}"
        )
        return quality.describe_columns(table, name)

    results.write_report(
        create_small_df(spark, zip(listed), "table_name string"), "tables.csv"
    )
    return _profile_tables(spark, listed, describe)


def date_ranges(spark: SparkSession, source: SourceLike) -> DataFrame:
    """The time span that each dated table covers."""
    tables = open_source(spark, source)

    def span(name: str) -> DataFrame:
        time = TIME_COLUMNS[name]
        return quality.date_range(tables.table(name, time), name, time)

    return _profile_tables(spark, TIME_COLUMNS, span)


def feature_store_stats(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Mean activity and the numbers of idle users in the delivered feature table."""
    return quality.feature_store_stats(
        open_source(spark, source).table("feature_store")
    )


def approx_feature_quantiles(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Extremes and estimated percentiles of every numeric feature, to spot anomalous values."""
    features = open_source(spark, source).table("feature_store", *STORED_FEATURES)
    return quantiles.estimate_percentiles(
        features, STORED_FEATURES, percents=(1, 25, 50, 75, 99), rank_error=0.005
    )


def churn_horizons(spark: SparkSession, source: SourceLike) -> DataFrame:
    """How many users are idle for 30 and 14 days, measured back from the latest activity."""
    return activity.compute_churn_horizons(Inputs(spark, source).log())


def missing_value_profile(
    spark: SparkSession, source: SourceLike, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The null, empty and out-of-range values of every source column."""
    tables = open_source(spark, source)

    def profile(name: str) -> DataFrame:
        table = tables.table(name)
        broken = quality.range_rules(
            table.schema,
            settings.reference_date,
            allow_negative=name != "feature_store",
        )
        return quality.profile_missing_values(table, name, broken)

    return _profile_tables(spark, SOURCE_TABLES, profile)


def duplicate_key_profile(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Repeated users in the per-user tables and redelivered rows in the logs."""
    tables = open_source(spark, source)

    def profile(name: str) -> DataFrame:
        key = KEY_COLUMNS[name]
        return quality.profile_duplicate_keys(tables.table(name, key), name, key)

    return _profile_tables(spark, KEY_COLUMNS, profile)


def join_fanout_audit(spark: SparkSession, source: SourceLike) -> DataFrame:
    """How far each lookup would multiply the labelled users if it were joined unreduced."""
    tables = open_source(spark, source)
    names = ("feature_store", "app_events", "card_transactions", *LOOKUP_TABLES)
    counts = quality.rows_per_user(
        {name: tables.table(name, "user_id") for name in names}
    )
    in_logs = F.col("app_events") + F.col("card_transactions") > 0
    return quality.join_fanout(
        counts.filter((F.col("feature_store") > 0) & in_logs), LOOKUP_TABLES
    )


def population_coverage(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Which sources know which users, and so who is trained on and who gets defaults."""
    tables = open_source(spark, source)
    known = {
        flag: tables.table(name, "user_id") for flag, name in COVERAGE_FLAGS.items()
    }
    in_training = F.col("in_features") & (F.col("in_events") | F.col("in_transactions"))
    return quality.profile_user_coverage(known).withColumn("in_training", in_training)


def source_profile_report(
    spark: SparkSession, source: SourceLike, *, output_dir: str | None = None
) -> DataFrame:
    """The profiling job: ranked frequencies of all coded columns.

    Writes them as ``frequencies``, beside the date ranges, feature statistics and churn estimate.
    """
    tables = open_source(spark, source)
    results = Results(spark, output_dir)

    def count_values(name: str) -> DataFrame:
        sections = PROFILE_SECTIONS[name]
        return frequencies.value_counts(
            tables.table(name, *sections.values()), sections
        )

    def write_frequencies() -> DataFrame:
        counts = _profile_tables(spark, PROFILE_SECTIONS, count_values)
        ranked = frequencies.rank_sections(counts, "value", PROFILE_TOP_N)
        return results.write_table(
            ranked.select("section", "rank", "value", "cnt"), "frequencies"
        )

    def write_side_report(job: Callable[..., DataFrame]) -> DataFrame:
        return results.write_report(job(spark, tables), f"{job.__name__}.csv")

    side_reports = (date_ranges, feature_store_stats, churn_horizons)
    writes = [
        write_frequencies,
        *(partial(write_side_report, job) for job in side_reports),
    ]
    return run_concurrently(spark, writes)[0]
