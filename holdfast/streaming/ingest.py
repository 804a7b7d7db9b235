"""Streaming log ingestion with deduplication and incremental aggregates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators import frequencies, quality
from holdfast.runtime import materialize, run_concurrently
from holdfast.sources import SourceLike
from holdfast.streaming.runner import (
    StreamRun,
    add_loads,
    append_and_get_new_records,
    with_batch_column,
)

TOTALS_SCHEMA = "tx_day date, category string, cnt bigint, volume decimal(28,2)"


def _split_events_by_validity(events_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return valid events with an ``event_date`` and invalid events with a rejection ``reason``."""
    is_valid = quality.is_valid_log_row("event_timestamp")
    return (
        events_df.filter(is_valid).withColumn(
            "event_date", F.to_date("event_timestamp")
        ),
        events_df.filter(~is_valid).withColumn(
            "reason", quality.validation_outcome("event_timestamp")
        ),
    )


def stream_event_ingest(
    spark: SparkSession,
    source: SourceLike,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest deduplicated events into ``clean_events`` by date, or ``quarantine`` with a reason.

    Returns the counts of valid, quarantined and late-arriving stored events per load date.
    """
    run = StreamRun(spark, "event_ingest", source, output_dir, files_per_batch)
    stream = run.stream("app_events")
    valid_df, rejected_df = _split_events_by_validity(stream)
    events = run.landed_log("clean_events.parquet", valid_df.schema, "event_date")
    quarantine = run.landed_log("quarantine", rejected_df.schema, "load_date")

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        routes = zip((events, quarantine), _split_events_by_validity(batch_df))
        writes = [partial(table.append_new, df, ["event_id"]) for table, df in routes]
        run_concurrently(spark, [*writes, partial(add_loads, events, batch_df, batch)])
        events.finish_batch(batch)

    run.for_each_batch(stream, process_batch)
    ingested_df = events.read().unionByName(quarantine.read(), allowMissingColumns=True)
    return ingested_df.groupBy("load_date").agg(
        F.count("event_date").alias("kept"),
        F.count_if(F.col("reason") == quality.OUTCOME_MISSING_USER).alias("no_user"),
        F.count_if(F.col("reason") == quality.OUTCOME_MISSING_TIME).alias("no_time"),
        F.count_if(F.col("event_date") < F.col("load_date")).alias("late"),
    )


def stream_category_volume(
    spark: SparkSession,
    source: SourceLike,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain ``daily_totals``, the transaction count and volume per day and category.

    Each batch adds only previously unseen transactions, so a late-arriving row updates the totals
    for its transaction date and a duplicate has no effect.
    """
    run = StreamRun(spark, "category_volume", source, output_dir, files_per_batch)
    stream = (
        run.stream("card_transactions")
        .filter((F.col("category") != "") & F.col("tx_date").isNotNull())
        .select(
            "tx_id",
            "category",
            "amount",
            "load_date",
            F.to_date("tx_date").alias("tx_day"),
        )
    )
    transaction_log = run.landed_log(
        "transactions", with_batch_column(stream.schema), "tx_day"
    )
    totals = run.versioned_table("daily_totals", TOTALS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        new_records_df = append_and_get_new_records(
            transaction_log, batch_df, ["tx_id"], batch
        )
        new_totals_df = materialize(
            frequencies.category_volume(new_records_df, "tx_day")
        )
        totals.upsert(batch, new_totals_df, partial(_merge_totals, new=new_totals_df))

    run.for_each_batch(stream, process_batch)
    return totals.read()


def _merge_totals(stored: DataFrame, new: DataFrame) -> DataFrame:
    grouped = stored.unionByName(new).groupBy("tx_day", "category")
    return grouped.agg(F.sum("cnt").alias("cnt"), F.sum("volume").alias("volume"))
