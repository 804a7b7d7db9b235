"""Incrementally maintained tables that let downstream jobs avoid a full scan of the logs.

Rerun a job with the same ``output_dir`` to resume it, or to process new loads and rows appended
to earlier ones. When that directory is overlaid on another job's source, the job reads these
tables instead of the raw loads they cover.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Hashable, Iterator
from datetime import timedelta
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.config import DEFAULT_SETTINGS, Settings
from holdfast.operators import activity
from holdfast.plans.inputs import Inputs
from holdfast.runtime import deduplicate_rows, materialize
from holdfast.sources import MergedTable, Results, SourceLike, VersionedTable
from holdfast.sources.loads import count_loads, is_in_dates
from holdfast.sources.schemas import SCHEMAS
from holdfast.sources.tables import BatchedTable, collect_distinct_dates


def _pending_batches(
    table: BatchedTable, load_counts: Counter[str], batch_key: Callable[[str], Hashable]
) -> Iterator[tuple[str, list[str]]]:
    """Yield ``(batch_name, load_dates)`` for loads with unprocessed rows, oldest first.

    The caller must commit each batch before requesting the next.
    """
    covered_counts = table.covered_loads()
    for _, group in groupby(sorted(load_counts - covered_counts), key=batch_key):
        load_dates = list(group)
        covered_counts |= Counter({day: load_counts[day] for day in load_dates})
        batch_name = table.unused_batch_name(max(covered_counts))
        table.expect_loads(batch_name, covered_counts)
        yield batch_name, load_dates


def upsert_last_activity(
    table: VersionedTable, batch_name: str, log: DataFrame
) -> None:
    """Upsert log rows into a last-activity table, writing only the affected users."""
    updates = materialize(activity.last_activity(log))
    table.upsert(
        batch_name,
        updates,
        lambda existing: activity.merge_last_activity(existing, updates),
    )


def last_activity_upsert(
    spark: SparkSession, source: SourceLike, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the logs into the ``last_activity`` table, batched by load month."""
    path = Results(spark, output_dir).reserve("last_activity.parquet")
    table = VersionedTable(spark, path, SCHEMAS["last_activity"])
    log = Inputs(spark, source).log("load_date")

    has_user_id = F.col("user_id").isNotNull()
    for batch_name, load_dates in _pending_batches(
        table, count_loads(log), lambda day: day[: len("yyyy-mm")]
    ):
        upsert_last_activity(
            table,
            batch_name,
            log.filter(is_in_dates("load_date", load_dates) & has_user_id),
        )
    return table.read()


def daily_activity_refresh(
    spark: SparkSession,
    source: SourceLike,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    daily_loads: int = 3,
) -> DataFrame:
    """Merge new and late-arriving rows into ``daily_activity``, the per-user daily totals.

    The last ``daily_loads`` load dates up to the reference date each get their own batch, with any
    later loads included in the final one. All earlier loads form a single backfill batch.
    Duplicate rows share a load date, so each new load is deduplicated independently and added to
    the affected activity dates. If a load has gained rows since it was merged, the totals for its
    activity dates are recomputed.
    """
    inputs = Inputs(spark, source)
    path = Results(spark, output_dir).reserve("daily_activity.parquet")
    table = MergedTable(spark, path, SCHEMAS["daily_activity"], "activity_date")
    records = inputs.records("load_date")

    def get_batch_key(load_date: str) -> str:
        backfill_end = settings.reference_date - timedelta(days=daily_loads)
        return min(max(load_date, str(backfill_end)), str(settings.reference_date))

    def compute_totals(predicate: Column) -> DataFrame:
        return activity.daily_totals(
            deduplicate_rows(records.filter(predicate).drop("load_date"))
        )

    table.recover()
    for batch_name, load_dates in _pending_batches(
        table, count_loads(inputs.log("load_date")), get_batch_key
    ):
        merged_dates = table.covered_loads().keys()
        in_batch = is_in_dates("load_date", load_dates)
        if not merged_dates:
            totals = compute_totals(in_batch)
        elif merged_dates.isdisjoint(load_dates):
            delta = materialize(compute_totals(in_batch))
            totals = activity.add_daily_totals(
                table.read(collect_distinct_dates(delta, "activity_date")), delta
            )
        else:
            affected_dates = collect_distinct_dates(
                records.filter(in_batch), "activity_date"
            )
            in_covered_loads = is_in_dates("load_date", {*merged_dates, *load_dates})
            totals = compute_totals(
                is_in_dates("activity_date", affected_dates) & in_covered_loads
            )
        table.apply(batch_name, totals)
    return table.read()
