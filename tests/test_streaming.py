"""Streaming results do not depend on batch boundaries, arrival order or restarts."""

from datetime import date, datetime

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from holdfast.sources import LandedLog, SchemaError
from holdfast.streaming import ingest, monitoring, scoring
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    list_data_files,
    expected,
    inject_failure,
    inject_commit_failure,
    read_tables,
    records,
    write_tables,
)

STREAMED_TABLES = ("app_events", "card_transactions", "feature_store")
MERGING_JOBS = [
    ingest.stream_category_volume,
    monitoring.stream_churn_labels,
    monitoring.stream_inactivity_triggers,
    monitoring.stream_friction_alerts,
]


class IncrementalSource:
    """A source directory whose streamed tables receive one file at a time."""

    def __init__(self, folder, **static_tables):
        self.folder = folder
        self.source = write_tables(
            folder, **static_tables | dict.fromkeys(STREAMED_TABLES)
        )
        for table_name in STREAMED_TABLES:
            (folder / f"{table_name}.parquet").mkdir()

    def deliver(self, table_name, rows):
        table_dir = self.folder / f"{table_name}.parquet"
        pq.write_table(rows, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")

    def deliver_third(self, tables, batch_index):
        for table_name in STREAMED_TABLES:
            self.deliver(table_name, tables[table_name][batch_index::3])


@pytest.mark.parametrize(
    "job", [ingest.stream_event_ingest, *MERGING_JOBS, scoring.stream_score_users]
)
def test_batches_and_restarts_do_not_change_the_result(
    spark, awkward_source, tmp_path, job
):
    tables = read_tables(awkward_source)
    feed = IncrementalSource(tmp_path / "source", **tables)

    for batch_indices in ([], [0, 1], [2], []):
        for batch_index in batch_indices:
            feed.deliver_third(tables, batch_index)
        result_df = job(spark, feed.source, output_dir=tmp_path, files_per_batch=1)

    assert_same_rows(result_df, expected(job.__name__, awkward_source))


@pytest.fixture
def three_batches(awkward_source, tmp_path):
    tables = read_tables(awkward_source)
    feed = IncrementalSource(tmp_path / "source", **tables)
    for batch_index in range(3):
        feed.deliver_third(tables, batch_index)
    return feed.source


@pytest.mark.parametrize("job", MERGING_JOBS)
def test_batch_is_merged_exactly_once_after_commit_failure(
    spark, awkward_source, three_batches, tmp_path, monkeypatch, job
):
    inject_commit_failure(monkeypatch, number=2)
    with pytest.raises(StreamingQueryException, match="Interrupted"):
        job(spark, three_batches, output_dir=tmp_path, files_per_batch=1)

    result_df = job(spark, three_batches, output_dir=tmp_path)
    assert_same_rows(result_df, expected(job.__name__, awkward_source))


def test_restart_completes_partially_written_batch(
    spark, awkward_source, three_batches, tmp_path, monkeypatch
):
    def append_partial_batch(append_new, table, batch_df, key):
        append_new(table, batch_df.filter("event_id < 450"), key)

    inject_failure(
        monkeypatch,
        LandedLog,
        "append_new",
        on_call=3,
        before_stop=append_partial_batch,
    )
    with pytest.raises(StreamingQueryException, match="Interrupted"):
        ingest.stream_event_ingest(
            spark, three_batches, output_dir=tmp_path, files_per_batch=1
        )
    ingest.stream_event_ingest(spark, three_batches, output_dir=tmp_path)

    source_df = spark.read.parquet(f"{awkward_source}/app_events.parquet")
    clean_df, quarantine_df = (
        spark.read.parquet(str(tmp_path / "event_ingest" / name)).select(
            source_df.columns
        )
        for name in ("clean_events.parquet", "quarantine")
    )
    assert_same_rows(clean_df.union(quarantine_df), source_df.distinct())


def test_missing_stream_column_raises_schema_error(spark, tiny_source, tmp_path):
    tables = read_tables(tiny_source)
    tables["feature_store"] = tables["feature_store"].drop_columns("age")
    with pytest.raises(SchemaError, match="age is missing"):
        scoring.stream_score_users(spark, write_tables(tmp_path, **tables))


def events(*days, status=None):
    """Build one event for user 1 on each given day of March, all loaded on March 31."""
    rows = [
        {
            "event_id": day,
            "user_id": 1,
            "event_timestamp": datetime(2026, 3, day),
            "status": status,
            "load_date": date(2026, 3, 31),
        }
        for day in days
    ]
    return make_arrow_table("app_events", rows)


def test_late_event_retracts_inactivity_trigger(spark, tmp_path):
    feed = IncrementalSource(tmp_path / "source")

    def run_and_collect_triggers():
        df = monitoring.stream_inactivity_triggers(
            spark, feed.source, output_dir=tmp_path
        )
        return sorted(
            (row.last_active.day, row.trigger_date.day) for row in df.collect()
        )

    feed.deliver("app_events", events(1, 17))
    assert run_and_collect_triggers() == [(1, 15), (17, 31)]
    feed.deliver("app_events", events(15))
    assert run_and_collect_triggers() == [(17, 31)]


def test_late_events_retract_alerts_only_in_affected_windows(spark, tmp_path):
    feed = IncrementalSource(tmp_path / "source")
    failed_tx = {
        "tx_id": 10,
        "user_id": 1,
        "tx_date": datetime(2026, 3, 10),
        "status": "failed",
    }
    failed_tx["load_date"] = date(2026, 3, 10)

    def run_and_collect_alerts():
        df = monitoring.stream_friction_alerts(spark, feed.source, output_dir=tmp_path)
        return sorted(row.window_end.day for row in df.collect())

    feed.deliver("app_events", events(10, status="error"))
    feed.deliver(
        "card_transactions", make_arrow_table("card_transactions", [failed_tx])
    )
    assert run_and_collect_alerts() == [10, 11, 12, 13, 14, 15, 16]
    feed.deliver("app_events", events(6, 7))
    assert run_and_collect_alerts() == [13, 14, 15, 16]


@pytest.mark.parametrize("job", MERGING_JOBS)
def test_small_late_batch_writes_only_affected_keys_without_reading_history(
    spark, tiny_source, tmp_path, job
):
    tables = read_tables(tiny_source)
    output_dir = tmp_path / "output"
    feed = IncrementalSource(tmp_path / "source", **tables)
    for name in ("app_events", "card_transactions"):
        tables[name] = tables[name].filter(pc.field("load_date") > date(2026, 5, 1))
        feed.deliver(name, tables[name])
    job(spark, feed.source, output_dir=output_dir)
    # Delete the ingested records so that recomputing totals from them would undercount.
    for part_file in output_dir.glob("*/*/*=*/part-*"):
        part_file.unlink()
    before = list_data_files(output_dir)

    purchases = (
        tables["card_transactions"]
        .drop_null()
        .filter(pc.field("category") == "purchase")
    )
    late_tx = records(purchases)[0] | {
        "tx_id": -1,
        "status": "failed",
        "load_date": date(2026, 5, 12),
    }
    feed.deliver("card_transactions", make_arrow_table("card_transactions", [late_tx]))
    feed.deliver("feature_store", tables["feature_store"])
    result_df = job(spark, feed.source, output_dir=output_dir)

    assert_same_rows(result_df, expected(job.__name__, feed.source))
    written = [
        records(pq.read_table(output_dir / f))
        for f in list_data_files(output_dir) - before
    ]
    written_keys = {
        row.get("user_id", late_tx["user_id"]) for rows in written for row in rows
    }
    assert written_keys == {late_tx["user_id"]} and sum(map(len, written)) < 30
