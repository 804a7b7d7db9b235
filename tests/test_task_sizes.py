"""Larger inputs increase the number of tasks while rows per task stay bounded."""

import re
from datetime import date, datetime

import pytest

from holdfast import runtime
from holdfast.jobs import JOBS
from holdfast.sources.tables import DatedTable
from tests.support import assert_same_rows, expected, write_tables

RECORDS, TASKS = 335, 67


@pytest.fixture
def source(spark, tmp_path, monkeypatch):
    """Write a source with every event duplicated, sized to require ``TASKS`` tasks."""
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 2 * RECORDS // TASKS)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    time_fields = {
        "event_timestamp": datetime(2026, 4, 1),
        "load_date": date(2026, 4, 1),
    }
    events = [{"event_id": i, "user_id": i % 5, **time_fields} for i in range(RECORDS)]
    users = [{"user_id": user_id} for user_id in range(5)]
    return write_tables(tmp_path / "source", app_events=events * 2, app_users=users)


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames that a job passes to ``DatedTable.replace_days``."""
    written_dfs = []
    original_replace_days = DatedTable.replace_days

    def spy_replace_days(table, df):
        written_dfs.append(df)
        original_replace_days(table, df)

    monkeypatch.setattr(DatedTable, "replace_days", spy_replace_days)
    return written_dfs


def count_sized_shuffles(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return len(re.findall(rf"Exchange hashpartitioning\(.*, {TASKS}\)", plan))


def test_deduplication_shuffle_bounds_rows_per_task(spark, source, written):
    job_name = "daily_activity_refresh"
    assert_same_rows(JOBS[job_name](spark, source), expected(job_name, source))
    assert count_sized_shuffles(written[0]) == 1
