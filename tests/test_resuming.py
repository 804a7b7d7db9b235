"""Tests for failure recovery, idempotency and incremental loads in batch jobs."""

from datetime import date

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from holdfast.plans import incremental
from holdfast.plans.inputs import Inputs
from holdfast.runtime import create_small_df
from holdfast.sources import DatedTable, VersionedTable
from holdfast.sources.schemas import SCHEMAS
from holdfast.streaming.ingest import stream_event_ingest
from tests.support import (
    Interrupted,
    assert_same_rows,
    list_data_files,
    expected,
    inject_failure,
    inject_commit_failure,
    read_tables,
    write_tables,
)


def copy_source_as_of(source, last_load_date, folder):
    """Copy the source, excluding events and transactions loaded after ``last_load_date``."""
    tables = read_tables(source)
    for name in ("app_events", "card_transactions"):
        tables[name] = tables[name].filter(pc.field("load_date") <= last_load_date)
    return write_tables(folder, **tables)


def test_failed_upsert_preserves_previous_version(
    spark, awkward_source, tmp_path, monkeypatch
):
    table = VersionedTable(
        spark, tmp_path / "last_activity.parquet", SCHEMAS["last_activity"]
    )
    inject_commit_failure(monkeypatch, number=3)

    with pytest.raises(Interrupted):
        incremental.last_activity_upsert(spark, awkward_source, output_dir=tmp_path)
    april_source = copy_source_as_of(
        awkward_source, date(2026, 4, 30), tmp_path / "april"
    )
    assert_same_rows(table.read(), expected("last_activity_upsert", april_source))

    for _ in range(2):
        result_df = incremental.last_activity_upsert(
            spark, awkward_source, output_dir=tmp_path
        )
    assert_same_rows(result_df, expected("last_activity_upsert", awkward_source))
    assert table.batches() == ["2026-02-12", "2026-04-30", "2026-05-13"]


def test_upsert_handles_sentinel_load_dates(spark, tmp_path):
    dates = [date.min, date(1582, 10, 10), date.max]
    events = [
        {"event_id": key, "user_id": key, "load_date": day}
        for key, day in enumerate(dates)
    ]
    result_df = incremental.last_activity_upsert(
        spark, write_tables(tmp_path, app_events=events)
    )
    assert sorted(row.last_load_date for row in result_df.collect()) == dates


def replace_some_days(replace_days, table, rows):
    replace_days(table, rows.filter("day(activity_date) < 15"))


@pytest.mark.parametrize("days_replaced", ["some", "all"])
def test_interrupted_load_is_counted_exactly_once(
    spark, awkward_source, tmp_path, monkeypatch, days_replaced
):
    if days_replaced == "some":
        inject_failure(
            monkeypatch,
            DatedTable,
            "replace_days",
            on_call=2,
            before_stop=replace_some_days,
        )
    else:
        inject_commit_failure(monkeypatch, number=2)
    with pytest.raises(Interrupted):
        incremental.daily_activity_refresh(spark, awkward_source, output_dir=tmp_path)

    for _ in range(2):
        result_df = incremental.daily_activity_refresh(
            spark, awkward_source, output_dir=tmp_path
        )
    assert_same_rows(result_df, expected("daily_activity_refresh", awkward_source))


def test_incremental_load_rewrites_only_affected_partitions(
    spark, tiny_source, tmp_path
):
    previous_source = copy_source_as_of(
        tiny_source, date(2026, 5, 11), tmp_path / "yesterday"
    )
    incremental.daily_activity_refresh(spark, previous_source, output_dir=tmp_path)
    table_path = tmp_path / "daily_activity.parquet"
    old_files = list_data_files(table_path)

    result_df = incremental.daily_activity_refresh(
        spark, tiny_source, output_dir=tmp_path
    )

    load_df = (
        Inputs(spark, tiny_source)
        .log("load_date")
        .filter("load_date = '2026-05-12'")
        .dropna()
    )
    affected_partitions = {
        f"activity_date={row.active_at.date()}" for row in load_df.collect()
    }
    rewritten_partitions = {
        file.split("/")[0] for file in old_files ^ list_data_files(table_path)
    }
    assert rewritten_partitions == affected_partitions
    assert_same_rows(result_df, expected("daily_activity_refresh", tiny_source))


def test_run_removes_only_its_own_superseded_versions(spark, tmp_path):
    for run_id in range(2):
        table = VersionedTable(spark, tmp_path, "id bigint")
        for batch_id in range(4):
            table.apply(f"{run_id}-{batch_id}", lambda df: df.union(spark.range(1)))

    assert table.read().count() == 8
    assert sorted(int(path.name[1:9]) for path in tmp_path.glob("v*")) == [2, 3, 6, 7]


def test_patches_upsert_and_delete_keys_and_expire_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("holdfast.sources.tables.MAX_PATCHES", 2)
    table, expected_state = VersionedTable(spark, tmp_path, "key int, value int"), {}
    batches = [
        {1: [1], 2: [1, 2], None: [3]},
        {2: [4]},
        {1: [], None: [5]},
        {1: [6], 2: []},
    ]
    for batch_id, updates in enumerate([*batches, {3: [7]}, {3: []}, {None: []}]):
        rows = [(key, value) for key, values in updates.items() for value in values]
        keys_df = create_small_df(spark, [(key,) for key in updates], "key int")
        table.upsert(
            str(batch_id), keys_df, lambda df: create_small_df(spark, rows, df.schema)
        )

        expected_state |= updates
        actual = VersionedTable(spark, tmp_path).read().collect()
        assert set(actual) == {
            (key, value) for key, values in expected_state.items() for value in values
        }
        assert len(actual) == sum(map(len, expected_state.values()))
    retained = sorted(
        (int(path.name[1:9]), path.name[0]) for path in tmp_path.glob("[vp]*")
    )
    assert retained == [(3, "v"), (4, "p"), (5, "p"), (6, "v")]
