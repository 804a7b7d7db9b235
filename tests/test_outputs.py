"""Tests for the output files that reporting jobs write for downstream consumers."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from holdfast.model import store
from holdfast.plans import (
    exploration,
    ingest,
    profiling,
)
from holdfast.sources import SOURCE_TABLES, Results
from tests.support import (
    assert_same_rows,
    expected,
    read_report,
    read_tables,
    write_tables,
)


def test_profiling_jobs_write_supplementary_reports(spark, tiny_source, tmp_path):
    profiling.catalog_profile(spark, tiny_source, output_dir=tmp_path)
    profiling.source_profile_report(spark, tiny_source, output_dir=tmp_path)

    table_names = [row["table_name"] for row in read_report(tmp_path / "tables.csv")]
    assert table_names == sorted(SOURCE_TABLES)
    assert all(
        pq.read_table(tmp_path / "examples" / name).num_rows == 3
        for name in table_names
    )
    events = read_tables(tiny_source)["app_events"].to_pylist()
    assert all(
        row in events
        for row in pq.read_table(tmp_path / "examples/app_events").to_pylist()
    )
    for job in (
        profiling.date_ranges,
        profiling.feature_store_stats,
        profiling.churn_horizons,
    ):
        expected_df = job(spark, tiny_source)
        written_df = Results(spark, tmp_path).read_csv(
            f"{job.__name__}.csv", expected_df.schema
        )
        assert_same_rows(written_df, expected_df)


def test_exploration_writes_all_sections_and_channel_ranking(
    spark, tiny_source, tmp_path
):
    exploration.exploration_report(spark, tiny_source, output_dir=tmp_path)

    sections = {
        path.name.split("=")[1] for path in (tmp_path / "sections").glob("section=*")
    }
    ranks = [
        int(row["rank"]) for row in read_report(tmp_path / "channel_romi_ranking.csv")
    ]
    assert sections == {"category", "event_type", "product_type", "age"}
    assert ranks == sorted(
        expected("channel_romi_ranking", tiny_source)["rank"].to_pylist()
    )


def test_channel_economics_output_is_usable_as_channel_romi_input(
    spark, tiny_source, tmp_path
):
    economics_df = exploration.channel_economics(
        spark, tiny_source, output_dir=tmp_path
    )
    ranked_df = exploration.channel_romi_ranking(spark, tmp_path)
    exploration.exploration_report(spark, [tmp_path, tiny_source], output_dir=tmp_path)

    schema = f"{ranked_df.schema.toDDL()}, net_value_per_user double"
    report_df = Results(spark, tmp_path).read_csv("channel_romi_ranking.csv", schema)
    assert_same_rows(
        report_df.select(economics_df.columns), economics_df.filter("channel != ''")
    )
    assert_same_rows(report_df.select(ranked_df.columns), ranked_df)


@pytest.mark.parametrize(
    "job",
    [ingest.source_snapshot_load, exploration.channel_economics],
)
def test_output_never_overwrites_source_table(spark, tiny_source, tmp_path, job):
    source = write_tables(tmp_path, **read_tables(tiny_source))
    original_contents = {path: path.read_bytes() for path in tmp_path.iterdir()}

    with pytest.raises(FileExistsError, match="will not be replaced"):
        job(spark, source, output_dir=source)
    assert {path: path.read_bytes() for path in tmp_path.iterdir()} == original_contents


def test_transaction_log_cleanup_is_idempotent(spark, awkward_source, tmp_path):
    for _ in range(2):
        result_df = ingest.transaction_log_cleanup(
            spark, awkward_source, output_dir=tmp_path
        )

    assert_same_rows(result_df, expected("transaction_log_cleanup", awkward_source))
    rows = pq.read_table(
        tmp_path / "clean_transactions.parquet" / "tx_day=2026-04-11"
    ).to_pylist()
    assert {(row["tx_date"].date(), row["outcome"]) for row in rows} == {
        (date(2026, 4, 11), "kept")
    }
    reasons = pq.read_table(tmp_path / "quarantine")["outcome"].to_pylist()
    assert set(reasons) == {"no_user", "no_time"}
