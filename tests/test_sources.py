"""Tests for folder, catalog and JDBC sources, and for CSV round trips."""

import math
from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pyarrow as pa
import pytest

from holdfast.plans import ingest, profiling
from holdfast.runtime import create_small_df
from holdfast.sources import (
    FolderSource,
    JdbcSource,
    Results,
    SchemaError,
)
from tests.awkward import TEXTS
from tests.support import assert_same_rows, expected, read_report, write_tables


def test_schema_error_lists_all_missing_and_mistyped_columns(spark, tmp_path):
    users = pa.table(
        {"user_id": [1], "age": ["forty"], "gender": ["F"], "city": ["Northport"]}
    )
    source = write_tables(tmp_path / "source", app_users=users)

    with pytest.raises(
        SchemaError, match="age is string, expected int; registration_date is miss"
    ):
        ingest.source_snapshot_load(spark, source, output_dir=tmp_path / "snapshot")
    assert not (tmp_path / "snapshot").exists()


def test_narrower_types_are_widened_and_nan_becomes_null(spark, tmp_path):
    input_table = pa.table(
        {
            "note": ["a", "b"],
            "pltv_predicted": pa.array([1.5, math.nan], pa.float32()),
            "user_id": pa.array([1, 2], pa.int32()),
        }
    )
    source = FolderSource(spark, write_tables(tmp_path, pltv_predictions=input_table))
    expected_table = pa.table({"user_id": [1, 2], "pltv_predicted": [1.5, None]})
    assert_same_rows(source.table("pltv_predictions"), expected_table)


def test_query_binds_parameters_and_preserves_temp_views(spark, tmp_path):
    # The city value simulates a SQL injection attempt.
    city = "x' OR '1' = '1"
    source = write_tables(
        tmp_path,
        app_users=[{"user_id": 1, "city": city}, {"user_id": 2, "city": "Northport"}],
        acquisition=[
            {"id": 1, "user_id": 1, "channel": "bank"},
            {"id": 2, "user_id": 2},
        ],
    )
    sql = """
        WITH locals AS (SELECT * FROM App_Users WHERE city = :city)
        SELECT user_id, channel, '{braces}' FROM locals JOIN acquisition USING (user_id);
    """
    spark.range(3).createTempView("app_users")
    try:
        result_df = ingest.source_query_extract(
            spark, source, sql=sql, parameters={"city": city}
        )
        assert result_df.collect() == [(1, "bank", "{braces}")]
        assert spark.table("app_users").count() == 3
    finally:
        spark.catalog.dropTempView("app_users")


def test_jdbc_source_reads_in_parallel_with_filter_pushdown(spark, tiny_source):
    # Derby runs embedded in the Spark process, so no server is started.
    url = "jdbc:derby:memory:bank;create=true"
    folder_source = FolderSource(spark, tiny_source)
    for name in ("app_users", "user_products"):
        folder_source.stored(name).write.jdbc(url, f'"{name}"')
    catalog_query = "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    jdbc_source = JdbcSource(spark, url, connections=3, catalog_query=catalog_query)

    products_df = jdbc_source.table("user_products")
    extract_df = ingest.source_query_extract(spark, jdbc_source)
    profile_df = profiling.catalog_profile(spark, jdbc_source, names=None)

    assert products_df.rdd.getNumPartitions() == 3
    assert_same_rows(products_df, folder_source.table("user_products"))
    assert_same_rows(extract_df, expected("source_query_extract", tiny_source))
    assert {row.table_name for row in profile_df.collect()} == {
        "app_users",
        "user_products",
    }
    count_df = jdbc_source.native_query('SELECT COUNT(*) AS n FROM "user_products"')
    assert count_df.first()[0] == products_df.count()

    sql = """SELECT COUNT(*) AS "at :min_age" FROM "app_users"
        WHERE "age" BETWEEN :min_age AND :max_age AND :name = 'o''hara' AND :day < CURRENT_DATE"""
    parameters = {"name": "o'hara", "day": date(2020, 1, 1)}
    adult_count_df = ingest.source_query_extract(
        spark, [jdbc_source], sql=sql, parameters=parameters, in_database=True
    )
    assert adult_count_df.first().asDict() == {"at :min_age": extract_df.count()}


def test_csv_round_trip_preserves_edge_case_strings_and_precision(spark, tmp_path):
    timestamp = datetime(2026, 3, 8, 2, 30, 0, 123456)
    rows = [(text, 0.1 + 0.2, timestamp, Decimal("-12.30"), text) for text in TEXTS]
    rows.append(("tiny", 5e-324, None, None, None))
    schema = "first string, ratio double, time timestamp_ntz, amount decimal(18,2), last string"
    df = create_small_df(spark, rows, schema)
    results = Results(spark, tmp_path)

    assert results.write_report(df, "report.csv").collect() == rows
    assert set(results.write_export(df.repartition(3), "export").collect()) == set(rows)
    parsed_values = [row["first"] for row in read_report(tmp_path / "report.csv")]
    assert parsed_values == [text or "" for text, *_ in rows]
    assert {path.name for path in tmp_path.glob("[!.]*")} == {
        "_results",
        "export",
        "report.csv",
    }


def test_csv_round_trip_preserves_special_character_combinations(spark):
    charset = '",\\\r\n\t\0\ufeff #a'
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in product(charset, repeat=length)
    ]
    rows = list(zip(texts, texts))
    df = create_small_df(spark, rows, "first string, last string")
    assert Results(spark).write_report(df, "report.csv").collect() == rows


def test_read_csv_returns_none_if_missing_and_raises_if_malformed(spark, tmp_path):
    results = Results(spark, tmp_path)
    # Both files are deliberately invalid: one has a non-numeric value, the other a wrong header.
    (tmp_path / "garbled.csv").write_text("users\nmany\n")
    (tmp_path / "other.csv").write_text("churned\n1\n")

    assert results.read_csv("absent.csv", "users long") is None
    for name in ("garbled.csv", "other.csv"):
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            results.read_csv(name, "users long").collect()
