"""Test helpers for building small input tables and comparing results."""

import csv
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from holdfast.definitions import load_sql_definition
from holdfast.sources.files import Folder
from holdfast.sources.schemas import INPUT_TABLES, SCHEMAS
from holdfast.sources.tables import COMMITS_DIR, MERGED_DIR


def make_arrow_table(name, records):
    """Build an Arrow input table from records, filling omitted columns with nulls."""
    schema = to_arrow_schema(SCHEMAS[name])
    table = pa.Table.from_pylist(list(records), schema)
    return table.select(range(4)) if name == "channel_romi" else table


def write_tables(folder, **tables):
    """Write records or Arrow tables to a source folder. Omitted tables are written empty."""
    folder = Path(folder)
    folder.mkdir(exist_ok=True)
    for name in INPUT_TABLES:
        table = tables.get(name, ())
        if table is not None:
            table = (
                table if isinstance(table, pa.Table) else make_arrow_table(name, table)
            )
            pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_tables(source):
    """Read all input tables from a source folder so a test can modify and rewrite them."""
    return {name: pq.read_table(f"{source}/{name}.parquet") for name in INPUT_TABLES}


def expected(name, source):
    """Run the named SQL definition on a source folder in DuckDB and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(source, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return connection.sql(load_sql_definition(name)).to_arrow_table()


def records(result):
    """Convert a Spark DataFrame or Arrow table to a list of dicts."""
    return (result if isinstance(result, pa.Table) else result.toArrow()).to_pylist()


def close_to(value):
    """Wrap floats in ``pytest.approx`` and return other values unchanged."""
    return (
        pytest.approx(value, rel=1e-9, abs=1e-12) if isinstance(value, float) else value
    )


def _sort_rows(rows):
    def sort_key(row):
        exact_values = [
            "" if isinstance(value, float) else repr(value) for value in row.values()
        ]
        return exact_values, [
            value for value in row.values() if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, reference):
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual, reference = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, reference)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in reference.schema
    ]
    assert actual.num_rows == reference.num_rows
    for row, expected_row in zip(
        _sort_rows(records(actual)), _sort_rows(records(reference))
    ):
        if row != expected_row:
            assert row == {
                name: close_to(value) for name, value in expected_row.items()
            }


def read_report(path):
    """Read a CSV report with the standard library parser, as an external consumer would."""
    with open(path, encoding="utf-8", newline="") as file:
        return list(csv.DictReader(file))


def pairwise_auc(scores, labels):
    """Compute the exact AUC by comparing every churned user with every active user."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    churned = scores[labels == 1]
    active = scores[labels == 0]
    if not len(churned) or not len(active):
        return None
    u_statistic = sum(
        (score > active).sum() + (score == active).sum() / 2 for score in churned
    )
    return u_statistic / (len(churned) * len(active))


class Interrupted(Exception):
    """Raised to simulate an external interruption of a job."""


def inject_failure(monkeypatch, target, method_name, on_call, before_stop):
    """Patch a method so call number ``on_call`` runs only ``before_stop`` and then raises."""
    original = getattr(target, method_name)
    call_counter = count(1)

    def failing_method(*args):
        if next(call_counter) != on_call:
            return original(*args)
        before_stop(original, *args)
        raise Interrupted("Interrupted")

    monkeypatch.setattr(target, method_name, failing_method)


def inject_commit_failure(monkeypatch, number):
    """Interrupt the job after its ``number``-th batch is processed but before it is committed."""
    original_mark = Folder.mark
    commit_counter = count(1)

    def failing_mark(folder, name):
        if (
            name.startswith((COMMITS_DIR, MERGED_DIR))
            and next(commit_counter) == number
        ):
            raise Interrupted("Interrupted")
        original_mark(folder, name)

    monkeypatch.setattr(Folder, "mark", failing_mark)


def list_data_files(folder):
    """Return data file paths relative to the table folder. Rewritten files get new names."""
    return {str(file.relative_to(folder)) for file in Path(folder).rglob("part-*")}


def list_shuffle_files(spark):
    """Return the names of a local Spark session's shuffle files on disk."""
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )
    return {
        file.name
        for d in local_dirs
        for file in Path(d.getPath()).rglob("shuffle_*.data")
    }
