"""Test helpers for generating synthetic text and reading sample tables as Python records."""

import re

import duckdb
import pyarrow.parquet as pq

SYLLABLES = "ka lo mi ren tu sa vel or in the an ed".split()


def prose(rng, words):
    """Generate text with ``words`` random words of one to four syllables each."""
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )


def shingle_set(text, width=5):
    """Return the set of word shingles in ``text`` (reference implementation)."""
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - width + 1, 1))
    return {tuple(words[start : start + width]) for start in starts} - {()}


def table(source, table_name):
    """Read a sample table as a list of dicts."""
    return pq.read_table(f"{source}/{table_name}.parquet").to_pylist()


def collect_by_key(df, key="doc_id"):
    """Collect rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = df.toArrow().to_pylist()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def run_duckdb_query(query, source, table_name):
    """Run a DuckDB query against one sample table and return an Arrow table."""
    with duckdb.connect() as conn:
        conn.sql(
            f"CREATE VIEW {table_name} AS SELECT * FROM '{source}/{table_name}.parquet'"
        )
        return conn.sql(query).to_arrow_table()
