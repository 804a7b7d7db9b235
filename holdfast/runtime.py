"""Cluster utilities: shared scratch space, checkpointing, and bounded collects and broadcasts."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
WAREHOUSE_SETTING = "spark.sql.warehouse.dir"
MAX_CONCURRENT_ACTIONS = 8

# Tens of megabytes, assuming a few numeric columns per row.
MAX_BROADCAST_ROWS = 1_000_000

# Keeps each task's hash table at about 100 MB, assuming narrow rows.
ROWS_PER_TASK = 500_000

T = TypeVar("T")


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as set by ``spark.checkpoint.dir``.

    Falls back to the context's checkpoint directory, then to a subdirectory of the warehouse,
    which executors also share.
    """
    sc = spark.sparkContext
    shared_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
        or f"{spark.conf.get(WAREHOUSE_SETTING).rstrip('/')}/holdfast-scratch"
    )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_folder(spark: SparkSession) -> str:
    """Return a unique directory path in shared storage."""
    return f"{shared_folder(spark)}/holdfast-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``ValueError`` if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit:,} {description}")
    return rows


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``MAX_BROADCAST_ROWS`` rows.

    Expects materialized, fixed-width rows. Without the hint, the downstream join shuffles both
    sides and produces the same result.
    """
    return df.hint("broadcast") if df.count() <= MAX_BROADCAST_ROWS else df


def spread(df: DataFrame, rows: int, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the estimated row count ``rows``.

    Spark sizes tasks by compressed bytes, but a hash table of narrow rows is many times larger.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(math.ceil(rows / ROWS_PER_TASK), parallelism), *keys)


def deduplicate_rows(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Deduplicate a log with few duplicates. ``rows`` is its row count, computed if omitted.

    Repartitions first because the partial aggregation of a plain ``distinct`` would hold a whole
    file split in memory while removing very few rows.
    """
    return spread(df, df.count() if rows is None else rows, df.columns).distinct()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few literal rows, using Arrow to avoid starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
