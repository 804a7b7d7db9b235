"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from holdfast.runtime import new_folder, shared_folder
from holdfast.sources.files import Folder

HASH_RANGE = 1 << 52

# Without this, a query's shuffle files stay on disk until the JVM garbage-collects its plan.
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Shuffles up to this size are not worth splitting into waves (sequential batches).
MIN_WAVE_BYTES = 1 << 29


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared folder, so that it survives executor loss.

    Unlike a checkpoint, the result is compressed and supports column pruning. Spark deletes the
    upstream shuffle files as soon as the write completes.
    """
    return _materialize_parquet(df, new_folder(df.sparkSession))


def _materialize_parquet(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


class ScratchTables:
    """Temporary Parquet tables that are deleted on release or when the ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        self._folder = Folder(spark, shared_folder(spark))
        self._tables: dict[str, DataFrame] = {}

    def __enter__(self) -> ScratchTables:
        return self

    def __exit__(self, *_) -> None:
        self.release(*self._tables.values())

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in a new scratch folder."""
        name = self._folder.claim("holdfast")
        self._tables[name] = _materialize_parquet(df, self._folder.path(name))
        return self._tables[name]

    def store_in_waves(
        self,
        build_wave: Callable[[Column], DataFrame],
        key: Column,
        load: int,
        allowance: int,
    ) -> DataFrame:
        """Materialize a step that shuffles ``load`` bytes, in waves of about ``allowance`` bytes.

        ``build_wave`` receives the filter predicate for one wave. Rows are hash-partitioned by
        ``key``, so each key belongs to exactly one wave.
        """
        num_waves = max(math.ceil(load / max(allowance, MIN_WAVE_BYTES)), 1)
        wave_id = F.pmod(F.xxhash64(key), F.lit(num_waves))
        return reduce(
            DataFrame.union,
            [self.store(build_wave(wave_id == n)) for n in range(num_waves)],
        )

    def release(self, *dfs: DataFrame) -> None:
        """Delete the given tables, ignoring any that this instance did not store."""
        for name, table in self._tables.items():
            if any(table is df for df in dfs):
                self._folder.release(name)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value in [0, 1) that is deterministic across task retries."""
    return F.pmod(F.xxhash64(*keys), F.lit(HASH_RANGE)) / HASH_RANGE


def bounded_sample(
    df: DataFrame, max_rows: int, total_rows: int, seed: int
) -> list[Row]:
    """Sample up to ``max_rows`` distinct rows, independently of row order and partitioning.

    ``total_rows`` is the approximate row count of ``df``. The input is filtered down to a small
    multiple of ``max_rows`` before the shuffle.
    """
    sample_key = uniform(F.lit(seed), *df.columns)
    candidates_df = df.filter(
        sample_key < (2 * max_rows + 20) / max(total_rows, 1)
    ).distinct()
    return candidates_df.orderBy(sample_key, *df.columns).limit(max_rows).collect()
