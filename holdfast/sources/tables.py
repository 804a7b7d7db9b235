"""Parquet tables maintained by incremental jobs. Each table supports one writer at a time."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.functions.values import date_literal
from holdfast.runtime import broadcast_if_small, create_small_df
from holdfast.sources.files import SUCCESS_MARKER_OPTIONS, SUCCESS_MARKER, Folder
from holdfast.sources.loads import record_loads, read_recorded_loads

COMMITS_DIR = "_commits"
MERGED_DIR = "_merged"
STAGING_DIR = "_staged"

# Directory prefixes of a versioned table, and the maximum number of patches per snapshot.
SNAPSHOT_PREFIX = "v"
PATCH_PREFIX = "p"
MAX_PATCHES = 16

Transform = Callable[[DataFrame], DataFrame]

logger = logging.getLogger(__name__)


class BatchedTable:
    """Base class for tables that are updated once per named batch and track processed loads."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def _commits(self) -> list[list[str]]:
        markers = sorted(self._folder.names(COMMITS_DIR), key=lambda marker: marker[1:])
        return [marker.split(".", 1) for marker in markers]

    def batches(self) -> list[str]:
        """Return the names of committed batches, oldest first."""
        return [batch for _, batch in self._commits()] or self._folder.names(MERGED_DIR)

    def unused_batch_name(self, name: str) -> str:
        """Return ``name``, adding a numeric suffix if a committed batch already uses it."""
        committed = set(self.batches())
        candidates = (f"{name}_{suffix:04d}" if suffix else name for suffix in count())
        return next(candidate for candidate in candidates if candidate not in committed)

    def covered_loads(self) -> Counter[str]:
        """Return the number of log rows per load processed by the committed batches."""
        committed = self.batches()
        return (
            read_recorded_loads(self._folder, committed[-1]) if committed else Counter()
        )

    def expect_loads(self, batch: str, loads: Mapping[str, int]) -> None:
        """Record what ``covered_loads`` will return once ``batch`` commits. No-op if committed."""
        if batch not in self.batches():
            record_loads(self._folder, batch, loads)


class VersionedTable(BatchedTable):
    """A table that each batch either replaces with a full snapshot or patches by key.

    A batch writes a new directory, then an empty commit marker ``_commits/<folder>.<batch>``.
    Readers only see committed directories, so a failed batch leaves the previous state intact.
    After ``MAX_PATCHES`` patches, the next batch compacts the table into a new snapshot. The run
    then deletes its own directories that predate the previous snapshot; directories from earlier
    runs are never modified.

    The ``key`` defaults to the first column and may contain nulls and duplicates. ``schema`` is
    optional when reading an existing table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        key: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        if schema is None:
            schema = spark.read.parquet(self._folder.path(self._in_force()[0])).schema
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._key = list(key or self._schema.names[:1])

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first commit.

        If given, ``keys_df`` restricts the result to matching rows. It should be a materialized
        DataFrame of some or all key columns.
        """
        return self._read(None if keys_df is None else broadcast_if_small(keys_df))

    def apply(self, batch: str, transform: Transform) -> None:
        """Commit ``transform(current rows)`` as a new snapshot, unless ``batch`` is committed."""
        if batch in self.batches():
            return
        superseded = {folder for folder, _ in self._commits()} - set(self._in_force())
        self._commit(SNAPSHOT_PREFIX, batch, transform(self.read()).to(self._schema))
        for folder in superseded:
            self._folder.release(folder)

    def upsert(self, batch: str, affected_df: DataFrame, transform: Transform) -> None:
        """Replace the rows whose keys appear in ``affected_df`` with ``transform(those rows)``.

        ``affected_df`` should be materialized. Rows with other keys are neither shuffled nor
        written, except during compaction. An already committed batch is skipped.
        """
        if batch in self.batches():
            return
        if not self._in_force():
            self.apply(batch, transform)
            return
        keys_df = affected_df.select(*self._key).distinct()
        lookup_df = broadcast_if_small(keys_df)
        df = transform(self._read(lookup_df)).to(self._schema)
        if len(self._in_force()) > MAX_PATCHES:
            self.apply(
                batch,
                lambda current_df: _filter_by_keys(
                    current_df, lookup_df, "left_anti"
                ).union(df),
            )
        else:
            # A key-only row is a tombstone that invalidates earlier rows with that key.
            df = df.withColumn("_is_row", F.lit(True))
            self._commit(
                PATCH_PREFIX, batch, df.unionByName(keys_df, allowMissingColumns=True)
            )

    def insert(self, batch: str, df: DataFrame) -> None:
        """Insert the materialized DataFrame ``df``, replacing existing rows with the same keys."""
        self.upsert(batch, df, lambda _: df)

    def _in_force(self) -> list[str]:
        """Return the directories of the latest snapshot and all subsequent patches."""
        folders = []
        for folder, _ in self._commits():
            folders = (
                [folder] if folder.startswith(SNAPSHOT_PREFIX) else [*folders, folder]
            )
        return folders

    def _read(self, keys_df: DataFrame | None) -> DataFrame:
        def scan(patch_index: int, folder: str) -> DataFrame:
            schema = StructType(list(self._schema)).add("_is_row", "boolean")
            df = self._spark.read.schema(schema).parquet(self._folder.path(folder))
            df = df if keys_df is None else _filter_by_keys(df, keys_df, "left_semi")
            return df.withColumn("_patch", F.lit(patch_index))

        scans = [scan(*entry) for entry in enumerate(self._in_force())]
        if not scans:
            return create_small_df(self._spark, [], self._schema)
        df, *patch_dfs = scans
        if patch_dfs:
            changes_df = reduce(DataFrame.union, patch_dfs)
            latest_df = changes_df.groupBy(*self._key).agg(
                F.max("_patch").alias("_patch")
            )
            updates_df = _filter_by_keys(
                changes_df.filter("_is_row"), latest_df, "left_semi"
            )
            df = _filter_by_keys(df, latest_df.drop("_patch"), "left_anti").union(
                updates_df
            )
        return df.select(*self._schema.names)

    def _commit(self, prefix: str, batch: str, df: DataFrame) -> None:
        folder = self._folder.claim(f"{prefix}{len(self._commits()):08d}")
        df.write.parquet(self._folder.path(folder))
        self._folder.mark(f"{COMMITS_DIR}/{folder}.{batch}")
        logger.info("Published batch %s in %s", batch, self._folder.root)


def _filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Apply a null-safe semi-join or anti-join on all columns of ``keys_df``."""
    conditions = [
        F.col(f"rows.{name}").eqNullSafe(F.col(f"keys.{name}"))
        for name in keys_df.columns
    ]
    return df.alias("rows").join(keys_df.alias("keys"), conditions, how)


def collect_distinct_dates(df: DataFrame, day_column: str) -> set[str]:
    """Collect a column's distinct non-null dates as strings. Dates have bounded cardinality."""
    dates_df = (
        df.select(day_column)
        .dropna()
        .distinct()
        .select(F.col(day_column).cast("string"))
    )
    return {day for (day,) in dates_df.collect()}


class DatedTable(BatchedTable):
    """A date-partitioned table that lets jobs list, read and write only selected partitions."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, day_column: str
    ):
        super().__init__(spark, path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.day_column = day_column

    def _partition(self, day: str) -> str:
        return f"{self.day_column}={day}"

    def _empty(self) -> DataFrame:
        return create_small_df(self._spark, [], self._schema)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Rebalance to write one file per small partition and split large ones across tasks.
        rebalanced_df = df.select(*self._schema.names).hint(
            "rebalance", self.day_column
        )
        return rebalanced_df.write.partitionBy(self.day_column)

    def days(self) -> set[str]:
        """Return the dates of the existing partitions."""
        prefix = self._partition("")
        names = self._folder.names()
        return {name.removeprefix(prefix) for name in names if name.startswith(prefix)}

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the partitions for ``days``, or all partitions by default."""
        selected_days = self.days() if days is None else self.days() & set(days)
        if not selected_days:
            return self._empty()
        paths = [
            self._folder.path(self._partition(day)) for day in sorted(selected_days)
        ]
        reader = self._spark.read.schema(self._schema).option(
            "basePath", self._folder.root
        )
        return reader.parquet(*paths).select(*self._schema.names)

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        writer = (
            self._writer(df)
            .mode("overwrite")
            .option("partitionOverwriteMode", "static")
        )
        writer.parquet(self._folder.root)

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        writer = (
            self._writer(df)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.parquet(self._folder.root)

    def finish_batch(self, batch: str) -> None:
        """Mark a fully written batch as committed. Batch names must sort in commit order."""
        self._folder.mark(f"{MERGED_DIR}/{batch}")
        logger.info("Merged batch %s into %s", batch, self._folder.root)


class BackfilledTable(DatedTable):
    """A date-partitioned table that builds each partition in full and tracks its completion."""

    def is_finished(self, day: str) -> bool:
        """Return whether ``finish_days`` has completed for this date."""
        return self._folder.exists(f"{self._partition(day)}/{SUCCESS_MARKER}")

    def finish_days(self, df: DataFrame, days: Collection[str]) -> None:
        """Overwrite the partitions for ``days`` with ``df``, then mark them as complete."""
        partitions = [self._partition(day) for day in days]
        old_files = {name: self._folder.names(name) for name in partitions}
        self.replace_days(df)
        for name in partitions:
            # Dynamic overwrite skips partitions with no input rows, so empty them explicitly.
            if self._folder.names(name) == old_files[name]:
                empty_df = self._empty().drop(self.day_column)
                empty_df.write.mode("overwrite").parquet(self._folder.path(name))
            self._folder.mark(f"{name}/{SUCCESS_MARKER}")


class MergedTable(DatedTable):
    """A date-partitioned table updated from its own partitions, exactly once per named batch.

    Recomputing after an interruption would read partially overwritten partitions, so the output is
    staged first and an interrupted batch is recovered from the staged copy.
    """

    def apply(self, batch: str, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, unless ``batch`` is already committed."""
        committed = self.batches()
        df = df.to(self._schema)
        if not committed:
            # The first batch depends on no existing partitions, so it is safe to recompute.
            self._publish(batch, df)
        elif batch not in committed:
            staging_dir = self._folder.claim(f"{STAGING_DIR}/{batch}")
            df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
                self._folder.path(staging_dir)
            )
            self._publish(batch, self._read_staged(staging_dir))
            self._folder.release(staging_dir)

    def recover(self) -> None:
        """Publish any fully staged but uncommitted batch. Call this before reading."""
        for name in self._folder.names(STAGING_DIR):
            batch = name.rpartition("-")[0]
            staging_dir = f"{STAGING_DIR}/{name}"
            if batch not in self.batches() and self._folder.exists(
                f"{staging_dir}/{SUCCESS_MARKER}"
            ):
                self._publish(batch, self._read_staged(staging_dir))

    def _read_staged(self, staging_dir: str) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            self._folder.path(staging_dir)
        )

    def _publish(self, batch: str, df: DataFrame) -> None:
        self.replace_days(df)
        self.finish_batch(batch)


class LandedLog(DatedTable):
    """A date-partitioned log table that deduplicates redelivered records.

    Rows with the same key must be exact duplicates. They then share a partition date and
    ``load_date``, so deduplication scans only those partitions and loads, not the full history.
    """

    def append_new(self, df: DataFrame, key: Sequence[str]) -> None:
        """Append one row for each key not already in the table. This operation is idempotent."""
        new_df = df.dropDuplicates(list(key))
        if self.days():
            dates_df = df.groupBy(self.day_column).agg(F.min("load_date").alias("load"))
            first_loads = dict(
                dates_df.select(dates_df[0].cast("string"), "load").collect()
            )
            is_recent = F.col("load_date") >= date_literal(
                min(first_loads.values(), default=date.max)
            )
            existing_df = self.read(first_loads).filter(is_recent)
            new_df = new_df.join(existing_df.select(*key), list(key), "left_anti")
        self._writer(new_df).mode("append").parquet(self._folder.root)
