"""Helpers for running a streaming query until all available files are processed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from holdfast.sources import LandedLog, Results, SourceLike, VersionedTable, open_source
from holdfast.sources.loads import count_loads
from holdfast.sources.tables import BatchedTable, collect_distinct_dates


def with_batch_column(schema: StructType) -> StructType:
    """Return ``schema`` plus the ``batch`` column written by ``append_and_get_new_records``."""
    return StructType(list(schema)).add("batch", "string")


def append_and_get_new_records(
    log: LandedLog, rows: DataFrame, key: Sequence[str], batch: str
) -> DataFrame:
    """Append and return the records first seen in this batch. A retry returns the same records.

    Parquet statistics let the read skip files written by other batches.
    """
    log.append_new(rows.withColumn("batch", F.lit(batch)), key)
    return log.read(collect_distinct_dates(rows, log.day_column)).filter(
        F.col("batch") == batch
    )


def add_loads(table: BatchedTable, rows: DataFrame, batch: str) -> None:
    """Add a batch's row counts to the table's covered loads, effective when the batch commits."""
    table.expect_loads(batch, table.covered_loads() + count_loads(rows))


class StreamRun:
    """The input streams, output tables and checkpoint of one streaming job.

    Everything is stored under ``<output_dir>/<name>``, so jobs can share an output directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        source: SourceLike,
        output_dir: str | None,
        files_per_batch: int | None,
    ):
        self.source = open_source(spark, source)
        self._spark = spark
        self._results = Results(spark, Results(spark, output_dir).path(name))
        self._files_per_batch = files_per_batch

    def stream(self, table: str) -> DataFrame:
        """Read a source table as a streaming DataFrame."""
        return self.source.stream(table, self._files_per_batch)

    def versioned_table(
        self, name: str, schema: StructType | str, *key: str
    ) -> VersionedTable:
        """Open a versioned table for this job, updated exactly once per batch."""
        return VersionedTable(self._spark, self._results.reserve(name), schema, key)

    def landed_log(
        self, name: str, schema: StructType | str, day_column: str
    ) -> LandedLog:
        """Open a deduplicated log table for this job."""
        return LandedLog(self._spark, self._results.reserve(name), schema, day_column)

    def for_each_batch(
        self, stream: DataFrame, handler: Callable[[DataFrame, str], None]
    ) -> None:
        """Call ``handler`` with each micro-batch and its name. Interrupted batches are replayed."""
        writer = stream.writeStream.foreachBatch(
            lambda rows, batch_id: handler(rows, f"{batch_id:010d}")
        )
        self._drain(writer)

    def append(self, stream: DataFrame, name: str) -> DataFrame:
        """Append the stream to a table exactly once, and return the table."""
        path = self._results.reserve(name)
        self._drain(stream.writeStream.format("parquet").option("path", path))
        return self._results.read_table(name, stream.schema)

    def _drain(self, writer: DataStreamWriter) -> None:
        writer = writer.option("checkpointLocation", self._results.path("_progress"))
        query = writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
