"""Job outputs: Parquet tables for downstream jobs, CSV files for people and external tools."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.runtime import new_folder, run_concurrently
from holdfast.sources.files import SUCCESS_MARKER_OPTIONS, SUCCESS_MARKER, Folder

# RFC 4180 quoting, with no trimming or truncation. Null is an empty field; an empty string is "".
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Multiline CSV files cannot be split across tasks, so keep export files small.
ROWS_PER_EXPORT_FILE = 1_000_000

# Subdirectory containing an empty marker file for each result written by a job.
RESULT_RECORDS_DIR = "_results"

logger = logging.getLogger(__name__)


class Results:
    """Named results in one output directory. Rewriting a name overwrites only that result.

    If ``path`` is omitted, results are written to a new directory in the cluster's shared storage.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self._folder = Folder(spark, path or new_folder(spark))

    def path(self, name: str = "") -> str:
        """Return the full path of a result."""
        return self._folder.path(name)

    def reserve(self, name: str) -> str:
        """Register ``name`` as a result and return its output path.

        Raises:
            FileExistsError: If the path contains unregistered data, such as a source table.
        """
        marker = f"{RESULT_RECORDS_DIR}/{name.replace('/', '+')}"
        if not self._folder.exists(marker):
            if self._folder.exists(name):
                raise FileExistsError(
                    f"{self.path(name)} is not a result and will not be replaced"
                )
            self._folder.mark(marker)
        logger.info("Writing %s", self.path(name))
        return self.path(name)

    def is_complete(self, name: str) -> bool:
        """Return whether the named table or export has a success marker."""
        return self._folder.exists(f"{name}/{SUCCESS_MARKER}")

    def write_table(
        self, df: DataFrame, name: str, partition_by: str | None = None
    ) -> DataFrame:
        """Write a DataFrame of any size as Parquet and read it back."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.options(**SUCCESS_MARKER_OPTIONS).parquet(
            self.reserve(name), partitionBy=partition_by
        )
        written_df = self.read_table(name, df.schema)
        return written_df.select(*df.columns) if partition_by else written_df

    def read_table(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a Parquet table with the given schema."""
        return self.spark.read.schema(schema).parquet(self.path(name))

    def write_export(self, df: DataFrame, name: str) -> DataFrame:
        """Write a DataFrame of any size as a directory of CSV files and read it back."""
        writer = df.write.mode("overwrite").option(
            "maxRecordsPerFile", ROWS_PER_EXPORT_FILE
        )
        writer.options(**CSV_OPTIONS).csv(self.reserve(name))
        return self._scan_csv(name, df.schema)

    def write_report(self, df: DataFrame, name: str) -> DataFrame:
        """Write a small DataFrame as a single CSV file, preserving row order, and read it back."""
        self.reserve(name)
        tmp_dir = self._folder.claim("_scratch")
        try:
            df.coalesce(1).write.options(**CSV_OPTIONS).csv(self.path(tmp_dir))
            (part_file,) = (
                file for file in self._folder.names(tmp_dir) if file.startswith("part-")
            )
            self._folder.copy_file(f"{tmp_dir}/{part_file}", name)
        finally:
            self._folder.release(tmp_dir)
        return self._scan_csv(name, df.schema)

    def write_reports(self, reports: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Compute and write multiple small reports concurrently."""
        writes = [partial(self.write_report, df, name) for name, df in reports.items()]
        return dict(zip(reports, run_concurrently(self.spark, writes)))

    def read_csv(self, name: str, schema: StructType | str) -> DataFrame | None:
        """Read a report or export, or return ``None`` if it does not exist.

        A header or value that does not match ``schema`` is an error, not treated as missing.
        """
        return self._scan_csv(name, schema) if self._folder.exists(name) else None

    def _scan_csv(self, name: str, schema: StructType | str) -> DataFrame:
        # Spark reads strings equal to nullValue as null. A random sentinel matches no real value,
        # so only empty fields become null and "" remains an empty string.
        return (
            self.spark.read.schema(schema)
            .options(
                **CSV_OPTIONS, multiLine=True, mode="FAILFAST", enforceSchema=False
            )
            .option("nullValue", uuid.uuid4().hex)
            .csv(self.path(name))
        )
