"""Readers for input tables in a Parquet directory, a catalog or a JDBC database."""

from __future__ import annotations

import os
import re
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import IntegralType

from holdfast.sources.files import Folder
from holdfast.sources.loads import is_in_dates
from holdfast.sources.schemas import SCHEMAS, conform_to_schema
from holdfast.sources.tables import (
    COMMITS_DIR,
    BatchedTable,
    VersionedTable,
    collect_distinct_dates,
)

PARQUET_SUFFIX = ".parquet"

# Maps each table that is appended to once per run to the column that identifies the run.
RUN_COLUMNS = {"risk_scores": "run_date"}

# Match quoted text, comments and casts first so their colons are not parsed as :name parameters.
_SQL_TOKEN_PATTERN = re.compile(
    r"""'[^']*'|"[^"]*"|--[^\n]*|/\*.*?\*/|::|:(\w+)""", re.DOTALL
)


class MissingTableError(LookupError):
    """The requested table does not exist in the source."""


class Source(ABC):
    """Base class for a collection of named tables.

    Args:
        spark: The SparkSession used for reads.
        table_names: Logical-to-physical table name mapping, such as ``{"app_events": "events"}``.
        column_names: Logical-to-physical column name mapping for each table, such as
            ``{"card_transactions": {"tx_date": "date"}}``.
    """

    def __init__(
        self,
        spark: SparkSession,
        *,
        table_names: Mapping[str, str] | None = None,
        column_names: Mapping[str, Mapping[str, str]] | None = None,
    ):
        self.spark = spark
        self._table_names = dict(table_names or {})
        self._column_names = dict(column_names or {})
        self._opened: dict[str, DataFrame] = {}

    @abstractmethod
    def _stored_names(self) -> list[str]:
        """Return the physical table names."""

    @abstractmethod
    def _open(self, physical_name: str) -> DataFrame:
        """Read a table by its physical name."""

    def list_tables(self) -> list[str]:
        """Return all logical table names in ascending order."""
        logical_names = {
            physical: logical for logical, physical in self._table_names.items()
        }
        return sorted(
            logical_names.get(physical, physical) for physical in self._stored_names()
        )

    def stored(self, name: str) -> DataFrame:
        """Return the raw table with column name mappings applied, without schema enforcement."""
        if name not in self._opened:
            renames = {
                old: new for new, old in self._column_names.get(name, {}).items()
            }
            df = self._open(self._table_names.get(name, name))
            self._opened[name] = df.withColumnsRenamed(renames) if renames else df
        return self._opened[name]

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        try:
            self.stored(name)
        except MissingTableError:
            return False
        return True

    def table(
        self, name: str, *columns: str, optional: Sequence[str] = ()
    ) -> DataFrame:
        """Read a table, or a subset of its columns, enforcing the declared schema."""
        return conform_to_schema(self.stored(name), name, columns, optional)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream a table's existing and new files using the declared schema."""
        raise TypeError(f"{name} can only be streamed from a folder of Parquet tables")

    def folders(self) -> list[str]:
        """Return this source's directories, which may contain reports from upstream jobs."""
        return []

    def covered_loads(self, name: str) -> Counter[str]:
        """Return the recorded number of rows merged into a derived table from each log load."""
        return Counter()

    def native_query(
        self, sql: str, parameters: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Push a query down to the database in its own dialect, binding ``:name`` parameters."""
        raise TypeError("Only a database can run a query itself")

    def query(
        self, sql: str, parameters: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Run a Spark SQL query over the raw tables, binding ``:name`` parameters.

        Tables are exposed as CTEs scoped to this query, so the session's views are unaffected.
        """
        tokens = set(re.findall(r"\w+", sql.lower()))
        tables = [name for name in self.list_tables() if name.lower() in tokens]
        statement = f"SELECT * FROM (\n{sql.strip().rstrip(';')}\n)"
        scans = {
            f"scan_{index}": self.stored(name) for index, name in enumerate(tables)
        }
        if scans:
            ctes = ", ".join(
                f"`{name}` AS (TABLE {{{scan}}})" for name, scan in zip(tables, scans)
            )
            statement = f"WITH {ctes} " + statement.replace("{", "{{").replace(
                "}", "}}"
            )
        return self.spark.sql(statement, dict(parameters or {}), **scans)


class FolderSource(Source):
    """A directory with one Parquet file or dataset per table, each named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, path: str, **name_mappings):
        super().__init__(spark, **name_mappings)
        self._folder = Folder(spark, path)

    def _stored_names(self) -> list[str]:
        tables = (
            name for name in self._folder.names() if name.endswith(PARQUET_SUFFIX)
        )
        return [name.removesuffix(PARQUET_SUFFIX) for name in tables]

    def _open(self, physical_name: str) -> DataFrame:
        table_dir = Folder(
            self.spark, self._folder.path(physical_name + PARQUET_SUFFIX)
        )
        if not table_dir.exists():
            raise MissingTableError(f"No table {physical_name} in {self._folder.root}")
        if table_dir.names(COMMITS_DIR):
            return VersionedTable(self.spark, table_dir.root).read()
        return self.spark.read.parquet(table_dir.root)

    def folders(self) -> list[str]:
        return [self._folder.root]

    def covered_loads(self, name: str) -> Counter[str]:
        entry = self._table_names.get(name, name) + PARQUET_SUFFIX
        return BatchedTable(self.spark, self._folder.path(entry)).covered_loads()

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        entry = self._table_names.get(name, name) + PARQUET_SUFFIX
        # A stream reads missing columns as null, so validate the schema of existing files first.
        if any(not file.startswith("_") for file in self._folder.names(entry)):
            self.table(name)
        renames = self._column_names.get(name, {})
        schema = SCHEMAS[name]
        reader = self.spark.readStream.schema(
            ", ".join(
                f"`{renames.get(field.name, field.name)}` {field.dataType.simpleString()}"
                for field in schema
            )
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A file stream requires a directory or glob, so wrap a single file in a glob pattern.
        pattern = f"{{{entry}}}" if self._folder.is_file(entry) else entry
        return conform_to_schema(
            reader.parquet(self._folder.path(pattern)).toDF(*schema.names), name
        )


class CatalogSource(Source):
    """A source backed by one database in the session's catalog."""

    def __init__(self, spark: SparkSession, database: str, **name_mappings):
        super().__init__(spark, **name_mappings)
        self._database = database

    def _stored_names(self) -> list[str]:
        tables = self.spark.catalog.listTables(self._database)
        return [table.name for table in tables if not table.isTemporary]

    def _open(self, physical_name: str) -> DataFrame:
        qualified_name = f"{self._database}.`{physical_name}`"
        if not self.spark.catalog.tableExists(qualified_name):
            raise MissingTableError(f"No table {physical_name} in {self._database}")
        return self.spark.table(qualified_name)


def _quote_identifier(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'


def _to_sql_literal(value: object) -> str:
    """Format a value as a standard SQL literal, as Spark's JDBC reader has no bind parameters."""
    if value is None:
        return "NULL"
    if isinstance(value, int | float | Decimal):
        return f"({value})"
    if isinstance(value, date):
        return f"CAST('{value}' AS {'TIMESTAMP' if isinstance(value, datetime) else 'DATE'})"
    # Backslash handling varies by dialect, so there is no portable way to escape one safely.
    if isinstance(value, str) and "\\" not in value:
        return "'" + value.replace("'", "''") + "'"
    raise ValueError(f"Cannot pass {value!r} to a database")


class JdbcSource(Source):
    """A JDBC source that reads each table in parallel, partitioned by its first integer column.

    Args:
        spark: The SparkSession used for reads.
        url: The JDBC URL.
        options: Additional JDBC options, such as ``user`` and ``password``.
        connections: The number of partitions to read concurrently per table.
        catalog_query: A query, in the database's dialect, that lists the table names.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        *,
        connections: int = 16,
        catalog_query: str = (
            "SELECT table_name FROM information_schema.tables WHERE table_schema = current_schema"
        ),
        **name_mappings,
    ):
        super().__init__(spark, **name_mappings)
        self._options = {"url": url, "fetchsize": "10000", "preferTimestampNTZ": "true"}
        self._options.update(options or {})
        self._connections = connections
        self._catalog_query = catalog_query

    def _reader(self, **options) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(**self._options, **options)

    def native_query(
        self, sql: str, parameters: Mapping[str, object] | None = None
    ) -> DataFrame:
        def bind(match: re.Match) -> str:
            return (
                _to_sql_literal(parameters[match[1]])
                if match[1] in (parameters or ())
                else match[0]
            )

        return self._reader(
            query=_SQL_TOKEN_PATTERN.sub(bind, sql).strip().rstrip(";")
        ).load()

    def _stored_names(self) -> list[str]:
        return [row[0] for row in self.native_query(self._catalog_query).collect()]

    def _open(self, physical_name: str) -> DataFrame:
        if physical_name not in self._stored_names():
            raise MissingTableError(f"No table {physical_name} in the database")
        table = _quote_identifier(physical_name)
        df = self._reader(dbtable=table).load()
        int_cols = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, IntegralType)
        ]
        if not int_cols:
            return df
        partition_col = _quote_identifier(int_cols[0])
        lower_bound, upper_bound = self.native_query(
            f"SELECT MIN({partition_col}) AS lowest, MAX({partition_col}) AS highest FROM {table}"
        ).first()
        if lower_bound == upper_bound:
            return df
        return self._reader(
            dbtable=table,
            partitionColumn=int_cols[0],
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=self._connections,
        ).load()


class LayeredSource(Source):
    """A composite source that reads each table from the first layer that contains it.

    Jobs write models, scores and features under the input table names, so layering a job's output
    directory over the original source feeds its results to the next job. Scores are resolved per
    run, so a new run does not shadow earlier ones.
    """

    def __init__(self, spark: SparkSession, layers: Iterable[SourceLike]):
        super().__init__(spark)
        self._layers = [open_source(spark, layer) for layer in layers]

    def _holder(self, name: str) -> Source:
        for layer in self._layers:
            if name in layer.list_tables():
                return layer
        raise MissingTableError(f"No table {name} in any of the sources")

    def _stored_names(self) -> list[str]:
        return list({name for layer in self._layers for name in layer.list_tables()})

    def _open(self, physical_name: str) -> DataFrame:
        top_layer = self._holder(physical_name)
        df = top_layer.stored(physical_name)
        if run_col := RUN_COLUMNS.get(physical_name):
            for layer in self._layers:
                if layer is not top_layer and layer.has(physical_name):
                    df = conform_to_schema(df, physical_name)
                    is_shadowed = is_in_dates(
                        run_col, collect_distinct_dates(df, run_col)
                    )
                    df = df.union(layer.table(physical_name).filter(~is_shadowed))
        return df

    def folders(self) -> list[str]:
        return [folder for layer in self._layers for folder in layer.folders()]

    def covered_loads(self, name: str) -> Counter[str]:
        return self._holder(name).covered_loads(name)

    def native_query(
        self, sql: str, parameters: Mapping[str, object] | None = None
    ) -> DataFrame:
        return self._layers[-1].native_query(sql, parameters)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        return self._holder(name).stream(name, files_per_batch)


SourceLike = Source | str | os.PathLike | list


def open_source(spark: SparkSession, source: SourceLike) -> Source:
    """Wrap a path in ``FolderSource`` or a list in ``LayeredSource``; return a ``Source`` as is."""
    if isinstance(source, list):
        return LayeredSource(spark, source)
    return (
        source if isinstance(source, Source) else FolderSource(spark, os.fspath(source))
    )
