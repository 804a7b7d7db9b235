"""Ingestion jobs: source snapshots, ad-hoc extracts and log cleanup."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.config import MAX_AGE, MIN_AGE
from holdfast.operators import quality
from holdfast.runtime import run_concurrently
from holdfast.sources import SOURCE_TABLES, DatedTable, Results, SourceLike, open_source
from holdfast.sources.loads import count_loads

DEMOGRAPHIC_EXTRACT_SQL = """
    SELECT user_id, age, gender, city FROM app_users WHERE age BETWEEN :min_age AND :max_age
"""


def source_snapshot_load(
    spark: SparkSession, source: SourceLike, *, output_dir: str | None = None
) -> DataFrame:
    """Snapshot all source tables using their declared schemas and return each table's shape.

    All schemas are validated before any write. Tables completed by an earlier attempt are skipped
    and the rest are rewritten, so a new snapshot needs a new ``output_dir``. The output directory
    can be used as the source of any other job.
    """
    reader = open_source(spark, source)
    snapshot = Results(spark, output_dir)
    tables = run_concurrently(
        spark, [partial(reader.table, name) for name in SOURCE_TABLES]
    )

    def copy_table(name: str, df: DataFrame) -> DataFrame:
        output_name = f"{name}.parquet"
        if snapshot.is_complete(output_name):
            return quality.table_shape(
                snapshot.read_table(output_name, df.schema), name
            )
        return quality.table_shape(snapshot.write_table(df, output_name), name)

    copy_tasks = [
        partial(copy_table, name, df) for name, df in zip(SOURCE_TABLES, tables)
    ]
    return quality.union_all(run_concurrently(spark, copy_tasks))


def source_query_extract(
    spark: SparkSession,
    source: SourceLike,
    *,
    sql: str = DEMOGRAPHIC_EXTRACT_SQL,
    parameters: Mapping[str, object] | None = None,
    in_database: bool = False,
) -> DataFrame:
    """Run ad-hoc SQL with named parameters. The default query selects users with a valid age.

    With ``in_database``, the query is pushed down to the JDBC source, so only its result crosses
    the network. It must then use the database's own SQL dialect and identifiers.
    """
    query_params = {"min_age": MIN_AGE, "max_age": MAX_AGE, **(parameters or {})}
    reader = open_source(spark, source)
    return (
        reader.native_query(sql, query_params)
        if in_database
        else reader.query(sql, query_params)
    )


def transaction_log_cleanup(
    spark: SparkSession, source: SourceLike, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate transactions, partition valid rows by day and quarantine the rest with a reason.

    Writes ``clean_transactions`` and ``quarantine``, and returns their union. When the output
    directory is overlaid on their source, feature jobs read only the partitions they need.
    """
    results = Results(spark, output_dir)
    transactions = open_source(spark, source).table("card_transactions")
    deduped_df = quality.deduplicate_with_counts(transactions).withColumn(
        "outcome", quality.validation_outcome("tx_date")
    )
    # This predicate is pushed down to the scan, so each row is shuffled for only one of the tables.
    is_valid = quality.is_valid_log_row("tx_date")
    valid_df = deduped_df.filter(is_valid).withColumn("tx_day", F.to_date("tx_date"))
    clean_table = DatedTable(
        spark, results.reserve("clean_transactions.parquet"), valid_df.schema, "tx_day"
    )
    _, quarantine_df, load_counts = run_concurrently(
        spark,
        [
            partial(clean_table.replace_all, valid_df),
            partial(results.write_table, deduped_df.filter(~is_valid), "quarantine"),
            partial(count_loads, transactions),
        ],
    )
    clean_table.expect_loads("all", load_counts)
    clean_table.finish_batch("all")
    return clean_table.read().drop("tx_day").unionByName(quarantine_df)
