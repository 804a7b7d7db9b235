"""Track which log loads have been merged into a derived table.

Logs are append-only, but a load may receive more rows after a job has processed it. Each table
therefore records the row count of every load at merge time, and a load whose count has since grown
is still pending. Counting scans one column, or none if the log is partitioned by load date.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.sources.files import Folder

LOADS_DIR = "_loads"


def count_loads(log: DataFrame) -> Counter[str]:
    """Return row counts keyed by ``load_date`` string. Collects at most one row per day."""
    counts = log.select("load_date").dropna().groupBy("load_date").count()
    return Counter(
        dict(counts.select(F.col("load_date").cast("string"), "count").collect())
    )


def is_in_dates(column: str, dates: Collection[str]) -> Column:
    """Build a predicate that matches a date column against the given date strings."""
    if not dates:
        return F.lit(False)
    # The range enables file skipping. An IN list of dates would too, but it misses some old dates.
    start, end = (F.lit(bound).cast("date") for bound in (min(dates), max(dates)))
    return F.col(column).between(start, end) & F.col(column).cast("string").isin(*dates)


def record_loads(
    table_dir: Folder, batch_id: str, load_counts: Mapping[str, int]
) -> None:
    """Record the row counts of all loads the table will include once the batch is committed."""
    table_dir.write_text(
        f"{LOADS_DIR}/{batch_id}", json.dumps(load_counts, sort_keys=True)
    )


def read_recorded_loads(table_dir: Folder, batch_id: str) -> Counter[str]:
    """Return the load row counts for a committed batch; empty if its job did not record any."""
    name = f"{LOADS_DIR}/{batch_id}"
    return Counter(
        json.loads(table_dir.read_text(name)) if table_dir.exists(name) else {}
    )
