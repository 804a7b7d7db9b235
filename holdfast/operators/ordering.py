"""Global ranks and running sums that avoid a single-partition window."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.values import long_array_literal, translate
from holdfast.runtime import collect_bounded, materialize

# monotonically_increasing_id stores the row index in these low bits and the partition ID above.
ROW_BITS = 33
MAX_SPANS = 1_000_000
BLOCK_ROWS = 20_000
MAX_SUM_BLOCKS = 10_000


class Ranking(NamedTuple):
    """A DataFrame with a ``rank`` column, and the row count of each group."""

    rows: DataFrame
    sizes: Counter

    @property
    def size(self) -> int:
        """Total row count across all groups."""
        return self.sizes.total()


def rank_rows(
    df: DataFrame, order_by: Sequence[Column | str], by: str | None = None
) -> Ranking:
    """Assign 1-based row numbers sorted by ``order_by``, which must produce no ties.

    Rows are range-partitioned, then sorted and numbered within each partition; only per-partition
    summaries are collected to the driver. With ``by``, a low-cardinality column such as a label,
    numbering restarts for each value, and a large group can span many partitions.
    """
    sort_keys = [by, *order_by] if by else list(order_by)
    sorted_df = materialize(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("_row", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_row", ROW_BITS).cast("int")
    group_key = F.col(by) if by else F.lit(True)
    spans = sorted_df.groupBy(
        partition_id.alias("range"), group_key.alias("group")
    ).agg(F.min("_row").alias("first"), F.count("*").alias("rows"))

    partition_offsets = {}
    group_offsets = {}
    group_sizes = Counter()
    for span in sorted(
        collect_bounded(spans, MAX_SPANS, "groups to rank"), key=lambda s: s.first
    ):
        partition_offsets.setdefault(span.range, group_sizes.total())
        group_offsets.setdefault(span.group, group_sizes.total())
        group_sizes[span.group] += span.rows

    offsets = [
        partition_offsets.get(i, 0)
        for i in range(max(partition_offsets, default=0) + 1)
    ]
    row_index = long_array_literal(offsets)[partition_id] + F.col("_row") % (
        1 << ROW_BITS
    )
    if by:
        row_index -= translate(group_key, group_offsets).cast("long")
    return Ranking(
        sorted_df.withColumn("rank", row_index + 1).drop("_row"), group_sizes
    )


def with_running_sum(
    ranking: Ranking, value_col: str, output_col: str
) -> tuple[DataFrame, int]:
    """Add a running sum of an integer column in rank order; also return the grand total."""
    block_size = max(BLOCK_ROWS, ranking.size // MAX_SUM_BLOCKS)
    blocks = ranking.rows.withColumn(
        "_block", F.expr(f"rank div {block_size}").cast("int")
    )
    block_totals = dict(blocks.groupBy("_block").sum(value_col).collect())
    prefix_sums = list(
        accumulate(
            (
                block_totals.get(block) or 0
                for block in range(ranking.size // block_size + 1)
            ),
            initial=0,
        )
    )
    block_running_sum = F.sum(value_col).over(
        Window.partitionBy("_block").orderBy("rank")
    )
    result = blocks.withColumn(
        output_col, long_array_literal(prefix_sums)[F.col("_block")] + block_running_sum
    )
    return result.drop("_block"), prefix_sums[-1]
