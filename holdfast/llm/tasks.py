"""Helpers for running NumPy and Arrow code on bounded-size batches inside Spark tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 21


class BroadcastModel:
    """A bounded-size model that each Python worker deserializes once and caches across tasks."""

    def __init__(self, spark: SparkSession, value: Any):
        self._broadcast = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Any:
        """This worker's copy of the model."""
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["pickled"])
        return cache["value"]


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``limit`` bytes or items of a text or list column.

    Rows are never split, so a slice exceeds the limit by at most its last row.
    """
    for batch in batches:
        values = batch.column(column)
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        slice_ids = offsets(length_fn(values).fill_null(0).to_numpy())[:-1] // limit
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def append_computed_columns(
    df: DataFrame,
    column: str,
    output_ddl: str,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Append the columns declared in ``output_ddl``, computed from slices of ``column``.

    Input columns with the same names are replaced; all others pass through.
    """
    fields = StructType.fromDDL(output_ddl).fields
    output_names = {field.name.lower() for field in fields}
    passthrough_idx = [
        i for i, name in enumerate(df.columns) if name.lower() not in output_names
    ]
    schema = StructType([*(df.schema[i] for i in passthrough_idx), *fields])
    names = schema.names
    broadcast = BroadcastModel(df.sparkSession, compute)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column, limit):
            columns = [
                *(batch.column(i) for i in passthrough_idx),
                *broadcast.value(batch[column]),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    return df.mapInArrow(process_partition, schema)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of the given lengths. An empty segment sums to 0."""
    return np.diff(offsets(values)[offsets(lengths)])


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)
