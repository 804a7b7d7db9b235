"""Distributed top-k vector search over tiles of bounded size.

Corpus rows are hash-partitioned by id into shards, and queries into blocks, so duplicate vectors
cause no skew. Each task indexes one shard and searches it for one query block; Spark then merges
the top-k results per query.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Tiling:
    """Approximate number of corpus rows and queries per task."""

    shard_rows: int = 32_768
    block_queries: int = 8_192


class Vectors(NamedTuple):
    """Unique ids in ascending order, with one matrix row per id."""

    ids: np.ndarray
    matrix: np.ndarray


class Matches(NamedTuple):
    """Scored query-vector pairs, stored as parallel arrays."""

    query_id: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray


def filter_finite_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return non-null ``id`` and ``vector`` pairs with no null, NaN or infinite component."""
    vectors = df.select(df[id_column].cast("long"), df[vector_column]).toDF(
        "id", "vector"
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < float("inf"))
    return vectors.where(F.col("id").isNotNull() & is_finite)


def search_tiles(
    corpus: DataFrame,
    queries: DataFrame,
    search_fn: Callable[[Vectors, Vectors], Matches],
    k: int,
    score_type: str,
    tiling: Tiling,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's global top ``k``.

    ``search_fn`` receives one tile's corpus and query vectors, all of the same dimension. Ties are
    broken by ascending id. Duplicate ids keep the lexicographically smallest vector.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    n_shards = corpus.count() // tiling.shard_rows + 1
    n_blocks = queries.count() // tiling.block_queries + 1
    schema = StructType.fromDDL(f"query_id long, vec_id long, score {score_type}")
    arrow_schema = to_arrow_schema(schema)

    def hash_to_bucket(n_buckets: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n_buckets))

    def explode_buckets(n_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_buckets - 1)))

    def group_by_tile(df: DataFrame, shard: Column, block: Column):
        keys = (
            F.size("vector").alias("length"),
            shard.alias("shard"),
            block.alias("block"),
        )
        return df.select("id", "vector", *keys).groupBy("length", "shard", "block")

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not shard.num_rows or not block.num_rows:
            return arrow_schema.empty_table()
        return pa.table(
            search_fn(_to_vectors(shard), _to_vectors(block))._asdict(), arrow_schema
        )

    matches = (
        group_by_tile(corpus, hash_to_bucket(n_shards), explode_buckets(n_blocks))
        .cogroup(
            group_by_tile(queries, explode_buckets(n_shards), hash_to_bucket(n_blocks))
        )
        .applyInArrow(search_tile, schema)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _to_vectors(table: pa.Table) -> Vectors:
    ids = table["id"].to_numpy()
    components = pc.list_flatten(table["vector"]).to_numpy()
    matrix = components.reshape(len(ids), len(components) // len(ids))
    unique_ids, indices = np.unique(ids, return_index=True)
    if len(unique_ids) < len(ids):
        order = np.lexsort((*matrix.T[::-1], ids))
        indices = order[np.searchsorted(ids[order], unique_ids)]
    return Vectors(unique_ids, matrix[indices])
