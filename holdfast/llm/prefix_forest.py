"""Approximate maximum inner product search with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree is a sorted array of hashes with one bit per random hyperplane, so rows sharing a prefix
form a contiguous range. A query descends each tree to its longest matching prefix. All trees then
ascend synchronously, one bit at a time, until the ranges fill the candidate budget, and the rows
returned by several trees are scored exactly. Each task calibrates the budget by measuring recall
against brute force on a sample of its queries and raising the budget until the target is met.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.tasks import concat_ranges
from holdfast.llm.vector_tiles import (
    Matches,
    Tiling,
    Vectors,
    filter_finite_vectors,
    search_tiles,
)

HASH_BITS = 32


@dataclass(frozen=True)
class ForestParams:
    """Forest size and recall calibration settings."""

    trees: int = 64
    min_votes: int = 3
    """Minimum number of trees that must return a row; a single tree yields many false positives."""
    target_recall: float = 0.96
    calibration_queries: int = 64
    """Number of queries per tile that are also run by brute force, only to measure recall."""
    seed: int = 42


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    params: ForestParams = ForestParams(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's approximate top ``k``.

    Every row is indexed. The score is the double-precision inner product, with ties broken by the
    smaller id. A query is matched against rows of the same dimension, excluding its own id; if
    there are fewer than ``k``, all are returned. Null ids are skipped, as are vectors that are
    null, zero, or contain a null or non-finite component. Rows are deduplicated by id. Other
    columns are ignored, and empty input yields an empty DataFrame.
    """

    def search_tile(shard: Vectors, query_block: Vectors) -> Matches:
        forest = PrefixForest(shard, params)
        results = list(forest.search(query_block, k, forest.calibrate(query_block, k)))
        indices, scores = zip(*results, strict=True)
        query_ids = np.repeat(
            query_block.ids, [len(neighbours) for neighbours in indices]
        )
        return Matches(
            query_ids, shard.ids[np.concatenate(indices)], np.concatenate(scores)
        )

    is_nonzero = F.exists("vector", lambda component: component != 0)
    valid_vectors, valid_queries = (
        filter_finite_vectors(df, id_column, vector_column).filter(is_nonzero)
        for df in (vectors, queries)
    )
    return search_tiles(valid_vectors, valid_queries, search_tile, k, "double", tiling)


class PrefixForest:
    """LSH forest index over one shard of vectors."""

    def __init__(self, shard: Vectors, params: ForestParams):
        self.ids = shard.ids
        self.matrix = shard.matrix.astype(float)
        self.params = params
        # Centring shifts all of a query's inner products by the same constant. An extra dimension
        # then equalises the row norms, so the largest inner product has the smallest angle.
        centred = self.matrix - self.matrix.mean(axis=0)
        squared_norms = np.square(centred).sum(axis=1)
        augmented = np.column_stack(
            [centred, np.sqrt(squared_norms.max() - squared_norms)]
        )
        shape = params.trees, augmented.shape[1], HASH_BITS
        self.planes = np.random.default_rng(params.seed).standard_normal(shape)
        hashes = self._hash(augmented)
        self.places = np.argsort(hashes, axis=1, kind="stable")
        self.hashes = np.take_along_axis(hashes, self.places, axis=1)

    def calibrate(self, queries: Vectors, k: int) -> int:
        """Return the per-query candidate budget needed for measured recall to reach the target."""
        shuffled_indices = np.random.default_rng(self.params.seed).permutation(
            len(queries.ids)
        )
        sample = Vectors(
            *(
                array[shuffled_indices[: self.params.calibration_queries]]
                for array in queries
            )
        )
        all_indices = np.arange(len(self.ids))
        ground_truth = [
            self._best(*query, all_indices, k)[0] for query in zip(*sample, strict=True)
        ]
        # This budget guarantees that at least one tree returns k rows besides the query itself.
        budget = self.params.trees * (k + 1)
        while budget < self.hashes.size:
            results = zip(ground_truth, self.search(sample, k, budget), strict=True)
            hits = sum(
                np.isin(expected, retrieved).sum()
                for expected, (retrieved, _) in results
            )
            if hits >= self.params.target_recall * sum(map(len, ground_truth)):
                break
            budget += budget // 4 + 1
        return budget

    def search(
        self, queries: Vectors, k: int, budget: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices and scores of the top ``k`` candidates for each query."""
        candidates = self.candidates(queries.matrix, budget, k + 1)
        for query_id, vector, indices in zip(*queries, candidates, strict=True):
            yield self._best(query_id, vector, indices, k)

    def candidates(
        self, queries: np.ndarray, budget: int, min_candidates: int = 1
    ) -> Iterator[np.ndarray]:
        """For each query, yield row indices under the longest prefixes covering ``budget`` entries.

        Rows need ``min_votes`` tree votes, unless that leaves fewer than ``min_candidates`` rows.
        """
        hashes = self._hash(np.column_stack([queries, np.zeros(len(queries))]))
        depths = self._descend(hashes).max(axis=0)
        starts = np.zeros_like(hashes)
        sizes = np.zeros_like(hashes)
        active_queries = np.arange(len(queries))
        entry_counts = np.zeros_like(depths)
        while len(active_queries):
            for tree, sorted_hashes in enumerate(self.hashes):
                width = 1 << (HASH_BITS - depths[active_queries])
                lower_bound = hashes[tree, active_queries] & -width
                start, end = np.searchsorted(
                    sorted_hashes, [lower_bound, lower_bound + width]
                )
                entry_counts[active_queries] += (
                    end - start - sizes[tree, active_queries]
                )
                starts[tree, active_queries], sizes[tree, active_queries] = (
                    start,
                    end - start,
                )
                active_queries = active_queries[entry_counts[active_queries] < budget]
            active_queries = active_queries[depths[active_queries] > 0]
            depths[active_queries] -= 1

        tree_offsets = np.arange(self.params.trees) * len(self.ids)
        for start, size in zip(starts.T, sizes.T, strict=True):
            votes = np.bincount(
                self.places.take(concat_ranges(tree_offsets + start, size))
            )
            candidate_indices = np.flatnonzero(votes >= self.params.min_votes)
            yield (
                candidate_indices
                if len(candidate_indices) >= min_candidates
                else np.flatnonzero(votes)
            )

    def _hash(self, augmented: np.ndarray) -> np.ndarray:
        bits = (np.packbits(augmented @ planes > 0, axis=1) for planes in self.planes)
        return np.array([packed.view(">u4")[:, 0] for packed in bits], np.int64)

    def _descend(self, hashes: np.ndarray) -> np.ndarray:
        """Return the length of the longest matching prefix for each query in each tree."""
        depths = np.empty_like(hashes)
        for tree, sorted_hashes in enumerate(self.hashes):
            insertion_points = np.searchsorted(sorted_hashes, hashes[tree])
            adjacent_hashes = sorted_hashes.take(
                [insertion_points - 1, insertion_points], mode="clip"
            )
            depths[tree] = (
                HASH_BITS - np.frexp((adjacent_hashes ^ hashes[tree]).min(axis=0))[1]
            )
        return depths

    def _best(
        self, query_id: int, vector: np.ndarray, indices: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        indices = indices[self.ids[indices] != query_id]
        # Unlike matmul, einsum rounds identical rows the same way regardless of their position.
        scores = np.einsum(
            "ij,j->i", self.matrix.take(indices, axis=0), vector.astype(float)
        )
        if len(indices) > k:
            in_top_k = ~(scores < np.partition(scores, -k)[-k])
            indices = indices[in_top_k]
            scores = scores[in_top_k]
        order = np.argsort(-scores, kind="stable")[:k]
        return indices[order], scores[order]
