"""Exact maximum inner product search by dual-tree traversal of cover trees (Curtin and Ram, 2014).

Queries and rows are indexed in separate cover trees. For a query node with centre q and radius r,
and a row node with centre x and radius s, the upper bound on any inner product is

    q.x + r |x| + s |q| + r s.

The node pair is pruned if that bound is below the lowest k-th score among the node's queries.

The tree search computes int64 scores. Pairs with a vector that could overflow int64 are bounded in
floating point, and the remaining top-k candidates are scored with arbitrary-precision integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.tasks import offsets, concat_ranges
from holdfast.llm.vector_tiles import (
    Matches,
    Tiling,
    Vectors,
    filter_finite_vectors,
    search_tiles,
)

# Factor by which the covering radius shrinks from a node to its children.
BASE = 1.3
LEAF_POINTS = 16
# Inner products of vectors within this squared norm cannot overflow int64.
MAX_SQUARED_LENGTH = 2.0**62
MAX_EXACT_DOUBLE = 2.0**52
ROUNDING_MARGIN = 1e-9
MAX_BLOCK_SCORES = 1 << 20
NO_SCORE = np.iinfo(np.int64).min + 1
SCORE_TYPE = "struct<sort_key: binary, value: long>"


def top_inner_products(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    *,
    scale: float = 256.0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    tiling: Tiling = Tiling(shard_rows=16_384),
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Each component x is quantized to floor(scale * x), and the score is the exact integer inner
    product. Ties are broken by the smaller id. A query's candidates are the rows with the same
    dimension, excluding its own id; all are returned if there are fewer than ``k``. Null ids, null
    vectors and vectors with a null or non-finite component are dropped. A pair whose score
    overflows a long keeps its exact rank but has a null ``score``. Duplicate ids count once. Other
    columns are ignored, and empty input returns an empty DataFrame.
    """

    def prepare_vectors(df: DataFrame) -> DataFrame:
        finite_df = filter_finite_vectors(df, id_column, vector_column)
        return finite_df.withColumn("vector", F.col("vector").cast("array<double>"))

    def search(rows: Vectors, query_block: Vectors) -> Matches:
        with np.errstate(over="ignore", invalid="ignore"):
            candidates = list(_find_top_k_candidates(rows, query_block, k, scale))
        query_ids, vec_ids, scores = (
            zip(*candidates, strict=True) if candidates else ((), (), ())
        )
        return Matches(
            list(query_ids),
            list(vec_ids),
            [_encode_sortable_score(int(score)) for score in scores],
        )

    matches_df = search_tiles(
        prepare_vectors(vectors_df),
        prepare_vectors(queries_df),
        search,
        k,
        SCORE_TYPE,
        tiling,
    )
    return matches_df.withColumn("score", F.col("score.value"))


def _encode_sortable_score(score: int) -> tuple[bytes, int | None]:
    """Return an order-preserving binary key for any score, and the score if it fits in int64."""
    n_bytes = (score.bit_length() + 7) // 8
    length_prefix = (1 << 15) + (n_bytes if score > 0 else -n_bytes)
    sort_key = length_prefix.to_bytes(2) + (score % 256**n_bytes).to_bytes(n_bytes)
    return sort_key, score if -(1 << 63) <= score < 1 << 63 else None


def _find_top_k_candidates(
    rows: Vectors, queries: Vectors, k: int, scale: float
) -> Iterator[tuple]:
    """Yield (query id, row id, score) for a small superset of each query's top ``k`` matches."""

    def split_by_norm(vectors: Vectors) -> list[Vectors]:
        fits_int64 = (
            np.square(np.floor(scale * vectors.matrix)).sum(axis=1)
            <= MAX_SQUARED_LENGTH
        )
        return [
            Vectors(vectors.ids[mask], vectors.matrix[mask])
            for mask in (fits_int64, ~fits_int64)
        ]

    def quantize(vectors: Vectors) -> Vectors:
        return Vectors(vectors.ids, np.floor(scale * vectors.matrix).astype(np.int64))

    (small_rows, large_rows), (small_queries, large_queries) = split_by_norm(
        rows
    ), split_by_norm(queries)
    if len(small_rows.ids) and len(small_queries.ids):
        matches = DualTreeSearch(quantize(small_rows), quantize(small_queries), k).run()
        yield from zip(*matches, strict=True)
    if len(large_rows.ids):
        yield from _brute_force_top_k(large_rows, small_queries, k, scale)
    if len(large_queries.ids):
        yield from _brute_force_top_k(rows, large_queries, k, scale)


def _brute_force_top_k(
    rows: Vectors, queries: Vectors, k: int, scale: float
) -> Iterator[tuple]:
    """Yield (query id, row id, exact score) for each query's top ``k``, at any vector magnitude."""

    def quantize_scalar(x: float) -> int:
        return math.floor(
            scale * x if math.isfinite(scale * x) else Fraction(scale) * Fraction(x)
        )

    quantize = np.frompyfunc(quantize_scalar, 1, 1)
    points = np.floor(scale * rows.matrix)
    magnitudes = np.abs(points)
    for query_id, query in zip(*queries, strict=True):
        point = np.floor(scale * query)
        estimate = points @ point
        margin = ROUNDING_MARGIN * (magnitudes @ np.abs(point))
        not_self = rows.ids != query_id
        is_finite = np.isfinite(estimate + margin)
        lower_bounds = (estimate - margin)[not_self & is_finite]
        kth_bound = (
            np.partition(lower_bounds, -k)[-k] if len(lower_bounds) >= k else -np.inf
        )
        is_candidate = not_self & (~is_finite | (estimate + margin >= kth_bound))
        ids = rows.ids[is_candidate]
        scores = quantize(rows.matrix[is_candidate]) @ quantize(query)
        for idx in np.argsort(-scores, kind="stable")[:k]:
            yield query_id, ids[idx], scores[idx]


class CoverTree:
    """Array-backed cover tree with one entry per node; node 0 is the root.

    A node's centre is one of its points and also the centre of its first child (nesting). Its
    points lie within radius / BASE of their child's centre (covering), and those centres are
    further apart than that (separation). Its points are a contiguous slice of ``order``, and its
    children have consecutive indices.
    """

    def __init__(self, points: np.ndarray):
        self.order = np.arange(len(points))
        nodes = [(0, len(points))]
        radii = []
        n_children = []
        for start, size in nodes:
            members = self.order[start : start + size]
            distances = _distances(points[members], points[members[0]])
            radii.append(distances.max())
            if size <= LEAF_POINTS or radii[-1] == 0:
                n_children.append(0)
                continue
            balls = _greedy_cover(points[members], radii[-1] / BASE)
            members[:] = members[np.concatenate(balls)]
            sizes = [len(ball) for ball in balls]
            nodes.extend(zip(start + offsets(sizes)[:-1], sizes, strict=True))
            n_children.append(len(balls))

        self.start, self.size = np.array(nodes).T
        self.radius = np.array(radii)
        self.n_children = np.array(n_children)
        self.first_child = 1 + offsets(self.n_children)[:-1]
        self.centre = points[self.order[self.start]]
        self.length = np.linalg.norm(self.centre, axis=1)

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of all children of the given nodes."""
        return concat_ranges(self.first_child[nodes], self.n_children[nodes])

    def points(self, nodes: np.ndarray) -> np.ndarray:
        """Return the point indices of the given nodes, concatenated in node order."""
        return self.order[concat_ranges(self.start[nodes], self.size[nodes])]


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    differences = points - centre
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))


def _greedy_cover(points: np.ndarray, radius: float) -> list[np.ndarray]:
    """Partition points into balls, each starting with its centre, the first uncovered point."""
    balls, uncovered = [], np.arange(len(points))
    while len(uncovered):
        is_covered = _distances(points, points[0]) <= radius
        balls.append(uncovered[is_covered])
        uncovered = uncovered[~is_covered]
        points = points[~is_covered]
    return balls


class DualTreeSearch:
    """Dual-tree top-k search of one shard of rows for one block of queries."""

    def __init__(self, rows: Vectors, queries: Vectors, k: int):
        self.rows, self.queries, self.k = rows, queries, k
        row_points = rows.matrix.astype(float)
        query_points = queries.matrix.astype(float)
        self.row_tree = CoverTree(row_points)
        self.query_tree = CoverTree(query_points)
        score_bound = np.prod(
            [np.linalg.norm(p, axis=1).max() for p in (row_points, query_points)]
        )
        self.margin = ROUNDING_MARGIN * score_bound
        # Matrix multiplication is faster in float64 than int64, and exact while the sums are small.
        fits_float64 = score_bound < MAX_EXACT_DOUBLE
        self.factors = (
            (query_points, row_points)
            if fits_float64
            else (queries.matrix, rows.matrix)
        )
        self.scores = np.full((len(queries.ids), k), NO_SCORE)
        self.found = np.zeros_like(self.scores)
        self.pairs_scored = 0

    def run(self) -> Matches:
        """Traverse the row tree depth-first, pairing each node with its unpruned query nodes."""
        stack = [(0, np.array([0]))]
        while stack:
            node, query_nodes = stack.pop()
            node_array = np.array([node])
            query_nodes, _, _ = self._refine(
                query_nodes, node_array, self.row_tree.radius[node]
            )
            if not len(query_nodes):
                continue
            children = (
                self.row_tree.children(node_array)
                if self.row_tree.n_children[node]
                else node_array
            )
            is_leaf = self.row_tree.n_children[children] == 0
            self._visit_leaves(query_nodes, children[is_leaf])
            stack.extend(self._plan_visits(query_nodes, children[~is_leaf]))
        query_idx, rank = np.nonzero(self.scores > NO_SCORE)
        return Matches(
            self.queries.ids[query_idx],
            self.found[query_idx, rank],
            self.scores[query_idx, rank],
        )

    def _worst(self, query_nodes: np.ndarray) -> np.ndarray:
        """Return the lowest current k-th score in each query node."""
        kth_scores = self.scores[self.query_tree.points(query_nodes), -1]
        return np.minimum.reduceat(
            kth_scores, offsets(self.query_tree.size[query_nodes])[:-1]
        )

    def _bounds(self, query_nodes: np.ndarray, row_nodes: np.ndarray) -> np.ndarray:
        query_tree = self.query_tree
        row_tree = self.row_tree
        return (
            query_tree.centre[query_nodes] @ row_tree.centre[row_nodes].T
            + np.outer(
                query_tree.radius[query_nodes],
                row_tree.length[row_nodes] + row_tree.radius[row_nodes],
            )
            + np.outer(query_tree.length[query_nodes], row_tree.radius[row_nodes])
            + self.margin
        )

    def _refine(
        self, query_nodes: np.ndarray, row_nodes: np.ndarray, radius: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Descend the query tree to ``radius``, pruning query nodes that no row node can improve.

        Return the remaining query nodes, their bounds per row node, and a mask of unpruned pairs.
        """
        while True:
            bounds = self._bounds(query_nodes, row_nodes)
            is_candidate = bounds >= self._worst(query_nodes)[:, None]
            has_candidates = is_candidate.any(axis=1)
            query_nodes = query_nodes[has_candidates]
            to_expand = self.query_tree.radius[query_nodes] > radius
            to_expand &= self.query_tree.n_children[query_nodes] > 0
            if not to_expand.any():
                return query_nodes, bounds[has_candidates], is_candidate[has_candidates]
            query_nodes = np.concatenate(
                [
                    query_nodes[~to_expand],
                    self.query_tree.children(query_nodes[to_expand]),
                ]
            )

    def _plan_visits(
        self, query_nodes: np.ndarray, row_nodes: np.ndarray
    ) -> list[tuple[int, np.ndarray]]:
        """Pair internal row nodes with their unpruned query nodes, highest priority last.

        Query nodes with fewer than k scores visit their best row node first, to get a bound early.
        """
        if not len(row_nodes):
            return []
        query_nodes, bounds, is_candidate = self._refine(
            query_nodes, row_nodes, self.row_tree.radius[row_nodes].max()
        )
        is_priority = np.zeros_like(is_candidate)
        is_priority[np.arange(len(query_nodes)), bounds.argmax(axis=1)] = (
            self._worst(query_nodes) == NO_SCORE
        )
        order = np.argsort(bounds.sum(axis=0))
        return [
            (row_nodes[idx], query_nodes[pair_mask[:, idx]])
            for pair_mask in (is_candidate & ~is_priority, is_priority)
            for idx in order[pair_mask.any(axis=0)[order]]
        ]

    def _visit_leaves(self, query_nodes: np.ndarray, leaves: np.ndarray) -> None:
        batch_size = max(MAX_BLOCK_SCORES // self.query_tree.size[query_nodes].sum(), 1)
        for leaf_start in range(0, len(leaves), batch_size):
            leaf_batch = leaves[leaf_start : leaf_start + batch_size]
            query_leaves, _, is_candidate = self._refine(query_nodes, leaf_batch, 0.0)
            query_idx = self.query_tree.points(query_leaves)
            row_idx = np.sort(
                self.row_tree.points(leaf_batch[is_candidate.any(axis=0)])
            )
            for row_start in range(0, len(row_idx), batch_size):
                self._score(query_idx, row_idx[row_start : row_start + batch_size])

    def _score(self, query_idx: np.ndarray, row_idx: np.ndarray) -> None:
        """Merge the rows' exact scores into each query's top k. Rows must be sorted by id."""
        self.pairs_scored += len(query_idx) * len(row_idx)
        scores = (self.factors[0][query_idx] @ self.factors[1][row_idx].T).astype(
            np.int64
        )
        ids = self.rows.ids[row_idx]
        scores[self.queries.ids[query_idx][:, None] == ids] = NO_SCORE
        batch_idx = np.arange(len(query_idx))
        top_scores = [self.scores[query_idx]]
        top_ids = [self.found[query_idx]]
        for _ in range(min(self.k, len(row_idx))):
            best_idx = scores.argmax(axis=1)
            top_scores.append(scores[batch_idx, best_idx])
            top_ids.append(ids[best_idx])
            scores[batch_idx, best_idx] = NO_SCORE
        top_scores = np.column_stack(top_scores)
        top_ids = np.column_stack(top_ids)
        order = np.lexsort((top_ids, -top_scores))[:, : self.k]
        self.scores[query_idx] = np.take_along_axis(top_scores, order, axis=1)
        self.found[query_idx] = np.take_along_axis(top_ids, order, axis=1)
