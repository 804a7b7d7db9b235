"""Approximate (prefix forest) and exact (cover tree) search, checked against brute force."""

import math
from fractions import Fraction

import numpy as np
import pytest

from holdfast.llm import queries
from holdfast.llm.cover_tree import BASE, CoverTree, DualTreeSearch, top_inner_products
from holdfast.llm.prefix_forest import ForestParams, PrefixForest, nearest_neighbours
from holdfast.llm.vector_tiles import Tiling, Vectors
from tests.llm.support import run_duckdb_query, table
from tests.support import assert_same_rows

SCHEMA = "vec_id long, embedding array<double>"
SMALL_TILES = Tiling(shard_rows=1000, block_queries=60)
EDGE_CASE_ROWS = [
    *((vec_id, [1.0, 0.5]) for vec_id in (0, 0, 7, 3)),
    (3, [9.0, 9.0]),
    (4, [-0.001, -1.0]),
    (5, [0.0, -0.0]),
    (6, [1.0, 1.0, 1.0]),
    (8, None),
    (9, [1.0, None]),
    (10, [math.nan, 1.0]),
    (11, [-math.inf, 1.0]),
    (12, []),
    (None, [1.0, 1.0]),
]


def make_clustered_vectors(rng, count, dimensions=16):
    """Generate vectors with varying norms, clustered around a few directions."""
    centres = rng.standard_normal((20, dimensions))
    noisy = centres[rng.integers(20, size=count)] + 0.2 * rng.standard_normal(
        (count, dimensions)
    )
    return noisy * rng.lognormal(0, 0.3, (count, 1))


def brute_force_knn(matrix, query_ids, k):
    neighbours = []
    for query in query_ids:
        scores = (matrix * matrix[query]).sum(axis=1)
        top_k = [
            row for row in np.argsort(-scores, kind="stable")[: k + 1] if row != query
        ][:k]
        neighbours += [
            (query, rank, row, scores[row]) for rank, row in enumerate(top_k, 1)
        ]
    return neighbours


def recall(actual, expected):
    return len(
        {(q, v) for q, _, v, _ in actual} & {(q, v) for q, _, v, _ in expected}
    ) / len(expected)


@pytest.fixture(scope="module")
def matrix():
    """Return clustered vectors where a third of the rows are duplicates of one vector."""
    vectors = make_clustered_vectors(np.random.default_rng(13), 3000)
    vectors[::3] = vectors[0]
    return vectors


def test_forest_meets_recall_target_across_tiles(frame, matrix):
    df = frame(enumerate(matrix.tolist()), SCHEMA)
    result_df = nearest_neighbours(
        df, df.filter("vec_id % 20 = 0"), 10, tiling=SMALL_TILES
    )
    actual = result_df.collect()
    expected = brute_force_knn(matrix, range(0, 3000, 20), 10)
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
    assert all(
        score == pytest.approx(matrix[q] @ matrix[v], rel=1e-12)
        for q, _, v, score in actual
    )


def test_forest_selects_few_candidates_on_clustered_data():
    points = make_clustered_vectors(np.random.default_rng(14), 20_000)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    forest = PrefixForest(Vectors(np.arange(len(points)), points), ForestParams())
    budget = forest.calibrate(Vectors(np.arange(100), points[:100]), 10)
    assert (
        np.mean([len(rows) for rows in forest.candidates(points[:100], budget)]) < 1000
    )


def test_forest_handles_edge_case_rows(frame):
    df = frame([(*row, "x") for row in EDGE_CASE_ROWS], f"{SCHEMA}, score string")
    actual = nearest_neighbours(df, df.filter("vec_id NOT IN (3, 4, 7)"), 5).collect()
    assert sorted(map(tuple, actual)) == [
        (0, 1, 3, 1.25),
        (0, 2, 7, 1.25),
        (0, 3, 4, -0.501),
    ]


def test_recall_on_sample_embeddings(spark, large_source):
    rows = sorted(table(large_source, "embeddings"), key=lambda row: row["vec_id"])
    expected = brute_force_knn(
        np.array([row["embedding"] for row in rows]), range(0, len(rows), 20), 20
    )
    assert (
        recall(queries.approximate_neighbours(spark, large_source).collect(), expected)
        >= 0.9
    )


def test_cover_tree_nesting_covering_and_separation_invariants(matrix):
    tree = CoverTree(matrix)
    for node in np.flatnonzero(tree.n_children):
        parent = np.array([node])
        children = tree.children(parent)
        child_radius = tree.radius[node] / BASE
        assert sorted(tree.points(children)) == sorted(tree.points(parent))
        assert np.array_equal(tree.centre[children[0]], tree.centre[node])
        assert tree.radius[children].max() <= child_radius
        distances = np.linalg.norm(
            tree.centre[children][:, None] - tree.centre[children], axis=2
        )
        assert distances[np.triu_indices(len(children), 1)].min() > child_radius


@pytest.mark.parametrize(
    ("dimensions", "scale"), [(2, 3), (4, 256), (24, 256), (4, 1 << 26)]
)
def test_dual_tree_search_is_exact_and_prunes_pairs(dimensions, scale):
    vectors = make_clustered_vectors(np.random.default_rng(15), 6000, dimensions)
    points = np.floor(scale * vectors).astype(np.int64)
    ids = np.arange(len(points))
    search = DualTreeSearch(Vectors(ids, points), Vectors(ids[::5], points[::5]), 4)
    expected = [
        (query, row, score)
        for query, _, row, score in brute_force_knn(points, ids[::5], 4)
    ]
    assert list(zip(*search.run())) == expected
    assert search.pairs_scored < 0.5 * len(ids) * len(ids[::5])


def test_exact_search_matches_brute_force_across_tiles(frame, matrix):
    df = frame(enumerate(matrix.tolist()), SCHEMA)
    result_df = top_inner_products(
        df, df.filter("vec_id % 20 = 0"), 5, tiling=SMALL_TILES
    )
    expected = brute_force_knn(
        np.floor(256 * matrix).astype(np.int64), range(0, 3000, 20), 5
    )
    assert sorted(map(tuple, result_df.collect())) == expected


def test_exact_search_handles_edge_case_rows(frame):
    rows = [(*row, 1) for row in (*EDGE_CASE_ROWS, (13, [1e300, 1.0]))]
    df = frame(rows, f"{SCHEMA}, rank int")
    actual = top_inner_products(
        df, df.filter("vec_id NOT IN (3, 4, 5, 7)"), 5
    ).collect()
    expected = [(0, 1, 13, None), (0, 2, 3, 81920), (0, 3, 7, 81920), (0, 4, 5, 0)]
    expected += [
        (0, 5, 4, -256 - 128 * 256),
        (13, 1, 0, None),
        (13, 2, 3, None),
        (13, 3, 7, None),
    ]
    expected += [(13, 4, 5, 0), (13, 5, 4, None)]
    assert sorted(map(tuple, actual)) == expected


@pytest.mark.parametrize("k", [3, 50])
def test_large_magnitude_vectors_rank_exactly_and_only_overflowing_scores_are_null(
    frame, k
):
    rows = make_clustered_vectors(np.random.default_rng(16), 30, 2).tolist()
    rows += [
        [1e7, 1.0],
        [1e7, 1.0],
        [-3e9, 2e9],
        [1e30, 1.0],
        [1e30, 2.0],
        [1e30, -1e30],
    ]
    # Include components that overflow a double once scaled, and scores at both int64 limits.
    rows += [[1e308, -1e308], [1e308, 1e308], [2.0**55, -1 / 256], [-(2.0**55), 0.0]]
    rows += [[1 / 256, 0.0], [1 / 256, 1 / 256], [0.0, 0.0]]
    quantised = np.array(
        [[math.floor(256 * Fraction(x)) for x in row] for row in rows], object
    )
    expected = [
        (*match, score if -(2**63) <= score < 2**63 else None)
        for *match, score in brute_force_knn(quantised, range(len(rows)), k)
    ]
    df = frame(enumerate(rows), SCHEMA)
    actual = top_inner_products(df, df, k, tiling=Tiling(25, 25)).collect()
    assert sorted(map(tuple, actual)) == expected


def test_exact_search_matches_sql_on_sample_embeddings(spark, large_source):
    expected = run_duckdb_query(
        queries.EXACT_TOP_PRODUCTS_SQL, large_source, "embeddings"
    )
    assert_same_rows(queries.exact_top_products(spark, large_source), expected)
