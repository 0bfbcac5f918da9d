import math

import numpy as np
import pytest

from tablewright.llm.kmeans_tree import KMeansTree
from tablewright.llm.neighbors import (
    VectorIndex,
    find_nearest_neighbors,
    filter_valid_vectors,
)
from tests.support import assert_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(points, query_ids, k):
    for query_id in query_ids:
        candidates = sorted(
            (math.dist(points[query_id], point), i)
            for i, point in enumerate(points)
            if i != query_id
        )
        yield from (
            (query_id, rank, neighbor_id, distance)
            for rank, (distance, neighbor_id) in enumerate(candidates[:k], start=1)
        )


def generate_clustered_vectors(count, seed=1):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(40, 12))[rng.integers(40, size=count)] + 0.4 * rng.normal(
        size=(count, 12)
    )


def test_traversal_starts_at_query_leaf_and_visits_each_leaf_once():
    points = generate_clustered_vectors(600)
    tree = KMeansTree.fit(points, branching=4, leaf_size=10, seed=1)
    visited = list(tree.best_bins(points[7]))
    assert visited[0] == tree.leaves_of(points)[7]
    assert sorted(visited) == [
        node for node, children in enumerate(tree.children) if not children
    ]


def test_calibrated_recall_holds_for_held_out_queries_with_few_leaf_visits(table):
    points = generate_clustered_vectors(3_000).tolist()
    vectors = filter_valid_vectors(table(enumerate(points), VECTOR_SCHEMA))
    index = VectorIndex.build(vectors, sample_rows=1_000, leaf_size=8, cell_rows=400)
    visits, recall = index.calibrate(
        vectors.filter("id % 10 = 1"), 10, recall=0.95, sample_rows=100
    )
    actual = {
        (row.query_id, row.id)
        for row in index.search(vectors.filter("id % 30 = 0"), 10, visits).collect()
    }
    expected = {
        (query_id, neighbor_id)
        for query_id, _, neighbor_id, _ in brute_force_knn(
            points, range(0, 3_000, 30), 10
        )
    }
    assert recall >= 0.95 and len(actual & expected) >= 0.9 * len(expected)
    assert (
        index.layout.sizes.sum() == 3_000
        and visits < np.count_nonzero(index.layout.sizes) / 5
    )


@pytest.mark.parametrize("cell_rows", [10, 50])
def test_full_recall_is_exact_with_ties_skew_and_leaves_split_across_cells(
    table, cell_rows
):
    points = np.random.default_rng(2).integers(1, 4, size=(600, 5)).astype(float)
    points[::3] = 2
    vectors = table(enumerate(points.tolist()), VECTOR_SCHEMA)
    neighbors = find_nearest_neighbors(
        vectors, vectors.filter("vec_id % 20 = 0"), recall=1.0, cell_rows=cell_rows
    )
    assert_rows(neighbors, brute_force_knn(points.tolist(), range(0, 600, 20), 10))


def test_tie_breaking_prunes_duplicate_vectors_without_changing_results(
    table, as_if_large
):
    rows = (
        [(0, [1.0, 1.0])] * 50
        + [(n, [1.0, 1.0]) for n in range(1, 200)]
        + [(200, [1.0, 2.0]), (201, [5.0, 1.0])]
    )
    vectors = filter_valid_vectors(table(rows, VECTOR_SCHEMA))
    index = VectorIndex.build(vectors)
    pruned_index = index.with_ties_settled(3)
    queries = vectors.distinct()
    assert_rows(
        pruned_index.rows.select("id"), [(n,) for n in (0, 0, 0, 1, 2, 3, 200, 201)]
    )
    assert pruned_index.layout.sizes.sum() == 8
    assert_rows(
        pruned_index.search(queries, 3, visits=99), index.search(queries, 3, visits=99)
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(table):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [1.0, 3.0]),
        (1, [1.0, 3.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, start=2),
    ]
    vectors = table(rows, VECTOR_SCHEMA).selectExpr(
        "*", "'extra' AS id", "'extra' AS vector", "'extra' AS leaf"
    )
    assert_rows(
        find_nearest_neighbors(vectors, vectors),
        [(0, 1, 1, 3.0), (0, 2, 1, 3.0), (1, 1, 0, 3.0)],
    )


@pytest.mark.parametrize(
    "rows, queries",
    [([], [(1, [1.0])]), ([(1, [1.0])], []), ([(1, [1.0])], [(1, [1.0])])],
)
def test_returns_no_rows_without_queries_or_candidates(table, rows, queries):
    assert (
        find_nearest_neighbors(
            table(rows, VECTOR_SCHEMA), table(queries, VECTOR_SCHEMA)
        ).collect()
        == []
    )
