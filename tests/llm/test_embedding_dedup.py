"""Tests for embedding deduplication, checked against brute-force pairwise cosine similarity."""

import numpy as np

from clickweir.llm.embedding_dedup import MultiIndex, near_duplicate_vectors
from tests.llm.made_up import reference_connected_components
from tests.support import assert_same_rows, collect_tuples

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def exact_duplicate_matrix(vectors: np.ndarray) -> np.ndarray:
    return (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )


def test_walk_visits_each_cell_once_in_distance_order():
    points = l2_normalize(np.random.default_rng(1).normal(size=(200, 9)))
    index = MultiIndex.fit(points, codes=6)
    centroids = np.array(
        [np.append(first, second) for first in index.first for second in index.second]
    )
    expected = np.argsort(np.linalg.norm(points[:, None] - centroids, axis=2), axis=1)
    assert np.array_equal(np.stack(list(index.walk(points)), axis=1), expected)


def test_recall_for_pairs_just_above_threshold(table):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.normal(size=(3000, 64)))
    noise = rng.normal(size=(3000, 64))
    orthogonal = l2_normalize(
        noise - base_vectors * (base_vectors * noise).sum(axis=1, keepdims=True)
    )
    cosines = np.where(np.arange(3000) < 2500, 0.9501, 0.9499)[:, None]
    vectors = np.vstack(
        [
            base_vectors,
            7 * (cosines * base_vectors + np.sqrt(1 - cosines**2) * orthogonal),
        ]
    )
    actual = np.array(
        sorted(
            collect_tuples(
                near_duplicate_vectors(
                    table(VECTORS_SCHEMA, list(enumerate(vectors.tolist())))
                )
            )
        )
    )
    expected = exact_duplicate_matrix(vectors).sum(axis=1)
    assert (actual[:, 1] <= expected).all()
    assert actual[:, 1].sum() / expected.sum() >= 0.98


def test_counts_are_exact_for_cluster_spanning_multiple_tasks(table):
    rng = np.random.default_rng(3)
    cluster = rng.normal(size=16) + rng.normal(scale=0.2, size=(150, 16))
    vectors = rng.permutation(
        np.vstack(
            [cluster, cluster[:10], [cluster[0]] * 40, rng.normal(size=(200, 16))]
        )
    )
    adjacency = exact_duplicate_matrix(vectors)
    component_ids = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    result_df = near_duplicate_vectors(
        table(VECTORS_SCHEMA, list(enumerate(vectors.tolist()))),
        recall=1.0,
        block_values=1500,
    )
    assert_same_rows(
        result_df,
        [
            (n, int(adjacency[n].sum()), component_ids[n], component_ids[n] == n)
            for n in component_ids
        ],
    )


def test_handles_edge_case_vectors(table):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (10, [1e300, 0.0, 0.0]),
        (11, [1e-300]),
        *[(12, [0.0, 1.0])] * 2,
        (None, [1.0]),
    ]
    expected = [
        (10, 1, 10, True),
        (11, 1, 10, False),
        (12, 1, 12, True),
        (12, 1, 12, True),
        (None, 0, None, False),
    ]
    result_df = near_duplicate_vectors(table(VECTORS_SCHEMA, rows))
    assert result_df.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert_same_rows(
        result_df, expected + [(n, 0, n, True) for n in range(len(invalid_vectors))]
    )


def test_empty_input_returns_empty_result(table):
    assert near_duplicate_vectors(table(VECTORS_SCHEMA, [])).isEmpty()
