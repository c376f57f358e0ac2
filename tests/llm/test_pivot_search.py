"""Tests for exact top-k vector search against a brute-force baseline."""

from operator import mul

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickweir.llm import pivot_search
from clickweir.llm.pivot_search import (
    ANNULUS_ROWS,
    NO_SCORE,
    PivotIndex,
    Sphere,
    fixed_point,
)
from clickweir.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from tests.support import assert_matches_sql, assert_same_rows, collect_tuples

VECTORS_SCHEMA = "vec_id bigint, embedding array<bigint>"


def brute_force_knn(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    def get_top_k(query_id: int, query: list[int]) -> list[tuple]:
        scores = sorted(
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        return [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]

    return [hit for query in queries for hit in get_top_k(*query)]


@pytest.mark.parametrize(("width", "spread"), [(3, 4), (24, 1000), (4, 10**9)])
def test_search_is_exact_with_ties_unequal_norms_and_duplicates(table, width, spread):
    vectors = np.random.default_rng(width).integers(-spread, spread, size=(1500, width))
    vectors[::3], vectors[10] = vectors[0], 0
    rows = list(enumerate(vectors.tolist(), -700))
    result_df = PivotIndex.build(table(VECTORS_SCHEMA, rows)).search(
        table(VECTORS_SCHEMA, rows[::10]), k=7, block_values=4000
    )
    assert_same_rows(result_df, brute_force_knn(rows, rows[::10], 7))


def test_search_prunes_distant_annuli(monkeypatch):
    angles = np.linspace(0, 3, 20 * ANNULUS_ROWS)
    vectors = np.rint(1e6 * np.column_stack([np.cos(angles), np.sin(angles)])).astype(
        int
    )
    entries = {
        "id": np.arange(len(angles)),
        "vector": vectors.tolist(),
        "floor": [NO_SCORE] * len(angles),
    }
    keys = {
        "distance": np.linalg.norm(vectors - vectors[0], axis=1),
        "visitor": entries["id"] == 1000,
    }
    original_merge = pivot_search._merge_hits
    merge_calls = []
    monkeypatch.setattr(
        pivot_search,
        "_merge_hits",
        lambda *hits: merge_calls.append(hits) or original_merge(*hits),
    )
    sphere = Sphere(2, np.linalg.norm(vectors, axis=1).max())
    actual = pivot_search._search_annuli(pa.table(entries | keys), sphere, k=4)
    expected = brute_force_knn(
        list(enumerate(vectors.tolist())), [(1000, vectors[1000].tolist())], 4
    )
    assert actual["vec_id"].to_pylist() == [hit[2] for hit in expected]
    assert len(merge_calls) <= 2


def test_search_handles_edge_case_rows_and_fewer_than_k_candidates(table):
    valid_rows = [(1, [1, 2]), (2, [3]), (2, [3]), (3, []), (4, [-1, -1, 5])]
    vectors_df = table(
        VECTORS_SCHEMA, [*valid_rows, (5, None), (6, [1, None]), (None, [9, 9])]
    )
    assert_same_rows(
        PivotIndex.build(vectors_df).search(vectors_df),
        brute_force_knn(valid_rows, list(dict(valid_rows).items()), 10),
    )


def test_empty_index_returns_no_results(table):
    assert (
        PivotIndex.build(table(VECTORS_SCHEMA, []))
        .search(table(VECTORS_SCHEMA, [(1, [1, 2])]))
        .isEmpty()
    )


def test_fixed_point_rounds_down_and_returns_null_for_non_finite_values(table):
    df = table(
        "embedding array<float>",
        [([0.5, -0.001],), ([float("nan")],), ([float("inf")],), ([None],), (None,)],
    )
    assert (
        collect_tuples(df.select(fixed_point(F.col("embedding"), 1024)))
        == [([512, -2],)] + [(None,)] * 4
    )


def test_nearest_embeddings_matches_sql(spark, shop_dir):
    assert_matches_sql(
        nearest_embeddings(spark, shop_dir), shop_dir, NEAREST_EMBEDDINGS_SQL
    )
