"""Tests that each query matches its DuckDB reference SQL."""

import pytest

from tests.statements import BATCH_QUERIES, LIVE_QUERIES
from tests.support import assert_matches_sql, assert_same_rows, duck

ALL_QUERIES = BATCH_QUERIES | LIVE_QUERIES


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_matches_duckdb_on_typical_data(spark, shop_dir, query):
    assert_matches_sql(query(spark, shop_dir), shop_dir, ALL_QUERIES[query])


@pytest.mark.parametrize("query", BATCH_QUERIES)
def test_matches_duckdb_on_edge_cases_with_hot_keys(spark, odd_dir, tiny_blocks, query):
    assert_matches_sql(query(spark, odd_dir), odd_dir, BATCH_QUERIES[query])


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_matches_duckdb_on_empty_tables(spark, empty_dir, query):
    assert_same_rows(query(spark, empty_dir), duck(empty_dir, ALL_QUERIES[query]))
