"""Tests that sketch-based estimates stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from itertools import combinations

from pyspark.sql import functions as F

from clickweir.plans.pages import heavy_pages_approx
from clickweir.queries import duck, orders, pages, visitors
from tests.support import fetch_duckdb_rows, collect_tuples


def is_close(estimate: int, exact: int, scale: int | None = None) -> bool:
    return abs(estimate - exact) <= max(0.05 * (scale or exact), 2)


def test_sketch_rollup(spark, any_dir):
    start_exprs = {
        "hour": duck.floor_to_interval(3600),
        "day": duck.floor_to_interval(86400),
        "all": f"min({duck.floor_to_interval(86400)})",
    }
    sql = " UNION ALL ".join(
        f"SELECT '{grain}', {start_expr}, count(DISTINCT user_id) FROM {visitors.VISITS} GROUP BY ALL HAVING count(*) > 0"
        for grain, start_expr in start_exprs.items()
    )
    expected = sorted(fetch_duckdb_rows(any_dir, sql))
    actual = sorted(collect_tuples(visitors.visitor_sketch_rollup(spark, any_dir)))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        is_close(estimated[2], exact[2]) for estimated, exact in zip(actual, expected)
    )


def test_streaming_daily_visitors(spark, any_dir):
    sql = f"SELECT w, count(*), count(DISTINCT user_id) FROM {duck.explode_windows(visitors.VISITS, 86400, 3600)} GROUP BY w"
    expected = sorted(fetch_duckdb_rows(any_dir, sql))
    actual = sorted(
        collect_tuples(visitors.daily_visitors_approx_stream(spark, any_dir))
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        is_close(estimated[2], exact[2]) for estimated, exact in zip(actual, expected)
    )


def test_audience_overlap(spark, any_dir):
    sql = """SELECT category_id, list(user_id) FROM behavior_log
             WHERE behavior = 'pv' AND user_id IS NOT NULL AND category_id IS NOT NULL GROUP BY ALL"""
    audiences = {
        category: set(users) for category, users in fetch_duckdb_rows(any_dir, sql)
    }
    actual = sorted(
        collect_tuples(visitors.category_audience_overlap_approx(spark, any_dir))
    )
    assert [row[:2] for row in actual] == list(combinations(sorted(audiences), 2))
    for a, b, union_estimate, intersection_estimate in actual:
        union_size = len(audiences[a] | audiences[b])
        assert is_close(union_estimate, union_size)
        assert is_close(
            intersection_estimate, len(audiences[a] & audiences[b]), union_size
        )
        assert 0 <= intersection_estimate <= union_estimate


def test_heavy_pages(spark, any_dir):
    sql = f"""SELECT *, sum(cnt) OVER (PARTITION BY window_end)::BIGINT
              FROM (SELECT {duck.HOUR_END} AS window_end, url, count(*) AS cnt FROM {pages.REQUESTS} GROUP BY ALL)"""
    expected = {row[:2]: row[2:] for row in fetch_duckdb_rows(any_dir, sql)}
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(pages.heavy_pages_approx(spark, any_dir))
    }
    assert {
        key for key, (count, total) in expected.items() if count >= 0.01 * total
    } <= actual.keys()
    for key, (request_count, estimate) in actual.items():
        count, total = expected[key]
        assert request_count == total
        assert count >= 0.005 * total
        assert abs(estimate - count) <= 0.005 * total


def test_heavy_pages_when_url_cardinality_exceeds_sketch_capacity(spark):
    url = (
        F.when(F.col("id") % 100 == 0, "/heavy")
        .when(F.col("id") % 250 == 1, "/light")
        .otherwise(F.hex("id"))
    )
    requests_df = spark.range(500_000, numPartitions=7).select(
        url.alias("url"), F.timestamp_seconds(F.lit(5)).alias("ts")
    )
    [(_, heavy_url, total, estimate)] = collect_tuples(heavy_pages_approx(requests_df))
    assert (heavy_url, total) == ("/heavy", 500_000)
    assert abs(estimate - 5000) <= 1000


def test_pay_delay_quantiles(spark, any_dir):
    sql = f"""SELECT {duck.to_utc_date("created")}, list(paid - created ORDER BY paid - created)
              FROM {orders.FIRST_EVENTS} WHERE paid >= created GROUP BY ALL"""
    delays_by_day = dict(fetch_duckdb_rows(any_dir, sql))
    actual = collect_tuples(orders.pay_delay_quantiles_approx(spark, any_dir))
    assert sorted(row[:2] for row in actual) == sorted(
        (day, len(delays)) for day, delays in delays_by_day.items()
    )
    for day, count, *estimates in actual:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(
                bisect_left(delays_by_day[day], estimate) + 1,
                bisect_right(delays_by_day[day], estimate) + 1,
            )
            assert any(
                abs(rank - quantile * count) <= 0.002 * count + 1 for rank in ranks
            )
