"""Tests for sliding-window totals and rankings against brute-force per-window counts."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clickweir.functions.times import SECOND, ZERO
from clickweir.operators.ranking import (
    apply_changelog,
    compute_changelog,
    prune_top_n_candidates,
    top_n_per_window,
)
from clickweir.operators.windows import (
    SlidingWindow,
    count_spans,
    distinct_spans,
    sum_per_window,
)
from clickweir.plans.items import rising_items
from clickweir.session import spread
from tests.support import assert_same_rows, create_events_df, create_df

# (size, slide) in seconds. Covers tumbling windows, windows with gaps, a slide that does not
# divide the size, and overlaps on both sides of each optimization threshold.
WINDOW_SPECS = [(10, 10), (3, 10), (25, 10), (60, 5), (47, 7), (101, 2)]
SCHEMA = "item_id bigint, user_id bigint"


def generate_random_views(count: int = 500) -> list[tuple]:
    rng = random.Random(5)
    return [
        (int(rng.paretovariate(0.6)), rng.randrange(6), rng.randrange(-150, 150))
        for _ in range(count)
    ]


def reference_window_ends(ts: int, size: int, slide: int) -> list[int]:
    return [
        start + size for start in range(ts - size + 1, ts + 1) if start % slide == 0
    ]


def reference_top_n(totals: Counter, n: int) -> list[tuple]:
    entries_by_window = defaultdict(list)
    for (end, key), total in (+totals).items():
        entries_by_window[end].append((-total, key))
    return [
        (end, key, -negated_total, rank)
        for end, entries in entries_by_window.items()
        for rank, (negated_total, key) in enumerate(sorted(entries)[:n], 1)
    ]


@pytest.mark.parametrize(("size", "slide"), WINDOW_SPECS)
def test_totals_distinct_counts_and_top_n_match_reference(spark, size, slide):
    rows = generate_random_views()
    window = SlidingWindow(size * SECOND, slide * SECOND)
    views_df = create_events_df(spark, SCHEMA, rows)
    exploded_rows = [
        (end, item, user)
        for item, user, ts in rows
        for end in reference_window_ends(ts, size, slide)
    ]
    view_counts = Counter(row[:2] for row in exploded_rows)
    user_counts = Counter(row[:2] for row in set(exploded_rows))

    spans_df = count_spans(views_df, ["item_id"], window)
    user_spans_df = distinct_spans(views_df, ["item_id"], "user_id", window)
    assert_same_rows(
        sum_per_window(spans_df, ["item_id"], window),
        [(*key, total) for key, total in view_counts.items()],
    )
    assert_same_rows(
        sum_per_window(user_spans_df, ["item_id"], window),
        [(*key, total) for key, total in user_counts.items()],
    )
    assert_same_rows(
        top_n_per_window(spans_df, "item_id", window, 3),
        reference_top_n(view_counts, 3),
    )


def test_totals_match_builtin_window_aggregation(spark):
    views_df = create_events_df(spark, SCHEMA, generate_random_views())
    window = SlidingWindow(60 * SECOND, 5 * SECOND)
    expected_df = (
        views_df.groupBy(F.window("ts", "60 seconds", "5 seconds"))
        .count()
        .select("window.end", "count")
    )
    assert_same_rows(
        sum_per_window(count_spans(views_df, [], window), [], window), expected_df
    )


def test_pruning_drops_long_tail_items(spark):
    frequent_views = [(item, 1, ts) for item in (1, 2) for ts in range(-200, 400)]
    window = SlidingWindow(100 * SECOND, SECOND)
    spans_df = count_spans(
        create_events_df(
            spark, SCHEMA, frequent_views + [(ts, 1, ts) for ts in range(3, 200)]
        ),
        ["item_id"],
        window,
    )
    assert_same_rows(
        prune_top_n_candidates(spans_df, "item_id", window, 2)
        .select("item_id")
        .distinct(),
        [(1,), (2,)],
    )


@pytest.mark.parametrize("is_spread", [False, True])
def test_pruning_handles_null_keys_ties_duplicates_and_negative_counts(
    spark, is_spread
):
    def get_candidates(rows: list[tuple]):
        spans_df = spread(
            create_df(
                spark, "item_id bigint, first bigint, last bigint, cnt bigint", rows
            ),
            "item_id",
        )
        return prune_top_n_candidates(
            spans_df,
            "item_id",
            SlidingWindow(4 * SECOND, SECOND),
            2,
            is_spread=is_spread,
        )

    rows_meeting_threshold = [
        (None, 0, 1, 5),
        (1, 0, 1, 2),
        (1, 0, 1, 2),
        (2, 1, 1, 4),
        (3, 0, 1, 9),
        (3, 0, 0, -8),
    ]
    rows_without_threshold = [
        (4, 2, 3, 1),
        (5, 2, 3, 1),
        (6, 3, 3, 1),
        (7, -2, -1, 7),
        (8, -1, -1, 1),
    ]
    prunable_rows = [(4, 0, 1, 3), (5, 0, 1, None), (6, 1, 0, 9), (7, 2, 3, 0)]
    assert_same_rows(
        get_candidates(rows_meeting_threshold + rows_without_threshold + prunable_rows),
        rows_meeting_threshold + rows_without_threshold,
    )
    assert_same_rows(get_candidates([]), [])


def test_pruning_preserves_top_n_for_metric_with_negative_contributions(spark):
    rows, gains = generate_random_views(), Counter()
    for item, _, ts in rows:
        gains.update((end, item) for end in reference_window_ends(ts, 60, 2))
        gains.subtract((end + 60, item) for end in reference_window_ends(ts, 60, 2))
    views_df = create_events_df(spark, SCHEMA, rows).withColumn("behavior", F.lit("pv"))
    rising_df = rising_items(views_df, size=60 * SECOND, slide=2 * SECOND, n=2)
    assert_same_rows(
        rising_df.select("window_end", "item_id", "gain", "rank"),
        reference_top_n(gains, 2),
    )


def test_applying_changelog_reproduces_new_ranking(spark):
    old_df = create_df(spark, "key string, rank int", [("a", 1), (None, 2), ("c", 3)])
    new_df = create_df(spark, "key string, rank int", [("c", 1), (None, 2)])
    changelog_df = compute_changelog(old_df, new_df)
    assert_same_rows(changelog_df, [(False, "a", 1), (False, "c", 3), (True, "c", 1)])
    assert_same_rows(
        apply_changelog(compute_changelog(old_df.limit(0), old_df).union(changelog_df)),
        new_df,
    )


def test_sliding_window_rejects_zero_slide():
    with pytest.raises(ValueError, match="positive"):
        SlidingWindow(SECOND, ZERO)
