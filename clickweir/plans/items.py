"""Item analyses: leaderboards, trends and daily counts of views and purchases."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.functions.reports import ITEM_LINE_TEMPLATE, format_leaderboard
from clickweir.functions.times import HOUR, MINUTE, period_end, utc_day
from clickweir.operators.arrival import with_latest_seen
from clickweir.operators.cooccurrence import find_cooccurring_pairs
from clickweir.operators.joins import lookup_join
from clickweir.operators.ranking import compute_changelog, top_n, top_n_per_window
from clickweir.operators.sequences import with_session_start
from clickweir.operators.windows import (
    SlidingWindow,
    count_spans,
    distinct_spans,
    clip_spans_ending_after,
    sum_per_window,
    with_window_start,
)
from clickweir.plans.events import (
    BUY,
    VIEW,
    action_counts,
    filter_actions,
    is_behavior,
    drop_nulls,
    filter_views,
)
from clickweir.session import materialize


def hot_items(
    behavior: DataFrame,
    *,
    size: timedelta = HOUR,
    slide: timedelta = 5 * MINUTE,
    n: int = 5,
) -> DataFrame:
    """Return the ``n`` most viewed items per sliding window. Ties go to the smaller item id."""
    windows = SlidingWindow(size, slide)
    spans = count_spans(filter_views(behavior, "item_id", "ts"), ["item_id"], windows)
    return top_n_per_window(spans, "item_id", windows, n)


def format_item_leaderboards(ranking: DataFrame) -> DataFrame:
    """Format each window's ranking as one block of text."""
    return ranking.groupBy("window_end").agg(
        format_leaderboard("item_id", ITEM_LINE_TEMPLATE).alias("report")
    )


def hot_items_report(
    behavior: DataFrame,
    *,
    size: timedelta = HOUR,
    slide: timedelta = 5 * MINUTE,
    n: int = 5,
) -> DataFrame:
    """Return each window's item leaderboard as a text report for monitoring."""
    return format_item_leaderboards(hot_items(behavior, size=size, slide=slide, n=n))


def hot_items_corrections(
    behavior: DataFrame,
    *,
    size: timedelta = HOUR,
    slide: timedelta = 5 * MINUTE,
    n: int = 5,
) -> DataFrame:
    """Return the retractions and additions that correct the initially published leaderboards for late data.

    A window is considered published as soon as any row with a timestamp at or after its end arrives.
    """
    windows = SlidingWindow(size, slide)
    viewed_item = F.when(is_behavior(VIEW), F.col("item_id")).alias("item_id")
    arrivals = with_latest_seen(
        drop_nulls(behavior, "ts").select("seq", "ts", viewed_item)
    )
    spans = drop_nulls(arrivals, "item_id").select(
        "item_id", "latest_seen", *windows.span("ts")
    )
    on_time_spans = (
        clip_spans_ending_after(spans, windows, F.col("latest_seen"))
        .groupBy("item_id", "first", "last")
        .agg(F.count("*").alias("cnt"))
    )
    published_ranking = top_n_per_window(on_time_spans, "item_id", windows, n)
    return compute_changelog(
        published_ranking, hot_items(behavior, size=size, slide=slide, n=n)
    )


def hot_item_streaks(
    behavior: DataFrame,
    *,
    size: timedelta = HOUR,
    slide: timedelta = 5 * MINUTE,
    n: int = 5,
) -> DataFrame:
    """Find each item's runs of consecutive leaderboard windows, to separate sustained popularity from spikes."""
    ranking = materialize(hot_items(behavior, size=size, slide=slide, n=n))
    appearances = ranking.withColumns({"ts": F.col("window_end"), "seq": F.col("rank")})
    return (
        with_session_start(appearances, ["item_id"], slide)
        .groupBy("item_id", F.col("session_start").alias("first_window_end"))
        .agg(
            F.max("window_end").alias("last_window_end"),
            F.count("*").alias("windows"),
            F.min("rank").alias("best_rank"),
            F.max("cnt").alias("peak_cnt"),
        )
    )


def hot_items_per_category(
    behavior: DataFrame, *, size: timedelta = HOUR, n: int = 5
) -> DataFrame:
    """Return the most viewed items per category and tumbling window, with their share of the category's views."""
    group_keys = ["window_end", "category_id"]
    views = filter_views(behavior, "item_id", "category_id", "ts").withColumn(
        "window_end", period_end("ts", size)
    )
    counts = views.groupBy(*group_keys, "item_id").agg(F.count("*").alias("cnt"))
    totals = counts.groupBy(*group_keys).agg(F.sum("cnt").alias("total"))
    share = (F.col("cnt") / F.col("total")).alias("share")
    return (
        top_n(counts, group_keys, "item_id", n)
        .join(totals, group_keys)
        .select(*group_keys, "item_id", "cnt", "rank", share)
    )


def hot_items_by_visitors(
    behavior: DataFrame,
    *,
    size: timedelta = HOUR,
    slide: timedelta = 5 * MINUTE,
    n: int = 5,
) -> DataFrame:
    """Return the top items per sliding window by distinct viewers, a metric that no single user can inflate."""
    windows = SlidingWindow(size, slide)
    spans = distinct_spans(
        filter_views(behavior, "user_id", "item_id", "ts"),
        ["item_id"],
        "user_id",
        windows,
    )
    return top_n_per_window(spans, "item_id", windows, n).withColumnRenamed("cnt", "uv")


def rising_items(
    behavior: DataFrame,
    *,
    size: timedelta = HOUR,
    slide: timedelta = 5 * MINUTE,
    n: int = 5,
) -> DataFrame:
    """Return the items with the largest gain in views over the window that ends where the current one starts."""
    if size % slide:
        raise ValueError(
            "the slide must divide the size, or no window ends where another begins"
        )
    windows = SlidingWindow(size, slide)
    spans = count_spans(filter_views(behavior, "item_id", "ts"), ["item_id"], windows)
    age, cnt = F.col("age"), F.col("cnt")
    current_and_shifted_spans = spans.withColumn(
        "age", F.explode(F.array(F.lit(0), F.lit(1)))
    ).select(
        "item_id",
        (F.col("first") + age * windows.overlap).alias("first"),
        (F.col("last") + age * windows.overlap).alias("last"),
        (cnt * age).alias("previous_cnt"),
        F.when(age == 0, cnt).otherwise(-cnt).alias("gain"),
    )
    ranking = top_n_per_window(
        current_and_shifted_spans,
        "item_id",
        windows,
        n,
        by="gain",
        also=["previous_cnt"],
    )
    current_cnt = (F.col("previous_cnt") + F.col("gain")).alias("cnt")
    return ranking.select(
        "window_end", "item_id", current_cnt, "previous_cnt", "gain", "rank"
    )


def category_window_counts(
    behavior: DataFrame,
    *,
    size: timedelta = 25 * MINUTE,
    slide: timedelta = 10 * MINUTE,
) -> DataFrame:
    """Count events per category and behaviour in sliding windows of any size and slide."""
    windows = SlidingWindow(size, slide)
    keys = ["category_id", "behavior"]
    spans = count_spans(drop_nulls(behavior, "ts"), keys, windows)
    return with_window_start(sum_per_window(spans, keys, windows), windows)


def item_daily_counts(behavior: DataFrame) -> DataFrame:
    """Count views, carts, favourites and purchases per UTC day and item, with the latest event timestamp."""
    return (
        filter_actions(behavior, "item_id", "ts")
        .groupBy(utc_day("ts").alias("event_day"), "item_id")
        .agg(*action_counts(), F.max("ts").alias("last_ts"))
    )


def items_bought_together(behavior: DataFrame) -> DataFrame:
    """Find item pairs that repeatedly co-occur in baskets, where a basket is one user's purchases on one UTC day.

    ``lift`` is the ratio of observed co-occurrences to the number expected if the items were independent.
    """
    purchases = drop_nulls(
        behavior.filter(is_behavior(BUY)), "user_id", "item_id", "ts"
    )
    basket = F.struct("user_id", utc_day("ts").alias("day")).alias("basket")
    basket_items = materialize(
        purchases.select(basket, F.col("item_id").alias("item")).distinct()
    )
    basket_count = basket_items.select("basket").distinct().count()
    baskets_per_item = basket_items.groupBy("item").count()
    pairs = find_cooccurring_pairs(basket_items)
    for suffix in "ab":
        pairs = lookup_join(
            pairs,
            baskets_per_item.toDF(f"item_{suffix}", f"baskets_{suffix}"),
            [f"item_{suffix}"],
        )
    count_product = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return pairs.withColumn(
        "lift", F.col("together") * float(basket_count) / count_product
    )
