"""Web traffic analytics: top pages, the effect of late requests, and navigation between pages."""

import math
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweir.functions.reports import PAGE_LINE_TEMPLATE, format_leaderboard
from clickweir.functions.times import (
    HOUR,
    MICROSECOND,
    MINUTE,
    SECOND,
    period_end,
    seconds_between,
    shift_timestamp,
    utc_day,
)
from clickweir.operators.arrival import with_watermark
from clickweir.operators.graphs import page_rank
from clickweir.operators.paths import frequent_paths
from clickweir.operators.ranking import top_n, top_n_per_window
from clickweir.operators.sequences import find_consecutive_pairs
from clickweir.operators.timeline import (
    Timeline,
    count_before,
    last_before,
    first_after,
)
from clickweir.operators.windows import (
    SlidingWindow,
    count_spans,
    split_into_blocks,
    explode_windows,
    clip_spans_ending_after,
    clip_spans_ending_by,
    sum_per_window,
)
from clickweir.session import materialize

# The error of a frequent-items sketch with k counters is bounded by roughly this factor times rows / k.
SKETCH_ERROR_FACTOR = 3.5


def hot_pages(
    requests: DataFrame,
    *,
    size: timedelta = 10 * MINUTE,
    slide: timedelta = 5 * SECOND,
    n: int = 5,
) -> DataFrame:
    """Return the ``n`` most requested URLs per sliding window, including all late requests."""
    windows = SlidingWindow(size, slide)
    return top_n_per_window(count_spans(requests, ["url"], windows), "url", windows, n)


def format_page_leaderboards(ranking: DataFrame) -> DataFrame:
    """Format each window's ranking as a text report."""
    return ranking.groupBy("window_end").agg(
        format_leaderboard("url", PAGE_LINE_TEMPLATE).alias("report")
    )


def filter_late_requests(
    watermarked: DataFrame, windows: SlidingWindow, lateness: timedelta
) -> DataFrame:
    """Return the requests that arrived after the allowed ``lateness`` of their last window had expired."""
    return watermarked.filter(
        shift_timestamp(windows.end(windows.last_started_by("ts")), lateness)
        <= F.col("watermark_ts")
    )


def count_accepted_spans(
    watermarked: DataFrame, windows: SlidingWindow, lateness: timedelta
) -> DataFrame:
    """Count requests per URL and span of windows that were still within the allowed ``lateness`` on arrival.

    ``revised_at`` is the watermark on arrival if it had already closed one of those windows, and null otherwise.
    """
    watermark = F.col("watermark_ts")
    spans = clip_spans_ending_after(
        watermarked.select("url", watermark, *windows.span("ts")),
        windows,
        shift_timestamp(watermark, -lateness),
    )
    revised_at = F.when(windows.end(F.col("first")) <= watermark, watermark).alias(
        "revised_at"
    )
    return spans.groupBy("url", "first", "last", revised_at).agg(
        F.count("*").alias("cnt")
    )


def get_on_time_spans(accepted_spans: DataFrame, windows: SlidingWindow) -> DataFrame:
    """Clip the spans from ``count_accepted_spans`` to the windows that were still open on arrival."""
    return clip_spans_ending_after(accepted_spans, windows, F.col("revised_at"))


def get_late_update_spans(
    accepted_spans: DataFrame, windows: SlidingWindow
) -> DataFrame:
    """Clip the spans from ``count_accepted_spans`` to the windows that had already been emitted on arrival."""
    return clip_spans_ending_by(
        accepted_spans.filter(F.col("revised_at").isNotNull()),
        windows,
        F.col("revised_at"),
    )


def late_page_requests(
    requests: DataFrame,
    *,
    size: timedelta = 10 * MINUTE,
    slide: timedelta = 5 * SECOND,
    delay: timedelta = SECOND,
    lateness: timedelta = MINUTE,
) -> DataFrame:
    """Return the requests that arrived too late for every window of the streaming page ranking, for replay."""
    return filter_late_requests(
        with_watermark(materialize(requests), delay),
        SlidingWindow(size, slide),
        lateness,
    )


def hot_pages_revisions(
    requests: DataFrame,
    *,
    size: timedelta = 10 * MINUTE,
    slide: timedelta = 5 * SECOND,
    delay: timedelta = SECOND,
    lateness: timedelta = MINUTE,
) -> DataFrame:
    """Return the initial and final values of the page counts that late requests updated after they were emitted."""
    windows = SlidingWindow(size, slide)
    watermarked = with_watermark(
        materialize(requests.select("seq", "ts", "url")), delay
    )
    accepted_spans = materialize(count_accepted_spans(watermarked, windows, lateness))
    late_spans = get_late_update_spans(accepted_spans, windows).withColumn(
        "first_cnt", F.lit(0)
    )
    on_time_spans = get_on_time_spans(accepted_spans, windows).withColumn(
        "first_cnt", F.col("cnt")
    )
    nearby_spans = _filter_nearby_spans(on_time_spans, late_spans, windows)
    totals = sum_per_window(
        nearby_spans.unionByName(late_spans), ["url"], windows, ["first_cnt", "cnt"]
    )
    return totals.filter(F.col("cnt") > F.col("first_cnt")).withColumnRenamed(
        "cnt", "final_cnt"
    )


def build_leaderboard_history(
    on_time_spans: DataFrame, late_spans: DataFrame, windows: SlidingWindow, n: int
) -> DataFrame:
    """Return each distinct version of every window's ranking: ``window_end``, ``as_of``, ``url``, ``cnt`` and ``rank``.

    ``as_of`` is null for the initial ranking from ``on_time_spans``; otherwise it is the watermark at which
    ``late_spans`` changed the ranking. Counts only increase, so each new top ``n`` can be derived from the
    previous one and the ``n`` largest updated counts. Each window therefore aggregates at most ``n`` rows
    per watermark value within the allowed lateness.
    """
    null_as_of = F.lit(None).cast("timestamp").alias("as_of")
    initial_rankings = top_n_per_window(on_time_spans, "url", windows, n).select(
        "window_end", null_as_of, "url", "cnt"
    )
    base_counts = sum_per_window(
        _filter_nearby_spans(on_time_spans, late_spans, windows), ["url"], windows
    ).select("*", null_as_of)
    increments = explode_windows(late_spans, windows).withColumnRenamed(
        "revised_at", "as_of"
    )
    running_total_spec = Window.partitionBy("window_end", "url").orderBy("as_of")
    updated_counts = (
        base_counts.unionByName(increments)
        .withColumn("cnt", F.sum("cnt").over(running_total_spec))
        .dropna()
        .distinct()
    )
    candidates = top_n(updated_counts, ["window_end", "as_of"], "url", n).drop("rank")

    entry = F.struct((-F.col("cnt")).alias("negated"), "url")
    history_spec = Window.partitionBy("window_end").orderBy("as_of")
    cumulative_entries = F.sort_array(
        F.flatten(F.collect_list("entries").over(history_spec))
    )
    top_urls = F.slice(F.array_distinct("entries.url"), 1, n)
    top_entries = F.transform(
        top_urls, lambda url: F.col("entries")[F.array_position("entries.url", url) - 1]
    )
    leaderboards = (
        initial_rankings.unionByName(candidates)
        .groupBy("window_end", "as_of")
        .agg(F.collect_list(entry).alias("entries"))
        .withColumn("entries", cumulative_entries)
        .withColumn("board", top_entries)
        .withColumn("board_before", F.lag("board").over(history_spec))
        .filter(~F.col("board").eqNullSafe(F.col("board_before")))
    )
    return leaderboards.select(
        "window_end", "as_of", F.posexplode("board").alias("place", "entry")
    ).select(
        "window_end",
        "as_of",
        "entry.url",
        (-F.col("entry.negated")).alias("cnt"),
        (F.col("place") + 1).alias("rank"),
    )


def _filter_nearby_spans(
    spans: DataFrame, other_spans: DataFrame, windows: SlidingWindow
) -> DataFrame:
    """Return the segments of ``spans`` that share a URL and a block of windows with any of ``other_spans``."""
    join_keys = (
        split_into_blocks(other_spans, windows.overlap)
        .select("url", "block")
        .distinct()
    )
    return (
        split_into_blocks(spans, windows.overlap)
        .join(join_keys, ["url", "block"], "left_semi")
        .drop("block")
    )


def heavy_pages_approx(
    requests: DataFrame, *, size: timedelta = HOUR, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters, the URLs with at least ``share`` of a period's requests, using a fixed-size sketch.

    The estimation error is below a fifth of ``share``. Every URL that reaches ``share`` is returned, and none
    below half of it. Only one sketch per period and task is shuffled, regardless of URL cardinality.
    """
    num_counters = math.ceil(5 * SKETCH_ERROR_FACTOR / share)
    top_k = F.call_function(
        "approx_top_k", F.col("url"), F.lit(math.ceil(2 / share)), F.lit(num_counters)
    )
    return (
        requests.groupBy(period_end("ts", size).alias("window_end"))
        .agg(F.count("*").alias("hour_requests"), top_k.alias("heaviest"))
        .select(
            "window_end",
            "hour_requests",
            F.inline("heaviest").alias("url", "cnt_estimate"),
        )
        .filter(F.col("cnt_estimate") >= 0.75 * share * F.col("hour_requests"))
        .select("window_end", "url", "hour_requests", "cnt_estimate")
    )


def page_navigation_rank(
    requests: DataFrame,
    *,
    gap: timedelta = 30 * MINUTE,
    steps: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute the PageRank of URLs over page transitions: consecutive requests from one IP address within ``gap``."""
    page_views = materialize(requests.select("ip", "ts", "seq", "url"))
    edges = (
        find_consecutive_pairs(page_views, ["ip"], gap + MICROSECOND)
        .filter(F.col("first.url") != F.col("second.url"))
        .groupBy(
            F.col("first.url").alias("source"), F.col("second.url").alias("target")
        )
        .agg(F.count("*").alias("weight"))
    )
    scores = page_rank(
        page_views.select(F.col("url").alias("node")),
        materialize(edges),
        steps,
        damping,
    )
    return scores.toDF("url", "moves_in", "moves_out", "score")


def page_engagement_daily(
    requests: DataFrame, *, gap: timedelta = 30 * MINUTE
) -> DataFrame:
    """Compute entries, exits, bounces and mean dwell time per day and page.

    A visit is a session of requests from one IP address. It ends after more than ``gap`` of inactivity
    and can span midnight.
    """
    is_entry = F.col("is_entry")
    is_exit = F.col("dwell_s").isNull()
    return (
        _sessionize_requests(requests, gap)
        .groupBy(utc_day("ts").alias("request_day"), "url")
        .agg(
            F.count("*").alias("requests"),
            F.count_distinct("visit").alias("visits"),
            F.count_if(is_entry).alias("entries"),
            F.count_if(is_exit).alias("exits"),
            F.count_if(is_entry & is_exit).alias("bounces"),
            F.avg("dwell_s").alias("mean_dwell_s"),
        )
    )


def frequent_page_paths(
    requests: DataFrame,
    *,
    gap: timedelta = 30 * MINUTE,
    min_visits: int = 5,
    min_share: float = 0.001,
) -> DataFrame:
    """Find all paths of two or more pages that occur in at least ``min_visits`` visits and ``min_share`` of all visits.

    Path length is unbounded. Consecutive requests for the same page count as one step.
    """
    steps = materialize(
        _sessionize_requests(requests, gap)
        .filter("is_step")
        .select("visit", "step", "url", "is_entry")
    )
    visit_count = steps.filter("is_entry").count()
    min_support = max(min_visits, math.ceil(Fraction(str(min_share)) * visit_count))
    paths = frequent_paths(
        steps.drop("is_entry").toDF("sequence", "position", "value"), min_support
    )
    return paths.filter(F.size("path") > 1).select(
        F.array_join("path", " ").alias("path"),
        F.size("path").alias("path_length"),
        F.col("support").alias("visits"),
        (F.col("support") / max(visit_count, 1)).alias("visit_share"),
    )


def _sessionize_requests(requests: DataFrame, gap: timedelta) -> DataFrame:
    """Tag each request with its ``visit``, the seconds until the visit's next request, and its navigation step index."""
    is_entry = F.col("last").isNull() | (F.col("ts") > shift_timestamp("last.ts", gap))
    is_step = is_entry | (F.col("url") != F.col("last.url"))
    return (
        Timeline.of(materialize(requests.select("ip", "ts", "seq", "url")), ["ip"])
        .scan(last=last_before(F.struct("ts", "url")), next_ts=first_after(F.col("ts")))
        .scan(entries=count_before(is_entry), step=count_before(is_step))
        .rows.select(
            "ts",
            "url",
            F.struct(
                "ip", (F.col("entries") + is_entry.cast("int")).alias("number")
            ).alias("visit"),
            is_entry.alias("is_entry"),
            is_step.alias("is_step"),
            "step",
            F.when(
                F.col("next_ts") <= shift_timestamp("ts", gap),
                seconds_between("ts", "next_ts"),
            ).alias("dwell_s"),
        )
    )
