"""Streaming page leaderboards, published when a window closes and revised for late requests.

Whether a request is late depends only on the requests that arrived before it. Spark's own watermark advances
only between batches, so these jobs compute it per row and carry the maximum event time across batches.
Files must arrive in ``seq`` order; batch boundaries do not affect the rankings.
"""

from datetime import timedelta

from pyspark.sql import functions as F

from clickweir.functions.times import MINUTE, SECOND, shift_timestamp
from clickweir.operators.ranking import top_n_per_window
from clickweir.operators.windows import (
    SlidingWindow,
    clip_spans_ending_after,
    clip_spans_ending_by,
)
from clickweir.plans import pages
from clickweir.sources.logs import ACCESS, REQUEST_FIELD_POSITIONS
from clickweir.sources.tables import MergeSpec
from clickweir.streaming.ordering import process_watermarked_events
from clickweir.streaming.run import LiveRun, MicroBatch, BatchHandler


def hot_pages_stream(
    run: LiveRun,
    requests: str,
    *,
    size: timedelta = 10 * MINUTE,
    slide: timedelta = 5 * SECOND,
    n: int = 5,
    delay: timedelta = SECOND,
    lateness: timedelta = MINUTE,
) -> None:
    """Upsert each closed window's most requested URLs into ``ranking``, and as text into ``leaderboards``.

    Requests arriving up to ``lateness`` after a window's end update its rows. Requests too late for all of their
    windows go to ``late_requests``.
    """
    windows = SlidingWindow(size, slide)

    def upsert_ranking(batch: MicroBatch) -> None:
        # A revision never shortens a ranking, so upserting by rank leaves no stale rows.
        ranking = batch.cache(top_n_per_window(batch.rows, "url", windows, n))
        batch.upsert("ranking", ranking, MergeSpec(["window_end", "rank"]))
        batch.upsert(
            "leaderboards",
            pages.format_page_leaderboards(ranking),
            MergeSpec(["window_end"]),
        )

    _process_updated_windows(run, requests, upsert_ranking, windows, delay, lateness)


def hot_pages_live_updates(
    run: LiveRun,
    requests: str,
    *,
    size: timedelta = 10 * MINUTE,
    slide: timedelta = 5 * SECOND,
    n: int = 5,
    delay: timedelta = SECOND,
    lateness: timedelta = MINUTE,
) -> None:
    """Append a window's full ranking to ``updates`` when it closes and whenever late requests change it.

    ``as_of`` is the window end for the initial ranking and the watermark for a revision. A dashboard should show
    the rows with the greatest ``as_of``, breaking ties by ``is_revision`` and then ``push``.
    """
    windows = SlidingWindow(size, slide)

    def write_updates(batch: MicroBatch) -> None:
        span_dfs = pages.get_on_time_spans(
            batch.rows, windows
        ), pages.get_late_update_spans(batch.rows, windows)
        is_revision = F.col("as_of").isNotNull()
        is_newly_closed = F.col("window_end") > batch.since
        updates = (
            pages.build_leaderboard_history(*span_dfs, windows, n)
            .filter(is_revision | is_newly_closed)
            .withColumns(
                {"is_revision": is_revision, "push": F.lit(batch.id).cast("long")}
            )
            .withColumn("as_of", F.coalesce("as_of", "window_end"))
        )
        batch.append("updates", updates)

    _process_updated_windows(run, requests, write_updates, windows, delay, lateness)


def _process_updated_windows(
    run: LiveRun,
    path: str,
    handler: BatchHandler,
    windows: SlidingWindow,
    delay: timedelta,
    lateness: timedelta,
) -> None:
    """Call ``handler`` with the ``count_accepted_spans`` rows of the closed windows that a batch may have changed."""

    def process_batch(batch: MicroBatch) -> None:
        watermarked = batch.rows.select("seq", *REQUEST_FIELD_POSITIONS, "watermark_ts")
        batch.append(
            "late_requests", pages.filter_late_requests(watermarked, windows, lateness)
        )

        spans = batch.cache(
            batch.with_carried(
                "spans", pages.count_accepted_spans(watermarked, windows, lateness)
            )
        )
        batch.rows = clip_spans_ending_by(spans, windows, batch.until)
        handler(batch)
        unexpired_spans = clip_spans_ending_after(
            spans, windows, shift_timestamp(batch.until, -lateness)
        )
        batch.carry(
            "spans",
            unexpired_spans.withColumn("revised_at", F.lit(None).cast("timestamp")),
        )

    process_watermarked_events(
        run, run.read(ACCESS, path), process_batch, disorder=delay
    )
