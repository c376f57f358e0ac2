"""Streaming jobs on individual shopper events."""

from datetime import timedelta

from pyspark.sql import functions as F

from clickweir.functions.times import HOUR, MILLISECOND, MINUTE, SECOND, ZERO
from clickweir.operators.windows import SlidingWindow, clip_spans_ending_after
from clickweir.plans.events import BUY, CART, is_behavior
from clickweir.plans.shoppers import (
    USER_ITEM_KEYS,
    compute_cart_conversion,
    format_cart_reminders,
    find_abandoned_carts,
)
from clickweir.sources.logs import BEHAVIOR
from clickweir.streaming.closing import (
    close_windows,
    process_closed_panes,
    to_window_spans,
)
from clickweir.streaming.ordering import (
    process_ordered_events,
    process_watermarked_events,
)
from clickweir.streaming.run import LiveRun, MicroBatch, flag_invalid_rows


def abandoned_carts_stream(
    run: LiveRun,
    behavior: str,
    *,
    within: timedelta = 15 * MINUTE,
    disorder: timedelta = 3 * SECOND
) -> None:
    """Write a row to ``reminders`` for each cart event whose deadline passes without a purchase of the item."""
    columns = [*USER_ITEM_KEYS, "behavior"]
    events = flag_invalid_rows(
        run.read(BEHAVIOR, behavior), *columns, "ts", only=is_behavior(CART, BUY)
    )

    def write_reminders(batch: MicroBatch) -> None:
        carts = batch.cache(
            find_abandoned_carts(batch.with_carried("carts", batch.rows), within)
        )
        is_expired = F.col("deadline") <= batch.until
        batch.append("reminders", format_cart_reminders(carts.filter(is_expired)))
        batch.carry("carts", carts.filter(~is_expired))

    process_ordered_events(
        run, events, write_reminders, fields=columns, disorder=disorder
    )


def cart_conversion_stream(
    run: LiveRun,
    behavior: str,
    *,
    size: timedelta = HOUR,
    slide: timedelta = 5 * MINUTE,
    disorder: timedelta = ZERO
) -> None:
    """Write the share of cart users who also purchased, per category, to ``conversion`` as each window closes.

    Every row advances the watermark, which trails event time by ``disorder``. A cart or purchase event counts toward
    those of its windows that are still open when it arrives, and goes to ``late_actions`` if all are closed.
    """
    columns = ["category_id", "user_id", "behavior"]
    windows = SlidingWindow(size, slide)
    events = flag_invalid_rows(
        run.read(BEHAVIOR, behavior), *columns, "ts", only=is_behavior(CART, BUY)
    )

    def write_conversion(batch: MicroBatch) -> None:
        batch.append("conversion", compute_cart_conversion(batch.rows, windows))

    def process_batch(batch: MicroBatch) -> None:
        watermark = F.col("watermark_ts")
        late_events = batch.rows.filter(
            windows.end(windows.last_started_by("ts")) <= watermark
        )
        batch.append(
            "late_actions", late_events.select("seq", *BEHAVIOR.fields, "ts", watermark)
        )
        spans = clip_spans_ending_after(
            to_window_spans(batch.rows, windows), windows, watermark
        )
        close_windows(
            batch,
            spans.select(*columns, "first", "last").distinct(),
            windows,
            write_conversion,
        )

    process_watermarked_events(run, events, process_batch, disorder=disorder)


def behavior_dedup_stream(
    run: LiveRun, behavior: str, *, disorder: timedelta = 3 * SECOND
) -> None:
    """Deduplicate resent events and write each one to ``events`` once.

    Uses an aggregation which, unlike ``dropDuplicates``, also removes duplicates before the shuffle.
    """

    def write_events(batch: MicroBatch) -> None:
        batch.append("events", batch.rows.select(*BEHAVIOR.fields, "ts"))

    events = flag_invalid_rows(run.read(BEHAVIOR, behavior), "ts")
    process_closed_panes(
        run,
        events,
        write_events,
        keys=list(BEHAVIOR.fields),
        pane=MILLISECOND,
        disorder=disorder,
    )
