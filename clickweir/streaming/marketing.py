"""Streaming counts of app marketing events."""

from datetime import timedelta

from clickweir.functions.times import HOUR, SECOND, ZERO
from clickweir.operators.windows import SlidingWindow, sum_per_window, with_window_start
from clickweir.plans.marketing import (
    CHANNEL_KEYS,
    INSTALL,
    UNINSTALL,
    with_total_labels,
    is_other_behavior,
)
from clickweir.sources.logs import MARKETING
from clickweir.streaming.closing import process_closed_windows
from clickweir.streaming.run import LiveRun, MicroBatch, flag_invalid_rows


def marketing_by_channel_stream(
    run: LiveRun,
    marketing: str,
    *,
    size: timedelta = HOUR,
    slide: timedelta = 5 * SECOND,
    exclude: str = UNINSTALL,
    disorder: timedelta = ZERO,
) -> None:
    """Write event counts per channel and behavior to ``counts`` as each sliding window closes."""
    events = flag_invalid_rows(
        run.read(MARKETING, marketing), "ts", only=is_other_behavior(exclude)
    )
    windows = SlidingWindow(size, slide)

    def write_counts(batch: MicroBatch) -> None:
        totals = sum_per_window(batch.rows, CHANNEL_KEYS, windows)
        batch.append("counts", with_window_start(totals, windows))

    process_closed_windows(
        run, events, write_counts, keys=CHANNEL_KEYS, windows=windows, disorder=disorder
    )


def marketing_total_stream(
    run: LiveRun,
    marketing: str,
    *,
    size: timedelta = HOUR,
    slide: timedelta = 5 * SECOND,
    exclude: str = INSTALL,
    disorder: timedelta = ZERO,
) -> None:
    """Write the total event count across all channels to ``counts`` as each sliding window closes."""
    events = flag_invalid_rows(
        run.read(MARKETING, marketing), "ts", only=is_other_behavior(exclude)
    )
    windows = SlidingWindow(size, slide)

    def write_counts(batch: MicroBatch) -> None:
        totals = sum_per_window(batch.rows, [], windows)
        batch.append("counts", with_window_start(with_total_labels(totals), windows))

    process_closed_windows(
        run, events, write_counts, keys=[], windows=windows, disorder=disorder
    )
