"""Sliding-window aggregations whose cost does not grow with the number of windows per event.

Windows are numbered by start time, so each event belongs to one *span* of consecutive window numbers,
``first`` to ``last``. Events with the same key and span are pre-aggregated before the shuffle. Each span
then emits a positive delta at its start and a negative delta after its end, and a running sum yields
every window's total. By contrast, Spark's ``window()`` would copy each event 720 times for a one-hour
window with a five-second slide.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweir.functions.times import (
    MICROSECOND,
    ZERO,
    floor_div,
    to_micros,
    period_index,
    shift_timestamp,
)
from clickweir.session import spread

# Up to this many windows per event, exploding the spans is cheaper than sorting their boundaries.
MAX_EXPLODE_WINDOWS = 4
WINDOW_SIZES_PER_BLOCK = 4


@dataclass(frozen=True)
class SlidingWindow:
    """Epoch-aligned windows ``[start, start + size)`` that start every ``slide``."""

    size: timedelta
    slide: timedelta

    def __post_init__(self):
        if self.size <= ZERO or self.slide <= ZERO:
            raise ValueError("a window's size and slide must be positive")

    @property
    def overlap(self) -> int:
        """The maximum number of windows that contain a single event."""
        return -(-self.size // self.slide)

    @property
    def pane(self) -> timedelta:
        """The longest tumbling period that is never split by a window boundary."""
        return math.gcd(to_micros(self.size), to_micros(self.slide)) * MICROSECOND

    def ended_by(self, since_epoch: timedelta) -> int:
        """Return the number of the last window that ends at or before the given time."""
        return (since_epoch - self.size) // self.slide

    def first_ending_after(self, ts: Column | str) -> Column:
        return period_index(shift_timestamp(ts, -self.size), self.slide) + 1

    def last_started_by(self, ts: Column | str) -> Column:
        return period_index(ts, self.slide)

    def end(self, window_number: Column) -> Column:
        return F.timestamp_micros(
            window_number * to_micros(self.slide) + to_micros(self.size)
        )

    def span(self, ts: Column | str) -> tuple[Column, Column]:
        """Return the ``first`` and ``last`` columns: the range of window numbers that contain ``ts``."""
        return self.first_ending_after(ts).alias("first"), self.last_started_by(
            ts
        ).alias("last")


def count_spans(
    events: DataFrame, keys: Sequence[str], windows: SlidingWindow
) -> DataFrame:
    """Count events per key and span as ``cnt``."""
    return events.groupBy(*keys, *windows.span("ts")).agg(F.count("*").alias("cnt"))


def distinct_spans(
    events: DataFrame, keys: Sequence[str], distinct_col: str, windows: SlidingWindow
) -> DataFrame:
    """Return spans whose ``cnt`` sums to the exact distinct count of ``distinct_col`` per key and window.

    Each of a value's spans is trimmed to start after the previous one ends, so no window counts the value
    twice. A value has at most one span per pane, regardless of how many events it has.
    """
    spans = events.select(*keys, distinct_col, *windows.span("ts")).distinct()
    previous_last = F.lag("last").over(
        Window.partitionBy(*keys, distinct_col).orderBy("last", "first")
    )
    return (
        spans.withColumn("first", F.greatest("first", previous_last + 1))
        .groupBy(*keys, "first", "last")
        .agg(F.count("*").alias("cnt"))
    )


def clip_spans_ending_after(
    spans: DataFrame, windows: SlidingWindow, ts: Column
) -> DataFrame:
    """Clip spans to the windows that end after ``ts``. A null ``ts`` applies no clipping."""
    return _drop_empty_spans(
        spans.withColumn("first", F.greatest("first", windows.first_ending_after(ts)))
    )


def clip_spans_ending_by(
    spans: DataFrame, windows: SlidingWindow, ts: Column
) -> DataFrame:
    """Clip spans to the windows that end at or before ``ts``. A null ``ts`` applies no clipping."""
    return _drop_empty_spans(
        spans.withColumn("last", F.least("last", windows.first_ending_after(ts) - 1))
    )


def explode_windows(spans: DataFrame, windows: SlidingWindow) -> DataFrame:
    """Explode each span into one row per window, replacing ``first`` and ``last`` with ``window_end``."""
    exploded = _drop_empty_spans(spans).withColumn(
        "_number", F.explode(F.sequence("first", "last"))
    )
    return exploded.withColumn("window_end", windows.end(F.col("_number"))).drop(
        "first", "last", "_number"
    )


def split_into_blocks(spans: DataFrame, block_size: int) -> DataFrame:
    """Split spans every ``block_size`` windows so that each ``block`` can be processed independently."""
    block_ids = F.sequence(
        floor_div(F.col("first"), block_size), floor_div(F.col("last"), block_size)
    )
    block_start = F.col("block") * block_size
    return (
        _drop_empty_spans(spans)
        .withColumn("block", F.explode(block_ids))
        .withColumns(
            {
                "first": F.greatest("first", block_start),
                "last": F.least("last", block_start + block_size - 1),
            }
        )
    )


def sum_per_window(
    spans: DataFrame,
    keys: Sequence[str],
    windows: SlidingWindow,
    measures: Sequence[str] = ("cnt",),
) -> DataFrame:
    """Sum ``measures`` by ``window_end`` and key, for every window and key covered by at least one span."""
    if windows.overlap <= MAX_EXPLODE_WINDOWS:
        sums = [F.sum(name).alias(name) for name in measures]
        return explode_windows(spans, windows).groupBy("window_end", *keys).agg(*sums)

    def build_delta(window_number: Column, sign: int) -> Column:
        signed_measures = ((F.col(name) * sign).alias(name) for name in measures)
        return F.struct(
            window_number.alias("first"), F.lit(sign).alias("spans"), *signed_measures
        )

    deltas = (
        split_into_blocks(spans, WINDOW_SIZES_PER_BLOCK * windows.overlap)
        .transform(spread, *keys, "block")
        .select(
            *keys,
            "block",
            F.inline(
                F.array(
                    build_delta(F.col("first"), 1), build_delta(F.col("last") + 1, -1)
                )
            ),
        )
    )
    block_spec = Window.partitionBy(*keys, "block").orderBy("first")
    cumulative_spec = block_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = deltas.select(
        *keys,
        "first",
        (F.lead("first").over(block_spec) - 1).alias("last"),
        *(
            F.sum(name).over(cumulative_spec).alias(name)
            for name in ("spans", *measures)
        ),
    )
    return explode_windows(running_totals.filter(F.col("spans") > 0), windows).select(
        "window_end", *keys, *measures
    )


def with_window_start(totals: DataFrame, windows: SlidingWindow) -> DataFrame:
    """Prepend a ``window_start`` column derived from ``window_end``."""
    return totals.select(
        shift_timestamp("window_end", -windows.size).alias("window_start"), "*"
    )


def _drop_empty_spans(spans: DataFrame) -> DataFrame:
    return spans.filter(F.col("first") <= F.col("last"))
