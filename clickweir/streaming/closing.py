"""Windowed streaming aggregation: per-pane counts stay in Spark's state store until the watermark passes the pane.

A watermarked aggregation in append mode emits the completed panes in each micro-batch. A job then applies the
batch operators to the windows that have closed, and carries the open windows over to the next micro-batch.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.functions.times import (
    ZERO,
    timestamp_literal,
    to_interval_string,
    period_end,
    period_start,
)
from clickweir.operators.frames import union_all_by_name
from clickweir.operators.windows import (
    SlidingWindow,
    clip_spans_ending_after,
    clip_spans_ending_by,
)
from clickweir.streaming.run import END_OF_TIME, LiveRun, MicroBatch, BatchHandler


def clamp_event_time(ts: Column | str) -> Column:
    """Clamp the event time to the Unix epoch for lateness checks, because watermarks start in 1970."""
    return F.greatest(ts, timestamp_literal(ZERO))


def last_window_end(windows: SlidingWindow) -> Column:
    """Return the end of a row's last window. Once the watermark reaches it, the row is too late for all its windows."""
    return windows.end(windows.last_started_by(clamp_event_time("ts")))


def apply_watermark(
    run: LiveRun, events: DataFrame, disorder: timedelta, time: Column | None = None
) -> DataFrame:
    """Return the valid ``events`` with a watermark on ``clock``. Invalid events with a timestamp also advance it.

    The end of input is a sentinel row with a far-future timestamp that advances the watermark past all events.
    """
    timestamped_df = events.filter(F.col("ts").isNotNull()).withColumn(
        "clock", clamp_event_time("ts") if time is None else time
    )
    sentinel_df = run.end_of_input().select(
        timestamp_literal(END_OF_TIME).alias("clock")
    )
    # The predicate must reference the clock column, or Spark would push it down below the watermark.
    is_valid = F.col("clock") < F.when(
        F.col("reason").isNull(), timestamp_literal(END_OF_TIME)
    )
    return (
        union_all_by_name(timestamped_df, sentinel_df)
        .withWatermark("clock", to_interval_string(disorder))
        .filter(is_valid)
        .drop("reason")
    )


def aggregate_panes(
    events: DataFrame,
    keys: Sequence[str],
    pane: timedelta,
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate events with a ``clock`` column into the pane start ``ts``, the keys, ``cnt`` and any ``measures``."""
    # The end-of-input sentinel has null keys. Make them nullable up front, or the state schema changes when it arrives.
    nullable_keys = (
        F.when(F.col("ts").isNotNull(), F.col(key)).alias(key) for key in keys
    )
    return (
        events.groupBy(
            F.window("clock", to_interval_string(pane)),
            period_start("ts", pane).alias("ts"),
            *nullable_keys,
        )
        .agg(F.count("*").alias("cnt"), *measures)
        .drop("window")
    )


def process_closed_panes(
    run: LiveRun,
    events: DataFrame,
    handler: BatchHandler,
    *,
    keys: Sequence[str],
    pane: timedelta,
    disorder: timedelta,
) -> None:
    """Pass each ``aggregate_panes`` row to ``handler`` once, when its pane closes. Events for a closed pane are late.

    The rows are not always cached, so ``handler`` must consume them in a single write.
    """

    def has_closed_panes(batch: MicroBatch) -> bool:
        return batch.watermark // pane > batch.previous_watermark // pane

    def process_batch(batch: MicroBatch, bypassed_df: DataFrame) -> None:
        batch.usable(bypassed_df, is_late=F.lit(True))
        if has_closed_panes(batch):
            handler(batch)

    def process_idle_batch(batch: MicroBatch) -> None:
        if has_closed_panes(batch):
            handler(batch)
        else:
            # Trigger an action, because Spark only commits its state if the batch is executed.
            batch.rows.count()

    def aggregate(stream: DataFrame) -> DataFrame:
        return aggregate_panes(apply_watermark(run, stream, disorder), keys, pane)

    pane_end = period_end(clamp_event_time("ts"), pane)
    run.execute_stateful(
        events,
        aggregate,
        process_batch,
        bypass_from=pane_end,
        when_idle=process_idle_batch,
    )


def process_closed_windows(
    run: LiveRun,
    events: DataFrame,
    handler: BatchHandler,
    *,
    keys: Sequence[str],
    windows: SlidingWindow,
    disorder: timedelta,
    measures: Sequence[Column] = (),
) -> None:
    """Pass the ``aggregate_panes`` rows to ``handler`` as spans over the newly closed windows.

    A late event whose pane has been evicted from the state store is still counted in its remaining open windows.
    """

    def process_batch(batch: MicroBatch, bypassed_df: DataFrame) -> None:
        late_events = batch.usable(
            bypassed_df, is_late=last_window_end(windows) <= batch.since
        )
        late_panes = aggregate_panes(
            late_events.withColumn("clock", clamp_event_time("ts")),
            keys,
            windows.pane,
            measures,
        )
        close_windows(
            batch,
            to_window_spans(batch.rows.unionByName(late_panes), windows),
            windows,
            handler,
        )

    def aggregate(stream: DataFrame) -> DataFrame:
        return aggregate_panes(
            apply_watermark(run, stream, disorder), keys, windows.pane, measures
        )

    run.execute_stateful(
        events,
        aggregate,
        process_batch,
        bypass_from=period_end(clamp_event_time("ts"), windows.pane),
    )


def to_window_spans(df: DataFrame, windows: SlidingWindow) -> DataFrame:
    """Replace each row's ``ts`` with the span of windows that contain it."""
    return df.select("*", *windows.span("ts")).drop("ts")


def close_windows(
    batch: MicroBatch,
    new_spans: DataFrame,
    windows: SlidingWindow,
    handler: BatchHandler,
) -> None:
    """Pass new and buffered spans to ``handler``, clipped to the windows this batch closes, and buffer the rest."""
    has_closed_windows = windows.ended_by(batch.watermark) > windows.ended_by(
        batch.previous_watermark
    )
    spans = clip_spans_ending_after(
        batch.with_carried("spans", new_spans), windows, batch.since
    )
    if has_closed_windows:
        batch.rows = clip_spans_ending_by(spans, windows, batch.until)
        handler(batch)
    if has_closed_windows or not new_spans.isEmpty():
        batch.carry("spans", clip_spans_ending_after(spans, windows, batch.until))
