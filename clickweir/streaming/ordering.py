"""Helpers for streaming jobs that depend on event order, which for text input is line order.

Spark's stateful operators cannot see that order and would send all events of a hot key to one task. These jobs
instead assign sequence numbers to each micro-batch, apply the batch operators to the completed event-time range,
and carry the few pending rows over to the next batch. The watermark follows Spark's rule: the maximum event time
of the slowest feed, minus the out-of-order tolerance ``disorder``.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.functions.times import MICROSECOND, to_micros
from clickweir.operators.arrival import with_watermark
from clickweir.operators.frames import union_all_by_name
from clickweir.sources.lines import DEFAULT_FEED, get_feed_column
from clickweir.streaming.run import (
    BEFORE_TIME,
    END_OF_TIME,
    LiveRun,
    MicroBatch,
    BatchHandler,
)


def process_arrivals(
    run: LiveRun,
    events: DataFrame,
    handler: BatchHandler,
    *,
    disorder: timedelta,
    feeds: Sequence[str] = (DEFAULT_FEED,),
) -> None:
    """Call ``handler`` with all rows of each micro-batch, valid or not, after setting ``seq`` and the batch watermarks.

    With multiple inputs, each event's ``feed`` column must name one of ``feeds``.
    """

    def compute_watermark(max_micros_by_feed: Mapping[str, int]) -> timedelta:
        return min(max_micros_by_feed.values()) * MICROSECOND - disorder

    def process_batch(batch: MicroBatch) -> None:
        df = batch.cache(batch.rows)
        max_micros_by_feed = batch.notes.setdefault(
            "latest", dict.fromkeys(feeds, to_micros(BEFORE_TIME))
        )
        batch.previous_watermark = compute_watermark(max_micros_by_feed)
        event_time_columns = (
            F.when(F.col("is_end"), to_micros(END_OF_TIME)).when(
                get_feed_column(df) == feed, F.unix_micros("ts")
            )
            for feed in feeds
        )
        for feed, batch_max_micros in zip(
            feeds, df.select(*map(F.max, event_time_columns)).first(), strict=True
        ):
            if batch_max_micros is not None:
                max_micros_by_feed[feed] = max(
                    max_micros_by_feed[feed], batch_max_micros
                )
        batch.watermark = compute_watermark(max_micros_by_feed)
        batch.rows = batch.numbered(df.filter(F.col("is_end").isNull()).drop("is_end"))
        handler(batch)

    run.drive(union_all_by_name(events, run.end_of_input()), process_batch)


def process_watermarked_events(
    run: LiveRun, events: DataFrame, handler: BatchHandler, *, disorder: timedelta
) -> None:
    """Call ``handler`` with valid events as they arrive, each with its watermark at arrival in ``watermark_ts``.

    That watermark depends only on the rows preceding the event, so it is independent of batch boundaries.
    Files must arrive in ``seq`` order.
    """

    def process_batch(batch: MicroBatch) -> None:
        batch.rows = batch.usable(
            batch.cache(with_watermark(batch.rows, disorder, at_least=batch.since))
        )
        handler(batch)

    process_arrivals(run, events, process_batch, disorder=disorder)


def process_ordered_events(
    run: LiveRun,
    events: DataFrame,
    handler: BatchHandler,
    *,
    fields: Sequence[str],
    disorder: timedelta,
    feeds: Sequence[str] = (DEFAULT_FEED,),
) -> None:
    """Buffer valid events until the watermark passes them, then give ``handler`` their ``seq``, ``ts`` and ``fields``."""

    def process_batch(batch: MicroBatch) -> None:
        new_events = batch.usable(batch.rows, is_late=F.col("ts") < batch.since)
        buffered_events = batch.with_carried(
            "held", new_events.select("seq", "ts", *fields)
        )
        is_ready = F.col("ts") < batch.until
        if batch.watermark > batch.previous_watermark:
            batch.rows = buffered_events.filter(is_ready)
            handler(batch)
        batch.carry("held", buffered_events.filter(~is_ready))

    process_arrivals(run, events, process_batch, disorder=disorder, feeds=feeds)
