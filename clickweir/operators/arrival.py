"""Reconstruct the event-time progress a streaming job would have observed as each row arrived."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.functions.times import shift_timestamp
from clickweir.operators.timeline import Timeline, max_before


def with_latest_seen(events: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``latest_seen``: the maximum ``ts`` per key among rows with a lower ``seq``, or null if there are none."""
    return (
        Timeline.of(events, keys, ["seq"])
        .scan(latest_seen=max_before(F.col("ts")))
        .rows
    )


def with_watermark(
    events: DataFrame, delay: timedelta, at_least: Column | None = None
) -> DataFrame:
    """Add ``watermark_ts``: the maximum event time of earlier arrivals minus ``delay``, null for the first event.

    ``at_least`` is an optional lower bound: the watermark carried over from events that arrived before this batch.
    """
    batch_watermark = shift_timestamp("latest_seen", -delay)
    watermark = (
        batch_watermark if at_least is None else F.greatest(batch_watermark, at_least)
    )
    return (
        with_latest_seen(events)
        .withColumn("watermark_ts", watermark)
        .drop("latest_seen")
    )
