"""Pattern matching over each key's events, ordered by ``ts``, then ``seq``."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.functions.times import shift_timestamp
from clickweir.operators.frames import union_and_sum
from clickweir.operators.joins import lookup_join
from clickweir.operators.timeline import (
    Timeline,
    count_before,
    last_before,
    first_after,
)


def numbered(events: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Add a 1-based row number per key as ``output_col``."""
    scanned = Timeline.of(events, keys).scan(**{output_col: count_before()}).rows
    return scanned.withColumn(output_col, F.col(output_col) + 1)


def find_consecutive_pairs(
    events: DataFrame, keys: Sequence[str], within: timedelta
) -> DataFrame:
    """Return pairs of consecutive events less than ``within`` apart, as the structs ``first`` and ``second``."""
    event = F.struct(*(name for name in events.columns if name not in keys))
    scanned = Timeline.of(events, keys).scan(first=last_before(event)).rows
    return scanned.filter(F.col("ts") < shift_timestamp("first.ts", within)).select(
        *keys, "first", event.alias("second")
    )


def match_followed_by(
    events: DataFrame,
    keys: Sequence[str],
    is_trigger: Column,
    is_follower: Column,
    within: timedelta,
) -> DataFrame:
    """Return each ``is_trigger`` event with its ``deadline`` and ``follower``, ignoring events in between.

    ``follower`` holds the ``ts`` and ``seq`` of the next ``is_follower`` event if it occurs before the deadline,
    and is null otherwise. Multiple events may share the same follower.
    """
    triggers = (
        Timeline.of(events.filter(is_trigger | is_follower), keys)
        .scan(follower=first_after(F.when(is_follower, F.struct("ts", "seq"))))
        .rows.filter(is_trigger)
        .withColumn("deadline", shift_timestamp("ts", within))
    )
    return triggers.withColumn(
        "follower", F.when(F.col("follower.ts") < F.col("deadline"), F.col("follower"))
    )


def compute_funnel(
    events: DataFrame, group_col: str, member_col: str, stages: dict[str, Column]
) -> DataFrame:
    """Count, per group, the members who complete each of the ``stages`` and all earlier ones in order.

    Only a member's earliest completion of a stage affects the next, so each stage is reduced to that event first.
    """
    keys = [group_col, member_col]
    sort_key = F.struct("ts", "seq")
    completions, stage_counts = None, []
    for name, is_stage in stages.items():
        stage_events = events.filter(is_stage)
        if completions is not None:
            stage_events = lookup_join(stage_events, completions, keys).filter(
                sort_key > F.col("_passed_at")
            )
        completions = stage_events.groupBy(*keys).agg(
            F.min(sort_key).alias("_passed_at")
        )
        stage_counts.append(
            completions.groupBy(group_col).agg(F.count("_passed_at").alias(name))
        )
    return union_and_sum([group_col], *stage_counts)


def with_session_start(
    events: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Sessionize events per key by adding ``session_start``. A session ends after more than ``gap`` of inactivity."""
    is_new_session = F.col("_last_ts").isNull() | (
        F.col("ts") > shift_timestamp("_last_ts", gap)
    )
    return (
        Timeline.of(events, keys)
        .scan(_last_ts=last_before(F.col("ts")))
        .scan(session_start=last_before(F.when(is_new_session, F.col("ts"))))
        .rows.withColumn(
            "session_start",
            F.when(is_new_session, F.col("ts")).otherwise(F.col("session_start")),
        )
        .drop("_last_ts")
    )


def match_event_pairs(
    events: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Match events from two sides one-to-one per key, keeping only the latest unmatched event pending.

    ``events`` has a ``side`` and an inclusive ``deadline`` (null for none). The result has one row per event that
    became pending. ``successor`` is the next event if it arrived by the deadline: a match if it is from the other
    side, a replacement if it is from the same side. Events that complete a match have no row of their own.

    No sequential state is needed. In a run of events that can each match their predecessor, the
    first pairs with the second, the third with the fourth, and so on.
    """
    event = F.struct(*(name for name in events.columns if name not in keys))

    def is_within_deadline(ts: Column, deadline: Column) -> Column:
        return deadline.isNull() | (ts <= deadline)

    previous = F.col("_last")
    can_match = (
        previous.isNotNull()
        & (previous["side"] != F.col("side"))
        & is_within_deadline(F.col("ts"), previous["deadline"])
    )
    scanned = (
        Timeline.of(events, keys, order_by)
        .scan(
            _index=count_before(),
            _last=last_before(F.struct("side", "deadline")),
            successor=first_after(event),
        )
        .scan(_run_start=last_before(F.when(~can_match, F.col("_index"))))
        .rows
    )
    completes_match = can_match & ((F.col("_index") - F.col("_run_start")) % 2 == 1)
    successor = F.when(
        is_within_deadline(F.col("successor.ts"), F.col("deadline")), F.col("successor")
    )
    return scanned.filter(~completes_match).select(
        *events.columns, successor.alias("successor")
    )
