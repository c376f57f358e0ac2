"""Waits anchored at the event that opens them, such as a burst of failures or an unpaid order.

Whether an event opens a wait depends on all earlier waits, so neither windows nor sessions can express
this. Each key's events are first split into independent segments (the ``stretch`` column) wherever no wait
can be open. Nearly all segments are short and are folded sequentially. In a long segment, each event
independently computes a pointer to the event that would open the *next* wait if it opened one itself. The
actual opening events are found by traversing this pointer chain in chunks of bounded size, so even a
continuous attack on one key is processed in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.functions.times import floor_div
from clickweir.operators.timeline import (
    Timeline,
    count_before,
    max_before,
    last_before,
    first_after,
)
from clickweir.session import materialize

CHUNK_ROWS = 4096
EVENT_COLUMNS = ["ts", "seq", "side", "deadline"]


def compute_anchored_waits(
    events: DataFrame, keys: Sequence[str], chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Return one row per wait in ``events``, which must have a boolean ``side`` and an inclusive ``deadline``.

    When no wait is open, an event with a non-null deadline opens one. Until that deadline, events on the
    same side are added to the wait without extending it. The first event on the opposite side closes the
    wait and is consumed, so it cannot open another.

    Each row has the opening event's keys, ``ts``, ``seq``, ``side`` and ``deadline``; the ``size`` and
    ``last_ts`` of the events in the wait; and ``ended_ts``, the closing event's time or null if the wait expired.
    """
    is_segment_start = F.coalesce(F.col("ts") > F.col("horizon"), F.lit(True))
    segment_id = F.when(is_segment_start, F.col("index")).otherwise(F.col("stretch"))
    segments = materialize(
        Timeline.of(events.select(*keys, *EVENT_COLUMNS), keys)
        .scan(index=count_before(), horizon=max_before(F.col("deadline")))
        .scan(stretch=last_before(F.when(is_segment_start, F.col("index"))))
        .rows.filter(~is_segment_start | F.col("deadline").isNotNull())
        .groupBy(
            *keys,
            segment_id.alias("stretch"),
            floor_div(F.col("index") - segment_id, chunk_rows).alias("chunk"),
        )
        .agg(F.sort_array(F.collect_list(F.struct(*EVENT_COLUMNS))).alias("events"))
        .select(
            *keys,
            "events",
            ((F.col("chunk") > 0) | (F.size("events") == chunk_rows)).alias("is_long"),
        )
    )
    waits = segments.filter(~F.col("is_long")).select(
        *keys, F.inline(_waits_by_fold(F.col("events")))
    )
    long_segments = segments.filter("is_long")
    if long_segments.isEmpty():
        return waits
    return waits.union(
        _waits_by_pointer_chain(
            long_segments.select(*keys, F.inline("events")), keys, chunk_rows
        )
    )


def _waits_by_fold(events: Column) -> Column:
    """Fold one segment's events into waits. The accumulator holds the earlier waits and the latest one."""

    def open_wait(event: Column) -> Column:
        initial_size = F.lit(1).cast("long")
        null_ts = F.lit(None).cast("timestamp")
        return (
            event.withField("size", initial_size)
            .withField("last_ts", event["ts"])
            .withField("ended_ts", null_ts)
        )

    def merge_event(acc: Column, event: Column) -> Column:
        wait = acc["latest"]
        is_open = wait["ended_ts"].isNull() & (event["ts"] <= wait["deadline"])
        incremented = wait.withField("size", wait["size"] + 1).withField(
            "last_ts", event["ts"]
        )
        updated = F.when(event["side"] == wait["side"], incremented).otherwise(
            wait.withField("ended_ts", event["ts"])
        )
        with_new_wait = acc.withField("earlier", collect_waits(acc)).withField(
            "latest", open_wait(event)
        )
        return F.when(is_open, acc.withField("latest", updated)).otherwise(
            with_new_wait
        )

    def collect_waits(acc: Column) -> Column:
        has_deadline = acc["latest"]["deadline"].isNotNull()
        return F.when(
            has_deadline, F.array_append(acc["earlier"], acc["latest"])
        ).otherwise(acc["earlier"])

    first_wait = open_wait(F.get(events, 0))
    initial_acc = F.struct(
        F.array_repeat(first_wait, 0).alias("earlier"), first_wait.alias("latest")
    )
    return F.aggregate(
        F.slice(events, 2, F.size(events)), initial_acc, merge_event, collect_waits
    )


def _waits_by_pointer_chain(
    events: DataFrame, keys: Sequence[str], chunk_rows: int
) -> DataFrame:
    """Compute the waits in segments of any length by traversing the chain of opening events."""
    side = F.col("side")
    sort_key = F.struct("ts", "seq")
    next_opposite = F.when(side, F.col("next_false")).otherwise(F.col("next_true"))
    indexed = (
        Timeline.of(events, keys)
        .scan(
            index=count_before(),
            next_true=first_after(F.when(side, sort_key)),
            next_false=first_after(F.when(~side, sort_key)),
        )
        .rows.withColumn(
            "ender", F.when(next_opposite["ts"] <= F.col("deadline"), next_opposite)
        )
    )
    size = F.col("reached") - F.col("index")
    consumed_count = (
        F.when(F.col("deadline").isNull(), 1)
        .when(F.col("ender").isNull(), size)
        .otherwise(size + 1)
    )
    candidate_waits = _with_events_until_close(indexed, keys).select(
        *keys,
        "index",
        (F.col("index") + consumed_count).alias("next"),
        *EVENT_COLUMNS,
        size.alias("size"),
        "last_ts",
        F.col("ender.ts").alias("ended_ts"),
    )
    opening_events = follow_chain(candidate_waits, keys, chunk_rows)
    return opening_events.filter(F.col("deadline").isNotNull()).drop("index", "next")


def follow_chain(
    df: DataFrame, keys: Sequence[str], chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Return the rows reachable from each key's ``index`` 0 via ``next``, which must always point forward.

    ``index`` must number each key's rows without gaps, and keys must not be null. No aggregation group
    holds more than ``chunk_rows`` rows.
    """
    link_struct = F.struct(
        "index", *(name for name in df.columns if name not in (*keys, "index"))
    )
    chunk_id = floor_div(F.col("index"), chunk_rows).alias("chunk")
    chunks = materialize(
        df.groupBy(*keys, chunk_id).agg(
            F.sort_array(F.collect_list(link_struct)).alias("links")
        )
    )
    entry_points = _find_chunk_entry_points(
        chunks.filter(F.size("links") == chunk_rows), keys, chunk_rows
    )
    chunks_with_entry = chunks.join(
        entry_points.select(*keys, chunk_id, F.col("index").alias("entry")),
        [*keys, "chunk"],
        "left",
    )

    def extend_path(path: Column, link: Column) -> Column:
        return F.when(
            link["index"] == F.element_at(path, -1), F.array_append(path, link["next"])
        ).otherwise(path)

    path = F.aggregate(
        "links",
        F.array(F.coalesce("entry", F.lit(0))).cast("array<bigint>"),
        extend_path,
    )
    visited_links = F.transform(
        path, lambda index: _chunk_element_at(F.col("links"), index, chunk_rows)
    )
    return chunks_with_entry.select(*keys, F.inline(F.array_compact(visited_links)))


def _with_events_until_close(indexed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the count (``reached``) and ``last_ts`` of the key's events up to where each event's wait would close.

    One probe row per event is sorted into the timeline, either just before its closing event (``ender``)
    or just after its deadline.
    """
    is_event = F.col("is_event")
    position = F.when(is_event, F.struct("ts", "seq")).otherwise(F.col("ender"))
    sort_columns = {
        "at": F.coalesce(position["ts"], "deadline", "ts"),
        "behind": position.isNull(),
        "at_seq": position["seq"],
    }
    events_and_probes = indexed.withColumn(
        "is_event", F.explode(F.lit([False, True]))
    ).withColumns(sort_columns)
    return (
        Timeline.of(events_and_probes, keys, [*sort_columns, "is_event", "seq"])
        .scan(
            reached=count_before(is_event),
            last_ts=last_before(F.when(is_event, F.col("ts"))),
        )
        .rows.filter(~is_event)
    )


def _chunk_element_at(values: Column, index: Column, chunk_rows: int) -> Column:
    """Return the element of a chunk's array for row ``index``, or null if the index is outside the chunk."""
    offset = index - F.col("chunk") * chunk_rows
    return F.when(offset.between(0, chunk_rows), F.get(values, offset.try_cast("int")))


def _find_chunk_entry_points(
    full_chunks: DataFrame, keys: Sequence[str], chunk_rows: int
) -> DataFrame:
    """Find the ``index`` at which a key's chain enters each chunk after the first, using pointer doubling.

    Doubling within the arrays finds where each row's chain exits its chunk. Doubling via self-joins then
    links those exits in O(log n) steps, where n is the largest number of chunks for any key.
    """

    def double_pointers(targets: Column, _: Column) -> Column:
        return F.transform(
            targets,
            lambda target: F.coalesce(
                _chunk_element_at(targets, target, chunk_rows), target
            ),
        )

    iterations = F.array_repeat(F.lit(0), (chunk_rows - 1).bit_length())
    exit_pointers = F.aggregate(iterations, F.col("links.next"), double_pointers)
    exit_links = F.arrays_zip(
        F.col("links.index").alias("index"), exit_pointers.alias("next")
    )
    exits = materialize(full_chunks.select(*keys, F.inline(exit_links)))
    join_keys = [*keys, "index"]

    jump_tables = []
    jump_table = materialize(
        exits.join(
            exits.select(*keys, F.col("next").alias("index")).distinct(),
            join_keys,
            "left_semi",
        )
    )
    while not jump_table.isEmpty():
        jump_tables.append(jump_table)
        next_hops = jump_table.select(
            *keys, F.col("index").alias("next"), F.col("next").alias("after")
        )
        jump_table = materialize(
            jump_table.join(next_hops, [*keys, "next"]).select(
                *join_keys, F.col("after").alias("next")
            )
        )

    entry_points = exits.filter(F.col("index") == 0).select(
        *keys, F.col("next").alias("index")
    )
    for jump_table in reversed(jump_tables):
        reachable_index = F.explode(F.array_compact(F.array("index", "next")))
        entry_points = entry_points.join(jump_table, join_keys, "left").select(
            *keys, reachable_index.alias("index")
        )
    return materialize(entry_points) if jump_tables else entry_points
