"""Reorder raw feeds by event time for stateful consumers."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.functions.times import SECOND, ZERO, to_micros
from clickweir.operators.frames import empty_dataframe, union_all_by_name
from clickweir.operators.joins import lookup_join
from clickweir.operators.timeline import Timeline, count_before, max_before
from clickweir.sources.logs import FEED_LINES, FEEDS
from clickweir.streaming.run import LATE, LiveRun, MicroBatch

RELEASED, NO_TIME = "released", "no_time"
LINE_COLUMNS = ["feed", "line_no", "line", "ts", "status"]
PROGRESS_SCHEMA = "feed string, line_no bigint, release_no bigint, latest timestamp"


def feed_resequence_stream(
    run: LiveRun,
    lines: str,
    *,
    feeds: tuple[str, ...] = tuple(FEEDS),
    behavior_disorder: timedelta = ZERO,
    ad_click_disorder: timedelta = ZERO,
    login_disorder: timedelta = 3 * SECOND,
    order_disorder: timedelta = 3 * SECOND,
    receipt_disorder: timedelta = 3 * SECOND,
) -> None:
    """Write the CSV lines of ``feeds`` to ``released`` in event-time order, once their feed's watermark reaches them.

    ``line_no`` is a line's arrival position within its feed, and ``release_no`` its event-time position. Lines that
    lag an earlier arrival by more than the feed's allowed disorder go to ``late``. Lines without a valid timestamp,
    or from other feeds, go to ``no_time``. Only the time field is inspected, and lines are forwarded unchanged.
    """
    delays = [
        behavior_disorder,
        ad_click_disorder,
        login_disorder,
        order_disorder,
        receipt_disorder,
    ]
    delay_micros = _lookup_by_feed(
        {
            feed: F.lit(to_micros(delay))
            for feed, delay in zip(FEEDS, delays, strict=True)
        }
    )
    ts = _lookup_by_feed({feed: FEEDS[feed].csv_time(F.col("line")) for feed in feeds})

    def compute_watermark(max_event_time: Column | str) -> Column:
        return F.timestamp_micros(F.unix_micros(max_event_time) - delay_micros)

    def resequence(batch: MicroBatch) -> None:
        incoming_df = batch.cache(batch.rows)
        batch.notes["ended"] = (
            batch.notes.get("ended") or incoming_df.filter("is_end").count() > 0
        )
        previous_progress = batch.with_carried(
            "progress", empty_dataframe(run.spark, PROGRESS_SCHEMA)
        )

        order_by = ["origin" if "origin" in incoming_df.columns else "seq"]
        arrival_timeline = Timeline.of(
            incoming_df.filter(F.col("is_end").isNull()), ["feed"], order_by
        )
        new_df = lookup_join(
            arrival_timeline.scan(
                ahead=count_before(), seen=max_before(F.col("ts"))
            ).rows,
            previous_progress,
            ["feed"],
            "left",
        )
        is_late = F.col("ts") < compute_watermark(F.greatest("seen", "latest"))
        status = (
            F.when(F.col("ts").isNull(), NO_TIME)
            .when(is_late, LATE)
            .otherwise(RELEASED)
        )
        new_df = batch.cache(
            new_df.withColumns(
                {"line_no": _next_sequence_number("line_no"), "status": status}
            ).select(LINE_COLUMNS)
        )
        batch.route(new_df, {LATE: [LATE], NO_TIME: [NO_TIME]})

        progress = _aggregate_progress(
            previous_progress, new_df.withColumnRenamed("ts", "latest")
        )
        buffered_df = batch.with_carried(
            "held", new_df.filter(F.col("status") == RELEASED)
        )
        buffered_df = batch.cache(
            lookup_join(buffered_df, progress.drop("line_no"), ["feed"])
        )
        is_ready = (F.col("ts") <= compute_watermark("latest")) | F.lit(
            batch.notes["ended"]
        )
        ready_df = (
            Timeline.of(buffered_df.filter(is_ready), ["feed"], ["ts", "line_no"])
            .scan(ahead=count_before())
            .rows
        )
        released_df = batch.cache(
            ready_df.select(
                *LINE_COLUMNS, _next_sequence_number("release_no").alias("release_no")
            )
        )
        batch.append(RELEASED, released_df)
        batch.carry("held", buffered_df.filter(~is_ready).select(LINE_COLUMNS))
        batch.carry("progress", _aggregate_progress(progress, released_df))

    timestamped_df = FEED_LINES.with_feed(run.read_raw(FEED_LINES, lines)).withColumn(
        "ts", ts
    )
    run.drive(union_all_by_name(timestamped_df, run.end_of_input()), resequence)


def _lookup_by_feed(values_by_feed: dict[str, Column]) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("feed") == feed, value)
            for feed, value in values_by_feed.items()
        )
    )


def _next_sequence_number(counter_col: str) -> Column:
    """Continue the sequence from ``counter_col``, using ``ahead`` as the row's zero-based index in this batch."""
    return F.coalesce(counter_col, F.lit(0)) + F.col("ahead") + 1


def _aggregate_progress(*dfs: DataFrame) -> DataFrame:
    """Return the maximum arrival number, release number and event time for each feed."""
    return (
        union_all_by_name(*dfs)
        .groupBy("feed")
        .agg(*(F.max(name).alias(name) for name in ("line_no", "release_no", "latest")))
    )
