"""Streaming item leaderboards and item counts."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.functions.times import (
    HOUR,
    MINUTE,
    ZERO,
    timestamp_literal,
    to_interval_string,
    to_micros,
    shift_timestamp,
)
from clickweir.operators.ranking import (
    compute_changelog,
    prune_top_n_candidates,
    top_n_per_window,
)
from clickweir.operators.windows import (
    SlidingWindow,
    count_spans,
    clip_spans_ending_after,
    sum_per_window,
)
from clickweir.plans import items
from clickweir.plans.events import ACTIONS, VIEW, is_behavior
from clickweir.session import materialize, spread
from clickweir.sources import topics
from clickweir.sources.logs import BEHAVIOR
from clickweir.sources.tables import MergeSpec
from clickweir.streaming.closing import (
    clamp_event_time,
    close_windows,
    last_window_end,
    process_closed_windows,
    to_window_spans,
    apply_watermark,
)
from clickweir.streaming.run import BEFORE_TIME, LiveRun, MicroBatch, flag_invalid_rows

REQUIRED_COLUMNS = ("behavior", "item_id", "ts")

# A WHERE on behavior would be pushed down below the watermark, so non-view events could no longer close a window.
# Each pane is counted only under its last window, which keeps it in state until all of its windows have closed.
COUNT_VIEWS_SQL = """
    SELECT item_id, cnt, timestamp_micros(pane_start) AS ts
    FROM (
        SELECT pane_start, item_id, count_if(behavior = 'pv') AS cnt
        FROM (
            SELECT *, window(clock, :size, :slide), unix_micros(ts) - pmod(unix_micros(ts), :pane_micros) AS pane_start
            FROM IDENTIFIER(:view)
        )
        WHERE unix_micros(clock) - unix_micros(window.start) < :slide_micros
        GROUP BY window, pane_start, item_id
    )
    WHERE cnt > 0
"""
RANK_ITEMS_SQL = """
    SELECT item_id, cnt, window_end, CAST(row_num AS BIGINT) AS row_num
    FROM (
        SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS row_num
        FROM {counts}
    )
    WHERE row_num <= {n}
"""


def hot_items_stream(
    run: LiveRun,
    behavior: str,
    *,
    size: timedelta = HOUR,
    slide: timedelta = 5 * MINUTE,
    n: int = 5,
    disorder: timedelta = ZERO,
) -> None:
    """Write the most viewed items of each closed sliding window to ``ranking``, and as text to ``leaderboards``."""
    view_events = flag_invalid_rows(
        run.read(BEHAVIOR, behavior), *REQUIRED_COLUMNS, only=is_behavior(VIEW)
    )
    windows = SlidingWindow(size, slide)
    write_ranking = partial(_publish_ranking, windows=windows, n=n)
    process_closed_windows(
        run,
        view_events,
        write_ranking,
        keys=["item_id"],
        windows=windows,
        disorder=disorder,
    )


def hot_items_from_topic(
    run: LiveRun,
    broker: str,
    *,
    topic: str,
    start: str = topics.LATEST,
    size: timedelta = HOUR,
    slide: timedelta = 5 * MINUTE,
    n: int = 5,
    disorder: timedelta = ZERO,
) -> None:
    """Compute the ``hot_items_stream`` ranking from a topic's CSV messages, deduplicating redelivered records.

    A record stays in Spark's state while any of its windows is open. A redelivery after that is rejected
    as late.
    """
    records = topics.consume(
        run.spark, broker, topic, start, run.output.table("_start"), run.files_per_batch
    )
    view_events = flag_invalid_rows(
        BEHAVIOR.decode(records.withColumnRenamed("payload", "line")),
        only=is_behavior(VIEW),
    )
    windows = SlidingWindow(size, slide)

    def deduplicate_records(stream: DataFrame) -> DataFrame:
        # Adding the window size to both event time and delay keeps the same watermark but retains state a window longer.
        watermarked = apply_watermark(
            run,
            stream,
            disorder + size,
            time=shift_timestamp(clamp_event_time("ts"), size),
        )
        return watermarked.select(
            "partition_id", "record_offset", "clock", "item_id", "ts"
        ).distinct()

    def process_batch(batch: MicroBatch, bypassed: DataFrame) -> None:
        batch.usable(bypassed, is_late=F.lit(True))
        write_ranking = partial(_publish_ranking, windows=windows, n=n)
        close_windows(
            batch, count_spans(batch.rows, ["item_id"], windows), windows, write_ranking
        )

    run.execute_stateful(
        view_events,
        deduplicate_records,
        process_batch,
        bypass_from=last_window_end(windows),
    )


def hot_items_sql(
    run: LiveRun,
    behavior: str,
    *,
    view: str = "behavior_events",
    size: timedelta = HOUR,
    slide: timedelta = 5 * MINUTE,
    n: int = 5,
    disorder: timedelta = ZERO,
) -> None:
    """Rank items in SQL over a temp view of the stream and write inserts and retractions to ``changelog``.

    Open windows are ranked immediately and updated as view events arrive; closed windows are evicted from state.
    The temp view has ``item_id``, ``behavior``, ``ts`` and the watermarked ``clock`` column. ``clock`` equals ``ts``,
    except that pre-1970 timestamps are shifted forward by whole slides, because Spark's watermarks start at the epoch.

    State holds one count per item and pane, regardless of window overlap. Spark emits only updated counts, so the
    unchanged counts of open windows are carried over between batches. Only updated items that could reach the
    top ``n`` are aggregated per window.
    """
    events = flag_invalid_rows(run.read(BEHAVIOR, behavior), *REQUIRED_COLUMNS)
    windows = SlidingWindow(size, slide)

    def count_views(stream: DataFrame) -> DataFrame:
        event_time = F.timestamp_micros(
            F.greatest(
                F.unix_micros("ts"),
                F.pmod(F.unix_micros("ts"), F.lit(to_micros(slide))),
            )
        )
        watermarked = apply_watermark(run, stream, disorder, event_time)
        watermarked.select(
            "item_id", "behavior", "ts", "clock"
        ).createOrReplaceTempView(view)
        interval_params = {
            "size": to_interval_string(size),
            "slide": to_interval_string(slide),
        }
        micros_params = {
            "slide_micros": to_micros(slide),
            "pane_micros": to_micros(windows.pane),
        }
        return run.spark.sql(
            COUNT_VIEWS_SQL, {"view": view} | interval_params | micros_params
        )

    def get_window_cutoff(watermark: timedelta) -> Column:
        # A watermark within the first slide may come from shifted pre-1970 timestamps, so it cannot close their windows.
        return timestamp_literal(watermark if watermark >= slide else BEFORE_TIME)

    def process_batch(batch: MicroBatch, bypassed: DataFrame) -> None:
        batch.usable(bypassed, is_late=F.lit(True))
        if batch.id and batch.rows.isEmpty():
            return
        previous_cutoff = get_window_cutoff(batch.previous_watermark)
        cutoff = get_window_cutoff(batch.watermark)
        changed = batch.rows
        unchanged = batch.with_carried("panes", changed.limit(0)).join(
            changed, ["item_id", "ts"], "left_anti"
        )
        affected = changed.unionByName(unchanged.join(changed, "item_id", "left_semi"))
        spans = clip_spans_ending_after(
            to_window_spans(spread(affected, "item_id"), windows),
            windows,
            previous_cutoff,
        )
        counts = sum_per_window(
            prune_top_n_candidates(spans, "item_id", windows, n, is_spread=True),
            ["item_id"],
            windows,
        )
        candidates = run.spark.sql(RANK_ITEMS_SQL, counts=counts, n=n)
        previous_top_n = batch.with_carried("leaders", candidates.limit(0))
        current_top_n = materialize(_merge_top_n(previous_top_n, candidates, n))
        batch.append("changelog", compute_changelog(previous_top_n, current_top_n))
        batch.carry("leaders", current_top_n.filter(F.col("window_end") > cutoff))
        batch.carry(
            "panes",
            changed.unionByName(unchanged).filter(last_window_end(windows) > cutoff),
        )

    expires_at = F.when(is_behavior(VIEW), last_window_end(windows))
    run.execute_stateful(
        events, count_views, process_batch, bypass_from=expires_at, output_mode="update"
    )


def hot_items_table(
    run: LiveRun,
    behavior: str,
    *,
    table: str = "item_window_counts",
    size: timedelta = HOUR,
    slide: timedelta = 5 * MINUTE,
    n: int = 5,
) -> None:
    """Upsert sliding-window view counts per item into ``table`` and append the top ``n`` changelog to ``result``.

    The table is also registered as a temp view of the same name. It is the job's only state, so no event is
    dropped as late. Each batch writes only the counts it changes and ranks them against each window's stored top ``n``.
    """
    view_events = flag_invalid_rows(
        run.read(BEHAVIOR, behavior), *REQUIRED_COLUMNS, only=is_behavior(VIEW)
    )
    windows = SlidingWindow(size, slide)
    merge_spec = MergeSpec(["window_end", "item_id"], {"cnt": "sum"})

    def process_batch(batch: MicroBatch) -> None:
        deltas = batch.cache(
            sum_per_window(
                count_spans(batch.rows, ["item_id"], windows), ["item_id"], windows
            )
        )
        # Every stored window is in _leaders. Outside that range a delta is already the full count and needs no shuffle.
        may_be_stored = batch.in_stored_range("_leaders")
        deltas_to_merge = deltas.filter(may_be_stored)
        new_counts = deltas.filter(~may_be_stored)
        merged_counts = merge_spec.apply(
            deltas_to_merge.unionByName(
                batch.stored(table, deltas_to_merge, *merge_spec.keys)
            )
        )
        candidates = materialize(
            run.spark.sql(
                RANK_ITEMS_SQL, counts=merged_counts.unionByName(new_counts), n=n
            )
        )
        previous_top_n = batch.stored("_leaders", candidates, "window_end")
        current_top_n = batch.cache(_merge_top_n(previous_top_n, candidates, n))
        batch.append(
            "result",
            compute_changelog(previous_top_n, current_top_n).withColumn(
                "label", F.lit("result")
            ),
        )
        batch.upsert(
            "_leaders",
            current_top_n.select("window_end", "row_num", "item_id", "cnt"),
            MergeSpec(["window_end", "row_num"]),
        )
        batch.upsert(table, deltas, merge_spec)
        run.output.read(table).createOrReplaceTempView(table)

    run.execute(view_events, process_batch)


def item_daily_counts_upsert(run: LiveRun, behavior: str) -> None:
    """Upsert each batch into ``item_daily_counts``, writing one row per affected day and item, however old the day."""
    actions = flag_invalid_rows(
        run.read(BEHAVIOR, behavior),
        *REQUIRED_COLUMNS,
        only=is_behavior(*ACTIONS.values()),
    )
    merge_spec = MergeSpec(
        ["event_day", "item_id"], dict.fromkeys(ACTIONS, "sum") | {"last_ts": "max"}
    )

    def upsert_counts(batch: MicroBatch) -> None:
        batch.upsert(
            "item_daily_counts", items.item_daily_counts(batch.rows), merge_spec
        )

    run.execute(actions, upsert_counts)


def _merge_top_n(previous_top_n: DataFrame, candidates: DataFrame, n: int) -> DataFrame:
    """Rerank each window's previous top ``n`` with the highest updated counts, which suffices as counts only grow."""
    latest_counts = (
        previous_top_n.unionByName(candidates)
        .groupBy("item_id", "window_end")
        .agg(F.max("cnt").alias("cnt"))
    )
    return previous_top_n.sparkSession.sql(RANK_ITEMS_SQL, counts=latest_counts, n=n)


def _publish_ranking(batch: MicroBatch, windows: SlidingWindow, n: int) -> None:
    ranking = batch.cache(top_n_per_window(batch.rows, "item_id", windows, n))
    batch.append("ranking", ranking)
    batch.append("leaderboards", items.format_item_leaderboards(ranking))
