"""Streaming click-fraud filtering, and counts of accepted clicks by province.

Spark's state store counts the clicks received per user, ad and day, and evicts each day once it has ended.
Clicks are buffered until the watermark passes them. The received count minus the buffered count is the number
already processed, so each batch can continue the click numbering without reading the whole day's counts.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.functions.times import (
    DAY,
    HOUR,
    SECOND,
    ZERO,
    timestamp_literal,
    period_end,
    utc_day,
)
from clickweir.operators.frames import union_all_by_name
from clickweir.operators.windows import SlidingWindow, count_spans, sum_per_window
from clickweir.plans import ads
from clickweir.sources.logs import AD_CLICKS
from clickweir.streaming.closing import (
    clamp_event_time,
    close_windows,
    last_window_end,
    aggregate_panes,
    apply_watermark,
)
from clickweir.streaming.run import (
    BEFORE_TIME,
    LiveRun,
    MicroBatch,
    BatchHandler,
    flag_invalid_rows,
)


def ad_click_blacklist_stream(
    run: LiveRun,
    clicks: str,
    *,
    limit: int = ads.DAILY_LIMIT,
    disorder: timedelta = ZERO,
) -> None:
    """Write up to ``limit`` clicks per user, ad and UTC day to ``passed``, and report the next one in ``warnings``.

    A click delayed by more than ``disorder`` is evaluated on arrival, unless its day has already closed.
    """

    def write_accepted_clicks(batch: MicroBatch) -> None:
        batch.append("passed", batch.rows.select("seq", *AD_CLICKS.fields, "ts"))

    _process_accepted_clicks(
        run, clicks, write_accepted_clicks, limit, disorder, expires=_day_end()
    )


def ad_clicks_by_province_stream(
    run: LiveRun,
    clicks: str,
    *,
    limit: int = ads.DAILY_LIMIT,
    size: timedelta = HOUR,
    slide: timedelta = 5 * SECOND,
    disorder: timedelta = ZERO,
) -> None:
    """Write accepted click counts per province and closed window to ``counts``, and limit violations to ``warnings``.

    A click delayed by more than ``disorder`` is counted only in its windows that are still open.
    """
    windows = SlidingWindow(size, slide)

    def write_counts(batch: MicroBatch) -> None:
        totals = sum_per_window(batch.rows, ["province"], windows)
        batch.append("counts", totals.select("province", "window_end", "cnt"))

    def count_clicks(batch: MicroBatch) -> None:
        close_windows(
            batch, count_spans(batch.rows, ["province"], windows), windows, write_counts
        )

    _process_accepted_clicks(
        run,
        clicks,
        count_clicks,
        limit,
        disorder,
        expires=F.least(_day_end(), last_window_end(windows)),
    )


def _day_end() -> Column:
    return period_end(clamp_event_time("ts"), DAY)


def _process_accepted_clicks(
    run: LiveRun,
    path: str,
    handler: BatchHandler,
    limit: int,
    disorder: timedelta,
    expires: Column,
) -> None:
    """Write limit warnings, and call ``handler`` with the accepted clicks that the watermark has passed."""

    def count_daily_clicks(clicks: DataFrame) -> DataFrame:
        totals = aggregate_panes(
            apply_watermark(run, clicks, disorder), ["user_id", "ad_id"], DAY
        )
        return totals.withColumnRenamed("cnt", "arrived")

    def apply_daily_limit(batch: MicroBatch, incoming_df: DataFrame) -> None:
        clicks = batch.usable(
            batch.numbered(incoming_df), is_late=expires <= batch.since
        )
        new_df = union_all_by_name(
            clicks.select("seq", *AD_CLICKS.fields, "ts"), batch.rows
        ).withColumn("click_day", utc_day("ts"))
        buffered_df = batch.with_carried(
            "held", new_df.filter(_day_end() > batch.since)
        )
        if batch.watermark == batch.previous_watermark:
            batch.carry("held", buffered_df)
            return
        is_click = F.col("arrived").isNull()
        is_ready = clamp_event_time("ts") < batch.until
        prior_counts = buffered_df.groupBy(*ads.QUOTA_KEYS).agg(
            (F.max("arrived") - F.count_if(is_click)).alias("clicks")
        )
        ready_df = buffered_df.filter(is_click & is_ready).drop("arrived")
        classified_df = batch.cache(
            ads.with_click_status(
                ready_df, limit, counted=prior_counts.filter(F.col("clicks") > 0)
            )
        )
        batch.append("warnings", ads.build_limit_warnings(classified_df, limit))

        pending_df = buffered_df.filter(is_click & ~is_ready)
        totals = (
            buffered_df.filter(~is_click)
            .groupBy(*ads.QUOTA_KEYS, "ts")
            .agg(F.max("arrived").alias("arrived"))
        )
        batch.carry(
            "held",
            union_all_by_name(
                pending_df,
                totals.join(
                    pending_df.select(*ads.QUOTA_KEYS).distinct(), ads.QUOTA_KEYS
                ),
            ),
        )
        batch.rows = ads.filter_kept_clicks(classified_df)
        handler(batch)

    events = flag_invalid_rows(run.read(AD_CLICKS, path), *ads.REQUIRED_COLUMNS)
    run.execute_stateful(
        events,
        count_daily_clicks,
        apply_daily_limit,
        bypass_from=timestamp_literal(BEFORE_TIME),
        output_mode="update",
    )
