"""Site-wide reporting: an hourly dashboard and data quality checks on its source feeds."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from clickweir.functions.times import HOUR, MINUTE, SECOND, to_micros, period_end
from clickweir.operators.arrival import with_latest_seen
from clickweir.operators.frames import union_and_sum, union_all_by_name
from clickweir.operators.windows import SlidingWindow
from clickweir.plans.ads import DAILY_LIMIT, filter_kept_clicks, with_click_status
from clickweir.plans.events import VIEW, action_counts, is_behavior, drop_nulls
from clickweir.plans.logins import is_failed_login
from clickweir.plans.orders import CREATE, has_event_type
from clickweir.sources import logs
from clickweir.session import materialize

# Default windows of the streaming jobs, for each log that has a windowed job.
LIVE_WINDOWS = {
    logs.BEHAVIOR.name: SlidingWindow(HOUR, 5 * MINUTE),
    logs.ACCESS.name: SlidingWindow(10 * MINUTE, 5 * SECOND),
    logs.MARKETING.name: SlidingWindow(HOUR, 5 * SECOND),
    logs.AD_CLICKS.name: SlidingWindow(HOUR, 5 * SECOND),
}


def hourly_site_overview(
    behavior: DataFrame,
    clicks: DataFrame,
    logins: DataFrame,
    orders: DataFrame,
    receipts: DataFrame,
    *,
    limit: int = DAILY_LIMIT,
) -> DataFrame:
    """Return one row per UTC hour with key metrics for browsing, ads, logins, orders and receipts."""

    def group_by_hour(events: DataFrame) -> GroupedData:
        return drop_nulls(events, "ts").groupBy(
            period_end("ts", HOUR).alias("window_end")
        )

    viewer_id = F.when(is_behavior(VIEW), F.col("user_id"))
    created_order_id = F.when(has_event_type(CREATE), F.col("order_id"))
    return union_and_sum(
        ["window_end"],
        group_by_hour(behavior).agg(
            *action_counts("views", "buys"),
            F.count_distinct(viewer_id).alias("visitors"),
        ),
        group_by_hour(clicks).agg(F.count("*").alias("ad_clicks")),
        group_by_hour(filter_kept_clicks(with_click_status(clicks, limit))).agg(
            F.count("*").alias("kept_ad_clicks")
        ),
        group_by_hour(logins).agg(F.count_if(is_failed_login()).alias("login_fails")),
        group_by_hour(orders).agg(
            F.count_distinct(created_order_id).alias("orders_created")
        ),
        group_by_hour(receipts).agg(F.count("*").alias("receipts")),
    )


def feed_disorder_audit(
    behavior: DataFrame,
    marketing: DataFrame,
    clicks: DataFrame,
    logins: DataFrame,
    orders: DataFrame,
    receipts: DataFrame,
) -> DataFrame:
    """Measure how far out of order each log arrives, which is the ``disorder`` its streaming jobs must tolerate."""
    feeds = {
        logs.BEHAVIOR.name: behavior,
        logs.MARKETING.name: marketing,
        logs.AD_CLICKS.name: clicks,
        logs.LOGINS.name: logins,
        logs.ORDERS.name: orders,
        logs.RECEIPTS.name: receipts,
    }
    arrivals = union_all_by_name(
        *(
            feed.select(F.lit(feed_id).alias("id"), "seq", "ts")
            for feed_id, feed in enumerate(feeds.values())
        )
    )
    lag_ms = F.greatest(F.unix_millis("latest_seen") - F.unix_millis("ts"), F.lit(0))
    feed_stats = (
        with_latest_seen(arrivals, ["id"])
        .groupBy("id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("ts").isNull()).alias("no_time"),
            F.count_if(lag_ms > 0).alias("out_of_order"),
            F.count_if(lag_ms > 1000).alias("beyond_1s"),
            F.count_if(lag_ms > 3000).alias("beyond_3s"),
            F.max(lag_ms).alias("max_lag_ms"),
        )
    )
    log_name = F.lit(list(feeds))[F.col("id")].alias("log_name")
    all_feeds = behavior.sparkSession.range(len(feeds), numPartitions=1).select(
        "id", log_name
    )
    return all_feeds.join(feed_stats, "id", "left").drop("id").fillna(0)


def late_rows_by_disorder(
    behavior: DataFrame,
    requests: DataFrame,
    marketing: DataFrame,
    clicks: DataFrame,
    logins: DataFrame,
    orders: DataFrame,
    receipts: DataFrame,
    *,
    tolerances_s: tuple[int, ...] = (0, 1, 3, 60),
) -> DataFrame:
    """Return the rows that would be late under each watermark delay, and how many of their windows would still be open."""
    feeds = {
        logs.BEHAVIOR.name: behavior,
        logs.ACCESS.name: requests,
        logs.MARKETING.name: marketing,
        logs.AD_CLICKS.name: clicks,
        logs.LOGINS.name: logins,
        logs.ORDERS.name: orders,
        logs.RECEIPTS.name: receipts,
    }
    arrivals = union_all_by_name(
        *(
            feed.select(F.lit(name).alias("log_name"), "seq", "ts")
            for name, feed in feeds.items()
        )
    )
    watermark = F.timestamp_micros(
        F.unix_micros("latest_seen")
        - F.col("tolerance_s").cast("long") * to_micros(SECOND)
    )
    open_window_counts = (
        F.when(
            F.col("log_name") == name,
            F.greatest(
                windows.last_started_by("ts")
                - windows.first_ending_after("watermark_ts")
                + 1,
                F.lit(0),
            ),
        )
        for name, windows in LIVE_WINDOWS.items()
    )
    return (
        with_latest_seen(materialize(drop_nulls(arrivals, "ts")), ["log_name"])
        .filter(F.col("ts") < F.col("latest_seen"))
        .withColumn("tolerance_s", F.explode(F.lit(list(tolerances_s))))
        .select("log_name", "tolerance_s", "seq", "ts", watermark.alias("watermark_ts"))
        .filter(F.col("ts") < F.col("watermark_ts"))
        .withColumn("open_windows", F.coalesce(*open_window_counts).cast("int"))
    )


def csv_ingest_rejects(lines: DataFrame) -> DataFrame:
    """Return each rejected CSV line with the first validation rule it fails, so the producer can fix it."""
    return drop_nulls(lines, "reason").select("seq", "feed", "line", "reason")
