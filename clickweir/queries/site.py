"""Site-wide queries that combine multiple logs."""

from pyspark.sql import DataFrame, SparkSession

from clickweir.plans import risk, site
from clickweir.queries import duck
from clickweir.queries.folders import load_logs
from clickweir.queries.logins import LOGIN_FAIL_PAIRS_SQL
from clickweir.sources.logs import (
    ACCESS,
    AD_CLICKS,
    BEHAVIOR,
    LOGINS,
    MARKETING,
    ORDERS,
    RECEIPTS,
)

ALL_EVENTS = " UNION ALL BY NAME ".join(
    f"SELECT '{log.name}' AS log_name, * FROM {duck.with_event_time(log.name)}"
    for log in (BEHAVIOR, AD_CLICKS, LOGINS, ORDERS, RECEIPTS)
)

HOURLY_SITE_OVERVIEW_SQL = f"""
    SELECT {duck.HOUR_END} AS window_end,
           count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'buy') AS buys,
           count(DISTINCT user_id) FILTER (behavior = 'pv') AS visitors,
           count(*) FILTER (log_name = 'ad_click_log') AS ad_clicks, count(*) FILTER (number <= 100) AS kept_ad_clicks,
           count(*) FILTER (log_name = 'login_log' AND event_type = 'fail') AS login_fails,
           count(DISTINCT order_id) FILTER (event_type = 'create') AS orders_created,
           count(*) FILTER (log_name = 'receipt_log') AS receipts
    FROM ({ALL_EVENTS} UNION ALL BY NAME SELECT t, number FROM {duck.NUMBERED_CLICKS})
    WHERE t IS NOT NULL GROUP BY ALL
"""


def hourly_site_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly dashboard metrics from five logs."""
    return site.hourly_site_overview(
        *load_logs(spark, data_dir, BEHAVIOR, AD_CLICKS, LOGINS, ORDERS, RECEIPTS)
    )


FEED_DISORDER_AUDIT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{log_name}' AS log_name, count(*) AS row_count, count(*) - count(ms) AS no_time,
           count(*) FILTER (lag > 0) AS out_of_order, count(*) FILTER (lag > 1000) AS beyond_1s,
           count(*) FILTER (lag > 3000) AS beyond_3s, greatest(max(lag), 0) AS max_lag_ms
    FROM (SELECT ms, max(ms) OVER {duck.PRECEDING_ROWS_WINDOW} - ms AS lag FROM {source_sql})
    """
    for log_name, source_sql in [
        (MARKETING.name, duck.MARKETING),
        *(
            (
                log.name,
                f"(SELECT seq, t * 1000 AS ms FROM {duck.with_event_time(log.name)})",
            )
            for log in (BEHAVIOR, AD_CLICKS, LOGINS, ORDERS, RECEIPTS)
        ),
    ]
)


def feed_disorder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-order row counts and maximum event-time lag for each of six logs."""
    log_dfs = load_logs(
        spark, data_dir, BEHAVIOR, MARKETING, AD_CLICKS, LOGINS, ORDERS, RECEIPTS
    )
    return site.feed_disorder_audit(*log_dfs)


LATE_ROWS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{log_name}' AS log_name, tolerance_s, seq, epoch_ms(ms) AS ts, epoch_ms(watermark) AS watermark_ts,
           len([back FOR back IN range(0, {size}, {slide})
                IF 1000 * ({duck.floor_to_interval(slide, "ms / 1000")} + {size} - back) > watermark]) AS open_windows
    FROM (SELECT *, latest - 1000 * tolerance_s AS watermark
          FROM (SELECT seq, ms, max(ms) OVER {duck.PRECEDING_ROWS_WINDOW} AS latest FROM {source_sql}),
               (VALUES (0), (1), (3), (60)) tolerances (tolerance_s))
    WHERE ms < watermark
    """
    for log_name, source_sql, size, slide in [
        (MARKETING.name, duck.MARKETING, 3600, 5),
        (
            ACCESS.name,
            f"(SELECT seq, t * 1000 AS ms FROM {duck.ACCESS_LINES} WHERE url <> '')",
            600,
            5,
        ),
        *(
            (
                log.name,
                f"(SELECT seq, t * 1000 AS ms FROM {duck.with_event_time(log.name)})",
                size,
                slide,
            )
            for log, size, slide in [(BEHAVIOR, 3600, 300), (AD_CLICKS, 3600, 5)]
            + [(log, "NULL::BIGINT", 1) for log in (LOGINS, ORDERS, RECEIPTS)]
        ),
    ]
)


def late_rows_by_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late rows of all seven logs for watermark delays of 0, 1, 3 and 60 seconds."""
    log_dfs = load_logs(
        spark,
        data_dir,
        BEHAVIOR,
        ACCESS,
        MARKETING,
        AD_CLICKS,
        LOGINS,
        ORDERS,
        RECEIPTS,
    )
    return site.late_rows_by_disorder(*log_dfs)


USER_RISK_PROFILE_SQL = f"""
    SELECT user_id, count(*) FILTER (number = 101) AS blacklist_warnings,
           count(*) FILTER (number > 100) AS dropped_clicks, count(first_seq) AS fail_pairs,
           count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'buy') AS buys
    FROM (SELECT user_id, number FROM {duck.NUMBERED_CLICKS}
          UNION ALL BY NAME SELECT user_id, first_seq FROM ({LOGIN_FAIL_PAIRS_SQL})
          UNION ALL BY NAME SELECT user_id, behavior FROM {duck.BEHAVIOR} WHERE t IS NOT NULL)
    GROUP BY user_id HAVING blacklist_warnings + fail_pairs > 0
"""


def user_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of risk metrics per suspicious account."""
    return risk.user_risk_profile(
        *load_logs(spark, data_dir, AD_CLICKS, LOGINS, BEHAVIOR)
    )


def blacklist_exposure_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's hop distance from a user blacklisted for ad clicks, via shared login IPs."""
    return risk.blacklist_exposure_hops(*load_logs(spark, data_dir, AD_CLICKS, LOGINS))
