"""Ad click queries that apply the daily click limit."""

from pyspark.sql import DataFrame, SparkSession

from clickweir.plans import ads
from clickweir.queries import duck
from clickweir.queries.folders import load, load_logs, create_temp_output, replay
from clickweir.sources.logs import AD_CLICKS, BEHAVIOR
from clickweir.streaming import ads as live

ACCEPTED_CLICKS = f"(SELECT * FROM {duck.NUMBERED_CLICKS} WHERE number <= 100)"

AD_CLICKS_BY_PROVINCE_SQL = f"""
    SELECT province, {duck.to_timestamp("w")} AS window_end, count(*) AS cnt
    FROM {duck.explode_windows(ACCEPTED_CLICKS, 3600, 5)} GROUP BY province, w
"""


def ad_clicks_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill click counts per province over one-hour windows that slide every five seconds."""
    counts = ads.ad_clicks_by_province(load(spark, data_dir, AD_CLICKS))
    return create_temp_output(spark).store("ad_clicks_by_province", counts)


def ad_clicks_by_province_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all per-province click counts emitted by the streaming job."""
    return replay(
        spark, data_dir, live.ad_clicks_by_province_stream, AD_CLICKS.name
    ).read("counts")


CLICK_VERDICTS_SQL = f"""
    SELECT seq, user_id, ad_id, {duck.to_timestamp("t")} AS ts,
           CASE WHEN number IS NULL THEN 'invalid' WHEN number <= 100 THEN 'kept'
                WHEN number = 101 THEN 'warned' ELSE 'dropped' END AS status,
           CASE WHEN number > 100 THEN {duck.to_timestamp(f"{duck.floor_to_interval(86400)} + 86400")} END AS blocked_until
    FROM {duck.with_event_time("ad_click_log")} LEFT JOIN (SELECT seq, number FROM {duck.NUMBERED_CLICKS}) USING (seq)
"""


def ad_click_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each click and backfill separate tables for accepted clicks, warnings and all other clicks."""
    classified_clicks = ads.ad_click_blacklist(load(spark, data_dir, AD_CLICKS))
    return create_temp_output(spark).store_by_status(
        classified_clicks, ads.CLICK_STATUS_TABLES
    )


CLICK_WARNINGS_SQL = f"""
    SELECT user_id, ad_id, click_day, {duck.to_timestamp("t")} AS warned_ts, 'click over 100 times today' AS message
    FROM {duck.NUMBERED_CLICKS} WHERE number = 101
"""


def ad_click_blacklist_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all warnings emitted by the streaming click fraud detection job."""
    return replay(spark, data_dir, live.ad_click_blacklist_stream, AD_CLICKS.name).read(
        "warnings"
    )


AD_FRAUD_IMPACT_SQL = f"""
    SELECT ad_id, click_day, count(*) AS total_clicks, count(*) FILTER (number <= 100) AS kept_clicks,
           count(*) FILTER (number > 100) AS dropped_clicks, count(DISTINCT user_id) AS users,
           count(*) FILTER (number = 101) AS blacklisted_users, dropped_clicks / total_clicks AS dropped_share
    FROM {duck.NUMBERED_CLICKS} GROUP BY ad_id, click_day
"""


def ad_fraud_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count billable and dropped clicks per ad and day."""
    return ads.ad_fraud_impact(load(spark, data_dir, AD_CLICKS))


CLICK_LIMIT_SENSITIVITY_SQL = f"""
    SELECT daily_limit, count(*) FILTER (number = daily_limit + 1) AS warnings,
           count(*) FILTER (number > daily_limit) AS dropped_clicks, dropped_clicks / count(*) AS dropped_share
    FROM (SELECT number, unnest([10, 25, 50, 100, 200, 500]) AS daily_limit FROM {duck.NUMBERED_CLICKS})
    GROUP BY daily_limit
"""


def click_limit_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count warnings and dropped clicks for six different daily limits."""
    return ads.click_limit_sensitivity(load(spark, data_dir, AD_CLICKS))


AD_PURCHASE_ATTRIBUTION_SQL = f"""
    SELECT b.seq AS buy_seq, b.user_id, b.item_id, {duck.to_timestamp("b.t")} AS buy_ts,
           c.seq AS click_seq, c.ad_id, {duck.to_timestamp("c.t")} AS click_ts
    FROM {duck.BEHAVIOR} b LEFT JOIN {ACCEPTED_CLICKS} c ON c.user_id = b.user_id AND c.t BETWEEN b.t - 86400 AND b.t
    WHERE b.behavior = 'buy' AND b.user_id IS NOT NULL AND b.t IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY b.seq ORDER BY c.t DESC, c.seq DESC) = 1
"""


def ad_purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the user's last accepted ad click in the preceding 24 hours, if any."""
    return ads.ad_purchase_attribution(*load_logs(spark, data_dir, BEHAVIOR, AD_CLICKS))


def lockstep_clickers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts that click nearly the same set of ads."""
    return ads.lockstep_clickers_approx(load(spark, data_dir, AD_CLICKS))
