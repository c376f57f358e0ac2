"""Login alert queries."""

from pyspark.sql import DataFrame, SparkSession

from clickweir.plans import logins
from clickweir.queries import duck
from clickweir.queries.folders import load, create_temp_output, replay
from clickweir.sources.logs import LOGINS
from clickweir.streaming import logins as live

LOGIN_FAIL_BURSTS_SQL = f"""
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT user_id, t, event_type IS NOT DISTINCT FROM 'fail' AS failed,
               row_number() OVER (PARTITION BY user_id ORDER BY t, seq) AS n
        FROM {duck.LOGINS}
    ), walk AS (
        SELECT *, n AS opener, t AS opened FROM numbered WHERE n = 1
        UNION ALL
        SELECT e.*, if(w.failed AND e.t <= w.opened + 2, w.opener, e.n),
               if(w.failed AND e.t <= w.opened + 2, w.opened, e.t)
        FROM walk w JOIN numbered e ON e.user_id = w.user_id AND e.n = w.n + 1
    )
    SELECT user_id, {duck.to_timestamp("min(t)")} AS first_fail_ts, {duck.to_timestamp("max(t)")} AS last_fail_ts,
           count(*) AS fail_count, 'login fail in 2s for ' || count(*) || ' times.' AS message
    FROM walk GROUP BY user_id, opener HAVING bool_and(failed) AND count(*) > 1
"""


def login_fail_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill alerts for bursts of failed logins within two seconds."""
    return create_temp_output(spark).store(
        "login_fail_bursts", logins.login_fail_bursts(load(spark, data_dir, LOGINS))
    )


def login_fail_bursts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all failed-login burst alerts emitted by the streaming job."""
    return replay(spark, data_dir, live.login_fail_bursts_stream, LOGINS.name).read(
        "alerts"
    )


LOGIN_FAIL_PAIRS_SQL = f"""
    SELECT user_id, seq AS first_seq, {duck.to_timestamp("t")} AS first_fail_ts,
           {duck.to_timestamp("lead(t) OVER attempts")} AS last_fail_ts, 'login fail' AS message
    FROM {duck.LOGINS} WINDOW attempts AS (PARTITION BY user_id ORDER BY t, seq)
    QUALIFY event_type = 'fail' AND lead(event_type) OVER attempts = 'fail' AND lead(t) OVER attempts - t < 2
"""


def login_fail_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill alerts for consecutive failed logins less than two seconds apart."""
    return create_temp_output(spark).store(
        "login_fail_pairs", logins.login_fail_pairs(load(spark, data_dir, LOGINS))
    )


def login_fail_pairs_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all failed-login pair alerts emitted by the streaming job."""
    return replay(spark, data_dir, live.login_fail_pairs_stream, LOGINS.name).read(
        "alerts"
    )


LOGIN_SPRAY_IPS_SQL = f"""
    SELECT {duck.to_timestamp("w")} AS window_end, ip, count(DISTINCT user_id) AS accounts, count(*) AS fails,
           {duck.to_timestamp("min(t)")} AS first_fail_ts, {duck.to_timestamp("max(t)")} AS last_fail_ts
    FROM {duck.explode_windows(duck.LOGINS, 600, 300)} WHERE event_type = 'fail' AND ip <> ''
    GROUP BY w, ip HAVING accounts >= 10
"""


def login_spray_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP addresses with failed logins on ten or more accounts in a ten-minute window (password spraying)."""
    return logins.login_spray_ips(load(spark, data_dir, LOGINS))


def login_spray_ips_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all password spraying alerts emitted by the streaming job."""
    return replay(spark, data_dir, live.login_spray_ips_stream, LOGINS.name).read(
        "alerts"
    )


ACCOUNT_TAKEOVER_ALERTS_SQL = f"""
    WITH numbered AS (
        SELECT *, count(*) FILTER (event_type IS DISTINCT FROM 'fail')
                      OVER (PARTITION BY user_id ORDER BY t, seq) AS run,
               count(*) FILTER (event_type = 'success') OVER (PARTITION BY user_id, ip ORDER BY t, seq) AS visit
        FROM {duck.LOGINS}
    ), runs AS (
        SELECT user_id, run + 1 AS run, count(*) AS fail_count, min(t) AS began, max(t) AS ended
        FROM numbered WHERE event_type = 'fail' GROUP BY ALL
    )
    SELECT user_id, seq AS success_seq, {duck.to_timestamp("t")} AS success_ts, ip, fail_count,
           {duck.to_timestamp("began")} AS first_fail_ts, CASE WHEN ip <> '' THEN visit = 1 END AS new_ip
    FROM numbered JOIN runs USING (user_id, run) WHERE event_type = 'success' AND fail_count >= 3 AND t - ended < 60
"""


def account_takeover_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful logins that directly follow three or more consecutive failures."""
    return logins.account_takeover_alerts(load(spark, data_dir, LOGINS))


def failed_login_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into rings linked by failed logins from shared IP addresses."""
    return logins.failed_login_rings(load(spark, data_dir, LOGINS))
