"""Login attack detection: failure bursts, account takeovers, password spraying and account rings."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.functions.times import MINUTE, SECOND, shift_timestamp
from clickweir.operators.graphs import connected_components
from clickweir.operators.joins import lookup_join
from clickweir.operators.sequences import find_consecutive_pairs
from clickweir.operators.timeline import Timeline, count_before, last_before
from clickweir.operators.waits import compute_anchored_waits
from clickweir.operators.windows import SlidingWindow, explode_windows
from clickweir.plans.events import drop_nulls
from clickweir.session import materialize

FAIL, SUCCESS = "fail", "success"
REQUIRED_COLUMNS = ("user_id", "ts")


def is_failed_login(event_type_col: str = "event_type") -> Column:
    """Return whether a login failed. The result is never null."""
    return F.col(event_type_col).eqNullSafe(FAIL)


def is_outcome_with_ip(event_type: str) -> Column:
    """Return whether a login has the given outcome and a non-empty IP address."""
    return (F.col("event_type") == event_type) & (F.col("ip") != "")


def filter_logins_with_ip(logins: DataFrame, event_type: str) -> DataFrame:
    """Return logins with the given outcome that have both a user id and an IP address."""
    return drop_nulls(logins, "user_id").filter(is_outcome_with_ip(event_type))


def find_failure_bursts(logins: DataFrame, within: timedelta) -> DataFrame:
    """Return the ``compute_anchored_waits`` rows for failure bursts not cancelled by a user's non-failed login."""
    wait_events = drop_nulls(logins, *REQUIRED_COLUMNS).withColumns(
        {
            "side": is_failed_login(),
            "deadline": F.when(is_failed_login(), shift_timestamp("ts", within)),
        }
    )
    return compute_anchored_waits(wait_events, ["user_id"]).filter(
        F.col("ended_ts").isNull()
    )


def build_burst_alerts(
    bursts: DataFrame, min_fails: int, within: timedelta
) -> DataFrame:
    """Build alerts from the ``find_failure_bursts`` rows with at least ``min_fails`` failures."""
    message = F.format_string(
        f"login fail in {within.total_seconds():g}s for %s times.", "size"
    )
    return bursts.filter(F.col("size") >= min_fails).select(
        "user_id",
        F.col("ts").alias("first_fail_ts"),
        F.col("last_ts").alias("last_fail_ts"),
        F.col("size").alias("fail_count"),
        message.alias("message"),
    )


def login_fail_bursts(
    logins: DataFrame, *, min_fails: int = 2, within: timedelta = 2 * SECOND
) -> DataFrame:
    """Alert on ``min_fails`` or more failures in the ``within`` interval that starts at the first failure.

    Any non-failed login in that interval cancels the burst. A sustained attack produces successive alerts.
    """
    return build_burst_alerts(find_failure_bursts(logins, within), min_fails, within)


def login_fail_pairs(logins: DataFrame, *, within: timedelta = 2 * SECOND) -> DataFrame:
    """Alert on each pair of consecutive failures of an account less than ``within`` apart. Pairs can overlap."""
    pairs = find_consecutive_pairs(
        drop_nulls(logins, *REQUIRED_COLUMNS).select(
            *REQUIRED_COLUMNS, "seq", "event_type"
        ),
        ["user_id"],
        within,
    )
    return pairs.filter(
        is_failed_login("first.event_type") & is_failed_login("second.event_type")
    ).select(
        "user_id",
        F.col("first.seq").alias("first_seq"),
        F.col("first.ts").alias("first_fail_ts"),
        F.col("second.ts").alias("last_fail_ts"),
        F.lit("login fail").alias("message"),
    )


def account_takeover_alerts(
    logins: DataFrame, *, min_fails: int = 3, within: timedelta = MINUTE
) -> DataFrame:
    """Alert on successful logins shortly after consecutive failures, flagging IP addresses new to the user."""
    logins = drop_nulls(logins, *REQUIRED_COLUMNS)
    follows_failure = is_failed_login("last.event_type")
    alerts = (
        Timeline.of(logins, ["user_id"])
        .scan(index=count_before(), last=last_before(F.struct("event_type", "ts")))
        .scan(
            run=last_before(
                F.when(is_failed_login() & ~follows_failure, F.struct("index", "ts"))
            )
        )
        .rows.withColumn("fail_count", F.col("index") - F.col("run.index"))
        .filter(
            (F.col("event_type") == SUCCESS)
            & follows_failure
            & (F.col("fail_count") >= min_fails)
        )
        .filter(F.col("ts") < shift_timestamp("last.ts", within))
    )
    first_successes = (
        filter_logins_with_ip(logins, SUCCESS)
        .groupBy("user_id", "ip")
        .agg(F.min(F.struct("ts", "seq")).alias("debut"))
    )
    return lookup_join(alerts, first_successes, ["user_id", "ip"], "left").select(
        "user_id",
        F.col("seq").alias("success_seq"),
        F.col("ts").alias("success_ts"),
        "ip",
        "fail_count",
        F.col("run.ts").alias("first_fail_ts"),
        (F.col("debut.seq") == F.col("seq")).alias("new_ip"),
    )


def build_spray_alerts(
    spans: DataFrame, windows: SlidingWindow, min_accounts: int
) -> DataFrame:
    """Build alerts from failure spans per ``ip`` and ``user_id`` that have ``cnt``, ``earliest`` and ``latest``."""
    return (
        explode_windows(spans, windows)
        .groupBy("window_end", "ip")
        .agg(
            F.count_distinct("user_id").alias("accounts"),
            F.sum("cnt").alias("fails"),
            F.min("earliest").alias("first_fail_ts"),
            F.max("latest").alias("last_fail_ts"),
        )
        .filter(F.col("accounts") >= min_accounts)
    )


def login_spray_ips(
    logins: DataFrame,
    *,
    size: timedelta = 10 * MINUTE,
    slide: timedelta = 5 * MINUTE,
    min_accounts: int = 10,
) -> DataFrame:
    """Find IP addresses with failed logins on many accounts in one sliding window, which per-account alerts miss."""
    windows = SlidingWindow(size, slide)
    ts = F.col("ts")
    failures = drop_nulls(filter_logins_with_ip(logins, FAIL), "ts").withColumns(
        {"cnt": F.lit(1), "earliest": ts, "latest": ts}
    )
    return build_spray_alerts(
        failures.select("*", *windows.span(ts)), windows, min_accounts
    )


def failed_login_rings(logins: DataFrame) -> DataFrame:
    """Assign each account to a ring: the connected component of accounts linked by failures from shared IPs.

    Each user of an IP address is linked to that address's smallest user id, so even a heavily shared address
    adds only one edge per user.
    """
    user_ips = materialize(
        filter_logins_with_ip(logins, FAIL).select("user_id", "ip").distinct()
    )
    min_user_per_ip = user_ips.groupBy("ip").agg(F.min("user_id").alias("node"))
    edges = lookup_join(user_ips, min_user_per_ip, ["ip"]).select(
        F.col("user_id").alias("a"), F.col("node").alias("b")
    )
    members = materialize(
        connected_components(edges).join(
            min_user_per_ip.groupBy("node").count(), "node", "left"
        )
    )
    rings = members.groupBy("component").agg(
        F.min("node").alias("ring_id"),
        F.count("*").alias("ring_users"),
        F.sum("count").alias("ring_ips"),
    )
    users = members.select(F.col("node").alias("user_id"), "component")
    return lookup_join(users, rings, ["component"]).drop("component")
