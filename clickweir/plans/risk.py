"""Suspicious account detection across the ad click, login and shopping logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.operators.frames import union_and_sum
from clickweir.operators.graphs import nearest_sources
from clickweir.plans.ads import DAILY_LIMIT, count_daily_clicks
from clickweir.plans.events import BUY, VIEW, action_counts, is_behavior, drop_nulls
from clickweir.plans.logins import SUCCESS, login_fail_pairs, filter_logins_with_ip


def get_blacklisted_users(clicks: DataFrame, limit: int) -> DataFrame:
    """Return the users who exceeded the daily click limit, with their violation count and total excess clicks."""
    return (
        count_daily_clicks(clicks)
        .filter(F.col("clicks") > limit)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("blacklist_warnings"),
            F.sum(F.col("clicks") - limit).alias("dropped_clicks"),
        )
    )


def user_risk_profile(
    clicks: DataFrame,
    logins: DataFrame,
    behavior: DataFrame,
    *,
    limit: int = DAILY_LIMIT
) -> DataFrame:
    """Build a risk profile for each account with a click-fraud warning or two login failures in quick succession."""
    shopping_events = drop_nulls(behavior, "user_id", "ts").filter(
        is_behavior(VIEW, BUY)
    )
    profiles = union_and_sum(
        ["user_id"],
        get_blacklisted_users(clicks, limit),
        login_fail_pairs(logins)
        .groupBy("user_id")
        .agg(F.count("*").alias("fail_pairs")),
        shopping_events.groupBy("user_id").agg(*action_counts("views", "buys")),
    )
    return profiles.filter(
        (F.col("blacklist_warnings") > 0) | (F.col("fail_pairs") > 0)
    )


def blacklist_exposure_hops(
    clicks: DataFrame, logins: DataFrame, *, limit: int = DAILY_LIMIT
) -> DataFrame:
    """Count the hops from each account to the nearest blacklisted user via IP addresses shared by successful logins."""
    memberships = filter_logins_with_ip(logins, SUCCESS).select(
        F.col("user_id").alias("node"), F.col("ip").alias("group")
    )
    sources = get_blacklisted_users(clicks, limit).select(
        F.col("user_id").alias("node")
    )
    return nearest_sources(memberships, sources).toDF(
        "user_id", "hops", "source_user_id"
    )
