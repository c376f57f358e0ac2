"""Advertising analyses: the daily click limit for fraud prevention, clicks by region and purchase attribution."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.functions.times import (
    DAY,
    HOUR,
    SECOND,
    period_end,
    shift_timestamp,
    utc_day,
)
from clickweir.operators.frames import union_and_sum, union_all_by_name
from clickweir.operators.joins import lookup_join, asof_join
from clickweir.operators.sequences import numbered
from clickweir.operators.similarity import find_similar_sets
from clickweir.operators.windows import SlidingWindow, count_spans, sum_per_window
from clickweir.plans.events import BUY, is_behavior, drop_nulls
from clickweir.session import materialize

DAILY_LIMIT = 100
REQUIRED_COLUMNS = ("user_id", "ad_id", "ts")
QUOTA_KEYS = ["user_id", "ad_id", "click_day"]
KEPT = "kept"
WARNED = "warned"
DROPPED = "dropped"
INVALID = "invalid"

# Maps each output table to the click statuses routed to it.
CLICK_STATUS_TABLES = {
    "kept": [KEPT],
    "warnings": [WARNED],
    "unbillable": [DROPPED, INVALID],
}


def count_daily_clicks(clicks: DataFrame) -> DataFrame:
    """Count ``clicks`` per user, ad and UTC day."""
    return (
        _with_click_day(clicks).groupBy(*QUOTA_KEYS).agg(F.count("*").alias("clicks"))
    )


def with_click_status(
    clicks: DataFrame, limit: int, counted: DataFrame | None = None
) -> DataFrame:
    """Return valid clicks with ``click_day`` and ``status``: kept up to the limit, warned once, then dropped.

    ``counted`` is the ``count_daily_clicks`` output for clicks that precede all of ``clicks``. Only the clicks
    of users who exceed the limit are sorted.
    """
    totals = count_daily_clicks(clicks).withColumn("earlier", F.lit(0))
    if counted is not None:
        totals = union_and_sum(
            QUOTA_KEYS, totals, counted.withColumnRenamed("clicks", "earlier")
        )
    over_limit_keys = materialize(
        totals.filter(F.col("clicks") + F.col("earlier") > limit).drop("clicks")
    )
    within_limit_clicks = lookup_join(
        _with_click_day(clicks), over_limit_keys, QUOTA_KEYS, "left_anti"
    ).withColumn("status", F.lit(KEPT))
    numbered_clicks = numbered(
        lookup_join(_with_click_day(clicks), over_limit_keys, QUOTA_KEYS, "left_semi"),
        QUOTA_KEYS,
        "number",
    )
    click_number = F.col("number")
    if counted is not None:
        numbered_clicks = lookup_join(numbered_clicks, over_limit_keys, QUOTA_KEYS)
        click_number = click_number + F.col("earlier")
    status = (
        F.when(click_number <= limit, KEPT)
        .when(click_number == limit + 1, WARNED)
        .otherwise(DROPPED)
    )
    return within_limit_clicks.unionByName(
        numbered_clicks.withColumn("status", status).drop("earlier", "number")
    )


def filter_kept_clicks(clicks_with_status: DataFrame) -> DataFrame:
    """Filter the output of ``with_click_status`` to clicks within the daily limit."""
    return clicks_with_status.filter(F.col("status") == KEPT).drop(
        "click_day", "status"
    )


def build_limit_warnings(clicks_with_status: DataFrame, limit: int) -> DataFrame:
    """Build one warning per user, ad and day that exceeded the limit, from the output of ``with_click_status``."""
    message = F.lit(f"click over {limit} times today").alias("message")
    return clicks_with_status.filter(F.col("status") == WARNED).select(
        *QUOTA_KEYS, F.col("ts").alias("warned_ts"), message
    )


def ad_click_blacklist(clicks: DataFrame, *, limit: int = DAILY_LIMIT) -> DataFrame:
    """Return each click's status under the daily limit per user and ad, with ``blocked_until`` if suppressed."""
    clicks = clicks.select("seq", *REQUIRED_COLUMNS)
    is_invalid = (
        F.col("user_id").isNull() | F.col("ad_id").isNull() | F.col("ts").isNull()
    )
    blocked_until = F.when(F.col("status") != KEPT, period_end("ts", DAY))
    return union_all_by_name(
        with_click_status(clicks, limit)
        .drop("click_day")
        .withColumn("blocked_until", blocked_until),
        clicks.filter(is_invalid).withColumn("status", F.lit(INVALID)),
    )


def ad_clicks_by_province(
    clicks: DataFrame,
    *,
    limit: int = DAILY_LIMIT,
    size: timedelta = HOUR,
    slide: timedelta = 5 * SECOND,
) -> DataFrame:
    """Count clicks within the daily limit per province and sliding window."""
    windows = SlidingWindow(size, slide)
    spans = count_spans(
        filter_kept_clicks(with_click_status(clicks, limit)), ["province"], windows
    )
    return sum_per_window(spans, ["province"], windows).select(
        "province", "window_end", "cnt"
    )


def ad_fraud_impact(clicks: DataFrame, *, limit: int = DAILY_LIMIT) -> DataFrame:
    """Summarize billable clicks, suppressed clicks and user counts per ad and day."""
    billable_count = F.least("clicks", F.lit(limit))
    return (
        count_daily_clicks(clicks)
        .groupBy("ad_id", "click_day")
        .agg(
            F.sum("clicks").alias("total_clicks"),
            F.sum(billable_count).alias("kept_clicks"),
            F.sum(F.col("clicks") - billable_count).alias("dropped_clicks"),
            F.count("*").alias("users"),
            F.count_if(F.col("clicks") > limit).alias("blacklisted_users"),
        )
        .withColumn("dropped_share", F.col("dropped_clicks") / F.col("total_clicks"))
    )


def click_limit_sensitivity(
    clicks: DataFrame, *, limits: tuple[int, ...] = (10, 25, 50, 100, 200, 500)
) -> DataFrame:
    """Compute the warnings and suppressed clicks under each candidate daily limit, to help tune the limit."""
    excess_clicks = F.greatest(F.col("clicks") - F.col("daily_limit"), F.lit(0))
    return (
        count_daily_clicks(clicks)
        .groupBy("clicks")
        .count()
        .withColumn("daily_limit", F.explode(F.lit(sorted(set(limits)))))
        .groupBy("daily_limit")
        .agg(
            F.sum(F.when(excess_clicks > 0, F.col("count")).otherwise(0)).alias(
                "warnings"
            ),
            F.sum(excess_clicks * F.col("count")).alias("dropped_clicks"),
            (
                F.sum(excess_clicks * F.col("count"))
                / F.sum(F.col("clicks") * F.col("count"))
            ).alias("dropped_share"),
        )
    )


def ad_purchase_attribution(
    behavior: DataFrame,
    clicks: DataFrame,
    *,
    limit: int = DAILY_LIMIT,
    within: timedelta = DAY,
) -> DataFrame:
    """Attribute each purchase to the buyer's last billable click at most ``within`` earlier, if there is one."""
    purchases = drop_nulls(behavior.filter(is_behavior(BUY)), "user_id", "ts").select(
        "user_id", "seq", "item_id", "ts"
    )
    billable_clicks = materialize(
        filter_kept_clicks(
            with_click_status(clicks.select("seq", *REQUIRED_COLUMNS), limit)
        )
    )
    matched = asof_join(
        purchases, billable_clicks, ["user_id"], F.col("ts"), tie_is_before=True
    )
    attributed_click = F.when(
        F.col("ts") <= shift_timestamp("before.ts", within), F.col("before")
    )
    return matched.select(
        F.col("seq").alias("buy_seq"),
        "user_id",
        "item_id",
        F.col("ts").alias("buy_ts"),
        attributed_click["seq"].alias("click_seq"),
        attributed_click["ad_id"].alias("ad_id"),
        attributed_click["ts"].alias("click_ts"),
    )


def lockstep_clickers_approx(
    clicks: DataFrame, *, similarity: float = 0.8, min_ads: int = 8
) -> DataFrame:
    """Find account pairs that click nearly the same ads, a sign of click farms staying under the daily limit."""
    memberships = (
        drop_nulls(clicks, "user_id", "ad_id")
        .select("user_id", "ad_id")
        .toDF("owner", "element")
    )
    return find_similar_sets(memberships, similarity, min_ads).toDF(
        "user_a", "user_b", "shared_ads", "similarity"
    )


def _with_click_day(clicks: DataFrame) -> DataFrame:
    return drop_nulls(clicks, *REQUIRED_COLUMNS).withColumn("click_day", utc_day("ts"))
