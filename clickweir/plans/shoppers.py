"""Shopper journey analytics: transitions, conversions, funnels and sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.functions.times import HOUR, MINUTE
from clickweir.operators.sequences import (
    find_consecutive_pairs,
    match_followed_by,
    compute_funnel,
    with_session_start,
)
from clickweir.operators.windows import SlidingWindow, explode_windows
from clickweir.plans.events import (
    ACTIONS,
    BUY,
    CART,
    FAVOURITE,
    VIEW,
    action_counts,
    is_behavior,
    drop_nulls,
)

USER_ITEM_KEYS = ["user_id", "item_id"]


def behavior_transitions(
    behavior: DataFrame, *, within: timedelta = 30 * MINUTE
) -> DataFrame:
    """Count transitions between each user's consecutive actions. An unknown action breaks the sequence."""
    events = drop_nulls(behavior, "user_id", "ts").select(
        "user_id", "ts", "seq", "item_id", "behavior"
    )
    known_actions = list(ACTIONS.values())
    return (
        find_consecutive_pairs(events, ["user_id"], within)
        .filter(
            F.col("first.behavior").isin(known_actions)
            & F.col("second.behavior").isin(known_actions)
        )
        .groupBy(
            F.col("first.behavior").alias("from_behavior"),
            F.col("second.behavior").alias("to_behavior"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_if(F.col("first.item_id") == F.col("second.item_id")).alias(
                "same_item"
            ),
            F.count_distinct("user_id").alias("users"),
        )
    )


def view_to_buy_matches(behavior: DataFrame, *, within: timedelta = HOUR) -> DataFrame:
    """Return each view followed in less than ``within`` by the same user's purchase of that item."""
    views = match_followed_by(
        drop_nulls(behavior, *USER_ITEM_KEYS, "ts"),
        USER_ITEM_KEYS,
        is_behavior(VIEW),
        is_behavior(BUY),
        within,
    )
    return drop_nulls(views, "follower").select(
        *USER_ITEM_KEYS,
        F.col("seq").alias("view_seq"),
        F.col("ts").alias("view_ts"),
        F.col("follower.seq").alias("buy_seq"),
        F.col("follower.ts").alias("buy_ts"),
    )


def find_abandoned_carts(behavior: DataFrame, within: timedelta) -> DataFrame:
    """Return the cart events, each with its ``deadline``, not followed by a purchase in ``behavior`` before that deadline."""
    carts = match_followed_by(
        drop_nulls(behavior, *USER_ITEM_KEYS, "ts"),
        USER_ITEM_KEYS,
        is_behavior(CART),
        is_behavior(BUY),
        within,
    )
    return carts.filter(F.col("follower").isNull()).drop("follower")


def format_cart_reminders(carts: DataFrame) -> DataFrame:
    """Project the output of ``find_abandoned_carts`` onto the cart reminder schema."""
    renamed = carts.withColumnsRenamed(
        {"seq": "cart_seq", "ts": "cart_ts", "deadline": "timeout_ts"}
    )
    return renamed.select(*USER_ITEM_KEYS, "cart_seq", "cart_ts", "timeout_ts")


def abandoned_carts(
    behavior: DataFrame, *, within: timedelta = 15 * MINUTE
) -> DataFrame:
    """Return the items added to a cart and not purchased before the ``within`` timeout."""
    return format_cart_reminders(find_abandoned_carts(behavior, within))


def compute_cart_conversion(spans: DataFrame, windows: SlidingWindow) -> DataFrame:
    """Count the users who added to cart, purchased or did both, per window and category, from cart and purchase spans."""
    grouped_by_user = explode_windows(spans, windows).groupBy(
        "window_end", "category_id", "user_id"
    )
    carted, bought = F.col("carted"), F.col("bought")
    return (
        grouped_by_user.agg(
            F.bool_or(is_behavior(CART)).alias("carted"),
            F.bool_or(is_behavior(BUY)).alias("bought"),
        )
        .groupBy("window_end", "category_id")
        .agg(
            F.count_if(carted).alias("cart_users"),
            F.count_if(bought).alias("buyers"),
            F.count_if(carted & bought).alias("converted"),
        )
        .withColumn("conversion", F.try_divide("converted", "cart_users"))
    )


def purchase_funnel(behavior: DataFrame) -> DataFrame:
    """Count the users per category at each funnel stage: view, then cart or favourite, then purchase."""
    stages = {
        "viewers": is_behavior(VIEW),
        "interested": is_behavior(CART, FAVOURITE),
        "buyers": is_behavior(BUY),
    }
    counts = compute_funnel(
        drop_nulls(behavior, "user_id", "category_id", "ts"),
        "category_id",
        "user_id",
        stages,
    )
    return counts.withColumn("conversion", F.col("buyers") / F.col("viewers"))


def user_sessions(behavior: DataFrame, *, gap: timedelta = 30 * MINUTE) -> DataFrame:
    """Return one summary row per user session. A session ends after more than ``gap`` of inactivity."""
    return (
        with_session_start(drop_nulls(behavior, "user_id", "ts"), ["user_id"], gap)
        .groupBy("user_id", "session_start")
        .agg(
            F.max("ts").alias("session_end"),
            F.count("*").alias("event_count"),
            *action_counts("views", "buys"),
            F.count_distinct("item_id").alias("item_count"),
        )
    )
