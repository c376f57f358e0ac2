"""Queries for shopper event sequences, funnels and sessions."""

from pyspark.sql import DataFrame, SparkSession

from clickweir.plans import shoppers
from clickweir.queries import duck
from clickweir.queries.folders import load, create_temp_output, replay
from clickweir.sources.logs import BEHAVIOR
from clickweir.streaming import shoppers as live

EVENTS = f"(SELECT * FROM {duck.BEHAVIOR} WHERE user_id IS NOT NULL AND t IS NOT NULL)"

BEHAVIOR_TRANSITIONS_SQL = f"""
    SELECT from_behavior, behavior AS to_behavior, count(*) AS transitions,
           count(*) FILTER (item_id = from_item) AS same_item, count(DISTINCT user_id) AS users
    FROM (SELECT *, lag(behavior) OVER steps AS from_behavior, lag(item_id) OVER steps AS from_item,
                 t - lag(t) OVER steps AS gap
          FROM {EVENTS} WINDOW steps AS (PARTITION BY user_id ORDER BY t, seq))
    WHERE gap < 1800 AND from_behavior IN ('pv', 'cart', 'fav', 'buy') AND behavior IN ('pv', 'cart', 'fav', 'buy')
    GROUP BY ALL
"""


def behavior_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between a user's consecutive actions that are less than 30 minutes apart."""
    return shoppers.behavior_transitions(load(spark, data_dir, BEHAVIOR))


VIEW_TO_BUY_MATCHES_SQL = f"""
    SELECT user_id, item_id, v.seq AS view_seq, {duck.to_timestamp("v.t")} AS view_ts,
           b.seq AS buy_seq, {duck.to_timestamp("b.t")} AS buy_ts
    FROM {EVENTS} v JOIN {EVENTS} b USING (user_id, item_id)
    WHERE v.behavior = 'pv' AND b.behavior = 'buy' AND (b.t, b.seq) > (v.t, v.seq) AND b.t - v.t < 3600
    QUALIFY row_number() OVER (PARTITION BY v.seq ORDER BY b.t, b.seq) = 1
"""


def view_to_buy_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each view to the user's next purchase of the same item within one hour."""
    return shoppers.view_to_buy_matches(load(spark, data_dir, BEHAVIOR))


ABANDONED_CARTS_SQL = f"""
    SELECT user_id, item_id, seq AS cart_seq, {duck.to_timestamp("t")} AS cart_ts, {duck.to_timestamp("t + 900")} AS timeout_ts
    FROM {EVENTS} c
    WHERE behavior = 'cart' AND item_id IS NOT NULL AND NOT EXISTS (
        FROM {EVENTS} b WHERE b.behavior = 'buy' AND b.user_id = c.user_id AND b.item_id = c.item_id
                          AND (b.t, b.seq) > (c.t, c.seq) AND b.t - c.t < 900
    )
"""


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a table with add-to-cart events that have no matching purchase within 15 minutes."""
    return create_temp_output(spark).store(
        "abandoned_carts", shoppers.abandoned_carts(load(spark, data_dir, BEHAVIOR))
    )


def abandoned_carts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every abandoned-cart reminder emitted by the streaming job."""
    return replay(spark, data_dir, live.abandoned_carts_stream, BEHAVIOR.name).read(
        "reminders"
    )


DISTINCT_EVENTS_SQL = f"""
    SELECT DISTINCT user_id, item_id, category_id, behavior, {duck.to_timestamp("t")} AS ts
    FROM {duck.BEHAVIOR} WHERE t IS NOT NULL
"""


def behavior_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated events of the behavior stream."""
    return replay(spark, data_dir, live.behavior_dedup_stream, BEHAVIOR.name).read(
        "events"
    )


PURCHASE_FUNNEL_SQL = f"""
    SELECT category_id, count(*) AS viewers, count(*) FILTER (story LIKE '%v%i%') AS interested,
           count(*) FILTER (story LIKE '%v%i%b%') AS buyers, buyers / viewers AS conversion
    FROM (SELECT category_id, string_agg(CASE behavior WHEN 'pv' THEN 'v' WHEN 'buy' THEN 'b' ELSE 'i' END, ''
                                         ORDER BY t, seq) AS story
          FROM {EVENTS} WHERE category_id IS NOT NULL AND behavior IN ('pv', 'cart', 'fav', 'buy')
          GROUP BY category_id, user_id)
    WHERE story LIKE '%v%' GROUP BY category_id
"""


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per category at each funnel stage: view, cart or favorite, then purchase."""
    return shoppers.purchase_funnel(load(spark, data_dir, BEHAVIOR))


USER_SESSIONS_SQL = f"""
    SELECT user_id, {duck.to_timestamp("min(t)")} AS session_start, {duck.to_timestamp("max(t)")} AS session_end,
           count(*) AS event_count, count(*) FILTER (behavior = 'pv') AS views,
           count(*) FILTER (behavior = 'buy') AS buys, count(DISTINCT item_id) AS item_count
    FROM (SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id ORDER BY t, seq) AS visit
          FROM (SELECT *, t - lag(t) OVER (PARTITION BY user_id ORDER BY t, seq) AS gap FROM {EVENTS}))
    GROUP BY user_id, visit
"""


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per session, starting a new session after more than 30 minutes of inactivity."""
    return shoppers.user_sessions(load(spark, data_dir, BEHAVIOR))


WATERMARKED_ACTIONS = f"""(
    SELECT * FROM (SELECT *, max(t) OVER {duck.PRECEDING_ROWS_WINDOW} AS watermark FROM {duck.BEHAVIOR})
    WHERE behavior IN ('cart', 'buy') AND user_id IS NOT NULL AND category_id IS NOT NULL AND t IS NOT NULL
)"""
CART_CONVERSION_SQL = f"""
    SELECT {duck.to_timestamp("w")} AS window_end, category_id, count(*) FILTER (carted) AS cart_users,
           count(*) FILTER (bought) AS buyers, count(*) FILTER (carted AND bought) AS converted,
           converted / nullif(cart_users, 0) AS conversion
    FROM (SELECT w, category_id, user_id, bool_or(behavior = 'cart') AS carted, bool_or(behavior = 'buy') AS bought
          FROM {duck.explode_windows(WATERMARKED_ACTIONS, 3600, 300)} WHERE watermark IS NULL OR watermark < w GROUP BY ALL)
    GROUP BY w, category_id
"""


def cart_conversion_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each category's cart users who also bought in it, per hour, sliding every five minutes."""
    return replay(spark, data_dir, live.cart_conversion_stream, BEHAVIOR.name).read(
        "conversion"
    )
