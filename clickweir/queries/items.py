"""Item ranking, trend and count queries."""

from pyspark.sql import DataFrame, SparkSession

from clickweir.operators.ranking import apply_changelog
from clickweir.plans import items
from clickweir.queries import duck
from clickweir.queries.folders import load, create_temp_output, replay
from clickweir.sources.logs import BEHAVIOR
from clickweir.sources.topics import EARLIEST
from clickweir.streaming import items as live

ITEM_VIEWS = f"(SELECT * FROM {duck.VIEWS} WHERE item_id IS NOT NULL)"
WINDOWED_VIEWS = duck.explode_windows(ITEM_VIEWS, 3600, 300)

HOT_ITEMS_SQL = duck.top_keys_per_window(WINDOWED_VIEWS, "item_id")


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the top five items by views over one-hour windows that slide every five minutes."""
    return create_temp_output(spark).store(
        "hot_items", items.hot_items(load(spark, data_dir, BEHAVIOR))
    )


def hot_items_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all item rankings emitted by the streaming job."""
    return replay(spark, data_dir, live.hot_items_stream, BEHAVIOR.name).read("ranking")


NUMBERED_HOT_ITEMS_SQL = f"SELECT item_id, cnt, window_end, CAST(rank AS BIGINT) AS row_num FROM ({HOT_ITEMS_SQL})"


def hot_items_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final rankings after applying the streaming SQL job's full changelog."""
    output = replay(spark, data_dir, live.hot_items_sql, BEHAVIOR.name)
    return apply_changelog(output.read("changelog"))


def hot_items_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final rankings after applying the changelog derived from the per-item sliding-window count table."""
    output = replay(spark, data_dir, live.hot_items_table, BEHAVIOR.name)
    return apply_changelog(output.read("result").drop("label"))


TOPIC_VIEWS = f"""(
    SELECT n2 AS item_id, n5 AS t
    FROM {duck.parse_csv_fields("(SELECT DISTINCT * FROM topic_records WHERE topic = 'behavior')", "payload")}
    WHERE n1 IS NOT NULL AND n2 IS NOT NULL AND TRY_CAST(n3 AS INTEGER) IS NOT NULL
      AND f[4] = 'pv' AND n5 BETWEEN 0 AND 4102444799
)"""
HOT_ITEMS_FROM_TOPIC_SQL = duck.top_keys_per_window(
    duck.explode_windows(TOPIC_VIEWS, 3600, 300), "item_id"
)


def hot_items_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all item rankings emitted when consuming the ``behavior`` topic from the earliest offset."""
    output = replay(
        spark,
        data_dir,
        live.hot_items_from_topic,
        "topic_records",
        topic="behavior",
        start=EARLIEST,
    )
    return output.read("ranking")


HOT_ITEMS_REPORT_SQL = f"""
    SELECT window_end,
           '时间：' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
           || string_agg('Top' || rank || ': 商品ID=' || item_id || '  访问量=' || cnt || chr(10), '' ORDER BY rank)
           || repeat('=', 21) || chr(10) AS report
    FROM ({HOT_ITEMS_SQL}) GROUP BY window_end
"""


def hot_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each window's item ranking as a text report."""
    return items.hot_items_report(load(spark, data_dir, BEHAVIOR))


WATERMARKED_VIEWS = f"""(
    SELECT * FROM (SELECT *, max(t) OVER {duck.PRECEDING_ROWS_WINDOW} AS seen FROM {duck.BEHAVIOR})
    WHERE behavior = 'pv' AND item_id IS NOT NULL
)"""
ON_TIME_VIEWS = f"(SELECT * FROM {duck.explode_windows(WATERMARKED_VIEWS, 3600, 300)} WHERE seen IS NULL OR seen < w)"
HOT_ITEMS_CORRECTIONS_SQL = f"""
    WITH published AS ({duck.top_keys_per_window(ON_TIME_VIEWS, "item_id")}), truth AS ({HOT_ITEMS_SQL})
    SELECT false AS is_add, * FROM (FROM published EXCEPT FROM truth)
    UNION ALL SELECT true, * FROM (FROM truth EXCEPT FROM published)
"""


def hot_items_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retractions and inserts that correct the initially published rankings for late-arriving views."""
    return items.hot_items_corrections(load(spark, data_dir, BEHAVIOR))


HOT_ITEM_STREAKS_SQL = f"""
    SELECT item_id, min(window_end) AS first_window_end, max(window_end) AS last_window_end, count(*) AS windows,
           min(rank) AS best_rank, max(cnt) AS peak_cnt
    FROM (SELECT *, epoch(window_end) / 300 - row_number() OVER (PARTITION BY item_id ORDER BY window_end) AS streak
          FROM ({HOT_ITEMS_SQL}))
    GROUP BY item_id, streak
"""


def hot_item_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's streaks of consecutive windows in the top five."""
    return items.hot_item_streaks(load(spark, data_dir, BEHAVIOR))


HOT_ITEMS_PER_CATEGORY_SQL = f"""
    SELECT *,
           CAST(row_number() OVER (PARTITION BY window_end, category_id ORDER BY cnt DESC, item_id) AS INTEGER) AS rank,
           cnt / sum(cnt) OVER (PARTITION BY window_end, category_id) AS share
    FROM (SELECT {duck.HOUR_END} AS window_end, category_id, item_id, count(*) AS cnt
          FROM {ITEM_VIEWS} WHERE category_id IS NOT NULL GROUP BY ALL)
    QUALIFY rank <= 5
"""


def hot_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five items by views per hour and category."""
    return items.hot_items_per_category(load(spark, data_dir, BEHAVIOR))


HOT_ITEMS_BY_VISITORS_SQL = duck.top_keys_per_window(
    f"(SELECT * FROM {WINDOWED_VIEWS} WHERE user_id IS NOT NULL)",
    "item_id",
    "count(DISTINCT user_id)",
    "uv",
)


def hot_items_by_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five items by unique visitors per one-hour sliding window."""
    return items.hot_items_by_visitors(load(spark, data_dir, BEHAVIOR))


RISING_ITEMS_SQL = f"""
    WITH counts AS (SELECT w, item_id, count(*) AS cnt FROM {WINDOWED_VIEWS} GROUP BY ALL)
    SELECT *, CAST(row_number() OVER (PARTITION BY window_end ORDER BY gain DESC, item_id) AS INTEGER) AS rank
    FROM (SELECT {duck.to_timestamp("this.w")} AS window_end, this.item_id, this.cnt,
                 coalesce(earlier.cnt, 0) AS previous_cnt, this.cnt - coalesce(earlier.cnt, 0) AS gain
          FROM counts this LEFT JOIN counts earlier ON earlier.item_id = this.item_id AND earlier.w = this.w - 3600)
    WHERE gain > 0 QUALIFY rank <= 5
"""


def rising_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five items with the largest hour-over-hour increase in views per window."""
    return items.rising_items(load(spark, data_dir, BEHAVIOR))


CATEGORY_WINDOW_COUNTS_SQL = f"""
    SELECT {duck.to_timestamp("w - 1500")} AS window_start, {duck.to_timestamp("w")} AS window_end, category_id, behavior,
           count(*) AS cnt
    FROM {duck.explode_windows(duck.BEHAVIOR, 1500, 600)} GROUP BY ALL
"""


def category_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per category and behaviour over 25-minute windows that slide every 10 minutes."""
    return items.category_window_counts(load(spark, data_dir, BEHAVIOR))


ITEM_DAILY_COUNTS_SQL = f"""
    SELECT {duck.to_utc_date()} AS event_day, item_id,
           count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'cart') AS carts,
           count(*) FILTER (behavior = 'fav') AS favs, count(*) FILTER (behavior = 'buy') AS buys,
           {duck.to_timestamp("max(t)")} AS last_ts
    FROM {duck.BEHAVIOR} WHERE item_id IS NOT NULL AND t IS NOT NULL AND behavior IN ('pv', 'cart', 'fav', 'buy')
    GROUP BY ALL
"""


def item_daily_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table of daily counts per item after all micro-batches have been upserted."""
    return replay(spark, data_dir, live.item_daily_counts_upsert, BEHAVIOR.name).read(
        "item_daily_counts"
    )


ITEMS_BOUGHT_TOGETHER_SQL = f"""
    WITH contents AS (
        SELECT *, count(*) OVER (PARTITION BY item_id) AS baskets
        FROM (SELECT DISTINCT user_id, {duck.to_utc_date()} AS bought_on, item_id FROM {duck.BEHAVIOR}
              WHERE behavior = 'buy' AND user_id IS NOT NULL AND item_id IS NOT NULL AND t IS NOT NULL)
    )
    SELECT *, together * (SELECT count(DISTINCT (user_id, bought_on)) FROM contents) / (baskets_a * baskets_b) AS lift
    FROM (SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS together,
                 a.baskets AS baskets_a, b.baskets AS baskets_b
          FROM contents a JOIN contents b USING (user_id, bought_on) WHERE a.item_id < b.item_id GROUP BY ALL)
    WHERE together > 1
"""


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item pairs that co-occur in at least two daily baskets, with their lift."""
    return items.items_bought_together(load(spark, data_dir, BEHAVIOR))
