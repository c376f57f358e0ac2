"""Queries for unique visitor counts and retention."""

from pyspark.sql import DataFrame, SparkSession

from clickweir.plans import visitors
from clickweir.queries import duck
from clickweir.queries.folders import load, create_temp_output, replay
from clickweir.sources.logs import BEHAVIOR
from clickweir.streaming import visitors as live

VISITS = f"(SELECT *, {duck.HOUR_END} AS window_end FROM {duck.VIEWS} WHERE user_id IS NOT NULL)"

UNIQUE_VISITORS_SQL = (
    f"SELECT window_end, count(DISTINCT user_id) AS uv FROM {VISITS} GROUP BY ALL"
)


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a table with exact unique visitor counts per hour."""
    return create_temp_output(spark).store(
        "unique_visitors", visitors.unique_visitors(load(spark, data_dir, BEHAVIOR))
    )


def unique_visitors_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every hourly unique visitor count emitted by the streaming job."""
    return replay(spark, data_dir, live.unique_visitors_stream, BEHAVIOR.name).read(
        "visitors"
    )


HIDDEN_VISITORS_SQL = f"""
    SELECT window_end, count(DISTINCT bit_index) AS uv, count(DISTINCT user_id) AS exact_uv, exact_uv - uv AS hidden
    FROM (SELECT *, list_reduce([CAST(ascii(c) AS BIGINT) FOR c IN string_split(CAST(user_id AS VARCHAR), '')],
                                lambda h, c: (61 * h + c) % 1073741824) AS bit_index
          FROM {VISITS})
    GROUP BY window_end
"""


def unique_visitors_bloom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a table with Bloom filter and exact unique visitor counts per hour."""
    counts_df = visitors.unique_visitors_bloom(load(spark, data_dir, BEHAVIOR))
    return create_temp_output(spark).store("unique_visitors_bloom", counts_df)


HASHED_VISITORS_SQL = f"SELECT window_end, uv FROM ({HIDDEN_VISITORS_SQL})"


def unique_visitors_bloom_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly Bloom filter visitor counts after the streaming job's final upsert."""
    output = replay(spark, data_dir, live.unique_visitors_bloom_upsert, BEHAVIOR.name)
    return output.read("visitors")


RUNNING_VISITOR_COUNTS_SQL = f"""
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY window_end ORDER BY seq) AS uv
    FROM (SELECT seq, window_end, seq = min(seq) OVER (PARTITION BY window_end, user_id) AS is_new FROM {VISITS})
"""


def running_visitor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hour's running unique visitor count after every view, in arrival order."""
    return visitors.running_visitor_counts(load(spark, data_dir, BEHAVIOR))


SLIDING_UNIQUE_VISITORS_SQL = f"""
    SELECT {duck.to_timestamp("w")} AS window_end, count(*) AS views, count(DISTINCT user_id) AS uv
    FROM {duck.explode_windows(duck.VIEWS, 3600, 300)} GROUP BY ALL
"""


def sliding_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact view and unique visitor counts per one-hour window, sliding every five minutes."""
    return visitors.sliding_unique_visitors(load(spark, data_dir, BEHAVIOR))


VISITOR_RETENTION_SQL = f"""
    WITH cohorts AS (
        SELECT *, count(*) OVER (PARTITION BY cohort_day) AS cohort_size
        FROM (SELECT user_id, min({duck.to_utc_date()}) AS cohort_day FROM {VISITS} GROUP BY ALL)
    )
    SELECT *, visitors / cohort_size AS retention
    FROM (SELECT cohort_day, CAST({duck.to_utc_date()} - cohort_day AS INTEGER) AS day_offset,
                 count(DISTINCT user_id) AS visitors, cohort_size
          FROM {VISITS} JOIN cohorts USING (user_id) GROUP BY ALL)
"""


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for visitor cohorts defined by first visit date."""
    return visitors.visitor_retention(load(spark, data_dir, BEHAVIOR))


def visitor_sketch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unique visitors per hour, per day and overall from stored hourly sketches."""
    return visitors.visitor_sketch_rollup(
        create_temp_output(spark), load(spark, data_dir, BEHAVIOR)
    )


def daily_visitors_approx_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every trailing 24-hour unique visitor estimate emitted by the streaming job."""
    return replay(
        spark, data_dir, live.daily_visitors_approx_stream, BEHAVIOR.name
    ).read("visitors")


def category_audience_overlap_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of visitors shared by each pair of categories."""
    return visitors.category_audience_overlap_approx(load(spark, data_dir, BEHAVIOR))
