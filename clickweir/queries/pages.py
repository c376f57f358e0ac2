"""Queries for page rankings, late requests and navigation analysis."""

from pyspark.sql import DataFrame, SparkSession

from clickweir.plans import pages
from clickweir.queries import duck
from clickweir.queries.folders import load, create_temp_output, replay
from clickweir.sources.logs import ACCESS
from clickweir.streaming import pages as live

REQUESTS = f"""(
    SELECT *, max(t) OVER {duck.PRECEDING_ROWS_WINDOW} - 1 AS watermark
    FROM {duck.ACCESS_LINES} WHERE url <> '' AND t IS NOT NULL
)"""
WINDOWED_REQUESTS = duck.explode_windows(REQUESTS, 600, 5)
ACCEPTED_REQUESTS = (
    f"(SELECT * FROM {WINDOWED_REQUESTS} WHERE watermark IS NULL OR watermark < w + 60)"
)

HOT_PAGES_SQL = duck.top_keys_per_window(WINDOWED_REQUESTS, "url")


def hot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a table with the top five URLs per 10-minute window, sliding every five seconds."""
    return create_temp_output(spark).store(
        "hot_pages", pages.hot_pages(load(spark, data_dir, ACCESS))
    )


REVISED_HOT_PAGES_SQL = duck.top_keys_per_window(ACCEPTED_REQUESTS, "url")


def hot_pages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming job's stored page rankings after all late updates are applied."""
    return replay(spark, data_dir, live.hot_pages_stream, ACCESS.name).read("ranking")


def hot_pages_live_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every intermediate page ranking pushed to dashboards."""
    return replay(spark, data_dir, live.hot_pages_live_updates, ACCESS.name).read(
        "updates"
    )


HOT_PAGES_REVISIONS_SQL = f"""
    SELECT {duck.to_timestamp("w")} AS window_end, url,
           count(*) FILTER (watermark IS NULL OR watermark < w) AS first_cnt, count(*) AS final_cnt
    FROM {ACCEPTED_REQUESTS} GROUP BY w, url HAVING final_cnt > first_cnt
"""


def hot_pages_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page counts that were updated within the one-minute allowed lateness."""
    return pages.hot_pages_revisions(load(spark, data_dir, ACCESS))


LATE_PAGE_REQUESTS_SQL = f"""
    SELECT seq, ip, user_id, {duck.to_timestamp("t")} AS ts, method, url, {duck.to_timestamp("watermark")} AS watermark_ts
    FROM {REQUESTS} WHERE {duck.floor_to_interval(5)} + 660 <= watermark
"""


def late_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the requests that arrived too late for all of their windows, so they can be replayed."""
    return create_temp_output(spark).store(
        "late_page_requests", pages.late_page_requests(load(spark, data_dir, ACCESS))
    )


def heavy_pages_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy hitters: URLs with at least 1% of an hour's requests."""
    return pages.heavy_pages_approx(load(spark, data_dir, ACCESS))


PAGERANK_ITERATION_TEMPLATE = """,
    scores{after} AS MATERIALIZED (
        SELECT url, moves_in, moves_out, 0.85 * coalesce(received, 0)
               + (0.15 + 0.85 * (SELECT coalesce(sum(score), 0) FROM scores{before} WHERE moves_out = 0))
                 / count(*) OVER () AS score
        FROM scores{before} LEFT JOIN (
            SELECT target AS url, sum(score / moves_out) AS received
            FROM moves JOIN scores{before} ON url = source GROUP BY target
        ) USING (url)
    )"""
PAGE_NAVIGATION_RANK_SQL = f"""
    WITH moves AS MATERIALIZED (
        SELECT lag(url) OVER visit AS source, url AS target FROM {REQUESTS}
        WINDOW visit AS (PARTITION BY ip ORDER BY t, seq) QUALIFY source <> url AND t - lag(t) OVER visit <= 1800
    ), scores0 AS MATERIALIZED (
        SELECT url, (SELECT count(*) FROM moves WHERE target = url) AS moves_in,
               (SELECT count(*) FROM moves WHERE source = url) AS moves_out, 1 / count(*) OVER () AS score
        FROM (SELECT DISTINCT url FROM {REQUESTS})
    ){"".join(PAGERANK_ITERATION_TEMPLATE.format(before=step, after=step + 1) for step in range(20))}
    SELECT * FROM scores20
"""


def page_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each URL's PageRank over the graph of page-to-page transitions."""
    return pages.page_navigation_rank(load(spark, data_dir, ACCESS))


SESSIONIZED_REQUESTS = f"""(
    SELECT *, sum(starts) OVER (ORDER BY ip, t, seq) AS visit
    FROM (SELECT *, CAST(coalesce(t - lag(t) OVER (PARTITION BY ip ORDER BY t, seq) > 1800, true) AS INTEGER) AS starts
          FROM {REQUESTS})
)"""
PAGE_ENGAGEMENT_SQL = f"""
    SELECT {duck.to_utc_date()} AS request_day, url, count(*) AS requests, count(DISTINCT visit) AS visits,
           count(*) FILTER (starts = 1) AS entries, count(*) FILTER (dwell IS NULL) AS exits,
           count(*) FILTER (starts = 1 AND dwell IS NULL) AS bounces, avg(dwell) AS mean_dwell_s
    FROM (SELECT *, lead(t) OVER (PARTITION BY visit ORDER BY t, seq) - t AS dwell FROM {SESSIONIZED_REQUESTS}) GROUP BY ALL
"""


def page_engagement_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute entries, exits, bounces and mean dwell time per day and page."""
    return pages.page_engagement_daily(load(spark, data_dir, ACCESS))


FREQUENT_PAGE_PATHS_SQL = f"""
    WITH RECURSIVE steps AS MATERIALIZED (
        SELECT visit, url, row_number() OVER (ORDER BY visit, t, seq) AS step, max(visit) OVER () AS all_visits
        FROM (SELECT * FROM {SESSIONIZED_REQUESTS} QUALIFY url IS DISTINCT FROM lag(url) OVER (PARTITION BY visit ORDER BY t, seq))
    ), paths AS (
        SELECT visit, step, url AS path, 1 AS path_length, all_visits FROM steps
        UNION ALL
        SELECT s.visit, s.step, p.path || ' ' || s.url, p.path_length + 1, s.all_visits
        FROM paths p JOIN steps s ON s.visit = p.visit AND s.step = p.step + 1
        QUALIFY count(DISTINCT s.visit) OVER (PARTITION BY p.path, s.url) >= greatest(5, s.all_visits / 1000)
    )
    SELECT path, path_length, count(DISTINCT visit) AS visits, visits / any_value(all_visits) AS visit_share
    FROM paths WHERE path_length > 1 GROUP BY path, path_length
"""


def frequent_page_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the navigation paths that occur in at least five sessions and at least 0.1% of all sessions."""
    return pages.frequent_page_paths(load(spark, data_dir, ACCESS))
