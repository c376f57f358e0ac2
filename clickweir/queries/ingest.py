"""Queries that ingest raw lines and topic messages into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.operators.frames import union_all_by_name
from clickweir.plans import site
from clickweir.queries import duck
from clickweir.queries.folders import load, create_temp_output, replay, table_path
from clickweir.session import create_scratch_dir
from clickweir.sources import topics
from clickweir.sources.logs import ACCESS, FEED_LINES, FEEDS, REQUEST_FIELD_POSITIONS
from clickweir.streaming import feeds, ingest
from clickweir.streaming.run import LATE, REJECTS_TABLE

VALIDATED_LINES = f"""(
    SELECT *, CASE WHEN width IS NULL THEN 'unknown_feed' WHEN coalesce(line, '') = '' THEN 'empty'
                   WHEN len(f) < width THEN 'too_few_fields'
                   WHEN t IS NULL OR (feed <> 'receipt' AND n1 IS NULL) OR (width = 5 AND n2 IS NULL)
                     OR (feed = 'behavior' AND TRY_CAST(n3 AS INTEGER) IS NULL) THEN 'bad_number'
                   WHEN t NOT BETWEEN 0 AND 4102444799 THEN 'bad_time' END AS reason
    FROM (SELECT *, CASE WHEN feed IN ('behavior', 'ad_click') THEN 5 WHEN feed IN ('login', 'order') THEN 4
                         WHEN feed = 'receipt' THEN 3 END AS width, [n1, n2, n3, n4, n5][width] AS t
          FROM {duck.parse_csv_fields("feed_lines", "line")})
)"""

TYPED_FEED_LINES_SQL = f"""
    WITH valid AS (SELECT *, {duck.to_timestamp("t")} AS ts FROM {VALIDATED_LINES} WHERE reason IS NULL)
    SELECT seq, feed, ts, n1 AS user_id, n2 AS item_id, CAST(n3 AS INTEGER) AS category_id, f[4] AS behavior
    FROM valid WHERE feed = 'behavior'
    UNION ALL BY NAME
    SELECT seq, feed, ts, n1 AS user_id, n2 AS ad_id, f[3] AS province, f[4] AS city FROM valid WHERE feed = 'ad_click'
    UNION ALL BY NAME
    SELECT seq, feed, ts, n1 AS user_id, f[2] AS ip, f[3] AS event_type FROM valid WHERE feed = 'login'
    UNION ALL BY NAME
    SELECT seq, feed, ts, n1 AS order_id, f[2] AS event_type, f[3] AS tx_id FROM valid WHERE feed = 'order'
    UNION ALL BY NAME
    SELECT seq, feed, ts, f[1] AS tx_id, f[2] AS pay_channel FROM valid WHERE feed = 'receipt'
"""


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all CSV lines and return the union of the five typed tables."""
    output = replay(spark, data_dir, ingest.csv_ingest, FEED_LINES.name)
    return union_all_by_name(
        *(
            output.read(feed).select(
                "seq", F.lit(feed).alias("feed"), "ts", *log.fields
            )
            for feed, log in FEEDS.items()
        )
    )


REJECTED_FEED_LINES_SQL = (
    f"SELECT seq, feed, line, reason FROM {VALIDATED_LINES} WHERE reason IS NOT NULL"
)


def csv_ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write CSV lines that fail validation to a quarantine table and return them."""
    return create_temp_output(spark).store(
        "quarantine", site.csv_ingest_rejects(load(spark, data_dir, FEED_LINES))
    )


PARSED_ACCESS_LINES_SQL = f"""
    SELECT seq, 'ok' AS status, ip, user_id, {duck.to_timestamp("t")} AS ts, method, url
    FROM {duck.ACCESS_LINES} WHERE url <> '' AND t IS NOT NULL
    UNION ALL BY NAME
    SELECT seq, if(url <> '', 'bad_time', 'no_url') AS status
    FROM {duck.ACCESS_LINES} WHERE coalesce(url, '') = '' OR t IS NULL
"""


def access_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the access log and return the union of parsed requests and rejects, one row per input line."""
    output = replay(spark, data_dir, ingest.access_log_ingest, ACCESS.name)
    return union_all_by_name(
        output.read("requests").select(
            "seq", F.lit("ok").alias("status"), *REQUEST_FIELD_POSITIONS
        ),
        output.read(REJECTS_TABLE).select("seq", F.col("reason").alias("status")),
    )


PUBLISHED_MESSAGES_SQL = """
    SELECT 'behavior' AS topic, CAST(NULL AS VARCHAR) AS message_key, line AS payload
    FROM feed_lines WHERE feed = 'behavior' AND line IS NOT NULL
"""


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the behaviour feed to a directory-backed mock broker and return the published messages."""
    broker_dir = create_scratch_dir(spark)
    topics.topic_publish(
        spark,
        table_path(data_dir, FEED_LINES.name),
        broker_dir,
        topic="behavior",
        feed="behavior",
    )
    return topics.read_records(spark, broker_dir).select(
        "topic", "message_key", "payload"
    )


LANDED_RECORDS_SQL = """
    SELECT DISTINCT topic, partition_id, record_offset, payload,
           epoch_ms(CASE WHEN appended_ms BETWEEN -62135596800000 AND 253402300799999 THEN appended_ms END)
               AS appended_ts
    FROM topic_records
"""


def topic_ingest_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume all topic records and return the deduplicated landing table."""
    records = replay(spark, data_dir, ingest.topic_ingest_merge, "topic_records").read(
        "records"
    )
    return records.select(*topics.RECORD_KEY, "payload", "appended_ts")


RESEQUENCED_LINES_SQL = f"""
    WITH timed AS (
        SELECT seq, feed, line, CASE WHEN t BETWEEN 0 AND 4102444799 THEN t END AS t FROM {VALIDATED_LINES}
    ), judged AS (
        SELECT feed, row_number() OVER arrivals AS line_no, line, {duck.to_timestamp("t")} AS ts,
               CASE WHEN t IS NULL THEN 'no_time'
                    WHEN max(t) OVER arrivals - t > if(feed IN ('behavior', 'ad_click'), 0, 3) THEN 'late'
                    ELSE 'released' END AS status
        FROM timed WINDOW arrivals AS (PARTITION BY feed ORDER BY seq)
    )
    SELECT *, CASE WHEN status = 'released' THEN row_number() OVER (PARTITION BY feed, status ORDER BY ts, line_no) END
              AS release_no
    FROM judged
"""


def feed_resequence_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CSV line with its arrival position, its status and, if released, its position in event-time order."""
    output = replay(spark, data_dir, feeds.feed_resequence_stream, FEED_LINES.name)
    return union_all_by_name(
        output.read(feeds.RELEASED), output.read(LATE, feeds.NO_TIME)
    )
