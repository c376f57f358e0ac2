"""Message topics backed by a Kafka cluster (``kafka://host:port``) or by a Parquet directory that emulates one.

Kafka requires Spark's ``spark-sql-kafka-0-10`` connector on the classpath.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.sources.lines import PARQUET, read_files, stream_files
from clickweir.sources.logs import FEED_LINES
from clickweir.sources.tables import BATCH_PREFIX, Table

KAFKA_SCHEME = "kafka://"
EARLIEST, LATEST = "earliest", "latest"
RECORD_KEY = ["topic", "partition_id", "record_offset"]
RECORD_SCHEMA = (
    "topic string, partition_id bigint, record_offset bigint, message_key string, payload string, "
    "appended_ms bigint"
)
# monotonically_increasing_id stores the row number within a partition in the lower 33 bits.
OFFSETS_PER_PUBLISH = 1 << 33


def topic_publish(
    spark: SparkSession,
    lines: str,
    destination: str,
    *,
    topic: str,
    feed: str | None = None,
) -> None:
    """Publish lines unchanged from text files or, if ``feed`` is given, that feed's lines from Parquet files."""
    if feed is None:
        lines_df = spark.read.text(lines).toDF("line")
    else:
        lines_df = read_files(spark, lines, PARQUET, FEED_LINES.schema).filter(
            F.col("feed") == feed
        )
    publish(
        lines_df.select(F.col("line").alias("payload")).dropna(), destination, topic
    )


def publish(payloads: DataFrame, destination: str, topic: str) -> None:
    """Publish each ``payload`` as a message without a key. All tasks write in parallel."""
    spark = payloads.sparkSession
    if destination.startswith(KAFKA_SCHEME):
        to_kafka(payloads, topic).write.format("kafka").options(
            **get_kafka_options(destination)
        ).save()
        return
    log_table = Table(spark, destination)
    batch_id = max(log_table.folder.numbers(BATCH_PREFIX), default=-1) + 1
    offset = (
        F.monotonically_increasing_id() % OFFSETS_PER_PUBLISH
        + batch_id * OFFSETS_PER_PUBLISH
    )
    records = payloads.select(
        F.lit(topic).alias("topic"),
        F.spark_partition_id().cast("long").alias("partition_id"),
        offset.alias("record_offset"),
        F.lit(None).cast("string").alias("message_key"),
        "payload",
        F.unix_millis(F.current_timestamp()).alias("appended_ms"),
    )
    log_table.append(records, batch_id)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read all records currently in a file-based broker directory."""
    return read_files(spark, path, PARQUET, RECORD_SCHEMA)


def consume(
    spark: SparkSession,
    source: str,
    topic: str | None,
    start: str,
    offsets_table: Table,
    files_per_batch: int | None,
) -> DataFrame:
    """Stream records from ``topic``, or from all topics, starting at the ``earliest`` or ``latest`` offsets.

    ``start`` only applies to the first run; later runs resume from the job's checkpoint. For a file-based broker,
    ``offsets_table`` persists the offsets that "latest" resolved to.
    """
    if start not in (EARLIEST, LATEST):
        raise ValueError(f"start must be {EARLIEST!r} or {LATEST!r}, not {start!r}")
    if source.startswith(KAFKA_SCHEME):
        subscription = {"subscribe": topic} if topic else {"subscribePattern": ".*"}
        options = get_kafka_options(source) | subscription | {"startingOffsets": start}
        return from_kafka(spark.readStream.format("kafka").options(**options).load())

    records = stream_files(spark, source, PARQUET, RECORD_SCHEMA, files_per_batch)
    if topic:
        records = records.filter(F.col("topic") == topic)
    if start == EARLIEST:
        return records
    partition_keys = ["topic", "partition_id"]
    latest_offsets = (
        read_records(spark, source)
        .groupBy(*partition_keys)
        .agg(F.max("record_offset").alias("skipped_to"))
    )
    offsets_table.replace(latest_offsets, version=0)
    is_new = F.col("skipped_to").isNull() | (
        F.col("record_offset") > F.col("skipped_to")
    )
    return (
        records.join(offsets_table.read(), partition_keys, "left")
        .filter(is_new)
        .drop("skipped_to")
    )


def get_kafka_options(address: str) -> dict[str, str]:
    """Return the connector options for a ``kafka://`` address."""
    return {"kafka.bootstrap.servers": address.removeprefix(KAFKA_SCHEME)}


def to_kafka(payloads: DataFrame, topic: str) -> DataFrame:
    """Convert payloads to the Kafka sink schema."""
    return payloads.select(
        F.lit(topic).alias("topic"), F.col("payload").cast("binary").alias("value")
    )


def from_kafka(messages: DataFrame) -> DataFrame:
    """Convert Kafka source rows to ``RECORD_SCHEMA``."""
    return messages.select(
        "topic",
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("record_offset"),
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("payload"),
        F.unix_millis("timestamp").alias("appended_ms"),
    )
