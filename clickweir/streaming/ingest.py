"""Ingest raw input into typed tables. The checkpoint tracks processed files, so each is loaded only once."""

from pyspark.sql import functions as F

from clickweir.functions.times import MILLISECOND, from_epoch
from clickweir.sources import topics
from clickweir.sources.logs import FEED_LINES, FEEDS, REQUEST_FIELD_POSITIONS, AccessLog
from clickweir.sources.tables import MergeSpec
from clickweir.streaming.run import LiveRun, MicroBatch


def csv_ingest(
    run: LiveRun, lines: str, *, feeds: tuple[str, ...] = tuple(FEEDS)
) -> None:
    """Validate the CSV lines of ``feeds`` and append them to one table per feed for downstream jobs."""
    if unknown_feeds := set(feeds) - set(FEEDS):
        raise ValueError(f"there is no layout for the feeds {sorted(unknown_feeds)}")

    def write_batch(batch: MicroBatch) -> None:
        for feed in feeds:
            batch.append(
                feed, FEEDS[feed].typed(batch.rows.filter(F.col("feed") == feed))
            )

    is_skipped = F.coalesce(F.col("feed").isin(*set(FEEDS) - set(feeds)), F.lit(False))
    run.execute(
        run.read(FEED_LINES, lines).filter(~is_skipped), write_batch, numbered=True
    )


def access_log_ingest(run: LiveRun, lines: str, *, time_zone: str = "UTC") -> None:
    """Parse access log lines, interpreting timestamps in ``time_zone``, and append them to ``requests``."""

    def write_batch(batch: MicroBatch) -> None:
        batch.append("requests", batch.rows.select("seq", *REQUEST_FIELD_POSITIONS))

    run.execute(run.read(AccessLog(time_zone), lines), write_batch, numbered=True)


def topic_ingest_merge(
    run: LiveRun, broker: str, *, topic: str | None = None, start: str = topics.EARLIEST
) -> None:
    """Deduplicate an at-least-once message stream and write each record to ``records`` exactly once.

    A redelivery can arrive arbitrarily late, but keeps its original append time. The table's files are sorted by
    append time, so each batch is only compared with the stored records in its own time range.
    """
    records = topics.consume(
        run.spark, broker, topic, start, run.output.table("_start"), run.files_per_batch
    )
    dedup_keys = ["appended_ms", *topics.RECORD_KEY]

    def merge_batch(batch: MicroBatch) -> None:
        appended_ts = from_epoch(F.col("appended_ms"), MILLISECOND).alias("appended_ts")
        incoming_df = batch.rows.select(
            *dedup_keys, "message_key", "payload", appended_ts
        )
        new_df = incoming_df.distinct().join(
            batch.stored("records", incoming_df, *dedup_keys), dedup_keys, "left_anti"
        )
        batch.upsert("records", new_df, MergeSpec())

    run.execute(records.withColumn("reason", F.lit(None).cast("string")), merge_batch)
