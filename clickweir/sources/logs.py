"""Input log schemas, and the parsers that turn raw rows or lines into events.

An event has ``seq`` (its arrival sequence number, used as a tiebreaker), the log's fields and ``ts``.
"""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.parsing import log_time, parse_strict_field
from clickweir.functions.times import MILLISECOND, SECOND, from_epoch
from clickweir.operators.frames import with_column_no_inline
from clickweir.sources.lines import PARQUET, read_files, with_seq

TIME_UNITS = {"epoch_s": SECOND, "epoch_ms": MILLISECOND}
# CSV timestamps must fall in the years 1970 to 2099, which catches milliseconds sent in place of seconds.
CSV_TIME_UPPER_BOUND = timedelta(seconds=4_102_444_800)
# Index of each field in the space-separated tokens of an access log line.
REQUEST_FIELD_POSITIONS = {"ip": 0, "user_id": 1, "ts": 3, "method": 5, "url": 6}


@dataclass(frozen=True)
class Period:
    """The event-time range ``[since, until)``. Either bound is optional; naive datetimes are treated as UTC."""

    since: datetime | None = None
    until: datetime | None = None

    def holds(self, count: Column, unit: timedelta) -> Column:
        """Return a predicate for whether an epoch time in ``unit``s is in range. Supports predicate pushdown."""

        def to_epoch_ceil(bound: datetime) -> int:
            return -(
                (
                    datetime.fromtimestamp(0, UTC)
                    - bound.replace(tzinfo=bound.tzinfo or UTC)
                )
                // unit
            )

        since_filter = (
            F.lit(True) if self.since is None else count >= to_epoch_ceil(self.since)
        )
        return (
            since_filter
            if self.until is None
            else since_filter & (count < to_epoch_ceil(self.until))
        )


ALL_TIME = Period()


@dataclass(frozen=True)
class EventLog:
    """A log stored as Parquet, or as headerless CSV lines with ``fields`` in order and the timestamp last."""

    name: str
    fields: dict[str, str]
    time_field: str = "epoch_s"

    @property
    def layout(self) -> dict[str, str]:
        return self.fields | {self.time_field: "bigint"}

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {sql_type}"
            for name, sql_type in ({"seq": "bigint"} | self.layout).items()
        )

    def read(
        self,
        spark: SparkSession,
        path: str,
        input_format: str = PARQUET,
        period: Period = ALL_TIME,
    ) -> DataFrame:
        """Read stored events. A malformed CSV line fails the job; use ``csv_ingest`` to quarantine it instead."""
        events = self.decode(read_files(spark, path, input_format, self.schema))
        if input_format != PARQUET:
            error_message = F.format_string(
                "%s in %s: %s", "reason", "origin.file_path", "line"
            )
            events = with_seq(
                events.filter(
                    F.assert_true(F.col("reason").isNull(), error_message).isNull()
                )
            )
        in_period = period.holds(F.col(self.time_field), TIME_UNITS[self.time_field])
        return events.filter(in_period).select("seq", *self.fields, "ts")

    def decode(self, raw_df: DataFrame) -> DataFrame:
        """Add the typed fields, a rejection ``reason`` for invalid lines, and ``ts`` for valid rows."""
        if "line" in raw_df.columns:
            parts = F.col("_parts")
            raw_df = with_column_no_inline(raw_df, "_parts", F.split("line", ","))
            raw_df = with_column_no_inline(raw_df, "reason", self.csv_fault(parts))
            raw_df = raw_df.withColumns(self._csv_values(parts)).drop("_parts")
        else:
            raw_df = raw_df.withColumn("reason", F.lit(None).cast("string"))
        return raw_df.withColumn("ts", F.when(F.col("reason").isNull(), self._ts()))

    def typed(self, lines: DataFrame) -> DataFrame:
        """Parse already validated lines into the columns of ``schema`` plus ``ts``."""
        parsed_df = lines.withColumns(self._csv_values(F.split("line", ",")))
        return parsed_df.select("seq", *self.layout, self._ts().alias("ts"))

    def csv_fault(self, parts: Column) -> Column:
        """Return the first validation error for a ``line`` split into ``parts``, or null if it is valid."""
        values = self._csv_values(parts)
        # An empty boolean field means "undecided" and is not a parse failure.
        parse_failures = (
            values[name].isNull()
            & (F.lit(sql_type != "boolean") | (F.get(parts, index) != ""))
            for index, (name, sql_type) in enumerate(self.layout.items())
            if sql_type != "string"
        )
        return (
            F.when(F.col("line").isNull() | (F.col("line") == ""), "empty")
            .when(F.size(parts) < len(self.layout), "too_few_fields")
            .when(reduce(or_, parse_failures), "bad_number")
            .when(~self._is_plausible(values[self.time_field]), "bad_time")
        )

    def csv_time(self, line: Column) -> Column:
        """Parse a line's timestamp without validating its other fields. Return null if it is missing or invalid."""
        epoch_time = self._csv_values(F.split(line, ","))[self.time_field]
        return from_epoch(
            F.when(self._is_plausible(epoch_time), epoch_time),
            TIME_UNITS[self.time_field],
        )

    def _is_plausible(self, count: Column) -> Column:
        return count.between(0, CSV_TIME_UPPER_BOUND // TIME_UNITS[self.time_field] - 1)

    def _ts(self) -> Column:
        return from_epoch(F.col(self.time_field), TIME_UNITS[self.time_field])

    def _csv_values(self, parts: Column) -> dict[str, Column]:
        return {
            name: parse_strict_field(F.get(parts, index), sql_type)
            for index, (name, sql_type) in enumerate(self.layout.items())
        }


@dataclass(frozen=True)
class AccessLog:
    """A web server access log, as text or in a Parquet column. The time zone token in a line is not trusted."""

    time_zone: str = "UTC"
    name = "access_log"
    schema = "seq bigint, line string"

    def read(
        self,
        spark: SparkSession,
        path: str,
        input_format: str = PARQUET,
        period: Period = ALL_TIME,
    ) -> DataFrame:
        """Read valid requests and drop all other lines. Use the ``access_log_ingest`` job to track rejected lines."""
        lines = self.decode(
            with_seq(read_files(spark, path, input_format, self.schema))
        )
        in_period = period.holds(F.unix_seconds("ts"), SECOND)
        return lines.filter(F.col("reason").isNull() & in_period).select(
            "seq", *REQUEST_FIELD_POSITIONS
        )

    def decode(self, raw_df: DataFrame) -> DataFrame:
        """Add the request fields and a rejection ``reason``: ``no_url``, ``bad_time``, or null for a valid request."""
        tokens = {
            name: F.get("_tokens", index)
            for name, index in REQUEST_FIELD_POSITIONS.items()
        }
        lines = with_column_no_inline(raw_df, "_tokens", F.split("line", " "))
        lines = with_column_no_inline(
            lines, "ts", log_time(tokens.pop("ts"), self.time_zone)
        )
        no_url = tokens["url"].isNull() | (tokens["url"] == "")
        reason = F.when(no_url, "no_url").when(F.col("ts").isNull(), "bad_time")
        return lines.withColumns(
            tokens | {"reason": reason, "ts": F.when(~no_url, F.col("ts"))}
        ).drop("_tokens")


BEHAVIOR = EventLog(
    "behavior_log",
    {
        "user_id": "bigint",
        "item_id": "bigint",
        "category_id": "int",
        "behavior": "string",
    },
)
AD_CLICKS = EventLog(
    "ad_click_log",
    {"user_id": "bigint", "ad_id": "bigint", "province": "string", "city": "string"},
)
MARKETING = EventLog(
    "marketing_log",
    {"user_id": "string", "behavior": "string", "channel": "string"},
    "epoch_ms",
)
LOGINS = EventLog(
    "login_log", {"user_id": "bigint", "ip": "string", "event_type": "string"}
)
ORDERS = EventLog(
    "order_log", {"order_id": "bigint", "event_type": "string", "tx_id": "string"}
)
RECEIPTS = EventLog("receipt_log", {"tx_id": "string", "pay_channel": "string"})
REVIEWS = EventLog("account_reviews", {"user_id": "bigint", "abusive": "boolean"})
ACCESS = AccessLog()

FEEDS = {
    "behavior": BEHAVIOR,
    "ad_click": AD_CLICKS,
    "login": LOGINS,
    "order": ORDERS,
    "receipt": RECEIPTS,
}


class FeedLines:
    """CSV lines from multiple feeds, stored as Parquet with a ``feed`` column or as text in one directory per feed."""

    name = "feed_lines"
    schema = "seq bigint, feed string, line string"

    def read(
        self,
        spark: SparkSession,
        path: str,
        input_format: str = PARQUET,
        period: Period = ALL_TIME,
    ) -> DataFrame:
        """Read every stored line with its validation result."""
        if period != ALL_TIME:
            raise ValueError(
                "raw lines cannot be limited to a period, as the broken ones have no time"
            )
        return with_seq(self.decode(read_files(spark, path, input_format, self.schema)))

    def decode(self, raw_df: DataFrame) -> DataFrame:
        """Validate each line against its feed's schema and add a rejection ``reason``, or null if it is valid."""
        raw_df = self.with_feed(raw_df)
        feed = F.col("feed")
        reason = F.when(feed.isNull() | ~feed.isin(*FEEDS), "unknown_feed")
        for name, log in FEEDS.items():
            reason = reason.when(feed == name, log.csv_fault(F.col("_parts")))
        lines = with_column_no_inline(raw_df, "_parts", F.split("line", ","))
        return with_column_no_inline(lines, "reason", reason).drop("_parts")

    def with_feed(self, raw_df: DataFrame) -> DataFrame:
        """Derive ``feed`` from the file's parent directory if the column is missing, as it is for text input."""
        if "feed" in raw_df.columns:
            return raw_df
        return raw_df.withColumn(
            "feed", F.element_at(F.split("origin.file_path", "/"), -2)
        )


FEED_LINES = FeedLines()

Log = EventLog | AccessLog | FeedLines
