"""Event-time arithmetic. All calculations are epoch-based and independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

ZERO = timedelta(0)
MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Epoch offsets of the start of years 1 and 10000. Timestamps outside this range are treated as null.
CALENDAR_START = timedelta(seconds=-62_135_596_800)
CALENDAR_END = timedelta(seconds=253_402_300_800)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // MICROSECOND


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for ``window`` and ``withWatermark``."""
    return f"{duration // SECOND} seconds {duration.microseconds} microseconds"


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def timestamp_literal(since_epoch: timedelta) -> Column:
    """Create a timestamp literal from an epoch offset."""
    return F.timestamp_micros(F.lit(to_micros(since_epoch)))


def from_epoch(count: Column, unit: timedelta = SECOND) -> Column:
    """Return the timestamp ``count`` units after the epoch, or null outside the years 1 to 9999."""
    in_range = count.between(CALENDAR_START // unit, CALENDAR_END // unit - 1)
    return F.timestamp_micros(F.when(in_range, count) * to_micros(unit))


def shift_timestamp(ts: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to ``ts``."""
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(duration))


def period_index(ts: Column | str, size: timedelta) -> Column:
    """Return the number of whole periods of length ``size`` between the epoch and ``ts``."""
    return floor_div(F.unix_micros(ts), to_micros(size))


def period_start(ts: Column | str, size: timedelta) -> Column:
    """Return the start of the tumbling window containing ``ts``."""
    return F.timestamp_micros(period_index(ts, size) * to_micros(size))


def period_end(ts: Column | str, size: timedelta) -> Column:
    """Return the exclusive end of the tumbling window containing ``ts`` (the next UTC midnight for daily windows)."""
    return F.timestamp_micros((period_index(ts, size) + 1) * to_micros(size))


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return F.date_from_unix_date(period_index(ts, DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of ``ts``, from 0 to 23."""
    return F.pmod(period_index(ts, HOUR), F.lit(24)).cast("int")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, with both truncated to whole seconds."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def format_utc(ts: Column | str) -> Column:
    """Format ``ts`` as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    day = utc_day(ts)
    second_of_hour = F.pmod(F.unix_seconds(ts), F.lit(3600))
    fields = (
        F.year(day),
        F.month(day),
        F.day(day),
        utc_hour(ts),
        floor_div(second_of_hour, 60),
        second_of_hour % 60,
    )
    return F.format_string("%04d-%02d-%02d %02d:%02d:%02d", *fields)
