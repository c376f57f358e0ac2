"""Strict parsers for text fields. Malformed values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# dd/MM/yyyy:HH:mm:ss, or the same with a two-digit year.
LOG_TIME_PATTERN = r"\A[0-9]{2}/[0-9]{2}/(?!0000)([0-9]{2})?[0-9]{2}:([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
SHORT_LOG_TIME_LENGTH = len("dd/MM/yy:HH:mm:ss")


def parse_strict_integer(text: Column, sql_type: str) -> Column:
    """Parse an optional sign and ASCII digits as ``sql_type``. Unlike a plain cast, this rejects whitespace."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(sql_type))


def parse_strict_field(text: Column, sql_type: str) -> Column:
    """Parse a field as ``sql_type``.

    Strings pass through, booleans must be exactly ``true`` or ``false``, and other types use ``parse_strict_integer``.
    """
    if sql_type == "boolean":
        return F.when(text.isin("true", "false"), text == "true")
    return text if sql_type == "string" else parse_strict_integer(text, sql_type)


def log_time(text: Column, time_zone: str = "UTC") -> Column:
    """Parse an access log timestamp as local time in ``time_zone``. Two-digit years are read as 20yy."""

    def extract_int(start: int, width: int = 2) -> Column:
        return F.substring(text, start, width).try_cast("int")

    year = F.when(
        F.length(text) == SHORT_LOG_TIME_LENGTH, extract_int(7) + 2000
    ).otherwise(extract_int(7, 4))
    time_parts = extract_int(-8), extract_int(-5), extract_int(-2)
    ts = F.try_make_timestamp_ltz(
        year, extract_int(4), extract_int(1), *time_parts, F.lit(time_zone)
    )
    return F.when(text.rlike(LOG_TIME_PATTERN), ts)
