"""Parsing, truncating and formatting UTC timestamps of type ``timestamp_ntz``.

These expressions avoid ``date_trunc``, ``date_format`` and ``timestampdiff``, which convert through
the session time zone and therefore shift timestamps that fall in a daylight saving gap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from yardwatt.functions.columns import as_column

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168

_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_LOCAL_TIME_PATTERN = rf"(?!0000)\d{{4}}-\d\d-\d\d(?:\z|[T ]{_HOUR_MINUTE_PATTERN}(?::[0-5]\d(?:\.\d++)?)?)"
_TIMESTAMP_PATTERN = rf"^({_LOCAL_TIME_PATTERN})(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?\z"
_UTC_OFFSET_PATTERN = r"^[+-]\d\d:\d\d"


def add_hours(ts: Column | str, hours: Column | int) -> Column:
    """Add a whole number of hours to a timestamp."""
    if isinstance(hours, int):
        return as_column(ts) + F.expr(f"INTERVAL {hours} HOURS")
    return F.timestamp_add("HOUR", hours, ts)


def epoch_day(ts: Column | str) -> Column:
    """Return the number of days since the Unix epoch, rounded down."""
    return F.unix_date(as_column(ts).cast("date"))


def epoch_hour(ts: Column | str) -> Column:
    """Return the number of hours since the Unix epoch, rounded down."""
    return epoch_day(ts).cast("bigint") * HOURS_PER_DAY + F.hour(ts)


def floor_hour(ts: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return add_hours(as_column(ts).cast("date").cast("timestamp_ntz"), F.hour(ts))


def hour_bucket(ts: Column | str) -> Column:
    """Like ``floor_hour``, but uses a tumbling window, which is several times faster per reading.

    Spark allows only one time window per projection, and drops rows with a null timestamp.
    """
    return F.window(ts, "1 hour")["start"]


def is_hour_aligned(ts: Column | str) -> Column:
    """Check whether a timestamp falls exactly on an hour boundary."""
    return as_column(ts) == floor_hour(ts)


def parse_timestamp(text: Column | str) -> Column:
    """Parse an ISO 8601 date or timestamp to UTC; return null if it is malformed or out of range.

    The separator may be ``T`` or a space. Seconds, fractional seconds and the offset (``Z``,
    ``+HH:MM`` or ``-HH:MM``) are optional. Timestamps without an offset are treated as UTC.
    """
    text = F.trim(text)
    local_ts = F.regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")
    suffix = F.substring(text, -6, 6)
    utc_ts = local_ts - suffix.try_cast("interval hour to minute")
    return F.when(~suffix.rlike(_UTC_OFFSET_PATTERN), local_ts).when(
        F.year(utc_ts).between(1, 9999), utc_ts
    )


def format_iso_utc(ts: Column | str) -> Column:
    """Format a timestamp as ISO 8601 with second precision, e.g. ``2024-03-09T14:00:00Z``."""
    truncated = F.substring(as_column(ts).cast("string"), 1, len("yyyy-MM-dd HH:mm:ss"))
    return F.concat(F.replace(truncated, F.lit(" "), F.lit("T")), F.lit("Z"))


def format_iso_utc_precise(ts: Column | str) -> Column:
    """Like ``format_iso_utc``, but includes fractional seconds if present."""
    return F.concat(
        F.replace(as_column(ts).cast("string"), F.lit(" "), F.lit("T")), F.lit("Z")
    )


def instant_to_utc(instant: Column | str) -> Column:
    """Convert a zoned timestamp, such as a file's modification time, to UTC ``timestamp_ntz``."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)
