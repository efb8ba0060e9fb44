"""UTC date and timestamp arithmetic, using epoch offsets to stay independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIME_PATTERN = rf"[T ]{_HOUR_MINUTE_PATTERN}(?::[0-5]\d(?:\.\d+)?)?"
# Captures the date and time without the UTC offset. An offset is only valid after a time.
_ISO_TIMESTAMP_PATTERN = rf"\A({_ISO_DATE_PATTERN}(?:{_ISO_TIME_PATTERN}|\z))(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?\z"


def epoch_micros(timestamp: datetime) -> int:
    return (timestamp - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)


def timestamp_lit(timestamp: datetime) -> Column:
    """Create a timestamp literal from a timezone-aware datetime."""
    return F.timestamp_micros(F.lit(epoch_micros(timestamp)))


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return F.timestamp_micros(F.unix_date(day) * F.lit(MICROS_PER_DAY))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = F.unix_micros(timestamp)
    return F.date_from_unix_date(
        ((micros - F.pmod(micros, MICROS_PER_DAY)) / MICROS_PER_DAY).cast("int")
    )


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def micros_since(day: Column | str, timestamp: Column | str) -> Column:
    """Return the signed microseconds from midnight UTC on ``day`` to ``timestamp``."""
    return F.unix_micros(timestamp) - F.unix_micros(utc_midnight(day))


def hours_since(day: Column | str, timestamp: Column | str) -> Column:
    """Return the signed, unrounded hours from midnight UTC on ``day`` to ``timestamp``."""
    return micros_since(day, timestamp) / MICROS_PER_HOUR


def parse_iso_date(text: Column | str) -> Column:
    """Parse a strict YYYY-MM-DD date. Return null for other formats and invalid dates."""
    return F.regexp_extract(text, rf"\A({_ISO_DATE_PATTERN})\z", 1).try_cast("date")


def parse_iso_instant(text: Column | str) -> Column:
    """Parse an ISO 8601 date with optional time and UTC offset. Return null for other formats.

    The time defaults to midnight and the time zone to UTC. Spark's built-in cast would apply the
    session time zone and accept values such as "2025" or "today".
    """
    local_time = F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1).try_cast(
        "timestamp_ntz"
    )
    local_time_as_utc = F.concat(local_time.cast("string"), F.lit("Z")).cast(
        "timestamp"
    )
    has_offset = (F.length(text) > len("YYYY-MM-DD")) & F.substring(text, -6, 1).isin(
        "+", "-"
    )
    offset = F.when(has_offset, F.substring(text, -6, 6)).otherwise("00:00")
    return F.timestamp_micros(
        F.unix_micros(local_time_as_utc)
        - offset.try_cast("interval hour to minute").cast("long") * MICROS_PER_MINUTE
    )
