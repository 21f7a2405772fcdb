"""Date and timestamp parsing, time zone conversion and calendar helpers.

All functions operate on epoch offsets, so results are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    get,
    lit,
    pmod,
    regexp_replace,
    timestamp_micros,
    timestamp_seconds,
    to_utc_timestamp,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

from stopclock.functions.columns import ColumnOrName, as_column
from stopclock.rules import LOCAL_ZONE, WEEKDAY_LABELS

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_ISO_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_ISO_MINUTE = rf"{_ISO_DATE}T\d{{2}}:\d{{2}}"
_ISO_ZONE = r"(?:Z|[+-]\d{2}(?::?\d{2})?)"


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid yyyy-MM-dd date, returning null for any other input."""
    text = as_column(text)
    return when(text.rlike(rf"\A{_ISO_DATE}\z"), text.try_cast("date"))


def is_bad_date(text: ColumnOrName) -> Column:
    """Return whether the string is non-null and cannot be parsed as a date."""
    return as_column(text).isNotNull() & parse_date(text).isNull()


def parse_instant(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp with Z or a UTC offset.

    Returns null for any other input, including a date without a time.
    """
    text = as_column(text)
    has_second_precision = text.rlike(
        rf"\A{_ISO_MINUTE}:\d{{2}}(?:\.\d+)?{_ISO_ZONE}\z"
    )
    has_minute_precision = text.rlike(rf"\A{_ISO_MINUTE}{_ISO_ZONE}\z")
    with_seconds = regexp_replace(text, _ISO_MINUTE, "$0:00")
    return (
        when(has_second_precision, text)
        .when(has_minute_precision, with_seconds)
        .try_cast("timestamp")
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact duration from ``start`` to ``end`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the duration from ``start`` to ``end`` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def add_seconds(timestamp: ColumnOrName, seconds: int) -> Column:
    """Add ``seconds`` of elapsed time to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def time_slot(timestamp: ColumnOrName, slot_seconds: int) -> Column:
    """Return the index of the fixed-width, epoch-aligned time slot containing the timestamp."""
    return floor(unix_seconds(timestamp) / slot_seconds)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_slot(timestamp, SECONDS_PER_DAY).cast("int"))


def wall_clock_seconds(timestamp: ColumnOrName, tz: str = LOCAL_ZONE) -> Column:
    """Return local wall-clock time as whole seconds since 1970-01-01 00:00, at 86,400 per day."""
    return unix_seconds(from_utc_timestamp(timestamp, tz))


def midnight_seconds(day: ColumnOrName) -> Column:
    """Return the start of a date on the same scale as ``wall_clock_seconds``."""
    return unix_date(day).cast("long") * SECONDS_PER_DAY


def local_date(timestamp: ColumnOrName, tz: str = LOCAL_ZONE) -> Column:
    """Return the local date of a timestamp."""
    return utc_date(from_utc_timestamp(timestamp, tz))


def local_hour(timestamp: ColumnOrName, tz: str = LOCAL_ZONE) -> Column:
    """Return the local hour of a timestamp, from 0 to 23."""
    return (
        pmod(wall_clock_seconds(timestamp, tz), SECONDS_PER_DAY) / SECONDS_PER_HOUR
    ).cast("int")


def local_clock(timestamp: ColumnOrName, tz: str = LOCAL_ZONE) -> Column:
    """Format a timestamp as HH:mm in local time."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return date_format(
        epoch + expr("INTERVAL 1 SECOND") * wall_clock_seconds(timestamp, tz), "HH:mm"
    )


def local_instant(day: ColumnOrName, hour: int, tz: str = LOCAL_ZONE) -> Column:
    """Return the UTC timestamp for the start of the local ``hour`` on ``day``."""
    local_timestamp = timestamp_seconds(midnight_seconds(day) + hour * SECONDS_PER_HOUR)
    return to_utc_timestamp(local_timestamp, tz)


def day_of_week(day: ColumnOrName) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(day) + 1


def day_name(day: ColumnOrName) -> Column:
    """Return the full English weekday name."""
    return date_format(day, "EEEE")


def weekday_label(day: ColumnOrName) -> Column:
    """Return the localized weekday name from ``WEEKDAY_LABELS``."""
    return get(lit(list(WEEKDAY_LABELS)), weekday(day))


def is_weekend(day: ColumnOrName) -> Column:
    """Return whether the date is a Saturday or a Sunday."""
    return day_of_week(day) >= 6
