"""Parse, format and bucket event times.

Operational tables store wall-clock times (``TIMESTAMP_NTZ``) and the warehouse stores instants
(``TIMESTAMP``); wall-clock times are always interpreted as UTC. Spark's built-in casts between the
two, as well as ``date_format``, use the session time zone and shift times that fall in a daylight
saving gap. The functions in this module are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    replace,
    rpad,
    split_part,
    substring_index,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    try_to_timestamp,
    unix_micros,
    when,
)

# Durations are integer microseconds throughout the library.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# A plain cast would also accept "2024" or a zone suffix, so the format is validated first.
_WALL_CLOCK_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
ZONE_SUFFIX_PATTERN = r"(?:Z|[+-]\d\d:\d\d)\z"


def parse_wall_clock(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, with ``T`` or a space and up to six fractional digits; null if invalid."""
    return when(
        text.rlike(rf"^{_WALL_CLOCK_PATTERN}\z"), text.try_cast("timestamp_ntz")
    )


def parse_event_time(text: Column, pattern: str | None = None) -> Column:
    """Parse a string without a time zone as a UTC timestamp; null if invalid.

    By default, all formats supported by :func:`parse_wall_clock` are accepted. Pass a datetime
    ``pattern`` to accept only that format.
    """
    if pattern is not None:
        return try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
    return when(
        text.rlike(rf"^{_WALL_CLOCK_PATTERN}\z"),
        concat(text, lit("Z")).try_cast("timestamp"),
    )


def parse_zoned_time(text: Column) -> Column:
    """Parse a timestamp ending in ``Z`` or a UTC offset of at most 18 hours; null if invalid."""
    return when(
        text.rlike(f"^{_WALL_CLOCK_PATTERN}{ZONE_SUFFIX_PATTERN}"),
        text.try_cast("timestamp"),
    )


def format_message_time(timestamp_ntz: Column) -> Column:
    """Format a time for messages: ISO 8601 without trailing fractional zeros, e.g. ``2024-01-02T03:04:05.12``."""
    return replace(timestamp_ntz.cast("string"), lit(" "), lit("T"))


def format_event_time(timestamp_ntz: Column) -> Column:
    """Format a time for CSV exports: always six fractional digits, e.g. ``2024-01-02 03:04:05.120000``."""
    text = timestamp_ntz.cast("string")
    fraction = split_part(text, lit("."), lit(2))
    return concat(substring_index(text, ".", 1), lit("."), rpad(fraction, 6, "0"))


def as_instant(timestamp_ntz: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to a ``TIMESTAMP``, interpreting it as UTC."""
    return timestamp_seconds((timestamp_ntz - _epoch()).cast("decimal(20, 6)"))


def as_wall_clock(timestamp: Column) -> Column:
    """Convert a ``TIMESTAMP`` to a ``TIMESTAMP_NTZ`` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), _epoch())


def time_bucket(timestamp: Column | str, width: int) -> Column:
    """Return the index, counted from the epoch, of the ``width``-microsecond bucket containing ``timestamp``."""
    return call_function("div", _floored_micros(timestamp, width), lit(width))


def time_bucket_start(timestamp: Column | str, width: int) -> Column:
    """Return the start of the ``width``-microsecond bucket containing ``timestamp``, such as its UTC hour."""
    return timestamp_micros(_floored_micros(timestamp, width))


def add_duration(timestamp: Column | str, duration: Column | int) -> Column:
    """Add an exact duration in microseconds to ``timestamp``."""
    return timestamp_micros(unix_micros(timestamp) + duration)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of the UTC week containing ``timestamp``."""
    return trunc(utc_date(timestamp), "week")


def _floored_micros(timestamp: Column | str, width: int) -> Column:
    micros = unix_micros(timestamp)
    return micros - pmod(micros, lit(width))


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
