"""Timestamp and date parsing, and date arithmetic in UTC.

Results are independent of the session time zone, and malformed input never raises,
whether or not ANSI mode is enabled.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    current_timezone,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    try_to_date,
    try_to_timestamp,
    unix_micros,
    when,
)

from millwright.functions.columns import ColumnOrName, as_column

# The resolution of a Spark timestamp: ``t + MICROSECOND`` is the next timestamp after ``t``.
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_UTC_NAMES = ("UTC", "Etc/UTC", "GMT", "Z", "+00:00")
# Accepted formats. A plain Spark cast would also parse "45733" as a year, or "08:00" as today.
_DATE_PATTERN = r"\A\s*+\d{4}-\d\d-\d\d"
_DATE_PREFIX_PATTERN = rf"{_DATE_PATTERN}(?:[ T]|\s*+\z)"
_TIMESTAMP_PATTERN = (
    _DATE_PATTERN
    + r"(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?)?)?\s*+\z"
)
_ZONE_SUFFIX_PATTERN = r":[\d.]+[Z+-]"
_NTZ_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_timestamp(text: ColumnOrName, pattern: str | None = None) -> Column:
    """Parse a timestamp, assuming UTC unless it has an offset. Returns null if invalid.

    The format is ``yyyy-MM-dd``, then optionally a space or ``T`` and ``HH:mm`` or ``HH:mm:ss``.
    Seconds may have up to six decimals and an offset such as ``Z`` or ``+01:00``. Surrounding
    whitespace is allowed. Given a ``pattern`` of date and time fields, only that format is parsed.
    """
    text = as_column(text)
    if pattern is not None:
        return try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
    # The first condition is constant-folded, so UTC sessions skip the zone suffix regex.
    can_parse_directly = current_timezone().isin(*_UTC_NAMES) | text.rlike(
        _ZONE_SUFFIX_PATTERN
    )
    utc_text = concat(text.try_cast("timestamp_ntz").cast("string"), lit("Z"))
    timestamp = try_to_timestamp(when(can_parse_directly, text).otherwise(utc_text))
    return when(text.rlike(_TIMESTAMP_PATTERN), timestamp)


def parse_date(text: ColumnOrName, pattern: str | None = None) -> Column:
    """Parse a leading ``yyyy-MM-dd`` date, or use ``pattern`` if given. Returns null if invalid."""
    parsed_date = try_to_date(text, pattern)
    return (
        parsed_date
        if pattern is not None
        else when(as_column(text).rlike(_DATE_PREFIX_PATTERN), parsed_date)
    )


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def period_index(timestamp: ColumnOrName, period: timedelta) -> Column:
    """Return the index of the period containing a timestamp, counted from the Unix epoch."""
    return floor_div(unix_micros(timestamp), to_micros(period))


def add_duration(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Add an exact duration to a timestamp, regardless of DST or other local clock changes."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from ``start`` to ``end`` as an integer, so sums are exact."""
    return unix_micros(end) - unix_micros(start)


def time_between(
    start: ColumnOrName, end: ColumnOrName, unit: timedelta = SECOND
) -> Column:
    """Return the elapsed time from ``start`` to ``end`` as a fractional number of ``unit``."""
    return micros_between(start, end) / to_micros(unit)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return timestamp_micros(period_index(timestamp, HOUR) * to_micros(HOUR))


def format_utc(timestamp: ColumnOrName) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss`` in UTC, with fractional seconds only if non-zero."""
    timestamp_ntz = timestamp_add(
        "MICROSECOND", unix_micros(timestamp), expr(_NTZ_EPOCH)
    )
    return timestamp_ntz.cast("string")
