"""Date and time arithmetic on wall-clock timestamps.

These functions operate on ``timestamp_ntz``. They avoid Spark's built-in ``date_trunc`` and
``timestamp_diff``, which convert through the session time zone and shift times that fall in a
daylight-saving gap. Dates are treated as midnight, and timezone-aware timestamps are converted
to local time in the session time zone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.columns import ColumnOrName, to_column

MONTHS_PER_UNIT = {"year": 12, "quarter": 3, "month": 1}
MICROSECONDS_PER_UNIT = {
    "hour": 3_600_000_000,
    "minute": 60_000_000,
    "second": 1_000_000,
    "millisecond": 1_000,
    "microsecond": 1,
}
DATE_PARTS = (*MONTHS_PER_UNIT, "week", "day", *MICROSECONDS_PER_UNIT)

# Offset in days from the Unix epoch (1970-01-01, a Thursday) to the first week start.
FIRST_WEEK_START = {"sunday": 3, "monday": 4}


def normalize_date_part(name: str) -> str:
    """Lowercase a date part name, raising ``ValueError`` if it is unknown."""
    if name.lower() not in DATE_PARTS:
        raise ValueError(f"unknown date part {name!r}; use one of {DATE_PARTS}")
    return name.lower()


def timestamp_literal(value: date | str) -> Column:
    """Create a ``timestamp_ntz`` literal from a date, naive datetime or ISO string."""
    return F.lit(str(value)).cast("timestamp_ntz")


def current_timestamp() -> Column:
    """Return the query start time in the session time zone."""
    return F.localtimestamp()


def current_timestamp_in_utc() -> Column:
    """Return the query start time in UTC."""
    return _from_microseconds(F.unix_micros(F.current_timestamp()))


def dateadd(part: str, count: Column | int, timestamp: ColumnOrName) -> Column:
    """Add ``count`` units of ``part`` to a timestamp.

    Adding days or longer units preserves the time of day. A day that doesn't exist in the target
    month is clamped to the last day of that month.
    """
    return F.timestamp_add(
        normalize_date_part(part), F.lit(count), _to_timestamp_ntz(timestamp)
    )


def datediff(
    start: ColumnOrName, end: ColumnOrName, part: str, week_start: str = "sunday"
) -> Column:
    """Return the signed number of ``part`` boundaries crossed from ``start`` to ``end``.

    This is not elapsed time: one microsecond across a year boundary counts as one year.
    """
    if week_start not in FIRST_WEEK_START:
        raise ValueError(
            f"weeks start on one of {list(FIRST_WEEK_START)}, not {week_start!r}"
        )
    part = normalize_date_part(part)
    return _period_number(end, part, week_start) - _period_number(
        start, part, week_start
    )


def date_trunc(part: str, timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the given date part. Weeks start on Monday."""
    part = normalize_date_part(part)
    if part in MICROSECONDS_PER_UNIT:
        microseconds = _to_microseconds(timestamp)
        return _from_microseconds(
            microseconds - F.pmod(microseconds, MICROSECONDS_PER_UNIT[part])
        )
    day = to_column(timestamp).cast("date")
    return _to_timestamp_ntz(day if part == "day" else F.trunc(day, part))


def last_day(timestamp: ColumnOrName, part: str) -> Column:
    """Return the last date of the week, month, quarter or year containing the timestamp."""
    if normalize_date_part(part) in MICROSECONDS_PER_UNIT:
        raise ValueError(f"{part!r} is shorter than a day")
    return F.date_sub(dateadd(part, 1, date_trunc(part, timestamp)).cast("date"), 1)


def _period_number(timestamp: ColumnOrName, part: str, week_start: str) -> Column:
    """Return the sequential index of the calendar period containing the timestamp."""
    if part in MICROSECONDS_PER_UNIT:
        return _floor_divide(_to_microseconds(timestamp), MICROSECONDS_PER_UNIT[part])
    day = to_column(timestamp).cast("date")
    if part in MONTHS_PER_UNIT:
        return _floor_divide(F.year(day) * 12 + F.month(day) - 1, MONTHS_PER_UNIT[part])
    if part == "week":
        return _floor_divide(F.unix_date(day) - FIRST_WEEK_START[week_start], 7)
    return F.unix_date(day).cast("bigint")


def _floor_divide(dividend: Column, divisor: int) -> Column:
    if divisor == 1:
        return dividend.cast("bigint")
    return F.call_function("div", dividend - F.pmod(dividend, divisor), F.lit(divisor))


def _to_timestamp_ntz(timestamp: ColumnOrName) -> Column:
    return to_column(timestamp).cast("timestamp_ntz")


def _to_microseconds(timestamp: ColumnOrName) -> Column:
    since_epoch = _to_timestamp_ntz(timestamp) - timestamp_literal("1970-01-01")
    return F.call_function("div", since_epoch, F.expr("INTERVAL 1 MICROSECOND"))


def _from_microseconds(microseconds: Column) -> Column:
    return F.timestamp_add("microsecond", microseconds, timestamp_literal("1970-01-01"))
