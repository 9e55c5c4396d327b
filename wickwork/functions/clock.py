"""UTC time arithmetic on epoch microseconds, independent of the session's time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    call_function,
    date_from_unix_date,
    datediff,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
)

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

# Candle intervals supported by the exchange. "1m" is a minute and "1M" a calendar month.
INTERVALS = tuple("1m 3m 5m 15m 30m 1h 2h 4h 6h 8h 12h 1d 3d 1w 1M".split())

_UNITS = {"m": MINUTE, "h": HOUR, "d": DAY, "w": WEEK}
_EPOCH_TO_MONDAY = 4 * DAY


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark watermarks and windows."""
    return f"{to_micros(duration)} microseconds"


def floor_to(number: Column, step: int) -> Column:
    """Round an integer down to the nearest multiple of `step`."""
    return number - pmod(number, lit(step))


def floor_div(number: Column, step: int) -> Column:
    """Divide by `step` using exact integer arithmetic, rounding towards negative infinity."""
    return call_function("div", floor_to(number, step), lit(step))


def floor_time(timestamp: Column | str, duration: timedelta) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned window of length `duration`."""
    return timestamp_micros(floor_to(unix_micros(timestamp), to_micros(duration)))


def shift(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact duration to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def units_since_epoch(timestamp: Column | str, unit: timedelta) -> Column:
    """Return the number of whole units elapsed since the epoch."""
    return floor_div(unix_micros(timestamp), to_micros(unit))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(units_since_epoch(timestamp, DAY).cast("int"))


def midnight(date: Column) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_micros(unix_date(date) * to_micros(DAY))


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from `start` to `end`, rounded down."""
    return floor_div(unix_micros(end) - unix_micros(start), to_micros(MILLISECOND))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end`, including the fractional part."""
    return (unix_micros(end) - unix_micros(start)) / to_micros(SECOND)


def interval_start(timestamp: Column | str, interval: str) -> Column:
    """Truncate a timestamp to its candle's start. Weeks start on Monday, months on the first."""
    if interval == "1M":
        return midnight(trunc(utc_date(timestamp), "month"))
    if interval == "1w":
        return shift(
            floor_time(shift(timestamp, -_EPOCH_TO_MONDAY), WEEK), _EPOCH_TO_MONDAY
        )
    return floor_time(timestamp, _interval_duration(interval))


def interval_end(start: Column | str, interval: str) -> Column:
    """Return the exclusive end of the candle that begins at `start`."""
    if interval == "1M":
        date = utc_date(start)
        days = datediff(add_months(date, 1), date)
        return timestamp_micros(unix_micros(start) + days * to_micros(DAY))
    return shift(start, _interval_duration(interval))


def _interval_duration(interval: str) -> timedelta:
    if interval not in INTERVALS:
        raise ValueError(
            f"unknown interval {interval!r}; choose from {', '.join(INTERVALS)}"
        )
    return int(interval[:-1]) * _UNITS[interval[-1]]
