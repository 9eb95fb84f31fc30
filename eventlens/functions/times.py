"""Event-time arithmetic.

All calculations use epoch microseconds, so hours and dates are in UTC regardless of the session
time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
ZERO = timedelta(0)

MAX_EPOCH_MICROS = 2**63 - 1

# The Unix epoch fell on a Thursday.
_FIRST_MONDAY_OFFSET = 4 * DAY


def micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform floor division, exact for every bigint (``/`` would cast to double)."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def period_number(ts: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods between the epoch and ``ts``."""
    return floor_div(F.unix_micros(ts), micros(period))


def floor_time(ts: Column | str, period: timedelta) -> Column:
    """Truncate ``ts`` to the start of its epoch-aligned ``period``."""
    epoch_micros = F.unix_micros(ts)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(micros(period)))
    )


def week_start(ts: Column | str) -> Column:
    """Return midnight UTC of the Monday on or before ``ts``."""
    return add_duration(
        floor_time(add_duration(ts, -_FIRST_MONDAY_OFFSET), WEEK), _FIRST_MONDAY_OFFSET
    )


def utc_date(ts: Column | str) -> Column:
    return F.date_from_unix_date(period_number(ts, DAY).cast("int"))


def add_duration(ts: Column | str, duration: timedelta) -> Column:
    """Add elapsed time to ``ts``. Adding an interval instead would be subject to DST in the session time zone."""
    return F.timestamp_micros(F.unix_micros(ts) + micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from ``start`` to ``end``, rounded down."""
    return floor_div(micros_between(start, end), micros(SECOND))


def interval(duration: timedelta) -> str:
    """Format a duration as an interval string for ``window`` and ``withWatermark``."""
    return f"{micros(duration)} microseconds"
