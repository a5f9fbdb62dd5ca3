"""Arithmetic on ``timestamp_ntz`` columns that is independent of the session time zone.

``date_trunc``, ``date_format`` and ``unix_timestamp`` all convert to local time first, which shifts timestamps that
fall in a daylight-saving gap.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def time_literal(dt: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Naive datetimes are used as is; aware ones are converted to UTC."""
    naive = dt.replace(tzinfo=None) - (dt.utcoffset() or timedelta())
    return F.lit(naive.isoformat()).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Create an interval literal from a timedelta."""
    return F.expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def count_elapsed_units(start: Column, end: Column, unit: timedelta) -> Column:
    """Count the whole units from ``start`` to ``end``, rounding towards negative infinity."""
    micros = F.call_function("div", end - start, interval_literal(MICROSECOND))
    if unit == MICROSECOND:
        return micros
    unit_micros = F.lit(unit // MICROSECOND)
    return F.call_function("div", micros - F.pmod(micros, unit_micros), unit_micros)


def floor_time(timestamp: Column, period: timedelta) -> Column:
    """Round a timestamp down to the start of its period."""
    offset_micros = F.pmod(
        count_elapsed_units(time_literal(EPOCH), timestamp, MICROSECOND),
        F.lit(period // MICROSECOND),
    )
    return timestamp - interval_literal(MICROSECOND) * offset_micros


def build_time_sequence(start: Column, count: Column | int, step: timedelta) -> Column:
    """Build an array of ``count`` timestamps spaced ``step`` apart. ``count`` must be at least 1."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(count) - 1),
        lambda index: start + interval_literal(step) * index,
    )


def as_instant(timestamp: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp``, the only type that watermarks accept."""
    return F.timestamp_micros(
        count_elapsed_units(time_literal(EPOCH), timestamp, MICROSECOND)
    )


def as_wall_clock(instant: Column) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return time_literal(EPOCH) + interval_literal(MICROSECOND) * F.unix_micros(instant)
