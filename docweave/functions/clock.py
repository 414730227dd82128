"""Wall-clock timestamps without a time zone.

Order and change timestamps are UTC wall times stored as ``timestamp_ntz``.
Literals are built from text, and durations from calendar fields (days between
dates, then hours, minutes and fractional seconds of the day), so no result
depends on the session's or the Python process's time zone, not even for wall
times that fall into a daylight-saving gap of the session's zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"


def wall_clock(value: dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal for a naive datetime or 'yyyy-MM-dd HH:mm:ss[.ffffff]' text."""
    text = value.strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(value, dt.datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def _second_of_day(c: Column) -> Column:
    return F.hour(c) * 3600 + F.minute(c) * 60 + F.date_part(F.lit("SECOND"), c)


def seconds_between(start: Column, end: Column) -> Column:
    """Exact elapsed seconds (with microseconds, as decimal) from ``start`` to ``end``."""
    days = F.datediff(end.cast("date"), start.cast("date")).cast("decimal(20,0)")
    return days * 86400 + _second_of_day(end) - _second_of_day(start)


def epoch_seconds(c: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a wall-clock timestamp (rounded down)."""
    return F.floor(seconds_between(wall_clock(EPOCH), c)).cast("long")


def epoch_micros(c: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a wall-clock timestamp."""
    return (seconds_between(wall_clock(EPOCH), c) * 1_000_000).cast("long")


def month_start(c: Column) -> Column:
    """First day of the month, 00:00, as a wall-clock timestamp."""
    return F.trunc(c.cast("date"), "month").cast("timestamp_ntz")
