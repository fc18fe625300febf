"""Time conversions.  All results are TIMESTAMP_NTZ holding UTC wall-clock
time, computed without reference to the session or machine time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis(c) -> Column:
    """Epoch milliseconds to a UTC timestamp, milliseconds kept.

    The epoch plus a day-time interval: no time zone takes part."""
    secs = (_col(c).cast("decimal(20,0)") / F.lit(1000)).cast("decimal(18,3)")
    return F.expr(_EPOCH) + F.make_dt_interval(secs=secs)


def epoch_whole_seconds(c) -> Column:
    """Epoch milliseconds to a UTC timestamp cut to whole seconds.

    Integer division drops the milliseconds, rounding toward the earlier second.
    """
    secs = F.floor(_col(c).cast("decimal(20,0)") / F.lit(1000)).cast("decimal(18,0)")
    return F.expr(_EPOCH) + F.make_dt_interval(secs=secs)


def truncate_day(c) -> Column:
    """The calendar day of a timestamp."""
    return F.to_date(_col(c))


def parse_us_date(c) -> Column:
    """Parse month/day/year text; one- and two-digit month and day both work."""
    return F.to_date(_col(c), "M/d/yyyy")


WEEKDAY_NUMBERINGS = ("monday0", "sunday0", "sunday1")


def weekday(c, numbering: str = "monday0") -> Column:
    """Day of the week in one of three numberings.

    monday0: Monday = 0 to Sunday = 6.  sunday0: Sunday = 0 to Saturday = 6.
    sunday1: Sunday = 1 to Saturday = 7.
    """
    c = _col(c)
    if numbering == "monday0":
        return F.weekday(c)
    if numbering == "sunday0":
        return F.dayofweek(c) - 1
    if numbering == "sunday1":
        return F.dayofweek(c)
    raise ValueError(f"unknown weekday numbering {numbering!r}")


def calendar_parts(c, numbering: str = "monday0") -> list[Column]:
    """hour, day of month, ISO 8601 week, month, year and weekday of a timestamp."""
    c = _col(c)
    return [
        F.hour(c).alias("hour"),
        F.dayofmonth(c).alias("day"),
        F.weekofyear(c).alias("week"),
        F.month(c).alias("month"),
        F.year(c).alias("year"),
        weekday(c, numbering).alias("weekday"),
    ]
