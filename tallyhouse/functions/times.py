"""Date and time arithmetic for timezone-naive timestamps.

Several Spark date functions convert through the session time zone, which shifts timestamps that
fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def as_date(day: date | str) -> date:
    """Parse an ISO date string, or return a date unchanged."""
    return date.fromisoformat(day) if isinstance(day, str) else day


def report_day(run_date: date | str) -> date:
    """Return the reporting date, which is the day before ``run_date``."""
    return as_date(run_date) - timedelta(days=1)


def days_between(start: date, end: date) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return F.date_sub(day, F.weekday(day))


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since 1970-01-01 00:00:00, without time zone conversion."""
    day = timestamp.cast("date")
    # Casting an interval truncates to whole seconds, so scale it first to preserve microseconds.
    micros_of_day = ((timestamp - day.cast("timestamp_ntz")) * SECOND).cast("long")
    return F.unix_date(day).cast("long") * DAY + micros_of_day


def time_slot(timestamp: Column, minutes: int) -> Column:
    """Return the index of the time bucket containing ``timestamp``; adjacent buckets differ by one.

    ``minutes`` is the bucket width and must divide a day evenly.
    """
    slots_per_day, remainder = divmod(24 * 60, minutes)
    if remainder:
        raise ValueError(f"slots of {minutes} minutes do not divide a day")
    day = timestamp.cast("date")
    seconds = (timestamp - day.cast("timestamp_ntz")).cast("long")
    return F.unix_date(day).cast("long") * slots_per_day + F.floor(
        seconds / (60 * minutes)
    )


def minutes_interval(minutes: int) -> Column:
    """Return a day-time interval of ``minutes`` that can be added to a timestamp."""
    return F.make_dt_interval(mins=F.lit(minutes))
