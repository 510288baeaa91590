"""Date parsing and formatting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A 4-digit year and 1- or 2-digit month and day, nothing around them.
YMD_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def parse_ymd(col: Column) -> Column:
    """Parse year-month-day text into a date; anything else becomes null.

    ``try_to_date`` rejects impossible days such as 2025-02-30 but also
    accepts padded fields such as 2025-001-05, so the shape is checked first.
    """
    return F.when(col.rlike(YMD_PATTERN), F.try_to_date(col, "yyyy-M-d"))


def format_ymd(col: Column) -> Column:
    return F.date_format(col, "yyyy-MM-dd")


def utc_wallclock(ts: Column) -> Column:
    """Shift an instant so that formatting it shows its UTC wall-clock time,
    whatever the session time zone is."""
    return F.to_utc_timestamp(ts, F.current_timezone())


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant."""
    return F.to_date(utc_wallclock(ts))


def date_window(as_of: Column, days: int = 365) -> Column:
    """``struct(from, to)`` of yyyy-MM-dd text: ``as_of`` and ``days`` later."""
    return F.struct(format_ymd(as_of).alias("from"),
                    format_ymd(F.date_add(as_of, days)).alias("to"))


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_timestamp(value) -> dt.datetime:
    """A UTC ``datetime`` from a datetime, date or ISO text."""
    if isinstance(value, dt.datetime):
        out = value
    elif isinstance(value, dt.date):
        out = dt.datetime(value.year, value.month, value.day)
    else:
        out = dt.datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    if out.tzinfo is None:
        out = out.replace(tzinfo=dt.timezone.utc)
    return out


def ts_literal(value) -> Column:
    """A timestamp literal for an instant given as datetime or ISO text."""
    return F.lit(as_timestamp(value)).cast("timestamp")
