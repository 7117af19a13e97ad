"""Date windows, calendar arithmetic and typed date parsing."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_datetime(value: dt.date | dt.datetime) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime(value.year, value.month, value.day)


def timestamp(value: dt.date | dt.datetime) -> Column:
    """A zone-less timestamp literal; ``F.lit`` would read the value in the Python process's own time zone."""
    return F.lit(as_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def window_bounds(start: dt.date | dt.datetime, days: int,
                  today: dt.date | dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    """Half-open bounds of a change window.

    ``days < 0`` means [start, today); ``days == 0`` one day from start; ``days > 0`` that many
    days from start.
    """
    lo = as_datetime(start)
    if days < 0:
        hi = as_datetime(today)
    elif days == 0:
        hi = lo + dt.timedelta(days=1)
    else:
        hi = lo + dt.timedelta(days=days)
    return lo, hi


def in_window(ts: Column | str, start: dt.date | dt.datetime, days: int,
              today: dt.date | dt.datetime) -> Column:
    """Range predicate on literals, so it is pushed down to the scan."""
    lo, hi = window_bounds(start, days, today)
    c = F.col(ts) if isinstance(ts, str) else ts
    return (c >= timestamp(lo)) & (c < timestamp(hi))


def yyyymmdd_to_date(value: Column | str) -> Column:
    """A date from a yyyymmdd integer; NULL when it is not a valid date."""
    c = F.col(value) if isinstance(value, str) else value
    text = c.cast("string")
    return F.when(text.rlike("^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def yyyymmdd_to_timestamp(text: Column) -> Column:
    """Midnight of a yyyyMMdd string; NULL when it is not a valid date."""
    parsed = F.when(text.rlike("^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))
    return parsed.cast("timestamp_ntz")


def day_of_month(date: Column, day: int) -> Column:
    """The given day of ``date``'s month."""
    return F.make_date(F.year(date), F.month(date), F.lit(day))


def add_months_ts(ts: dt.datetime, months: int) -> dt.datetime:
    """Calendar month arithmetic on a Python timestamp, clamping the day to the month's end."""
    year, month0 = divmod(ts.year * 12 + ts.month - 1 + months, 12)
    last_day = calendar.monthrange(year, month0 + 1)[1]
    return ts.replace(year=year, month=month0 + 1, day=min(ts.day, last_day))


def date_spine(start: Column, end: Column) -> Column:
    """Array of every date from start to end inclusive; empty when end is before start."""
    return F.when(end >= start, F.sequence(start, end, F.expr("interval 1 day"))).otherwise(
        F.array().cast("array<date>")
    )
