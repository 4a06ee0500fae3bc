"""Reporting windows: month to date, whole days and month starts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(day: dt.date) -> dt.date:
    return day.replace(day=1)


def ts_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal, so comparisons with camp times push down to Parquet."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def day_start(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day)


def day_end(day: dt.date) -> dt.datetime:
    """The last representable microsecond of `day`."""
    return day_start(day) + dt.timedelta(days=1) - dt.timedelta(microseconds=1)


def month_to_date(ts: Column, as_of: dt.date, whole_day: bool = False) -> Column:
    """True when `ts` lies from the first of as_of's month at 00:00 to as_of.

    The reporting convention ends the window at as_of 00:00:00, so later times on the
    as_of day fall outside; `whole_day=True` includes the whole as_of day instead.
    """
    end = day_end(as_of) if whole_day else day_start(as_of)
    return ts.between(ts_literal(day_start(month_start(as_of))), ts_literal(end))


def between_days(ts: Column, first: dt.date, last: dt.datetime) -> Column:
    return ts.between(ts_literal(day_start(first)), ts_literal(last))


def camp_month(ts: Column) -> Column:
    """First day of the month of a camp time, as a date."""
    return F.trunc(F.to_date(ts), "month")


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_datetime(value: dt.datetime | str) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))
