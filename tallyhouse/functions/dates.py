"""Run-date arithmetic: the billing month, the ledger fetch and fact windows, calendar days and
the request date text."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def previous_month(run_date) -> Column:
    """First day of the month before the run date."""
    return F.add_months(F.trunc(_col(run_date), "month"), -1)


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic with the day clamped to the month's end (Mar 31 - 1 = Feb 28)."""
    index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(index, 12)
    last = calendar.monthrange(year, month + 1)[1]
    return dt.date(year, month + 1, min(day.day, last))


def previous_month_of(run_date: dt.date) -> dt.date:
    return add_months(run_date.replace(day=1), -1)


def fetch_window_start(run_date: dt.date, months: int) -> dt.date:
    """The ledger fetch starts on the first of the run date's month minus ``months`` months."""
    if months < 0:
        raise ValueError("look-back months must be 0 or more")
    return add_months(run_date.replace(day=1), -months)


def rolling_window_start(run_date: dt.date, months: int) -> dt.date:
    """The ledger fact window starts on the run date minus ``months`` calendar months."""
    if months < 0:
        raise ValueError("look-back months must be 0 or more")
    return add_months(run_date, -months)


def calendar_days(start, end) -> Column:
    """One array element per day from start to end, both included (start <= end)."""
    return F.sequence(_col(start), _col(end), F.expr("INTERVAL 1 DAY"))


def request_date_text(day) -> Column:
    """A day as MM/dd/yyyy with zero padding, the format the ledger API expects."""
    return F.date_format(_col(day), "MM/dd/yyyy")


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
