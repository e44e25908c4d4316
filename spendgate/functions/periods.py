"""Budget periods and spend windows.

A day is ``[00:00, next 00:00)``, a week starts on Monday and a month on the
1st, all in UTC.  Spend windows end at ``as_of`` inclusive:

* ``1d`` starts at 00:00 of the date of ``as_of``;
* ``7d`` starts at 00:00 of the Monday on or before that date (week to date,
  not a trailing seven days);
* ``30d`` starts at 00:00 thirty days before that date, so it spans 31 dates.

Bounds for one ``as_of`` are computed once on the driver and enter plans as
literals, so the time filter is pushed into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIODS = ("day", "week", "month")

REASONS = ("daily_limit", "weekly_limit", "monthly_limit")
"""Violation reasons, in the order limits are checked."""

REASON_PERIOD = {"daily_limit": "day", "weekly_limit": "week", "monthly_limit": "month"}


def utc(ts: datetime | str) -> datetime:
    """Normalise a timestamp argument to an aware UTC datetime.

    Strings are ISO 8601; a value without zone is taken as UTC.
    """
    if isinstance(ts, str):
        ts = datetime.fromisoformat(ts.replace("Z", "+00:00"))
    if ts.tzinfo is None:
        return ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc)


def _midnight(d: date) -> datetime:
    return datetime.combine(d, time(0), tzinfo=timezone.utc)


def period_start(period: str, d: date) -> date:
    """First date of the period containing ``d``."""
    if period == "day":
        return d
    if period == "week":
        return d - timedelta(days=d.weekday())
    if period == "month":
        return d.replace(day=1)
    raise ValueError(f"unknown period {period!r}; expected one of {PERIODS}")


def period_end(period: str, d: date) -> date:
    """First date after the period containing ``d`` (exclusive end)."""
    start = period_start(period, d)
    if period == "day":
        return start + timedelta(days=1)
    if period == "week":
        return start + timedelta(days=7)
    if start.month == 12:
        return date(start.year + 1, 1, 1)
    return date(start.year, start.month + 1, 1)


def period_expiry(period: str, as_of: datetime) -> datetime:
    """00:00 UTC after the period containing ``as_of``: when its warning expires."""
    return _midnight(period_end(period, utc(as_of).date()))


@dataclass(frozen=True)
class Windows:
    """Lower bounds of the spend windows for one ``as_of`` (all inclusive)."""

    as_of: datetime
    day: datetime
    week: datetime
    month: datetime
    trailing_30d: datetime


def windows(as_of: datetime | str) -> Windows:
    as_of = utc(as_of)
    d = as_of.date()
    return Windows(
        as_of=as_of,
        day=_midnight(d),
        week=_midnight(period_start("week", d)),
        month=_midnight(period_start("month", d)),
        trailing_30d=_midnight(d - timedelta(days=30)),
    )


MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone.

    Computed from epoch microseconds, so a job gives the same dates in any
    session; rounding is toward earlier days for times before 1970.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(ts)
    # Subtracting the non-negative remainder leaves an exact multiple of a day,
    # whose quotient is exact: integer arithmetic, floor semantics before 1970 too.
    whole_days = micros - F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date((whole_days / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight(d: Column | str) -> Column:
    """00:00 UTC of a date as a timestamp, whatever the session time zone."""
    d = F.col(d) if isinstance(d, str) else d
    return F.timestamp_seconds(F.unix_date(d).cast("bigint") * F.lit(86400))


def period_start_col(period: str, d: Column) -> Column:
    """Column form of :func:`period_start` for a date column."""
    if period == "day":
        return d
    if period == "week":
        return F.trunc(d, "week")
    if period == "month":
        return F.trunc(d, "month")
    raise ValueError(f"unknown period {period!r}; expected one of {PERIODS}")


def period_end_col(period: str, d: Column) -> Column:
    """Column form of :func:`period_end` for a date column."""
    if period == "day":
        return F.date_add(d, 1)
    if period == "week":
        return F.date_add(F.trunc(d, "week"), 7)
    if period == "month":
        return F.add_months(F.trunc(d, "month"), 1)
    raise ValueError(f"unknown period {period!r}; expected one of {PERIODS}")
