"""Date and time helpers that keep filters pushable to the Parquet scan.

Calendar periods are written as half-open timestamp ranges rather than
``year(ts) = y``: a range on the raw column reaches the scan as pushed filters
and row-group statistics skip whole blocks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(value: dt.datetime | dt.date | str) -> Column:
    """A ``timestamp_ntz`` literal (wall-clock time, no zone).

    Built from text, so neither the driver's nor the session's time zone can
    shift it.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    elif not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(value: dt.date | str) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def period_bounds(year: int, month: int | None = None) -> tuple[dt.datetime, dt.datetime]:
    """Start (inclusive) and end (exclusive) of a calendar year or month."""
    if month is None:
        return dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)
    start = dt.datetime(year, month, 1)
    end = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    return start, end


def in_range(ts: str | Column, start, end) -> Column:
    """Half-open range ``start <= ts < end``."""
    ts = _col(ts)
    return (ts >= ts_literal(start)) & (ts < ts_literal(end))


def in_period(ts: str | Column, year: int, month: int | None = None) -> Column:
    """Calendar year or month as a half-open timestamp range."""
    start, end = period_bounds(year, month)
    return in_range(ts, start, end)


def month_start(ts: str | Column) -> Column:
    """Midnight of the first day of the month, as ``timestamp_ntz``."""
    return F.trunc(F.to_date(_col(ts)), "month").cast("timestamp_ntz")


def duration_seconds(start: str | Column, end: str | Column) -> Column:
    """Signed whole seconds from ``start`` to ``end``; null if either is null."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def quarter_label(ts: str | Column) -> Column:
    """Calendar quarter as text such as ``2019/Q1``; null if ``ts`` is null."""
    return F.concat(F.year(_col(ts)).cast("string"), F.lit("/Q"), F.quarter(_col(ts)).cast("string"))
