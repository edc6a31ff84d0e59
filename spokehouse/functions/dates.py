"""Date expressions: ``yyyymmdd`` integers, calendar boundaries and period keys."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_yyyymmdd(c) -> Column:
    """An integer ``yyyymmdd`` as a date.

    NULL when the value is NULL, 0, not exactly eight digits, or not a real
    calendar day (``20230230``).  The parts are cut off by integer arithmetic,
    which takes a fraction of the time of parsing text.
    """
    col = _col(c)
    year = F.call_function("div", col, F.lit(10_000)).cast("int")
    month = F.call_function("div", col, F.lit(100)).cast("int") % F.lit(100)
    day = (col % F.lit(100)).cast("int")
    leap = (year % F.lit(4) == F.lit(0)) & ((year % F.lit(100) != F.lit(0)) | (year % F.lit(400) == F.lit(0)))
    last_day = (F.when(month == F.lit(2), F.when(leap, F.lit(29)).otherwise(F.lit(28)))
                .when(month.isin(4, 6, 9, 11), F.lit(30)).otherwise(F.lit(31)))
    real = col.between(1000_01_01, 9999_12_31) & month.between(1, 12) & day.between(F.lit(1), last_day)
    return F.when(real, F.make_date(year, month, day))


def years_between(start, end) -> Column:
    """Calendar-year boundaries crossed from ``start`` to ``end`` (month and day ignored)."""
    return F.year(_col(end)) - F.year(_col(start))


def months_between_boundaries(start, end) -> Column:
    """Calendar-month boundaries crossed from ``start`` to ``end`` (day ignored)."""
    return (F.lit(12) * years_between(start, end)
            + F.month(_col(end)) - F.month(_col(start)))


def month_start(c) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(c), "month")


def year_start(c) -> Column:
    """January 1 of the date's year, as a date."""
    return F.trunc(_col(c), "year")


def month_label(c) -> Column:
    """``2023-Feb``: four-digit year, hyphen, English three-letter month name."""
    return F.date_format(_col(c), "yyyy-MMM")


def instant(value: _dt.datetime) -> Column:
    """A wall-clock instant as a ``timestamp_ntz`` literal, independent of any time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
