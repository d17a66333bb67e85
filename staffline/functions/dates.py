"""Calendar arithmetic on DateType columns."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = Column | datetime.date | str


def _date(value: DateLike) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, datetime.date):
        return F.lit(value)
    return F.to_date(F.lit(value))


def shift_years(col: Column, years: int | Column) -> Column:
    """Move a date by whole calendar years; 29 February lands on 28 February when needed."""
    return F.add_months(col, years * 12)


def calendar_year_diff(as_of: DateLike, start: Column) -> Column:
    """Difference of year numbers, as used for age and tenure (31 Dec to 1 Jan is one year)."""
    return (F.year(_date(as_of)) - F.year(start)).cast("bigint")


def days_between(start: Column, end: DateLike) -> Column:
    """Whole days from ``start`` to ``end``."""
    return F.datediff(_date(end), start).cast("bigint")


def whole_months(start: Column, end: DateLike) -> Column:
    """Whole months from ``start`` to ``end``; a month counts once its day of month is reached.

    31 January to 28 February is 0 months.  For ``end < start`` the result is the
    negated count from ``end`` to ``start``.
    """
    e = _date(end)

    def forward(a: Column, b: Column) -> Column:
        months = (F.year(b) - F.year(a)) * 12 + (F.month(b) - F.month(a))
        return months - F.when(F.dayofmonth(b) < F.dayofmonth(a), 1).otherwise(0)

    return F.when(start <= e, forward(start, e)).otherwise(-forward(e, start)).cast("bigint")


def month_field(start: Column, end: DateLike) -> Column:
    """The months part (0 to 11) of the calendar span from ``start`` to ``end``."""
    total = whole_months(start, end)
    return F.when(total >= 0, total % 12).otherwise(-((-total) % 12)).cast("bigint")


def last_year_end(as_of: datetime.date) -> int:
    """The year of the last 31 December on or before ``as_of``."""
    return as_of.year if (as_of.month, as_of.day) == (12, 31) else as_of.year - 1


def year_ends_covered(start: Column, end: Column, as_of: datetime.date) -> Column:
    """Years Y whose 31 December lies in ``[start, end)`` and not after ``as_of``, as an array.

    31 December of ``year(start)`` is always on or after ``start``, and 31
    December of ``year(end)`` is never before ``end``, so the years run from
    ``year(start)`` to ``year(end) - 1``.
    """
    first = F.year(start)
    last = F.least(F.year(end) - 1, F.lit(last_year_end(as_of)))
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
