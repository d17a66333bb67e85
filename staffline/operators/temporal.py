"""Interval predicates for effective-dated histories.

Periods are compared as closed intervals ``[from_date, to_date]``: two periods
overlap when the later start is on or before the earlier end, so periods that
only touch (one ends the day the next starts) produce a zero-length slice.
For intervals on a line, pairwise overlap of every pair is the same as a common
intersection, so a multi-way interval join can test each pair as it joins.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def period_intersection(starts: Sequence[Column], ends: Sequence[Column]) -> tuple[Column, Column]:
    """Start and end of the intersection of several periods."""
    return F.greatest(*starts), F.least(*ends)


def overlap(start_a: Column, end_a: Column, start_b: Column, end_b: Column, keep_empty: bool = True) -> Column:
    """Whether two periods share a day (``keep_empty``) or a non-empty span."""
    start = F.greatest(start_a, start_b)
    end = F.least(end_a, end_b)
    return start <= end if keep_empty else start < end


def yearly_days(last: datetime.date, first_year: int) -> list[datetime.date]:
    """The days of each year from ``first_year`` on that fall on the month and day of ``last``."""
    leap_day = (last.month, last.day) == (2, 29)
    return [datetime.date(y, last.month, 28 if leap_day and y % 4 else last.day) for y in range(first_year, last.year + 1)]


def latest_on_days(
    days: Sequence[datetime.date], deal: Callable[[DataFrame], DataFrame] | None = None, **histories: DataFrame
) -> DataFrame:
    """What holds for each person on each of a few days: ``employee_id, day`` and a column per history.

    Each history is passed under the name of the column to take from it.  Of several periods that
    cover a day, the last by from_date, to_date and value counts; without any the value is NULL, and
    a person has no row for days that no history covers.  All histories meet in one aggregation.

    It sorts a row for each period and day.  ``deal`` may deal the periods out by ``employee_id``
    before that, so that they are shuffled once and each task sorts few of them.  Without it, a busy
    person's rows are combined before they are shuffled.
    """
    listed = F.array(*[F.lit(day) for day in days])

    def covering(history: DataFrame, value: str) -> DataFrame:
        covered = F.filter(listed, lambda day: (F.col("from_date") <= day) & (day < F.col("to_date")))
        return history.select("employee_id", covered.alias("days"), F.struct("from_date", "to_date", value).alias(value))

    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [covering(h, v) for v, h in histories.items()])
    rows = deal(rows) if deal else rows
    by_day = rows.select("employee_id", F.explode("days").alias("day"), *histories)
    return by_day.groupBy("employee_id", "day").agg(*[F.max(value)[value].alias(value) for value in histories])
