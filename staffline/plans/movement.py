"""Movement between departments."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.model import DEFAULT_AS_OF, OPEN, HrTables
from staffline.operators.joins import join_small
from staffline.operators.sequence import ordered_neighbors
from staffline.operators.skew import hot_keys
from staffline.plans.base import departments

DEPARTMENT_ORDER = ("from_date", "to_date", "department_id")


def department_transfer_flows(hr: HrTables) -> DataFrame:
    """How many times people moved from one department to another.

    A person's department rows are ordered by from_date, to_date and
    department id; each row whose department differs from the row before it is
    one transfer.  Columns ``from_department, to_department, transfer_count``
    (department names; an id missing from the department table gives NULL).
    """
    hot = hot_keys(hr.statistics_source().department_employee.select("employee_id"), ["employee_id"])
    moves = ordered_neighbors(
        hr.department_employee, ["employee_id"], DEPARTMENT_ORDER, ["department_id"], hot=hot
    ).where(F.col("previous_department_id") != F.col("department_id"))
    counts = moves.groupBy(
        F.col("previous_department_id").alias("from_id"), F.col("department_id").alias("to_id")
    ).agg(F.count(F.lit(1)).alias("transfer_count"))
    names = departments(hr)
    with_from = join_small(
        counts, names.select(F.col("department_id").alias("from_id"), F.col("department").alias("from_department")),
        "from_id", "left",
    )
    with_to = join_small(
        with_from, names.select(F.col("department_id").alias("to_id"), F.col("department").alias("to_department")),
        "to_id", "left",
    )
    return with_to.select("from_department", "to_department", F.col("transfer_count").cast("bigint"))


TITLE_ORDER = ("from_date", "to_date", "title")


def title_transition_flows(hr: HrTables) -> DataFrame:
    """How many times people moved from one title to another: the career paths.

    A person's title rows are ordered by from_date, to_date and title; each
    row whose title differs from the row before it is one move.  Columns
    ``from_title, to_title, transition_count``; titles compare exactly.
    """
    hot = hot_keys(hr.statistics_source().title.select("employee_id"), ["employee_id"])
    moves = ordered_neighbors(hr.title, ["employee_id"], TITLE_ORDER, ["title"], hot=hot).where(
        F.col("previous_title") != F.col("title")
    )
    return moves.groupBy(F.col("previous_title").alias("from_title"), F.col("title").alias("to_title")).agg(
        F.count(F.lit(1)).cast("bigint").alias("transition_count")
    )


MOVES = ("hires", "transfers_in", "transfers_out", "exits")


def headcount_movement(hr: HrTables, as_of: datetime.date = DEFAULT_AS_OF) -> DataFrame:
    """Monthly headcount of each department with hires, transfers, exits and yearly turnover.

    Each period gives two events, its start and its end.  A start is a transfer if another period of
    the same person ends that day, else a hire; an end is a transfer if another one starts that day,
    else an exit.  Events are counted by department and month, and running totals over a full
    calendar of months, from the first event to the last whole month before ``as_of``, give the
    headcount.  ``turnover_rate`` is 100 times the exits of twelve months over their mean closing
    count: NULL in the first eleven months or if that mean is 0.  Periods that cover no day are left
    out, and so are departments that do not exist.
    """
    change = lambda day, starts, ends: F.struct(F.col(day).alias("day"), F.lit(starts).alias("starts"), F.lit(ends).alias("ends"))
    events = hr.department_employee.where("from_date < to_date").select(
        "employee_id", "department_id", F.inline(F.array(change("from_date", 1, 0), change("to_date", 0, 1)))
    )
    # one row at most for each department a person enters or leaves on a day
    by_day = events.where(F.col("day") != F.lit(OPEN)).groupBy("employee_id", "day", "department_id").agg(
        F.sum("starts").alias("starts"), F.sum("ends").alias("ends")
    )
    day = Window.partitionBy("employee_id", "day")
    moves = by_day.select(
        "department_id",
        F.trunc("day", "month").alias("month"),
        "starts",
        "ends",
        (F.sum("ends").over(day) > 0).alias("_left"),
        (F.sum("starts").over(day) > 0).alias("_came"),
    )
    total = lambda column, when: F.sum(F.when(when, F.col(column)).otherwise(0))
    counts = moves.groupBy("department_id", "month").agg(
        total("starts", ~F.col("_left")).alias("hires"),
        total("starts", F.col("_left")).alias("transfers_in"),
        total("ends", F.col("_came")).alias("transfers_out"),
        total("ends", ~F.col("_came")).alias("exits"),
    )

    last = as_of.replace(day=1) - datetime.timedelta(days=1)
    first = counts.agg(F.min("month")).scalar()
    calendar = departments(hr).select(
        "department_id", "department", F.explode(F.sequence(first, F.lit(last.replace(day=1)), F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    months = calendar.join(counts, ["department_id", "month"], "left").na.fill(0, list(MOVES))
    so_far = Window.partitionBy("department_id").orderBy("month")
    year = so_far.rowsBetween(-11, 0)
    net = F.col("hires") + F.col("transfers_in") - F.col("transfers_out") - F.col("exits")
    closed = months.withColumn("closing_count", F.sum(net).over(so_far))
    mean = F.avg("closing_count").over(year)
    full_year = (F.row_number().over(so_far) >= 12) & (mean != 0)
    return closed.select(
        "department",
        "month",
        (F.col("closing_count") - net).alias("opening_count"),
        *MOVES,
        "closing_count",
        F.when(full_year, 100 * F.sum("exits").over(year) / mean).alias("turnover_rate"),
    )
