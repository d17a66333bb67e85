"""Per-person timelines: slices of overlapping periods and the events between them.

A slice combines one salary row, one title row and one department row of a
person with one manager term of that department; it runs from the latest of the
four starts to the earliest of the four ends and is kept when that span is not
negative (zero-length slices stay).

Plan shape:

* title x department rows are joined per person (both have a few rows per
  person), then the manager terms and department names are broadcast into them
  after a size check.  The result, a person's *career frames*, also carries the
  person's attributes, so later steps need no join on the hot person key.
* The salary history, the largest table, is dealt out by person once; the join and
  the window below find it in place.  Only busy people's rows are dealt out again.
* Frames are joined with it by
  :func:`~staffline.operators.joins.join_splitting_hot_keys`, which spreads a
  person with a huge number of salary rows over several tasks.
* Previous values and the reverse position come from
  :func:`~staffline.operators.sequence.ordered_neighbors`, which windows per
  (person, effective date) rather than per person.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.functions.numbers import change_ratio
from staffline.model import HrTables
from staffline.operators.joins import join_small, join_splitting_hot_keys
from staffline.operators.skew import MIN_HOT_ROWS, HotKeys
from staffline.operators.sequence import ordered_neighbors
from staffline.operators.temporal import overlap
from staffline.plans.base import dealt_by_person, departments, manager_terms, people, salary_parts

# Slice order within a person; it is total because each source row is
# identified by the columns listed.
SLICE_ORDER = (
    "effective_date", "expiry_date", "sal_from", "title_from", "dept_from", "mgr_from",
    "sal_to", "amount", "title", "department_id", "manager_id",
)

HISTORIC_JOIN_COLUMNS = (
    "employee_id", "birth_date", "employee_name", "gender", "hire_date", "title", "previous_title",
    "salary", "previous_salary", "department", "previous_department", "manager", "previous_manager",
    "effective_date", "expiry_date",
)


def career_frames(hr: HrTables, keep_empty: bool = True, min_hot_rows: int = MIN_HOT_ROWS) -> DataFrame:
    """Per person: every overlapping (title, department row, manager term), with person attributes.

    Columns: person attributes, ``title, title_from, title_to, department_id,
    dept_from, dept_to, department, manager_id, manager, mgr_from, mgr_to,
    frame_from, frame_to``.  The histories are dealt out as the salary history is
    while they are narrow, so the frames need no shuffle of their own.
    """
    title = hr.title.select(
        "employee_id", "title", F.col("from_date").alias("title_from"), F.col("to_date").alias("title_to")
    )
    dept = hr.department_employee.select(
        "employee_id", "department_id", F.col("from_date").alias("dept_from"), F.col("to_date").alias("dept_to")
    )
    title, dept = (dealt_by_person(hr, history, min_hot_rows) for history in (title, dept))
    td = title.join(dept, "employee_id").where(
        overlap(F.col("title_from"), F.col("title_to"), F.col("dept_from"), F.col("dept_to"), keep_empty)
    )
    managed = join_small(td, manager_terms(hr), "department_id").where(
        overlap(
            F.greatest("title_from", "dept_from"), F.least("title_to", "dept_to"),
            F.col("mgr_from"), F.col("mgr_to"), keep_empty,
        )
    )
    named = join_small(managed, departments(hr), "department_id")
    frames = named.join(people(hr), "employee_id")
    return frames.withColumns(
        {
            "frame_from": F.greatest("title_from", "dept_from", "mgr_from"),
            "frame_to": F.least("title_to", "dept_to", "mgr_to"),
        }
    )


def timeline_slices(
    hr: HrTables,
    frames: DataFrame | None = None,
    keep_empty: bool = True,
    min_hot_rows: int = MIN_HOT_ROWS,
) -> DataFrame:
    """All slices with source periods, previous-slice values and ``event_order`` (1 = latest).

    ``frames`` may carry extra per-person columns (they ride along).
    """
    frames = career_frames(hr, keep_empty, min_hot_rows) if frames is None else frames
    parts = [_slices(salary, frames, keep_empty, hot) for salary, hot in salary_parts(hr, min_hot_rows)]
    return reduce(DataFrame.unionByName, parts)


def _slices(salary: DataFrame, frames: DataFrame, keep_empty: bool, hot: HotKeys) -> DataFrame:
    salary = salary.select(
        "employee_id", "amount", F.col("from_date").alias("sal_from"), F.col("to_date").alias("sal_to")
    )
    if hot.alone:
        frames = frames.where(hot.holds("employee_id"))
    condition = overlap(F.col("sal_from"), F.col("sal_to"), F.col("frame_from"), F.col("frame_to"), keep_empty)
    slices = join_splitting_hot_keys(salary, frames, "employee_id", condition, hot=hot)
    slices = slices.withColumns(
        {
            "effective_date": F.greatest("frame_from", "sal_from"),
            "expiry_date": F.least("frame_to", "sal_to"),
            "salary": F.col("amount"),
        }
    ).drop("frame_from", "frame_to")
    return ordered_neighbors(
        slices,
        ["employee_id"],
        SLICE_ORDER,
        ["title", "salary", "department", "manager"],
        previous_prefix="previous_",
        position_from_end="event_order",
        hot=hot,
    )


def historic_join_table(hr: HrTables, keep_empty: bool = True, min_hot_rows: int = MIN_HOT_ROWS) -> DataFrame:
    """Every person's slices with the values of the previous slice."""
    return timeline_slices(hr, keep_empty=keep_empty, min_hot_rows=min_hot_rows).select(*HISTORIC_JOIN_COLUMNS)


# Event rules in priority order: (label, previous-value column, comparison, current column).
EVENT_RULES = (
    ("Salary Increase", "previous_salary", "<", "salary"),
    ("Salary Decrease", "previous_salary", ">", "salary"),
    ("Dept Transfer", "previous_department", "!=", "department"),
    ("Reporting Line Change", "previous_manager", "!=", "manager"),
    ("Title Change", "previous_title", "!=", "title"),
)


def _rule(before: str, op: str, after: str):
    a, b = F.col(before), F.col(after)
    return {"<": a < b, ">": a > b, "!=": a != b}[op]


def label_events(slices: DataFrame) -> DataFrame:
    """Name what changed on each slice and compute the pay change against the previous slice.

    The first matching rule wins; comparisons with NULL never match, so a
    person's first slice has no event.
    """
    label, before, op, after = EVENT_RULES[0]
    name = F.when(_rule(before, op, after), F.lit(label))
    for label, before, op, after in EVENT_RULES[1:]:
        name = name.when(_rule(before, op, after), F.lit(label))
    change = F.col("salary") - F.col("previous_salary")
    hundredths = change_ratio(F.col("salary"), F.col("previous_salary"), 10000, 0)
    return slices.withColumns(
        {
            "event_name": name,
            "salary_amount_change": change.cast("bigint"),
            "change_hundredths": hundredths,
            "salary_percentage_change": hundredths / 100.0,
        }
    )


CHANGE_EVENT_COLUMNS = (
    *HISTORIC_JOIN_COLUMNS, "event_order", "event_name", "salary_amount_change", "salary_percentage_change",
)


def change_events(hr: HrTables, keep_empty: bool = True, min_hot_rows: int = MIN_HOT_ROWS) -> DataFrame:
    """Each slice with its reverse order, event name and pay change."""
    slices = timeline_slices(hr, keep_empty=keep_empty, min_hot_rows=min_hot_rows)
    return label_events(slices).select(*CHANGE_EVENT_COLUMNS)
