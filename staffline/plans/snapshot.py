"""Current state: the current join, previous salaries and the employee snapshot."""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.functions.dates import calendar_year_diff
from staffline.functions.numbers import change_ratio
from staffline.model import DEFAULT_AS_OF, OPEN, HrTables
from staffline.operators.joins import join_small
from staffline.operators.repair import open_rows
from staffline.operators.sequence import ordered_neighbors
from staffline.operators.skew import MIN_HOT_ROWS
from staffline.plans.base import departments, manager_terms, people, salary_parts

SALARY_ORDER = ("from_date", "to_date", "amount")


def salary_with_previous(hr: HrTables, min_hot_rows: int = MIN_HOT_ROWS) -> DataFrame:
    """Every salary row with ``previous_amount``, the amount of the row before it.

    A person's rows are ordered by from_date, to_date and amount.
    """
    return reduce(DataFrame.unionByName, _parts_with_previous(hr, min_hot_rows))


def _parts_with_previous(hr: HrTables, min_hot_rows: int) -> list[DataFrame]:
    return [
        ordered_neighbors(salary, ["employee_id"], SALARY_ORDER, ["amount"], previous_prefix="previous_", hot=hot)
        for salary, hot in salary_parts(hr, min_hot_rows)
    ]


def previous_salary_current(hr: HrTables, min_hot_rows: int = MIN_HOT_ROWS) -> DataFrame:
    """For each open salary row, the amount of the row just before it (NULL for a first row).

    Columns ``employee_id, to_date, amount`` where ``amount`` is the previous amount.
    The lag runs over all of a person's rows before the open-row filter.
    """
    return (
        salary_with_previous(hr, min_hot_rows)
        .where(F.col("to_date") == F.lit(OPEN))
        .select("employee_id", "to_date", F.col("previous_amount").alias("amount"))
    )


def previous_salary_latest(hr: HrTables, min_hot_rows: int = MIN_HOT_ROWS) -> DataFrame:
    """For every person, the amount before their latest salary row.

    The latest row has the largest to_date, then from_date, then amount; a
    per-person ``max`` over a struct picks it, which combines map-side.  Nobody is in
    two parts of the history, so most people's rows are combined where they are.
    """
    latest = F.max(F.struct("to_date", "from_date", "amount", "previous_amount"))
    parts = [part.groupBy("employee_id").agg(latest.alias("_latest")) for part in _parts_with_previous(hr, min_hot_rows)]
    return reduce(DataFrame.unionByName, parts).select("employee_id", F.col("_latest.previous_amount").alias("amount"))


def _open_title(hr: HrTables) -> DataFrame:
    return open_rows(hr.title).select(
        "employee_id", "title", F.col("from_date").alias("title_from_date"), F.col("to_date").alias("title_to_date")
    )


def _open_department(hr: HrTables) -> DataFrame:
    return open_rows(hr.department_employee).select(
        "employee_id",
        "department_id",
        F.col("from_date").alias("dept_from_date"),
        F.col("to_date").alias("dept_to_date"),
    )


def current_join_table(hr: HrTables) -> DataFrame:
    """Each person's open title, salary and department rows with the department name.

    One row per combination; people lacking any open row are absent.
    """
    employee = hr.employee.select("id", "birth_date", "first_name", "last_name", "gender", "hire_date")
    salary = open_rows(hr.salary).select(
        F.col("employee_id").alias("id"),
        "amount",
        F.col("from_date").alias("salary_from_date"),
        F.col("to_date").alias("salary_to_date"),
    )
    joined = (
        employee.join(_open_title(hr).withColumnRenamed("employee_id", "id"), "id")
        .join(salary, "id")
        .join(_open_department(hr).withColumnRenamed("employee_id", "id"), "id")
    )
    dept = hr.department.select(F.col("id").alias("department_id"), "dept_name")
    return join_small(joined, dept, "department_id").select(
        "id", "birth_date", "first_name", "last_name", "gender", "hire_date",
        "title", "title_from_date", "title_to_date",
        "amount", "salary_from_date", "salary_to_date",
        "department_id", "dept_from_date", "dept_to_date", "dept_name",
    )


SNAPSHOT_COLUMNS = (
    "employee_id", "employee_name", "manager", "gender", "title", "salary", "department",
    "salary_percentage_change", "company_tenure_years", "title_tenure_years", "department_tenure_years",
)


def snapshot_detail(hr: HrTables, as_of: datetime.date = DEFAULT_AS_OF, with_raise: bool = True) -> DataFrame:
    """The snapshot with helper columns used by later steps.

    Besides the snapshot columns it keeps ``previous_salary`` (the base of the
    current raise), ``raise_hundredths`` (the raise percentage in hundredths),
    ``title_from_date``, ``dept_from_date`` and ``hire_date``.

    The raise needs the salary before each open row, which orders a person's
    whole salary history.  Callers that never read the raise pass
    ``with_raise=False``: the rows are the same, the raise columns are NULL,
    and only open salary rows are read.
    """
    if with_raise:
        open_salary = (
            salary_with_previous(hr)
            .where(F.col("to_date") == F.lit(OPEN))
            .select("employee_id", F.col("amount").alias("salary"), F.col("previous_amount").alias("previous_salary"))
        )
    else:
        open_salary = open_rows(hr.salary).select(
            "employee_id", F.col("amount").alias("salary"), F.lit(None).cast("bigint").alias("previous_salary")
        )
    per_person = (
        people(hr)
        .join(_open_title(hr), "employee_id")
        .join(open_salary, "employee_id")
        .join(_open_department(hr), "employee_id")
    )
    with_manager = join_small(per_person, manager_terms(hr, open_only=True).select("department_id", "manager"), "department_id")
    with_name = join_small(with_manager, departments(hr), "department_id")
    raise_hundredths = change_ratio(F.col("salary"), F.col("previous_salary"), 10000, 0)
    return with_name.select(
        "employee_id",
        "employee_name",
        "manager",
        "gender",
        "title",
        "salary",
        "department",
        (raise_hundredths / 100.0).alias("salary_percentage_change"),
        calendar_year_diff(as_of, F.col("hire_date")).alias("company_tenure_years"),
        calendar_year_diff(as_of, F.col("title_from_date")).alias("title_tenure_years"),
        calendar_year_diff(as_of, F.col("dept_from_date")).alias("department_tenure_years"),
        "previous_salary",
        raise_hundredths.alias("raise_hundredths"),
        "title_from_date",
        "dept_from_date",
        "hire_date",
    )


def current_staff(hr: HrTables, as_of: datetime.date = DEFAULT_AS_OF) -> DataFrame:
    """The snapshot's rows and columns without the raise (``salary_percentage_change`` is NULL).

    For questions and benchmarks that use salary, titles, departments,
    managers and tenures only.
    """
    return snapshot_detail(hr, as_of, with_raise=False).select(*SNAPSHOT_COLUMNS)


def current_employee_snapshot(hr: HrTables, as_of: datetime.date = DEFAULT_AS_OF) -> DataFrame:
    """One row per current employee (open title, salary, department and department manager).

    Staff of a department without an open manager are absent.  The raise is
    ``100 * (salary - previous) / previous`` with 2 places, NULL without a base.
    """
    return snapshot_detail(hr, as_of).select(*SNAPSHOT_COLUMNS)
