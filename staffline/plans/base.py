"""Loading the repaired tables and shared per-person building blocks."""

from __future__ import annotations

from dataclasses import replace
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.functions.text import full_name
from staffline.model import OPEN, HrTables
from staffline.operators.joins import join_small
from staffline.operators.repair import repair_period_dates, repair_tables
from staffline.operators.skew import MIN_HOT_ROWS, HotKeys, hot_keys
from staffline.sources.raw import read_raw_tables


def load_repaired(spark: SparkSession, source_dir: str) -> HrTables:
    """Read the six raw tables from ``source_dir`` and repair them (lazily)."""
    return repair_tables(read_raw_tables(spark, source_dir))


def people(hr: HrTables) -> DataFrame:
    """Employee attributes keyed by ``employee_id``, with the display name."""
    e = hr.employee
    return e.select(
        F.col("id").alias("employee_id"),
        "birth_date",
        full_name(F.col("first_name"), F.col("last_name")).alias("employee_name"),
        "gender",
        "hire_date",
    )


def departments(hr: HrTables) -> DataFrame:
    """``department_id, department`` (the department's name)."""
    return _departments(hr.department)


@lru_cache(maxsize=32)
def _departments(department: DataFrame) -> DataFrame:
    return department.select(F.col("id").alias("department_id"), F.col("dept_name").alias("department"))


def manager_terms(hr: HrTables, open_only: bool = False) -> DataFrame:
    """Manager terms with the manager's name: ``department_id, manager_id, manager, mgr_from, mgr_to``.

    The term table is small and is broadcast (after a size check) against the
    employee rows as exported, so the employee table is only scanned: its
    de-duplication (a full shuffle) is applied to the few matching rows
    instead.  Names are copied unchanged by the repair, so this gives the same
    names.  The result is built once per table bundle, so its own size check
    runs once.
    """
    terms = _manager_terms(hr.department_manager, hr.statistics_source().employee)
    return terms.where(F.col("mgr_to") == F.lit(OPEN)) if open_only else terms


@lru_cache(maxsize=32)
def _manager_terms(department_manager: DataFrame, employee: DataFrame) -> DataFrame:
    terms = department_manager.select(
        "department_id",
        F.col("employee_id").alias("manager_id"),
        F.col("from_date").alias("mgr_from"),
        F.col("to_date").alias("mgr_to"),
    )
    names = employee.select(
        F.col("id").alias("manager_id"),
        full_name(F.col("first_name"), F.col("last_name")).alias("manager"),
    )
    return (
        join_small(names, terms, "manager_id")
        .select("department_id", "manager_id", "manager", "mgr_from", "mgr_to")
        .distinct()
    )


@lru_cache(maxsize=32)
def _hot_people(source: DataFrame, min_rows: int) -> HotKeys:
    return hot_keys(source.select("employee_id"), ["employee_id"], min_rows)


def busy_people(hr: HrTables, min_rows: int = MIN_HOT_ROWS) -> HotKeys:
    """People with a share of salary rows too large for one task, counted once per table bundle.

    The salary history is the largest table and the timeline is built from
    it, so the same people are hot in the salary window, the salary-to-frame
    join and the timeline window.  Counting runs on the raw table (one
    column, no de-duplication).
    """
    return _hot_people(hr.statistics_source().salary, min_rows)


# So many rows of a history fit in one task's memory with their timeline columns while they are sorted.
TASK_ROWS = 250_000


def salary_parts(hr: HrTables, min_rows: int = MIN_HOT_ROWS) -> list[tuple[DataFrame, HotKeys]]:
    """The salary history in one or two parts, each with the hot people in it.

    Nearly everybody's rows are dealt out by person before repeated ones are dropped, so that
    joins and windows per person find them in place and the table is shuffled once.  Busy people
    are the second part, which such steps split further.
    """
    hot = busy_people(hr, min_rows)
    if hot.table is None:
        return [(_by_person(hr, None, hot, min_rows), hot)]
    busy = F.coalesce(hot.holds("employee_id"), F.lit(False))
    return [
        (_by_person(hr, ~busy, hot, min_rows), HotKeys(None, hot.threshold)),
        (hr.salary.where(busy), replace(hot, alone=True)),
    ]


def _by_person(hr: HrTables, chosen: Column | None, hot: HotKeys, min_rows: int) -> DataFrame:
    """Salary rows dealt out by person."""
    rows = hr.statistics_source().salary
    rows = rows if chosen is None else rows.where(chosen)
    if hr.source is None:
        return rows
    return repair_period_dates(deal_by_person(rows, hot, min_rows), hr.source_years)


def dealt_by_person(hr: HrTables, rows: DataFrame, min_rows: int = MIN_HOT_ROWS) -> DataFrame:
    """``rows`` dealt out as the salary history is, so that steps per person find both in one place."""
    return deal_by_person(rows, busy_people(hr, min_rows), min_rows)


def deal_by_person(rows: DataFrame, hot: HotKeys, min_rows: int = MIN_HOT_ROWS) -> DataFrame:
    """Rows dealt out by ``employee_id``.

    Steps per person make the rows of a history several times wider without a further shuffle, so a large history
    gets a fixed number of partitions: Spark would merge them by the size of the narrow rows.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fixed = [partitions * -(-hot.threshold // TASK_ROWS)] if hot.threshold > min_rows else []
    return rows.repartition(*fixed, "employee_id")
