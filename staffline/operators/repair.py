"""Repair of the 18-year date error and removal of exact repeated rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.functions.dates import shift_years
from staffline.model import OPEN, REPAIR_YEARS, HrTables


def repair_entity_dates(employee: DataFrame, years: int = REPAIR_YEARS) -> DataFrame:
    """Distinct raw employee rows with birth and hire dates moved ``years`` later.

    Names and gender are copied as stored (no trimming or case change).
    ``distinct`` runs a map-side partial aggregation first, so even a large group
    of copies collapses before the shuffle.
    """
    return employee.distinct().withColumns(
        {
            "birth_date": shift_years(F.col("birth_date"), years),
            "hire_date": shift_years(F.col("hire_date"), years),
        }
    )


def shift_period_end(to_date: Column, years: int = REPAIR_YEARS) -> Column:
    """Shift a period end, keeping the open marker open."""
    return F.when(to_date == F.lit(OPEN), to_date).otherwise(shift_years(to_date, years))


def repair_period_dates(history: DataFrame, years: int = REPAIR_YEARS) -> DataFrame:
    """Shift both ends of every period, then keep one copy of rows that are equal.

    Rows that only become equal after the shift (28 and 29 February of a leap
    year) are also merged; rows differing in any column are all kept.
    """
    return history.withColumns(
        {
            "from_date": shift_years(F.col("from_date"), years),
            "to_date": shift_period_end(F.col("to_date"), years),
        }
    ).distinct()


def repair_tables(raw: HrTables, years: int = REPAIR_YEARS) -> HrTables:
    """Repair all six tables; ``department`` has no dates and is only de-duplicated."""
    return HrTables(
        employee=repair_entity_dates(raw.employee, years),
        department=raw.department.distinct(),
        title=repair_period_dates(raw.title, years),
        salary=repair_period_dates(raw.salary, years),
        department_employee=repair_period_dates(raw.department_employee, years),
        department_manager=repair_period_dates(raw.department_manager, years),
        source=raw,
        source_years=years,
    )


def open_rows(history: DataFrame) -> DataFrame:
    """Rows of an effective-dated history whose period is still open."""
    return history.where(F.col("to_date") == F.lit(OPEN))
