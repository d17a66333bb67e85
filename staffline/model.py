"""Data model: table schemas, the open-period marker and the table bundle."""

from __future__ import annotations

import datetime
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

# A period whose to_date equals this marker is still open ("current").
OPEN = datetime.date(9999, 1, 1)

# The source exports every date except OPEN this many years too early.
REPAIR_YEARS = 18

# Age and tenure are measured against this day unless a caller passes another.
DEFAULT_AS_OF = datetime.date(2021, 9, 25)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype(), True) for name, dtype in cols])


SCHEMAS: dict[str, StructType] = {
    "employee": _schema(
        ("id", LongType),
        ("birth_date", DateType),
        ("first_name", StringType),
        ("last_name", StringType),
        ("gender", StringType),
        ("hire_date", DateType),
    ),
    "department": _schema(("id", StringType), ("dept_name", StringType)),
    "title": _schema(
        ("employee_id", LongType),
        ("title", StringType),
        ("from_date", DateType),
        ("to_date", DateType),
    ),
    "salary": _schema(
        ("employee_id", LongType),
        ("amount", LongType),
        ("from_date", DateType),
        ("to_date", DateType),
    ),
    "department_employee": _schema(
        ("employee_id", LongType),
        ("department_id", StringType),
        ("from_date", DateType),
        ("to_date", DateType),
    ),
    "department_manager": _schema(
        ("employee_id", LongType),
        ("department_id", StringType),
        ("from_date", DateType),
        ("to_date", DateType),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)
HISTORY_NAMES: tuple[str, ...] = ("title", "salary", "department_employee", "department_manager")

# The seven unique keys of the model, in the order they are audited.
UNIQUE_KEYS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("employee", ("id",)),
    ("department", ("id",)),
    ("department", ("dept_name",)),
    ("department_employee", ("employee_id", "department_id")),
    ("department_manager", ("employee_id", "department_id")),
    ("salary", ("employee_id", "from_date")),
    ("title", ("employee_id", "title", "from_date")),
)


@dataclass(frozen=True)
class HrTables:
    """The six HR relations, raw or repaired, as lazy DataFrames."""

    employee: DataFrame
    department: DataFrame
    title: DataFrame
    salary: DataFrame
    department_employee: DataFrame
    department_manager: DataFrame
    # The raw tables these were repaired from, if any; cheap to scan for statistics.
    source: "HrTables | None" = field(default=None, compare=False)
    # By how many years the repair moved the dates of ``source``.
    source_years: int = field(default=REPAIR_YEARS, compare=False)

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_NAMES}

    def replace(self, **tables: DataFrame) -> "HrTables":
        """A copy with some tables swapped."""
        return HrTables(**{**self.as_dict(), **tables})

    def statistics_source(self) -> "HrTables":
        """Tables to count rows per key on: the raw tables when known (no de-duplication needed)."""
        return self.source if self.source is not None else self
