"""Small hand-built HR tables for tests.

Dates are given as repaired (true) dates; :func:`raw_tables` moves them 18
years earlier, as the source exports them, except the open marker.
"""

from __future__ import annotations

import datetime

from staffline.model import OPEN, SCHEMAS, HrTables

D = datetime.date

# The nine departments of the model.
DEPARTMENTS = [
    ("d001", "Marketing"),
    ("d002", "Finance"),
    ("d003", "Human Resources"),
    ("d004", "Production"),
    ("d005", "Development"),
    ("d006", "Quality Management"),
    ("d007", "Sales"),
    ("d008", "Research"),
    ("d009", "Customer Service"),
]


def back(value):
    """A repaired date as the source exports it (18 years earlier); None and OPEN stay."""
    if value is None or value == OPEN:
        return value
    try:
        return value.replace(year=value.year - 18)
    except ValueError:
        return value.replace(year=value.year - 18, day=28)


def periods(employee_id, values, starts, end=OPEN):
    """Consecutive periods: each value runs from its start to the next start (last to ``end``)."""
    ends = list(starts[1:]) + [end]
    return [(employee_id, v, s, e) for v, s, e in zip(values, starts, ends)]


def raw_tables(spark, employee, title=(), salary=(), department_employee=(), department_manager=(), department=None):
    """Raw tables from repaired-date rows.

    ``employee`` rows: (id, birth_date, first_name, last_name, gender, hire_date);
    ``title``: (employee_id, title, from, to); ``salary``: (employee_id, amount, from, to);
    ``department_employee`` and ``department_manager``: (employee_id, department_id, from, to).
    """
    emp = [(i, back(b), f, last, g, back(h)) for i, b, f, last, g, h in employee]

    def hist(rows):
        return [(k, v, back(s), back(e)) for k, v, s, e in rows]

    def frame(name, rows):
        return spark.createDataFrame(rows, SCHEMAS[name])

    return HrTables(
        employee=frame("employee", emp),
        department=frame("department", DEPARTMENTS if department is None else department),
        title=frame("title", hist(title)),
        salary=frame("salary", hist(salary)),
        department_employee=frame("department_employee", hist(department_employee)),
        department_manager=frame("department_manager", hist(department_manager)),
    )
