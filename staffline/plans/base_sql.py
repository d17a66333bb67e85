"""Shared pieces of the DuckDB statements that state what the queries return.

The statements run over the six raw tables registered under their own names.
They are written directly in SQL, independently of the DataFrame plans, and
the tests compare the two.  Exact rounding is done in integer arithmetic
because DuckDB divides decimals in floating point.
"""

from __future__ import annotations

OPEN_SQL = "DATE '9999-01-01'"
AS_OF_SQL = "DATE '2021-09-25'"


def _shift(col: str) -> str:
    return f"CAST({col} + INTERVAL 18 YEAR AS DATE)"


def _shift_end(col: str) -> str:
    return f"CASE WHEN {col} = {OPEN_SQL} THEN {col} ELSE {_shift(col)} END"


# Common table expressions for the six repaired tables (r_<name>).
REPAIRED_CTES = {
    "r_employee": (
        f"SELECT id, {_shift('birth_date')} AS birth_date, first_name, last_name, gender, "
        f"{_shift('hire_date')} AS hire_date FROM (SELECT DISTINCT * FROM employee)"
    ),
    "r_department": "SELECT DISTINCT * FROM department",
    "r_title": (
        f"SELECT DISTINCT employee_id, title, {_shift('from_date')} AS from_date, "
        f"{_shift_end('to_date')} AS to_date FROM title"
    ),
    "r_salary": (
        f"SELECT DISTINCT employee_id, amount, {_shift('from_date')} AS from_date, "
        f"{_shift_end('to_date')} AS to_date FROM salary"
    ),
    "r_department_employee": (
        f"SELECT DISTINCT employee_id, department_id, {_shift('from_date')} AS from_date, "
        f"{_shift_end('to_date')} AS to_date FROM department_employee"
    ),
    "r_department_manager": (
        f"SELECT DISTINCT employee_id, department_id, {_shift('from_date')} AS from_date, "
        f"{_shift_end('to_date')} AS to_date FROM department_manager"
    ),
}


def half_up(num: str, den: str, places: int = 0) -> str:
    """SQL for ``num / den`` rounded half away from zero; BIGINT at 0 places, else DOUBLE."""
    n = f"CAST({num} AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT)"
    mag = f"((2 * abs({n}) * {10 ** places} + abs({d})) // (2 * abs({d})))"
    signed = f"(sign({n}) * sign({d}) * {mag})"
    value = f"CAST({signed} AS BIGINT)" if places == 0 else f"(CAST({signed} AS DOUBLE) / {10 ** places})"
    return f"(CASE WHEN {d} = 0 THEN NULL ELSE {value} END)"


def half_even(num: str, den: str) -> str:
    """SQL for ``num / den`` rounded to a whole number, ties to even (non-negative inputs)."""
    n = f"CAST({num} AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT)"
    q = f"({n} // {d})"
    r = f"({n} % {d})"
    return (
        f"(CASE WHEN {d} = 0 THEN NULL WHEN 2 * {r} > {d} OR (2 * {r} = {d} AND {q} % 2 = 1) "
        f"THEN CAST({q} + 1 AS BIGINT) ELSE CAST({q} AS BIGINT) END)"
    )


def with_ctes(ctes: dict[str, str], select: str) -> str:
    """``WITH`` the repaired tables, then ``ctes`` in order, then ``select``."""
    parts = {**REPAIRED_CTES, **ctes}
    body = ",\n".join(f"{name} AS ({sql})" for name, sql in parts.items())
    return f"WITH {body}\n{select}"
