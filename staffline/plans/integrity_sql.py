"""DuckDB statement for the audit of the histories (see :mod:`staffline.plans.integrity`).

It compares every two rows of an owner.
"""

from __future__ import annotations

from staffline.plans.base_sql import OPEN_SQL, with_ctes


def _rules(table: str, owner: str, department: str) -> str:
    """One row for each history row, with a flag for each rule it breaks."""
    other = f"FROM {table}_n o WHERE o.owner = h.owner AND"
    return f"""SELECT '{table}' AS table_name, h.owner,
       h.from_date >= h.to_date AS "empty",
       NOT EXISTS (FROM r_employee e WHERE e.id = h.employee_id) OR {department} AS orphan,
       EXISTS (FROM r_employee e WHERE e.id = h.employee_id AND h.from_date < e.hire_date) AS before_hire,
       EXISTS ({other} o.n <> h.n AND greatest(o.from_date, h.from_date) < least(o.to_date, h.to_date)) AS overlap,
       h.to_date <> {OPEN_SQL} AND NOT EXISTS ({other} o.from_date <= h.to_date AND o.to_date > h.to_date)
           AND EXISTS ({other} o.from_date > h.to_date) AS gap
FROM {table}_n h"""


_NO_DEPARTMENT = "NOT EXISTS (FROM r_department d WHERE d.id = h.department_id)"
_HISTORIES = {
    "title": ("employee_id", "false"),
    "salary": ("employee_id", "false"),
    "department_employee": ("employee_id", _NO_DEPARTMENT),
    "department_manager": ("department_id", _NO_DEPARTMENT),
}

HISTORY_INTEGRITY_AUDIT_SQL = with_ctes(
    {
        f"{table}_n": f"SELECT *, CAST({owner} AS VARCHAR) AS owner, row_number() OVER () AS n FROM r_{table}"
        for table, (owner, _) in _HISTORIES.items()
    }
    | {"flags": " UNION ALL ".join(_rules(table, *how) for table, how in _HISTORIES.items())},
    " UNION ALL ".join(
        f"SELECT table_name, '{rule}' AS rule, CAST(count(*) FILTER (\"{rule}\") AS BIGINT) AS row_count, "
        f"CAST(count(DISTINCT owner) FILTER (\"{rule}\") AS BIGINT) AS owner_count FROM flags GROUP BY table_name"
        for rule in ("empty", "orphan", "before_hire", "overlap", "gap")
    ),
)
