"""DuckDB statements for profiling, audits and the store jobs.

See :mod:`staffline.plans.audits`, :mod:`staffline.operators.profiling` and
:mod:`staffline.plans.warehouse`.
"""

from __future__ import annotations

from staffline.plans.base_sql import OPEN_SQL, with_ctes
from staffline.plans.timeline_sql import RECORD_CTES


def _expiry(table: str, name: str) -> str:
    return (
        f"(SELECT '{name}' AS table_name, to_date, CAST(count(*) AS BIGINT) AS total_employees, "
        f"CAST(count(DISTINCT employee_id) AS BIGINT) AS employee_count FROM {table} "
        "GROUP BY to_date ORDER BY to_date DESC LIMIT 5)"
    )


EXPIRY_PROFILE_SQL = with_ctes(
    {},
    " UNION ALL ".join(
        [
            _expiry("r_title", "title"),
            _expiry("r_salary", "salary"),
            _expiry("r_department_employee", "department_employee"),
        ]
    ),
)

MOST_VERSIONED_KEYS_SQL = (
    "SELECT employee_id, CAST(count(*) AS BIGINT) AS department_count FROM department_employee "
    "GROUP BY employee_id ORDER BY department_count DESC, employee_id LIMIT 5"
)

ENTITY_HISTORY_SQL = "SELECT * FROM salary WHERE employee_id = 5000010001 ORDER BY from_date, to_date, amount"

KEY_MULTIPLICITY_SQL = (
    "SELECT CAST(c AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS total_count "
    "FROM (SELECT id, count(*) AS c FROM employee GROUP BY id) GROUP BY c"
)


def _violations(table: str, key: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{key}' AS key_columns, CAST(count(*) AS BIGINT) AS duplicate_keys "
        f"FROM (SELECT {key} FROM r_{table} GROUP BY {key} HAVING count(*) > 1)"
    )


UNIQUE_KEY_AUDIT_SQL = with_ctes(
    {},
    " UNION ALL ".join(
        [
            _violations("employee", "id"),
            _violations("department", "id"),
            _violations("department", "dept_name"),
            _violations("department_employee", "employee_id, department_id"),
            _violations("department_manager", "employee_id, department_id"),
            _violations("salary", "employee_id, from_date"),
            _violations("title", "employee_id, title, from_date"),
        ]
    ),
)

_CURRENT_JOIN = f"""SELECT e.id FROM r_employee e
JOIN r_title t ON t.employee_id = e.id AND t.to_date = {OPEN_SQL}
JOIN r_salary s ON s.employee_id = e.id AND s.to_date = {OPEN_SQL}
JOIN r_department_employee de ON de.employee_id = e.id AND de.to_date = {OPEN_SQL}
JOIN r_department d ON d.id = de.department_id"""


def _open(table: str) -> str:
    return (
        f"SELECT '{table}' AS source, CAST(count(*) AS BIGINT) AS open_rows, "
        f"CAST(count(DISTINCT employee_id) AS BIGINT) AS employee_count FROM r_{table} WHERE to_date = {OPEN_SQL}"
    )


CURRENT_COUNT_RECONCILIATION_SQL = with_ctes(
    {"cj": _CURRENT_JOIN},
    " UNION ALL ".join(
        [
            _open("title"),
            _open("salary"),
            _open("department_employee"),
            "SELECT 'current_join_table', CAST(count(*) AS BIGINT), CAST(count(DISTINCT id) AS BIGINT) FROM cj",
        ]
    ),
)

HEADCOUNT_BALANCE_SQL = with_ctes(
    {
        **RECORD_CTES,
        "cj": _CURRENT_JOIN,
        "nums": (
            "SELECT (SELECT count(DISTINCT id) FROM r_employee) AS e, (SELECT count(DISTINCT id) FROM cj) AS c, "
            f"(SELECT count(*) FROM records WHERE event_order = 1 AND expiry_date <> {OPEN_SQL}) AS l"
        ),
    },
    "SELECT CAST(e AS BIGINT) AS employee_count, CAST(c AS BIGINT) AS current_count, CAST(l AS BIGINT) AS leaver_count, "
    "CAST(e - c - l AS BIGINT) AS other_count FROM nums",
)

_MONTHS = "CAST(date_part('year', age(to_date, from_date)) * 12 + date_part('month', age(to_date, from_date)) AS BIGINT)"

PAST_PERIOD_LENGTHS_SQL = with_ctes(
    {},
    f"""SELECT employee_id, 'title' AS kind, title AS value, from_date, to_date, {_MONTHS} AS period_months
FROM r_title WHERE to_date <> {OPEN_SQL}
UNION ALL
SELECT de.employee_id, 'department', d.dept_name, de.from_date, de.to_date,
       CAST(date_part('year', age(de.to_date, de.from_date)) * 12 + date_part('month', age(de.to_date, de.from_date)) AS BIGINT)
FROM r_department_employee de LEFT JOIN r_department d ON d.id = de.department_id WHERE de.to_date <> {OPEN_SQL}""",
)

REBUILD_REPAIRED_STORE_SQL = with_ctes(
    {},
    " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM r_{t}"
        for t in ("employee", "department", "title", "salary", "department_employee", "department_manager")
    ),
)

HISTORY_LAYOUT_BY_KEY_SQL = with_ctes(
    {},
    " UNION ALL ".join(
        f"SELECT '{t}' AS history, CAST(count(*) AS BIGINT) AS row_count, "
        f"CAST(count(DISTINCT employee_id) AS BIGINT) AS employee_count FROM r_{t}"
        for t in ("title", "salary", "department_employee", "department_manager")
    ),
)


def _groups(name: str, keys: str) -> str:
    return f"SELECT '{name}' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM (SELECT {keys} FROM snapshot GROUP BY {keys})"


PUBLISH_ANALYTICS_VIEWS_SQL = with_ctes(
    RECORD_CTES,
    " UNION ALL ".join(
        [
            "SELECT 'current_employee_snapshot' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM snapshot",
            _groups("company_level_dashboard", "gender"),
            _groups("department_level_dashboard", "gender, department"),
            _groups("title_level_dashboard", "gender, title"),
            _groups("tenure_benchmark", "company_tenure_years"),
            _groups("gender_benchmark", "gender"),
            _groups("department_benchmark", "department"),
            _groups("title_benchmark", "title"),
            "SELECT 'historic_employee_records', CAST(count(*) AS BIGINT) FROM records",
            "SELECT 'employee_deep_dive', CAST(count(*) AS BIGINT) FROM records WHERE event_order <= 5",
        ]
    ),
)
