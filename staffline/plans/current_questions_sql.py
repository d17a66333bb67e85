"""DuckDB statements for the current-workforce questions (see :mod:`staffline.plans.current_questions`)."""

from __future__ import annotations

from staffline.plans.base_sql import AS_OF_SQL, OPEN_SQL, half_up, with_ctes
from staffline.plans.snapshot_sql import SNAPSHOT_CTES


def _on_snapshot(select: str, extra: dict[str, str] | None = None) -> str:
    return with_ctes({**SNAPSHOT_CTES, **(extra or {})}, select)


HIGHEST_PAID_EMPLOYEE_SQL = _on_snapshot(
    "SELECT employee_name, salary FROM snapshot ORDER BY salary DESC, employee_id LIMIT 1"
)

LONGEST_TITLE_TENURE_SQL = _on_snapshot(
    "SELECT title_tenure_years, CAST(count(*) AS BIGINT) AS total_count FROM snapshot "
    "GROUP BY title_tenure_years ORDER BY title_tenure_years DESC LIMIT 5"
)

SMALLEST_DEPARTMENTS_SQL = _on_snapshot(
    "SELECT department, CAST(count(*) AS BIGINT) AS total_count FROM snapshot "
    "GROUP BY department ORDER BY total_count, department LIMIT 5"
)

SALARY_RANGE_SQL = _on_snapshot("SELECT CAST(max(salary) - min(salary) AS BIGINT) AS range_value FROM snapshot")

ABOVE_DEPARTMENT_AVERAGE_SQL = _on_snapshot(
    "SELECT CAST(sum(CASE WHEN p.gender = 'M' THEN CASE WHEN p.salary * m.n > m.s THEN 1 ELSE 0 END END) AS BIGINT) "
    "AS total_count FROM p, m",
    {
        "p": "SELECT * FROM snapshot WHERE department = 'Production'",
        "m": "SELECT sum(salary) AS s, count(*) AS n FROM p",
    },
)


def _top_mean(gender: str, group: str, places: int, k: int) -> str:
    return _on_snapshot(
        f"SELECT {group}, {half_up('sum(salary)', 'count(*)', places)} AS avg_salary FROM snapshot "
        f"WHERE gender = '{gender}' GROUP BY {group} ORDER BY avg_salary DESC, {group} LIMIT {k}"
    )


TOP_TITLES_MALE_SALARY_SQL = _top_mean("M", "title", 2, 5)
TOP_DEPARTMENTS_FEMALE_SALARY_SQL = _top_mean("F", "department", 2, 5)
TOP_DEPARTMENT_MALE_SALARY_SQL = _top_mean("M", "department", 0, 1)

TOP_DEPARTMENTS_FEMALE_COUNT_SQL = _on_snapshot(
    "SELECT department, CAST(count(*) AS BIGINT) AS female_count FROM snapshot WHERE gender = 'F' "
    "GROUP BY department ORDER BY female_count DESC, department LIMIT 5"
)

DEPARTMENT_GENDER_COUNTS_SQL = _on_snapshot(
    "SELECT CAST(sum(CASE WHEN gender = 'F' THEN 1 ELSE 0 END) AS BIGINT) AS female_count, "
    "CAST(sum(CASE WHEN gender = 'M' THEN 1 ELSE 0 END) AS BIGINT) AS male_count "
    "FROM snapshot WHERE department IN (SELECT department FROM top)",
    {
        "top": (
            f"SELECT department, {half_up('sum(salary)', 'count(*)')} AS a FROM snapshot WHERE gender = 'M' "
            "GROUP BY department ORDER BY a DESC, department LIMIT 1"
        )
    },
)

MALE_AVERAGE_RAISE_SQL = _on_snapshot(
    f"SELECT {half_up('sum(round(salary_percentage_change * 100))', 'count(salary_percentage_change) * 100', 2)} "
    "AS avg_salary_percentage_change FROM snapshot WHERE gender = 'M'"
)

LONGEST_DEPARTMENT_TENURE_SQL = with_ctes(
    {},
    f"SELECT date_diff('day', from_date, {AS_OF_SQL}) AS tenure, CAST(count(DISTINCT employee_id) AS BIGINT) "
    f"AS total_employees FROM r_department_employee WHERE to_date = {OPEN_SQL} GROUP BY 1 ORDER BY 1 DESC LIMIT 1",
)

LONGEST_CURRENT_POSITION_DAYS_SQL = _on_snapshot(
    f"SELECT date_diff('day', title_from_date, {AS_OF_SQL}) AS tenure_days, "
    "CAST(count(DISTINCT employee_id) AS BIGINT) AS total_employees FROM snapshot GROUP BY 1 ORDER BY 1 DESC LIMIT 1"
)

CURRENT_MANAGER_TENURE_SQL = with_ctes(
    {},
    f"""SELECT d.dept_name AS department, concat_ws(' ', e.first_name, e.last_name) AS manager,
       year({AS_OF_SQL}) - year(dm.from_date) AS manager_tenure_years
FROM r_department_manager dm JOIN r_department d ON d.id = dm.department_id JOIN r_employee e ON e.id = dm.employee_id
WHERE dm.to_date = {OPEN_SQL}""",
)
