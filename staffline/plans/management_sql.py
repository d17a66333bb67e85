"""DuckDB statements for the management questions (see :mod:`staffline.plans.management`)."""

from __future__ import annotations

from staffline.plans.base_sql import OPEN_SQL, half_up, with_ctes
from staffline.plans.snapshot_sql import SNAPSHOT_CTES

CURRENT_MANAGER_COUNT_SQL = with_ctes(
    {},
    f"SELECT CAST(count(DISTINCT employee_id) AS BIGINT) AS total_manager_count FROM r_department_manager "
    f"WHERE to_date = {OPEN_SQL}",
)

EVER_MANAGER_COUNT_SQL = with_ctes(
    {},
    "SELECT CAST(count(DISTINCT employee_id) AS BIGINT) AS total_manager_count FROM r_title WHERE title = 'Manager'",
)

_DAYS = "sum(date_diff('day', e.hire_date, f.first_day))"

DAYS_TO_MANAGER_SQL = with_ctes(
    {"firsts": "SELECT employee_id, min(from_date) AS first_day FROM r_title WHERE title = 'Manager' GROUP BY 1"},
    f"SELECT {half_up(_DAYS, 'count(*)')} AS avg_number_of_days FROM firsts f JOIN r_employee e ON e.id = f.employee_id",
)

_TITLE_LAG = {
    "title_lag": (
        "SELECT *, LAG(title) OVER (PARTITION BY employee_id ORDER BY from_date, to_date, title) AS previous_title, "
        "ROW_NUMBER() OVER (PARTITION BY employee_id ORDER BY from_date, to_date, title) AS pos FROM r_title"
    )
}

TITLES_BEFORE_MANAGER_SQL = with_ctes(
    _TITLE_LAG,
    "SELECT previous_title, CAST(count(*) AS BIGINT) AS total_count FROM title_lag "
    "WHERE title = 'Manager' AND previous_title IS NOT NULL GROUP BY previous_title",
)

HIRED_AS_MANAGER_SQL = with_ctes(
    _TITLE_LAG, "SELECT CAST(count(*) AS BIGINT) AS total_count FROM title_lag WHERE title = 'Manager' AND pos = 1"
)

MANAGER_PAY_PREMIUM_SQL = with_ctes(
    {
        **SNAPSHOT_CTES,
        "g": (
            "SELECT sum(CASE WHEN title = 'Manager' THEN salary END) AS s1, "
            "count(CASE WHEN title = 'Manager' THEN 1 END) AS n1, "
            "sum(CASE WHEN title <> 'Manager' THEN salary END) AS s2, "
            "count(CASE WHEN title <> 'Manager' THEN 1 END) AS n2 FROM snapshot"
        ),
    },
    f"SELECT {half_up('s1 * n2 - s2 * n1', 'n1 * n2')} AS difference_salary FROM g",
)

LARGEST_MANAGER_TEAM_SQL = with_ctes(
    SNAPSHOT_CTES,
    "SELECT manager, department, CAST(count(*) AS BIGINT) AS employee_count FROM snapshot "
    "GROUP BY manager, department ORDER BY employee_count DESC, manager, department LIMIT 1",
)

DEPARTMENT_RANK_GAP_SQL = with_ctes(
    {
        **SNAPSHOT_CTES,
        "counts": "SELECT department, count(*) AS c FROM snapshot GROUP BY department",
        "ranked": (
            "SELECT department, ROW_NUMBER() OVER (ORDER BY c DESC, department) AS dept_rank, c, "
            "LEAD(c) OVER (ORDER BY c DESC, department) AS next_c FROM counts"
        ),
    },
    "SELECT department, CAST(dept_rank AS BIGINT) AS dept_rank, CAST(c AS BIGINT) AS employee_count, "
    "CAST(next_c AS BIGINT) AS next_lowest_count, CAST(c - next_c AS BIGINT) AS difference_count "
    "FROM ranked WHERE dept_rank = 3",
)
