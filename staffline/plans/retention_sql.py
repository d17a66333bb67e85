"""DuckDB statement for hire cohorts (see :mod:`staffline.plans.retention`)."""

from __future__ import annotations

from staffline.plans.base_sql import with_ctes

HIRE_COHORT_RETENTION_SQL = with_ctes(
    {
        "stays": (
            "SELECT e.id, e.hire_date, max(d.to_date) AS last_day FROM (SELECT DISTINCT id, hire_date FROM r_employee) e "
            "JOIN r_department_employee d ON d.employee_id = e.id GROUP BY e.id, e.hire_date"
        ),
        "anniversaries": (
            "SELECT year(hire_date) AS hire_year, y AS service_years, "
            "last_day > CAST(hire_date + to_years(CAST(y AS INTEGER)) AS DATE) AS stayed "
            "FROM stays, range(1, 60) r(y) WHERE y <= 2020 - year(hire_date)"
        ),
    },
    "SELECT hire_year, service_years, CAST(count(*) AS BIGINT) AS cohort_size, "
    "CAST(count(*) FILTER (stayed) AS BIGINT) AS stayed_count, count(*) FILTER (stayed) / count(*) AS retention "
    "FROM anniversaries GROUP BY hire_year, service_years",
)
