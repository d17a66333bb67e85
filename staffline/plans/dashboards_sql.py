"""DuckDB statements for dashboards and benchmarks (see :mod:`staffline.plans.dashboards`)."""

from __future__ import annotations

from staffline.plans.base_sql import half_even, half_up, with_ctes
from staffline.plans.snapshot_sql import SNAPSHOT_CTES


def _dashboard(dimension: str | None, tenure_col: str, tenure_name: str) -> str:
    group = "gender" if dimension is None else f"gender, {dimension}"
    share_window = "OVER ()" if dimension is None else f"OVER (PARTITION BY {dimension})"
    return with_ctes(
        SNAPSHOT_CTES,
        f"""SELECT {group},
       CAST(count(*) AS BIGINT) AS employee_count,
       {half_up('count(*) * 100', f'sum(count(*)) {share_window}')} AS employee_percentage,
       {half_even(f'sum({tenure_col})', 'count(*)')} AS {tenure_name},
       {half_up('sum(salary)', 'count(*)')} AS avg_salary,
       {half_up('sum(round(salary_percentage_change * 100))', 'count(salary_percentage_change) * 100')}
           AS avg_salary_percentage_change,
       CAST(min(salary) AS BIGINT) AS min_salary,
       CAST(max(salary) AS BIGINT) AS max_salary,
       CAST(round_even(quantile_cont(salary, 0.5), 0) AS BIGINT) AS median_salary,
       CAST(round_even(quantile_cont(salary, 0.75) - quantile_cont(salary, 0.25), 0) AS BIGINT)
           AS inter_quartile_range,
       CAST(round(stddev_samp(salary)) AS BIGINT) AS stddev_salary
FROM snapshot GROUP BY {group}""",
    )


COMPANY_LEVEL_DASHBOARD_SQL = _dashboard(None, "company_tenure_years", "company_tenure")
DEPARTMENT_LEVEL_DASHBOARD_SQL = _dashboard("department", "department_tenure_years", "department_tenure")
TITLE_LEVEL_DASHBOARD_SQL = _dashboard("title", "title_tenure_years", "title_tenure")


def _benchmark(key: str, name: str) -> str:
    return with_ctes(
        SNAPSHOT_CTES, f"SELECT {key}, CAST(avg(salary) AS DOUBLE) AS {name}_benchmark_salary FROM snapshot GROUP BY {key}"
    )


TENURE_BENCHMARK_SQL = _benchmark("company_tenure_years", "tenure")
GENDER_BENCHMARK_SQL = _benchmark("gender", "gender")
DEPARTMENT_BENCHMARK_SQL = _benchmark("department", "department")
TITLE_BENCHMARK_SQL = _benchmark("title", "title")

TITLE_COMPANY_TENURE_SQL = with_ctes(
    SNAPSHOT_CTES,
    f"SELECT title, CAST(count(*) AS BIGINT) AS employee_count, "
    f"{half_even('sum(company_tenure_years)', 'count(*)')} AS company_tenure FROM snapshot GROUP BY title",
)

AVERAGE_RAISE_AMOUNT_SQL = with_ctes(
    {
        **SNAPSHOT_CTES,
        "raises": "SELECT *, salary - previous_salary AS raise FROM snapshot WHERE previous_salary IS NOT NULL",
    },
    f"""SELECT 'company' AS level, CAST(NULL AS VARCHAR) AS group_name, gender,
       {half_up('sum(raise)', 'count(*)')} AS avg_salary_amount_change FROM raises GROUP BY gender
UNION ALL
SELECT 'department', department, gender, {half_up('sum(raise)', 'count(*)')} FROM raises GROUP BY department, gender
UNION ALL
SELECT 'title', title, gender, {half_up('sum(raise)', 'count(*)')} FROM raises GROUP BY title, gender""",
)

RAISE_DISTRIBUTION_SQL = with_ctes(
    SNAPSHOT_CTES,
    "SELECT department, CAST(floor(salary_percentage_change) AS BIGINT) AS raise_band, "
    "CAST(count(*) AS BIGINT) AS employee_count, "
    "100.0 * count(*) / sum(count(*)) OVER (PARTITION BY department) AS employee_percentage "
    "FROM snapshot GROUP BY department, raise_band",
)
