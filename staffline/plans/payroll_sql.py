"""DuckDB statement for payroll over time (see :mod:`staffline.plans.payroll`)."""

from __future__ import annotations

from staffline.plans.base_sql import half_up, with_ctes

SALARY_BY_CALENDAR_YEAR_SQL = with_ctes(
    {
        "year_ends": (
            "SELECT s.employee_id, s.amount, CAST(y.range AS BIGINT) AS year FROM r_salary s, "
            "range(year(s.from_date), least(year(s.to_date) - 1, 2020) + 1) y"
        ),
    },
    f"SELECT year, CAST(count(DISTINCT employee_id) AS BIGINT) AS headcount, CAST(count(*) AS BIGINT) AS salary_rows, "
    f"{half_up('sum(amount)', 'count(*)')} AS avg_salary FROM year_ends GROUP BY year",
)

MANAGER_SPAN_HISTORY_SQL = with_ctes(
    {
        "staff": (
            "SELECT de.department_id, CAST(y.range AS BIGINT) AS year, count(DISTINCT de.employee_id) AS c "
            "FROM r_department_employee de, range(year(de.from_date), least(year(de.to_date) - 1, 2020) + 1) y "
            "GROUP BY 1, 2"
        ),
        "terms": (
            "SELECT dm.department_id, dm.employee_id AS manager_id, concat_ws(' ', e.first_name, e.last_name) AS manager, "
            "CAST(y.range AS BIGINT) AS year FROM r_department_manager dm JOIN r_employee e ON e.id = dm.employee_id, "
            "range(year(dm.from_date), least(year(dm.to_date) - 1, 2020) + 1) y"
        ),
    },
    "SELECT t.year, d.dept_name AS department, t.manager_id, t.manager, CAST(coalesce(s.c, 0) AS BIGINT) AS staff_count "
    "FROM terms t LEFT JOIN staff s ON s.department_id = t.department_id AND s.year = t.year "
    "LEFT JOIN r_department d ON d.id = t.department_id",
)

PAYROLL_COST_SQL = with_ctes(
    {
        "pay": (
            "SELECT s.employee_id, CAST(g.d AS DATE) AS d, max({'f': from_date, 't': to_date, 'v': amount}).v AS amount FROM r_salary s, "
            "LATERAL (SELECT unnest(generate_series(from_date, least(to_date, DATE '2021-09-01') - 1, INTERVAL 1 DAY)) AS d) g GROUP BY 1, 2"
        ),
        "places": (
            "SELECT s.employee_id, CAST(g.d AS DATE) AS d, max({'f': from_date, 't': to_date, 'v': department_id}).v AS department_id "
            "FROM r_department_employee s, "
            "LATERAL (SELECT unnest(generate_series(from_date, least(to_date, DATE '2021-09-01') - 1, INTERVAL 1 DAY)) AS d) g GROUP BY 1, 2"
        ),
    },
    "SELECT r.dept_name AS department, CAST(date_trunc('month', d) AS DATE) AS month, "
    "CAST(sum(amount) AS DOUBLE) / any_value(dayofyear(make_date(year(d), 12, 31))) AS payroll_cost, count(*) AS paid_days "
    "FROM pay LEFT JOIN places USING (employee_id, d) LEFT JOIN r_department r ON r.id = department_id GROUP BY 1, 2",
)
