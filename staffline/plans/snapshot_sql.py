"""DuckDB statements for the current-state datasets (see :mod:`staffline.plans.snapshot`)."""

from __future__ import annotations

from staffline.plans.base_sql import AS_OF_SQL, OPEN_SQL, half_up, with_ctes

SALARY_LAG_CTE = {
    "salary_lag": (
        "SELECT *, LAG(amount) OVER (PARTITION BY employee_id ORDER BY from_date, to_date, amount) AS prev_amount "
        "FROM r_salary"
    ),
}

# The snapshot with its helper columns, as a common table expression.
SNAPSHOT_CTES = {
    **SALARY_LAG_CTE,
    "snapshot": f"""
SELECT e.id AS employee_id,
       concat_ws(' ', e.first_name, e.last_name) AS employee_name,
       concat_ws(' ', me.first_name, me.last_name) AS manager,
       e.gender, t.title, s.amount AS salary, d.dept_name AS department,
       {half_up('(s.amount - s.prev_amount) * 100', 's.prev_amount', 2)} AS salary_percentage_change,
       year({AS_OF_SQL}) - year(e.hire_date) AS company_tenure_years,
       year({AS_OF_SQL}) - year(t.from_date) AS title_tenure_years,
       year({AS_OF_SQL}) - year(de.from_date) AS department_tenure_years,
       s.prev_amount AS previous_salary,
       t.from_date AS title_from_date
FROM r_employee e
JOIN r_title t ON t.employee_id = e.id AND t.to_date = {OPEN_SQL}
JOIN salary_lag s ON s.employee_id = e.id AND s.to_date = {OPEN_SQL}
JOIN r_department_employee de ON de.employee_id = e.id AND de.to_date = {OPEN_SQL}
JOIN r_department_manager dm ON dm.department_id = de.department_id AND dm.to_date = {OPEN_SQL}
JOIN r_employee me ON me.id = dm.employee_id
JOIN r_department d ON d.id = de.department_id""",
}

CURRENT_EMPLOYEE_SNAPSHOT_SQL = with_ctes(
    SNAPSHOT_CTES,
    "SELECT employee_id, employee_name, manager, gender, title, salary, department, salary_percentage_change, "
    "company_tenure_years, title_tenure_years, department_tenure_years FROM snapshot",
)

CURRENT_JOIN_TABLE_SQL = with_ctes(
    {},
    f"""SELECT e.id, e.birth_date, e.first_name, e.last_name, e.gender, e.hire_date,
       t.title, t.from_date AS title_from_date, t.to_date AS title_to_date,
       s.amount, s.from_date AS salary_from_date, s.to_date AS salary_to_date,
       de.department_id, de.from_date AS dept_from_date, de.to_date AS dept_to_date, d.dept_name
FROM r_employee e
JOIN r_title t ON t.employee_id = e.id AND t.to_date = {OPEN_SQL}
JOIN r_salary s ON s.employee_id = e.id AND s.to_date = {OPEN_SQL}
JOIN r_department_employee de ON de.employee_id = e.id AND de.to_date = {OPEN_SQL}
JOIN r_department d ON d.id = de.department_id""",
)

PREVIOUS_SALARY_CURRENT_SQL = with_ctes(
    SALARY_LAG_CTE,
    f"SELECT employee_id, to_date, prev_amount AS amount FROM salary_lag WHERE to_date = {OPEN_SQL}",
)

PREVIOUS_SALARY_LATEST_SQL = with_ctes(
    {
        **SALARY_LAG_CTE,
        "ranked": (
            "SELECT employee_id, prev_amount, ROW_NUMBER() OVER (PARTITION BY employee_id "
            "ORDER BY to_date DESC, from_date DESC, amount DESC) AS rn FROM salary_lag"
        ),
    },
    "SELECT employee_id, prev_amount AS amount FROM ranked WHERE rn = 1",
)

REPAIR_EMPLOYEE_DATES_SQL = with_ctes({}, "SELECT * FROM r_employee")
REPAIR_TITLE_DATES_SQL = with_ctes({}, "SELECT * FROM r_title")
REPAIR_SALARY_DATES_SQL = with_ctes({}, "SELECT * FROM r_salary")
REPAIR_DEPARTMENT_EMPLOYEE_DATES_SQL = with_ctes({}, "SELECT * FROM r_department_employee")
REPAIR_DEPARTMENT_MANAGER_DATES_SQL = with_ctes({}, "SELECT * FROM r_department_manager")
