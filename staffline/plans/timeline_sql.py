"""DuckDB statements for timelines, event histories and their reports.

See :mod:`staffline.plans.timeline`, :mod:`staffline.plans.records` and
:mod:`staffline.plans.reports`.
"""

from __future__ import annotations

from staffline.plans.base_sql import AS_OF_SQL, half_up, with_ctes
from staffline.plans.snapshot_sql import SNAPSHOT_CTES

_ORDER = (
    "effective_date, expiry_date, sal_from, title_from, dept_from, mgr_from, sal_to, salary, title, "
    "department_id, manager_id"
)
_REVERSE = ", ".join(f"{c.strip()} DESC" for c in _ORDER.split(","))

TIMELINE_CTES = {
    "slices": """
SELECT e.id AS employee_id, e.birth_date, concat_ws(' ', e.first_name, e.last_name) AS employee_name,
       e.gender, e.hire_date, t.title, s.amount AS salary, d.dept_name AS department,
       concat_ws(' ', me.first_name, me.last_name) AS manager,
       greatest(s.from_date, t.from_date, de.from_date, dm.from_date) AS effective_date,
       least(s.to_date, t.to_date, de.to_date, dm.to_date) AS expiry_date,
       s.from_date AS sal_from, t.from_date AS title_from, de.from_date AS dept_from, dm.from_date AS mgr_from,
       s.to_date AS sal_to, de.department_id, dm.employee_id AS manager_id
FROM r_employee e
JOIN r_salary s ON s.employee_id = e.id
JOIN r_title t ON t.employee_id = e.id
JOIN r_department_employee de ON de.employee_id = e.id
JOIN r_department_manager dm ON dm.department_id = de.department_id
JOIN r_employee me ON me.id = dm.employee_id
JOIN r_department d ON d.id = de.department_id
WHERE greatest(s.from_date, t.from_date, de.from_date, dm.from_date)
   <= least(s.to_date, t.to_date, de.to_date, dm.to_date)""",
    "ordered": f"""
SELECT *, LAG(title) OVER w AS previous_title, LAG(salary) OVER w AS previous_salary,
       LAG(department) OVER w AS previous_department, LAG(manager) OVER w AS previous_manager,
       ROW_NUMBER() OVER (PARTITION BY employee_id ORDER BY {_REVERSE}) AS event_order
FROM slices WINDOW w AS (PARTITION BY employee_id ORDER BY {_ORDER})""",
    "events": f"""
SELECT *,
       CASE WHEN previous_salary < salary THEN 'Salary Increase'
            WHEN previous_salary > salary THEN 'Salary Decrease'
            WHEN previous_department <> department THEN 'Dept Transfer'
            WHEN previous_manager <> manager THEN 'Reporting Line Change'
            WHEN previous_title <> title THEN 'Title Change' END AS event_name,
       salary - previous_salary AS salary_amount_change,
       {half_up('(salary - previous_salary) * 100', 'previous_salary', 2)} AS salary_percentage_change
FROM ordered""",
}

_JOIN_COLUMNS = (
    "employee_id, birth_date, employee_name, gender, hire_date, title, previous_title, salary, previous_salary, "
    "department, previous_department, manager, previous_manager, effective_date, expiry_date"
)

HISTORIC_JOIN_TABLE_SQL = with_ctes(TIMELINE_CTES, f"SELECT {_JOIN_COLUMNS} FROM events")

CHANGE_EVENTS_SQL = with_ctes(
    TIMELINE_CTES,
    f"SELECT {_JOIN_COLUMNS}, event_order, event_name, salary_amount_change, salary_percentage_change FROM events",
)


def _bench(key: str) -> str:
    return f"SELECT {key} AS k, sum(salary) AS s, count(*) AS n FROM snapshot GROUP BY {key}"


def _pair(alias: str, name: str) -> str:
    return (
        f"{half_up(f'{alias}.s', f'{alias}.n')} AS {name}_benchmark_salary, "
        f"{half_up(f'(ev.salary * {alias}.n - {alias}.s) * 100', f'{alias}.s')} AS {name}_comparison"
    )


RECORD_CTES = {
    **SNAPSHOT_CTES,
    **TIMELINE_CTES,
    "latest_base": (
        "SELECT employee_id, prev_amount FROM (SELECT employee_id, prev_amount, ROW_NUMBER() OVER "
        "(PARTITION BY employee_id ORDER BY to_date DESC, from_date DESC, amount DESC) AS rn FROM salary_lag) "
        "WHERE rn = 1"
    ),
    "b_tenure": _bench("company_tenure_years"),
    "b_title": _bench("title"),
    "b_department": _bench("department"),
    "b_gender": _bench("gender"),
    "records": f"""
SELECT ev.employee_id, ev.gender, ev.birth_date, year({AS_OF_SQL}) - year(ev.birth_date) AS employee_age,
       ev.hire_date, ev.title, ev.employee_name, ev.previous_title, ev.salary,
       lb.prev_amount AS previous_latest_salary, ev.previous_salary, ev.department, ev.previous_department,
       ev.manager, ev.previous_manager,
       year({AS_OF_SQL}) - year(ev.hire_date) AS company_tenure_years,
       year({AS_OF_SQL}) - year(ev.title_from) AS title_tenure_years,
       CAST(date_part('month', age({AS_OF_SQL}, ev.title_from)) AS BIGINT) AS title_tenure_months,
       year({AS_OF_SQL}) - year(ev.dept_from) AS department_tenure_years,
       ev.event_order,
       CASE WHEN ev.event_order = 1 THEN {half_up('(ev.salary - lb.prev_amount) * 100', 'lb.prev_amount', 2)} END
           AS latest_salary_percentage_change,
       CASE WHEN ev.event_order = 1 THEN ev.salary - lb.prev_amount END AS latest_salary_amount_change,
       ev.event_name, ev.salary_amount_change, ev.salary_percentage_change,
       {_pair('bt', 'tenure')}, {_pair('bl', 'title')}, {_pair('bd', 'department')}, {_pair('bg', 'gender')},
       ev.effective_date, ev.expiry_date
FROM events ev
JOIN latest_base lb ON lb.employee_id = ev.employee_id
JOIN b_tenure bt ON bt.k = year({AS_OF_SQL}) - year(ev.hire_date)
JOIN b_title bl ON bl.k = ev.title
JOIN b_department bd ON bd.k = ev.department
JOIN b_gender bg ON bg.k = ev.gender""",
}

HISTORIC_EMPLOYEE_RECORDS_SQL = with_ctes(RECORD_CTES, "SELECT * FROM records")

EMPLOYEE_DEEP_DIVE_SQL = with_ctes(RECORD_CTES, "SELECT * FROM records WHERE event_order <= 5")

BENCHMARK_COMPARISON_SQL = with_ctes(
    RECORD_CTES,
    "SELECT employee_id, event_order, salary, tenure_benchmark_salary, tenure_comparison, title_benchmark_salary, "
    "title_comparison, department_benchmark_salary, department_comparison, gender_benchmark_salary, "
    "gender_comparison FROM records",
)


def _money(col: str) -> str:
    return f"('$' || format('{{:,}}', {col}))"


EMPLOYEE_PROFILE_CARD_SQL = with_ctes(
    RECORD_CTES,
    f"""SELECT employee_id, employee_name, upper(title || ' - ' || department) AS line_1,
       upper(CASE WHEN gender = 'M' THEN 'MALE ' ELSE 'FEMALE ' END || CAST(employee_age AS VARCHAR)
             || ', BIRTHDAY ' || strftime(birth_date, '%Y-%m-%d')) AS line_2,
       title_tenure_years, company_tenure_years, {_money('salary')} AS salary, latest_salary_percentage_change,
       manager, {_money('tenure_benchmark_salary')} AS tenure_benchmark_salary, tenure_comparison,
       {_money('title_benchmark_salary')} AS title_benchmark_salary, title_comparison,
       {_money('department_benchmark_salary')} AS department_benchmark_salary, department_comparison,
       {_money('gender_benchmark_salary')} AS gender_benchmark_salary, gender_comparison
FROM records WHERE event_order = 1""",
)

# The percentage in tenths, rounded half away from zero from its exact hundredths.
_TENTHS = half_up("round(salary_percentage_change * 100)", "10")
_PCT = (
    f"(CASE WHEN {_TENTHS} < 0 THEN '-' ELSE '' END || CAST(abs({_TENTHS}) // 10 AS VARCHAR) || '.' "
    f"|| CAST(abs({_TENTHS}) % 10 AS VARCHAR))"
)

EMPLOYEE_EVENT_FEED_SQL = with_ctes(
    RECORD_CTES,
    f"""SELECT employee_id, event_order, event_name,
       CASE event_name WHEN 'Salary Increase' THEN 'New salary: ' || {_money('salary')}
                       WHEN 'Salary Decrease' THEN 'New salary: ' || {_money('salary')}
                       WHEN 'Dept Transfer' THEN 'To: ' || department
                       WHEN 'Reporting Line Change' THEN 'New manager: ' || manager
                       WHEN 'Title Change' THEN 'To: ' || title END AS line_1,
       CASE event_name WHEN 'Salary Increase' THEN 'Increase: ' || {_money('salary_amount_change')} || ' (+' || {_PCT} || ' %)'
                       WHEN 'Salary Decrease' THEN 'Decrease: ' || {_money('salary_amount_change')} || ' (' || {_PCT} || ' %)'
                       WHEN 'Dept Transfer' THEN 'From: ' || previous_department
                       WHEN 'Reporting Line Change' THEN 'Previous manager: ' || previous_manager
                       WHEN 'Title Change' THEN 'To: ' || previous_title END AS line_2,
       effective_date AS event_date
FROM records WHERE event_order <= 5""",
)
