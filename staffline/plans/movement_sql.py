"""DuckDB statement for department movement (see :mod:`staffline.plans.movement`)."""

from __future__ import annotations

from staffline.plans.base_sql import AS_OF_SQL, with_ctes

DEPARTMENT_TRANSFER_FLOWS_SQL = with_ctes(
    {
        "moves": (
            "SELECT department_id, LAG(department_id) OVER (PARTITION BY employee_id "
            "ORDER BY from_date, to_date, department_id) AS previous_id FROM r_department_employee"
        ),
    },
    "SELECT f.dept_name AS from_department, t.dept_name AS to_department, CAST(count(*) AS BIGINT) AS transfer_count "
    "FROM moves m LEFT JOIN r_department f ON f.id = m.previous_id LEFT JOIN r_department t ON t.id = m.department_id "
    "WHERE m.previous_id <> m.department_id GROUP BY m.previous_id, m.department_id, f.dept_name, t.dept_name",
)

TITLE_TRANSITION_FLOWS_SQL = with_ctes(
    {
        "steps": (
            "SELECT title, LAG(title) OVER (PARTITION BY employee_id ORDER BY from_date, to_date, title) AS previous "
            "FROM r_title"
        ),
    },
    "SELECT previous AS from_title, title AS to_title, CAST(count(*) AS BIGINT) AS transition_count FROM steps "
    "WHERE previous <> title GROUP BY previous, title",
)

HEADCOUNT_MOVEMENT_SQL = with_ctes(
    {
        "periods": "SELECT * FROM r_department_employee WHERE from_date < to_date",
        "months": (
            "SELECT d.id, d.dept_name, CAST(m AS DATE) AS month, CAST(m + INTERVAL 1 MONTH AS DATE) AS next_month "
            "FROM r_department d, range((SELECT date_trunc('month', min(from_date)) FROM periods), "
            f"CAST(date_trunc('month', {AS_OF_SQL}) AS TIMESTAMP), INTERVAL 1 MONTH) r(m)"
        ),
        "starts": (
            "SELECT department_id, date_trunc('month', from_date) AS month, EXISTS (FROM periods q "
            "WHERE q.employee_id = p.employee_id AND q.to_date = p.from_date) AS moved FROM periods p"
        ),
        "ends": (
            "SELECT department_id, date_trunc('month', to_date) AS month, EXISTS (FROM periods q "
            "WHERE q.employee_id = p.employee_id AND q.from_date = p.to_date) AS moved FROM periods p"
        ),
        "counted": (
            "SELECT dept_name AS department, month, "
            "(SELECT count(*) FROM starts s WHERE s.department_id = m.id AND s.month = m.month AND NOT moved) AS hires, "
            "(SELECT count(*) FROM starts s WHERE s.department_id = m.id AND s.month = m.month AND moved) AS transfers_in, "
            "(SELECT count(*) FROM ends e WHERE e.department_id = m.id AND e.month = m.month AND moved) AS transfers_out, "
            "(SELECT count(*) FROM ends e WHERE e.department_id = m.id AND e.month = m.month AND NOT moved) AS exits, "
            "(SELECT count(*) FROM periods p WHERE p.department_id = m.id AND p.from_date < m.next_month "
            "AND p.to_date >= m.next_month) AS closing_count FROM months m"
        ),
    },
    "SELECT department, month, "
    "CAST(coalesce(lag(closing_count) OVER w, 0) AS BIGINT) AS opening_count, CAST(hires AS BIGINT) AS hires, "
    "CAST(transfers_in AS BIGINT) AS transfers_in, CAST(transfers_out AS BIGINT) AS transfers_out, "
    "CAST(exits AS BIGINT) AS exits, CAST(closing_count AS BIGINT) AS closing_count, "
    "CASE WHEN row_number() OVER w >= 12 AND sum(closing_count) OVER y > 0 "
    "THEN 100.0 * sum(exits) OVER y / avg(closing_count) OVER y END AS turnover_rate FROM counted "
    "WINDOW w AS (PARTITION BY department ORDER BY month), "
    "y AS (PARTITION BY department ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)",
)
