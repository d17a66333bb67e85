"""DuckDB statements for the churn questions (see :mod:`staffline.plans.churn`)."""

from __future__ import annotations

from staffline.plans.base_sql import OPEN_SQL, half_up, with_ctes
from staffline.plans.timeline_sql import RECORD_CTES

_LEAVERS = {"leavers": f"SELECT * FROM records WHERE event_order = 1 AND expiry_date <> {OPEN_SQL}"}


def _on_leavers(select: str, extra: dict[str, str] | None = None) -> str:
    return with_ctes({**RECORD_CTES, **_LEAVERS, **(extra or {})}, select)


CHURN_COUNT_SQL = _on_leavers("SELECT CAST(count(*) AS BIGINT) AS churned_employees FROM leavers")

CHURN_GENDER_SHARE_SQL = _on_leavers(
    "SELECT gender, churned_employees, total_percentage FROM ("
    "SELECT gender, CAST(count(*) AS BIGINT) AS churned_employees, "
    f"{half_up('count(*) * 100', 'sum(count(*)) OVER ()')} AS total_percentage FROM leavers GROUP BY gender) "
    "WHERE gender = 'M'"
)


def _top(expr: str, name: str) -> str:
    return _on_leavers(
        f"SELECT {expr} AS {name}, CAST(count(*) AS BIGINT) AS churn_employees_count FROM leavers "
        f"GROUP BY 1 ORDER BY churn_employees_count DESC, {name} LIMIT 1"
    )


CHURN_TOP_TITLE_SQL = _top("title", "title")
CHURN_TOP_DEPARTMENT_SQL = _top("department", "department")
CHURN_TOP_YEAR_SQL = _top("year(expiry_date)", "year")

CHURN_AVERAGE_SALARY_SQL = _on_leavers(f"SELECT {half_up('sum(salary)', 'count(*)')} AS avg_salary FROM leavers")

CHURN_MEDIAN_TENURE_SQL = _on_leavers(
    "SELECT CAST(quantile_cont(company_tenure_years, 0.5) AS DOUBLE) AS median_company_tenure FROM leavers"
)

CHURN_AVERAGE_TITLES_SQL = _on_leavers(
    f"SELECT {half_up('sum(c)', 'count(*)', 1)} AS avg_title FROM ("
    "SELECT r.employee_id, count(DISTINCT r.title) AS c FROM records r "
    "WHERE r.employee_id IN (SELECT employee_id FROM leavers) GROUP BY r.employee_id)"
)

CHURN_LAST_RAISE_SQL = _on_leavers(
    "SELECT CAST(avg(salary_amount_change) AS DOUBLE) AS avg_pay_increase FROM leavers WHERE salary_amount_change > 0"
)

_CUT = (
    "SELECT count(*) AS c FROM leavers l WHERE EXISTS (SELECT 1 FROM records r WHERE r.employee_id = l.employee_id "
    "AND r.event_name = 'Salary Decrease' AND r.event_order <= 5)"
)

CHURN_RECENT_PAY_CUT_SQL = _on_leavers(f"SELECT CAST(c AS BIGINT) AS churn_pay_decrease_count FROM ({_CUT})")

CHURN_PAY_CUT_SHARE_SQL = _on_leavers(
    f"SELECT CASE WHEN n = 0 THEN NULL ELSE CAST(c AS DOUBLE) / n END AS pay_decrease_share "
    f"FROM ({_CUT}) cut, (SELECT count(*) AS n FROM leavers) total"
)
