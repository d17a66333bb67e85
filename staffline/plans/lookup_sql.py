"""DuckDB statement for the lookup report: the full reports, filtered by name (see :mod:`staffline.plans.lookup`)."""

from __future__ import annotations

from staffline.plans.audits_sql import PAST_PERIOD_LENGTHS_SQL
from staffline.plans.timeline_sql import EMPLOYEE_EVENT_FEED_SQL, EMPLOYEE_PROFILE_CARD_SQL


def _benchmark(position: int, kind: str) -> str:
    return (
        f"SELECT employee_id, 'benchmark', {position}, {kind}_benchmark_salary, "
        f"CAST({kind}_comparison AS VARCHAR), NULL, NULL FROM card SEMI JOIN wanted USING (employee_id)"
    )


EMPLOYEE_LOOKUP_REPORT_SQL = f"""WITH card AS ({EMPLOYEE_PROFILE_CARD_SQL}),
feed AS ({EMPLOYEE_EVENT_FEED_SQL}),
past AS ({PAST_PERIOD_LENGTHS_SQL}),
names AS (SELECT id AS employee_id, concat_ws(' ', first_name, last_name) AS name FROM employee),
wanted AS (SELECT DISTINCT employee_id FROM names WHERE name IN (SELECT name FROM names WHERE employee_id = 5000010008))
SELECT employee_id, 'card' AS section, CAST(1 AS BIGINT) AS position, line_1, line_2,
       CAST(NULL AS DATE) AS from_date, CAST(NULL AS DATE) AS to_date FROM card SEMI JOIN wanted USING (employee_id)
UNION ALL {_benchmark(1, "tenure")}
UNION ALL {_benchmark(2, "title")}
UNION ALL {_benchmark(3, "department")}
UNION ALL {_benchmark(4, "gender")}
UNION ALL SELECT employee_id, 'event', event_order, line_1, line_2, event_date, NULL FROM feed SEMI JOIN wanted USING (employee_id)
UNION ALL SELECT employee_id, kind, row_number() OVER (PARTITION BY employee_id, kind
       ORDER BY from_date DESC, to_date DESC, value), value, CAST(period_months AS VARCHAR), from_date, to_date
FROM past SEMI JOIN wanted USING (employee_id)"""
