"""DuckDB statements for careers (see :mod:`staffline.plans.careers`)."""

from __future__ import annotations

from staffline.plans.base_sql import AS_OF_SQL, with_ctes

NEXT_TITLE_WAIT_SQL = with_ctes(
    {
        "waits": (
            f"SELECT t.title, e.gender, t.from_date AS a, least(t.to_date, {AS_OF_SQL}) AS b, t.to_date <= {AS_OF_SQL} AND EXISTS ("
            "SELECT 1 FROM r_title n WHERE n.employee_id = t.employee_id AND n.title <> t.title AND n.from_date = t.to_date) AS moved "
            "FROM r_title t LEFT JOIN (SELECT DISTINCT id, gender FROM r_employee) e ON e.id = t.employee_id "
            f"WHERE t.from_date < t.to_date AND t.from_date < {AS_OF_SQL}"
        ),
        "lengths": (
            "SELECT title, gender, moved, (year(b) - year(a)) * 12 + month(b) - month(a) - CASE WHEN day(b) < day(a) THEN 1 ELSE 0 END AS m FROM waits"
        ),
        "steps": (
            "SELECT s.title, s.gender, s.m, (SELECT count(*) FROM lengths l WHERE l.title = s.title AND l.gender IS NOT DISTINCT FROM s.gender "
            "AND l.m >= s.m) AS waiting, count(*) AS moved FROM lengths s WHERE s.moved GROUP BY s.title, s.gender, s.m"
        ),
    },
    "SELECT title, gender, m AS wait_months, waiting AS waiting_count, moved AS moved_count, "
    "product(1 - moved / waiting) OVER (PARTITION BY title, gender ORDER BY m) AS still_waiting FROM steps",
)


def _held(table: str, value: str, name: str) -> str:
    return (
        f"SELECT employee_id, y, {name} FROM (SELECT h.employee_id, r.y, h.{value}, row_number() OVER (PARTITION BY h.employee_id, r.y "
        f"ORDER BY h.from_date DESC, h.to_date DESC, h.{value} DESC) AS n FROM {table} h, range(2016, 2022) r(y) "
        "WHERE h.from_date <= make_date(r.y, 9, 25) AND make_date(r.y, 9, 25) < h.to_date) x "
        + ("JOIN r_department d ON d.id = x.department_id " if value == "department_id" else "")
        + "WHERE n = 1"
    )


def _year(year: int) -> str:
    """Expected staff a year after the statement of the year before."""
    return (
        "SELECT q.dept_name, q.title, coalesce(any_value(j.people), 0) / 5 + coalesce(sum(p.c * s.share), 0) AS c, "
        f"any_value(o.c * coalesce(x.share, 0)) AS gone FROM positions q JOIN e{year - 1} o USING (dept_name, title) "
        "LEFT JOIN arrivals j USING (dept_name, title) LEFT JOIN leaving x USING (dept_name, title) "
        "LEFT JOIN shares s ON s.to_dept = q.dept_name AND s.to_title = q.title "
        f"LEFT JOIN e{year - 1} p ON p.dept_name = s.dept_name AND p.title = s.title GROUP BY q.dept_name, q.title"
    )


HEADCOUNT_PROJECTION_SQL = with_ctes(
    {
        "in_department": _held("r_department_employee", "department_id", "dept_name"),
        "in_title": _held("r_title", "title", "title"),
        "held": "SELECT * FROM in_department JOIN in_title USING (employee_id, y)",
        "positions": "SELECT DISTINCT dept_name, title FROM held",
        "pairs": (
            "SELECT a.dept_name, a.title, b.dept_name AS to_dept, b.title AS to_title, b.y IS NULL AS gone FROM held a "
            "LEFT JOIN held b ON b.employee_id = a.employee_id AND b.y = a.y + 1 WHERE a.y < 2021"
        ),
        "sizes": "SELECT dept_name, title, count(*) AS people FROM pairs GROUP BY ALL",
        "shares": (
            "SELECT dept_name, title, to_dept, to_title, count(*) / any_value(people) AS share FROM pairs JOIN sizes USING (dept_name, title) "
            "WHERE NOT gone GROUP BY ALL UNION ALL "
            "SELECT dept_name, title, dept_name, title, 1 FROM positions ANTI JOIN sizes USING (dept_name, title)"
        ),
        "leaving": "SELECT dept_name, title, count(*) FILTER (gone) / count(*) AS share FROM pairs GROUP BY ALL",
        "arrivals": (
            "SELECT b.dept_name, b.title, count(*) AS people FROM held b ANTI JOIN held a ON b.employee_id = a.employee_id AND b.y = a.y + 1 "
            "WHERE b.y > 2016 GROUP BY ALL"
        ),
        "e2021": (
            "SELECT dept_name, title, CAST(count(*) FILTER (y = 2021) AS DOUBLE) AS c, CAST(NULL AS DOUBLE) AS gone FROM held GROUP BY ALL"
        ),
    }
    | {f"e{year}": _year(year) for year in range(2022, 2027)},
    " UNION ALL ".join(
        f"SELECT dept_name AS department, title, CAST({year} AS BIGINT) AS year, c AS expected_count, gone AS expected_exits FROM e{year}"
        for year in range(2021, 2027)
    ),
)
