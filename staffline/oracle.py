"""DuckDB statements stating what each query returns, keyed by query name.

Each statement reads the six raw tables registered under their own names and
is written independently of the DataFrame plans; the tests run both and
compare the results.
"""

from __future__ import annotations

from staffline.plans import (
    audits_sql,
    careers_sql,
    churn_sql,
    current_questions_sql,
    dashboards_sql,
    integrity_sql,
    lookup_sql,
    management_sql,
    movement_sql,
    payroll_sql,
    retention_sql,
    snapshot_sql,
    timeline_sql,
)

_MODULES = (
    snapshot_sql,
    dashboards_sql,
    current_questions_sql,
    timeline_sql,
    churn_sql,
    management_sql,
    movement_sql,
    payroll_sql,
    careers_sql,
    audits_sql,
    integrity_sql,
    retention_sql,
    lookup_sql,
)


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL, from every ``<NAME>_SQL`` constant of the SQL modules."""
    out: dict[str, str] = {}
    for module in _MODULES:
        for attr, value in vars(module).items():
            if attr.endswith("_SQL") and attr.isupper() and isinstance(value, str) and attr not in ("OPEN_SQL", "AS_OF_SQL"):
                out[attr[: -len("_SQL")].lower()] = value
    return out
