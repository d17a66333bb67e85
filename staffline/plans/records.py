"""Full event history per person with ages, tenures, pay changes and peer benchmarks."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.functions.dates import calendar_year_diff, month_field
from staffline.functions.numbers import percent_change, round_ratio
from staffline.model import DEFAULT_AS_OF, HrTables
from staffline.operators.joins import checked_small
from staffline.operators.skew import MIN_HOT_ROWS
from staffline.plans.dashboards import BENCHMARK_KEYS
from staffline.plans.snapshot import previous_salary_latest, snapshot_detail
from staffline.plans.timeline import career_frames, label_events, timeline_slices

RECORD_COLUMNS = (
    "employee_id", "gender", "birth_date", "employee_age", "hire_date", "title", "employee_name",
    "previous_title", "salary", "previous_latest_salary", "previous_salary", "department",
    "previous_department", "manager", "previous_manager", "company_tenure_years", "title_tenure_years",
    "title_tenure_months", "department_tenure_years", "event_order", "latest_salary_percentage_change",
    "latest_salary_amount_change", "event_name", "salary_amount_change", "salary_percentage_change",
    "tenure_benchmark_salary", "tenure_comparison", "title_benchmark_salary", "title_comparison",
    "department_benchmark_salary", "department_comparison", "gender_benchmark_salary", "gender_comparison",
    "effective_date", "expiry_date",
)

COMPARISON_COLUMNS = (
    "employee_id", "event_order", "salary",
    "tenure_benchmark_salary", "tenure_comparison", "title_benchmark_salary", "title_comparison",
    "department_benchmark_salary", "department_comparison", "gender_benchmark_salary", "gender_comparison",
)

BENCHMARK_ORDER = ("tenure", "title", "department", "gender")


def peer_sums(snapshot: DataFrame) -> DataFrame:
    """Exact salary sum and count of current staff for all four peer groupings at once.

    Columns ``kind, peer, _sum, _count`` with the group value as text.  Each
    snapshot row is expanded to its four groupings and aggregated once, so the
    snapshot is read a single time; the result has one row per group value.
    """
    groups = F.explode(
        F.array(
            *[
                F.struct(F.lit(kind).alias("kind"), F.col(key).cast("string").alias("peer"))
                for kind, key in BENCHMARK_KEYS.items()
            ]
        )
    )
    sums = (
        snapshot.select(groups.alias("_g"), "salary")
        .groupBy(F.col("_g.kind").alias("kind"), F.col("_g.peer").alias("peer"))
        .agg(F.sum(F.col("salary").cast("decimal(38,0)")).alias("_sum"), F.count(F.lit(1)).alias("_count"))
    )
    return sums.withColumns(
        {
            # The rounded mean depends only on the group, so it is computed here once per group.
            "_mean": round_ratio(F.col("_sum"), F.col("_count")),
            "_sum_long": F.col("_sum").try_cast("bigint"),
        }
    )


def attach_benchmarks(events: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Inner-join each slice with its four peer groups and compare its salary with them.

    ``events`` needs ``company_tenure_years``.  Peer groups come from current
    staff; a slice with no peers in any of the four groups is dropped.  The
    peer table has one row per group value; it is size-checked once and
    broadcast.  ``X_comparison`` uses the exact, unrounded mean
    ``sum / count``: ``100 * (salary * count - sum) / sum``.  All peers are
    joined before anything is compared, so that the wide rows are copied once.
    """
    sums = peer_sums(snapshot)
    checked = checked_small(sums)
    peers = checked if checked is not None else sums
    out = events
    comparisons = {}
    for kind in BENCHMARK_ORDER:
        key = BENCHMARK_KEYS[kind]
        key_type = dict(events.dtypes)[key]
        table = peers.where(F.col("kind") == kind).select(
            F.col("peer").cast(key_type).alias(key),
            F.col("_mean").alias(f"{kind}_benchmark_salary"),
            F.col("_sum").alias(f"_{kind}_sum"),
            F.col("_sum_long").alias(f"_{kind}_sum_long"),
            F.col("_count").alias(f"_{kind}_n"),
        )
        out = out.join(table, key)
        total = F.col(f"_{kind}_sum")
        total_long = F.col(f"_{kind}_sum_long")
        n = F.col(f"_{kind}_n")
        salary = F.col("salary")
        fast = F.try_multiply(F.try_subtract(F.try_multiply(salary, n), total_long), F.lit(100).cast("bigint"))
        exact = (salary.cast("decimal(38,0)") * n - total) * 100
        comparisons[f"{kind}_comparison"] = round_ratio(exact, total, fast=(fast, total_long))
    helpers = [f"_{kind}_{part}" for kind in BENCHMARK_ORDER for part in ("sum", "sum_long", "n")]
    return out.withColumns(comparisons).drop(*helpers)


def _events_with_tenure(hr: HrTables, frames: DataFrame, as_of: datetime.date, min_hot_rows: int) -> DataFrame:
    slices = timeline_slices(hr, frames=frames, min_hot_rows=min_hot_rows)
    return slices.withColumns(
        {
            "employee_age": calendar_year_diff(as_of, F.col("birth_date")),
            "company_tenure_years": calendar_year_diff(as_of, F.col("hire_date")),
            "title_tenure_years": calendar_year_diff(as_of, F.col("title_from")),
            "title_tenure_months": month_field(F.col("title_from"), as_of),
            "department_tenure_years": calendar_year_diff(as_of, F.col("dept_from")),
        }
    )


def benchmark_comparison(
    hr: HrTables, as_of: datetime.date = DEFAULT_AS_OF, min_hot_rows: int = MIN_HOT_ROWS
) -> DataFrame:
    """Each slice's salary against the current mean salary of its tenure, title, department and gender peers."""
    events = _events_with_tenure(hr, career_frames(hr, min_hot_rows=min_hot_rows), as_of, min_hot_rows)
    return attach_benchmarks(events, snapshot_detail(hr, as_of, with_raise=False)).select(*COMPARISON_COLUMNS)


def historic_employee_records(
    hr: HrTables,
    as_of: datetime.date = DEFAULT_AS_OF,
    min_hot_rows: int = MIN_HOT_ROWS,
    staff: HrTables | None = None,
) -> DataFrame:
    """Full event history of every person, leavers included.

    Peers are the current staff in ``staff``, or in ``hr`` without it; pass it when ``hr`` holds
    some people only.

    ``event_order`` and the previous values are set over all slices before the
    benchmark joins drop slices without peers, so a person may lack event 1.
    The latest raise is measured against the salary before the person's latest
    salary row and is only filled on event 1.
    """
    base_salary = previous_salary_latest(hr, min_hot_rows).withColumnRenamed("amount", "previous_latest_salary")
    frames = career_frames(hr, min_hot_rows=min_hot_rows).join(base_salary, "employee_id", "left")
    events = _events_with_tenure(hr, frames, as_of, min_hot_rows)
    events = label_events(attach_benchmarks(events, snapshot_detail(staff or hr, as_of, with_raise=False)))
    latest = F.col("event_order") == 1
    base = F.col("previous_latest_salary")
    events = events.withColumns(
        {
            "latest_salary_amount_change": F.when(latest, F.col("salary") - base).cast("bigint"),
            "latest_salary_percentage_change": F.when(latest, percent_change(F.col("salary"), base)),
        }
    )
    return events.select(*RECORD_COLUMNS)


def employee_deep_dive(records: DataFrame, depth: int = 5) -> DataFrame:
    """The latest ``depth`` events of every person (from ``historic_employee_records``)."""
    return records.where(F.col("event_order") <= depth)
