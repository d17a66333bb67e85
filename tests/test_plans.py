"""Physical plans: no Python UDFs, no Cartesian products, filters reach the scan."""

import os

import pytest

from staffline import jobs

QUERIES = [
    "current_employee_snapshot",
    "company_level_dashboard",
    "historic_employee_records",
    "employee_event_feed",
    "churn_recent_pay_cut",
    "above_department_average",
    "headcount_balance",
    "titles_before_manager",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_or_cartesian(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


def test_lookup_filter_is_pushed_to_the_scan(spark, data_root):
    df = jobs.entity_history(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(employee_id), EqualTo(employee_id,5000010001)]" in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    df = jobs.current_manager_count(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    # The repair's de-duplication folds into the distinct count, so two columns suffice.
    assert "ReadSchema: struct<employee_id:bigint,to_date:date>" in plan


@pytest.mark.parametrize("name", ["churn_average_titles", "churn_recent_pay_cut", "churn_pay_cut_share"])
def test_leaver_questions_build_the_timeline_once(spark, data_root, name):
    scans = lambda job: _plan(getattr(jobs, job)(spark, os.path.join(data_root, "sf0.001"))).count("FileScan")
    assert scans(name) == scans("churn_count")


def test_latest_event_is_found_before_the_shuffle(spark, data_root):
    assert "WindowGroupLimit" in _plan(jobs.churn_count(spark, os.path.join(data_root, "sf0.001")))
