"""Audit, headcount, retention and lookup on small hand-built histories and on busy people."""

import datetime
import os

import pytest

from staffline import jobs
from staffline.model import OPEN
from staffline.operators.repair import repair_tables
from staffline.plans import integrity, lookup, movement, retention
from staffline.plans.base import load_repaired
from tests.hrdata import raw_tables

D = datetime.date
BORN = D(1970, 1, 1)


def person(i, hired=D(2010, 1, 1), name="A"):
    return (i, BORN, name, "B", "F", hired)


@pytest.mark.parametrize("min_hot_rows", [1, 50_000])
def test_each_rule_finds_its_rows(spark, min_hot_rows):
    rows = [
        (1, "Staff", D(2010, 1, 1), D(2012, 1, 1)),
        (1, "Staff", D(2011, 1, 1), D(2011, 6, 1)),  # inside the first
        (1, "Staff", D(2012, 1, 1), D(2012, 1, 1)),  # empty; nothing covers its day until 2013
        (1, "Staff", D(2013, 1, 1), OPEN),
        (2, "Staff", D(2009, 1, 1), OPEN),  # before the hire
        (3, "Staff", D(2010, 1, 1), OPEN),  # unknown person
        (4, "Staff", D(2010, 1, 1), D(2011, 1, 1)),  # touches the next
        (4, "Engineer", D(2011, 1, 1), D(2012, 1, 1)),  # last row, so no gap
    ]
    managers = [(1, "d001", D(2010, 1, 1), D(2011, 1, 1)), (2, "d001", D(2010, 6, 1), OPEN), (2, "d999", D(2010, 1, 1), OPEN)]
    hr = repair_tables(raw_tables(spark, [person(1), person(2), person(4)], title=rows, department_manager=managers))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    found = integrity.offending_rows(hr, min_hot_rows)
    assert sorted((r.rule, r.employee_id, r.from_date) for r in found.where("table_name = 'title'").collect()) == [
        ("before_hire", 2, D(2009, 1, 1)),
        ("empty", 1, D(2012, 1, 1)),
        ("gap", 1, D(2010, 1, 1)),
        ("gap", 1, D(2012, 1, 1)),
        ("orphan", 3, D(2010, 1, 1)),
        ("overlap", 1, D(2010, 1, 1)),
        ("overlap", 1, D(2011, 1, 1)),
    ]
    summary = {(r.table_name, r.rule): (r.row_count, r.owner_count) for r in integrity.integrity_summary(found).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(summary) == 20 and summary["title", "overlap"] == (2, 1)
    assert summary["department_manager", "overlap"] == (2, 1) and summary["department_manager", "orphan"] == (1, 1)
    assert summary["salary", "gap"] == (0, 0)


def test_busy_people_change_no_audit_count(spark, data_root):
    hr = load_repaired(spark, os.path.join(data_root, "sf0.001"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    split = sorted(integrity.integrity_summary(integrity.offending_rows(hr, 1)).collect())
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert split == sorted(integrity.integrity_summary(integrity.offending_rows(hr)).collect())


def test_headcount_balances_in_quiet_months_too(spark):
    rows = [
        (1, "d001", D(2019, 1, 15), D(2020, 3, 1)),
        (1, "d002", D(2020, 3, 1), OPEN),
        (2, "d001", D(2019, 1, 31), D(2020, 12, 31)),
        (3, "d001", D(2020, 5, 5), D(2020, 5, 5)),
    ]
    hr = repair_tables(raw_tables(spark, [person(i) for i in (1, 2, 3)], department_employee=rows))
    found = {(r.department, r.month): r for r in movement.headcount_movement(hr).collect()}
    assert len(found) == 9 * 32 and max(month for _, month in found) == D(2021, 8, 1)
    for r in found.values():
        assert r.closing_count == r.opening_count + r.hires + r.transfers_in - r.transfers_out - r.exits
    march = found["Marketing", D(2020, 3, 1)]
    assert (march.opening_count, march.transfers_out, march.exits, march.closing_count) == (2, 1, 0, 1)
    assert found["Finance", D(2020, 3, 1)].transfers_in == 1
    assert found["Marketing", D(2020, 12, 1)].turnover_rate == pytest.approx(100 * 1 / ((2 + 2 + 9) / 12))
    assert found["Marketing", D(2019, 11, 1)].turnover_rate is None and found["Sales", D(2021, 1, 1)].turnover_rate is None


def test_retention_of_leap_day_hires(spark):
    people = [person(i, D(2016, 2, 29)) for i in (1, 2, 3)] + [person(4, D(2016, 5, 1))]
    rows = [
        (1, "d001", D(2016, 2, 29), D(2017, 2, 28)),  # leaves on the anniversary
        (2, "d001", D(2016, 2, 29), D(2017, 3, 1)),
        (3, "d001", D(2016, 2, 29), OPEN),
    ]
    hr = repair_tables(raw_tables(spark, people, department_employee=rows))
    found = sorted(retention.hire_cohort_retention(hr).collect())
    assert [(r.service_years, r.cohort_size, r.stayed_count) for r in found] == [(1, 3, 2), (2, 3, 1), (3, 3, 1), (4, 3, 1)]


def test_lookup_reads_only_the_wanted_people(spark, data_root, monkeypatch):
    source = os.path.join(data_root, "sf0.001")
    plan = jobs.employee_lookup_report(spark, source)._jdf.queryExecution().executedPlan().toString()
    salary_scans = [line for line in plan.splitlines() if "FileScan" in line and "amount" in line]
    of_all_staff = [line for line in salary_scans if "IN (5000010008," not in line]
    # only the peers' benchmarks read everyone's salary, and of that the open rows
    assert len(of_all_staff) < len(salary_scans) and all("= 9999" in line for line in of_all_staff)

    listed = sorted(map(str, jobs.employee_lookup_report(spark, source).collect()))
    monkeypatch.setattr(lookup, "MOST_LISTED", 0)
    assert sorted(map(str, jobs.employee_lookup_report(spark, source).collect())) == listed
    assert jobs.employee_lookup_report(spark, source, employee_name="nobody").count() == 0


def test_the_salary_audit_shuffles_the_history_once(spark):
    salary = [(1, 100, D(2010, 1, 1), D(2012, 1, 1)), (1, 120, D(2011, 1, 1), OPEN)]
    hr = repair_tables(raw_tables(spark, [person(1)], salary=salary + salary[:1]))
    rows = integrity.offending_rows(hr).where("table_name = 'salary'")
    # the plan still holds the other two histories of a person, with one shuffle each
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(employee_id") == 3
    assert sorted((r.rule, r.value) for r in rows.collect()) == [("overlap", "100"), ("overlap", "120")]
