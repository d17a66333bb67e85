"""The hot-key paths on real tables give the same answers as the DuckDB statements.

One employee owns about a tenth of all salary rows.  With many shuffle
partitions and no minimum, that person is hot even in the smallest table set,
so the salted interval join and the date-split windows run.
"""

import os
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from staffline.model import OPEN
from staffline.operators import skew
from staffline.operators.repair import repair_tables
from staffline.operators.sequence import ordered_neighbors
from staffline.oracle import oracle_queries
from staffline.plans import base, careers, records, snapshot, timeline
from staffline.plans.base import busy_people, load_repaired
from staffline.plans.snapshot_sql import PREVIOUS_SALARY_CURRENT_SQL
from staffline.plans.timeline_sql import CHANGE_EVENTS_SQL
from tests.compare import diff, duckdb_rows, normalize
from tests.hrdata import raw_tables

HEAVY = 5000010500


@pytest.fixture
def many_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    # a stage too large to compile is an error here, not a slower run
    spark.conf.set("spark.sql.codegen.fallback", "false")
    yield spark
    spark.conf.unset("spark.sql.codegen.fallback")
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_heavy_employee_is_found(many_partitions, data_root):
    hr = load_repaired(many_partitions, os.path.join(data_root, "sf0.001"))
    hot = busy_people(hr, 1)
    assert hot.table is not None
    assert [r.employee_id for r in hot.table.collect()] == [HEAVY]


def test_change_events_with_hot_paths(many_partitions, data_root):
    source = os.path.join(data_root, "sf0.001")
    df = timeline.change_events(load_repaired(many_partitions, source), min_hot_rows=1)
    _, expected = duckdb_rows(source, CHANGE_EVENTS_SQL)
    actual = df.collect()
    assert normalize(actual) == normalize(expected), diff(expected, actual)


def test_previous_salary_with_hot_paths(many_partitions, data_root):
    source = os.path.join(data_root, "sf0.001")
    df = snapshot.previous_salary_current(load_repaired(many_partitions, source), min_hot_rows=1)
    _, expected = duckdb_rows(source, PREVIOUS_SALARY_CURRENT_SQL)
    actual = df.collect()
    assert normalize(actual) == normalize(expected), diff(expected, actual)


def test_whole_event_history_with_hot_paths(many_partitions, data_root):
    source = os.path.join(data_root, "sf0.001")
    df = records.historic_employee_records(load_repaired(many_partitions, source), min_hot_rows=1)
    _, expected = duckdb_rows(source, oracle_queries()["historic_employee_records"])
    actual = df.collect()
    assert normalize(actual) == normalize(expected), diff(expected, actual)


def test_salary_history_is_shuffled_once(spark):
    people = [(i, date(1970, 1, 1), "A", "B", "F", date(1990, 1, 1)) for i in (1, 2)]
    salary = [(1, 100, date(1990, 1, 1), date(1991, 1, 1)), (1, 120, date(1991, 1, 1), OPEN), (2, 90, date(1990, 1, 1), OPEN)]
    rows = snapshot.salary_with_previous(repair_tables(raw_tables(spark, people, salary=salary + salary[:1])))
    assert rows._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted((r["employee_id"], r["amount"], r["previous_amount"]) for r in rows.collect()) == [(1, 100, None), (1, 120, 100), (2, 90, None)]


def test_careers_are_shuffled_before_names_are_joined(spark, monkeypatch):
    monkeypatch.setattr(base, "TASK_ROWS", 1)  # every history is large
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    start = date(1990, 1, 1)
    people = [(i, date(1970, 1, 1), "A", "B", "F", start) for i in range(40)]
    rows = lambda value: [(i, value, start, OPEN) for i in range(40)]
    hr = repair_tables(raw_tables(spark, people, salary=rows(100), title=rows("Staff"), department_employee=rows("d001")))
    plan = timeline.change_events(hr, min_hot_rows=1)._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # one each for salaries, titles, departments and people
    assert len(re.findall(r"Exchange hashpartitioning\(employee_id#\d+L, \d+\)", plan)) == 4


def test_peers_are_compared_in_one_step(spark, data_root):
    hr = load_repaired(spark, os.path.join(data_root, "sf0.001"))
    plan = records.benchmark_comparison(hr)._jdf.queryExecution().optimizedPlan().toString()
    (step,) = [line for line in plan.splitlines() if "AS tenure_comparison" in line]
    assert all(f"AS {kind}_comparison" in step for kind in records.BENCHMARK_ORDER)


def test_rows_of_one_busy_person_are_not_merged_into_one_task(spark, monkeypatch):
    monkeypatch.setattr(skew, "SPLIT_ROWS", 100)
    rows = spark.range(1000).selectExpr("id DIV 1000 AS employee_id", "date_add(DATE '1990-01-01', int(id)) AS day", "id AS amount")
    ordered = ordered_neighbors(rows, ["employee_id"], ["day"], ["amount"], position_from_end="place", min_hot_rows=1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    found = ordered.withColumn("task", F.spark_partition_id()).collect()
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len({r.task for r in found}) > 5
    assert all(r.previous_amount == (r.amount - 1 if r.amount else None) and r.place == 1000 - r.amount for r in found)


def test_periods_are_dealt_out_before_they_are_repeated_for_each_day(spark):
    start = date(1990, 1, 1)
    hr = repair_tables(raw_tables(spark, [], title=[(1, "Staff", start, OPEN)], department_employee=[(1, "d001", start, OPEN)]))
    plan = careers.yearly_moves(hr)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Exchange hashpartitioning\(employee_id#\d+L, \d+\)", plan)
    assert not re.search(r"Exchange hashpartitioning\(employee_id#\d+L, day#", plan)
