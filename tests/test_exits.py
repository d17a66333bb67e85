"""Exit risks are the optimum of their likelihood, and careers and payroll hold on odd histories."""

import datetime
import os

import numpy as np
import pytest

from staffline import jobs
from staffline.model import OPEN
from staffline.operators.repair import repair_tables
from staffline.plans import careers, payroll
from staffline.plans.base import load_repaired
from staffline.plans.warehouse import REPORTS_NAMESPACE
from tests.hrdata import raw_tables

D = datetime.date


def plain_staff(hr):
    """Everyone on each 25 September, by looping over the collected tables."""
    names = {r.id: r.dept_name for r in hr.department.collect()}
    by_person = {}
    for history, value in ((hr.title, "title"), (hr.salary, "amount"), (hr.department_employee, "department_id")):
        for r in history.collect():
            by_person.setdefault(r.employee_id, {}).setdefault(value, []).append((r.from_date, r.to_date, r[value]))
    staff = {}
    for e in hr.employee.collect():
        held = by_person.get(e.id, {})
        on = lambda value, day: max((r for r in held.get(value, []) if r[0] <= day < r[1]), default=(None,) * 3)[2]
        for year in range(2003, 2022):
            day = D(year, 9, 25)
            state = names.get(on("department_id", day)), on("title", day), on("amount", day)
            if None not in state:
                left = None if year == 2021 else int(on("department_id", D(year + 1, 9, 25)) is None)
                staff[e.id, year] = (*state[:2], e.gender, year - e.hire_date.year, state[2], left)
    return staff


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_risks_are_the_optimum(spark, data_root, dataset):
    source = os.path.join(data_root, dataset)
    staff = plain_staff(load_repaired(spark, source))
    found = {r.employee_id: r for r in jobs.exit_risk(spark, source).collect()}
    assert set(found) == {i for i, year in staff if year == 2021}

    places = sorted({(n, str(row[n])) for row in staff.values() for n in range(3)})
    design = np.zeros((len(staff), len(places) + 3))
    design[:, 0] = 1
    for line, row in zip(design, staff.values()):
        line[[1 + places.index((n, str(row[n]))) for n in range(3)]] = 1
        line[-2:] = row[3], row[4] / 10000
    known = np.array([row[5] is not None for row in staff.values()])
    left = np.array([row[5] for row in staff.values() if row[5] is not None])
    penalty = np.r_[0, np.ones(design.shape[1] - 1)]
    x, amounts = design[known], np.zeros(design.shape[1])
    amounts[0] = np.log(left.mean() / (1 - left.mean()))
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ amounts))
        amounts -= np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(penalty), x.T @ (p - left) + penalty * amounts)
    expected = 1 / (1 + np.exp(-design @ amounts))
    for (i, year), row, risk in zip(staff, staff.values(), expected):
        if year == 2021:
            assert (found[i].department, found[i].title, found[i].service_years) == (row[0], row[1], row[3])
            assert found[i].exit_risk == pytest.approx(risk, rel=1e-7)

    years = spark.table(f"{REPORTS_NAMESPACE}.leavers_by_year").collect()
    assert sum(r.actual_leavers for r in years) == left.sum() == pytest.approx(sum(r.expected_leavers for r in years))


def person(i, gender="F"):
    return (i, D(1970, 1, 1), "A", "B", gender, D(2010, 1, 1))


def test_overlapping_pay_counts_once(spark):
    salary = [
        (1, 36500, D(2021, 1, 1), D(2021, 3, 1)),
        (1, 73000, D(2021, 1, 11), D(2021, 1, 21)),  # ten days inside the first, which then goes on
        (1, 10, D(2021, 1, 11), D(2021, 1, 12)),  # starts with the longer one and never counts
        (1, 99, D(2021, 2, 1), D(2021, 2, 1)),  # covers no day
        (2, 3660, D(2020, 2, 27), D(2020, 2, 28)),
    ]
    places = [(1, "d001", D(2021, 1, 1), D(2021, 2, 1)), (2, "d404", D(2020, 1, 1), OPEN)]
    hr = repair_tables(raw_tables(spark, [person(1), person(2)], salary=salary, department_employee=places))
    found = {(r.department, r.month): (r.payroll_cost, r.paid_days) for r in payroll.payroll_cost(hr).collect()}
    assert found == {
        ("Marketing", D(2021, 1, 1)): (100 * 21 + 200 * 10, 31),
        (None, D(2021, 2, 1)): (100 * 28, 28),
        (None, D(2020, 2, 1)): (10, 1),
    }


def test_waits_end_in_moves_or_are_watched(spark):
    titles = [
        (1, "Staff", D(2010, 1, 31), D(2010, 2, 28)),  # a day short of a month
        (1, "Senior Staff", D(2010, 2, 28), OPEN),
        (2, "Staff", D(2010, 1, 1), D(2010, 3, 1)),  # left
        (3, "Staff", D(2010, 1, 1), D(2010, 4, 1)),
        (3, "Staff", D(2010, 4, 1), D(2010, 4, 1)),  # the same title again is no move
        (4, "Staff", D(2010, 1, 1), D(2010, 6, 1)),
        (4, "Manager", D(2010, 6, 1), OPEN),
    ]
    hr = repair_tables(raw_tables(spark, [person(i, None) for i in range(1, 5)], title=titles))
    found = sorted(careers.next_title_wait(hr).collect(), key=lambda r: r.wait_months)
    assert [tuple(r) for r in found] == [("Staff", None, 0, 4, 1, 0.75), ("Staff", None, 5, 1, 1, 0.0)]


def test_projection_keeps_people_of_new_positions(spark):
    everyone = range(1, 5)
    titles = [(i, "Staff", D(2010, 1, 1), OPEN) for i in everyone]
    places = [
        (1, "d001", D(2010, 1, 1), OPEN),
        (2, "d001", D(2010, 1, 1), D(2018, 1, 1)),
        (3, "d002", D(2021, 1, 1), OPEN),  # nobody was there before
        (4, "d404", D(2010, 1, 1), OPEN),  # no known department, so no position
    ]
    hr = repair_tables(raw_tables(spark, [person(i) for i in everyone], title=titles, department_employee=places))
    found = {(r.department, r.year): (r.expected_count, r.expected_exits) for r in careers.headcount_projection(hr).collect()}
    assert len(found) == 12 and found["Marketing", 2021] == (1.0, None)
    # of 2 + 2 + 1 + 1 + 1 people at the starts of the years, one left
    assert found["Marketing", 2022] == pytest.approx((6 / 7, 1 / 7))
    assert found["Finance", 2022] == pytest.approx((1.2, 0)) and found["Finance", 2026] == pytest.approx((2, 0))
    assert careers.headcount_projection(repair_tables(raw_tables(spark, []))).count() == 0
