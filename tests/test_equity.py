"""Expected salaries are the least-squares prediction."""

import os
from collections import defaultdict

import numpy as np
import pytest

from staffline import jobs
from staffline.plans import equity
from staffline.plans.warehouse import REPORTS_NAMESPACE


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_predictions_match_a_fit_on_all_rows(spark, data_root, dataset):
    source = os.path.join(data_root, dataset)
    staff = jobs.current_employee_snapshot(spark, source).collect()
    review = jobs.pay_equity_review(spark, source)
    found = {(r.employee_id, r.salary): r for r in review.collect()}
    assert len(found) == len({(r.employee_id, r.salary) for r in staff}) and review.count() == len(staff)

    groups = sorted({("d", r.department) for r in staff} | {("t", r.title) for r in staff})
    rows = np.zeros((len(staff), len(groups) + 1))
    for row, r in zip(rows, staff):
        row[[groups.index(("d", r.department)), groups.index(("t", r.title))]] = 1
        row[-1] = r.company_tenure_years
    paid = np.array([r.salary for r in staff], dtype=float)
    expected = rows @ np.linalg.lstsq(rows, paid, rcond=None)[0]
    for r, value in zip(staff, expected):
        assert found[r.employee_id, r.salary].expected_salary == pytest.approx(value, rel=1e-9)
        assert found[r.employee_id, r.salary].pay_ratio == pytest.approx(r.salary / value, rel=1e-9)

    for key in ("department", "title"):
        sums = defaultdict(lambda: [0.0, 0.0])
        for r in found.values():
            sums[r[key]][0] += r.salary
            sums[r[key]][1] += r.expected_salary
        for salary, predicted in sums.values():
            assert salary == pytest.approx(predicted, rel=1e-9)

    ratios = {(r.department, r.gender): r for r in spark.table(f"{REPORTS_NAMESPACE}.pay_ratio_by_gender").collect()}
    assert sum(r.employee_count for r in ratios.values()) == len(staff)
    for place, r in ratios.items():
        mine = [x.pay_ratio for x in found.values() if (x.department, x.gender) == place]
        assert r.mean_pay_ratio == pytest.approx(sum(mine) / len(mine))


def test_odd_staff(spark):
    columns = "employee_id long, gender string, department string, title string, company_tenure_years long, salary long"
    fit = lambda rows: {r.employee_id: r.expected_salary for r in equity.pay_equity_review(spark.createDataFrame(rows, columns)).collect()}
    assert fit([]) == {}
    # equal tenures leave the amount for a year undecided, not the predictions
    assert fit([(1, "F", None, "x", 3, 10), (2, "M", None, "x", 3, 20)]) == pytest.approx({1: 15.0, 2: 15.0})
    assert fit([(1, None, "a", None, 3, 10), (2, "M", "a", None, None, 20)]) == {1: pytest.approx(10.0), 2: None}
    assert fit([(1, "F", "a", "x", 0, 0)]) == {1: pytest.approx(0.0)}
