"""Pay equity: what department, title and tenure together predict for each current employee."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from staffline.operators.joins import join_small

# The prediction adds one amount for each department and one for each title, which are found on one machine.
MOST_GROUPS = 100_000


def expected_salaries(staff: DataFrame) -> DataFrame:
    """Add ``expected_salary`` and ``pay_ratio`` to current staff.

    ``expected_salary`` is the least-squares prediction from an amount for the department, an amount
    for the title and one common amount for each year with the company.  ``pay_ratio`` is the salary
    over it, NULL where it is 0.  Needs ``department``, ``title``, ``company_tenure_years`` and
    ``salary``; NULL departments and titles are groups of their own, a NULL tenure gives NULL.

    One pass sums up each pair of department and title.  The fit needs only these sums, so what
    leaves the executors is one row for each pair, however many people there are.
    """
    whole = lambda column: F.sum(column.cast("decimal(38,0)"))
    tenure, salary = F.col("company_tenure_years"), F.col("salary")
    known = staff.where(tenure.isNotNull() & salary.isNotNull())
    sums = known.groupBy("department", "title").agg(
        F.count("*").alias("n"), whole(tenure).alias("t"), whole(salary).alias("s"),
        whole(tenure * tenure).alias("tt"), whole(tenure * salary).alias("ts"),
    )
    pairs = sums.limit(MOST_GROUPS + 1).collect()
    if len(pairs) > MOST_GROUPS:
        raise ValueError(f"more than {MOST_GROUPS} pairs of department and title")
    base, per_year = fit_amounts(pairs)
    amounts = staff.sparkSession.createDataFrame(
        [(pair.department, pair.title, amount) for pair, amount in zip(pairs, base)],
        "_department string, _title string, _base double",
    )
    same = F.col("department").eqNullSafe(F.col("_department")) & F.col("title").eqNullSafe(F.col("_title"))
    expected = F.col("_base") + F.lit(per_year) * tenure
    rated = join_small(staff, amounts, same, "left").withColumn("expected_salary", expected)
    ratio = F.when(F.col("expected_salary") != 0, salary / F.col("expected_salary"))
    return rated.withColumn("pay_ratio", ratio).drop("_department", "_title", "_base")


def fit_amounts(pairs: list[Row]) -> tuple[list[float], float]:
    """The amount of each pair (department plus title), and the amount for a year of tenure.

    People of a pair differ in tenure only, so their squared errors split exactly into one part for
    the pair's means and one for the deviations from them.  Each part is one row of a small system.
    Its columns depend on each other, as an amount can move from all departments to all titles;
    the solution of least size is taken, and predictions are the same for all solutions.
    """
    if not pairs:
        return [], 0.0
    departments = {name: i for i, name in enumerate(dict.fromkeys(pair.department for pair in pairs))}
    titles = {name: len(departments) + i for i, name in enumerate(dict.fromkeys(pair.title for pair in pairs))}
    width = len(departments) + len(titles)
    system, known = np.zeros((len(pairs) + 1, width + 1)), np.zeros(len(pairs) + 1)
    spread = shared = Fraction(0)
    for row, target, pair in zip(system, range(len(pairs)), pairs):
        weight = math.sqrt(pair.n)
        row[[departments[pair.department], titles[pair.title]]] = weight
        row[width] = weight * float(Fraction(int(pair.t), pair.n))
        known[target] = weight * float(Fraction(int(pair.s), pair.n))
        spread += int(pair.tt) - Fraction(int(pair.t) ** 2, pair.n)
        shared += int(pair.ts) - Fraction(int(pair.t) * int(pair.s), pair.n)
    if spread:
        system[-1, width] = math.sqrt(spread)
        known[-1] = float(shared) / math.sqrt(spread)
    amounts = np.linalg.lstsq(system, known, rcond=None)[0]
    base = [float(amounts[departments[pair.department]] + amounts[titles[pair.title]]) for pair in pairs]
    return base, float(amounts[width])


REVIEW_COLUMNS = ("employee_id", "gender", "department", "title", "salary", "expected_salary", "pay_ratio")


def pay_equity_review(staff: DataFrame) -> DataFrame:
    """Each current employee's salary beside the one expected for department, title and tenure."""
    return expected_salaries(staff).select(*REVIEW_COLUMNS)


def pay_ratio_by_gender(review: DataFrame) -> DataFrame:
    """Mean pay ratio of each department and gender, with the number of people behind it."""
    return review.groupBy("department", "gender").agg(
        F.count("*").alias("employee_count"), F.avg("pay_ratio").alias("mean_pay_ratio")
    )
