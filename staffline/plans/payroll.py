"""Payroll over time."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffline.functions.dates import year_ends_covered
from staffline.functions.numbers import round_ratio
from staffline.model import DEFAULT_AS_OF, HrTables
from staffline.operators.joins import join_small
from staffline.plans.base import departments, manager_terms


def salary_by_calendar_year(hr: HrTables, as_of: datetime.date = DEFAULT_AS_OF) -> DataFrame:
    """Headcount and mean salary on the payroll at each year-end up to ``as_of``.

    A salary row is on the payroll at the end of year Y when it runs over
    31 December of Y (``from_date <= Y-12-31 < to_date``).  Each row is
    expanded to the year-ends it covers (a few per row; open rows stop at the
    last year-end on or before ``as_of``) and everything is aggregated once per
    year.  Columns: ``year``, ``headcount`` (distinct people), ``salary_rows``
    and ``avg_salary`` (mean amount of those rows, whole number, half away from
    zero).
    """
    years = year_ends_covered(F.col("from_date"), F.col("to_date"), as_of)
    rows = hr.salary.select("employee_id", "amount", F.explode(years).alias("year"))
    agg = rows.groupBy("year").agg(
        F.count_distinct("employee_id").alias("headcount"),
        F.count(F.lit(1)).alias("salary_rows"),
        F.sum(F.col("amount").cast("decimal(38,0)")).alias("_sum"),
    )
    return agg.select(
        F.col("year").cast("bigint").alias("year"),
        F.col("headcount").cast("bigint").alias("headcount"),
        F.col("salary_rows").cast("bigint").alias("salary_rows"),
        round_ratio(F.col("_sum"), F.col("salary_rows")).alias("avg_salary"),
    )


def manager_span_history(hr: HrTables, as_of: datetime.date = DEFAULT_AS_OF) -> DataFrame:
    """Each department's manager and staff count at every year-end, across all terms.

    At the end of year Y a department's manager is whoever's term runs over
    31 December of Y, and its staff are the distinct people whose department
    row does.  Staff rows are expanded to the year-ends they cover and counted
    per (department, year) first, so only one row per department and year
    meets the (small) table of manager terms.  Columns: ``year, department,
    manager_id, manager, staff_count``; a department-year without a manager
    has no row, one without staff has count 0.
    """
    staff = hr.department_employee.select(
        "employee_id", "department_id",
        F.explode(year_ends_covered(F.col("from_date"), F.col("to_date"), as_of)).alias("year"),
    )
    counts = staff.groupBy("department_id", "year").agg(F.count_distinct("employee_id").alias("staff_count"))
    terms = manager_terms(hr).select(
        "department_id", "manager_id", "manager",
        F.explode(year_ends_covered(F.col("mgr_from"), F.col("mgr_to"), as_of)).alias("year"),
    )
    spans = terms.join(counts, ["department_id", "year"], "left")
    named = join_small(spans, departments(hr), "department_id", "left")
    return named.select(
        F.col("year").cast("bigint").alias("year"),
        "department",
        "manager_id",
        "manager",
        F.coalesce(F.col("staff_count"), F.lit(0)).cast("bigint").alias("staff_count"),
    )


def payroll_cost(hr: HrTables, as_of: datetime.date = DEFAULT_AS_OF) -> DataFrame:
    """Salary cost of each department in each month, up to the last whole month before ``as_of``.

    A person earns one salary a day and works in one department: those of the latest period that
    covers the day, so corrections and overlaps pay nobody twice.  A day costs the yearly amount over
    the days of its year.  Each person's history becomes stretches of one salary and department, and a
    stretch only two changes of its department's daily payroll.  Changes are added up by day before
    months are formed, so no row is ever made for a person's day or month.  Columns: ``department``
    (NULL if unknown), ``month, payroll_cost, paid_days``.
    """
    end = F.lit(as_of.replace(day=1))
    paid = _stretches(hr, end).where("amount is not null")
    change = lambda day, sign: F.struct(
        F.col(day).alias("day"), (sign * F.col("amount")).alias("amount"), F.lit(sign).alias("people")
    )
    changes = paid.select("department_id", F.inline(F.array(change("start", 1), change("end", -1))))
    by_day = changes.groupBy("department_id", "day").agg(F.sum("amount").alias("amount"), F.sum("people").alias("people"))

    so_far = Window.partitionBy("department_id").orderBy("day")
    daily = by_day.select(
        "department_id", "day", F.lead("day").over(so_far).alias("next"),
        F.sum("amount").over(so_far).alias("amount"), F.sum("people").over(so_far).alias("people"),
    ).where("people > 0")
    months = F.sequence(F.trunc("day", "month"), F.date_sub("next", 1), F.expr("INTERVAL 1 MONTH"))
    by_month = daily.withColumn("month", F.explode(months))
    days = F.datediff(F.least("next", F.add_months("month", 1)), F.greatest("day", "month"))
    named = join_small(by_month, departments(hr), "department_id", "left")
    sums = named.groupBy("department", "month").agg(
        F.sum(days * F.col("amount").cast("decimal(28,0)")).alias("amount_days"), F.sum(days * F.col("people")).alias("paid_days")
    )
    days_in_year = F.dayofyear(F.make_date(F.year("month"), F.lit(12), F.lit(31)))
    cost = F.col("amount_days").cast("double") / days_in_year
    return sums.select("department", "month", cost.alias("payroll_cost"), "paid_days")


def _stretches(hr: HrTables, end: Column) -> DataFrame:
    """``start, end, amount, department_id``: each person's days before ``end``, cut where a period starts or ends.

    Of the periods that start on a day only the one that counts most can ever count, so a person
    keeps at most one row for each day of the calendar, however many corrections there are.
    """

    def latest_starts(history: DataFrame, value: str) -> DataFrame:
        begun = history.where((F.col("from_date") < F.col("to_date")) & (F.col("from_date") < end))
        last = begun.groupBy("employee_id", "from_date").agg(F.max(F.struct("to_date", value)).alias("last"))
        return last.select("employee_id", F.struct("from_date", "last.*").alias(value))

    periods = latest_starts(hr.salary, "amount").unionByName(
        latest_starts(hr.department_employee, "department_id"), allowMissingColumns=True
    )
    people = periods.groupBy("employee_id").agg(
        F.collect_list("amount").alias("salaries"), F.collect_list("department_id").alias("places")
    )
    # days on which something changes; the last one only ends a stretch
    borders = lambda rows: F.concat(F.transform(rows, lambda r: r["from_date"]), F.transform(rows, lambda r: F.least(r["to_date"], end)))
    days = F.array_sort(F.array_distinct(F.concat(borders(F.col("salaries")), borders(F.col("places")))))
    spans = F.arrays_zip(F.slice("days", 1, F.size("days") - 1).alias("start"), F.slice("days", 2, F.size("days")).alias("end"))
    covering = lambda rows, day: F.array_max(F.filter(rows, lambda r: (r["from_date"] <= day) & (day < r["to_date"])))
    # looked up before the stretches become rows, which would each carry all periods
    stretch = lambda span: F.struct(
        span["start"].alias("start"), span["end"].alias("end"), covering("salaries", span["start"])["amount"].alias("amount"),
        covering("places", span["start"])["department_id"].alias("department_id"),
    )
    return people.withColumn("days", days).select(F.inline(F.transform(spans, stretch)))
