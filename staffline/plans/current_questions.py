"""Questions about current staff, answered from the employee snapshot.

Top-K answers use ``orderBy(...).limit(k)``, which Spark plans as a per-task
top-K followed by a final merge of at most ``k`` rows per task.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.functions.dates import days_between
from staffline.functions.numbers import round_ratio
from staffline.model import DEFAULT_AS_OF, HrTables
from staffline.operators.joins import join_small
from staffline.operators.repair import open_rows
from staffline.plans.base import departments, manager_terms


def highest_paid_employee(snapshot: DataFrame) -> DataFrame:
    """The best-paid current employee; ties go to the lowest id."""
    return snapshot.orderBy(F.col("salary").desc(), F.col("employee_id").asc()).limit(1).select(
        "employee_name", "salary"
    )


def longest_title_tenure(snapshot: DataFrame, k: int = 5) -> DataFrame:
    """Headcounts for the ``k`` longest current title tenures in years."""
    return (
        snapshot.groupBy("title_tenure_years")
        .agg(F.count(F.lit(1)).alias("total_count"))
        .orderBy(F.col("title_tenure_years").desc_nulls_last())
        .limit(k)
    )


def smallest_departments(snapshot: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` departments with the fewest current employees; ties by name."""
    return (
        snapshot.groupBy("department")
        .agg(F.count(F.lit(1)).alias("total_count"))
        .orderBy(F.col("total_count").asc(), F.col("department").asc_nulls_last())
        .limit(k)
    )


def salary_range(snapshot: DataFrame) -> DataFrame:
    """Highest minus lowest current salary."""
    return snapshot.agg((F.max("salary") - F.min("salary")).cast("bigint").alias("range_value"))


def above_department_average(snapshot: DataFrame, department: str = "Production", gender: str = "M") -> DataFrame:
    """How many of a department's staff of one gender earn strictly above the department mean.

    The mean covers every gender.  ``salary > sum / count`` is tested exactly as
    ``salary * count > sum``.  NULL when the department has no one of that gender.
    Staff are first counted by salary and gender, so the window that adds the
    mean sees one row per different salary, not one per person.
    """
    rows = snapshot.where(F.col("department") == F.lit(department))
    counts = rows.groupBy("department", "salary", "gender").agg(F.count(F.lit(1)).alias("_n"))
    everyone = Window.partitionBy("department")
    salary = F.col("salary").cast("decimal(38,0)")
    above = salary * F.sum("_n").over(everyone) > F.sum(salary * F.col("_n")).over(everyone)
    return counts.select("gender", F.when(above, F.col("_n")).otherwise(0).alias("_above")).agg(
        F.sum(F.when(F.col("gender") == F.lit(gender), F.col("_above"))).cast("bigint").alias("total_count")
    )


def _top_mean_salary(snapshot: DataFrame, gender: str, group: str, places: int, k: int) -> DataFrame:
    rows = snapshot.where(F.col("gender") == F.lit(gender))
    agg = rows.groupBy(group).agg(
        F.sum(F.col("salary").cast("decimal(38,0)")).alias("_sum"), F.count(F.lit(1)).alias("_n")
    )
    return (
        agg.select(group, round_ratio(F.col("_sum"), F.col("_n"), places).alias("avg_salary"))
        .orderBy(F.col("avg_salary").desc(), F.col(group).asc_nulls_last())
        .limit(k)
    )


def top_titles_male_salary(snapshot: DataFrame, k: int = 5, gender: str = "M") -> DataFrame:
    """Titles with the highest mean salary among current men (2 places)."""
    return _top_mean_salary(snapshot, gender, "title", 2, k)


def top_departments_female_salary(snapshot: DataFrame, k: int = 5, gender: str = "F") -> DataFrame:
    """Departments with the highest mean salary among current women (2 places)."""
    return _top_mean_salary(snapshot, gender, "department", 2, k)


def top_department_male_salary(snapshot: DataFrame, gender: str = "M") -> DataFrame:
    """The department with the highest mean salary among current men (whole number)."""
    return _top_mean_salary(snapshot, gender, "department", 0, 1)


def top_departments_female_count(snapshot: DataFrame, k: int = 5, gender: str = "F") -> DataFrame:
    """Departments with the most current women."""
    return (
        snapshot.where(F.col("gender") == F.lit(gender))
        .groupBy("department")
        .agg(F.count(F.lit(1)).alias("female_count"))
        .orderBy(F.col("female_count").desc(), F.col("department").asc_nulls_last())
        .limit(k)
    )


def department_gender_counts(snapshot: DataFrame) -> DataFrame:
    """Women and men in the department that :func:`top_department_male_salary` picks.

    One aggregate per department holds both counts and the men's mean; the best one is kept.
    """
    man = F.col("gender") == "M"
    by_department = snapshot.groupBy("department").agg(
        F.count_if(F.col("gender") == "F").alias("female_count"),
        F.count_if(man).alias("male_count"),
        F.sum(F.when(man, F.col("salary").cast("decimal(38,0)"))).alias("_sum"),
    )
    mean = round_ratio(F.col("_sum"), F.col("male_count"))
    best = by_department.where("male_count > 0").orderBy(mean.desc(), F.col("department").asc_nulls_last()).limit(1)
    return best.agg(F.sum("female_count").alias("female_count"), F.sum("male_count").alias("male_count"))


def male_average_raise(snapshot: DataFrame, gender: str = "M") -> DataFrame:
    """Mean of the (2-place) latest raise percentages of current men, rounded to 2 places."""
    rows = snapshot.where(F.col("gender") == F.lit(gender))
    hundredths = F.round(F.col("salary_percentage_change") * 100).cast("bigint")
    agg = rows.agg(F.sum(hundredths).alias("_sum"), F.count(hundredths).alias("_n"))
    return agg.select(round_ratio(F.col("_sum"), F.col("_n") * 100, 2).alias("avg_salary_percentage_change"))


def longest_department_tenure(hr: HrTables, as_of: datetime.date = DEFAULT_AS_OF) -> DataFrame:
    """The longest open department period in days and how many people share it."""
    tenure = open_rows(hr.department_employee).select(
        "employee_id", days_between(F.col("from_date"), as_of).alias("tenure")
    )
    return (
        tenure.groupBy("tenure")
        .agg(F.count_distinct("employee_id").alias("total_employees"))
        .orderBy(F.col("tenure").desc())
        .limit(1)
    )


def longest_current_position_days(detail: DataFrame, as_of: datetime.date = DEFAULT_AS_OF) -> DataFrame:
    """The longest time in days current employees have held their current title, and how many share it."""
    days = detail.select("employee_id", days_between(F.col("title_from_date"), as_of).alias("tenure_days"))
    return (
        days.groupBy("tenure_days")
        .agg(F.count_distinct("employee_id").alias("total_employees"))
        .orderBy(F.col("tenure_days").desc())
        .limit(1)
    )


def current_manager_tenure(hr: HrTables, as_of: datetime.date = DEFAULT_AS_OF) -> DataFrame:
    """Each department's current manager and their years in the role (calendar-year difference)."""
    terms = join_small(manager_terms(hr, open_only=True), departments(hr), "department_id")
    return terms.select(
        "department",
        "manager",
        (F.year(F.lit(as_of)) - F.year("mgr_from")).cast("bigint").alias("manager_tenure_years"),
    )
