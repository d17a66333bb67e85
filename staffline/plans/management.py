"""Questions about managers.

"Manager" means a department_manager term in :func:`current_manager_count` and
:func:`largest_manager_team`, and the title ``Manager`` elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.functions.numbers import round_ratio
from staffline.model import HrTables
from staffline.operators.repair import open_rows
from staffline.operators.sequence import ordered_neighbors
from staffline.operators.skew import hot_keys

MANAGER_TITLE = "Manager"
TITLE_ORDER = ("from_date", "to_date", "title")


def current_manager_count(hr: HrTables) -> DataFrame:
    """People with an open manager term."""
    return open_rows(hr.department_manager).agg(F.count_distinct("employee_id").alias("total_manager_count"))


def ever_manager_count(hr: HrTables, title: str = MANAGER_TITLE) -> DataFrame:
    """People who ever held the Manager title."""
    return (
        hr.title.where(F.col("title") == F.lit(title))
        .agg(F.count_distinct("employee_id").alias("total_manager_count"))
    )


def days_to_manager(hr: HrTables, title: str = MANAGER_TITLE) -> DataFrame:
    """Mean days from hire to the first Manager title (whole number); direct hires count 0."""
    first = hr.title.where(F.col("title") == F.lit(title)).groupBy("employee_id").agg(
        F.min("from_date").alias("_first")
    )
    hired = hr.employee.select(F.col("id").alias("employee_id"), "hire_date")
    days = first.join(hired, "employee_id").select(F.datediff("_first", "hire_date").alias("_days"))
    agg = days.agg(F.sum(F.col("_days").cast("bigint")).alias("_sum"), F.count(F.lit(1)).alias("_n"))
    return agg.select(round_ratio(F.col("_sum"), F.col("_n")).alias("avg_number_of_days"))


def titles_with_previous(hr: HrTables) -> DataFrame:
    """Every title row with ``previous_title`` in the person's title order."""
    hot = hot_keys(hr.statistics_source().title.select("employee_id"), ["employee_id"])
    return ordered_neighbors(hr.title, ["employee_id"], TITLE_ORDER, ["title"], previous_prefix="previous_", hot=hot)


def titles_before_manager(hr: HrTables, title: str = MANAGER_TITLE) -> DataFrame:
    """Titles held just before a Manager row, with counts; Manager rows without a predecessor are skipped."""
    rows = titles_with_previous(hr).where(
        (F.col("title") == F.lit(title)) & F.col("previous_title").isNotNull()
    )
    return rows.groupBy("previous_title").agg(F.count(F.lit(1)).alias("total_count"))


def hired_as_manager(hr: HrTables, title: str = MANAGER_TITLE) -> DataFrame:
    """Manager title rows that are their person's first title row."""
    rows = titles_with_previous(hr).where((F.col("title") == F.lit(title)) & F.col("previous_title").isNull())
    return rows.agg(F.count(F.lit(1)).alias("total_count"))


def manager_pay_premium(snapshot: DataFrame, title: str = MANAGER_TITLE) -> DataFrame:
    """Mean Manager salary minus the mean of everyone else, rounded after subtracting.

    ``S1/n1 - S2/n2`` is evaluated exactly as ``(S1*n2 - S2*n1) / (n1*n2)``.
    """
    is_mgr = F.col("title") == F.lit(title)
    s = F.col("salary").cast("decimal(38,0)")
    agg = snapshot.agg(
        F.sum(F.when(is_mgr, s)).alias("_s1"),
        F.count(F.when(is_mgr, 1)).alias("_n1"),
        F.sum(F.when(~is_mgr, s)).alias("_s2"),
        F.count(F.when(~is_mgr, 1)).alias("_n2"),
    )
    num = F.col("_s1") * F.col("_n2") - F.col("_s2") * F.col("_n1")
    den = F.col("_n1").cast("decimal(38,0)") * F.col("_n2")
    return agg.select(round_ratio(num, den).alias("difference_salary"))


def largest_manager_team(snapshot: DataFrame) -> DataFrame:
    """The (manager name, department) with the most current staff, the manager included."""
    return (
        snapshot.groupBy("manager", "department")
        .agg(F.count(F.lit(1)).alias("employee_count"))
        .orderBy(F.col("employee_count").desc(), F.col("manager").asc_nulls_last(), F.col("department").asc_nulls_last())
        .limit(1)
    )


def department_rank_gap(snapshot: DataFrame, rank: int = 3) -> DataFrame:
    """Headcount gap between the departments ranked ``rank`` and ``rank + 1`` by size.

    The window runs over the per-department counts (one row per department),
    not over staff rows.
    """
    counts = snapshot.groupBy("department").agg(F.count(F.lit(1)).alias("employee_count"))
    order = Window.orderBy(F.col("employee_count").desc(), F.col("department").asc_nulls_last())
    ranked = counts.select(
        "department",
        F.row_number().over(order).cast("bigint").alias("dept_rank"),
        F.col("employee_count").cast("bigint").alias("employee_count"),
        F.lead("employee_count").over(order).cast("bigint").alias("next_lowest_count"),
    )
    return ranked.where(F.col("dept_rank") == rank).withColumn(
        "difference_count", F.col("employee_count") - F.col("next_lowest_count")
    )
