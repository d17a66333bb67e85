"""Dashboards and salary benchmarks over the current employee snapshot.

Every function takes the snapshot (``current_employee_snapshot`` or
``snapshot_detail``) so callers can compute it once and reuse it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.functions.numbers import round_ratio
from staffline.operators.stats import mean_by, salary_profile

DASHBOARD_MEASURES = (
    "employee_count", "employee_percentage", "{tenure}", "avg_salary", "avg_salary_percentage_change",
    "min_salary", "max_salary", "median_salary", "inter_quartile_range", "stddev_salary",
)


def _columns(dimension: list[str], tenure: str) -> list[str]:
    return ["gender", *dimension, *[m.format(tenure=tenure) for m in DASHBOARD_MEASURES]]


def company_level_dashboard(snapshot: DataFrame) -> DataFrame:
    """Per gender: headcount, share of the company, mean company tenure and salary statistics."""
    out = salary_profile(snapshot, ["gender"], "company_tenure_years", "company_tenure")
    return out.select(*_columns([], "company_tenure"))


def department_level_dashboard(snapshot: DataFrame) -> DataFrame:
    """Per gender and department: share within the department, mean department tenure, salary statistics."""
    out = salary_profile(
        snapshot, ["gender", "department"], "department_tenure_years", "department_tenure", share_within=["department"]
    )
    return out.select(*_columns(["department"], "department_tenure"))


def title_level_dashboard(snapshot: DataFrame) -> DataFrame:
    """Per gender and title: share within the title, mean title tenure, salary statistics."""
    out = salary_profile(snapshot, ["gender", "title"], "title_tenure_years", "title_tenure", share_within=["title"])
    return out.select(*_columns(["title"], "title_tenure"))


BENCHMARK_KEYS = {
    "tenure": "company_tenure_years",
    "gender": "gender",
    "department": "department",
    "title": "title",
}


def benchmark_sums(snapshot: DataFrame, kind: str) -> DataFrame:
    """Exact salary sum and count per peer group, plus the unrounded mean.

    Columns: the group key, ``<kind>_benchmark_salary`` (double), ``_sum``, ``_count``.
    """
    return mean_by(snapshot, BENCHMARK_KEYS[kind], "salary", f"{kind}_benchmark_salary")


def benchmark(snapshot: DataFrame, kind: str) -> DataFrame:
    """Unrounded mean current salary per peer group: the benchmark for event histories."""
    key = BENCHMARK_KEYS[kind]
    return benchmark_sums(snapshot, kind).select(key, f"{kind}_benchmark_salary")


def tenure_benchmark(snapshot: DataFrame) -> DataFrame:
    """Mean current salary by company tenure in years."""
    return benchmark(snapshot, "tenure")


def gender_benchmark(snapshot: DataFrame) -> DataFrame:
    """Mean current salary by gender."""
    return benchmark(snapshot, "gender")


def department_benchmark(snapshot: DataFrame) -> DataFrame:
    """Mean current salary by department."""
    return benchmark(snapshot, "department")


def title_benchmark(snapshot: DataFrame) -> DataFrame:
    """Mean current salary by title."""
    return benchmark(snapshot, "title")


def title_company_tenure(snapshot: DataFrame) -> DataFrame:
    """Per title: headcount and mean company tenure (half to even)."""
    return snapshot.groupBy("title").agg(
        F.count(F.lit(1)).alias("employee_count"),
        F.sum("company_tenure_years").alias("_tenure"),
    ).select(
        "title",
        F.col("employee_count").cast("bigint").alias("employee_count"),
        round_ratio(F.col("_tenure"), F.col("employee_count"), half_even=True).alias("company_tenure"),
    )


def average_raise_amount(detail: DataFrame) -> DataFrame:
    """Mean latest raise amount by gender for the company, each department and each title.

    Needs ``snapshot_detail`` (for ``previous_salary``).  Each row is expanded to
    its three levels and aggregated once, so the snapshot is read a single time.
    """
    levels = F.explode(
        F.array(
            F.struct(F.lit("company").alias("level"), F.lit(None).cast("string").alias("group_name")),
            F.struct(F.lit("department").alias("level"), F.col("department").alias("group_name")),
            F.struct(F.lit("title").alias("level"), F.col("title").alias("group_name")),
        )
    )
    raises = detail.where(F.col("previous_salary").isNotNull()).select(
        levels.alias("_lv"), "gender", (F.col("salary") - F.col("previous_salary")).alias("_raise")
    )
    return (
        raises.groupBy(F.col("_lv.level").alias("level"), F.col("_lv.group_name").alias("group_name"), "gender")
        .agg(F.sum(F.col("_raise").cast("decimal(38,0)")).alias("_sum"), F.count(F.lit(1)).alias("_n"))
        .select("level", "group_name", "gender", round_ratio(F.col("_sum"), F.col("_n")).alias("avg_salary_amount_change"))
    )


def raise_distribution(snapshot: DataFrame) -> DataFrame:
    """How many current employees of each department fall in each band of latest raise percentage.

    A band is one percentage point wide and named by its lower end: 2.00 to 2.99 is 2, -0.50 is -1.
    People without an earlier salary form the band NULL.  ``employee_percentage`` is the band's
    share of the department.
    """
    band = F.floor("salary_percentage_change").cast("bigint")
    bands = snapshot.groupBy("department", band.alias("raise_band")).agg(F.count("*").alias("employee_count"))
    everyone = F.sum("employee_count").over(Window.partitionBy("department"))
    return bands.withColumn("employee_percentage", 100 * F.col("employee_count") / everyone)
