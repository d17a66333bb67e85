"""Questions about people who left, answered from the historic employee records.

A leaver row is a person's event 1 (their latest slice) when it is closed.
A person whose latest slice was dropped for lack of a peer benchmark has no
event 1 and so is not counted as a leaver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.functions.numbers import round_ratio
from staffline.model import OPEN


def is_leaver() -> Column:
    return (F.col("event_order") == 1) & (F.col("expiry_date") != F.lit(OPEN))


def leavers(records: DataFrame) -> DataFrame:
    """One row per leaver: their latest, closed slice."""
    return records.where(is_leaver())


def churn_count(records: DataFrame) -> DataFrame:
    """How many people have left."""
    return leavers(records).agg(F.count(F.lit(1)).alias("churned_employees"))


def churn_gender_share(records: DataFrame, gender: str = "M") -> DataFrame:
    """Leavers of one gender and their share of all leavers (whole percent); no row if none."""
    agg = leavers(records).agg(
        F.count(F.lit(1)).alias("_all"),
        F.count(F.when(F.col("gender") == F.lit(gender), 1)).alias("churned_employees"),
    )
    return agg.where(F.col("churned_employees") > 0).select(
        F.lit(gender).alias("gender"),
        F.col("churned_employees").cast("bigint").alias("churned_employees"),
        round_ratio(F.col("churned_employees") * 100, F.col("_all")).alias("total_percentage"),
    )


def _top_final(records: DataFrame, column: Column, name: str) -> DataFrame:
    return (
        leavers(records)
        .groupBy(column.alias(name))
        .agg(F.count(F.lit(1)).alias("churn_employees_count"))
        .orderBy(F.col("churn_employees_count").desc(), F.col(name).asc_nulls_last())
        .limit(1)
    )


def churn_top_title(records: DataFrame) -> DataFrame:
    """The most common final title among leavers."""
    return _top_final(records, F.col("title"), "title")


def churn_top_department(records: DataFrame) -> DataFrame:
    """The most common final department among leavers."""
    return _top_final(records, F.col("department"), "department")


def churn_top_year(records: DataFrame) -> DataFrame:
    """The calendar year in which most people left."""
    return _top_final(records, F.year("expiry_date").cast("bigint"), "year")


def churn_average_salary(records: DataFrame) -> DataFrame:
    """Mean final salary of leavers (whole number)."""
    agg = leavers(records).agg(
        F.sum(F.col("salary").cast("decimal(38,0)")).alias("_sum"), F.count(F.lit(1)).alias("_n")
    )
    return agg.select(round_ratio(F.col("_sum"), F.col("_n")).alias("avg_salary"))


def churn_median_tenure(records: DataFrame) -> DataFrame:
    """Median company tenure of leavers, in calendar years up to the as-of day (not the exit)."""
    return leavers(records).agg(
        F.percentile(F.col("company_tenure_years"), 0.5).cast("double").alias("median_company_tenure")
    )


def churn_average_titles(records: DataFrame) -> DataFrame:
    """Mean number of distinct titles in a leaver's records, 1 place.

    The records are read once: per person and title first, which combines a
    person with many records map-side, then per person, each time keeping
    whether one of the rows marks a leaver.
    """
    titles = records.groupBy("employee_id", "title").agg(F.max(is_leaver()).alias("_left"))
    people = titles.groupBy("employee_id").agg(F.count("title").alias("_titles"), F.max("_left").alias("_left"))
    agg = people.where("_left").agg(F.sum("_titles").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    return agg.select(round_ratio(F.col("_sum"), F.col("_n"), 1).alias("avg_title"))


def churn_last_raise(records: DataFrame) -> DataFrame:
    """Unrounded mean raise on leavers' final slice, over leavers whose final slice was a raise."""
    raises = leavers(records).where(F.col("salary_amount_change") > 0)
    return raises.agg(F.avg(F.col("salary_amount_change").cast("double")).alias("avg_pay_increase"))


def _leavers_with_cuts(records: DataFrame, depth: int) -> DataFrame:
    """One row per leaver; ``_cut`` says whether one of their last ``depth`` events is a pay cut."""
    recent = records.where(F.col("event_order") <= depth)
    cut = F.coalesce(F.col("event_name") == "Salary Decrease", F.lit(False))
    people = recent.groupBy("employee_id").agg(F.max(is_leaver()).alias("_left"), F.max(cut).alias("_cut"))
    return people.where("_left")


def churn_recent_pay_cut(records: DataFrame, depth: int = 5) -> DataFrame:
    """Leavers with a pay cut among their last ``depth`` events."""
    return _leavers_with_cuts(records, depth).agg(F.count_if("_cut").alias("churn_pay_decrease_count"))


def churn_pay_cut_share(records: DataFrame, depth: int = 5) -> DataFrame:
    """Share (0 to 1) of leavers with a pay cut among their last ``depth`` events."""
    agg = _leavers_with_cuts(records, depth).agg(F.count(F.lit(1)).alias("_n"), F.count_if("_cut").alias("_cuts"))
    return agg.select(
        F.when(F.col("_n") > 0, F.col("_cuts").cast("double") / F.col("_n")).alias("pay_decrease_share")
    )
