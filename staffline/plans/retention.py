"""How long each year's hires stay."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.functions.dates import shift_years
from staffline.model import DEFAULT_AS_OF, HrTables


def hire_cohort_retention(hr: HrTables, as_of: datetime.date = DEFAULT_AS_OF) -> DataFrame:
    """Share of each year's hires still employed after one, two and more years.

    A person counts as employed until the last end of their department periods, breaks included;
    people who never had one are left out.  Anniversaries of 29 February fall on 28 February where
    the year has no leap day.  Only anniversaries that the whole cohort has reached before ``as_of``
    appear.  People are first counted by hire year and full years served, so the survival counts add
    up a few hundred rows.  Columns: ``hire_year, service_years, cohort_size, stayed_count, retention``.
    """
    last_day = hr.department_employee.groupBy("employee_id").agg(F.max("to_date").alias("last_day"))
    hired = hr.employee.select(F.col("id").alias("employee_id"), "hire_date").distinct()
    years = F.year("last_day") - F.year("hire_date")
    # the last anniversary counts only if the person was still there on it
    served = years - F.when(shift_years(F.col("hire_date"), years) < F.col("last_day"), 0).otherwise(1)
    reached = F.lit(as_of.year - 1) - F.col("hire_year")
    cohorts = (
        hired.join(last_day, "employee_id")
        .select(F.year("hire_date").alias("hire_year"), served.alias("served"))
        .groupBy("hire_year", F.least("served", reached).alias("served"))
        .agg(F.count("*").alias("people"))
    )
    by_year = cohorts.where(reached > 0).withColumn("service_years", F.explode(F.sequence(F.lit(1), reached)))
    stayed = F.when(F.col("served") >= F.col("service_years"), F.col("people")).otherwise(0)
    counts = by_year.groupBy("hire_year", "service_years").agg(
        F.sum("people").alias("cohort_size"), F.sum(stayed).alias("stayed_count")
    )
    return counts.select(
        F.col("hire_year").cast("bigint").alias("hire_year"),
        F.col("service_years").cast("bigint").alias("service_years"),
        "cohort_size",
        "stayed_count",
        (F.col("stayed_count") / F.col("cohort_size")).alias("retention"),
    )
