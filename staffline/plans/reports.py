"""Display reports over the deep dive: a profile card and an event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.functions.text import money, one_decimal_text


def select_people(deep_dive: DataFrame, employee_name: str | None = None, employee_id: int | None = None) -> DataFrame:
    """Optional filter by exact name (namesakes all match) and/or id; default everyone."""
    out = deep_dive
    if employee_name is not None:
        out = out.where(F.col("employee_name") == F.lit(employee_name))
    if employee_id is not None:
        out = out.where(F.col("employee_id") == F.lit(employee_id))
    return out


def employee_profile_card(
    deep_dive: DataFrame, employee_name: str | None = None, employee_id: int | None = None
) -> DataFrame:
    """One display card per person from their latest event (event_order 1)."""
    latest = select_people(deep_dive, employee_name, employee_id).where(F.col("event_order") == 1)
    gender_label = F.when(F.col("gender") == "M", F.lit("MALE ")).otherwise(F.lit("FEMALE "))
    line_2 = F.upper(
        F.concat(
            gender_label,
            F.col("employee_age").cast("string"),
            F.lit(", BIRTHDAY "),
            F.date_format("birth_date", "yyyy-MM-dd"),
        )
    )
    return latest.select(
        "employee_id",
        "employee_name",
        F.upper(F.concat(F.col("title"), F.lit(" - "), F.col("department"))).alias("line_1"),
        line_2.alias("line_2"),
        "title_tenure_years",
        "company_tenure_years",
        money(F.col("salary")).alias("salary"),
        "latest_salary_percentage_change",
        "manager",
        money(F.col("tenure_benchmark_salary")).alias("tenure_benchmark_salary"),
        "tenure_comparison",
        money(F.col("title_benchmark_salary")).alias("title_benchmark_salary"),
        "title_comparison",
        money(F.col("department_benchmark_salary")).alias("department_benchmark_salary"),
        "department_comparison",
        money(F.col("gender_benchmark_salary")).alias("gender_benchmark_salary"),
        "gender_comparison",
    )


def employee_event_feed(
    deep_dive: DataFrame,
    employee_name: str | None = None,
    employee_id: int | None = None,
    title_change_prefix: str = "To: ",
) -> DataFrame:
    """Two display lines for each recent event; a NULL event or part gives NULL lines.

    The title-change second line names the old title with ``title_change_prefix``.
    """
    rows = select_people(deep_dive, employee_name, employee_id)
    event = F.col("event_name")
    pct = one_decimal_text(F.col("salary_percentage_change"))
    new_salary = F.concat(F.lit("New salary: "), money(F.col("salary")))
    line_1 = (
        F.when(event == "Salary Increase", new_salary)
        .when(event == "Salary Decrease", new_salary)
        .when(event == "Dept Transfer", F.concat(F.lit("To: "), F.col("department")))
        .when(event == "Reporting Line Change", F.concat(F.lit("New manager: "), F.col("manager")))
        .when(event == "Title Change", F.concat(F.lit("To: "), F.col("title")))
    )
    change = money(F.col("salary_amount_change"))
    line_2 = (
        F.when(event == "Salary Increase", F.concat(F.lit("Increase: "), change, F.lit(" (+"), pct, F.lit(" %)")))
        .when(event == "Salary Decrease", F.concat(F.lit("Decrease: "), change, F.lit(" ("), pct, F.lit(" %)")))
        .when(event == "Dept Transfer", F.concat(F.lit("From: "), F.col("previous_department")))
        .when(event == "Reporting Line Change", F.concat(F.lit("Previous manager: "), F.col("previous_manager")))
        .when(event == "Title Change", F.concat(F.lit(title_change_prefix), F.col("previous_title")))
    )
    return rows.select(
        "employee_id",
        "event_order",
        "event_name",
        line_1.alias("line_1"),
        line_2.alias("line_2"),
        F.col("effective_date").alias("event_date"),
    )
