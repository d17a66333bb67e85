"""Column expressions shared by the operators and plans.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from staffline.functions.dates import (
    calendar_year_diff,
    days_between,
    month_field,
    shift_years,
    whole_months,
)
from staffline.functions.numbers import (
    exact_sqrt_rounded,
    percent_change,
    round_ratio,
)
from staffline.functions.text import full_name, money, one_decimal_text

__all__ = [
    "calendar_year_diff",
    "days_between",
    "exact_sqrt_rounded",
    "full_name",
    "money",
    "month_field",
    "one_decimal_text",
    "percent_change",
    "round_ratio",
    "shift_years",
    "whole_months",
]
