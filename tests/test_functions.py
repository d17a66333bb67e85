"""Column expressions: exact rounding, calendar arithmetic and text formats."""

import datetime
import re

from pyspark.sql import functions as F

from staffline.functions import (
    exact_sqrt_rounded,
    money,
    month_field,
    one_decimal_text,
    percent_change,
    round_ratio,
    shift_years,
    whole_months,
)


def _one(spark, expr):
    return spark.range(1).select(expr.alias("x")).first()["x"]


def test_round_ratio_half_up_and_half_even(spark):
    assert _one(spark, round_ratio(F.lit(5), F.lit(2))) == 3
    assert _one(spark, round_ratio(F.lit(-5), F.lit(2))) == -3
    assert _one(spark, round_ratio(F.lit(5), F.lit(2), half_even=True)) == 2
    assert _one(spark, round_ratio(F.lit(7), F.lit(2), half_even=True)) == 4
    assert _one(spark, round_ratio(F.lit(1), F.lit(3), 2)) == 0.33
    assert _one(spark, round_ratio(F.lit(2), F.lit(3), 2)) == 0.67
    assert _one(spark, round_ratio(F.lit(1), F.lit(0))) is None
    assert _one(spark, round_ratio(F.lit(None).cast("bigint"), F.lit(3))) is None


def test_round_ratio_does_not_round_twice(spark):
    # 4999999 / 10000000 is just below one half; decimal division with 6 places would give 0.500000.
    assert _one(spark, round_ratio(F.lit(4999999), F.lit(10000000))) == 0
    assert _one(spark, round_ratio(F.lit(5000000), F.lit(10000000))) == 1


def test_percent_change_ties_and_missing_base(spark):
    assert _one(spark, percent_change(F.lit(20201), F.lit(20000))) == 1.01
    assert _one(spark, percent_change(F.lit(43681), F.lit(43930))) == -0.57
    assert _one(spark, percent_change(F.lit(100), F.lit(0))) is None
    assert _one(spark, percent_change(F.lit(100), F.lit(None).cast("bigint"))) is None


def test_exact_sqrt_rounded_on_half_boundary(spark):
    # sqrt(1/4) is exactly one half: rounds up.
    assert _one(spark, exact_sqrt_rounded(F.lit(1), F.lit(4))) == 1
    assert _one(spark, exact_sqrt_rounded(F.lit(9), F.lit(4))) == 2
    assert _one(spark, exact_sqrt_rounded(F.lit(8), F.lit(4))) == 1
    assert _one(spark, exact_sqrt_rounded(F.lit(0), F.lit(4))) == 0
    assert _one(spark, exact_sqrt_rounded(F.lit(5), F.lit(0))) is None


def test_calendar_months(spark):
    d = datetime.date
    assert _one(spark, whole_months(F.lit(d(2021, 1, 31)), d(2021, 2, 28))) == 0
    assert _one(spark, whole_months(F.lit(d(2020, 1, 31)), d(2020, 2, 29))) == 0
    assert _one(spark, whole_months(F.lit(d(2020, 1, 15)), d(2020, 3, 15))) == 2
    assert _one(spark, month_field(F.lit(d(2020, 5, 12)), d(2021, 9, 25))) == 4
    assert _one(spark, month_field(F.lit(d(2014, 9, 12)), d(2021, 9, 25))) == 0


def test_shift_years_keeps_calendar_day(spark):
    d = datetime.date
    assert _one(spark, shift_years(F.lit(d(1996, 2, 29)), 18)) == d(2014, 2, 28)
    assert _one(spark, shift_years(F.lit(d(1996, 2, 28)), 18)) == d(2014, 2, 28)
    assert _one(spark, shift_years(F.lit(d(1989, 9, 12)), 18)) == d(2007, 9, 12)


def test_money_and_one_decimal(spark):
    assert _one(spark, money(F.lit(47373))) == "$47,373"
    assert _one(spark, money(F.lit(-249))) == "$-249"
    assert _one(spark, money(F.lit(1234567))) == "$1,234,567"
    assert _one(spark, one_decimal_text(F.lit(0.70))) == "0.7"
    assert _one(spark, one_decimal_text(F.lit(-0.57))) == "-0.6"
    assert _one(spark, one_decimal_text(F.lit(7.0))) == "7.0"
    assert _one(spark, one_decimal_text(F.lit(0.15))) == "0.2"


def test_round_ratio_fast_path_falls_back_on_overflow(spark):
    from decimal import Decimal

    big = 9 * 10**18
    exact_num = F.lit(Decimal(big)).cast("decimal(38,0)") * 10
    fast_num = F.try_multiply(F.lit(big).cast("bigint"), F.lit(10).cast("bigint"))
    den = F.lit(100).cast("bigint")
    assert _one(spark, round_ratio(exact_num, den, fast=(fast_num, den))) == 9 * 10**17
    small = F.lit(7).cast("bigint")
    assert _one(spark, round_ratio(small, F.lit(2), fast=(small, F.lit(2).cast("bigint")))) == 4
    assert _one(spark, round_ratio(-small, F.lit(2), fast=(-small, F.lit(2).cast("bigint")))) == -4


def test_rounding_compiles_to_short_methods(spark):
    # Java leaves methods of over 8,000 bytes uncompiled, which made these about 20 times slower.
    salary = F.col("id") + 30000
    changes = [percent_change(salary, salary + i).alias(f"c{i}") for i in range(1, 5)]
    rows = spark.range(10).select(*changes)
    modes = spark._jvm.org.apache.spark.sql.execution.ExplainMode
    code = rows._jdf.queryExecution().explainString(modes.fromString("codegen"))
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000
