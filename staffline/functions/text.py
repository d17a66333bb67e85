"""Text expressions for names and display lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: Column, last: Column) -> Column:
    """First and last name joined by one space; a NULL part is left out with its space."""
    return F.concat_ws(" ", first, last)


def money(amount: Column) -> Column:
    """Whole dollars as text: ``$47,373``, ``$-249``; NULL stays NULL."""
    return F.concat(F.lit("$"), F.format_number(amount, 0))


def one_decimal_text(value: Column) -> Column:
    """A number rounded half away from zero to one place, written with exactly one decimal."""
    return F.round(value, 1).cast("decimal(38,1)").cast("string")
