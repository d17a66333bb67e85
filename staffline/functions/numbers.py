"""Exact rounding of ratios.

Means, shares and percentages in this library are ratios of whole numbers
(sums and counts).  Dividing in floating point or in Spark's decimal type can
round twice (decimal division keeps only a fixed number of places), which moves
results sitting next to a .5 boundary.  These helpers round the exact ratio with
integer arithmetic on ``decimal(38,0)`` values instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"


def _whole(c: Column | int) -> Column:
    return (c if isinstance(c, Column) else F.lit(c)).cast(_WHOLE)


def _long(c: Column | int) -> Column:
    return (c if isinstance(c, Column) else F.lit(c)).cast("bigint")


def _nearest(doubled: Column, half: Column, twice_den: Column, negative: Column, half_even: bool) -> Column:
    """``doubled / twice_den`` after moving ``half`` a unit away from zero, cut to a whole number.

    One division rounds, and few parts repeat: Java leaves very long methods uncompiled, and these
    expressions stand in the same method several times.
    """
    q = F.call_function("div", doubled + half, twice_den)
    if not half_even:
        return q
    tie = (doubled + half) % twice_den == 0
    return F.when(tie & (q % 2 != 0), q - F.when(negative, -1).otherwise(1)).otherwise(q)


def _round_long(num: Column, den: Column, places: int, half_even: bool) -> Column:
    """Exact rounding in 64-bit integers; NULL when any step would overflow."""
    negative = (num < 0) != (den < 0)
    # both at most a quarter of the range, so that their sum and doubles fit
    quarter = 1 << 61
    fits = lambda x: F.when(x.between(-quarter, quarter), x)
    doubled = fits(F.try_multiply(num, _long(2 * 10**places)))
    den = fits(den)
    return _nearest(doubled, F.when(negative, -den).otherwise(den), den * 2, negative, half_even)


def _round_decimal(num: Column, den: Column, places: int, half_even: bool) -> Column:
    """Exact rounding in 38-digit whole decimals."""
    n, d = _whole(num), _whole(den)
    negative = (n < 0) != (d < 0)
    return _nearest(n * _whole(2 * 10**places), F.when(negative, -d).otherwise(d), d * _whole(2), negative, half_even)


def round_ratio(
    num: Column,
    den: Column,
    places: int = 0,
    half_even: bool = False,
    fast: tuple[Column, Column] | None = None,
) -> Column:
    """``num / den`` rounded at ``places`` decimals, exactly.

    Ties go away from zero, or to the even neighbour with ``half_even``.  The
    result is a bigint for ``places == 0`` and a double otherwise.  NULL when
    either input is NULL or ``den`` is 0.

    ``fast`` optionally gives the same numerator and denominator as bigint
    expressions built with overflow-checked arithmetic (``try_add``,
    ``try_multiply``, ...), which are NULL where 64 bits do not suffice.  Rows
    are then rounded in 64-bit integers and only fall back to the slower
    38-digit decimal path where a step would overflow.
    """
    value = F.when(_whole(den) != 0, _round_decimal(num, den, places, half_even))
    if fast is not None:
        # As a function over one element, the decimal path stays out of the compiled method of a row,
        # which it would make too long for Java to optimise; it runs only where 64 bits gave NULL.
        exact = F.transform(F.array(F.lit(0)), lambda _: value)[0]
        value = F.coalesce(F.when(fast[1] != 0, _round_long(*fast, places, half_even)), exact)
    return value.cast("bigint") if places == 0 else value.cast("double") / float(10**places)


def change_ratio(new: Column, old: Column, factor: int, places: int) -> Column:
    """``factor * (new - old) / old`` rounded half away from zero, with the 64-bit fast path."""
    fast_num = F.try_multiply(F.try_subtract(_long(new), _long(old)), _long(factor))
    exact_num = (_whole(new) - _whole(old)) * _whole(factor)
    return round_ratio(exact_num, old, places, fast=(fast_num, _long(old)))


def percent_change(new: Column, old: Column, places: int = 2) -> Column:
    """``100 * (new - old) / old`` rounded half away from zero; NULL when ``old`` is NULL or 0."""
    return change_ratio(new, old, 100, places)


def exact_sqrt_rounded(num: Column, den: Column) -> Column:
    """``sqrt(num / den)`` rounded half up to a whole number, exactly.

    ``num`` and ``den`` are non-negative whole numbers.  A floating-point square
    root gives a first guess ``k``; comparing ``(2k ± 1)^2 * den`` with
    ``4 * num`` in integer arithmetic corrects it when the true root sits on or
    next to a .5 boundary.
    """
    n = _whole(num)
    d = _whole(den)
    guess = F.floor(F.sqrt(n.cast("double") / d.cast("double")) + 0.5).cast(_WHOLE)
    four_n = n * _whole(4)
    upper = (guess * _whole(2) + _whole(1)) * (guess * _whole(2) + _whole(1)) * d
    lower = (guess * _whole(2) - _whole(1)) * (guess * _whole(2) - _whole(1)) * d
    fixed = (
        F.when(upper <= four_n, guess + _whole(1))
        .when((guess > 0) & (lower > four_n), guess - _whole(1))
        .otherwise(guess)
    )
    return F.when(d > 0, fixed.cast("bigint"))
