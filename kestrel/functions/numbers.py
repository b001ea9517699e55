"""Numeric column functions: unit conversion, rounding and scores.

Means that must be rounded exactly are computed from integer sums and counts
(the partial aggregates Spark combines map-side), so that a tie such as
2.675 is decided on the exact value rather than on its binary approximation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kestrel.functions.util import as_col


def tenths_c_to_f(c) -> Column:
    """Tenths of a degree Celsius to degrees Fahrenheit, as
    ``c * 0.1 * 1.8 + 32`` evaluated in that order in double precision."""
    return as_col(c).cast("double") * F.lit(0.1) * F.lit(1.8) + F.lit(32.0)


def round_value(c, scale: int = 2, half_even: bool = False) -> Column:
    """Round half-up (``round``) or half-to-even (``bround``)."""
    return F.bround(as_col(c), scale) if half_even else F.round(as_col(c), scale)


def _floor_div(a: Column, b: Column) -> Column:
    """Exact integer division of non-negative decimals: the remainder is
    taken off first, so the decimal quotient is a whole number."""
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def ratio_half_up(num, den, scale: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` decimals, exactly.

    ``num`` and ``den`` are integers (a sum and a count); the quotient is
    decided in integer arithmetic and only the rounded result becomes a double.
    """
    n, d = as_col(num).cast("decimal(38,0)"), as_col(den).cast("decimal(38,0)")
    factor = 10 ** scale
    mag = _floor_div(F.abs(n) * F.lit(2 * factor) + d, d * F.lit(2))
    q = F.when(n < 0, -mag).otherwise(mag)
    return F.when(d > 0, q.cast("double") / F.lit(float(factor)))


def ratio_half_even(num, den, scale: int = 0) -> Column:
    """``num / den`` rounded to ``scale`` decimals with halves going to the
    even neighbour, exactly, for a non-negative ``num`` and positive ``den``."""
    factor = 10 ** scale
    n = as_col(num).cast("decimal(38,0)") * F.lit(factor)
    d = as_col(den).cast("decimal(38,0)")
    q = _floor_div(n, d)
    r = F.pmod(n, d)
    up = (r * 2 > d) | ((r * 2 == d) & (F.pmod(q, F.lit(2)) == 1))
    return F.when(d > 0, (q + F.when(up, 1).otherwise(0)).cast("double") / F.lit(float(factor)))


def cosine_score(xy, xx, yy) -> Column:
    """``xy / (sqrt(xx) * sqrt(yy))``, or 0 when the denominator is zero or
    null (no co-rating with both values present)."""
    den = F.sqrt(as_col(xx).cast("double")) * F.sqrt(as_col(yy).cast("double"))
    return F.when(den.isNotNull() & (den != 0), as_col(xy).cast("double") / den).otherwise(F.lit(0.0))


def to_money(c, scale: int = 2) -> Column:
    """A double amount as a decimal with ``scale`` places, rounded half-up."""
    return as_col(c).cast(f"decimal(18,{scale})")
