"""Exact half-up rounding of ratios.

Rates, shares and scores in this library are ratios of whole numbers rounded
to two decimals.  Rounding a floating-point quotient misplaces values that sit
on a half (23/40 is 0.575 exactly, but not as a double), and a decimal quotient
is itself rounded at some scale, which can push a value across a half.  These
helpers instead round the exact rational ``num / den`` with integer arithmetic
only, half away from zero, so the result is the same on every engine.

All arithmetic runs on ``decimal(38,0)`` so that no product overflows
silently; with ANSI mode on, a value beyond 38 digits raises instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _col(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def half_up_units(num, den, scale: int = 2) -> Column:
    """``num / den`` rounded half away from zero, in units of ``10**-scale``.

    Returns an integral ``decimal(38,0)``; NULL when ``den`` is 0 or either side is NULL.
    """
    n = _col(num).cast(_WIDE)
    d = _col(den).cast(_WIDE)
    factor = F.lit(2 * 10**scale).cast(_WIDE)
    a = F.abs(n) * factor + F.abs(d)
    b = F.abs(d) * F.lit(2).cast(_WIDE)
    # a and b are non-negative, so (a - a % b) / b is floor(a / b), and exact.
    units = ((a - a % b) / b).cast(_WIDE)
    negative = (n < 0) != (d < 0)
    signed = F.when(negative & (n != 0), -units).otherwise(units)
    return F.when(d != 0, signed)


def half_up_ratio(num, den, scale: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` decimals, as a double."""
    return (half_up_units(num, den, scale).cast("double") / F.lit(float(10**scale))).alias(
        "ratio"
    )


def rate_pct(part, whole, scale: int = 2) -> Column:
    """``100 × part ÷ whole`` rounded half up; NULL when ``whole`` is 0."""
    return half_up_ratio(_col(part).cast(_WIDE) * F.lit(100).cast(_WIDE), whole, scale)


def round_decimal(x, scale: int = 2) -> Column:
    """Round an exact decimal value half up and return it as a double."""
    return F.round(_col(x), scale).cast("double")
