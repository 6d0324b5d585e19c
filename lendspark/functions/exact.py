"""Exact comparison keys for ratios of whole numbers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"
_SCALE = 10**24


def fraction_key(num: Column, den: Column) -> Column:
    """``floor(num / den × 10^24)``: sorts non-negative fractions exactly.

    Equal fractions get equal keys and, for denominators up to 10^12 (and
    numerators up to 10^13), unequal fractions get unequal keys, so ranking on
    it compares rates exactly rather than as rounded doubles.
    """
    a = num.cast(_WIDE) * F.lit(Decimal(_SCALE)).cast(_WIDE)
    b = den.cast(_WIDE)
    return F.when(b != 0, ((a - a % b) / b).cast(_WIDE))
