"""Numeric expressions that stay NULL-safe under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(a: Column, b: Column, default=None) -> Column:
    """``a / b``; NULL (or ``default``) when ``b`` is zero or either side is NULL."""
    r = F.try_divide(a, F.when(b != 0, b))
    return r if default is None else F.coalesce(r, F.lit(default))


def log_positive(c: Column) -> Column:
    """Natural log of positive values; NULL for zero, negative or NULL input."""
    return F.when(c > 0, F.log(c))


def rescale(c: Column, power: float) -> Column:
    """``c ** power``; fractional powers of negative values give NULL."""
    if power == 0.5:
        return F.when(c >= 0, F.sqrt(c))
    if power != int(power):
        return F.when(c >= 0, F.pow(c, F.lit(power)))
    return F.pow(c, F.lit(power))
