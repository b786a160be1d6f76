"""Ratio and share expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def c_(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def rpm(revenue: str | Column, receives: str | Column, per: int = 1000, zero_default: bool = True) -> Column:
    """Revenue per ``per`` receives as a double.  A ratio of sums, never a
    mean of ratios.  Zero receives give 0 (or NULL with zero_default=False)."""
    ratio = F.try_divide(F.lit(float(per)) * c_(revenue).cast("double"), c_(receives).cast("double"))
    return F.coalesce(ratio, F.lit(0.0)) if zero_default else ratio


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double, NULL when den is 0 or NULL."""
    return F.try_divide(c_(num).cast("double"), c_(den).cast("double"))


def in_band(value: str | Column, lo: float | None, hi: float | None) -> Column:
    """lo < value < hi, both exclusive; a None bound is open."""
    v = c_(value)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (v > F.lit(lo))
    if hi is not None:
        cond = cond & (v < F.lit(hi))
    return cond
