"""Normal form of the dirty text dimensions.

Feeds spell the same value many ways (``us``, ``US ``, ``NETB``, ``mobile ``).
Comparison in the legacy database ignored trailing blanks and case, so the
library normalizes once on input: right-trim everything, upper-case country
codes, lower-case platform, category and offer type, and give every known
advertiser or network its configured spelling.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rtrim(c: str | Column) -> Column:
    return F.rtrim(col(c))


def upper_code(c: str | Column) -> Column:
    """Country codes: right-trimmed and upper-cased."""
    return F.upper(F.rtrim(col(c)))


def lower_text(c: str | Column) -> Column:
    """Platform, category, offer type: right-trimmed and lower-cased."""
    return F.lower(F.rtrim(col(c)))


def fold(c: str | Column) -> Column:
    """Case- and trailing-blank-insensitive comparison key."""
    return F.lower(F.rtrim(col(c)))


def canonical_name(c: str | Column, names: Iterable[str]) -> Column:
    """Give a configured name its canonical spelling; other values only lose
    trailing blanks.  NULL stays NULL."""
    key = fold(c)
    expr = None
    for name in names:
        cond = key == F.lit(name.lower())
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    trimmed = rtrim(c)
    return trimmed if expr is None else expr.otherwise(trimmed)
