"""Key lists and null-safe merges shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL = ["market", "advertiser", "age_bucket", "platform"]
SEGMENT = ["market", "age_bucket", "platform"]


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` where NULL equals NULL; the output keeps the left
    key columns and every non-key column of the right side."""
    renamed = right.select(*[F.col(k).alias("_r_" + k) for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed["_r_" + k])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*["_r_" + k for k in keys])


def share_within(df: DataFrame, value: str, group_cols: Sequence[str], share_col: str = "share") -> DataFrame:
    """``value`` over its group's total, NULL when the total is 0 or NULL.

    Totals are aggregated separately and joined back on the group keys
    (NULL keys matching) instead of a window: a window sends every row of a
    group to one task, while the totals table is small, so adaptive
    execution broadcasts it by its measured size and the rows stay put."""
    totals = df.groupBy(*group_cols).agg(F.sum(value).alias("_total"))
    joined = null_safe_join(df, totals, list(group_cols))
    return (joined.withColumn(share_col, F.try_divide(F.col(value).cast("double"), F.col("_total").cast("double")))
            .drop("_total"))
