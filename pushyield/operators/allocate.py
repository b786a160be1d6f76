"""Traffic allocation between advertisers in each segment.

share           the cell's RPM over the segment's summed RPM
slope           the cell's daily RPM trend (missing -> configurable default)
score_linear    share * (base + slope) / base
score_quadratic share^2 * (base + slope) / base, favouring high RPM
alloc_by_*      the score over the segment's summed score

A segment is (as_of, market, age_bucket, platform) with NULL a value.  Every
segment-level sum is one window over the same partitioning, so Spark
shuffles the cells once for all of them.  Segments hold at most one cell per
advertiser, so no window partition grows with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pushyield.config import RunConfig
from pushyield.operators.keys import CELL, SEGMENT

ALLOCATION_COLUMNS = ["market", "advertiser", "age_bucket", "platform", "rpm", "share", "slope",
                      "score_linear", "score_quadratic", "alloc_by_slope", "alloc_by_rpm"]


def score(period_with_slope: DataFrame, cfg: RunConfig, missing_slope: float | None = 0.0,
          keep: Sequence[str] = ()) -> DataFrame:
    """Shares, scores and allocations of in-band cells that carry ``slope``.

    Only the configured trend advertisers keep their slope.
    missing_slope  slope used where the cell has no trend or a NULL one; with
                   None such a cell keeps NULL scores and the segment's other
                   cells are normalized without it.
    keep           further columns to carry along.
    """
    seg = Window.partitionBy("as_of", *SEGMENT)
    base = F.lit(float(cfg.base))
    trend = F.when(F.col("advertiser").isin(list(cfg.trend_advertisers)), F.col("slope"))
    slope = trend if missing_slope is None else F.coalesce(trend, F.lit(float(missing_slope)))
    shared = period_with_slope.select("as_of", *CELL, *keep, "rpm", slope.cast("double").alias("slope"),
                                      F.try_divide(F.col("rpm"), F.sum("rpm").over(seg)).alias("share"))
    scored = shared.withColumns({
        "score_linear": F.col("share") * (base + F.col("slope")) / base,
        "score_quadratic": F.col("share") * F.col("share") * (base + F.col("slope")) / base})
    return scored.select(
        "as_of", *ALLOCATION_COLUMNS[:-2], *keep,
        F.try_divide(F.col("score_linear"), F.sum("score_linear").over(seg)).alias("alloc_by_slope"),
        F.try_divide(F.col("score_quadratic"), F.sum("score_quadratic").over(seg)).alias("alloc_by_rpm"))


def slope_share(allocation: DataFrame) -> DataFrame:
    """Each cell's share of its segment's summed slope (may be negative or
    above 1; NULL when the sum is 0)."""
    seg = Window.partitionBy("as_of", *SEGMENT)
    return (allocation.withColumn("slope_sum", F.sum("slope").over(seg))
            .withColumn("slope_share", F.try_divide(F.col("slope"), F.col("slope_sum")))
            .select("as_of", *CELL, "slope", "slope_sum", "slope_share"))


def segment_concentration(allocation: DataFrame) -> DataFrame:
    """Per segment: advertiser count, leading advertiser by alloc_by_rpm
    (ties to the alphabetically first), its allocation, and the sum of
    squared allocations (a Herfindahl index)."""
    order = F.struct(F.col("alloc_by_rpm").isNull(), -F.col("alloc_by_rpm"), F.col("advertiser"))
    return (allocation.groupBy("as_of", *SEGMENT)
            .agg(F.count(F.lit(1)).cast("int").alias("advertisers"),
                 F.min_by("advertiser", order).alias("top_advertiser"),
                 F.min_by("alloc_by_rpm", order).alias("top_alloc"),
                 F.sum(F.col("alloc_by_rpm") * F.col("alloc_by_rpm")).alias("concentration")))
