"""From the recommended split to traffic: delivery quotas, and how sure the RPM behind the split is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pushyield.config import AsOfRange, RunConfig
from pushyield.functions.markets import market_of
from pushyield.functions.ratios import in_band, rpm
from pushyield.operators.cells import REVENUE_TYPE, known_advertiser
from pushyield.operators.keys import CELL, SEGMENT
from pushyield.operators.rollups import KEYS, spread_over_runs

#: Standard errors below this part of the RPM are rounding, not variation.
ROUNDING = 1e-12


def send_quotas(allocation: DataFrame, cfg: RunConfig) -> DataFrame:
    """Whole-number quotas per cell for one day (allocation rows that carry ``receives``).

    A segment's usual daily volume is dealt by the recommended split: each cell
    gets its part rounded down, and the units left go one each to the largest
    cut-off fractions, ties to the alphabetically first advertiser.  So quotas
    sum to the volume, and none is a whole unit off its exact part.
    """
    seg = Window.partitionBy("as_of", *SEGMENT)
    volume = F.floor(F.sum("receives").over(seg) / F.lit(cfg.days))
    parts = allocation.withColumn("volume", volume).withColumn("exact", F.col("alloc_by_rpm") * F.col("volume"))
    parts = parts.withColumn("whole", F.floor("exact"))
    place = F.row_number().over(seg.orderBy((F.col("whole") - F.col("exact")).asc(), "advertiser"))
    left = F.col("volume") - F.sum("whole").over(seg)
    current = F.col("receives") / F.lit(float(cfg.days))
    return (parts.withColumn("quota", F.col("whole") + (place <= left).cast("long"))
            .select("as_of", *CELL, "alloc_by_rpm", "quota", current.alias("current_receives"),
                    (F.col("quota") - current).alias("shift"),
                    (F.col("quota") * F.col("rpm") / F.lit(float(cfg.per))).alias("expected_revenue")))


def rpm_uncertainty(days: DataFrame, runs: AsOfRange, cfg: RunConfig) -> DataFrame:
    """Standard error of each in-band cell's window RPM, and its distance to the segment's leader.

    The error comes from leaving out one day at a time (the delete-one
    jackknife): every day's own sums are taken from the window's totals, so the
    facts are read once.  A day without rows leaves the totals as they are.  A
    window holds at most ``cfg.days`` days, which bounds every list here.
    """
    day_sums = F.collect_list(F.struct("day", "revenue", "receives"))
    groups = (spread_over_runs(days, "day", runs, cfg.days).groupBy("as_of", *KEYS)
              .agg(day_sums.alias("parts"), F.sum("receives").alias("total"), F.sum("delivery_rows").alias("rows")))
    counted = (F.col("rows") > 0) & (F.col("total") > F.lit(cfg.min_receives))
    cell_days = (groups.select("as_of", market_of("country", cfg).alias("market"), *CELL[1:], counted.alias("counted"), F.explode("parts").alias("part"))
                 .where(known_advertiser(cfg)).groupBy("as_of", *CELL, F.col("part.day").alias("day"))
                 .agg(F.coalesce(F.sum("part.revenue"), F.lit(0)).cast(REVENUE_TYPE).alias("revenue"),
                      F.sum(F.when(F.col("counted"), F.col("part.receives")).otherwise(F.lit(0))).alias("receives")))
    cells = (cell_days.groupBy("as_of", *CELL)
             .agg(F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"), F.sum("receives").alias("receives"),
                  F.collect_list(F.struct("revenue", "receives")).alias("parts"))
             .withColumn("rpm", rpm("revenue", "receives", cfg.per)).where(in_band("rpm", cfg.rpm_lo, cfg.rpm_hi)))

    without = F.transform("parts", lambda p: F.when(
        F.col("receives") > p["receives"],
        rpm(F.col("revenue") - p["revenue"], F.col("receives") - p["receives"], cfg.per)))
    # deviations from the window's own RPM keep rounding small
    off = F.transform(without, lambda value: value - F.col("rpm"))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    mean = total(F.col("off")) / F.lit(float(cfg.days))
    squares = total(F.transform("off", lambda x: x * x)) - F.lit(float(cfg.days)) * mean * mean
    error = F.sqrt(F.lit((cfg.days - 1) / cfg.days) * F.greatest(squares, F.lit(0.0)))
    judged = cells.withColumn("off", off).withColumn("std_error", F.when(squares.isNotNull(), error)).withColumn(
        "std_error", F.when(F.col("std_error") < F.col("rpm") * ROUNDING, F.lit(0.0)).otherwise(F.col("std_error")))

    seg = Window.partitionBy("as_of", *SEGMENT)
    leader = F.min(F.struct((-F.col("rpm")).alias("order"), "advertiser", "std_error")).over(seg)
    led = judged.withColumn("leader", leader)
    spread = F.sqrt(F.col("std_error") * F.col("std_error") + F.col("leader.std_error") * F.col("leader.std_error"))
    z = F.when(F.col("advertiser") != F.col("leader.advertiser"), F.try_divide(-F.col("leader.order") - F.col("rpm"), spread))
    return led.select("as_of", *CELL, "rpm", "std_error", F.col("leader.advertiser").alias("leader"), z.alias("z_to_leader"))
