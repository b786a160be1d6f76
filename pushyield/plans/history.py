"""Backfill of the allocation over a range of run dates, and its backtest.

``backfill_history`` writes one partition per run date of a history table.
Run dates are computed in chunks; each chunk is a single plan in which every
fact row is read once and daily rollups are spread over the chunk's run
dates (see ``AllocationPlan``).  A progress log records committed run dates,
so a stopped backfill resumes at the first run date not yet written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pushyield.config import AsOfRange, RunConfig
from pushyield.functions.markets import market_of
from pushyield.functions.ratios import rpm
from pushyield.operators.cells import known_advertiser
from pushyield.operators.keys import CELL, SEGMENT, null_safe_join
from pushyield.plans.allocation_plan import AllocationPlan
from pushyield.plans.progress import done_dates, mark_dates
from pushyield.sources.tables import Tables

HISTORY_COLUMNS = ["as_of", "market", "advertiser", "age_bucket", "platform", "rpm", "share", "slope",
                   "alloc_by_slope", "alloc_by_rpm"]


def _contiguous_chunks(dates: list[dt.date], chunk_days: int) -> list[tuple[dt.date, dt.date]]:
    chunks: list[tuple[dt.date, dt.date]] = []
    for d in sorted(dates):
        if chunks and (d - chunks[-1][1]).days == 1 and (d - chunks[-1][0]).days < chunk_days:
            chunks[-1] = (chunks[-1][0], d)
        else:
            chunks.append((d, d))
    return chunks


def backfill_history(spark: SparkSession, tables: Tables, cfg: RunConfig, first: dt.date, last: dt.date,
                     table_path: str, chunk_days: int = 31) -> None:
    """Write the allocation of every run date in first..last as its own
    ``as_of`` partition of ``table_path``, skipping committed dates.

    Each daily rollup row is copied to at most ``cfg.days`` run dates however
    long a chunk is, so ``chunk_days`` only sets how much work a restart can
    lose; each chunk costs one scan of the facts."""
    log_path = table_path.rstrip("/") + "_progress"
    done = done_dates(spark, log_path)
    todo = [d for d in AsOfRange(first, last).dates() if d not in done]
    base = AllocationPlan(tables, cfg, AsOfRange.single(first))
    for lo, hi in _contiguous_chunks(todo, chunk_days):
        plan = base.for_runs(AsOfRange(lo, hi))
        (plan.allocation.select(*HISTORY_COLUMNS).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("as_of").parquet(table_path))
        mark_dates(spark, log_path, lo, hi)


def read_history(spark: SparkSession, table_path: str, first: dt.date, last: dt.date) -> DataFrame:
    df = spark.read.parquet(table_path)
    return df.where(F.col("as_of").between(F.lit(first), F.lit(last))).select(*HISTORY_COLUMNS)


def realized_cells(days: DataFrame, cfg: RunConfig, first: dt.date, last: dt.date) -> DataFrame:
    """Revenue and receives of each day and cell, from the day groups of
    first..last, with no floor and no band."""
    return (days.where(F.col("day").between(first, last))
            .groupBy("day", market_of("country", cfg).alias("market"), "advertiser", "age_bucket", "platform")
            .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,4)").alias("revenue"), F.sum("receives").alias("receives")))


def backtest(allocations: DataFrame, realized: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per run date and segment: the RPM the recommended split would have
    earned on the run date itself versus the RPM the actual mix earned."""
    day = realized.withColumnRenamed("day", "as_of")
    joined = null_safe_join(allocations.select("as_of", *CELL, "alloc_by_rpm"), day, ["as_of", *CELL])
    cell_rpm = F.coalesce(rpm("revenue", "receives", cfg.per, zero_default=False), F.lit(0.0))
    seg = (joined.groupBy("as_of", *SEGMENT)
           .agg(F.sum(F.col("alloc_by_rpm") * cell_rpm).alias("recommended_rpm"),
                F.sum("revenue").alias("_rev"), F.sum("receives").alias("_rec")))
    actual = rpm("_rev", "_rec", cfg.per, zero_default=False)
    return (seg.withColumn("actual_rpm", actual)
            .withColumn("lift", F.try_divide(F.col("recommended_rpm"), F.col("actual_rpm")) - F.lit(1.0))
            .select("as_of", *SEGMENT, "recommended_rpm", "actual_rpm", "lift"))


def adherence(allocations: DataFrame, realized: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per run date and cell: the recommended part of the segment's traffic beside the actual one.

    ``overlap`` sums the smaller of the two over the segment: 1 if the split was
    followed exactly, 0 if not at all.  Segments without a recommendation are
    left out.  A segment holds one row per advertiser, so windows stay small.
    """
    advised = allocations.select("as_of", *CELL, F.coalesce("alloc_by_rpm", F.lit(0.0)).alias("recommended_share"),
                                 F.lit(0).cast("long").alias("receives"), F.lit(True).alias("advised"))
    served = realized.where(known_advertiser(cfg) & (F.col("receives") > 0)).select(
        F.col("day").alias("as_of"), *CELL, F.lit(0.0).alias("recommended_share"), "receives", F.lit(False).alias("advised"))
    seg = Window.partitionBy("as_of", *SEGMENT)
    cells = (advised.unionByName(served).groupBy("as_of", *CELL)
             .agg(F.sum("recommended_share").alias("recommended_share"), F.sum("receives").cast("long").alias("receives"), F.max("advised").alias("advised"))
             .withColumn("advised", F.max("advised").over(seg)).where("advised")
             .withColumn("actual_share", F.try_divide(F.col("receives").cast("double"), F.sum("receives").over(seg).cast("double"))))
    common = F.when(F.col("actual_share").isNotNull(), F.least("recommended_share", "actual_share"))
    return cells.select("as_of", *CELL, "recommended_share", "receives", "actual_share",
                        (F.col("actual_share") - F.col("recommended_share")).alias("gap"), F.sum(common).over(seg).alias("overlap"))
