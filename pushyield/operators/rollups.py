"""First aggregations of the facts and their spread over run dates.

Both legacy queries sum revenue per day, reported country, advertiser, age
bucket and platform, and deliveries per country, advertiser, age bucket and
platform (per window or per business day), then drop delivery groups at or
below a volume floor.  The floor is applied at the *reported-country* grain,
before countries merge into markets, and it never removes revenue.

Daily rollups do not depend on the run date, so several run dates share one
scan: ``spread_over_runs`` copies each daily row to every run whose window
holds its day, and a second aggregation forms the per-run window sums.  Only
rollup rows are copied, never raw facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushyield.config import AsOfRange, RunConfig

KEYS = ["country", "advertiser", "age_bucket", "platform"]


def revenue_daily_rollup(prepared_revenue: DataFrame) -> DataFrame:
    """Revenue per (date, country, advertiser, age_bucket, platform);
    NULL keys are groups; revenue NULL when every input is NULL."""
    return (prepared_revenue.groupBy("date", *KEYS)
            .agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("rows")))


def delivery_daily_rollup(prepared_delivery: DataFrame) -> DataFrame:
    """Receives and clicks per (business_date, country, advertiser,
    age_bucket, platform); NULL measures add nothing."""
    return (prepared_delivery.groupBy("business_date", *KEYS)
            .agg(F.coalesce(F.sum("receives"), F.lit(0)).cast("long").alias("receives"),
                 F.coalesce(F.sum("clicks"), F.lit(0)).cast("long").alias("clicks")))


def passes_floor(receives: str, cfg: RunConfig):
    return F.col(receives) > F.lit(cfg.min_receives)


def spread_over_runs(daily: DataFrame, day_col: str, runs: AsOfRange, days: int) -> DataFrame:
    """Add ``as_of`` and copy each row to every run date whose window
    (as_of - days .. as_of - 1) holds its day; rows outside every window, or
    without a day, are dropped.  The run dates are generated per row and only the generated
    column is filtered, so no predicate is pushed below a shared aggregate
    and plans that spread the same rollup keep one common subplan."""
    d = F.col(day_col)
    start = F.greatest(F.date_add(d, 1), F.lit(runs.first))
    stop = F.least(F.date_add(d, days), F.lit(runs.last))
    wanted = lambda x: x <= stop
    if runs.step > 1:
        wanted = lambda x: (x <= stop) & (F.datediff(x, F.lit(runs.first)) % runs.step == 0)
    run_dates = F.when(d.isNotNull(), F.filter(F.sequence(start, F.greatest(start, stop)), wanted))
    return daily.withColumn("as_of", F.explode_outer(run_dates)).where(F.col("as_of").isNotNull())


def delivery_period_rollup(delivery_daily: DataFrame, runs: AsOfRange, cfg: RunConfig) -> DataFrame:
    """Window receives and clicks per (as_of, country, advertiser,
    age_bucket, platform), flagged by the volume floor."""
    spread = spread_over_runs(delivery_daily, "business_date", runs, cfg.days)
    return (spread.groupBy("as_of", *KEYS)
            .agg(F.sum("receives").cast("long").alias("receives"), F.sum("clicks").cast("long").alias("clicks"))
            .withColumn("passes_floor", passes_floor("receives", cfg)))
