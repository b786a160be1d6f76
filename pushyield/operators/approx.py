"""Approximate statistics: mergeable sketches instead of exact sorts.

Quantiles use ``percentile_approx`` (a Greenwald-Khanna summary merged across
partitions; rank error at most n / accuracy) and distinct counts use
HyperLogLog++ (``approx_count_distinct``).  Both are partial aggregates, so a
group as large as a third of the table is summarized on every executor before
anything is shuffled.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushyield.config import RunConfig
from pushyield.functions.markets import market_of
from pushyield.functions.text import lower_text, upper_code
from pushyield.operators.cells import known_advertiser
from pushyield.operators.prepare import delivery_window, trailing_window
from pushyield.sources.tables import Tables

QUANTILES = (0.5, 0.9, 0.99)
# Rank error bound is n / ACCURACY, well inside one percent of n.
ACCURACY = 10_000


def rpm_quantiles(series: DataFrame) -> DataFrame:
    """Approximate median, p90 and p99 of daily cell RPM per market."""
    q = series.groupBy("as_of", "market").agg(F.count(F.lit(1)).alias("n"),
                                              F.percentile_approx("rpm", list(QUANTILES), ACCURACY).alias("_q"))
    return q.select("as_of", "market", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def row_receives_quantiles(delivery: DataFrame, cfg: RunConfig) -> DataFrame:
    """Approximate quantiles of receives per delivery row by market and platform."""
    rows = delivery.where(F.col("receives").isNotNull()).select(
        market_of(upper_code("country"), cfg).alias("market"), lower_text("platform").alias("platform"), "receives")
    q = rows.groupBy("market", "platform").agg(F.count(F.lit(1)).alias("n"),
                                               F.percentile_approx("receives", list(QUANTILES), ACCURACY).alias("_q"))
    return q.select("market", "platform", "n",
                    *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def distinct_widgets(revenue: DataFrame, cfg: RunConfig, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct earning placements per network and day.  The ``Net``
    + one letter family is matched ignoring case; other networks and a missing
    one form groups of their own."""
    stream = F.rtrim("revenuestream")
    rows = revenue.where((lower_text("category") == F.lit(cfg.category)) & (F.col("revenue") > 0)
                         & F.col("widget_id").isNotNull())
    canonical = F.when(stream.rlike("^(?i)net[a-z]$"), F.concat(F.lit("Net"), F.upper(F.substring(stream, 4, 1)))).otherwise(stream)
    return (rows.groupBy("date", canonical.alias("revenuestream"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct(F.rtrim("widget_id"), rsd).alias("widgets")))


def sampled_facts(tables: Tables, days: tuple[dt.date, dt.date], cfg: RunConfig, fraction: float, seed: int) -> Tables:
    """A Bernoulli sample of each fact table's rows of the given days, drawn
    right after the scan so that only sampled rows are normalized and joined."""
    return replace(tables,
                   revenue=trailing_window(tables.revenue, "date", *days).sample(fraction=fraction, seed=seed),
                   delivery=delivery_window(tables.delivery, cfg, *days).sample(fraction=fraction, seed=seed + 1))


def sampled_rpm(revenue_prepared: DataFrame, delivery_prepared: DataFrame, cfg: RunConfig, fraction: float) -> DataFrame:
    """Period RPM per market estimated from sampled facts; sums are scaled
    back by the sampling fraction."""
    rev = (revenue_prepared.groupBy("market").agg(F.count(F.lit(1)).alias("revenue_rows"), F.sum("revenue").alias("_rev")))
    dl = (delivery_prepared.where(known_advertiser(cfg))
          .groupBy("market").agg(F.count(F.lit(1)).alias("delivery_rows"), F.sum("receives").alias("_rec")))
    joined = rev.join(dl, "market", "full_outer")
    est_rev = (F.col("_rev").cast("double") / F.lit(fraction))
    est_rec = (F.col("_rec").cast("double") / F.lit(fraction))
    return joined.select("market", F.lit(fraction).alias("sample_fraction"),
                         F.coalesce("revenue_rows", F.lit(0)).alias("revenue_rows"),
                         F.coalesce("delivery_rows", F.lit(0)).alias("delivery_rows"),
                         est_rev.alias("est_revenue"), est_rec.alias("est_receives"),
                         F.try_divide(F.lit(float(cfg.per)) * F.col("_rev").cast("double"),
                                      F.col("_rec").cast("double")).alias("rpm"))
