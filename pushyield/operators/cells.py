"""Cells (market, advertiser, age bucket, platform) and their RPM.

Revenue rows and delivery rows are unioned and summed once, per day and
reported-country group (``day_grain``); one shuffle serves both facts and
every later step.  From that one aggregate come:

* period cells: the day groups spread over each run's window and summed per
  country group, where the volume floor drops delivery groups with too few
  receives (their revenue stays), then summed per cell;
* daily cells: the same floor applied per day and country group;
* the legacy readings: the duplicate-collapsing period union and the
  worldwide-pooled trend series.

Restrictions that depend only on keys (the trend advertisers) are applied as
projections, not filters, where the shared aggregate feeds several branches:
a filter on a grouping key would be pushed below the shared shuffle, the
branches would differ, and Spark would scan the facts once per branch
instead of reusing one exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushyield.config import AsOfRange, RunConfig
from pushyield.functions.markets import market_of
from pushyield.functions.ratios import in_band, rpm
from pushyield.functions.text import fold
from pushyield.operators.keys import CELL
from pushyield.operators.rollups import KEYS, spread_over_runs

REVENUE_TYPE = "decimal(29,4)"


def known_advertiser(cfg: RunConfig):
    return F.col("advertiser").isNotNull() & (fold("advertiser") != F.lit(cfg.unknown_label.lower()))


def day_grain(prepared_revenue: DataFrame, prepared_delivery: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Per (day, country, advertiser, age_bucket, platform): revenue and its
    row count (revenue day), receives, clicks and their row count (business
    day).  NULL keys are groups; NULL measures add nothing.  ``extra`` names
    further grouping columns that both sides have."""
    keys = [*extra, *KEYS]
    rev = prepared_revenue.select(
        F.col("date").alias("day"), *keys, "revenue", F.lit(1).alias("_r"),
        F.lit(None).cast("long").alias("receives"), F.lit(None).cast("long").alias("clicks"), F.lit(0).alias("_d"))
    dl = prepared_delivery.select(
        F.col("business_date").alias("day"), *keys, F.lit(None).cast("decimal(19,4)").alias("revenue"),
        F.lit(0).alias("_r"), "receives", "clicks", F.lit(1).alias("_d"))
    return (rev.unionByName(dl).groupBy("day", *keys)
            .agg(F.sum("revenue").alias("revenue"), F.sum("_r").cast("long").alias("revenue_rows"),
                 F.coalesce(F.sum("receives"), F.lit(0)).cast("long").alias("receives"),
                 F.coalesce(F.sum("clicks"), F.lit(0)).cast("long").alias("clicks"),
                 F.sum("_d").cast("long").alias("delivery_rows")))


def cell_days(prepared_revenue: DataFrame, prepared_delivery: DataFrame, keys: Sequence[str] = CELL) -> DataFrame:
    """Revenue and receives per day and cell (or coarser ``keys``), with no
    floor and no band; a side without rows is 0."""
    rev = prepared_revenue.select(F.col("date").alias("day"), *keys, F.col("revenue").cast(REVENUE_TYPE).alias("revenue"),
                                  F.lit(0).cast("long").alias("receives"))
    dl = prepared_delivery.select(F.col("business_date").alias("day"), *keys,
                                  F.lit(0).cast(REVENUE_TYPE).alias("revenue"), "receives")
    return (rev.unionByName(dl).groupBy("day", *keys)
            .agg(F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"),
                 F.coalesce(F.sum("receives"), F.lit(0)).alias("receives")))


def _floored(groups: DataFrame, cfg: RunConfig) -> DataFrame:
    """Country groups with the volume floor applied to their deliveries."""
    passes = (F.col("delivery_rows") > 0) & (F.col("receives") > F.lit(cfg.min_receives))
    return groups.select(
        *[c for c in groups.columns if c not in ("receives", "clicks", "delivery_rows", *KEYS)],
        market_of("country", cfg).alias("market"), "country", "advertiser", "age_bucket", "platform",
        F.when(passes, F.col("receives")).otherwise(F.lit(0)).alias("receives"),
        F.when(passes, F.col("clicks")).otherwise(F.lit(0)).alias("clicks"),
        passes.alias("has_delivery"), (F.col("revenue_rows") > 0).alias("has_revenue"))


def period_groups(days: DataFrame, runs: AsOfRange, cfg: RunConfig) -> DataFrame:
    """Window sums per (as_of, country, advertiser, age_bucket, platform),
    floored on the window's receives."""
    spread = spread_over_runs(days, "day", runs, cfg.days)
    groups = (spread.groupBy("as_of", *KEYS)
              .agg(F.sum("revenue").alias("revenue"), F.sum("revenue_rows").alias("revenue_rows"),
                   F.sum("receives").alias("receives"), F.sum("clicks").alias("clicks"),
                   F.sum("delivery_rows").alias("delivery_rows")))
    return _floored(groups, cfg)


def _cell_sums(floored: DataFrame, key: list[str], cfg: RunConfig) -> DataFrame:
    grouped = (floored.groupBy(*key, *CELL)
               .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(REVENUE_TYPE).alias("revenue"),
                    F.sum("receives").cast("long").alias("receives"),
                    F.sum("clicks").cast("long").alias("clicks"),
                    F.max("has_revenue").alias("has_revenue"),
                    F.max("has_delivery").alias("has_delivery")))
    return (grouped.where((F.col("has_revenue") | F.col("has_delivery")) & known_advertiser(cfg))
            .withColumn("rpm", rpm("revenue", "receives", cfg.per)))


def cell_totals(groups: DataFrame, cfg: RunConfig) -> DataFrame:
    """Every cell with revenue or floored delivery, per run date, with its
    sums, RPM and whether the RPM lies in the accepted band."""
    return _cell_sums(groups, ["as_of"], cfg).withColumn("in_band", in_band("rpm", cfg.rpm_lo, cfg.rpm_hi))


def cell_totals_with_trend(groups: DataFrame, series: DataFrame, cfg: RunConfig) -> DataFrame:
    """``cell_totals`` plus each cell's trend slope, in one aggregation.

    Period country groups and the daily series rows (under the upper RPM
    bound) are unioned and grouped once by (as_of, cell): the sums read only
    the period rows and ``regr_slope`` only the daily rows (it skips NULLs),
    so no join and no second shuffle of the cells is needed."""
    period_rows = groups.select("as_of", *CELL, "revenue", "receives", "clicks", "has_revenue", "has_delivery",
                                F.lit(None).cast("double").alias("_y"), F.lit(None).cast("int").alias("_x"))
    daily_rows = series.where(in_band("rpm", None, cfg.rpm_hi)).select(
        "as_of", *CELL, F.lit(None).cast(REVENUE_TYPE).alias("revenue"), F.lit(None).cast("long").alias("receives"),
        F.lit(None).cast("long").alias("clicks"), F.lit(False).alias("has_revenue"), F.lit(False).alias("has_delivery"),
        F.col("rpm").alias("_y"), F.col("day_index").alias("_x"))
    grouped = (period_rows.unionByName(daily_rows).groupBy("as_of", *CELL)
               .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(REVENUE_TYPE).alias("revenue"),
                    F.sum("receives").cast("long").alias("receives"),
                    F.sum("clicks").cast("long").alias("clicks"),
                    F.max("has_revenue").alias("has_revenue"),
                    F.max("has_delivery").alias("has_delivery"),
                    F.regr_slope("_y", "_x").alias("slope")))
    return (grouped.where((F.col("has_revenue") | F.col("has_delivery")) & known_advertiser(cfg))
            .withColumn("rpm", rpm("revenue", "receives", cfg.per))
            .withColumn("in_band", in_band("rpm", cfg.rpm_lo, cfg.rpm_hi)))


def _deduped_rows(days: DataFrame, groups: DataFrame, runs: AsOfRange, cfg: RunConfig) -> DataFrame:
    zero_rev = F.lit(0).cast(REVENUE_TYPE)
    rev = (spread_over_runs(days, "day", runs, cfg.days).where(F.col("revenue_rows") > 0)
           .select("as_of", market_of("country", cfg).alias("market"), "advertiser", "age_bucket", "platform",
                   F.col("revenue").cast(REVENUE_TYPE).alias("revenue"),
                   F.lit(0).cast("long").alias("receives"), F.lit(0).cast("long").alias("clicks")))
    dl = groups.where("has_delivery").select("as_of", *CELL, zero_rev.alias("revenue"),
                                             F.col("receives").cast("long"), F.col("clicks").cast("long"))
    return rev.unionByName(dl).distinct()


def _deduped_cells(rows: DataFrame, cfg: RunConfig, *extra) -> DataFrame:
    grouped = (rows.groupBy("as_of", *CELL)
               .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(REVENUE_TYPE).alias("revenue"),
                    F.sum("receives").cast("long").alias("receives"),
                    F.sum("clicks").cast("long").alias("clicks"), *extra))
    if extra:
        grouped = grouped.where(F.col("_period_rows") > 0).drop("_period_rows")
    return (grouped.where(known_advertiser(cfg))
            .withColumn("rpm", rpm("revenue", "receives", cfg.per))
            .withColumn("in_band", in_band("rpm", cfg.rpm_lo, cfg.rpm_hi)))


def cell_totals_deduped(days: DataFrame, groups: DataFrame, runs: AsOfRange, cfg: RunConfig) -> DataFrame:
    """The legacy period union: daily revenue sums and floored window
    delivery sums are projected to cell + measures, and identical projected
    rows count once, so equal daily revenue amounts collapse."""
    return _deduped_cells(_deduped_rows(days, groups, runs, cfg), cfg)


def cell_totals_deduped_with_trend(days: DataFrame, groups: DataFrame, daily: DataFrame, runs: AsOfRange,
                                   cfg: RunConfig) -> DataFrame:
    """``cell_totals_deduped`` plus the slope of ``daily`` (rows with rpm and
    day_index), in one aggregation as in ``cell_totals_with_trend``."""
    period_rows = (_deduped_rows(days, groups, runs, cfg)
                   .withColumn("_y", F.lit(None).cast("double")).withColumn("_x", F.lit(None).cast("int"))
                   .withColumn("_p", F.lit(1)))
    daily_rows = daily.select("as_of", *CELL, F.lit(None).cast(REVENUE_TYPE).alias("revenue"),
                              F.lit(None).cast("long").alias("receives"), F.lit(None).cast("long").alias("clicks"),
                              F.col("rpm").alias("_y"), F.col("day_index").alias("_x"), F.lit(0).alias("_p"))
    return _deduped_cells(period_rows.unionByName(daily_rows), cfg,
                          F.regr_slope("_y", "_x").alias("slope"), F.sum("_p").alias("_period_rows"))


def period_rpm(cells: DataFrame) -> DataFrame:
    """Cells inside the accepted RPM band."""
    return cells.where("in_band").select("as_of", *CELL, "revenue", "receives", "rpm")


def daily_cells(days: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per day and cell, every advertiser: revenue, receives floored per day
    and country group, and RPM (no band).  Independent of the run date."""
    return _cell_sums(_floored(days, cfg), ["day"], cfg).withColumnRenamed("day", "date")


def daily_cells_pooled(days: DataFrame, cfg: RunConfig) -> DataFrame:
    """The legacy trend filter: locally matched advertisers count only where
    their reported country *is* the market (so the catch-all market gets
    none); pooled advertisers count from every country into one series, which
    is summed once and then given to every market.  Floors still apply per day
    and country group."""
    local = F.col("advertiser").isin(list(cfg.trend_local)) & F.col("country").isin(list(cfg.all_markets))
    pooled = F.col("advertiser").isin(list(cfg.trend_pooled))
    series = _floored(days, cfg).where(local | pooled).withColumn("market", F.when(local, F.col("country")))
    sums = _cell_sums(series, ["day"], cfg).withColumnRenamed("day", "date")
    markets = F.when(F.col("market").isNull(), F.array(*map(F.lit, cfg.all_markets))).otherwise(F.array("market"))
    return sums.select(*[c for c in sums.columns if c != "market"], F.explode(markets).alias("market"))


def daily_series(daily: DataFrame, runs: AsOfRange, cfg: RunConfig) -> DataFrame:
    """Daily cells of each run's window with their day number, 1 for the
    oldest day through ``days`` for the day before the run; no band."""
    spread = spread_over_runs(daily, "date", runs, cfg.days)
    return spread.withColumn("day_index", (F.datediff("date", "as_of") + F.lit(cfg.days + 1)).cast("int"))


def trend_only(df: DataFrame, cfg: RunConfig) -> DataFrame:
    return df.where(F.col("advertiser").isin(list(cfg.trend_advertisers)))


def daily_rpm(series: DataFrame, cfg: RunConfig) -> DataFrame:
    """The daily series under the upper RPM bound only: zero and negative
    days stay in the trend."""
    return series.where(in_band("rpm", None, cfg.rpm_hi)).select(
        "as_of", "market", "date", "day_index", "advertiser", "age_bucket", "platform", "rpm")
