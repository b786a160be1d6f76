"""Straight-line fits of each cell's daily RPM on its day number.

Ordinary, unweighted least squares per cell as a grouped aggregate
(``regr_*``), so the fit is combined map-side like any sum; missing days are
simply absent points, never filled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushyield.config import RunConfig
from pushyield.operators.keys import CELL


def trend_slopes(daily: DataFrame) -> DataFrame:
    """Slope per (as_of, cell); NULL with fewer than two distinct days."""
    return (daily.groupBy("as_of", *CELL)
            .agg(F.regr_slope("rpm", "day_index").alias("slope"),
                 F.count(F.lit(1)).cast("int").alias("days")))


def trend_fit(daily: DataFrame) -> DataFrame:
    """Intercept, slope, R² and point count per (as_of, cell).  R² is NULL
    when the line is undefined or every RPM is equal."""
    slope = F.regr_slope("rpm", "day_index")
    return (daily.groupBy("as_of", *CELL)
            .agg(F.count(F.lit(1)).cast("int").alias("points"),
                 F.avg("rpm").alias("mean_rpm"),
                 F.regr_intercept("rpm", "day_index").alias("intercept"),
                 slope.alias("slope"),
                 F.when(slope.isNotNull() & (F.var_pop("rpm") > 0), F.regr_r2("rpm", "day_index"))
                  .alias("r_squared")))


def volume_response(cell_days: DataFrame) -> DataFrame:
    """How RPM moves with traffic per market and advertiser: the slope of log
    RPM on log receives over days, both centred within each cell, so that only
    a cell's own ups and downs count.  0 means that RPM holds as traffic grows,
    -1 that revenue does not grow at all."""
    used = cell_days.where((F.col("revenue") > 0) & (F.col("receives") > 0))
    x, revenue = F.ln("receives"), F.ln(F.col("revenue").cast("double"))
    per_cell = (used.select(*CELL, x.alias("x"), (revenue - x).alias("y")).groupBy(*CELL)
                .agg(F.count(F.lit(1)).alias("days"), F.regr_sxy("y", "x").alias("sxy"), F.regr_sxx("y", "x").alias("sxx")))
    return (per_cell.groupBy("market", "advertiser")
            .agg(F.count(F.lit(1)).alias("cells"), F.sum("days").alias("cell_days"),
                 F.try_divide(F.sum("sxy"), F.sum("sxx")).alias("response")))


def trend_forecast(fit: DataFrame, cfg: RunConfig, horizon: int = 7) -> DataFrame:
    """Extrapolate each fitted line ``horizon`` days past its window."""
    h = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")
    rows = fit.where(F.col("slope").isNotNull()).select("as_of", *CELL, "intercept", "slope", h)
    day_index = (F.lit(cfg.days) + F.col("h")).cast("int")
    return rows.select("as_of", *CELL,
                       F.date_add("as_of", F.col("h") - 1).alias("date"),
                       day_index.alias("day_index"),
                       (F.col("intercept") + F.col("slope") * day_index).alias("forecast_rpm"))
