"""The allocation run as one lazily built Spark plan.

``AllocationPlan`` holds the inputs, the validated lookups, the config and a
range of run dates, and exposes every intermediate of the run as a property:
prepared facts, rollups, period cells, daily series, trend and allocation.
Each property is a DataFrame built once per plan object, so reports that
combine several of them reuse the same subplans and Spark reuses their
shuffles (``ReusedExchange``) instead of scanning the facts again.

Every intermediate carries ``as_of``.  A normal run has one run date; a
backfill computes many in the same plan by spreading daily rollups over run
dates, which reads every fact row once however many dates are computed.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pushyield.config import AsOfRange, RunConfig
from pushyield.functions.markets import business_date
from pushyield.operators import allocate as alloc_ops
from pushyield.operators import cells as cell_ops
from pushyield.operators import prepare, rollups, trend
from pushyield.operators.lookups import CheckedLookups, check_lookups
from pushyield.session import stored
from pushyield.sources.tables import Tables, load_tables


class AllocationPlan:
    def __init__(self, tables: Tables, cfg: RunConfig, runs: AsOfRange | None = None,
                 lookups: CheckedLookups | None = None):
        self.tables = tables
        self.cfg = cfg
        self.runs = runs or AsOfRange.single(cfg.as_of)
        self.lookups = lookups or check_lookups(tables.widget_buckets, tables.age_ranges)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, cfg: RunConfig,
                    runs: AsOfRange | None = None) -> "AllocationPlan":
        return cls(load_tables(spark, folder), cfg, runs)

    def for_runs(self, runs: AsOfRange, cfg: RunConfig | None = None) -> "AllocationPlan":
        """Same inputs and checked lookups, other run dates or config."""
        return AllocationPlan(self.tables, cfg or self.cfg, runs, self.lookups)

    def with_stored_days(self, runs: AsOfRange | None = None) -> "AllocationPlan":
        """This plan for ``runs`` over day groups written by one scan of each
        fact, for reports whose branches use different columns of them: Spark
        shares a shuffle only between branches that read the same columns."""
        plan = self.for_runs(runs or self.runs)
        plan.days = stored(self.days, "day_groups")
        return plan

    @property
    def fact_days(self):
        return self.runs.fact_days(self.cfg.days)

    # prepared facts -------------------------------------------------------
    @cached_property
    def revenue_prepared(self) -> DataFrame:
        first, last = self.fact_days
        return prepare.prepare_revenue(self.tables.revenue, self.lookups, self.cfg, first, last)

    @cached_property
    def delivery_prepared(self) -> DataFrame:
        first, last = self.fact_days
        return prepare.prepare_delivery(self.tables.delivery, self.lookups, self.cfg, first, last)

    # rollups --------------------------------------------------------------
    @cached_property
    def revenue_daily(self) -> DataFrame:
        return rollups.revenue_daily_rollup(self.revenue_prepared)

    @cached_property
    def delivery_daily(self) -> DataFrame:
        return rollups.delivery_daily_rollup(self.delivery_prepared)

    @cached_property
    def delivery_period(self) -> DataFrame:
        return rollups.delivery_period_rollup(self.delivery_daily, self.runs, self.cfg)

    @cached_property
    def days(self) -> DataFrame:
        """Revenue and deliveries summed once per day and country group."""
        return cell_ops.day_grain(self.revenue_prepared, self.delivery_prepared)

    # period ---------------------------------------------------------------
    @cached_property
    def period_groups(self) -> DataFrame:
        return cell_ops.period_groups(self.days, self.runs, self.cfg)

    @cached_property
    def cells(self) -> DataFrame:
        return cell_ops.cell_totals(self.period_groups, self.cfg)

    @cached_property
    def period(self) -> DataFrame:
        return cell_ops.period_rpm(self.cells)

    @cached_property
    def cells_deduped(self) -> DataFrame:
        return cell_ops.cell_totals_deduped(self.days, self.period_groups, self.runs, self.cfg)

    @cached_property
    def period_deduped(self) -> DataFrame:
        return cell_ops.period_rpm(self.cells_deduped)

    # daily series and trend -------------------------------------------------
    @cached_property
    def daily_cells(self) -> DataFrame:
        """Daily cells of every advertiser (the trend restriction comes later)."""
        return cell_ops.daily_cells(self.days, self.cfg)

    @cached_property
    def series_all(self) -> DataFrame:
        return cell_ops.daily_series(self.daily_cells, self.runs, self.cfg)

    @cached_property
    def daily_series(self) -> DataFrame:
        """Trend advertisers' daily series before the RPM bound."""
        return cell_ops.trend_only(self.series_all, self.cfg)

    @cached_property
    def daily(self) -> DataFrame:
        return cell_ops.daily_rpm(self.daily_series, self.cfg)

    @cached_property
    def daily_pooled(self) -> DataFrame:
        pooled = cell_ops.daily_cells_pooled(self.days, self.cfg)
        return cell_ops.daily_rpm(cell_ops.daily_series(pooled, self.runs, self.cfg), self.cfg)

    @cached_property
    def slopes(self) -> DataFrame:
        return trend.trend_slopes(self.daily)

    @cached_property
    def fit(self) -> DataFrame:
        return trend.trend_fit(self.daily)

    # allocation -----------------------------------------------------------
    @cached_property
    def cells_with_trend(self) -> DataFrame:
        """Period cells with their slope, from one aggregation (no join)."""
        return cell_ops.cell_totals_with_trend(self.period_groups, self.series_all, self.cfg)

    @cached_property
    def allocation(self) -> DataFrame:
        return alloc_ops.score(self.cells_with_trend.where("in_band"), self.cfg, missing_slope=0.0)

    @cached_property
    def allocation_with_volume(self) -> DataFrame:
        """The allocation with each cell's window receives."""
        return alloc_ops.score(self.cells_with_trend.where("in_band"), self.cfg, keep=["receives"])

    @cached_property
    def allocation_null_slope(self) -> DataFrame:
        return alloc_ops.score(self.cells_with_trend.where("in_band"), self.cfg, missing_slope=None)

    @cached_property
    def allocation_as_written(self) -> DataFrame:
        cells = cell_ops.cell_totals_deduped_with_trend(self.days, self.period_groups, self.daily_pooled,
                                                        self.runs, self.cfg)
        return alloc_ops.score(cells.where("in_band"), self.cfg, missing_slope=0.0)


class WholeHistory(AllocationPlan):
    """Prepared facts, rollups and day groups over all dates of the data, for
    reports that belong to no single run."""

    @property
    def fact_days(self):
        return None, None

    @cached_property
    def last_day(self) -> dt.date | None:
        """The latest revenue date or business day of any row, None without rows."""
        days = (self.tables.revenue.select(F.max("date").alias("day"))
                .unionByName(self.tables.delivery.select(F.max(business_date("timeslice", self.cfg)).alias("day"))))
        return days.agg(F.max("day")).first()[0]
