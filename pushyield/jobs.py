"""Named jobs: each reads the input tables from a folder and returns a DataFrame.

Every job takes ``(spark, folder)`` plus keyword parameters with defaults, so
it can be scheduled as is.  ``folder`` holds the four inputs as Parquet
(``revenue_daily``, ``delivery_rollup``, ``widget_buckets``, ``age_ranges``).
Jobs that write files put them in a fresh folder under the session's shared
work folder (``spark.checkpoint.dir``) unless given ``out``.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pushyield.config import DEFAULT_AS_OF, AsOfRange, RunConfig, to_date
from pushyield.functions.ratios import rpm
from pushyield.operators import anomalies, approx, levels, quality, reports, revenue, traffic, trend
from pushyield.operators.cells import cell_days
from pushyield.operators.keys import CELL
from pushyield.operators.prepare import advertiser_allowlist
from pushyield.plans.allocation_plan import AllocationPlan, WholeHistory
from pushyield.session import run_folder
from pushyield.sources import sinks
from pushyield.sources.tables import load_tables

DateLike = dt.date | str


def _plan(spark: SparkSession, folder: str, as_of: DateLike, **cfg_changes) -> AllocationPlan:
    cfg = RunConfig(as_of=to_date(as_of)).with_(**cfg_changes)
    return AllocationPlan.from_folder(spark, folder, cfg)


def _history(spark: SparkSession, folder: str) -> WholeHistory:
    return WholeHistory.from_folder(spark, folder, RunConfig())


def period_rpm(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Window RPM per cell inside the accepted band."""
    return _plan(spark, folder, as_of).period.drop("as_of")


def cell_period_totals(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Every cell's window sums and RPM before the band, flagged in_band."""
    return _plan(spark, folder, as_of).cells.select(*CELL, "revenue", "receives", "clicks", "rpm", "in_band")


def daily_rpm(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Daily RPM series of the trend advertisers in the window."""
    return _plan(spark, folder, as_of).daily.drop("as_of")


def trend_slopes(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Least-squares slope of daily RPM on day number per cell."""
    return _plan(spark, folder, as_of).slopes.drop("as_of")


def allocation(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Recommended traffic split per segment (the flagship job)."""
    return _plan(spark, folder, as_of).allocation.drop("as_of")


# prepared facts and rollups ---------------------------------------------------
def revenue_prepared(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Typed, normalized, labelled window revenue that feeds the allocation."""
    return _plan(spark, folder, as_of).revenue_prepared


def delivery_prepared(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Typed, normalized window deliveries with business day, age and bucket."""
    return _plan(spark, folder, as_of).delivery_prepared.select(
        "timeslice", "business_date", "country", "market", "advertiser", "platform", "age_days", "age_bucket",
        "receives", "clicks")


def revenue_rollup(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Window revenue per day, country, advertiser, age bucket and platform."""
    return _plan(spark, folder, as_of).revenue_daily


def delivery_rollup_period(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Window deliveries per country, advertiser, bucket, platform, floor-flagged."""
    return _plan(spark, folder, as_of).delivery_period.drop("as_of")


def delivery_rollup_daily(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Deliveries per business day and group, flagged by the daily floor."""
    from pushyield.operators.rollups import passes_floor
    p = _plan(spark, folder, as_of)
    return p.delivery_daily.withColumn("passes_floor", passes_floor("receives", p.cfg))


def volume_floor_rejects(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Delivery groups the volume floor removes, with the revenue that stays."""
    p = _plan(spark, folder, as_of)
    return reports.volume_floor_rejects(p.delivery_period, p.revenue_daily, p.runs, p.cfg).drop("as_of")


def rpm_band_rejects(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Cells and cell-days the RPM band drops, with the reason."""
    p = _plan(spark, folder, as_of).with_stored_days()
    return reports.rpm_band_rejects(p.cells, p.daily_series, p.cfg).drop("as_of")


def revenue_delivery_orphans(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Cells with revenue but no counted deliveries, or the reverse."""
    return reports.revenue_delivery_orphans(_plan(spark, folder, as_of).cells).drop("as_of")


# legacy readings --------------------------------------------------------------
def period_rpm_deduped(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Period RPM under the legacy duplicate-collapsing union."""
    return _plan(spark, folder, as_of).period_deduped.drop("as_of")


def daily_rpm_pooled(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Daily RPM under the legacy trend filter (pooled networks)."""
    return _plan(spark, folder, as_of).daily_pooled.drop("as_of")


SHORT_ALLOCATION = ["market", "advertiser", "age_bucket", "platform", "rpm", "share", "slope",
                    "alloc_by_slope", "alloc_by_rpm"]


def allocation_as_written(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Allocation reproducing the legacy job's union and trend readings."""
    return _plan(spark, folder, as_of).with_stored_days().allocation_as_written.select(*SHORT_ALLOCATION)


def allocation_null_slope(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Allocation where cells without a trend get no score."""
    return _plan(spark, folder, as_of).allocation_null_slope.drop("as_of")


def allocation_short_window(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF,
                            days: int = 7) -> DataFrame:
    """Allocation over a shorter trailing window (7 days by default)."""
    return _plan(spark, folder, as_of, days=days).allocation.select(*SHORT_ALLOCATION)


def market_allocation_subset(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF,
                             markets: tuple[str, ...] = ("US",)) -> DataFrame:
    """Allocation rows of the chosen markets only."""
    alloc = _plan(spark, folder, as_of).allocation
    return alloc.where(alloc["market"].isin(list(markets))).select(*SHORT_ALLOCATION)


# trend views ------------------------------------------------------------------
def trend_fit_stats(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Full straight-line fit of each cell's daily RPM."""
    return _plan(spark, folder, as_of).fit.drop("as_of")


def rpm_trend_forecast(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF,
                       horizon: int = 7) -> DataFrame:
    """Next-week daily RPM per cell from the fitted trend line."""
    from pushyield.operators.trend import trend_forecast
    p = _plan(spark, folder, as_of)
    return trend_forecast(p.fit, p.cfg, horizon).drop("as_of")


def daily_rpm_change(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Day-over-day change of each trend cell's daily RPM."""
    return reports.daily_rpm_change(_plan(spark, folder, as_of).daily).drop("as_of")


# allocation views ---------------------------------------------------------------
def slope_share(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Each cell's share of its segment's summed slope."""
    from pushyield.operators.allocate import slope_share as share
    return share(_plan(spark, folder, as_of).allocation).drop("as_of")


def segment_concentration(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Advertiser count, leader and Herfindahl index of each segment."""
    from pushyield.operators.allocate import segment_concentration as conc
    return conc(_plan(spark, folder, as_of).allocation).drop("as_of")


def dense_allocation_grid(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Every advertiser x bucket x platform seen in a market, with metrics."""
    return reports.dense_grid(_plan(spark, folder, as_of).with_stored_days().allocation).drop("as_of")


def allocation_change(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Each cell's allocation for as_of next to the previous day's, in one plan."""
    curr = to_date(as_of)
    prev = curr - dt.timedelta(days=1)
    p = _plan(spark, folder, curr)
    both = p.for_runs(AsOfRange(prev, curr))
    return reports.allocation_change(both.allocation, prev, curr)


# drill-downs --------------------------------------------------------------------
def advertiser_market_rpm(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Window RPM per market and advertiser."""
    p = _plan(spark, folder, as_of)
    return reports.advertiser_market_rpm(p.cells, p.cfg).drop("as_of")


def age_bucket_rpm(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Window RPM per market and user-age bucket."""
    p = _plan(spark, folder, as_of)
    return reports.age_bucket_rpm(p.cells, p.cfg).drop("as_of")


def segment_rpm(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Traffic-weighted RPM of each segment next to its plain RPM sum."""
    p = _plan(spark, folder, as_of)
    return reports.segment_rpm(p.period, p.cfg).drop("as_of")


def rpm_rollup_totals(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Window revenue, receives and RPM at every drill-down level."""
    p = _plan(spark, folder, as_of)
    return reports.rpm_rollup_totals(p.cells, p.cfg).drop("as_of")


def top_cells_by_revenue(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """The k highest-earning cells of each market."""
    return reports.top_cells_by_revenue(_plan(spark, folder, as_of).cells, k).drop("as_of")


def click_through_by_cell(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Click-through rate per cell from floored deliveries."""
    p = _plan(spark, folder, as_of)
    return reports.click_through_by_cell(p.delivery_period, p.cfg).drop("as_of")


def other_market_breakdown(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Countries that make up the catch-all market."""
    p = _plan(spark, folder, as_of)
    return reports.other_market_breakdown(p.revenue_daily, p.delivery_period, p.runs, p.cfg).drop("as_of")


def floor_sensitivity(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF,
                      floors: tuple[int, ...] = (0, 100, 250, 500, 1000, 2500)) -> DataFrame:
    """Cells and revenue the period RPM keeps under several volume floors."""
    p = _plan(spark, folder, as_of)
    return reports.floor_sensitivity(p.revenue_daily, p.delivery_period, p.runs, p.cfg, floors).drop("as_of")


def platform_mix(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Share of each market's window deliveries by platform."""
    return reports.platform_mix(_plan(spark, folder, as_of).delivery_prepared)


def cohort_age_profile(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Spread of each advertiser's window deliveries over age buckets."""
    return reports.cohort_age_profile(_plan(spark, folder, as_of).delivery_prepared)


def hourly_delivery_profile(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Deliveries by hour of the business day per market."""
    p = _plan(spark, folder, as_of)
    return reports.hourly_delivery_profile(p.delivery_prepared, p.cfg)


def cohort_age_curve(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Deliveries and clicks by exact cohort age in days per market."""
    p = _plan(spark, folder, as_of)
    return reports.cohort_age_curve(p.delivery_prepared, p.lookups)


def widget_revenue_ranking(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF,
                           k: int = 20) -> DataFrame:
    """Top-earning placements of each paying network in the window."""
    return reports.widget_revenue_ranking(_plan(spark, folder, as_of).revenue_prepared, k)


def unmatched_widgets(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Window revenue whose placement finds no age bucket."""
    p = _plan(spark, folder, as_of)
    return reports.unmatched_widgets(p.revenue_prepared, p.tables.widget_buckets)


def unbucketed_delivery(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Window deliveries without an age bucket, by advertiser and cause."""
    return reports.unbucketed_delivery(_plan(spark, folder, as_of).delivery_prepared)


def period_rpm_as_loaded(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF,
                         cutoff: dt.datetime | str | None = None) -> DataFrame:
    """Period RPM from only the rows loaded by ``cutoff`` (as_of 06:00)."""
    from pyspark.sql import functions as F

    from pushyield.functions.markets import ntz
    from pushyield.sources.tables import Tables
    run_day = to_date(as_of)
    cut = dt.datetime.combine(run_day, dt.time(6)) if cutoff is None else (
        cutoff if isinstance(cutoff, dt.datetime) else dt.datetime.fromisoformat(str(cutoff)))
    base = load_tables(spark, folder)
    cut_lit = ntz(cut)
    seen = Tables(revenue=base.revenue.where(F.col("loaded_at") <= cut_lit),
                  delivery=base.delivery.where(F.col("ingested_at") <= cut_lit),
                  widget_buckets=base.widget_buckets, age_ranges=base.age_ranges)
    return AllocationPlan(seen, RunConfig(as_of=run_day)).period.drop("as_of")


# whole-table quality reports ------------------------------------------------------
def market_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily push revenue, deliveries, clicks and RPM per market, all dates."""
    t = load_tables(spark, folder)
    return quality.market_daily_summary(t.revenue, t.delivery, RunConfig())


def rolling_period_rpm(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 14-day RPM per cell for every day of the data."""
    history = _history(spark, folder)
    return quality.rolling_period_rpm(history.revenue_prepared, history.delivery_prepared, history.cfg, history.last_day)


def text_variant_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Raw spellings that input normalization changes, with row counts."""
    t = load_tables(spark, folder)
    return quality.text_variant_audit(t.revenue, t.delivery, RunConfig())


def duplicate_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeated rows per table and day."""
    t = load_tables(spark, folder)
    return quality.duplicate_rows_report(t.revenue, t.delivery)


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue lines reported again with a different amount."""
    return quality.revenue_restatements(load_tables(spark, folder).revenue)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """How late rows load after the period they describe, per day."""
    t = load_tables(spark, folder)
    return quality.late_arrivals(t.revenue, t.delivery)


def lookup_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every problem of the two age-bucket lookups; no rows means valid."""
    from pushyield.operators.lookups import lookup_violations
    t = load_tables(spark, folder)
    return lookup_violations(t.widget_buckets, t.age_ranges)


def _quarantine(tagged: DataFrame, name: str, out: str | None) -> DataFrame:
    """Write clean rows to ``<name>/status=clean`` and the others to
    ``<name>/status=quarantined`` in one pass; return the latter."""
    path = os.path.join(out or run_folder(tagged.sparkSession, f"{name}_quarantine"), name)
    status = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantined"))
    split = tagged.withColumn("status", status)
    sinks.write_table(split, path, ["status"])
    return tagged.sparkSession.read.schema(split.schema).parquet(path).where("status = 'quarantined'").drop("status")


def revenue_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Split revenue into clean and quarantined tables; return the quarantine."""
    return _quarantine(quality.tagged_revenue(load_tables(spark, folder).revenue), "revenue", out)


def delivery_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Split delivery into clean and quarantined tables; return the quarantine."""
    return _quarantine(quality.tagged_delivery(load_tables(spark, folder).delivery), "delivery", out)


# approximate statistics ---------------------------------------------------------
def approx_rpm_quantiles(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Approximate median, p90 and p99 of daily cell RPM per market."""
    return approx.rpm_quantiles(_plan(spark, folder, as_of).daily_series).drop("as_of")


def approx_distinct_widgets(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct earning placements per network and day."""
    return approx.distinct_widgets(load_tables(spark, folder).revenue, RunConfig())


def approx_row_receives_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of receives per delivery row by market and platform."""
    return approx.row_receives_quantiles(load_tables(spark, folder).delivery, RunConfig())


def sampled_rpm_estimate(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF,
                         fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Period RPM per market estimated from a sample of both facts."""
    p = _plan(spark, folder, as_of)
    p = AllocationPlan(approx.sampled_facts(p.tables, p.fact_days, p.cfg, fraction, seed), p.cfg, lookups=p.lookups)
    return approx.sampled_rpm(p.revenue_prepared, p.delivery_prepared, p.cfg, fraction)


# written outputs --------------------------------------------------------------------
def allocation_report_csv(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF,
                          out: str | None = None) -> DataFrame:
    """Write the per-market allocation report CSVs and read them back."""
    path = os.path.join(out or run_folder(spark, "allocation_report"), "allocation_report")
    sinks.write_allocation_report(_plan(spark, folder, as_of).allocation.drop("as_of"), path)
    return sinks.read_allocation_report(spark, path)


def daily_series_csv(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF,
                     out: str | None = None) -> DataFrame:
    """Write the per-market daily series CSVs and read them back."""
    path = os.path.join(out or run_folder(spark, "daily_series"), "daily_series")
    sinks.write_daily_series(_plan(spark, folder, as_of).daily.drop("as_of"), path)
    return sinks.read_daily_series(spark, path)


def market_json_documents(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF,
                          out: str | None = None) -> DataFrame:
    """Write one nested JSON document per market and read them back."""
    from pushyield.operators.documents import market_documents
    p = _plan(spark, folder, as_of).with_stored_days()
    path = os.path.join(out or run_folder(spark, "market_documents"), "market_documents")
    sinks.write_documents(market_documents(p.allocation, p.cfg).drop("as_of"), path)
    return sinks.read_documents(spark, path)


def combined_json_document(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF,
                           out: str | None = None) -> DataFrame:
    """Write the five market documents as one JSON array and read it back."""
    from pushyield.operators.documents import combined_document, market_documents
    p = _plan(spark, folder, as_of).with_stored_days()
    path = os.path.join(out or run_folder(spark, "combined_document"), "combined_document")
    docs = market_documents(p.allocation, p.cfg)
    sinks.write_combined(combined_document(docs, p.cfg).drop("as_of"), path)
    return sinks.read_combined(spark, path)


# backfills, merges and incremental tables ---------------------------------------------
def allocation_history(spark: SparkSession, folder: str, first_as_of: DateLike = "2024-02-15",
                       last_as_of: DateLike = "2024-04-01", out: str | None = None) -> DataFrame:
    """Backfill the allocation for every run date in a range into a history
    table partitioned by as_of, resuming after the last committed date."""
    from pushyield.plans.history import backfill_history, read_history
    first, last = to_date(first_as_of), to_date(last_as_of)
    path = os.path.join(out or run_folder(spark, "allocation_history"), "allocation_history")
    backfill_history(spark, load_tables(spark, folder), RunConfig(as_of=first), first, last, path)
    return read_history(spark, path, first, last)


def allocation_backtest(spark: SparkSession, folder: str, first_as_of: DateLike = "2024-02-15",
                        last_as_of: DateLike = "2024-03-31") -> DataFrame:
    """Recommended versus actual RPM on each run date, per segment."""
    from pushyield.plans.history import backtest, realized_cells
    first, last = to_date(first_as_of), to_date(last_as_of)
    # the day groups also cover the last run date itself
    days = _plan(spark, folder, first).for_runs(AsOfRange(first, last + dt.timedelta(days=1)))
    plan = days.with_stored_days(AsOfRange(first, last))
    return backtest(plan.allocation, realized_cells(plan.days, plan.cfg, first, last), plan.cfg)


def revenue_latest_merge(spark: SparkSession, folder: str, out: str | None = None,
                         batch_days: int = 7) -> DataFrame:
    """Merge revenue loads in load order into a table of current lines."""
    from pushyield.plans.merges import clock_cutoffs, revenue_line_form, revenue_table
    source = revenue_line_form(load_tables(spark, folder).revenue)
    table = revenue_table(spark, os.path.join(out or run_folder(spark, "revenue_latest"), "revenue_latest"))
    table.catch_up(source, clock_cutoffs(source, "loaded_at", dt.timedelta(days=batch_days)))
    return table.read().select(*source.columns)


def delivery_hourly_merge(spark: SparkSession, folder: str, out: str | None = None,
                          batch_days: int = 7) -> DataFrame:
    """Merge delivery rows in load order into a clean hourly table."""
    from pushyield.plans.merges import delivery_grain_form, delivery_table
    from pushyield.plans.merges import clock_cutoffs
    source = delivery_grain_form(load_tables(spark, folder).delivery, RunConfig())
    table = delivery_table(spark, os.path.join(out or run_folder(spark, "delivery_hourly"), "delivery_hourly"))
    table.catch_up(source, clock_cutoffs(source, "ingested_at", dt.timedelta(days=batch_days)))
    return table.read().select(*[c for c in source.columns if c != "slice_day"])


def incremental_daily_rpm_refresh(spark: SparkSession, folder: str, out: str | None = None,
                                  batch_days: int = 7) -> DataFrame:
    """Keep a daily RPM table current by recomputing only touched days."""
    from pushyield.operators.lookups import check_lookups
    from pushyield.plans.incremental import catch_up_daily_rpm, read_daily_rpm
    from pushyield.plans.merges import clock_cutoffs
    tables = load_tables(spark, folder)
    lookups = check_lookups(tables.widget_buckets, tables.age_ranges)
    cfg = RunConfig()
    path = os.path.join(out or run_folder(spark, "daily_rpm_table"), "daily_rpm")
    loads = (tables.revenue.select(F.col("loaded_at").alias("t"))
             .unionByName(tables.delivery.select(F.col("ingested_at").alias("t"))))
    catch_up_daily_rpm(spark, tables, lookups, cfg, path, clock_cutoffs(loads, "t", dt.timedelta(days=batch_days)))
    return read_daily_rpm(spark, path)


def allocation_run(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF,
                   out: str | None = None) -> DataFrame:
    """The daily run with every output (report and series CSVs, market and
    combined JSON), returning what was written: rows per output and market."""
    from pushyield.plans.allocation_run import run_allocation, run_manifest
    paths = run_allocation(spark, folder, out or run_folder(spark, "allocation_run"), as_of=to_date(as_of))
    return run_manifest(spark, paths)


def allocation_reconciliation(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Standard allocation beside the legacy reading per cell, with deltas,
    to explain differences from old reports; both come from one plan."""
    p = _plan(spark, folder, as_of).with_stored_days()
    return reports.allocation_reconciliation(p.allocation, p.allocation_as_written).drop("as_of")


def trend_alerts(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF, max_slope: float = -0.1,
                 min_r_squared: float = 0.5, min_points: int = 7) -> DataFrame:
    """Cells whose daily RPM is falling steadily, with their current share."""
    p = _plan(spark, folder, as_of).with_stored_days()
    return reports.trend_alerts(p.fit, p.allocation, max_slope, min_r_squared, min_points).drop("as_of")


# acting on the allocation ----------------------------------------------------------------
def send_quotas(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Whole-number delivery quotas per advertiser for the coming day."""
    p = _plan(spark, folder, as_of)
    return traffic.send_quotas(p.allocation_with_volume, p.cfg).drop("as_of")


def rpm_uncertainty(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Standard error of each cell's window RPM and its distance to the segment's leader."""
    p = _plan(spark, folder, as_of)
    return traffic.rpm_uncertainty(p.days, p.runs, p.cfg).drop("as_of")


def volume_response(spark: SparkSession, folder: str) -> DataFrame:
    """How each advertiser's RPM responds to more traffic, per market, over all dates."""
    history = _history(spark, folder)
    served = advertiser_allowlist(history.delivery_prepared, history.cfg.advertisers)
    return trend.volume_response(cell_days(history.revenue_prepared, served))


def capped_allocation(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF,
                      caps: dict[str, float] | float = 0.3) -> DataFrame:
    """Recommended split when no advertiser may take more than a set part of a market's traffic."""
    from pushyield.plans.capped import capped_allocation as capped
    return capped(_plan(spark, folder, as_of).allocation_with_volume, caps)


def allocation_adherence(spark: SparkSession, folder: str, first_as_of: DateLike = "2024-02-15",
                         last_as_of: DateLike = "2024-03-31", history: str | None = None) -> DataFrame:
    """How closely each day's traffic followed the split recommended that morning.

    The recommendations come from the stored table ``history`` (as written by
    ``allocation_history``) or, without one, are computed."""
    from pushyield.plans.history import adherence, read_history, realized_cells
    first, last = to_date(first_as_of), to_date(last_as_of)
    # the day groups also cover the last run date itself
    days = _plan(spark, folder, first).for_runs(AsOfRange(first, last + dt.timedelta(days=1)))
    plan = days.with_stored_days(AsOfRange(first, last))
    advised = read_history(spark, history, first, last) if history else plan.allocation
    return adherence(advised, realized_cells(plan.days, plan.cfg, first, last), plan.cfg)


def rpm_change_drivers(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Why each market's RPM moved against the previous window: yield per cell, or traffic between cells."""
    curr = to_date(as_of)
    p = _plan(spark, folder, curr)
    prev = curr - dt.timedelta(days=p.cfg.days)
    return reports.rpm_change_drivers(p.for_runs(AsOfRange(prev, curr, p.cfg.days)).cells, prev, curr)


def rpm_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """When each advertiser's daily RPM in a market moved to a new lasting level."""
    history = _history(spark, folder)
    served = advertiser_allowlist(history.delivery_prepared, history.cfg.advertisers)
    daily = cell_days(history.revenue_prepared, served, ["market", "advertiser"]).where(F.col("receives") > 0)
    return levels.rpm_change_points(daily.withColumn("rpm", rpm("revenue", "receives", history.cfg.per)))


# revenue over time --------------------------------------------------------------------------
def cohort_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Push revenue earned so far by each user cohort and market."""
    history = _history(spark, folder)
    return revenue.cohort_revenue(history.revenue_prepared, history.delivery_prepared, history.cfg)


def revenue_month_close(spark: SparkSession, folder: str, close_days: int = 5) -> DataFrame:
    """Monthly revenue per network as booked at close, and what changed afterwards."""
    return revenue.revenue_month_close(load_tables(spark, folder).revenue, close_days)


def revenue_completion(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """What each network's recent push revenue will come to once late reports are in."""
    return revenue.revenue_completion(load_tables(spark, folder).revenue, to_date(as_of))


def delivery_outages(spark: SparkSession, folder: str, first_day: DateLike = "2024-02-15",
                     last_day: DateLike = "2024-03-31", drop: float = 0.5) -> DataFrame:
    """Runs of hours in which a market's deliveries collapsed, with the traffic lost."""
    return anomalies.delivery_outages(load_tables(spark, folder).delivery, RunConfig(), to_date(first_day), to_date(last_day), drop)


def revenue_outlier_impact(spark: SparkSession, folder: str, as_of: DateLike = DEFAULT_AS_OF, factor: float = 100,
                           out: str | None = None) -> DataFrame:
    """Cells whose window RPM rests on revenue rows far above their placement's usual amount.

    The rows are written to the table ``revenue_outliers`` for review."""
    p = _plan(spark, folder, as_of)
    review = os.path.join(out or run_folder(spark, "revenue_outliers"), "revenue_outliers")
    found = anomalies.revenue_outliers(p.revenue_prepared, p.tables.revenue, p.cfg, factor)
    found.write.mode("overwrite").parquet(review)
    return anomalies.outlier_impact(p.cells, spark.read.schema(found.schema).parquet(review), p.cfg)
