"""Reports over the allocation's intermediates: drill-downs, rejects, mixes.

Each function takes the DataFrames of an ``AllocationPlan`` (every one keyed
by ``as_of``) and returns a DataFrame.  Facts are always aggregated first.
Shares of a market or a network join the group totals back rather than
using a window, so no market has to fit in one task; windows remain only
where a partition is bounded by configuration (a cell's days, a segment's
advertisers).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pushyield.config import AsOfRange, RunConfig
from pushyield.functions.markets import market_of, shifted
from pushyield.functions.ratios import in_band, rpm, safe_ratio
from pushyield.functions.text import fold
from pushyield.operators.cells import REVENUE_TYPE, known_advertiser
from pushyield.operators.keys import CELL, SEGMENT, null_safe_join, share_within
from pushyield.operators.lookups import CheckedLookups, attach_age_bucket
from pushyield.operators.ranking import top_k_per_group
from pushyield.operators.rollups import KEYS, spread_over_runs
from pushyield.session import stored


def _ratio_rpm(cfg: RunConfig):
    return rpm("revenue", "receives", cfg.per, zero_default=False)


# rejects and orphans --------------------------------------------------------
def volume_floor_rejects(delivery_period: DataFrame, revenue_daily: DataFrame, runs: AsOfRange,
                         cfg: RunConfig) -> DataFrame:
    """Delivery groups under the floor, with the revenue of the same
    (country, advertiser, bucket, platform) that still reaches the RPM."""
    rejected = delivery_period.where(~F.col("passes_floor"))
    rev = (spread_over_runs(revenue_daily, "date", runs, cfg.days)
           .groupBy("as_of", *KEYS).agg(F.sum("revenue").alias("orphan_revenue")))
    joined = null_safe_join(rejected, rev, ["as_of", *KEYS])
    return joined.select("as_of", "country", market_of("country", cfg).alias("market"), "advertiser",
                         "age_bucket", "platform", "receives", "clicks",
                         F.coalesce(F.col("orphan_revenue"), F.lit(0)).cast(REVENUE_TYPE).alias("orphan_revenue"))


def rpm_band_rejects(cells: DataFrame, series: DataFrame, cfg: RunConfig) -> DataFrame:
    """Period cells outside the band and daily rows at or above its top."""
    reason = F.when(F.col("rpm") <= 0, F.lit("not_positive")).otherwise(F.lit("too_high"))
    period = cells.where(~F.col("in_band")).select(
        F.lit("period").alias("scope"), "as_of", "market", F.lit(None).cast("date").alias("date"), "advertiser",
        "age_bucket", "platform", "revenue", "receives", "rpm", reason.alias("reason"))
    daily = series.where(~in_band("rpm", None, cfg.rpm_hi)).select(
        F.lit("daily").alias("scope"), "as_of", "market", "date", "advertiser", "age_bucket", "platform",
        "revenue", "receives", "rpm", reason.alias("reason"))
    return period.unionByName(daily)


def revenue_delivery_orphans(cells: DataFrame) -> DataFrame:
    """Cells with exactly one side: revenue without counted deliveries, or
    counted deliveries without revenue."""
    side = (F.when(F.col("has_revenue") & ~F.col("has_delivery"), F.lit("revenue_only"))
             .when(~F.col("has_revenue") & F.col("has_delivery"), F.lit("delivery_only")))
    return (cells.withColumn("side", side).where(F.col("side").isNotNull())
            .select("as_of", *CELL, "side", "revenue", "receives"))


# drill-downs ----------------------------------------------------------------
def rollup_rpm(cells: DataFrame, group_cols: Sequence[str], cfg: RunConfig, extra=()) -> DataFrame:
    return (cells.groupBy("as_of", *group_cols)
            .agg(F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"),
                 F.sum("receives").cast("long").alias("receives"), *extra)
            .withColumn("rpm", _ratio_rpm(cfg)))


def advertiser_market_rpm(cells: DataFrame, cfg: RunConfig) -> DataFrame:
    extra = (F.count(F.lit(1)).cast("int").alias("cells"),
             F.count(F.when(F.col("in_band"), F.lit(1))).cast("int").alias("in_band_cells"))
    return rollup_rpm(cells, ["market", "advertiser"], cfg, extra).select(
        "as_of", "market", "advertiser", "revenue", "receives", "rpm", "cells", "in_band_cells")


def age_bucket_rpm(cells: DataFrame, cfg: RunConfig) -> DataFrame:
    return rollup_rpm(cells, ["market", "age_bucket"], cfg).select(
        "as_of", "market", "age_bucket", "revenue", "receives", "rpm")


def segment_rpm(period: DataFrame, cfg: RunConfig) -> DataFrame:
    extra = (F.count(F.lit(1)).cast("int").alias("cells"), F.sum("rpm").alias("rpm_sum"))
    return rollup_rpm(period, SEGMENT, cfg, extra).select(
        "as_of", *SEGMENT, "cells", "revenue", "receives", "rpm", "rpm_sum")


def rpm_rollup_totals(cells: DataFrame, cfg: RunConfig) -> DataFrame:
    """Sums at every level from the grand total (0) to the cell (4); a
    rolled-up column is NULL, told apart from a NULL value by its level."""
    agg = (cells.rollup("as_of", *CELL)
           .agg(F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"),
                F.sum("receives").cast("long").alias("receives"),
                F.grouping_id().alias("_gid"), F.grouping("as_of").alias("_g_as_of")))
    level = (F.lit(len(CELL)) - F.bit_count(F.col("_gid") % F.lit(1 << len(CELL)))).cast("int")
    return (agg.where(F.col("_g_as_of") == 0).withColumn("level", level)
            .withColumn("rpm", _ratio_rpm(cfg))
            .select("as_of", "level", *CELL, "revenue", "receives", "rpm"))


def top_cells_by_revenue(cells: DataFrame, k: int) -> DataFrame:
    order = [F.col("revenue").desc_nulls_last(), F.col("advertiser").asc_nulls_first(),
             F.col("age_bucket").asc_nulls_first(), F.col("platform").asc_nulls_first()]
    ranked = top_k_per_group(cells, ["as_of", "market"], order, k, salt_cols=CELL)
    return ranked.select("as_of", "market", F.col("rank").cast("int"), "advertiser", "age_bucket", "platform",
                         "revenue", "rpm")


def click_through_by_cell(delivery_period: DataFrame, cfg: RunConfig) -> DataFrame:
    kept = delivery_period.where(F.col("passes_floor") & known_advertiser(cfg))
    return (kept.groupBy("as_of", market_of("country", cfg).alias("market"), "advertiser", "age_bucket", "platform")
            .agg(F.sum("receives").cast("long").alias("receives"), F.sum("clicks").cast("long").alias("clicks"))
            .withColumn("ctr", safe_ratio("clicks", "receives")))


def other_market_breakdown(revenue_daily: DataFrame, delivery_period: DataFrame, runs: AsOfRange,
                           cfg: RunConfig) -> DataFrame:
    """Countries of the catch-all market: revenue, all and floored receives,
    and each country's share of the market's revenue."""
    other = F.lit(cfg.other_market)
    rev = (spread_over_runs(revenue_daily, "date", runs, cfg.days)
           .where(market_of("country", cfg) == other)
           .select("as_of", "country", F.col("revenue").cast(REVENUE_TYPE).alias("revenue"),
                   F.lit(0).cast("long").alias("receives"), F.lit(0).cast("long").alias("floored_receives")))
    dl = (delivery_period.where(market_of("country", cfg) == other)
          .select("as_of", "country", F.lit(0).cast(REVENUE_TYPE).alias("revenue"), "receives",
                  F.when(F.col("passes_floor"), F.col("receives")).otherwise(F.lit(0)).alias("floored_receives")))
    by_country = (rev.unionByName(dl).groupBy("as_of", "country")
                  .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(REVENUE_TYPE).alias("revenue"),
                       F.sum("receives").cast("long").alias("receives"),
                       F.sum("floored_receives").cast("long").alias("floored_receives")))
    # written once, as the totals are joined back
    return share_within(stored(by_country, "countries"), "revenue", ["as_of"], "revenue_share")


def floor_sensitivity(revenue_daily: DataFrame, delivery_period: DataFrame, runs: AsOfRange, cfg: RunConfig,
                      floors: Sequence[int]) -> DataFrame:
    """Period RPM cells kept and their sums per market under each floor, in
    one pass: every rollup row is tagged with each floor it passes."""
    floors_arr = F.array(*[F.lit(int(f)).cast("long") for f in floors])
    rev = (spread_over_runs(revenue_daily, "date", runs, cfg.days)
           .select("as_of", market_of("country", cfg).alias("market"), "advertiser", "age_bucket", "platform",
                   F.col("revenue").cast(REVENUE_TYPE).alias("revenue"), F.lit(0).cast("long").alias("receives"),
                   F.explode(floors_arr).alias("floor")))
    dl = (delivery_period
          .select("as_of", market_of("country", cfg).alias("market"), "advertiser", "age_bucket", "platform",
                  F.lit(0).cast(REVENUE_TYPE).alias("revenue"), "receives", F.explode(floors_arr).alias("floor"))
          .where(F.col("receives") > F.col("floor")))
    cells = (rev.unionByName(dl).groupBy("floor", "as_of", *CELL)
             .agg(F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"), F.sum("receives").alias("receives"))
             .where(known_advertiser(cfg))
             .withColumn("rpm", rpm("revenue", "receives", cfg.per))
             .where(in_band("rpm", cfg.rpm_lo, cfg.rpm_hi)))
    per_market = (cells.groupBy("floor", "as_of", "market")
                  .agg(F.count(F.lit(1)).alias("cells"), F.sum("revenue").cast("decimal(38,4)").alias("revenue"),
                       F.sum("receives").cast("long").alias("receives")))
    grid = (revenue_daily.sparkSession.range(1)
            .select(F.explode(floors_arr).alias("floor"))
            .select("floor", F.explode(F.sequence(F.lit(runs.first), F.lit(runs.last))).alias("as_of"))
            .select("floor", "as_of", F.explode(F.array(*[F.lit(m) for m in cfg.all_markets])).alias("market")))
    out = grid.join(per_market, ["floor", "as_of", "market"], "left")
    return out.select("floor", "as_of", "market", F.coalesce("cells", F.lit(0)).cast("long").alias("cells"),
                      "revenue", "receives", _ratio_rpm(cfg).alias("rpm"))


# delivery and revenue mixes ---------------------------------------------------
def platform_mix(delivery_prepared: DataFrame) -> DataFrame:
    agg = delivery_prepared.groupBy("market", "platform").agg(F.sum("receives").cast("long").alias("receives"))
    return share_within(agg, "receives", ["market"])


def cohort_age_profile(delivery_prepared: DataFrame) -> DataFrame:
    agg = (delivery_prepared.groupBy("market", "advertiser", "age_bucket")
           .agg(F.coalesce(F.sum("receives"), F.lit(0)).cast("long").alias("receives"),
                F.coalesce(F.sum("clicks"), F.lit(0)).cast("long").alias("clicks")))
    # a group holds one row for each age bucket, so a window stays small
    total = F.sum("receives").over(Window.partitionBy("market", "advertiser"))
    return agg.withColumn("share", F.try_divide(F.col("receives").cast("double"), total.cast("double")))


def hourly_delivery_profile(delivery_prepared: DataFrame, cfg: RunConfig) -> DataFrame:
    hour = F.hour(shifted("timeslice", cfg.offset_hours)).cast("int")
    agg = delivery_prepared.groupBy("market", hour.alias("hour")).agg(F.sum("receives").cast("long").alias("receives"))
    return share_within(agg, "receives", ["market"])


def cohort_age_curve(delivery_prepared: DataFrame, lookups: CheckedLookups) -> DataFrame:
    """Receives and clicks by exact cohort age; aggregated first, then each
    age finds its bucket (a join over a few thousand rows, not the facts)."""
    agg = (delivery_prepared.where(F.col("age_days").isNotNull())
           .groupBy("market", "age_days")
           .agg(F.coalesce(F.sum("receives"), F.lit(0)).cast("long").alias("receives"),
                F.coalesce(F.sum("clicks"), F.lit(0)).cast("long").alias("clicks")))
    bucketed = attach_age_bucket(agg, lookups)
    ctr = F.when(F.col("receives") > 0, F.col("clicks").cast("double") / F.col("receives").cast("double"))
    return bucketed.select("market", F.col("age_days").cast("int"), "age_bucket", "receives", "clicks",
                           ctr.alias("ctr"))


def widget_revenue_ranking(revenue_prepared: DataFrame, k: int) -> DataFrame:
    per_widget = (revenue_prepared.groupBy("revenuestream", "widget_id")
                  .agg(F.sum("revenue").alias("revenue"), F.max("age_bucket").alias("age_bucket")))
    # written once: the totals and the ranks read different columns of it
    shared = share_within(stored(per_widget, "widget_revenue"), "revenue", ["revenuestream"])
    order = [F.col("revenue").desc_nulls_last(), F.col("widget_id").asc_nulls_first()]
    ranked = top_k_per_group(shared, ["revenuestream"], order, k, salt_cols=["widget_id"])
    return ranked.select("revenuestream", F.col("rank").cast("int"), "widget_id", "age_bucket",
                         F.col("revenue").cast(REVENUE_TYPE), "share")


def unmatched_widgets(revenue_prepared: DataFrame, widget_buckets: DataFrame) -> DataFrame:
    """Window revenue whose placement has no bucket, per network and widget;
    known_elsewhere when the widget id is mapped under another network."""
    groups = (revenue_prepared.where(F.col("age_bucket").isNull())
              .groupBy("revenuestream", "widget_id")
              .agg(F.count(F.lit(1)).alias("rows"), F.sum("revenue").alias("revenue"),
                   F.min("date").alias("first_date"), F.max("date").alias("last_date")))
    mapped = widget_buckets.select(fold("widget_id").alias("_k_w"), fold("revenuestream").alias("_k_rs")).distinct()
    joined = groups.join(mapped, fold(groups["widget_id"]) == mapped["_k_w"], "left")
    other = F.col("_k_rs").isNotNull() & ~F.col("_k_rs").eqNullSafe(fold("revenuestream"))
    return (joined.groupBy("revenuestream", "widget_id", "rows", "revenue", "first_date", "last_date")
            .agg(F.coalesce(F.max(other), F.lit(False)).alias("known_elsewhere"))
            .select("revenuestream", "widget_id", "rows", F.col("revenue").cast(REVENUE_TYPE),
                    "first_date", "last_date", "known_elsewhere"))


def unbucketed_delivery(delivery_prepared: DataFrame) -> DataFrame:
    cause = (F.when(F.col("date").isNull() | F.col("userclass").isNull(), F.lit("missing_day"))
             .when(F.col("age_days") < 0, F.lit("negative_age"))
             .otherwise(F.lit("out_of_range")))
    return (delivery_prepared.where(F.col("age_bucket").isNull())
            .groupBy("advertiser", cause.alias("cause"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.coalesce(F.sum("receives"), F.lit(0)).cast("long").alias("receives")))


# trend views ------------------------------------------------------------------
def daily_rpm_change(daily: DataFrame) -> DataFrame:
    w = Window.partitionBy("as_of", *CELL).orderBy("date")
    return (daily.withColumn("prev_date", F.lag("date").over(w))
            .withColumn("prev_rpm", F.lag("rpm").over(w))
            .select("as_of", *CELL, "date", "rpm", "prev_date", "prev_rpm",
                    F.datediff("date", "prev_date").cast("int").alias("gap_days"),
                    (F.col("rpm") - F.col("prev_rpm")).alias("change")))


# allocation views ---------------------------------------------------------------
def allocation_change(allocation_two_days: DataFrame, prev_as_of, curr_as_of) -> DataFrame:
    """Cells of two consecutive runs side by side (one shuffle, NULL keys
    matching): union both runs and regroup by cell."""
    is_prev = F.col("as_of") == F.lit(prev_as_of)
    is_curr = F.col("as_of") == F.lit(curr_as_of)
    merged = (allocation_two_days.groupBy(*CELL)
              .agg(F.max(is_prev).alias("_in_prev"), F.max(is_curr).alias("_in_curr"),
                   F.max(F.when(is_prev, F.col("alloc_by_rpm"))).alias("prev_alloc_by_rpm"),
                   F.max(F.when(is_curr, F.col("alloc_by_rpm"))).alias("curr_alloc_by_rpm"),
                   F.max(F.when(is_prev, F.col("alloc_by_slope"))).alias("prev_alloc_by_slope"),
                   F.max(F.when(is_curr, F.col("alloc_by_slope"))).alias("curr_alloc_by_slope")))
    status = (F.when(F.col("_in_prev") & F.col("_in_curr"), F.lit("kept"))
               .when(F.col("_in_curr"), F.lit("new")).otherwise(F.lit("gone")))
    return merged.select(*CELL, "prev_alloc_by_rpm", "curr_alloc_by_rpm", "prev_alloc_by_slope",
                         "curr_alloc_by_slope",
                         (F.col("curr_alloc_by_rpm") - F.col("prev_alloc_by_rpm")).alias("delta_by_rpm"),
                         status.alias("status"))


def rpm_change_drivers(cells: DataFrame, prev_as_of, curr_as_of) -> DataFrame:
    """What each cell added to the change of its market's RPM between two runs.

    With deliveries on both sides, the change splits into the effect of the
    cell's own RPM (at its mean part of the traffic) and of its part of the
    traffic (at its mean RPM); a cell with one side only is all traffic mix."""
    def of(as_of, column):
        return F.max(F.when(F.col("as_of") == F.lit(as_of), F.col(column)))

    sides = {"prev": prev_as_of, "curr": curr_as_of}
    merged = cells.groupBy(*CELL).agg(*[of(day, c).alias(f"{side}_{c}") for side, day in sides.items() for c in ("revenue", "receives", "rpm")])
    # written once, as the markets' totals are joined back
    merged = stored(merged, "two_periods")
    totals = merged.groupBy("market").agg(*[F.sum(f"{side}_receives").alias(f"{side}_total") for side in sides])
    both = merged.join(totals, "market")

    weight, added = ({side: F.coalesce(F.try_divide(F.lit(scale) * F.coalesce(f"{side}_{c}", F.lit(0)).cast("double"), F.col(f"{side}_total").cast("double")))
                      for side in sides} for c, scale in (("receives", 1.0), ("revenue", 1000.0)))
    change = added["curr"] - added["prev"]
    lasting = (F.col("prev_receives") > 0) & (F.col("curr_receives") > 0)
    rate = (weight["prev"] + weight["curr"]) / 2 * (F.col("curr_rpm") - F.col("prev_rpm"))
    mix = (F.col("prev_rpm") + F.col("curr_rpm")) / 2 * (weight["curr"] - weight["prev"])
    return both.select(*CELL, "prev_rpm", "curr_rpm", change.alias("change"),
                       F.when(change.isNotNull(), F.when(lasting, rate).otherwise(F.lit(0.0))).alias("rate_effect"),
                       F.when(lasting, mix).otherwise(change).alias("mix_effect"))


GRID_METRICS = ("rpm", "share", "slope", "alloc_by_slope", "alloc_by_rpm")


def dimension_values(allocation: DataFrame, dim: str) -> DataFrame:
    """Distinct values (NULL included) of one dimension per run and market."""
    return allocation.select("as_of", "market", dim).distinct()


def dense_grid(allocation: DataFrame, metrics: Sequence[str] = GRID_METRICS) -> DataFrame:
    """Every advertiser x bucket x platform seen within a market (NULL a
    value), with the allocation where the cell has one.  The product is
    formed by equi-joins on the market, so it is exactly the output."""
    keys = ["as_of", "market"]
    adv, bkt, plt = (dimension_values(allocation, dim) for dim in ("advertiser", "age_bucket", "platform"))
    grid = adv.join(bkt, keys).join(plt, keys)
    data = allocation.select("as_of", *CELL, *metrics, F.lit(True).alias("has_data"))
    joined = null_safe_join(grid, data, ["as_of", *CELL])
    return joined.select("as_of", *CELL, F.coalesce("has_data", F.lit(False)).alias("has_data"), *metrics)


def allocation_reconciliation(standard: DataFrame, legacy: DataFrame) -> DataFrame:
    """The standard allocation beside the legacy reading, per cell of either
    (NULL keys matching), with the differences: one union and one regrouping,
    no join."""
    tagged = (standard.select("as_of", *CELL, "rpm", "alloc_by_rpm", F.lit(True).alias("_std"))
              .unionByName(legacy.select("as_of", *CELL, "rpm", "alloc_by_rpm", F.lit(False).alias("_std"))))
    std, leg = F.col("_std"), ~F.col("_std")
    merged = (tagged.groupBy("as_of", *CELL)
              .agg(F.max(F.when(std, F.col("rpm"))).alias("rpm"),
                   F.max(F.when(leg, F.col("rpm"))).alias("rpm_as_written"),
                   F.max(F.when(std, F.col("alloc_by_rpm"))).alias("alloc_by_rpm"),
                   F.max(F.when(leg, F.col("alloc_by_rpm"))).alias("alloc_by_rpm_as_written"),
                   F.max(std).alias("_in_std"), F.max(leg).alias("_in_leg")))
    presence = (F.when(F.col("_in_std") & F.col("_in_leg"), F.lit("both"))
                 .when(F.col("_in_std"), F.lit("standard_only")).otherwise(F.lit("as_written_only")))
    return merged.select("as_of", *CELL, "rpm", "rpm_as_written",
                         (F.col("rpm") - F.col("rpm_as_written")).alias("rpm_delta"),
                         "alloc_by_rpm", "alloc_by_rpm_as_written",
                         (F.col("alloc_by_rpm") - F.col("alloc_by_rpm_as_written")).alias("alloc_delta"),
                         presence.alias("presence"))


def trend_alerts(fit: DataFrame, allocation: DataFrame, max_slope: float, min_r_squared: float,
                 min_points: int) -> DataFrame:
    """Cells whose daily RPM falls by more than ``-max_slope`` per day on a
    fit with at least ``min_points`` days and R² of ``min_r_squared``, with
    the traffic share the allocation currently gives them."""
    falling = fit.where((F.col("slope") < F.lit(max_slope)) & (F.col("r_squared") >= F.lit(min_r_squared))
                        & (F.col("points") >= F.lit(min_points)))
    shares = allocation.select("as_of", *CELL, "share", "alloc_by_rpm")
    return null_safe_join(falling, shares, ["as_of", *CELL]).select(
        "as_of", *CELL, "points", "mean_rpm", "slope", "r_squared", "share", "alloc_by_rpm")
