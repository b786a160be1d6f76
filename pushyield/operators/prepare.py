"""Typed, normalized, labelled fact rows of a window.

Revenue: the push category only, the advertiser label (indirect offers sell
through the house label, everything else is the paying network), the
configured advertisers only, market and placement age bucket.

Delivery: the business day of each hour, cohort age in days from the
*stored* day, age bucket and market.

Both scans filter on raw columns so the day bounds reach the Parquet reader.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushyield.config import RunConfig
from pushyield.functions.markets import business_date, market_of, ntz, timeslice_bounds
from pushyield.functions.text import canonical_name, lower_text, rtrim, upper_code
from pushyield.operators.lookups import CheckedLookups, attach_age_bucket, attach_widget_bucket


def trailing_window(df: DataFrame, day_col: str, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Rows whose day lies in first_day..last_day, both inclusive; a filter
    on the raw column, so it reaches the Parquet scan."""
    return df.where(F.col(day_col).between(F.lit(first_day), F.lit(last_day)))


def category_filter(revenue: DataFrame, category: str) -> DataFrame:
    """Keep one product line (compared in normal form)."""
    return revenue.where(lower_text("category") == F.lit(category.lower()))


def advertiser_allowlist(df: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Keep the listed advertisers (already in canonical spelling)."""
    return df.where(F.col("advertiser").isin(list(names)))


def normalize_revenue(revenue: DataFrame, cfg: RunConfig) -> DataFrame:
    """Revenue rows in normal form, with advertiser label and market."""
    names = cfg.canonical_names
    r = revenue.select(
        "date",
        upper_code("country").alias("country"),
        lower_text("offer_type").alias("offer_type"),
        canonical_name("revenuestream", [n for n in names if n != cfg.indirect_label]).alias("revenuestream"),
        rtrim("widget_id").alias("widget_id"),
        lower_text("platform").alias("platform"),
        lower_text("category").alias("category"),
        "revenue",
        "loaded_at",
    )
    label = F.when(F.col("offer_type") == F.lit(cfg.indirect_offer), F.lit(cfg.indirect_label)) \
             .otherwise(F.col("revenuestream"))
    return r.withColumns({"advertiser": canonical_name(label, names), "market": market_of("country", cfg)})


def prepare_revenue(revenue: DataFrame, lookups: CheckedLookups, cfg: RunConfig,
                    first_day: dt.date | None, last_day: dt.date | None,
                    advertisers: tuple[str, ...] | None = None) -> DataFrame:
    """Window revenue feeding the allocation: push category, configured
    advertisers, with the placement's age bucket (NULL when unmapped).
    Without bounds, the revenue of all dates."""
    rows = revenue if first_day is None else trailing_window(revenue, "date", first_day, last_day)
    r = normalize_revenue(rows, cfg)
    r = advertiser_allowlist(category_filter(r, cfg.category), advertisers or cfg.advertisers)
    r = attach_widget_bucket(r, lookups)
    return r.select("date", "country", "market", "advertiser", "revenuestream", "widget_id",
                    "age_bucket", "platform", "revenue", "loaded_at")


def normalize_delivery(delivery: DataFrame, cfg: RunConfig) -> DataFrame:
    """Delivery rows in normal form with business day, cohort age and market."""
    return delivery.select(
        "timeslice",
        business_date("timeslice", cfg).alias("business_date"),
        "date",
        "userclass",
        upper_code("country").alias("country"),
        canonical_name("advertiser", cfg.canonical_names).alias("advertiser"),
        lower_text("platform").alias("platform"),
        F.datediff("date", "userclass").alias("age_days"),
        "receives",
        "clicks",
        "ingested_at",
    ).withColumn("market", market_of("country", cfg))


def delivery_window(delivery: DataFrame, cfg: RunConfig, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Rows whose business day lies in first_day..last_day, filtered on the
    raw timeslice so both bounds are pushed to the scan."""
    lo, hi = timeslice_bounds(first_day, last_day, cfg)
    return delivery.where((F.col("timeslice") >= ntz(lo))
                          & (F.col("timeslice") < ntz(hi)))


def prepare_delivery(delivery: DataFrame, lookups: CheckedLookups, cfg: RunConfig,
                     first_day: dt.date | None, last_day: dt.date | None) -> DataFrame:
    """Window deliveries with business day, cohort age in days and bucket.
    Without bounds, the deliveries of all dates."""
    rows = delivery if first_day is None else delivery_window(delivery, cfg, first_day, last_day)
    d = normalize_delivery(rows, cfg)
    d = attach_age_bucket(d, lookups)
    return d.select("timeslice", "business_date", "date", "userclass", "country", "market", "advertiser",
                    "platform", "age_days", "age_bucket", "receives", "clicks", "ingested_at")
