"""Market and business-day expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from pushyield.config import RunConfig


def market_of(country: str | Column, cfg: RunConfig) -> Column:
    """Country (already normalized) to market: listed codes keep their code,
    everything else, NULL and the empty string included, is the catch-all."""
    c = F.col(country) if isinstance(country, str) else country
    return F.when(c.isin(list(cfg.markets)), c).otherwise(F.lit(cfg.other_market))


def shifted(ts: str | Column, hours: int) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return c + F.make_dt_interval(F.lit(0), F.lit(hours))


def business_date(ts: str | Column, cfg: RunConfig) -> Column:
    """Reporting day of a delivery hour: the timestamp moved by a fixed
    offset (no daylight saving), then truncated to its date."""
    return F.to_date(shifted(ts, cfg.offset_hours))


def timeslice_bounds(first_day: dt.date, last_day: dt.date, cfg: RunConfig) -> tuple[dt.datetime, dt.datetime]:
    """Raw timeslice bounds [lo, hi) equivalent to business days
    first_day..last_day, so the filter reaches the Parquet scan unwrapped."""
    lo = dt.datetime.combine(first_day, dt.time()) - dt.timedelta(hours=cfg.offset_hours)
    hi = dt.datetime.combine(last_day + dt.timedelta(days=1), dt.time()) - dt.timedelta(hours=cfg.offset_hours)
    return lo, hi


def ntz(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal, independent of any time zone setting."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
