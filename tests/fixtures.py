"""Small hand-built input tables (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from pushyield.sources.schemas import AGE_RANGES_SCHEMA, DELIVERY_SCHEMA, REVENUE_SCHEMA, WIDGET_BUCKETS_SCHEMA
from pushyield.sources.tables import Tables

AS_OF = dt.date(2024, 1, 29)  # window 2024-01-15 .. 2024-01-28

WIDGETS = [("NetA", "1", "young"), ("NetB", "2", "young"), ("NetA", "3", "old"), ("NetZ", "9", "young")]
RANGES = [(0, 30, "young"), (30, 100000, "old")]


def day(n: int) -> dt.date:
    """Day n of the window, 1 = oldest."""
    return AS_OF - dt.timedelta(days=15 - n)


def hour(d: dt.date, h: int = 12) -> dt.datetime:
    return dt.datetime.combine(d, dt.time(h))


def rev_row(d, stream, amount, widget=None, country="US", offer="direct", platform="mobile", category="push"):
    widget = widget or {"neta": "1", "netb": "2", "netz": "9"}.get(stream.strip().lower(), "1")
    return (d, country, offer, stream, widget, platform, category,
            None if amount is None else Decimal(str(amount)), hour(d + dt.timedelta(days=1), 6))


def del_row(ts, adv, receives, country="US", platform="mobile", cohort_days=5, clicks=0):
    d = (ts - dt.timedelta(hours=4)).date() if ts else None
    return (ts, d, None if d is None else d - dt.timedelta(days=cohort_days), country, adv, platform,
            receives, clicks, ts + dt.timedelta(hours=2))


def tables(spark: SparkSession, revenue, delivery, widgets=WIDGETS, ranges=RANGES) -> Tables:
    return Tables(spark.createDataFrame(revenue, REVENUE_SCHEMA), spark.createDataFrame(delivery, DELIVERY_SCHEMA),
                  spark.createDataFrame(widgets, WIDGET_BUCKETS_SCHEMA), spark.createDataFrame(ranges, AGE_RANGES_SCHEMA))


def golden(spark: SparkSession) -> Tables:
    """Two advertisers in one US segment over three days.

    NetA earns 6 per 1000 receives, rising 1 per day; NetB a flat 2."""
    rev, dl = [], []
    for n, a_rpm in ((12, 5.0), (13, 6.0), (14, 7.0)):
        rev.append(rev_row(day(n), "NetA", a_rpm))
        rev.append(rev_row(day(n), "NetB", 2.0))
        dl.append(del_row(hour(day(n)), "NetA", 1000))
        dl.append(del_row(hour(day(n)), "NetB", 1000))
    return tables(spark, rev, dl)
