"""Core jobs equal their DuckDB statements on generated dirty tables.

All rows are made up for the test: dirty spellings, NULLs, rows outside
the window, negative counts, negative cohort ages and exact repeats."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pushyield import jobs
from pushyield.sources.schemas import AGE_RANGES_SCHEMA, DELIVERY_SCHEMA, REVENUE_SCHEMA, WIDGET_BUCKETS_SCHEMA
from pushyield.sql import job_statements
from tests.compare import duckdb_rows, same_rows

COUNTRIES = ["US", "us ", "GB", " gb", "FR", None, "", "IN"]
STREAMS = ["NetA", "neta", "NetB ", "NetZ", "NETD", None]
ADVERTISERS = ["NetA", "neta", "NetB", "House Feed", "house feed ", "Unknown", None, "NetX", "NetC"]
PLATFORMS = ["mobile", "MOBILE ", "desktop", None]
WIDGETS = [("NetA", "1", "d00_02"), ("NetB", "2", "d03_06"), ("NetZ", "3", "d07_13"), ("NetA", "2", "d90_up"),
           ("NetD", "1", "d30_89")]
RANGES = [(0, 3, "d00_02"), (3, 7, "d03_06"), (7, 14, "d07_13"), (14, 30, "d14_29"), (30, 90, "d30_89"),
          (90, 100000, "d90_up")]
FIRST = dt.date(2024, 3, 9)


def revenue_rows():
    return st.tuples(st.integers(0, 17), st.sampled_from(COUNTRIES),
                     st.sampled_from(["direct", "indirect", "Indirect ", None]), st.sampled_from(STREAMS),
                     st.sampled_from(["1", "2", "3 ", None]), st.sampled_from(PLATFORMS),
                     st.sampled_from(["push", "Push ", "display", None]),
                     st.one_of(st.none(), st.integers(-50, 900)))


def delivery_rows():
    return st.tuples(st.integers(0, 17 * 24), st.one_of(st.none(), st.integers(-3, 120)), st.sampled_from(COUNTRIES),
                     st.sampled_from(ADVERTISERS), st.sampled_from(PLATFORMS),
                     st.one_of(st.none(), st.integers(-20, 700)), st.one_of(st.none(), st.integers(0, 9)))


def build(folder, spark, revenue, delivery):
    rev = []
    for d, c, o, s, w, p, cat, amount in revenue:
        day = FIRST + dt.timedelta(days=d)
        rev.append((day, c, o, s, w, p, cat, None if amount is None else Decimal(amount) / 100,
                    dt.datetime.combine(day + dt.timedelta(days=1), dt.time(6))))
    dl = []
    for h, age, c, a, p, rec, clk in delivery:
        ts = dt.datetime.combine(FIRST, dt.time()) + dt.timedelta(hours=h)
        dl.append((ts, ts.date(), None if age is None else ts.date() - dt.timedelta(days=age), c, a, p, rec, clk,
                   ts + dt.timedelta(hours=2)))
    rev += rev[:3]  # exact repeats
    dl += dl[:3]
    tables = {"revenue_daily": (rev, REVENUE_SCHEMA), "delivery_rollup": (dl, DELIVERY_SCHEMA),
              "widget_buckets": (WIDGETS, WIDGET_BUCKETS_SCHEMA), "age_ranges": (RANGES, AGE_RANGES_SCHEMA)}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))


CHECKED = ["period_rpm", "cell_period_totals", "daily_rpm", "trend_slopes", "allocation", "allocation_as_written",
           "period_rpm_deduped", "daily_rpm_pooled", "floor_sensitivity", "rpm_band_rejects", "revenue_delivery_orphans",
           "volume_floor_rejects", "text_variant_audit", "revenue_quarantine", "delivery_quarantine"]


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture,
                                                                HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(revenue_rows(), min_size=5, max_size=60), st.lists(delivery_rows(), min_size=5, max_size=120))
def test_core_jobs_on_generated_tables(spark, revenue, delivery):
    folder = tempfile.mkdtemp(prefix="pushyield-gen-")
    build(folder, spark, revenue, delivery)
    for name in CHECKED:
        df = getattr(jobs, name)(spark, folder)
        cols, expected = duckdb_rows(job_statements()[name], folder)
        assert df.columns == cols, name
        problem = same_rows([tuple(r) for r in df.collect()], expected)
        assert problem is None, f"{name}: {problem}"
