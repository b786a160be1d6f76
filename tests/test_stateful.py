"""Backfill resume, merges and the incremental refresh obey their laws."""

import datetime as dt
import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from pushyield import jobs
from pushyield.config import RunConfig
from pushyield.operators.lookups import check_lookups
from pushyield.plans import replace
from pushyield.plans.allocation_plan import AllocationPlan
from pushyield.plans.history import backfill_history, read_history
from pushyield.plans.incremental import read_daily_rpm, refresh_daily_rpm
from pushyield.plans.merges import LatestRowTable, clock_cutoffs, delivery_grain_form, delivery_table, latest_per_key
from pushyield.plans.merges import revenue_line_form, revenue_table
from pushyield.sources.tables import load_tables
from tests.compare import same_rows


def _same(a, b):
    return same_rows([tuple(r) for r in a.collect()], [tuple(r) for r in b.select(*a.columns).collect()])


def test_history_resumes_and_matches_single_runs(spark, sf01, scratch):
    t = load_tables(spark, sf01)
    path = os.path.join(scratch, "history")
    first, mid, last = dt.date(2024, 3, 20), dt.date(2024, 3, 21), dt.date(2024, 3, 23)
    backfill_history(spark, t, RunConfig(), first, mid, path, chunk_days=2)  # a run that stopped early
    marks_before = spark.read.parquet(path + "_progress").count()
    backfill_history(spark, t, RunConfig(), first, last, path, chunk_days=2)
    marks = spark.read.parquet(path + "_progress").select("as_of").collect()
    assert marks_before == 2 and len(marks) == 4 and len({m[0] for m in marks}) == 4
    hist = read_history(spark, path, first, last)
    for d in (first, last):
        single = AllocationPlan(t, RunConfig(as_of=d)).allocation.select(*hist.columns)
        assert _same(hist.where(F.col("as_of") == F.lit(d)), single) is None


def test_revenue_merge_is_batch_independent_and_idempotent(spark, sf01, scratch):
    source = revenue_line_form(load_tables(spark, sf01).revenue)
    weekly = revenue_table(spark, os.path.join(scratch, "weekly"))
    weekly.catch_up(source, clock_cutoffs(source, "loaded_at", dt.timedelta(days=7)))
    once = revenue_table(spark, os.path.join(scratch, "once"))
    hi = source.select(F.max("loaded_at")).first()[0]
    once.catch_up(source, [hi])
    once.apply(source, hi)  # re-applying every load changes nothing
    expected = latest_per_key(source, weekly.keys, weekly.order)
    assert _same(weekly.read().select(*source.columns), expected) is None
    assert _same(once.read().select(*source.columns), expected) is None


def test_delivery_merge_batches(spark, sf01, scratch):
    source = delivery_grain_form(load_tables(spark, sf01).delivery, RunConfig())
    table = delivery_table(spark, os.path.join(scratch, "hourly"))
    cuts = clock_cutoffs(source, "ingested_at", dt.timedelta(days=10))
    table.catch_up(source, cuts[:2])
    table.catch_up(source, cuts)  # resumes after the recorded load time
    expected = latest_per_key(source, table.keys, table.order)
    assert _same(table.read().select(*source.columns), expected) is None


def test_incremental_refresh_equals_full_daily(spark, sf01, scratch):
    t = load_tables(spark, sf01)
    lookups = check_lookups(t.widget_buckets, t.age_ranges)
    cfg = RunConfig()
    path = os.path.join(scratch, "daily")
    loads = t.revenue.select(F.col("loaded_at").alias("c")).unionByName(t.delivery.select(F.col("ingested_at").alias("c")))
    cuts = clock_cutoffs(loads, "c", dt.timedelta(days=20))
    for cut in cuts:
        refresh_daily_rpm(spark, t, lookups, cfg, path, cut)
    assert refresh_daily_rpm(spark, t, lookups, cfg, path, cuts[-1]) == []  # nothing new
    got = read_daily_rpm(spark, path)
    plan = AllocationPlan(t, cfg.with_(days=120, as_of=dt.date(2024, 4, 20)), None, lookups)
    full = plan.daily_cells.where("rpm < 15 AND advertiser IN ('NetA', 'NetB', 'NetC', 'NetD')").select(*got.columns)
    assert _same(got, full) is None


def test_csv_ingest_round_trip_and_quarantine(spark, scratch):
    from decimal import Decimal

    from pushyield.sources.csv_ingest import ingest_revenue_csv, read_malformed, write_revenue_csv
    from pushyield.sources.schemas import REVENUE_SCHEMA
    ts = dt.datetime(2024, 2, 2, 6, 0, 0, 123456)
    # made-up rows: blanks, case, an empty string and NULLs must survive
    rows = [(dt.date(2024, 2, 1), " us ", "Direct", "NetA", "10", "mobile ", "push", Decimal("1.2500"), ts),
            (dt.date(2024, 2, 1), "", None, None, None, None, None, None, ts),
            (dt.date(2024, 2, 1), "GB", "direct", "NetB", "11", "desktop", "push", Decimal("-0.0100"), ts)]
    src = spark.createDataFrame(rows + rows[:1], REVENUE_SCHEMA)
    path = os.path.join(scratch, "csv")
    write_revenue_csv(src, path)
    with open(os.path.join(path, "bad.csv"), "w") as fh:  # made-up malformed lines
        fh.write("date,country,offer_type,revenuestream,widget_id,platform,category,revenue,loaded_at\n")
        fh.write("2024-02-01,US,direct\n2024-02-30,US,direct,NetA,1,mobile,push,1.0,2024-02-02 06:00:00.000000\n")
    typed = ingest_revenue_csv(spark, path, os.path.join(scratch, "ingested"))
    assert typed.exceptAll(src).count() == 0 and src.exceptAll(typed).count() == 0
    bad = read_malformed(spark, os.path.join(scratch, "ingested")).collect()
    assert len(bad) == 2 and all(r["file"].endswith("bad.csv") for r in bad)


def test_registered_merge_jobs_run(spark, sf01, scratch):
    df = jobs.revenue_latest_merge(spark, sf01, out=scratch, batch_days=30)
    lines = ["date", "country", "offer_type", "revenuestream", "widget_id", "platform", "category"]
    assert df.count() == df.select(*lines).distinct().count()


def test_refresh_clears_a_day_whose_rows_vanish(spark, scratch):
    """A later load that lifts a day's RPM out of the band removes its row."""
    from tests.fixtures import AS_OF, day, del_row, hour, rev_row, tables
    first = rev_row(day(3), "NetA", 1.0)
    late = rev_row(day(3), "NetA", 20.0)
    late = late[:-1] + (late[-1] + dt.timedelta(days=5),)  # loaded five days later
    t = tables(spark, [first, late], [del_row(hour(day(3)), "NetA", 1000)])
    lookups = check_lookups(t.widget_buckets, t.age_ranges)
    path = os.path.join(scratch, "daily")
    cfg = RunConfig(as_of=AS_OF)
    refresh_daily_rpm(spark, t, lookups, cfg, path, first[-1])
    assert read_daily_rpm(spark, path).count() == 1
    refresh_daily_rpm(spark, t, lookups, cfg, path, late[-1])
    assert read_daily_rpm(spark, path).count() == 0


def test_quarantine_splits_a_table_in_one_pass(spark, scratch, sf01):
    bad = jobs.revenue_quarantine(spark, sf01, out=str(scratch))
    clean = spark.read.parquet(f"{scratch}/revenue/status=clean")
    whole = spark.read.parquet(f"{sf01}/revenue_daily.parquet").count()
    assert bad.where("reason is null").isEmpty() and clean.where("reason is not null").isEmpty()
    assert bad.count() > 0 and clean.count() + bad.count() == whole


def test_refresh_needs_only_new_rows_and_redoes_a_stopped_run(spark, scratch, monkeypatch):
    from pushyield.plans import incremental
    from tests.fixtures import AS_OF, day, del_row, hour, rev_row, tables
    first, late = rev_row(day(3), "NetA", 1.0), rev_row(day(3), "NetA", 2.0)
    late = late[:-1] + (late[-1] + dt.timedelta(days=5),)  # loaded five days later
    old, new = tables(spark, [first], [del_row(hour(day(3)), "NetA", 1000)]), tables(spark, [late], [])
    lookups = check_lookups(old.widget_buckets, old.age_ranges)
    path = os.path.join(scratch, "daily")
    cfg = RunConfig(as_of=AS_OF)
    refresh_daily_rpm(spark, old, lookups, cfg, path, first[-1] + dt.timedelta(days=2))

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(incremental, "_replace_days", stop)
        with pytest.raises(InterruptedError):
            refresh_daily_rpm(spark, new, lookups, cfg, path, late[-1])
    refresh_daily_rpm(spark, new, lookups, cfg, path, late[-1])
    assert [r["rpm"] for r in read_daily_rpm(spark, path).where("rpm <> 0").collect()] == [3.0]


def test_latest_rows_are_found_without_sorting(spark, sf01):
    source = revenue_line_form(load_tables(spark, sf01).revenue)
    table = revenue_table(spark, "unused")
    plan = latest_per_key(source, table.keys, table.order)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Sort" not in plan


def test_merges_write_partitions_without_sorting_rows(spark, scratch, monkeypatch):
    """Also with more loads and days than files that a task keeps open."""
    name, seen, partition_by = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.partitionBy
    before = spark.conf.get(name)
    monkeypatch.setattr(replace, "OPEN_FILES", 2)
    monkeypatch.setattr(DataFrameWriter, "partitionBy",
                        lambda self, *cols: seen.append(int(spark.conf.get(name))) or partition_by(self, *cols))
    start = dt.datetime(2024, 3, 1)
    rows = [(f"day {n % 5}", n % 7 or None, n if n % 3 else None, start + dt.timedelta(days=n % 4)) for n in range(400)]
    source = spark.createDataFrame(rows + rows[:50], "day string, key int, value int, at timestamp_ntz").coalesce(1)
    table = LatestRowTable(spark, os.path.join(scratch, "t"), ["day", "key"], ["at", "value"], "day", "at")
    table.catch_up(source, [start + dt.timedelta(days=n) for n in range(4)])
    expected = latest_per_key(source, table.keys, table.order)
    assert _same(table.read().select(*source.columns), expected) is None
    assert seen and min(seen) > 0 and spark.conf.get(name) == before
