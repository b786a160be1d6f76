"""Day-over-day change and backtest against their definitions."""

import datetime as dt

import pytest

from pushyield import jobs
from pushyield.config import DEFAULT_AS_OF
from tests.compare import duckdb_rows


def _key(r):
    return (r["market"], r["advertiser"], r["age_bucket"], r["platform"])


def test_allocation_change_pairs_two_runs(spark, sf01):
    change = {_key(r): r for r in jobs.allocation_change(spark, sf01).collect()}
    curr = {_key(r): r for r in jobs.allocation(spark, sf01, DEFAULT_AS_OF).collect()}
    prev = {_key(r): r for r in jobs.allocation(spark, sf01, DEFAULT_AS_OF - dt.timedelta(days=1)).collect()}
    assert set(change) == set(curr) | set(prev)
    for k, r in change.items():
        assert r["status"] == ("kept" if k in curr and k in prev else "new" if k in curr else "gone")
        if k in curr:
            assert r["curr_alloc_by_rpm"] == pytest.approx(curr[k]["alloc_by_rpm"])
        if k in prev:
            assert r["prev_alloc_by_slope"] == pytest.approx(prev[k]["alloc_by_slope"])
        if k in curr and k in prev and curr[k]["alloc_by_rpm"] is not None:
            assert r["delta_by_rpm"] == pytest.approx(curr[k]["alloc_by_rpm"] - prev[k]["alloc_by_rpm"])


REALIZED = """
WITH wb AS (SELECT lower(rtrim(revenuestream)) k_rs, lower(rtrim(widget_id)) k_w, age_bucket FROM widget_buckets),
r AS (
  SELECT CASE WHEN upper(rtrim(country)) IN ('US','GB','CA','IN') THEN upper(rtrim(country)) ELSE 'Other' END m,
         CASE lower(rtrim(CASE WHEN lower(rtrim(offer_type)) = 'indirect' THEN 'House Feed' ELSE revenuestream END))
           WHEN 'neta' THEN 'NetA' WHEN 'netb' THEN 'NetB' WHEN 'netc' THEN 'NetC' WHEN 'netd' THEN 'NetD'
           WHEN 'house feed' THEN 'House Feed' END a,
         wb.age_bucket b, lower(rtrim(platform)) p, revenue
  FROM revenue_daily LEFT JOIN wb ON wb.k_rs = lower(rtrim(revenuestream)) AND wb.k_w = lower(rtrim(widget_id))
  WHERE date = DATE '{day}' AND lower(rtrim(category)) = 'push'),
d AS (
  SELECT CASE WHEN upper(rtrim(country)) IN ('US','GB','CA','IN') THEN upper(rtrim(country)) ELSE 'Other' END m,
         CASE lower(rtrim(advertiser)) WHEN 'neta' THEN 'NetA' WHEN 'netb' THEN 'NetB' WHEN 'netc' THEN 'NetC'
           WHEN 'netd' THEN 'NetD' WHEN 'house feed' THEN 'House Feed' ELSE rtrim(advertiser) END a,
         ar.age_bucket b, lower(rtrim(platform)) p, receives
  FROM delivery_rollup LEFT JOIN age_ranges ar
    ON date_diff('day', userclass, date) >= ar.lo_days AND date_diff('day', userclass, date) < ar.hi_days
  WHERE CAST(timeslice - INTERVAL 4 HOUR AS DATE) = DATE '{day}')
SELECT m, a, b, p, sum(revenue), sum(receives) FROM (
  SELECT m, a, b, p, revenue, 0 AS receives FROM r WHERE a IS NOT NULL
  UNION ALL SELECT m, a, b, p, 0, coalesce(receives, 0) FROM d) u
GROUP BY m, a, b, p
"""


def test_backtest_matches_definition(spark, sf01):
    day = dt.date(2024, 3, 20)
    got = {(r["market"], r["age_bucket"], r["platform"]): r
           for r in jobs.allocation_backtest(spark, sf01, day, day).collect()}
    _, rows = duckdb_rows(REALIZED.format(day=day.isoformat()), sf01)
    realized = {tuple(r[:4]): (float(r[4] or 0), float(r[5] or 0)) for r in rows}
    alloc = jobs.allocation(spark, sf01, day).collect()
    segs = {}
    for r in alloc:
        rev, rec = realized.get(_key(r), (0.0, 0.0))
        cell_rpm = 1000 * rev / rec if rec else 0.0
        s = segs.setdefault((r["market"], r["age_bucket"], r["platform"]), [0.0, 0.0, 0.0])
        s[0] += (r["alloc_by_rpm"] or 0.0) * cell_rpm
        s[1] += rev
        s[2] += rec
    assert set(got) == set(segs)
    for k, (recommended, rev, rec) in segs.items():
        assert got[k]["recommended_rpm"] == pytest.approx(recommended)
        actual = 1000 * rev / rec if rec else None
        if actual is None:
            assert got[k]["actual_rpm"] is None
        else:
            assert got[k]["actual_rpm"] == pytest.approx(actual)


def test_reconciliation_pairs_both_readings(spark, sf01):
    rec = {_key(r): r for r in jobs.allocation_reconciliation(spark, sf01).collect()}
    std = {_key(r): r for r in jobs.allocation(spark, sf01).collect()}
    leg = {_key(r): r for r in jobs.allocation_as_written(spark, sf01).collect()}
    assert set(rec) == set(std) | set(leg)
    for k, r in rec.items():
        assert r["presence"] == ("both" if k in std and k in leg else "standard_only" if k in std else "as_written_only")
        if k in std:
            assert r["alloc_by_rpm"] == pytest.approx(std[k]["alloc_by_rpm"])
        if k in leg:
            assert r["rpm_as_written"] == pytest.approx(leg[k]["rpm"])
        if k in std and k in leg:
            assert r["rpm_delta"] == pytest.approx(std[k]["rpm"] - leg[k]["rpm"])


def test_trend_alerts_select_falling_cells(spark, sf01):
    alerts = {_key(r): r for r in jobs.trend_alerts(spark, sf01, max_slope=-0.02, min_r_squared=0.1,
                                                   min_points=3).collect()}
    fit = jobs.trend_fit_stats(spark, sf01).collect()
    alloc = {_key(r): r for r in jobs.allocation(spark, sf01).collect()}
    want = {_key(r) for r in fit if r["slope"] is not None and r["slope"] < -0.02
            and r["r_squared"] is not None and r["r_squared"] >= 0.1 and r["points"] >= 3}
    assert want and set(alerts) == want
    for k, r in alerts.items():
        assert r["share"] == (alloc[k]["share"] if k in alloc else None)


def test_history_job_rows_equal_each_days_allocation(spark, sf01, scratch):
    from pyspark.sql import functions as F

    from tests.compare import same_rows
    first, last = dt.date(2024, 3, 1), dt.date(2024, 3, 3)
    hist = jobs.allocation_history(spark, sf01, first, last, out=scratch)
    assert {r[0] for r in hist.select("as_of").distinct().collect()} == {first, first + dt.timedelta(days=1), last}
    for d in (first, last):
        part = hist.where(F.col("as_of") == F.lit(d)).drop("as_of")
        single = jobs.allocation(spark, sf01, d).select(*part.columns)
        assert same_rows([tuple(r) for r in part.collect()], [tuple(r) for r in single.collect()]) is None
