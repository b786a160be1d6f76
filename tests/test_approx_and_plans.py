"""Approximate statistics meet their error bounds; plans have the shape
the library promises (pushed filters, broadcast lookups, no Python)."""

import os

from pyspark.sql import functions as F

from pushyield import jobs
from pushyield.config import RunConfig
from pushyield.plans.allocation_plan import AllocationPlan


def test_approx_distinct_widgets_within_bounds(spark, sf01):
    exact = {}
    for r in spark.read.parquet(os.path.join(sf01, "revenue_daily.parquet")).collect():
        if (r["category"] or "").rstrip().lower() == "push" and (r["revenue"] or 0) > 0 and r["widget_id"] is not None:
            name = r["revenuestream"] and r["revenuestream"].rstrip(" ")
            if name and len(name) == 4 and name[:3].lower() == "net" and name[3].isalpha():
                name = "Net" + name[3].upper()
            exact.setdefault((r["date"], name), []).append(r["widget_id"].rstrip(" "))
    got = {(r["date"], r["revenuestream"]): r for r in jobs.approx_distinct_widgets(spark, sf01).collect()}
    assert got.keys() == exact.keys() and any(name is None for _, name in got)
    assert all(got[k]["rows"] == len(v) for k, v in exact.items())
    errs = [abs(got[k]["widgets"] - len(set(v))) / len(set(v)) for k, v in exact.items()]
    assert max(errs) <= 0.10 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_approx_quantiles_rank_bound(spark, sf01):
    got = {r["market"]: r for r in jobs.approx_rpm_quantiles(spark, sf01).collect()}
    series = AllocationPlan.from_folder(spark, sf01, RunConfig()).daily_series
    values = {}
    for r in series.select("market", "rpm").collect():
        values.setdefault(r["market"], []).append(r["rpm"])
    for m, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[m]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[m][col]
            lo = sum(x < v for x in vals) + 1
            hi = sum(x <= v for x in vals)
            assert hi >= (q - 0.01) * n and lo <= (q + 0.01) * n


def _plan_text(df):
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_window_filters_reach_the_scan(spark, sf01):
    plan = AllocationPlan.from_folder(spark, sf01, RunConfig())
    text = _plan_text(plan.allocation)
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2024-03-11), LessThanOrEqual(date,2024-03-24)]" in text
    assert ("PushedFilters: [IsNotNull(timeslice), GreaterThanOrEqual(timeslice,2024-03-11T04:00), "
            "LessThan(timeslice,2024-03-25T04:00)]") in text
    assert "BroadcastHashJoin" in text and "BroadcastNestedLoopJoin" not in text
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in text


def test_columns_are_pruned(spark, sf01):
    text = _plan_text(jobs.period_rpm(spark, sf01))
    assert ("ReadSchema: struct<timeslice:timestamp_ntz,date:date,userclass:date,country:string,advertiser:string,"
            "platform:string,receives:bigint>") in text
    assert "ReadSchema: struct<date:date,country:string,offer_type:string,revenuestream:string,widget_id:string," \
           "platform:string,category:string,revenue:decimal(19,4)>" in text


def test_facts_are_shuffled_once_for_period_and_trend(spark, sf01):
    """The period and trend branches share one exchange of the facts."""
    df = jobs.allocation(spark, sf01)
    df.collect()
    assert "ReusedExchange" in df._jdf.queryExecution().executedPlan().toString()


def test_sampled_rpm_is_exact_at_full_fraction_and_close_at_half(spark, sf01):
    from pushyield.operators.cells import known_advertiser
    plan = AllocationPlan.from_folder(spark, sf01, RunConfig())
    rev = {r[0]: float(r[1]) for r in plan.revenue_prepared.groupBy("market").agg(F.sum("revenue")).collect()}
    rec = {r[0]: r[1] for r in plan.delivery_prepared.where(known_advertiser(plan.cfg))
           .groupBy("market").agg(F.sum("receives")).collect()}
    full = {r["market"]: r for r in jobs.sampled_rpm_estimate(spark, sf01, fraction=1.0).collect()}
    for m, r in full.items():
        assert abs(r["rpm"] - 1000 * rev[m] / rec[m]) < 1e-9 * max(1.0, r["rpm"])
    half = {r["market"]: r["rpm"] for r in jobs.sampled_rpm_estimate(spark, sf01, fraction=0.5).collect()}
    for m in ("US", "Other"):
        assert abs(half[m] - full[m]["rpm"]) / full[m]["rpm"] < 0.25


def _fact_scans(df):
    text = _plan_text(df).split("Initial Plan")[-1]
    return [sum(line.startswith("Location:") and f"{fact}.parquet" in line for line in text.splitlines())
            for fact in ("delivery_rollup", "revenue_daily")]


def test_each_fact_is_scanned_once(spark, sf01):
    """Reports with several branches read day groups that one scan of each fact wrote."""
    assert _fact_scans(AllocationPlan.from_folder(spark, sf01, RunConfig()).days) == [1, 1]
    for job in (jobs.allocation_as_written, jobs.allocation_reconciliation, jobs.dense_allocation_grid,
                jobs.trend_alerts, jobs.rpm_band_rejects, jobs.allocation_backtest):
        assert _fact_scans(job(spark, sf01)) == [0, 0], job.__name__
    assert _fact_scans(jobs.cohort_age_profile(spark, sf01)) == [1, 0]
    assert _fact_scans(jobs.widget_revenue_ranking(spark, sf01)) == [0, 0]


def test_row_receives_quantiles_on_known_rows(spark):
    from pushyield.operators.approx import row_receives_quantiles
    rows = [("us ", "IOS", n) for n in range(1, 101)] + [("US", "ios", None), ("FR", None, 7)]
    delivery = spark.createDataFrame(rows, "country string, platform string, receives long")
    got = {(r["market"], r["platform"]): tuple(r)[2:] for r in row_receives_quantiles(delivery, RunConfig()).collect()}
    assert got == {("US", "ios"): (100, 50, 90, 99), ("Other", None): (1, 7, 7, 7)}
