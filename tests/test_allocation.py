"""Allocation on hand-built tables: a golden case worked by hand, edge
cases of every threshold, and the laws the allocation must obey."""

import datetime as dt
import pytest
from pyspark.sql import functions as F

from pushyield.config import AsOfRange, RunConfig
from pushyield.operators.lookups import LookupError_, lookup_violations
from pushyield.plans.allocation_plan import AllocationPlan
from tests.compare import same_rows
from tests.fixtures import AS_OF, day, del_row, golden, hour, rev_row, tables

CFG = RunConfig(as_of=AS_OF)


def rows_by_adv(df):
    return {r["advertiser"]: r.asDict() for r in df.collect()}


def test_golden_case(spark):
    alloc = rows_by_adv(AllocationPlan(golden(spark), CFG).allocation)
    a, b = alloc["NetA"], alloc["NetB"]
    assert a["rpm"] == pytest.approx(6.0) and b["rpm"] == pytest.approx(2.0)
    assert a["share"] == pytest.approx(0.75) and b["share"] == pytest.approx(0.25)
    assert a["slope"] == pytest.approx(1.0) and b["slope"] == pytest.approx(0.0)
    lin_a, lin_b = 0.75 * 101 / 100, 0.25 * 100 / 100
    quad_a, quad_b = 0.75 ** 2 * 101 / 100, 0.25 ** 2 * 100 / 100
    assert a["score_linear"] == pytest.approx(lin_a) and b["score_quadratic"] == pytest.approx(quad_b)
    assert a["alloc_by_slope"] == pytest.approx(lin_a / (lin_a + lin_b))
    assert a["alloc_by_rpm"] == pytest.approx(quad_a / (quad_a + quad_b))


def test_thresholds(spark):
    rev = [rev_row(day(1), "NetA", 1.0), rev_row(day(1), "NetB", 1.0), rev_row(day(1), "NetA", 1.0, country="FR"),
           rev_row(day(0), "NetA", 50.0),  # the day before the window
           rev_row(day(15), "NetA", 50.0),  # the run date itself
           rev_row(day(2), "NetA", 50.0, category="display"),
           rev_row(day(2), "neta ", 1.0, category="PUSH "),  # spelled oddly, still NetA push
           rev_row(day(2), "NetZ", 9.0, offer="Indirect "),  # sold through the house label
           rev_row(day(2), "NetA", None)]  # NULL revenue adds nothing
    dl = [del_row(hour(day(1)), "NetA", 500),  # exactly the floor: dropped
          del_row(hour(day(1)), "NetB", 501),
          del_row(hour(day(1)), "House Feed", 1000),
          del_row(hour(day(1)), "NetA", 2000, country="FR"),
          del_row(hour(day(1), 3), "NetA", 999999),  # 03:00 belongs to the previous business day
          del_row(hour(day(1)), "Unknown", 5000)]
    cells = {(r["market"], r["advertiser"]): r for r in AllocationPlan(tables(spark, rev, dl), CFG).cells.collect()}
    us_a = cells[("US", "NetA")]
    assert us_a["receives"] == 0 and float(us_a["revenue"]) == 2.0 and us_a["rpm"] == 0.0 and not us_a["in_band"]
    assert cells[("US", "NetB")]["receives"] == 501
    assert cells[("US", "NetB")]["rpm"] == pytest.approx(1000 / 501)
    assert cells[("US", "House Feed")]["rpm"] == pytest.approx(9.0)
    assert cells[("Other", "NetA")]["rpm"] == pytest.approx(0.5)
    assert ("US", "Unknown") not in cells


def test_rpm_band_is_exclusive(spark):
    rev = [rev_row(day(1), "NetA", 15.0), rev_row(day(1), "NetB", 14.99)]
    dl = [del_row(hour(day(1)), "NetA", 1000), del_row(hour(day(1)), "NetB", 1000)]
    period = rows_by_adv(AllocationPlan(tables(spark, rev, dl), CFG).period)
    assert set(period) == {"NetB"}


def test_null_keys_are_groups(spark):
    rev = [rev_row(day(1), "NetA", 3.0, platform=None), rev_row(day(1), "NetA", 2.0, platform=None)]
    dl = [del_row(hour(day(1)), "NetA", 1000, platform=None)]
    alloc = AllocationPlan(tables(spark, rev, dl), CFG).allocation.collect()
    assert len(alloc) == 1 and alloc[0]["platform"] is None and alloc[0]["rpm"] == pytest.approx(5.0)
    assert alloc[0]["share"] == pytest.approx(1.0)


def test_missing_slope_default_and_null(spark):
    rev = [rev_row(day(1), "NetA", 3.0), rev_row(day(2), "NetA", 3.0), rev_row(day(1), "NetZ", 3.0, offer="indirect")]
    dl = [del_row(hour(day(1)), "NetA", 1000), del_row(hour(day(2)), "NetA", 1000),
          del_row(hour(day(1)), "House Feed", 1000)]
    plan = AllocationPlan(tables(spark, rev, dl), CFG)
    zero = rows_by_adv(plan.allocation)
    assert zero["House Feed"]["slope"] == 0.0
    nulls = rows_by_adv(plan.allocation_null_slope)
    assert nulls["House Feed"]["slope"] is None and nulls["House Feed"]["alloc_by_rpm"] is None
    assert nulls["NetA"]["alloc_by_rpm"] == pytest.approx(1.0)
    assert nulls["NetA"]["share"] == pytest.approx(0.5)


def test_shares_sum_to_one_and_equal_slopes(spark, sf01):
    alloc = AllocationPlan.from_folder(spark, sf01, RunConfig()).allocation
    sums = (alloc.groupBy("market", "age_bucket", "platform")
            .agg(F.sum("share").alias("s"), F.sum("alloc_by_slope").alias("a"), F.sum("alloc_by_rpm").alias("b"),
                 F.countDistinct("slope").alias("slopes"), F.collect_list(F.struct("share", "alloc_by_slope")).alias("x"))
            .collect())
    for r in sums:
        assert r["s"] == pytest.approx(1.0) and r["a"] == pytest.approx(1.0) and r["b"] == pytest.approx(1.0)
        if r["slopes"] == 1:
            for p in r["x"]:
                assert p["share"] == pytest.approx(p["alloc_by_slope"])


def test_market_depends_only_on_own_input(spark, sf01):
    from pushyield.sources.tables import Tables, load_tables
    t = load_tables(spark, sf01)
    us = AllocationPlan(t, RunConfig()).allocation.where("market = 'US'")
    changed = Tables(t.revenue.where(F.upper(F.rtrim("country")) == "US"),
                     t.delivery.where(F.upper(F.rtrim("country")) == "US"), t.widget_buckets, t.age_ranges)
    us2 = AllocationPlan(changed, RunConfig()).allocation.where("market = 'US'")
    assert us.exceptAll(us2).count() == 0 and us2.exceptAll(us).count() == 0


def test_many_run_dates_equal_single_runs(spark, sf01):
    """One plan over several run dates gives each date's own allocation."""
    from pushyield.sources.tables import load_tables
    t = load_tables(spark, sf01)
    first, last = dt.date(2024, 3, 10), dt.date(2024, 3, 13)
    multi = AllocationPlan(t, RunConfig(as_of=first), AsOfRange(first, last))
    for d in (first, last):
        single = AllocationPlan(t, RunConfig(as_of=d)).allocation
        part = multi.allocation.where(F.col("as_of") == F.lit(d))
        problem = same_rows([tuple(r) for r in part.drop("as_of").collect()],
                            [tuple(r) for r in single.drop("as_of").collect()])
        assert problem is None, problem


def test_trend_laws(spark):
    from pushyield.operators.trend import trend_slopes
    rows = [(AS_OF, "US", "NetA", "young", "mobile", i, float(v)) for i, v in ((1, 3.0), (2, 5.0), (4, 4.0), (9, 8.0))]
    cols = "as_of date, market string, advertiser string, age_bucket string, platform string, day_index int, rpm double"
    base = spark.createDataFrame(rows, cols)
    s = trend_slopes(base).first()["slope"]
    shifted = trend_slopes(base.withColumn("rpm", F.col("rpm") + 7)).first()["slope"]
    reversed_ = trend_slopes(base.withColumn("day_index", F.lit(15) - F.col("day_index"))).first()["slope"]
    assert shifted == pytest.approx(s) and reversed_ == pytest.approx(-s)
    one = trend_slopes(base.where("day_index = 1")).first()
    assert one["slope"] is None and one["days"] == 1


def test_lookup_problems_are_found_and_stop_the_run(spark):
    widgets = [("NetA", "1", "young"), ("neta", "1 ", "old"), ("NetB", "2", "middle")]
    ranges = [(0, 30, "young"), (20, 40, "old"), (50, 50, "empty")]
    t = tables(spark, [], [], widgets, ranges)
    found = {(r["problem"], r["item"]) for r in lookup_violations(t.widget_buckets, t.age_ranges).collect()}
    assert found == {("duplicate_widget", "NetA/1"), ("overlap", "0/20"), ("empty_range", "50"),
                     ("unknown_label", "middle")}
    with pytest.raises(LookupError_):
        AllocationPlan(t, CFG)


def test_rewritten_lookup_is_checked_again(spark, scratch):
    import os

    from pushyield.operators.lookups import check_lookups
    from pushyield.sources.schemas import AGE_RANGES_SCHEMA, WIDGET_BUCKETS_SCHEMA
    wpath, apath = os.path.join(scratch, "w"), os.path.join(scratch, "a")
    spark.createDataFrame([("NetA", "1", "young")], WIDGET_BUCKETS_SCHEMA).write.parquet(wpath)
    spark.createDataFrame([(0, 30, "young")], AGE_RANGES_SCHEMA).write.parquet(apath)
    w, a = spark.read.parquet(wpath), spark.read.parquet(apath)
    assert check_lookups(w, a).widget_rows == 1
    assert check_lookups(spark.read.parquet(wpath), spark.read.parquet(apath)).widget_rows == 1
    spark.createDataFrame([("NetA", "1", "young"), ("NETA", "1", "young")],
                          WIDGET_BUCKETS_SCHEMA).write.mode("overwrite").parquet(wpath)
    with pytest.raises(LookupError_):
        check_lookups(spark.read.parquet(wpath), spark.read.parquet(apath))


def test_results_do_not_depend_on_session_time_zone(spark, sf01):
    from pushyield import jobs
    base = [tuple(r) for r in jobs.period_rpm(spark, sf01).collect()]
    loaded = [tuple(r) for r in jobs.period_rpm_as_loaded(spark, sf01).collect()]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert same_rows([tuple(r) for r in jobs.period_rpm(spark, sf01).collect()], base) is None
        assert same_rows([tuple(r) for r in jobs.period_rpm_as_loaded(spark, sf01).collect()], loaded) is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
