"""Reports over all dates, on small hand-built tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pushyield import jobs
from pushyield.config import RunConfig
from pushyield.operators.levels import level_starts
from pushyield.operators.revenue import cohort_revenue, revenue_completion, revenue_month_close
from pushyield.operators.trend import volume_response
from pushyield.plans.allocation_plan import WholeHistory
from pushyield.sources.tables import load_tables
from tests.fixtures import day, del_row, hour, rev_row, tables


def _history(spark, revenue, delivery):
    return WholeHistory(tables(spark, revenue, delivery), RunConfig())


def test_revenue_goes_to_the_cohorts_that_were_served(spark):
    revenue = [rev_row(day(2), "NetA", 6), rev_row(day(3), "NetA", 4), rev_row(day(3), "NetB", 5), rev_row(day(3), "NetZ", 9)]
    served = [del_row(hour(day(2)), "NetA", 100, cohort_days=5), del_row(hour(day(2)), "NetA", 200, cohort_days=6),
              del_row(hour(day(3)), "NetA", 50, cohort_days=6), del_row(hour(day(3)), "NetB", -10), del_row(hour(day(3)), "NetZ", 70)]
    h = _history(spark, revenue, served)
    got = {(r["userclass"], r["day"]): tuple(r)[3:] for r in cohort_revenue(h.revenue_prepared, h.delivery_prepared, h.cfg).collect()}
    early, late = day(2) - dt.timedelta(days=6), day(3) - dt.timedelta(days=6)
    assert got == {(early, day(2)): (200, 4.0, 200, 4.0), (late, day(2)): (100, 2.0, 100, 2.0), (late, day(3)): (50, 4.0, 150, 6.0), (None, day(3)): (0, 5.0, 0, 5.0)}


def test_cohorts_and_the_unattributed_part_make_up_all_revenue(spark, sf01):
    history = WholeHistory.from_folder(spark, sf01, RunConfig())
    total = jobs.cohort_revenue(spark, sf01).agg({"revenue": "sum"}).first()[0]
    assert abs(total - float(history.revenue_prepared.agg({"revenue": "sum"}).first()[0])) < 1e-4


def test_repeated_reports_change_neither_close_nor_projection(spark, sf01):
    rows = load_tables(spark, sf01).revenue
    for report in (revenue_month_close, lambda r: revenue_completion(r, dt.date(2024, 3, 25))):
        once, twice = (sorted(map(str, report(r).collect())) for r in (rows, rows.unionByName(rows)))
        assert once == twice and once


def test_scaling_a_cell_leaves_its_response_to_volume(spark):
    rows = [("US", "NetA", b, "m", float(n % 7 + 1), n * n + 5) for b in ("x", "y") for n in range(1, 12)] + [("US", "NetB", "x", "m", 1.0 + n, 9) for n in range(3)]
    schema = "market string, advertiser string, age_bucket string, platform string, revenue double, receives long"
    table = spark.createDataFrame(rows, schema)
    factor = F.when(F.col("age_bucket") == "x", 64).otherwise(1)
    before, money, traffic = ({r["advertiser"]: tuple(r)[2:] for r in volume_response(t).collect()} for t in (
        table, table.withColumn("revenue", F.col("revenue") * factor), table.withColumn("receives", F.col("receives") * factor)))
    assert before["NetB"] == money["NetB"] == traffic["NetB"] == (1, 3, None) and before["NetA"][:2] == (2, 22)
    assert abs(before["NetA"][2] - money["NetA"][2]) < 1e-12 > abs(before["NetA"][2] - traffic["NetA"][2])


@settings(max_examples=300)
@given(st.lists(st.integers(0, 4), max_size=13))
def test_levels_equal_trying_all_splits(values):
    values = np.array(values, float)
    n = len(values)

    def splits(start):
        yield [start]
        for cut in range(start + 3, n - 2):
            yield from ([start, *rest] for rest in splits(cut))

    def cost(starts):
        noise = np.mean(np.diff(values) ** 2) / 2
        return sum(((p - p.mean()) ** 2).sum() for p in np.split(values, starts[1:])) + 2 * np.log(n) * noise * (len(starts) - 1)

    wanted = min(splits(0), key=lambda s: (round(cost(s), 9), len(s), s)) if n >= 6 else [0]
    assert level_starts(values) == wanted == level_starts(2 * values)
