"""Quotas, uncertainty, caps and adherence against plain loops and hand-worked cases."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from pushyield import jobs
from pushyield.config import AsOfRange, RunConfig
from pushyield.operators import traffic
from pushyield.plans.allocation_plan import AllocationPlan
from pushyield.plans.capped import capped_allocation
from pushyield.plans.history import adherence
from tests.fixtures import AS_OF, day, del_row, hour, rev_row, tables

CELLS = "as_of date, market string, advertiser string, age_bucket string, platform string"


def test_quotas_deal_the_whole_volume(spark):
    random, rows = np.random.default_rng(3), []
    for segment in range(40):
        weights = random.integers(1, 4, size=segment % 5 + 1)
        for name, weight in zip("EDCBA", weights):
            rows.append((AS_OF, "US", name, f"b{segment}" if segment else None, "mobile", 2.0, int(random.integers(1, 900)), float(weight / weights.sum())))
    table = spark.createDataFrame(rows, CELLS + ", rpm double, receives long, alloc_by_rpm double")
    got = {(r["age_bucket"], r["advertiser"]): r for r in traffic.send_quotas(table, RunConfig()).collect()}
    for bucket in {r[3] for r in rows}:
        cells = [r for r in rows if r[3] == bucket]
        volume = sum(r[6] for r in cells) // 14
        whole = {r[2]: math.floor(r[7] * volume) for r in cells}
        order = sorted(cells, key=lambda r: (whole[r[2]] - r[7] * volume, r[2]))
        for r in order[:volume - sum(whole.values())]:
            whole[r[2]] += 1
        assert {r[2]: got[bucket, r[2]]["quota"] for r in cells} == whole and sum(whole.values()) == volume
        assert all(abs(whole[r[2]] - r[7] * volume) < 1 for r in cells)
        assert all(math.isclose(got[bucket, r[2]]["shift"], whole[r[2]] - r[6] / 14) for r in cells)


def test_uncertainty_equals_leaving_out_each_day(spark):
    amounts = {"NetA": {1: (5, 900), 2: (7, 800), 9: (1, -50), 14: (3, 1000)}, "NetB": {n: (1.1, 1000) for n in range(1, 15)}, "House Feed": {3: (4, 2000)}}
    revenue = [rev_row(day(n), "NetB" if name == "House Feed" else name, money, widget="1" if name == "NetA" else "2", offer="indirect" if name == "House Feed" else "direct")
               for name, days in amounts.items() for n, (money, _) in days.items()]
    served = [del_row(hour(day(n)), name, count) for name, days in amounts.items() for n, (_, count) in days.items()]
    # the floor drops this country's deliveries on every day
    served.append(del_row(hour(day(5)), "NetA", 400, country="USA"))
    plan = AllocationPlan(tables(spark, revenue, served), RunConfig(as_of=AS_OF))
    got = {r["advertiser"]: r for r in traffic.rpm_uncertainty(plan.days, plan.runs, plan.cfg).where("market = 'US'").collect()}
    errors = {}
    for name, days in amounts.items():
        rest = [[sum(v[i] for m, v in days.items() if m != n) for i in (0, 1)] for n in range(1, 15)]
        values = [1000 * a / b if b > 0 else None for a, b in rest]
        errors[name] = None if None in values else math.sqrt(13 / 14 * sum((v - sum(values) / 14) ** 2 for v in values))
    assert errors["House Feed"] is None is got["House Feed"]["std_error"]
    assert math.isclose(got["NetA"]["std_error"], errors["NetA"]) and got["NetB"]["std_error"] == 0
    assert {r["leader"] for r in got.values()} == {"NetA"} and got["NetA"]["z_to_leader"] is None is got["House Feed"]["z_to_leader"]
    assert math.isclose(got["NetB"]["z_to_leader"], (got["NetA"]["rpm"] - got["NetB"]["rpm"]) / errors["NetA"])


def _capped(spark, rows, caps):
    table = spark.createDataFrame([(AS_OF, "US", name, bucket, None, float(p), int(n)) for name, bucket, p, n in rows], CELLS + ", alloc_by_rpm double, receives long")
    return {(r["advertiser"], r["age_bucket"]): r for r in capped_allocation(table, caps).collect()}


@pytest.mark.parametrize("caps", [0.3, {"A": 0.2, "B": 0.5, "C": 0.25, "D": 0.4}, {"A": 0.0}, 1.0])
def test_caps_hold_and_the_split_is_the_closest_one(spark, caps):
    """A split is closest if one factor per advertiser makes it, at most 1 and below 1 only for advertisers at their cap."""
    random, rows = np.random.default_rng(6), []
    for bucket in range(25):
        parts = random.dirichlet([2, 1, 0.5, 0.5])
        rows += [(name, f"b{bucket}", p, random.integers(1, 9000)) for name, p in zip("ABCD", parts)]
    got, volume = _capped(spark, rows, caps), defaultdict(int)
    for _, bucket, _, n in rows:
        volume[bucket] += n
    total, limit = sum(volume.values()), lambda name: caps.get(name, 1.0) if isinstance(caps, dict) else caps
    taken = {name: sum(volume[b] * got[name, b]["capped_share"] for b in volume) / total for name in "ABCD"}
    factors = np.array([[got[name, b]["capped_share"] / got[name, b]["alloc_by_rpm"] for name in "ABCD"] for b in volume])
    assert all(r["feasible"] and math.isclose(r["advertiser_share"], taken[r["advertiser"]], abs_tol=1e-9) for r in got.values())
    assert all(math.isclose(sum(got[name, b]["capped_share"] for name in "ABCD"), 1) for b in volume)
    assert all(taken[name] <= limit(name) + 1e-9 for name in "ABCD")
    relative = factors / factors.max(axis=1, keepdims=True)
    assert np.allclose(relative, relative[0], atol=1e-7)
    assert all(math.isclose(taken[name], limit(name), abs_tol=1e-8) for name, factor in zip("ABCD", relative[0]) if factor < 1 - 1e-6)


def test_impossible_caps_and_caps_that_just_fit(spark):
    rows = [("A", "x", 1.0, 60), ("A", "y", 0.5, 10), ("B", "y", 0.5, 30)]
    assert {(r["feasible"], r["capped_share"], r["advertiser_share"]) for r in _capped(spark, rows, {"A": 0.5}).values()} == {(False, None, None)}
    assert {k: r["capped_share"] for k, r in _capped(spark, rows, {"A": 0.6}).items()} == {("A", "x"): 1.0, ("A", "y"): 0.0, ("B", "y"): 1.0}


def test_adherence_of_a_segment(spark):
    advised = spark.createDataFrame([(AS_OF, "US", "NetA", None, "m", 0.7), (AS_OF, "US", "NetB", None, "m", 0.3), (AS_OF, "GB", "NetA", "x", "m", 1.0)], CELLS + ", alloc_by_rpm double")
    served = spark.createDataFrame([(AS_OF, "US", "NetA", None, "m", 100), (AS_OF, "US", "NetC", None, "m", 300), (AS_OF, "US", "unknown", None, "m", 9),
                                    (AS_OF, "US", None, None, "m", 9), (AS_OF, "US", "NetD", None, "m", -5), (AS_OF, "CA", "NetA", "x", "m", 50)],
                                   CELLS.replace("as_of", "day") + ", receives long")
    got = {tuple(r)[1:3]: tuple(r)[5:] for r in adherence(advised, served, RunConfig()).collect()}
    assert {k: tuple(None if x is None else round(x, 9) for x in v) for k, v in got.items()} == {
        ("US", "NetA"): (0.7, 100, 0.25, -0.45, 0.25), ("US", "NetB"): (0.3, 0, 0.0, -0.3, 0.25), ("US", "NetC"): (0.0, 300, 0.75, 0.75, 0.25),
        ("GB", "NetA"): (1.0, 0, None, None, None)}


def test_adherence_reads_a_stored_history(spark, sf01, scratch):
    days = {"first_as_of": "2024-03-20", "last_as_of": "2024-03-21"}
    jobs.allocation_history(spark, sf01, **days, out=scratch)
    stored = jobs.allocation_adherence(spark, sf01, **days, history=f"{scratch}/allocation_history").collect()
    computed = jobs.allocation_adherence(spark, sf01, **days).collect()
    rounded = lambda rows: sorted(str([round(x, 9) if isinstance(x, float) else x for x in r]) for r in rows)
    assert rounded(stored) == rounded(computed) and {r["as_of"] for r in stored} == {dt.date(2024, 3, 20), dt.date(2024, 3, 21)}


def test_change_drivers_follow_from_both_periods(spark, sf01):
    cell = lambda r: tuple(r[c] for c in ("market", "advertiser", "age_bucket", "platform"))
    prev, curr = ({cell(r): (float(r["revenue"]), r["receives"], r["rpm"]) for r in jobs.cell_period_totals(spark, sf01, d).collect()} for d in ("2024-03-11", "2024-03-25"))
    got = {cell(r): r for r in jobs.rpm_change_drivers(spark, sf01).collect()}
    assert set(got) == {*prev, *curr}
    total = lambda side, market, i: sum(v[i] for k, v in side.items() if k[0] == market)
    for key, r in got.items():
        (r0, n0, p0), (r1, n1, p1) = (side.get(key, (0, 0, None)) for side in (prev, curr))
        t0, t1 = total(prev, key[0], 1), total(curr, key[0], 1)
        change = 1000 * r1 / t1 - 1000 * r0 / t0
        rate = (n0 / t0 + n1 / t1) / 2 * (p1 - p0) if n0 and n1 else 0
        assert (r["prev_rpm"], r["curr_rpm"]) == (p0, p1)
        assert np.allclose((r["change"], r["rate_effect"], r["mix_effect"]), (change, rate, change - rate), atol=1e-9)
    for market in {k[0] for k in got}:
        change = 1000 * total(curr, market, 0) / total(curr, market, 1) - 1000 * total(prev, market, 0) / total(prev, market, 1)
        assert math.isclose(sum(r["change"] for k, r in got.items() if k[0] == market), change, abs_tol=1e-9)
