"""The binned range join finds the same bucket as a linear search."""

from hypothesis import given, settings
from hypothesis import strategies as st

from pushyield.operators.lookups import attach_age_bucket, check_lookups
from pushyield.sources.schemas import AGE_RANGES_SCHEMA, WIDGET_BUCKETS_SCHEMA


@st.composite
def ranges_and_ages(draw):
    cuts = sorted(draw(st.sets(st.integers(-20, 400), min_size=2, max_size=9)))
    ranges = []
    for i, (lo, hi) in enumerate(zip(cuts, cuts[1:])):
        if draw(st.booleans()):  # leave some gaps between ranges
            ranges.append((lo, hi, f"b{i}"))
    ages = draw(st.lists(st.one_of(st.none(), st.integers(-40, 450)), min_size=1, max_size=40))
    return ranges, ages


@settings(max_examples=12, deadline=None)
@given(ranges_and_ages(), st.sampled_from([1, 7, 64, 1024]))
def test_binned_range_join_matches_linear_search(spark, case, bin_days):
    ranges, ages = case
    widgets = spark.createDataFrame([("NetA", "1", "b0")], WIDGET_BUCKETS_SCHEMA)
    lookups = check_lookups(widgets, spark.createDataFrame(ranges, AGE_RANGES_SCHEMA),
                            fatal_problems=("overlap",), bin_days=bin_days)
    facts = spark.createDataFrame(list(enumerate(ages)), "id int, age_days int")
    got = {r["id"]: r["age_bucket"] for r in attach_age_bucket(facts, lookups).collect()}
    assert len(got) == len(ages)
    for i, age in enumerate(ages):
        want = next((b for lo, hi, b in ranges if age is not None and lo <= age < hi), None)
        assert got[i] == want


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-30, 60)), min_size=1, max_size=30),
       st.integers(0, 30), st.integers(0, 20), st.integers(1, 14))
def test_spread_over_runs_matches_window_membership(spark, offsets, start, span, days):
    import datetime as dt

    from pushyield.config import AsOfRange
    from pushyield.operators.rollups import spread_over_runs
    base = dt.date(2024, 1, 1)
    rows = [(i, None if o is None else base + dt.timedelta(days=o)) for i, o in enumerate(offsets)]
    runs = AsOfRange(base + dt.timedelta(days=start), base + dt.timedelta(days=start + span))
    df = spark.createDataFrame(rows, "id int, day date")
    got = sorted((r["id"], r["as_of"]) for r in spread_over_runs(df, "day", runs, days).collect())
    want = sorted((i, a) for i, d in rows if d is not None for a in runs.dates()
                  if a - dt.timedelta(days=days) <= d <= a - dt.timedelta(days=1))
    assert got == want
