"""Small operators against brute force on generated rows with NULLs and ties."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from pushyield.functions.text import canonical_name
from pushyield.operators.keys import share_within
from pushyield.plans.merges import latest_per_key

keys = st.one_of(st.none(), st.sampled_from(["a", "b"]))
amounts = st.one_of(st.none(), st.integers(-3, 3))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(keys, st.integers(0, 3), amounts), min_size=1, max_size=25))
def test_latest_per_key(spark, rows):
    df = spark.createDataFrame(rows, "k string, t int, v int")
    got = {r["k"]: (r["t"], r["v"]) for r in latest_per_key(df, ["k"], ["t", "v"]).collect()}
    want = {}
    for k in {r[0] for r in rows}:
        group = [r for r in rows if r[0] == k]
        t = max(r[1] for r in group)
        vs = [r[2] for r in group if r[1] == t]
        non_null = [v for v in vs if v is not None]
        want[k] = (t, max(non_null) if non_null else None)
    assert got == want


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(keys, keys, amounts), min_size=1, max_size=25))
def test_share_within(spark, rows):
    df = spark.createDataFrame([(g, i, None if v is None else Decimal(v)) for i, (g, _, v) in enumerate(rows)],
                               "g string, id int, v decimal(10,0)")
    got = {r["id"]: r["share"] for r in share_within(df, "v", ["g"]).collect()}
    for i, (g, _, v) in enumerate(rows):
        vals = [r[2] for r in rows if r[0] == g and r[2] is not None]
        total = sum(vals) if vals else None
        want = None if v is None or not total else v / total
        assert (got[i] is None and want is None) or abs(got[i] - want) < 1e-12


spellings = st.text(alphabet=st.sampled_from(list("nNeEtTaAbB hHoOuUsSfFdD")), max_size=12)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), spellings), min_size=1, max_size=30))
def test_canonical_name(spark, values):
    names = ("NetA", "NetB", "House Feed")
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v string")
    got = {r["id"]: r["c"] for r in df.select("id", canonical_name("v", names).alias("c")).collect()}
    for i, v in enumerate(values):
        if v is None:
            assert got[i] is None
            continue
        trimmed = v.rstrip(" ")
        match = next((n for n in names if n.lower() == trimmed.lower()), None)
        assert got[i] == (match or trimmed)
