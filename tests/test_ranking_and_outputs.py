"""Ranking helpers against brute force, and the written outputs read back."""

import csv
import glob
import json
import os
import random

import pytest

from pushyield import jobs


def _rows(n=400, seed=3):
    rnd = random.Random(seed)
    # one hot group holding most rows, plus NULL order keys
    return [("hot" if rnd.random() < 0.7 else f"g{rnd.randint(0, 5)}", i,
             None if rnd.random() < 0.1 else rnd.choice("abcdef"), rnd.randint(-50, 50)) for i in range(n)]


def test_allocation_report_files(spark, sf01, scratch):
    back = jobs.allocation_report_csv(spark, sf01, out=scratch)
    alloc = jobs.allocation(spark, sf01)
    assert back.count() == alloc.count()
    assert back.drop("row_index").exceptAll(alloc).count() == 0
    files = sorted(glob.glob(os.path.join(scratch, "allocation_report", "market=US", "*.csv")))
    lines = []
    for f in files:
        with open(f) as fh:
            rd = list(csv.reader(fh))
            assert rd[0] == ["", "advertiser", "age_bucket", "platform", "RPM", "percentiles", "Slope", "Pre100Slope",
                             "Pre100RPM", "Recommended Based on Slope", "Recommended Based on RPM"]
            lines += rd[1:]
    assert [int(r[0]) for r in lines] == list(range(len(lines)))
    keys = [(r[2], r[3], r[1]) for r in lines]
    assert keys == sorted(keys)


def test_daily_series_files(spark, sf01, scratch):
    back = jobs.daily_series_csv(spark, sf01, out=scratch)
    daily = jobs.daily_rpm(spark, sf01)
    assert back.count() == daily.count()
    files = sorted(glob.glob(os.path.join(scratch, "daily_series", "market=GB", "*.csv")))
    lines = []
    for f in files:
        with open(f) as fh:
            rd = list(csv.reader(fh))
            assert rd[0] == ["day_index", "advertiser", "age_bucket", "platform", "RPM"]
            lines += rd[1:]
    gb = {r["position"]: r for r in back.where("market = 'GB'").collect()}
    assert len(gb) == len(lines)
    for i, line in enumerate(lines):
        assert int(line[0]) == gb[i]["day_index"] and line[1] == gb[i]["advertiser"]


def _parsed(doc):
    def norm(x):
        if isinstance(x, dict):
            return {k: norm(v) for k, v in x.items()}
        if isinstance(x, list):
            return [norm(v) for v in x]
        try:
            return round(float(x), 6) if x != "" else ""
        except (TypeError, ValueError):
            return x
    return norm(json.loads(doc))


def test_market_documents(spark, sf01, scratch):
    docs = {r["market"]: r["document"] for r in jobs.market_json_documents(spark, sf01, out=scratch).collect()}
    assert set(docs) == {"US", "GB", "CA", "IN", "Other"}
    alloc = jobs.allocation(spark, sf01).where("market = 'CA'").collect()
    ca = json.loads(docs["CA"])["CA"]
    advs = {r["advertiser"] for r in alloc}
    buckets = {r["age_bucket"] or "__null__" for r in alloc}
    plats = {r["platform"] or "__null__" for r in alloc}
    assert set(ca) == advs and list(ca) == sorted(ca)
    filled = 0
    for a in ca:
        assert set(ca[a]) == buckets
        for b in ca[a]:
            assert set(ca[a][b]) == plats
            for p, leaf in ca[a][b].items():
                if leaf != {}:
                    filled += 1
                    assert [list(x)[0] for x in leaf] == ["RPM", "percentiles", "slope", "pre100s_dict",
                                                           "pre100r_dict", "recs_dict", "recr_dict"]
    assert filled == len(alloc)
    one = alloc[0]
    leaf = ca[one["advertiser"]][one["age_bucket"] or "__null__"][one["platform"] or "__null__"]
    assert float(leaf[0]["RPM"]) == pytest.approx(one["rpm"]) and float(leaf[6]["recr_dict"]) == pytest.approx(one["alloc_by_rpm"])
    combined = jobs.combined_json_document(spark, sf01, out=scratch).collect()
    assert len(combined) == 1
    arr = json.loads(combined[0]["document"])
    assert [list(d)[0] for d in arr] == ["US", "GB", "CA", "IN", "Other"]
    assert _parsed(json.dumps(arr[2])) == _parsed(docs["CA"])


def test_rerun_replaces_outputs(spark, sf01, scratch):
    from pushyield.plans.allocation_run import run_allocation
    from pushyield.config import DEFAULT_AS_OF
    paths = run_allocation(spark, sf01, scratch, as_of=DEFAULT_AS_OF)

    def snapshot():
        out = {}
        for f in glob.glob(os.path.join(scratch, "**", "*"), recursive=True):
            if os.path.isfile(f) and f.endswith((".csv", ".json")):
                out.setdefault(os.path.dirname(f), []).append(open(f).read())
        tables = [sorted((tuple(r) for r in spark.read.parquet(p).collect()), key=repr)
                  for p in (paths.allocation_table, paths.daily_table)]
        return {k: sorted(v) for k, v in out.items()}, tables

    first = snapshot()
    run_allocation(spark, sf01, scratch, as_of=DEFAULT_AS_OF)
    assert snapshot() == first
    assert os.path.isdir(paths.combined_json) and first[0]
