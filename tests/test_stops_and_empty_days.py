"""Merged tables survive a stop, and every output is complete on a day without rows."""

import datetime as dt
import os

import pytest

from pushyield import jobs
from pushyield.operators.lookups import LookupError_, check_lookups, lookup_violations
from pushyield.plans import replace
from pushyield.plans.merges import LatestRowTable
from pushyield.sources.schemas import AGE_RANGES_SCHEMA, WIDGET_BUCKETS_SCHEMA
from pushyield.streaming.upsert import KeyedUpsert

NOON = dt.datetime(2024, 3, 1, 12)


def _rows(spark, *rows):
    return spark.createDataFrame(rows, "day string, key int, value int, at timestamp_ntz")


class Stopped(Exception):
    pass


def _stop_after_removal(monkeypatch, spark, path):
    """The next replacement stops when its partitions are gone and the new ones are not there yet."""
    def apply(session, table, step, partition_col):
        _rows(session, ("a", None, None, None)).limit(0).drop("day").write.mode("overwrite").parquet(os.path.join(table, "day=a"))
        raise Stopped
    monkeypatch.setattr(replace, "_apply", apply)


def test_merge_resumes_after_a_stop_inside_the_overwrite(spark, scratch, monkeypatch):
    table = LatestRowTable(spark, os.path.join(scratch, "t"), ["day", "key"], ["at", "value"], "day", "at")
    table.apply(_rows(spark, ("a", 1, 10, NOON), ("a", 2, 20, NOON), ("b", 3, 30, NOON)), NOON)
    later = NOON + dt.timedelta(hours=1)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        _stop_after_removal(patch, spark, table.path)
        table.apply(_rows(spark, ("a", 1, 11, later)), later)
    assert table.applied_through() == NOON
    table.apply(_rows(spark, ("a", 1, 11, later)), later)
    assert sorted((r["key"], r["value"]) for r in table.read().collect()) == [(1, 11), (2, 20), (3, 30)]


def test_stream_table_resumes_after_a_stop_inside_the_overwrite(spark, scratch, monkeypatch):
    table = KeyedUpsert(spark, os.path.join(scratch, "s"), ["day", "key"], "day")
    table(_rows(spark, ("a", 1, 10, NOON), ("a", 2, 20, NOON)), 0)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        _stop_after_removal(patch, spark, table.path)
        table(_rows(spark, ("a", 1, 11, NOON)), 1)
    table(_rows(spark, ("a", 1, 11, NOON)), 1)
    assert sorted((r["key"], r["value"]) for r in table.read().collect()) == [(1, 11), (2, 20)]


def test_first_merge_after_an_empty_folder(spark, scratch):
    path = os.path.join(scratch, "t")
    os.makedirs(path)
    table = LatestRowTable(spark, path, ["day", "key"], ["at"], "day", "at")
    table.apply(_rows(spark, ("a", 1, 10, NOON)), NOON)
    assert table.read().count() == 1


@pytest.mark.parametrize("as_of", ["2030-01-01", "2024-03-25"])
def test_every_market_has_one_headed_csv_and_one_document(spark, sf01, scratch, as_of):
    report = jobs.allocation_report_csv(spark, sf01, as_of=as_of, out=scratch)
    series = jobs.daily_series_csv(spark, sf01, as_of=as_of, out=scratch)
    assert (report.count() > 0) == (series.count() > 0) == (as_of < "2030")
    for name in ("allocation_report", "daily_series"):
        folder = os.path.join(scratch, name)
        for market in ("US", "GB", "CA", "IN", "Other"):
            files = [f for f in os.listdir(os.path.join(folder, f"market={market}")) if f.startswith("part-")]
            assert len(files) == 1 and files[0].endswith(".csv"), (name, market, files)
            with open(os.path.join(folder, f"market={market}", files[0])) as file:
                assert "advertiser,age_bucket,platform" in file.readline()
    documents = jobs.market_json_documents(spark, sf01, as_of=as_of, out=scratch).collect()
    assert sorted(r["market"] for r in documents) == ["CA", "GB", "IN", "Other", "US"]


@pytest.mark.parametrize("problem, widgets, ranges", [
    ("overlap", [("NetA", "1", "x")], [(0, 7, "x"), (0, 7, "x")]),
    ("overlap", [("NetA", "1", "x")], [(0, 7, "x"), (5, 9, "y")]),
    ("duplicate_widget", [("NetA", "1", "x"), ("neta ", "1", "x")], [(0, 7, "x")]),
    ("empty_range", [("NetA", "1", "x")], [(0, 7, "x"), (9, 9, "y")]),
    ("unknown_label", [("NetA", "1", "z")], [(0, 7, "x")]),
])
def test_each_lookup_problem_stops_the_run(spark, problem, widgets, ranges):
    w, a = spark.createDataFrame(widgets, WIDGET_BUCKETS_SCHEMA), spark.createDataFrame(ranges, AGE_RANGES_SCHEMA)
    assert [r["problem"] for r in lookup_violations(w, a).collect()] == [problem]
    with pytest.raises(LookupError_):
        check_lookups(w, a)
