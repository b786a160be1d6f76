"""Incremental refresh of a stored daily RPM table.

Each run reads only the rows loaded since the previous run and stores their
sums per day and country group beside the table.  It recomputes the daily RPM
rows of the days they touch (revenue date, delivery business day) from the
stored sums of every run so far, and overwrites those day partitions (a marker
row per touched day makes the overwrite replace a day even when none of its
rows remain).  Sums add up, so no fact row is read again when a later load
touches its day.  The daily rows of a day depend only on that day's facts (the
volume floor is per day), so untouched days never change and the final table
does not depend on how loads were grouped into runs.  Sums count once the
progress log names them: those of a run that stopped midway are left out.
Stored sums keep the lookups and settings of their run; when these change,
start a new table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pushyield.config import RunConfig
from pushyield.functions.ratios import in_band
from pushyield.operators.cells import daily_cells, day_grain, trend_only
from pushyield.operators.lookups import CheckedLookups
from pushyield.operators.prepare import prepare_delivery, prepare_revenue
from pushyield.operators.rollups import KEYS
from pushyield.plans.merges import load_number, loaded_between
from pushyield.plans.progress import path_exists
from pushyield.sources.tables import Tables

DAILY_COLUMNS = ["date", "market", "advertiser", "age_bucket", "platform", "rpm"]
LOG_SCHEMA = "applied_through timestamp_ntz, written string, run int"


def refresh_daily_rpm(spark: SparkSession, tables: Tables, lookups: CheckedLookups, cfg: RunConfig,
                      table_path: str, cutoff: dt.datetime) -> list[dt.date]:
    """One incremental run over rows loaded up to ``cutoff``; returns the
    days rewritten."""
    return catch_up_daily_rpm(spark, tables, lookups, cfg, table_path, [cutoff])


def catch_up_daily_rpm(spark: SparkSession, tables: Tables, lookups: CheckedLookups, cfg: RunConfig,
                       table_path: str, cutoffs: Sequence[dt.datetime]) -> list[dt.date]:
    """One incremental run per cutoff after the recorded load time, all served
    by one scan of the facts; returns the days rewritten."""
    log_path, sums_path = table_path.rstrip("/") + "_progress", table_path.rstrip("/") + "_sums"
    # a log without day sums belongs to a table that has none: it starts anew
    log = spark.read.schema(LOG_SCHEMA).parquet(log_path).dropna().collect() if path_exists(spark, log_path) else []
    prev = max((r["applied_through"] for r in log), default=None)
    cuts = sorted(c for c in set(cutoffs) if prev is None or c > prev)
    if not cuts:
        return []
    written = uuid.uuid4().hex
    new = _day_sums(tables, lookups, cfg, prev, cuts).withColumn("written", F.lit(written))
    new.write.mode("append").parquet(sums_path)
    sums = spark.read.schema(new.schema).parquet(sums_path)
    touched: dict[int, list[dt.date]] = {}
    for r in sums.where(F.col("written") == written).select("run", "day").dropna().distinct().collect():
        touched.setdefault(r["run"], []).append(r["day"])
    applied = [(r["written"], r["run"]) for r in log]
    for run, cut in enumerate(cuts):
        applied.append((written, run))
        if run in touched:
            counted = spark.createDataFrame(applied, "written string, run int")
            known = sums.where(F.col("day").isin(touched[run])).join(F.broadcast(counted), ["written", "run"], "left_semi")
            _replace_days(spark, known, cfg, table_path, touched[run])
        spark.createDataFrame([(cut, written, run)], LOG_SCHEMA).write.mode("append").parquet(log_path)
    return sorted({day for days in touched.values() for day in days})


def _day_sums(tables: Tables, lookups: CheckedLookups, cfg: RunConfig, prev: dt.datetime | None,
              cuts: Sequence[dt.datetime]) -> DataFrame:
    """Day sums of the rows loaded after ``prev``, apart for each run."""
    rev = prepare_revenue(loaded_between(tables.revenue, "loaded_at", prev, cuts[-1]), lookups, cfg, None, None)
    dl = prepare_delivery(loaded_between(tables.delivery, "ingested_at", prev, cuts[-1]), lookups, cfg, None, None)
    return day_grain(rev.withColumn("run", load_number("loaded_at", cuts)),
                     dl.withColumn("run", load_number("ingested_at", cuts)), ["run"])


def _replace_days(spark: SparkSession, sums: DataFrame, cfg: RunConfig, table_path: str, days: list[dt.date]) -> None:
    """Compute the daily RPM rows (trend advertisers, per-day floor, upper
    band) of ``days`` from their sums and overwrite those days."""
    measures = ["revenue", "revenue_rows", "receives", "clicks", "delivery_rows"]
    whole = sums.groupBy("day", *KEYS).agg(*[F.sum(m).cast(sums.schema[m].dataType).alias(m) for m in measures])
    rows = (trend_only(daily_cells(whole, cfg), cfg).where(in_band("rpm", None, cfg.rpm_hi))
            .select(*DAILY_COLUMNS, F.lit(False).alias("day_marker")))
    # One marker row per touched day, so the overwrite replaces every
    # touched day's partition, also a day whose rows all disappeared.
    markers = (spark.createDataFrame([(d,) for d in days], "date date")
               .select("date", *[F.lit(None).cast(t).alias(c) for c, t in
                                 (("market", "string"), ("advertiser", "string"), ("age_bucket", "string"),
                                  ("platform", "string"), ("rpm", "double"))],
                       F.lit(True).alias("day_marker")))
    (rows.unionByName(markers).hint("rebalance", "date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(table_path))


def read_daily_rpm(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored daily RPM rows, without the day markers."""
    return spark.read.parquet(table_path).where(~F.col("day_marker")).select(*DAILY_COLUMNS)
