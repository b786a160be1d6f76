"""The daily allocation run with all of its outputs.

1. resolve the run date once;
2. validate the age-bucket lookups (the run stops on any violation);
3. build the allocation and daily series in one plan;
4. write, overwriting: the allocation and daily series as Parquet tables
   (computed once), then from them the allocation report CSV per market, the
   daily series CSV per market, one JSON document per market and the
   combined JSON array.

A rerun for the same run date rewrites every output with the same content.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pushyield.config import RunConfig
from pushyield.operators.documents import combined_document, market_documents
from pushyield.operators.lookups import check_lookups
from pushyield.plans.allocation_plan import AllocationPlan
from pushyield.sources import sinks
from pushyield.sources.tables import load_tables


@dataclass(frozen=True)
class RunOutputs:
    report_csv: str
    series_csv: str
    market_json: str
    combined_json: str
    allocation_table: str
    daily_table: str


def output_paths(out: str) -> RunOutputs:
    return RunOutputs(*[os.path.join(out, name) for name in (
        "allocation_report", "daily_series", "market_documents", "combined_document", "allocation", "daily_rpm")])


def run_allocation(spark: SparkSession, folder: str, out: str, as_of: dt.date | None = None,
                   cfg: RunConfig | None = None) -> RunOutputs:
    """Compute the allocation for one run date and write every output."""
    run_date = as_of or (cfg.as_of if cfg else dt.date.today())
    cfg = (cfg or RunConfig()).with_as_of(run_date)
    tables = load_tables(spark, folder)
    lookups = check_lookups(tables.widget_buckets, tables.age_ranges)
    plan = AllocationPlan(tables, cfg, lookups=lookups)
    paths = output_paths(out)
    # The allocation and the daily series are computed once and written as
    # tables of the run; every file below is built from those tables.
    sinks.write_table(plan.allocation, paths.allocation_table)
    sinks.write_table(plan.daily, paths.daily_table)
    allocation = spark.read.parquet(paths.allocation_table)
    sinks.write_allocation_report(allocation.drop("as_of"), paths.report_csv)
    sinks.write_daily_series(spark.read.parquet(paths.daily_table).drop("as_of"), paths.series_csv)
    docs = market_documents(allocation, cfg)
    sinks.write_documents(docs.drop("as_of"), paths.market_json)
    docs_back = sinks.read_documents(spark, paths.market_json).withColumn("as_of", F.lit(run_date))
    sinks.write_combined(combined_document(docs_back, cfg).drop("as_of"), paths.combined_json)
    return paths


def run_manifest(spark: SparkSession, paths: RunOutputs) -> DataFrame:
    """What a run wrote, read back: rows per output and market."""
    report = sinks.read_allocation_report(spark, paths.report_csv).groupBy("market").count() \
        .select(F.lit("allocation_report").alias("output"), "market", F.col("count").alias("rows"))
    series = sinks.read_daily_series(spark, paths.series_csv).groupBy("market").count() \
        .select(F.lit("daily_series").alias("output"), "market", F.col("count").alias("rows"))
    docs = sinks.read_documents(spark, paths.market_json).groupBy("market").count() \
        .select(F.lit("market_documents").alias("output"), "market", F.col("count").alias("rows"))
    combined = sinks.read_combined(spark, paths.combined_json).agg(F.count(F.lit(1)).alias("rows")) \
        .select(F.lit("combined_document").alias("output"), F.lit(None).cast("string").alias("market"), "rows")
    return report.unionByName(series).unionByName(docs).unionByName(combined)
