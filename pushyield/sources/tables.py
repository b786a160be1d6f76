"""Scans of the input tables with their declared schemas.

A *folder* holds one Parquet dataset per table (``<name>.parquet``, a file or
a directory of part files).  Reading with a declared schema means a drifted
file fails loudly instead of silently changing types, and Catalyst still
prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pushyield.sources.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table by its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


@dataclass(frozen=True)
class Tables:
    """The four inputs of an allocation run."""

    revenue: DataFrame
    delivery: DataFrame
    widget_buckets: DataFrame
    age_ranges: DataFrame


def load_tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(
        revenue=read_table(spark, folder, "revenue_daily"),
        delivery=read_table(spark, folder, "delivery_rollup"),
        widget_buckets=read_table(spark, folder, "widget_buckets"),
        age_ranges=read_table(spark, folder, "age_ranges"),
    )
