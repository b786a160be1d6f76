"""Parallel reads of the delivery rollup from a relational database.

The delivery system keeps its hourly rollup in a database.  ``jdbc_scan``
reads it in ``num_partitions`` parallel slices of ``timeslice`` (each task
issues one range query), so no single connection drains the table; filters
on ordinary columns are pushed into each slice's query by Spark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pushyield.sources.schemas import DELIVERY_SCHEMA


def jdbc_slices(lower: dt.datetime, upper: dt.datetime, num_partitions: int) -> dict[str, str]:
    """Reader options that cut [lower, upper) into equal timeslice ranges."""
    return {"partitionColumn": "timeslice", "lowerBound": lower.isoformat(sep=" "),
            "upperBound": upper.isoformat(sep=" "), "numPartitions": str(num_partitions)}


def jdbc_scan(spark: SparkSession, url: str, table: str, lower: dt.datetime, upper: dt.datetime,
              num_partitions: int = 64, properties: dict[str, str] | None = None,
              fetch_size: int = 10_000) -> DataFrame:
    """The delivery rollup read in parallel slices and cast to its declared
    schema."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", str(fetch_size)).options(**jdbc_slices(lower, upper, num_partitions)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    df = reader.load()
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in DELIVERY_SCHEMA])
