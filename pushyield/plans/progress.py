"""Progress logs of resumable jobs.

A log is a small Parquet table next to the data it describes, appended once
per committed step *after* the step's data is written.  A job that stops
between the two redoes that step on restart, which is safe because every
step overwrites exactly the partitions it owns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def done_dates(spark: SparkSession, log_path: str) -> set[dt.date]:
    """Run dates a date-keyed log marks as committed."""
    log = read_or_none(spark, log_path)
    if log is None:
        return set()
    return {r["as_of"] for r in log.select("as_of").distinct().collect()}


def mark_dates(spark: SparkSession, log_path: str, first: dt.date, last: dt.date) -> None:
    n = (last - first).days + 1
    (spark.range(n).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("as_of"))
     .write.mode("append").parquet(log_path))


def applied_through(spark: SparkSession, log_path: str) -> dt.datetime | None:
    """Latest load time a clock-keyed log marks as applied."""
    log = read_or_none(spark, log_path)
    if log is None:
        return None
    return log.select(F.max("applied_through")).first()[0]


def mark_applied(spark: SparkSession, log_path: str, through: dt.datetime) -> None:
    schema = T.StructType([T.StructField("applied_through", T.TimestampNTZType())])
    spark.createDataFrame([(through,)], schema).write.mode("append").parquet(log_path)
