"""Writers and read-back of the run's outputs.

Reports are written one folder per market (``market=US/...``) with exactly one
CSV file, which has a header even if the market has no rows.  Report rows are
one per cell or cell and day, so a market fits one file.  Every write overwrites its target, so a rerun
for the same run date replaces each output with identical content.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pushyield.config import RunConfig
from pushyield.operators.ranking import ordered_position
from pushyield.plans.progress import path_exists

# Column headers of the allocation report spreadsheet, in file order; the
# first (row index) header is empty.
REPORT_HEADERS = ["", "advertiser", "age_bucket", "platform", "RPM", "percentiles", "Slope", "Pre100Slope",
                  "Pre100RPM", "Recommended Based on Slope", "Recommended Based on RPM"]
REPORT_SOURCE = ["row_index", "advertiser", "age_bucket", "platform", "rpm", "share", "slope", "score_linear",
                 "score_quadratic", "alloc_by_slope", "alloc_by_rpm"]
REPORT_ORDER = ["age_bucket", "platform", "advertiser"]

# Column headers of the daily series file, in file order.
SERIES_HEADERS = ["day_index", "advertiser", "age_bucket", "platform", "RPM"]
SERIES_SOURCE = ["day_index", "advertiser", "age_bucket", "platform", "rpm"]
SERIES_ORDER = ["day_index", "platform", "age_bucket", "advertiser"]

_REPORT_SCHEMA = T.StructType(
    [T.StructField("row_index", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in ("advertiser", "age_bucket", "platform")]
    + [T.StructField(c, T.DoubleType()) for c in REPORT_SOURCE[4:]])
_SERIES_SCHEMA = T.StructType(
    [T.StructField("day_index", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in ("advertiser", "age_bucket", "platform")]
    + [T.StructField("rpm", T.DoubleType())])


def _write_market_csv(df: DataFrame, path: str, position: str, source: list[str], headers: list[str], markets: Sequence[str]) -> None:
    spark = df.sparkSession
    out = (df.repartition(len(markets), "market").sortWithinPartitions("market", position)
           .select("market", *[F.col(s).alias(h) for s, h in zip(source, headers)]))
    out.write.mode("overwrite").partitionBy("market").option("header", True).csv(path)
    empty = [(m, ",".join(h or '""' for h in headers)) for m in markets if not path_exists(spark, f"{path}/market={m}")]
    if empty:
        heads = spark.createDataFrame(empty, "market string, line string").repartition(1)
        heads.write.mode("append").partitionBy("market").text(path)
        _rename_text_parts(spark, path, ".csv")


def write_allocation_report(allocation: DataFrame, path: str, markets: Sequence[str] = RunConfig().all_markets) -> None:
    """One CSV report per market folder, rows numbered from 0 in (age
    bucket, platform, advertiser) order, NULL as an empty field."""
    placed = ordered_position(allocation, ["market"], REPORT_ORDER, "row_index")
    _write_market_csv(placed, path, "row_index", REPORT_SOURCE, REPORT_HEADERS, markets)


def read_allocation_report(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.schema(_REPORT_SCHEMA).option("header", True).csv(path)
    return df.select("market", *REPORT_SOURCE)


def write_daily_series(daily: DataFrame, path: str, markets: Sequence[str] = RunConfig().all_markets) -> None:
    """One CSV per market folder of the daily series in reporting order
    (day, platform, age bucket, advertiser)."""
    placed = ordered_position(daily, ["market"], SERIES_ORDER, "position")
    _write_market_csv(placed, path, "position", SERIES_SOURCE, SERIES_HEADERS, markets)


def read_daily_series(spark: SparkSession, path: str) -> DataFrame:
    """The written series with each row's position in its market's files
    (the files are written in that order)."""
    df = spark.read.schema(_SERIES_SCHEMA).option("header", True).csv(path)
    placed = ordered_position(df, ["market"], SERIES_ORDER, "position")
    return placed.select("market", "position", *SERIES_SOURCE)


def _rename_text_parts(spark: SparkSession, path: str, ending: str) -> None:
    """Give the text part files just written under ``path`` another ending."""
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(sc._jsc.hadoopConfiguration())
    for status in fs.globStatus(sc._jvm.org.apache.hadoop.fs.Path(path + "/**/part-*.txt")) or []:
        src = status.getPath()
        fs.rename(src, sc._jvm.org.apache.hadoop.fs.Path(src.getParent(), src.getName()[:-4] + ending))
    for status in fs.globStatus(sc._jvm.org.apache.hadoop.fs.Path(path + "/part-*.txt")) or []:
        src = status.getPath()
        fs.rename(src, sc._jvm.org.apache.hadoop.fs.Path(src.getParent(), src.getName()[:-4] + ending))


def write_documents(documents: DataFrame, path: str) -> None:
    """One JSON file per market folder."""
    documents.select("market", "document").write.mode("overwrite").partitionBy("market").text(path)
    _rename_text_parts(documents.sparkSession, path, ".json")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select("market", F.col("value").alias("document"))


def write_combined(combined: DataFrame, path: str) -> None:
    """The combined document as a single JSON file."""
    combined.select("document").coalesce(1).write.mode("overwrite").text(path)
    _rename_text_parts(combined.sparkSession, path, ".json")


def read_combined(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(F.col("value").alias("document"))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
