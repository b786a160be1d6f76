"""Ingest of revenue delivered as headed CSV files.

Every field is read by the declared revenue schema (no type inference).  A
line with the wrong number of fields or an unparsable date, decimal or
timestamp is set aside whole, with its file and text, in a quarantine table;
well-formed lines go to the typed table, both written in one pass.  An unquoted empty field is NULL and
a quoted empty field ("") stays an empty string; text is kept exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pushyield.sources.schemas import REVENUE_SCHEMA

CORRUPT = "_corrupt_line"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
DATE_FORMAT = "yyyy-MM-dd"
CSV_OPTIONS = {
    "header": "true",
    "dateFormat": DATE_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_revenue_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed rows plus the corrupt-line column and the source file name."""
    schema = T.StructType(REVENUE_SCHEMA.fields + [T.StructField(CORRUPT, T.StringType())])
    return (spark.read.schema(schema).options(**CSV_OPTIONS)
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
            .option("nullValue", "\u0000").csv(path)
            .withColumn("_file", F.col("_metadata.file_path")))


def ingest_revenue_csv(spark: SparkSession, path: str, table_path: str) -> DataFrame:
    """Parse the CSV once and write every line to ``table_path`` under
    ``status=ok`` (typed columns) or ``status=malformed`` (file and line
    text only); return the typed rows."""
    raw = read_revenue_csv(spark, path)
    bad = F.col(CORRUPT).isNotNull()
    typed = [F.when(~bad, F.col(c)).alias(c) for c in REVENUE_SCHEMA.names]
    out = raw.select(*typed, F.when(bad, F.col("_file")).alias("file"), F.col(CORRUPT).alias("line"),
                     F.when(bad, F.lit("malformed")).otherwise(F.lit("ok")).alias("status"))
    out.write.mode("overwrite").partitionBy("status").parquet(table_path)
    return read_ingested(spark, table_path)


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).where(F.col("status") == "ok").select(*REVENUE_SCHEMA.names)


def read_malformed(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).where(F.col("status") == "malformed").select("file", "line")


def write_revenue_csv(df: DataFrame, path: str) -> None:
    """Write revenue rows as headed CSV in the format the ingest reads."""
    df.select(*REVENUE_SCHEMA.names).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
