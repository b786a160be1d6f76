"""Declared schemas of the four input tables (no type inference anywhere)."""

from pyspark.sql import types as T

DELIVERY_SCHEMA = T.StructType([
    T.StructField("timeslice", T.TimestampNTZType()),
    T.StructField("date", T.DateType()),
    T.StructField("userclass", T.DateType()),
    T.StructField("country", T.StringType()),
    T.StructField("advertiser", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("receives", T.LongType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

REVENUE_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("country", T.StringType()),
    T.StructField("offer_type", T.StringType()),
    T.StructField("revenuestream", T.StringType()),
    T.StructField("widget_id", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("revenue", T.DecimalType(19, 4)),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

WIDGET_BUCKETS_SCHEMA = T.StructType([
    T.StructField("revenuestream", T.StringType()),
    T.StructField("widget_id", T.StringType()),
    T.StructField("age_bucket", T.StringType()),
])

AGE_RANGES_SCHEMA = T.StructType([
    T.StructField("lo_days", T.IntegerType()),
    T.StructField("hi_days", T.IntegerType()),
    T.StructField("age_bucket", T.StringType()),
])

TABLE_SCHEMAS = {
    "delivery_rollup": DELIVERY_SCHEMA,
    "revenue_daily": REVENUE_SCHEMA,
    "widget_buckets": WIDGET_BUCKETS_SCHEMA,
    "age_ranges": AGE_RANGES_SCHEMA,
}

REVENUE_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in REVENUE_SCHEMA)
DELIVERY_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in DELIVERY_SCHEMA)
