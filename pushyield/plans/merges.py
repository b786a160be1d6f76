"""Tables kept current by merging loads: one row per key, the latest wins.

Without a transactional table format, a merge rewrites only the partitions a
batch touches: the touched partitions of the current table are read, merged
with the batch (per key, the row with the greatest ordering columns) and
replaced in a way that survives a stop at any moment.  A progress log records
the load time applied; a restart resumes after it, and re-applying a batch
changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pushyield.config import RunConfig
from pushyield.functions.markets import ntz
from pushyield.functions.text import canonical_name, lower_text, rtrim, upper_code
from pushyield.plans.progress import applied_through, mark_applied, path_exists
from pushyield.plans.replace import finish_replacement, replace_partitions, unsorted_partitions
from pushyield.session import run_folder

# A task that writes loads apart buffers about this much of each load.
LOAD_BLOCK_BYTES = 8 * 1024 * 1024


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (NULL
    lowest).  NULL keys are values.

    When every value column is part of the order, the tuple is narrowed down
    from its last column to its first with plain maxima, which Spark keeps in
    hash tables; comparing whole tuples would sort all rows by their keys."""
    values = [c for c in df.columns if c not in keys]
    if set(values) == set(order):
        for place in reversed(range(len(order))):
            top = order[place]
            # each value of top stands in one row of the group, NULL included
            rest = [F.when(F.max(top).isNull(), F.max(c)).otherwise(F.max_by(c, top)).alias(c) for c in order[place + 1:]]
            df = df.groupBy(*keys, *order[:place]).agg(F.max(top).alias(top), *rest)
        return df.select(*keys, *values)
    best = F.max_by(F.struct(*values), F.struct(*order))
    return df.groupBy(*keys).agg(best.alias("_best")).select(*keys, *[F.col("_best." + c).alias(c) for c in values])


@dataclass
class LatestRowTable:
    """A Parquet table partitioned by ``partition_col`` holding the latest
    row per key."""

    spark: SparkSession
    path: str
    keys: Sequence[str]
    order: Sequence[str]
    partition_col: str
    clock_col: str

    @property
    def log_path(self) -> str:
        return self.path.rstrip("/") + "_progress"

    def applied_through(self) -> dt.datetime | None:
        return applied_through(self.spark, self.log_path)

    def apply(self, batch: DataFrame, through: dt.datetime) -> None:
        """Merge one batch of rows (already in normal form)."""
        finish_replacement(self.spark, self.path, self.partition_col)
        touched = [r[0] for r in batch.select(self.partition_col).distinct().collect()]
        if touched:
            rows = batch
            if path_exists(self.spark, self.path):
                current = self.spark.read.schema(batch.schema).parquet(self.path).where(F.col(self.partition_col).isin(touched))
                rows = current.unionByName(batch)
            merged = latest_per_key(rows, self.keys, self.order).select(*batch.columns)
            replace_partitions(merged, self.path, self.partition_col)
        mark_applied(self.spark, self.log_path, through)

    def catch_up(self, source: DataFrame, cutoffs: Sequence[dt.datetime]) -> None:
        """Apply the rows of ``source`` loaded after the recorded progress,
        one batch per cutoff (rows with clock in (previous, cutoff]).

        Several batches are first written apart, so the source is read once
        and not once per batch."""
        prev = self.applied_through()
        cuts = sorted(c for c in set(cutoffs) if prev is None or c > prev)
        if not cuts:
            return
        rows = loaded_between(source, self.clock_col, prev, cuts[-1])
        if len(cuts) == 1:
            self.apply(rows, cuts[0])
            return
        folder = run_folder(self.spark, "loads")
        rows = rows.withColumn("_load", load_number(self.clock_col, cuts))
        with unsorted_partitions(rows.sparkSession):
            rows.write.partitionBy("_load").option("parquet.block.size", LOAD_BLOCK_BYTES).parquet(folder)
        loads = self.spark.read.schema(rows.schema).parquet(folder)
        for number, cut in enumerate(cuts):
            self.apply(loads.where(F.col("_load") == number).select(*source.columns), cut)

    def read(self) -> DataFrame:
        finish_replacement(self.spark, self.path, self.partition_col)
        return self.spark.read.parquet(self.path)


REVENUE_LINE = ["date", "country", "offer_type", "revenuestream", "widget_id", "platform", "category"]
DELIVERY_GRAIN = ["timeslice", "date", "userclass", "country", "advertiser", "platform"]


def revenue_line_form(revenue: DataFrame) -> DataFrame:
    """Revenue rows with the line columns in normal form."""
    return revenue.select("date", upper_code("country").alias("country"), lower_text("offer_type").alias("offer_type"),
                          rtrim("revenuestream").alias("revenuestream"), rtrim("widget_id").alias("widget_id"),
                          lower_text("platform").alias("platform"), lower_text("category").alias("category"),
                          "revenue", "loaded_at")


def delivery_grain_form(delivery: DataFrame, cfg: RunConfig) -> DataFrame:
    """Delivery rows with the grain columns in normal form, plus the day of
    the hour used to partition the merged table."""
    return delivery.select("timeslice", "date", "userclass", upper_code("country").alias("country"),
                           canonical_name("advertiser", cfg.canonical_names).alias("advertiser"),
                           lower_text("platform").alias("platform"), "receives", "clicks", "ingested_at",
                           F.to_date("timeslice").alias("slice_day"))


def revenue_table(spark: SparkSession, path: str) -> LatestRowTable:
    return LatestRowTable(spark, path, REVENUE_LINE, ["loaded_at", "revenue"], "date", "loaded_at")


def delivery_table(spark: SparkSession, path: str) -> LatestRowTable:
    return LatestRowTable(spark, path, DELIVERY_GRAIN + ["slice_day"], ["ingested_at", "receives", "clicks"],
                          "slice_day", "ingested_at")


def loaded_between(df: DataFrame, clock: str, after: dt.datetime | None, through: dt.datetime) -> DataFrame:
    """Rows loaded after ``after`` (None: since ever) up to ``through``."""
    rows = df.where(F.col(clock) <= ntz(through))
    return rows if after is None else rows.where(F.col(clock) > ntz(after))


def load_number(clock: str, cutoffs: Sequence[dt.datetime]) -> F.Column:
    """Place of the first of the ascending ``cutoffs`` that a load time does not exceed."""
    return F.coalesce(*[F.when(F.col(clock) <= ntz(cut), F.lit(place)) for place, cut in enumerate(cutoffs)])


def clock_cutoffs(df: DataFrame, clock: str, step: dt.timedelta) -> list[dt.datetime]:
    """Cutoffs every ``step`` from the first to the last load time."""
    lo, hi = df.select(F.min(clock), F.max(clock)).first()
    if lo is None:
        return []
    cuts, t = [], lo
    while t < hi:
        t = t + step
        cuts.append(min(t, hi))
    return cuts or [hi]


