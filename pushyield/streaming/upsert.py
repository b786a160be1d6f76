"""Keyed upsert of micro-batch results into a partitioned Parquet table.

Update-mode aggregations emit, per micro-batch, the full new value of every
key that changed.  ``KeyedUpsert`` replaces those keys in the table: it reads
only the partitions the batch touches, drops their rows whose key is in the
batch (NULL keys matching), adds the batch and replaces just those partitions,
in a way that survives a stop at any moment.  Replaying a
micro-batch after a failure writes the same rows again, so together with the
stream's checkpoint every change is applied exactly once.  The micro-batch
is persisted while it is merged, so its stateful plan runs once per batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pushyield.plans.progress import path_exists
from pushyield.plans.replace import finish_replacement, replace_partitions


@dataclass
class KeyedUpsert:
    spark: SparkSession
    path: str
    keys: Sequence[str]
    partition_col: str

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            self._merge(batch)
        finally:
            batch.unpersist()

    def _merge(self, batch: DataFrame) -> None:
        finish_replacement(self.spark, self.path, self.partition_col)
        touched = [r[0] for r in batch.select(self.partition_col).distinct().collect()]
        if not touched:
            return
        rows = batch
        if path_exists(self.spark, self.path):
            current = self.spark.read.schema(batch.schema).parquet(self.path).where(F.col(self.partition_col).isin(touched))
            cond = None
            for k in self.keys:
                term = current[k].eqNullSafe(batch[k])
                cond = term if cond is None else cond & term
            kept = current.join(batch, cond, "left_anti")
            rows = kept.unionByName(batch.select(*current.columns))
        replace_partitions(rows, self.path, self.partition_col)

    def read(self) -> DataFrame:
        finish_replacement(self.spark, self.path, self.partition_col)
        return self.spark.read.parquet(self.path)
