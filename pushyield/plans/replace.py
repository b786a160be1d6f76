"""Replace partitions of a Parquet table so that a stop at any moment loses no row.

Spark removes a partition before it moves the new one in.  The new partitions
are therefore first written in full to a pending folder beside the table; they
then overwrite the table, and the step is logged as applied.  Whoever uses the
table next finishes a step that was left pending, which is safe to repeat.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pushyield.plans.progress import path_exists, read_or_none


# Files that a task keeps open at once; Spark sorts only the rows of further partitions.
OPEN_FILES = 16


@contextmanager
def unsorted_partitions(spark: SparkSession) -> Iterator[None]:
    """Partitioned writes started inside keep a file open per partition.

    By default Spark sorts the rows of each task by partition before it writes
    them, which holds all of them in memory or spills them to disk."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _pending(path: str) -> str:
    return path.rstrip("/") + "_pending"


def replace_partitions(rows: DataFrame, path: str, partition_col: str) -> None:
    """Make rows the whole content of the partitions they touch; other partitions stay."""
    spark = rows.sparkSession
    finish_replacement(spark, path, partition_col)
    step = uuid.uuid4().hex
    # rows of a partition come together, or each task would write a file into every partition
    rows.hint("rebalance", partition_col).write.parquet(f"{_pending(path)}/{step}")
    _apply(spark, path, step, partition_col)
    # made above, in this run, and no longer needed
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{_pending(path)}/{step}")
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def finish_replacement(spark: SparkSession, path: str, partition_col: str) -> None:
    """Apply a completely written step that a stopped run left pending; ignore half-written ones."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_pending(path))
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    steps = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    written = [step for step in steps if path_exists(spark, f"{_pending(path)}/{step}/_SUCCESS")]
    if written:
        log = read_or_none(spark, _pending(path) + "_applied")
        applied = {row["step"] for row in log.collect()} if log is not None else set()
        for step in sorted(set(written) - applied):
            _apply(spark, path, step, partition_col)


def _apply(spark: SparkSession, path: str, step: str, partition_col: str) -> None:
    with unsorted_partitions(spark):
        (spark.read.parquet(f"{_pending(path)}/{step}").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path))
    spark.createDataFrame([(step,)], "step string").write.mode("append").parquet(_pending(path) + "_applied")
