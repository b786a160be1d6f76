"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "pushyield") -> SparkSession:
    """A session for command-line runs and tests.  On a cluster use the
    session the platform provides; AQE then sizes shuffle partitions."""
    return (SparkSession.builder.master(master).appName(app)
            .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .config("spark.sql.session.timeZone", "UTC")
            .config("spark.ui.enabled", "false")
            .config("spark.ui.showConsoleProgress", "false")
            .getOrCreate())


def work_root(spark: SparkSession) -> str:
    """Shared folder for written tables, checkpoints and reports.

    Uses the cluster's ``spark.checkpoint.dir``; only when the session names
    none in a local run or a test is a fresh local folder created and set; a
    cluster without the setting is refused.
    """
    sc = spark.sparkContext
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(conf_dir)
        return conf_dir
    sc_dir = sc.getCheckpointDir()
    if sc_dir:
        return sc_dir
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="pushyield-")
    sc.setCheckpointDir(local)
    return local


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the work root for one run's outputs."""
    return os.path.join(work_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def stored(rows: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write rows once as Parquet below the work root and read them back.

    Later steps then neither repeat the work nor depend on a lost executor, and
    read only the columns they use.
    """
    folder = run_folder(rows.sparkSession, name)
    rows.write.parquet(folder, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def cluster_settings(total_input_tb: float = 100.0, executor_cores: int = 8000) -> dict[str, str]:
    """Spark settings the plans are designed around, for a cluster reading
    ``total_input_tb`` of facts with ``executor_cores`` cores in all.

    Shuffles start wide (a few partitions per core) and adaptive execution
    coalesces them to about 256 MB, splits skewed join partitions and turns
    joins with small measured sides into broadcast joins; scans read large
    splits so task counts stay manageable."""
    start_partitions = max(2000, executor_cores * 3)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(start_partitions),
        "spark.sql.files.maxPartitionBytes": str(512 * 1024 * 1024),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.filterPushdown": "true",
    }
