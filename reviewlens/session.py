"""Session helpers: a configured SparkSession and a shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "reviewlens",
                  driver_memory: str | None = None) -> SparkSession:
    """A session with UTC time, adaptive execution and no web UI.

    ``driver_memory`` matters for local runs, where the tasks run inside the
    driver's JVM; on a cluster, executor sizes come from the submit settings.
    """
    builder = SparkSession.builder
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    return (
        builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Where it is unset, a local session gets a new local folder. On a cluster
    that would be lost with its machine, so there the setting is required.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        context.setCheckpointDir(root)
        return str(root)
    if not context.getCheckpointDir():
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="reviewlens-"))
    return str(context.getCheckpointDir())


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    path = os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def shared_path(spark: SparkSession, name: str) -> str:
    """A path under ``spark.checkpoint.dir`` that no other run uses."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder, at most ``rows_per_file`` rows a file if set, and read it back.

    Cuts the lineage: later steps read the table instead of computing it again,
    also after an executor is lost.
    """
    spark = df.sparkSession
    path = shared_path(spark, name)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def job_store(spark: SparkSession, job: str, folder: str) -> str:
    """Where a job keeps its tables between runs: one place per job and input folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/stores/{job}-{hashlib.sha256(folder.encode()).hexdigest()[:12]}"
