"""Replay-safe tables and the micro-batch runner for the streaming jobs.

Structured Streaming replays the last micro-batch after a restart with the
same batch id and the same input files or offsets. Every table written here
is partitioned by ``batch_id``: a batch overwrites only its own partitions
(dynamic partition overwrite), so a replay replaces what the first attempt
wrote instead of adding to it, and state reads take only earlier batches, so
a replay sees exactly the state the first attempt saw. Together with the
stream checkpoint this gives exactly-once results across restarts.

Tables live under one root folder, normally inside the shared folder named by
``spark.checkpoint.dir``, so they survive the loss of any executor.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens.session import job_store

BATCH = "batch_id"
NOT_WRITTEN_YET = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


class BatchTables:
    """Append-by-batch Parquet tables under ``root`` (``root/<name>``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def read(self, name: str, schema: str, before: int | None = None) -> DataFrame:
        """All rows of earlier batches (``batch_id < before``), or every batch when ``before`` is None."""
        df = self._written(name)
        if df is None:
            return self.spark.createDataFrame([], f"{schema}, {BATCH} bigint")
        if before is not None:
            df = df.filter(F.col(BATCH) < F.lit(before))
        return df

    def has_batch(self, name: str, batch_id: int) -> bool:
        """Whether ``batch_id`` already wrote rows to ``name`` (a finished earlier attempt)."""
        df = self._written(name)
        return df is not None and not df.filter(F.col(BATCH) == F.lit(batch_id)).isEmpty()

    def next_batch(self, name: str) -> int:
        """The number after the last batch that wrote rows to ``name``, for jobs that run now and then."""
        df = self._written(name)
        last = df.agg(F.max(BATCH)).first()[0] if df is not None else None
        return 0 if last is None else last + 1

    def _written(self, name: str) -> DataFrame | None:
        """The table, or None while it has no rows. Any other failure to read it is an error."""
        try:
            return self.spark.read.parquet(self.path(name))
        except AnalysisException as error:
            if error.getCondition() not in NOT_WRITTEN_YET:
                raise
            return None

    def write(self, df: DataFrame, name: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
        """Write this batch's rows, replacing any rows an earlier attempt of the same batch wrote."""
        (
            df.withColumn(BATCH, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by, BATCH)
            .parquet(self.path(name))
        )


def keep(rows: DataFrame, job: str, folder: str, table: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Add ``rows`` to a table in the job's store under the number of a new run, and return them as stored.

    Earlier runs stay as they are, so a table that is being read is never overwritten.
    """
    store = BatchTables(rows.sparkSession, job_store(rows.sparkSession, job, folder))
    run = store.next_batch(table)
    store.write(rows, table, run, partition_by)
    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in rows.schema)
    return store.read(table, schema).where(F.col(BATCH) == run).select(*rows.columns)


def latest_version(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row written by the latest batch (later batches recompute and supersede)."""
    cols = [c for c in df.columns if c not in keys and c != BATCH]
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(BATCH)).alias("_r"))
    return best.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, name: str,
               available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Start ``handler`` for every micro-batch of ``stream``.

    With ``available_now`` the query processes everything available and then
    stops (the call waits for that); otherwise it keeps running on
    ``interval`` and the running query is returned.
    """
    writer = stream.writeStream.queryName(name).foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.trigger(processingTime=interval or "1 minute").start()

