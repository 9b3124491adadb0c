"""Parallel extract from a relational database table and append to another, through Spark's JDBC source.

A legacy review table is read in ``partitions`` parallel range queries on a
numeric or date column (each task reads one slice [lower + i*step, ...)), so
no single connection streams the whole table; results are appended in
parallel batches of ``batch_size`` rows per insert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_partitioned(spark: SparkSession, url: str, table: str, column: str, lower, upper, partitions: int,
                     properties: dict | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` split into ``partitions`` range slices of ``column`` between ``lower`` and ``upper``.

    Rows outside the bounds are still read (by the first and last slices);
    the bounds only decide the slice borders.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", column)
        .option("lowerBound", str(lower))
        .option("upperBound", str(upper))
        .option("numPartitions", str(partitions))
        .option("fetchsize", str(fetch_size))
    )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def append(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 1_000,
           max_connections: int | None = None) -> None:
    """Append ``df`` to ``table``; at most ``max_connections`` tasks write at once when given."""
    out = df.coalesce(max_connections) if max_connections else df
    writer = out.write.format("jdbc").mode("append").option("url", url).option("dbtable", table).option("batchsize", str(batch_size))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
