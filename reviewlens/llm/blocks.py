"""Bring together rows that share a cell, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deal(rows: DataFrame, cell: str, member: Column, most: int) -> DataFrame:
    """Sort ``rows`` into blocks so that every two rows of a cell meet in exactly one of them.

    A cell of up to ``most`` rows is one block. A larger one is cut into parts
    by the hash of ``member``, and each pair of parts makes a block of its own.
    Adds ``block`` and ``side``: in a block of two parts only rows of different
    sides are to be compared, as each part also has a block for itself (side 0).
    Rows alone in their cell are left out.
    """
    sizes = rows.groupBy(cell).agg(F.count("*").alias("_size")).where("_size > 1")
    parts = F.ceil(F.col("_size") / F.lit(most)).cast("int")
    dealt = (
        rows.join(sizes, cell)
        .withColumn("_parts", parts)
        .withColumn("_part", F.pmod(F.xxhash64(member), "_parts").cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    )
    side = F.when(F.col("_part") == F.col("_other"), 0).when(F.col("_part") < F.col("_other"), 1).otherwise(2)
    return (
        dealt.withColumn("block", F.xxhash64(cell, F.least("_part", "_other"), F.greatest("_part", "_other")))
        .withColumn("side", side)
        .drop("_size", "_parts", "_part", "_other")
        .repartition("block")
        .sortWithinPartitions("block")
    )


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups from batches sorted by ``key``, with the offset of each group and the end.

    At most one group and one batch are held at a time.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.asarray(batch.column(batch.schema.get_field_index(key)))
        last = int(np.searchsorted(keys, keys[-1]))
        if held and (last > 0 or held_key(held, key) != keys[0]):
            yield grouped(held + ([batch.slice(0, last)] if last else []), key)
            held = []
        elif last:
            yield grouped([batch.slice(0, last)], key)
        held.append(batch.slice(last))
    if held:
        yield grouped(held, key)


def held_key(held: list[pa.RecordBatch], key: str) -> int:
    return held[-1].column(held[-1].schema.get_field_index(key))[0].as_py()


def grouped(batches: list[pa.RecordBatch], key: str) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    keys = table.column(key).to_numpy()
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return table, np.r_[starts, len(keys)]


def unused(rows: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``rows`` has it."""
    taken = {column.lower() for column in rows.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
