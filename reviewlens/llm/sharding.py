"""Spread documents over shards of equal size that keep linked documents together."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.session import stored

BUCKET_ROWS = 50_000


def accepted(sizes: np.ndarray, wishes: np.ndarray, most: float) -> np.ndarray:
    """The share of each wish (from, to) that can be met with no shard growing over ``most`` rows."""
    share = np.ones(len(sizes))
    for _ in range(20):
        leave = (wishes * share).sum(axis=1)
        arrive = np.maximum(wishes.sum(axis=0), 1)
        share = np.minimum(share, np.maximum(most - sizes + leave, 0) / arrive)
    return np.broadcast_to(share, wishes.shape)


def pick(values: np.ndarray, at: Column) -> Column:
    """The value at a place of a small fixed table."""
    return F.get(F.array(*(F.lit(v) for v in values.ravel().tolist())), at.cast("int"))


def propagate(rows: DataFrame, shards: int, most: int, rounds: int) -> DataFrame:
    """Move linked rows to the shard where most of their group is, while no shard gets over ``most`` of them."""
    for _ in range(rounds):
        sizes = counts_by(rows.where("linked"), "shard", shards)
        room = pick(sizes < most, F.col("shard"))
        tally = rows.where("linked").groupBy("group", "shard").agg(F.count("*").alias("n"))
        order = F.struct("n", F.xxhash64("group", "shard").alias("tie"), "shard")
        held = F.map_from_entries(F.collect_list(F.struct("shard", "n")))  # one entry per shard at most
        best = tally.groupBy("group").agg(F.max(F.when(room, order)).alias("best"), held.alias("held"), F.sum("n").alias("all"))
        wish = (F.col("best.n") >= F.col("held")[F.col("shard")]) & (F.col("best.shard") != F.col("shard"))
        moves = stored(
            rows.join(best, "group", "left")
            .withColumn("target", F.when(F.coalesce(wish, F.lit(False)), F.col("best.shard")).otherwise(F.col("shard")))
            .withColumn("unit", F.when(F.col("all") > F.lit(most / 10), F.col("order")).otherwise(F.xxhash64("group", "shard")))
            .drop("best", "held", "all"),
            "shard-wishes",
        )
        wishes = np.zeros((shards, shards))
        for row in moves.where("shard <> target").groupBy("shard", "target").count().collect():
            wishes[row["shard"], row["target"]] = row["count"]
        if not wishes.any():
            return rows
        lot = F.pmod(F.xxhash64("unit"), F.lit(1 << 30)) / float(1 << 30)
        allowed = lot < pick(accepted(sizes, wishes, most), F.col("shard") * shards + F.col("target"))
        rows = moves.withColumn("shard", F.when(allowed, F.col("target")).otherwise(F.col("shard"))).drop("target", "unit")
    return rows


def counts_by(rows: DataFrame, column: str, size: int) -> np.ndarray:
    counts = np.zeros(size, np.int64)
    for row in rows.groupBy(column).count().collect():
        counts[row[column]] = row["count"]
    return counts


def ranked(rows: DataFrame, total: int) -> DataFrame:
    """``rank`` of each row in its shard from 0, linked rows first.

    Rows are numbered within small buckets of their hash, and each bucket
    starts where the ones before it end, so no task ranks a whole shard.
    """
    buckets = max(1, total // BUCKET_ROWS)
    rows = rows.withColumn("bucket", F.pmod("order", F.lit(buckets)))
    keys = ["shard", "single", "bucket"]
    rows = rows.withColumn("single", ~F.col("linked"))
    before = Window.partitionBy("shard").orderBy("single", "bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*keys).agg(F.count("*").alias("n")).withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    own = F.row_number().over(Window.partitionBy(*keys).orderBy("order"))
    return rows.withColumn("own", own).join(starts, keys).withColumn("rank", F.col("start") + F.col("own") - 1)


def shard(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shards: int = 24, rounds: int = 3) -> DataFrame:
    """One row per row of ``docs``: its ID, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Documents with equal texts are linked. They start in random shards, and in
    each round they move to the shard that holds most of their group, as long
    as linked documents alone do not fill it. In the end, surplus rows go to the
    shards that lack some, unlinked ones first, so that row counts differ by one
    at most. A group larger than a shard is spread over several.

    ``size`` is the text's UTF-8 bytes plus 8. ``slot`` numbers the rows of a
    shard from 0 without gaps. Null texts are linked like equal ones.
    """
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col(text), F.lit(""))).alias("text_crc32"), F.xxhash64(text).alias("group"),
        F.xxhash64(F.monotonically_increasing_id()).alias("order"),
    )
    rows = stored(rows.withColumn("shard", F.pmod("order", F.lit(shards)).cast("int")), "shard-rows")
    linked = rows.groupBy("group").agg((F.count("*") > 1).alias("linked"))
    rows = stored(rows.join(linked, "group"), "shard-links")
    total = rows.count()
    if not total:
        return rows.select(F.col("doc_id").alias(doc_id), "size", "text_crc32", "shard", F.lit(0).cast("long").alias("slot"))
    rows = propagate(rows, shards, total // shards, rounds)
    sizes = counts_by(rows, "shard", shards)
    quota = np.full(shards, total // shards)
    quota[np.argsort(-sizes, kind="stable")[: total % shards]] += 1
    surplus, lack = np.maximum(sizes - quota, 0), np.maximum(quota - sizes, 0)
    extra = F.col("rank") - pick(quota, F.col("shard"))
    nth = pick(np.cumsum(surplus) - surplus, F.col("shard")) + extra  # number of a surplus row among all of them
    ends = np.cumsum(lack)
    new = sum((nth >= F.lit(int(end))).cast("int") for end in ends)
    placed = ranked(rows, total).withColumn("nth", F.when(extra >= 0, nth)).withColumn("new", F.when(extra >= 0, new))
    slot = F.when(F.col("nth").isNull(), F.col("rank")).otherwise(pick(sizes - (ends - lack), F.col("new")) + F.col("nth"))
    return placed.select(
        F.col("doc_id").alias(doc_id), "size", "text_crc32", F.coalesce("new", "shard").alias("shard"), slot.cast("long").alias("slot")
    )
