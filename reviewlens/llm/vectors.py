"""Near-duplicate embeddings by random-hyperplane hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.blocks import deal, whole_groups
from reviewlens.llm.components import connected_components, local_components
from reviewlens.session import stored

BLOCK_ROWS = 2048
SEED = 7


def signatures(vectors: np.ndarray, tables: int, bits: int) -> np.ndarray:
    """For each vector and table, the sides of ``bits`` random hyperplanes on which it lies, as one number."""
    planes = np.random.default_rng(SEED).standard_normal((vectors.shape[1], tables * bits))
    above = (vectors @ planes > 0).reshape(len(vectors), tables, bits)
    return above @ (1 << np.arange(bits))


def hashed(vectors: DataFrame, tables: int, bits: int) -> DataFrame:
    """One row per vector and table with its ``cell``: same label, size and signature. Keeps all signatures."""
    schema = "node long, copies long, vector binary, signs binary, nth int, cell long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pydict()
            sizes = np.array([len(v) for v in rows["vector"]])
            for size in np.unique(sizes).tolist():
                at = np.flatnonzero(sizes == size)
                matrix = np.array([rows["vector"][i] for i in at], np.float64)
                signs = signatures(matrix, tables, bits).astype("<u4")
                labels = np.array([rows["label_hash"][i] for i in at], np.int64)[:, None]
                salt = np.random.default_rng([SEED, size]).integers(1, 2**62, (1, tables)) | 1
                cells = (labels ^ signs.astype(np.int64) * 0x9E3779B97F4A7C1 ^ salt).ravel()
                each = np.repeat(at, tables)
                yield pa.RecordBatch.from_arrays([
                    batch.column("node").take(pa.array(each)), batch.column("copies").take(pa.array(each)),
                    pa.array([v for v in (m.tobytes() for m in matrix.astype("<f8")) for _ in range(tables)], pa.binary()),
                    pa.array([v for v in (s.tobytes() for s in signs) for _ in range(tables)], pa.binary()),
                    pa.array(np.tile(np.arange(tables, dtype=np.int32), len(at))), pa.array(cells),
                ], names=["node", "copies", "vector", "signs", "nth", "cell"])

    return vectors.select("node", "copies", "vector", "label_hash").mapInArrow(run, schema)


def verified(cells: DataFrame, threshold: float) -> DataFrame:
    """Per block and vector: ``links``, the vectors linked to it there, and ``parent``, the first one it reaches.

    A pair that shares cells of several tables counts in the first of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, offsets in whole_groups(batches, "block"):
            node, copies, side, nth = (table.column(c).to_numpy() for c in ("node", "copies", "side", "nth"))
            vectors, signs = table.column("vector").to_pylist(), table.column("signs").to_pylist()
            links, root = np.zeros(len(node), np.int64), np.arange(len(node))
            for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                if end - start < 2:
                    continue
                matrix = np.frombuffer(b"".join(vectors[start:end]), "<f8").reshape(end - start, -1)
                unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
                a, b = np.nonzero(np.triu(unit @ unit.T >= threshold, 1))
                own = side[start:end]
                meet = (own[a] == 0) | (own[a] != own[b])
                a, b = a[meet], b[meet]
                sign = np.frombuffer(b"".join(signs[start:end]), "<u4").reshape(end - start, -1)[:, : nth[start]]
                new = ~(sign[a] == sign[b]).any(axis=1)
                np.add.at(links, start + a[new], copies[start + b[new]])
                np.add.at(links, start + b[new], copies[start + a[new]])
                root[start:end] = start + local_components(end - start, a, b)
            linked = np.flatnonzero((links > 0) | (root != np.arange(len(node))))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (node[linked], node[root[linked]], links[linked])], names=["node", "parent", "links"])

    return cells.select("block", "side", "nth", "node", "copies", "vector", "signs").mapInArrow(run, "node long, parent long, links long")


def near_duplicates(rows: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
                    threshold: float = 0.93, tables: int = 16, bits: int = 12) -> DataFrame:
    """One row per vector: its ID, ``n_links``, ``component_id`` and ``kept``.

    Vectors of equal, non-null labels and a cosine of at least ``threshold``
    are linked. Candidates share the side of ``bits`` random hyperplanes in at
    least one of ``tables`` tables; the cosine is then taken in double precision.
    With the defaults, a pair at the threshold of 0.93 is found with a
    probability of 0.98, closer ones almost surely. Equal vectors are compared
    once, however many copies there are, and each counts as a link.

    ``component_id`` is the smallest ID reachable over links and ``kept`` marks
    the vector that bears it. Vectors that are null, empty, zero or have null or
    non-finite components, and those without a label, link with nothing.
    Repeated rows count as vectors of their own.
    """
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col(label).isNotNull() & finite & F.exists(embedding, lambda x: x != 0)
    whole = F.transform(embedding, lambda x: x.cast("double") + F.lit(0.0))  # -0.0 becomes 0.0
    rows = rows.select(
        F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.when(F.coalesce(usable, F.lit(False)), whole).alias("vector")
    ).withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("label", "vector")))
    distinct = rows.where("vector is not null").groupBy("node", "label", "vector").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first")
    )
    distinct = stored(distinct.withColumn("label_hash", F.xxhash64("label")), "vectors")
    found = stored(verified(deal(hashed(distinct, tables, bits), "cell", F.col("node"), BLOCK_ROWS), threshold), "vector-links")
    component = connected_components(found.select(F.col("node").alias("a"), F.col("parent").alias("b")))
    groups = (
        distinct.select("node", "copies", "first")
        .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(component, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    smallest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    named = groups.join(smallest, "component").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    result = rows.select("vec_id", "node").join(named, "node", "left")
    own = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return result.select(
        F.col("vec_id").alias(vec_id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), own.alias("component_id"),
        F.coalesce(F.col("vec_id") == own, F.lit(False)).alias("kept"),
    )
