"""Near-duplicate texts by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.blocks import deal, unused, whole_groups
from reviewlens.llm.components import connected_components, local_components
from reviewlens.session import stored

ODD_BITS = 0x5555555555555555
BLOCK_ROWS = 4096


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a UTF-8 text, 0 for a text without words.

    A-Z are lower-cased and words are split at ASCII white space. A bit is set
    if it is set in more than half of the XXH64 hashes (seed 42) of all runs of
    ``shingle`` words; a shorter text has one run, all its words.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [*np.flatnonzero(np.frombuffer(joined, np.uint8) == 32).tolist(), len(joined)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    runs = zip(starts, ends[shingle - 1 :] or ends[-1:])
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], 42) for s, e in runs), "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at : at + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """The rows' other columns with ``fingerprint`` (the 64 bits as a long) in place of the text."""
    kept = [c for c in docs.columns if c != text]
    schema = docs.select(*kept, F.lit(0).cast("long").alias("fingerprint")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(kept)).cast(pa.binary())
            prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(prints.view(np.int64))], names=schema.names)

    return docs.select(*kept, text).mapInArrow(run, schema)


def bit_counts(bits: Column) -> Column:
    """Counts of set bits in the 32 two-bit segments, each written as a bar of ones (0, 01 or 11).

    Two such bars differ in as many bits as the counts differ, so the Manhattan
    distance of two rows of counts is the number of bits in which they differ.
    """
    low, high = bits.bitwiseAND(F.lit(ODD_BITS)), F.shiftrightunsigned(bits, 1).bitwiseAND(F.lit(ODD_BITS))
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def grid_masks(distance: int, bands: int) -> list[int]:
    """Bits of the counts that make up a grid cell, for each choice of ``bands`` - ``distance`` bands.

    Rows of counts at a Manhattan distance of up to ``distance`` differ in no
    more than that many bands, so they share the cell of at least one choice.
    """
    band = [sum(3 << 2 * s for s in range(b, 32, bands)) for b in range(bands)]
    return [sum(chosen) for chosen in combinations(band, bands - distance)]


def signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def fingerprint_links(prints: DataFrame, distance: int = 3, bands: int = 5) -> DataFrame:
    """Links (a, b) that connect all fingerprints reachable over steps of up to ``distance`` bits.

    Fingerprints become points of 32 bit counts. Their Manhattan distance is a
    lower bound of the number of differing bits, so candidates come from a grid
    join on the counts, and the bits decide. Of each block only the links that
    hold its groups together are returned, never all pairs.
    """
    points = prints.select("fingerprint").distinct().withColumn("counts", bit_counts(F.col("fingerprint")))
    cells = F.array(*(
        F.xxhash64(F.lit(n), F.col("counts").bitwiseAND(F.lit(signed(mask)))) for n, mask in enumerate(grid_masks(distance, bands))
    ))
    rows = deal(points.withColumn("cell", F.explode(cells)), "cell", F.col("fingerprint"), BLOCK_ROWS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, offsets in whole_groups(batches, "block"):
            bits, counts = (table.column(c).to_numpy().view(np.uint64) for c in ("fingerprint", "counts"))
            left, right = near_in_groups(bits, counts, offsets, distance)
            root = local_components(len(bits), left, right)
            moved = np.flatnonzero(root != np.arange(len(bits)))
            ends = [pa.array(bits[x].view(np.int64)) for x in (moved, root[moved])]
            yield pa.RecordBatch.from_arrays(ends, names=["a", "b"])

    return rows.select("block", "fingerprint", "counts").mapInArrow(run, "a long, b long")


def near_in_groups(bits: np.ndarray, counts: np.ndarray, offsets: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs of a group that differ in up to ``distance`` bits, all groups at once."""
    end = np.repeat(offsets[1:], np.diff(offsets))
    left, found, step = np.arange(len(bits)), [], 1
    while (left := left[left + step < end[left]]).size:
        near = left[np.bitwise_count(counts[left] ^ counts[left + step]) <= distance]
        near = near[np.bitwise_count(bits[near] ^ bits[near + step]) <= distance]
        found.append((near, near + step))
        step += 1
    none = np.empty(0, np.int64)
    return tuple(np.concatenate([f[side] for f in found] or [none]) for side in (0, 1))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3,
                    bands: int = 5) -> DataFrame:
    """One row per row of ``docs``: its ID, ``fingerprint`` (16 hex digits), ``component_id``, ``row_key`` and ``component``.

    Texts are linked if their fingerprints differ in up to ``distance`` bits.
    ``component_id`` is the smallest ID reachable over such links. Texts that
    are null or have no words have fingerprint zero and are linked like any
    other. Null IDs are passed over when the smallest is chosen; repeated rows
    each keep their own result. ``row_key`` tells apart rows of the same ID and
    different texts, and ``component`` tells apart groups that have no ID at all.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), row_key(doc_id, text).alias("row_key"), F.col(text).alias("text"))
    prints = stored(fingerprints(rows, shingle=shingle), "fingerprints")
    component = connected_components(fingerprint_links(prints, distance, bands)).withColumnRenamed("node", "fingerprint")
    groups = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).join(component, "fingerprint", "left")
    groups = groups.withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    named = groups.join(smallest, "component").select("fingerprint", "component_id", "component")
    return prints.join(named, "fingerprint").select(
        F.col("doc_id").alias(doc_id), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id",
        "row_key", "component",
    )


def row_key(doc_id: str, text: str) -> Column:
    return F.xxhash64(F.col(doc_id).isNull(), doc_id, text)


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options: int) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, that of the smallest ID (null IDs last)."""
    groups = near_duplicates(docs, doc_id, text, **options)
    order = F.struct(F.col(doc_id).isNull().alias("last"), F.col(doc_id).alias("id"), "row_key")
    key = unused(docs, "row_key")
    stays = groups.groupBy("component").agg(F.min(order)["row_key"].alias(key))
    kept = docs.withColumn(key, row_key(doc_id, text)).join(stays.select(key), key, "left_semi")
    return kept.dropDuplicates([key]).drop(key)
