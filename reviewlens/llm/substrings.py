"""Remove passages that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.session import stored

BYTE_FACTOR = np.uint64(0x9E3779B97F4A7C15)
WORD_FACTOR = 0xD6E8FEB86659FD93
MASK = (1 << 64) - 1


def word_starts(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin, and which bytes are white space (ASCII only)."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    return np.flatnonzero(~space & np.r_[True, space[:-1]]), space


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of a UTF-8 text."""
    data = np.frombuffer(text, np.uint8)
    starts, space = word_starts(data)
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = np.diff(np.r_[starts, len(data)])
    inside = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    powers = np.multiply.accumulate(np.full(lengths.max(), BYTE_FACTOR))
    values = np.where(space, 0, data.astype(np.uint64) + np.uint64(1))[starts[0] :]
    return np.add.reduceat(values * powers[inside], starts - starts[0])


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` words, built from runs of half the length."""
    total, covered, part, length = None, 0, words, 1
    count = max(0, len(words) - size + 1)
    while length <= size:
        if size & length:
            moved = part[covered : covered + count] * np.uint64(pow(WORD_FACTOR, covered, 1 << 64))
            total = moved if total is None else total + moved
            covered += length
        if 2 * length <= size:
            part = part[:-length] + part[length:] * np.uint64(pow(WORD_FACTOR, length, 1 << 64))
        length *= 2
        if not len(part):
            return np.empty(0, np.uint64)
    total = (total ^ total >> np.uint64(32)) * BYTE_FACTOR
    return total ^ total >> np.uint64(29)


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values."""
    reach = 1
    while 2 * reach <= width:
        values, reach = pick(values[:-reach], values[reach:]), 2 * reach
    return pick(values[: len(values) - width + reach], values[width - reach :]) if width > reach else values


def anchors(words: np.ndarray, size: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all runs of ``size`` words, and for each window the smallest of those inside it.

    Equal windows have equal smallest runs, so a window can only recur if that run does.
    """
    runs = window_hashes(words, size)
    return runs, sliding(runs, window - size + 1, np.minimum)


def candidates(words: np.ndarray, size: int, window: int, open_windows: np.ndarray) -> np.ndarray:
    """The runs of ``size`` words that decide whether the windows still open can recur, one entry per place."""
    runs, smallest = anchors(words, size, window)
    width = window - size + 1
    wanted = np.pad(np.where(open_windows, smallest, 0), width - 1)
    return runs[(sliding(wanted, width, np.maximum) == runs) & (runs > 0)]


def counted(key: np.ndarray, found: list[np.ndarray], weight: np.ndarray) -> pa.RecordBatch:
    """A row per document and run, with the number of its places, 2 standing for more."""
    keys, runs, places = [], [], []
    for k, values, w in zip(key, found, weight):
        values, times = np.unique(values, return_counts=True)
        keys.append(np.full(len(values), k, np.int64))
        runs.append(values.view(np.int64))
        places.append(np.minimum(times * w, 2).astype(np.int32))
    columns = [np.concatenate(x) if x else np.empty(0, t) for x, t in ((keys, np.int64), (runs, np.int64), (places, np.int32))]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "run", "places"])


def recurring(marks: DataFrame) -> DataFrame:
    """Per key, the runs that have at least two places in the whole corpus.

    Places are summed up before the shuffle, so a run that very many documents share stays small.
    """
    repeated = marks.groupBy("run").agg(F.sum("places").alias("places")).where("places > 1").select("run")
    return marks.join(repeated, "run").groupBy("key").agg(F.collect_set("run").alias("runs"))


def is_in(values: np.ndarray, runs: np.ndarray | None) -> np.ndarray:
    return np.zeros(len(values), bool) if runs is None else np.isin(values.view(np.int64), runs)


def remove_repeated(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 35) -> DataFrame:
    """``docs`` with the ``text`` that is left, its words joined by one space, and with ``n_words`` and ``n_removed``.

    A word goes if a window of ``window`` consecutive words covers it whose
    words also start at another place, in the same document or any other. All
    copies go, the first one too. Windows are judged on the given texts. Words
    are split at ASCII white space and compared as they are; a null text has none.

    Works in levels. First, runs of half the window's length are counted, and
    only those that stand for some window (the one of the smallest hash in it).
    Where such a run occurs once, its windows do too, and they are done with.
    The others are extended to twice the length, which is the whole window,
    and counted again. Texts with exact copies are compared once. Columns named
    ``n_words`` or ``n_removed`` are replaced.
    """
    half = (window + 1) // 2
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "n_words", "n_removed")]
    docs = docs.select(
        F.struct(*rest).alias("rest"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("key")
    )

    def first_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for content in batch.column(1).cast(pa.binary()):
                words = word_hashes(content.as_py() or b"")
                found.append(candidates(words, half, window, np.ones(len(words) - window + 1, bool)) if len(words) >= window else words[:0])
            yield counted(batch.column(0).to_numpy(), found, np.ones(len(found), np.int64))

    shape = "key long, run long, places int"
    copies = docs.groupBy("key").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first"))
    halves = recurring(docs.select("key", "text").mapInArrow(first_level, shape))
    known = stored(copies.join(halves, "key", "left"), "half-windows")

    def last_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for content, own, runs in zip(batch.column("text").cast(pa.binary()), batch.column("own").to_pylist(), batch.column("runs")):
                words = word_hashes(content.as_py() or b"") if own and runs.is_valid else np.empty(0, np.uint64)
                if len(words) >= window:
                    still_open = is_in(anchors(words, half, window)[1], runs.values.to_numpy())
                    found.append(candidates(words, window, window, still_open))
                else:
                    found.append(words[:0])
            yield counted(batch.column("key").to_numpy(), found, batch.column("copies").to_numpy())

    # One exchange of the texts serves both this level and the removal: the joins keep all rows and read the same columns.
    marks = docs.join(known, "key", "left").select(
        "rest", "doc_id", "text", "key", "copies", "runs", F.col("doc_id").eqNullSafe(F.col("first")).alias("own")
    ).mapInArrow(last_level, shape)
    whole = recurring(marks)

    def removal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, left = [], [], []
            for content, runs in zip(batch.column("text").cast(pa.binary()), batch.column("runs")):
                data = content.as_py() or b""
                words = data.split()
                n_words.append(len(words))
                if runs.is_valid and len(words) >= window:
                    repeated = is_in(window_hashes(word_hashes(data), window), runs.values.to_numpy())
                    gone = sliding(np.pad(repeated, window - 1), window, np.maximum)
                    words = [words[i] for i in np.flatnonzero(~gone).tolist()]
                n_removed.append(n_words[-1] - len(words))
                left.append(b" ".join(words))
            columns = [batch.column("rest"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(left, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["rest", "n_words", "n_removed", "text"])

    schema = docs.select("rest", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"), "text").schema
    left = docs.join(whole, "key", "left").select("rest", "doc_id", "text", "runs").mapInArrow(removal, schema)
    return left.select("rest.*", F.col("text").alias(text), "n_words", "n_removed")
