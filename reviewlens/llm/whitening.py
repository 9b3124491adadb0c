"""Whiten embeddings on the leading eigenvectors of their covariance, found by filtered subspace iteration."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.session import stored

SEED = 11
SPARE = 16  # block columns beyond the wanted ones: the more, the faster the iteration
DEGREE = 8  # passes between two certificates
PATIENCE = 4  # certificates without success before the block grows
ROUNDING = 1e-13


def whole_numbers(embedding: Column, scale: int) -> Column:
    """``floor(scale * c)`` of every component as a long; null for vectors that are null, empty or not finite throughout."""
    finite = F.forall(embedding, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite & (F.size(embedding) > 0), F.transform(embedding, lambda c: F.floor(c.cast("double") * scale).cast("long")))


def matrix(batch: pa.RecordBatch, column: str = "x") -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def totals(points: DataFrame, add: Callable[[np.ndarray], np.ndarray], size: int, kind: str = "double") -> np.ndarray:
    """The sum of ``add(rows)`` over all rows of ``points``, in one pass.

    Each task adds up its own rows. Spark sums the tasks' arrays element by
    element, so only ``size`` numbers reach the driver, however many rows or
    tasks there are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = add(matrix(batch))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], names=["part"])

    parts = points.select("x").mapInArrow(run, f"part array<{kind}>").select(F.posexplode("part").alias("at", "value"))
    result = np.zeros(size, np.int64 if kind == "long" else np.float64)
    for at, value in parts.groupBy("at").agg(F.sum("value")).collect():
        result[at] = value
    return result


@dataclass
class Whitening:
    """What a table of distinct vectors was fitted to; ``axes`` has one column per component."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    trace: float
    identity_error: float


class Covariance:
    """The covariance of a table of vectors, known only by its products with blocks of vectors.

    Each product is one pass over the table, which centres the vectors before
    it multiplies them. The matrix itself is never formed.
    """

    def __init__(self, points: DataFrame, n: int, mean: np.ndarray):
        self.points, self.n, self.mean = points, n, mean

    def __matmul__(self, block: np.ndarray) -> np.ndarray:
        mean = self.mean

        def add(rows: np.ndarray) -> np.ndarray:
            centred = rows - mean
            return centred.T @ (centred @ block)

        return totals(self.points, add, block.size).reshape(block.shape) / self.n


def rayleigh_ritz(basis: np.ndarray, product: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Values (falling), vectors and the vectors' products, from an orthonormal ``basis`` and its product."""
    inner = basis.T @ product
    values, turn = np.linalg.eigh((inner + inner.T) / 2)
    return values[::-1], basis @ turn[:, ::-1], product @ turn[:, ::-1]


def start(covariance: Covariance, dims: int, width: int) -> tuple[np.ndarray, float]:
    """A first block of ``width`` columns and a lower limit of the spectrum, from three steps of a random block."""
    block = np.random.default_rng(SEED).standard_normal((dims, width))
    basis, products = np.empty((dims, 0)), np.empty((dims, 0))
    for _ in range(3):
        for _ in range(2):  # the second time removes what rounding left
            block = block - basis @ (basis.T @ block)
            block = np.linalg.qr(block)[0]
        block = block[:, : dims - basis.shape[1]]
        basis, products = np.hstack([basis, block]), np.hstack([products, covariance @ block])
        block = products[:, -block.shape[1] :]
        if basis.shape[1] == dims:
            break
    values, vectors, images = rayleigh_ritz(basis, products)
    lowest = values[-1] - np.linalg.norm(images[:, -1] - values[-1] * vectors[:, -1])
    return vectors[:, :width], max(lowest, 0.0)


def chebyshev(covariance: Covariance, block: np.ndarray, image: np.ndarray, low: float, high: float, top: float) -> np.ndarray:
    """``block`` under a polynomial that is small on [low, high] and grows fast above; ``image`` is the block's product.

    The polynomial follows from its three-term recurrence, one pass per degree,
    scaled to stay near 1 at ``top``.
    """
    centre, half = (low + high) / 2, (high - low) / 2
    first = scale = half / (top - centre)
    before, now = block, (image - centre * block) * (scale / half)
    for _ in range(DEGREE - 1):
        after = 1 / (2 / first - scale)
        before, now = now, 2 * after / half * (covariance @ now - centre * now) - scale * after * before
        scale = after
    return now


def leading_eigenvectors(covariance: Covariance, dims: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``wanted`` eigenvalues and their unit eigenvectors, to double precision.

    A block somewhat wider than wanted goes through the Chebyshev filter, is
    made orthonormal and gives new estimates, until the residual of each wanted
    pair is down to rounding. Where eigenvalues lie too close for that, the
    block grows; one as wide as the vectors is exact.
    """
    width, tries = min(dims, wanted + SPARE), 0
    block, low = start(covariance, dims, width)
    while True:
        basis = np.linalg.qr(block)[0]
        values, vectors, images = rayleigh_ritz(basis, covariance @ basis)
        residuals = np.linalg.norm(images - vectors * values, axis=0)[:wanted]
        if width == dims or (residuals <= ROUNDING * values[0]).all():
            return values[:wanted], vectors[:, :wanted]
        tries += 1
        low = min(low, values[-1] / 2) if low >= values[-1] else low
        block = chebyshev(covariance, vectors, images, low, values[-1], values[0])
        if tries % PATIENCE == 0:
            more = np.random.default_rng([SEED, tries]).standard_normal((dims, min(width, dims - width)))
            block = np.hstack([np.linalg.qr(block)[0], more])
            width = block.shape[1]


def fit(points: DataFrame, components: int = 4) -> Whitening | None:
    """Fit to ``points``, whose column ``x`` has distinct vectors of whole numbers. None without rows."""
    n, dims, most = points.agg(F.count("*"), F.min(F.size("x")), F.max(F.size("x"))).first()
    if not n:
        return None
    if dims != most:
        raise ValueError(f"vectors have between {dims} and {most} components")
    sums = totals(points, lambda rows: rows.sum(axis=0), dims, "long")
    mean = sums / n
    values, vectors = leading_eigenvectors(Covariance(points, n, mean), dims, min(components, dims))
    real = values > max(values[0], 0) * dims * np.finfo(float).eps
    values, vectors = values[real], vectors[:, real]
    axes = vectors / np.sqrt(values)

    def add(rows: np.ndarray) -> np.ndarray:
        centred = rows - mean
        white = np.hstack([centred @ axes, np.ones((len(rows), 1))])
        return np.r_[(white.T @ white).ravel(), (centred**2).sum()]

    k = len(values)
    *squares, spread = totals(points, add, (k + 1) ** 2 + 1) / n
    squares = np.reshape(squares, (k + 1, k + 1))
    covariance = squares[:k, :k] - np.outer(squares[k, :k], squares[k, :k])
    return Whitening(n, sums, axes, values, spread, float(np.abs(covariance - np.eye(k)).max(initial=0)))


def whiten(rows: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", components: int = 4, scale: int = 256) -> DataFrame:
    """Every vector on the leading components of all distinct ones; one row per vector and component.

    Vectors count as whole numbers ``floor(scale * c)``, equal ones once.
    Columns: the ID, ``component`` (from 1, by falling variance), ``n`` (distinct
    vectors), ``deviation`` (the exact sum over dimensions of (n*x - S)^2, S being
    the sum of the distinct vectors; null beyond 64 bits), ``whitened`` (mean 0
    and variance 1 over the distinct vectors), ``explained`` (the component's
    share of the variance) and ``identity_error`` (how far the whitened
    covariance is from the identity at most).

    Vectors that are null, empty or hold null or non-finite components are left
    out. Repeated rows are all returned. Components without variance are left
    out, so equal vectors, a single one or an empty table give no rows. Vectors
    of different lengths are an error.
    """
    known = rows.select(F.col(vec_id).alias("vec_id"), whole_numbers(F.col(embedding), scale).alias("x")).where("x is not null")
    model = fit(stored(known.select("x").distinct(), "vectors"), components)
    id_type = known.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return rows.sparkSession.createDataFrame([], schema).withColumnRenamed("vec_id", vec_id)
    k = len(model.variances)
    explained = model.variances / (model.trace or 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch) if batch.num_rows else np.zeros((0, len(model.sums)), np.int64)
            far = ((float(model.n) * x - model.sums) ** 2).sum(axis=1) >= 2.0**62
            deviation = ((model.n * x - model.sums) ** 2).sum(axis=1)
            if far.any():
                exact = [sum((model.n * int(c) - int(s)) ** 2 for c, s in zip(row, model.sums)) for row in x[far]]
                deviation[far] = [d if d < 2**63 else 0 for d in exact]
                far[far] = [d >= 2**63 for d in exact]
            times = len(x)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(np.repeat(np.arange(times), k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), times)),
                pa.array(np.full(times * k, model.n)), pa.array(np.repeat(deviation, k), mask=np.repeat(far, k)),
                pa.array(((x - model.sums / model.n) @ model.axes).ravel()), pa.array(np.tile(explained, times)),
                pa.array(np.full(times * k, model.identity_error)),
            ], names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return known.mapInArrow(run, schema).withColumnRenamed("vec_id", vec_id)
