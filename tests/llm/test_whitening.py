"""Whitened embeddings against numpy's eigenvectors."""

from __future__ import annotations

import numpy as np
import pytest

from reviewlens.llm import queries, whitening


def compare(rows, found, components=4):
    """``found`` against a plain computation over ``rows`` (ID, vector)."""
    usable = [(n, v) for n, v in rows if v and all(c is not None and np.isfinite(c) for c in v)]
    x = np.floor(256 * np.array([v for _, v in usable], float)).astype(int)
    distinct = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.atleast_2d(np.cov(distinct.T, bias=True)))
    mean, sums, n = distinct.mean(axis=0), distinct.sum(axis=0), len(distinct)
    components = min(components, int((values > 1e-9 * values[-1]).sum()))
    assert len(found) == components * len(usable)
    ids = [i for i, _ in usable]
    for k in range(1, components + 1):
        own = {r["vec_id"]: r for r in found if r["component"] == k}
        white = (x - mean) @ vectors[:, -k] / np.sqrt(values[-k])
        got = np.array([own[i]["whitened"] for i in ids])
        assert min(abs(got - white).max(), abs(got + white).max()) < 1e-8
        assert [own[i]["deviation"] for i in ids] == ((n * x - sums) ** 2).sum(axis=1).tolist()
        assert {r["n"] for r in own.values()} == {n} and max(r["identity_error"] for r in own.values()) < 1e-9
        assert own[ids[0]]["explained"] == pytest.approx(values[-k] / values.sum())


def test_embeddings(spark, small):
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{small}/embeddings.parquet").collect()]
    compare(rows, queries.whitened_vectors(spark, small).collect())


def test_odd_vectors(spark):
    chance = np.random.default_rng(2)
    rows = [(n, v.tolist()) for n, v in enumerate(chance.standard_normal((60, 3)))]
    rows += [(100, rows[0][1]), (101, None), (102, []), (103, [1.0, None, 2.0]), (104, [1.0, float("nan"), 2.0]), (105, [1.0, 2.0, float("-inf")]), (106, [-0.0] * 3)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 as x", "2 as component")
    compare(rows, whitening.whiten(table).collect())


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, None)]])
def test_vectors_without_variance_give_no_rows(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).count() == 0


def test_close_eigenvalues(monkeypatch):
    """Sixty directions of nearly equal variance: the block grows until the leading ones are certain."""
    chance = np.random.default_rng(4)
    turn = np.linalg.qr(chance.standard_normal((60, 60)))[0]
    values = 100 + 1e-5 * np.arange(60.0)[::-1]
    matrix = turn * values @ turn.T
    found, vectors = whitening.leading_eigenvectors(matrix, 60, 3)
    assert np.allclose(found, values[:3], rtol=1e-12)
    assert np.abs(np.abs((vectors * turn[:, :3]).sum(axis=0)) - 1).max() < 1e-6
