"""Vector codes and whitening against brute force, with odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.llm import vector_codes, whitening

SCHEMA = "vec_id long, embedding array<double>, label string, code string, whitened int"
NOT_VECTORS = [None, [None] * 16, [float("nan")] * 16, [1.0] * 15 + [float("inf")]]


@pytest.fixture(scope="module")
def vectors():
    """Random vectors in clumps, with repeats and ties."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=(20, 16))[rng.integers(0, 20, 200)] + rng.normal(0, 0.3, (200, 16))
    x[50:80] = x[50]
    x[80:90] = np.round(x[80:90])
    return x


@pytest.fixture(scope="module")
def embeddings(spark, vectors):
    rows = [(i, v, [None, "a", "b"][i % 3], "x", 1) for i, v in enumerate([*vectors.tolist(), *NOT_VECTORS])]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_nearest_entry_and_ties():
    rng = np.random.default_rng(4)
    for values in (3, 50):  # few values give many ties
        points, entries = rng.integers(0, values, (2000, 4)), rng.integers(0, values, (16, 4))
        distances = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
        best, distance = vector_codes.nearest(points, entries)
        assert (best == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def test_codes(vectors, embeddings):
    x = np.floor(vectors * vector_codes.STEPS).astype(int).reshape(-1, 8, 2).transpose(1, 0, 2)
    books = x[:, :16].copy()
    for last in [False] * 6 + [True]:
        distances = ((x[:, :, None] - books[:, None]) ** 2).sum(axis=3)
        codes = distances.argmin(axis=2)
        for part, entry in np.ndindex(8, 16) if not last else ():
            own = x[part, codes[part] == entry]
            books[part, entry] = own.sum(axis=0) // len(own) if len(own) else books[part, entry]
    found = vector_codes.fit(embeddings)
    assert (found == books).all()
    coded = vector_codes.with_label_errors(vector_codes.encode(embeddings, found))
    rows = {r.vec_id: r for r in vector_codes.decode(coded, found).collect()}
    assert sorted(rows) == list(range(200))
    errors = distances.min(axis=2).sum(axis=0)
    for i, r in rows.items():
        assert list(r.code) == codes[:, i].tolist() and r.error == errors[i] and r.label_error == errors[i % 3 :: 3].sum()
        assert np.allclose(r.vector, books[np.arange(8), codes[:, i]].ravel() / vector_codes.STEPS)


def test_codes_of_odd_tables(spark, embeddings):
    empty = embeddings.where("false")
    assert vector_codes.with_label_errors(vector_codes.encode(empty, vector_codes.fit(empty))).collect() == []
    few = spark.createDataFrame([(1, [0.5] * 8, "a", "", 0), (2, [0.5] * 9, "a", "", 0), (None, [0.5] * 8, None, "", 0)], SCHEMA)
    books = vector_codes.fit(few)
    assert books.shape == (8, 1, 1)
    assert {(r.vec_id, r.code and bytes(r.code), r.error) for r in vector_codes.encode(few, books).collect()} == {
        (1, bytes(8), 0), (2, None, None), (None, bytes(8), 0)}


@pytest.mark.parametrize("a", [
    np.diag([1.0, 2.0, 3.0]),
    np.ones((6, 6)),
    np.zeros((4, 4)),
    np.kron(np.diag([3.0, 1.0, 2.0]), np.ones((2, 2))) + np.eye(6),
    np.cov(np.random.default_rng(5).normal(size=(40, 60))),
])
def test_eigenvectors(a):
    q = whitening.eigenvectors(a)
    d = q.T @ a @ q
    assert np.allclose(q.T @ q, np.eye(len(a)), atol=1e-13)
    assert np.allclose(d, np.diag(np.diag(d)), atol=1e-13 * max(1, np.linalg.norm(a)))
    assert np.allclose(np.sort(np.diag(d)), np.linalg.eigvalsh(a), atol=1e-13 * max(1, np.linalg.norm(a)))


def test_whitening(vectors, embeddings):
    x = np.floor(vectors * whitening.STEPS).astype(int) + whitening.ORIGIN
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    model = whitening.fit(embeddings, components=5)
    assert model.n == n and (model.sums == sums).all() and model.identity_error < 1e-9
    assert np.allclose(model.variances, values[::-1][:5]) and np.isclose(model.total_variance, values.sum())
    rows = {r.vec_id: r for r in whitening.transform(embeddings, model).collect()}
    assert sorted(rows) == list(range(200))
    expected = (x - sums / n) @ axes[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    for i, r in rows.items():
        assert int(r.deviation) == ((n * x[i] - sums) ** 2).sum()
        assert np.allclose(np.abs(r.whitened), np.abs(expected[i]), atol=1e-8)


def test_whitening_of_odd_tables(spark, embeddings):
    nothing = embeddings.where("false")
    model = whitening.fit(nothing)
    assert model.n == 0 and whitening.transform(nothing, model).collect() == []
    alike = spark.createDataFrame([(1, [0.5, 0.5], "a", "", 0), (2, [0.5, 0.5], "a", "", 0), (None, [1.0], "a", "", 0)], SCHEMA)
    model = whitening.fit(alike)
    assert model.n == 1 and len(model.variances) == 0
    got = {(r.vec_id, r.deviation, r.whitened or None) for r in whitening.transform(alike, model).collect()}
    assert got == {(1, 0, None), (2, 0, None), (None, None, None)}
    line = alike.select("vec_id", F.array(F.col("vec_id") * 1.0, F.col("vec_id") * 2.0).alias("embedding")).where("vec_id is not null")
    assert len(whitening.fit(line).variances) == 1  # two dimensions that move together
