"""Whitened embeddings against a plain eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from ridgeline.llm.whitening import main_components, whitened_embeddings

ROW = "vec_id bigint, embedding array<float>, label int"


@pytest.mark.parametrize(
    "values",
    [[9, 4, 1, 0.5, 0.1], [3, 3, 3, 3], [5, 5, 1, 0, 0, 0], [1e8, 1, 1e-8], [7], [0, 0], list(range(40))],
)
def test_components_of_known_matrices(values):
    size = len(values)
    turn, _ = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    a = turn @ np.diag(np.array(values, float)) @ turn.T
    a = (a + a.T) / 2
    most = min(3, size)
    got, vectors = main_components(a, most)
    assert np.allclose(got, sorted(values, reverse=True)[:most], atol=1e-12 * (1 + max(values)))
    assert np.allclose(vectors.T @ vectors, np.eye(most), atol=1e-12)
    assert np.allclose(a @ vectors, vectors * got, atol=1e-12 * (1 + max(values)))


def test_whitening_matches_a_plain_decomposition(spark, odd_dir):
    table = spark.read.parquet(f"{odd_dir}/embeddings.parquet")
    # made up for the test: copies, a vector of another length, broken entries, a missing id
    own = [(9001, [float("nan")] * 64, 1), (9002, [float("inf")] + [0.0] * 63, 1), (9003, [None] + [0.0] * 63, 1), (9004, [1.0, 2.0], 1), (9005, [], 1), (None, [0.25] * 64, 1)]
    own += [(9100 + k, [0.5] * 64, 2) for k in range(300)]
    every = table.select("vec_id", "embedding", "label").unionByName(spark.createDataFrame(own, ROW))
    rows = [(r.vec_id, r.embedding) for r in every.collect() if r.embedding and len(r.embedding) == 64 and all(c is not None and np.isfinite(c) for c in r.embedding)]
    x = np.floor(256 * np.array([v for _, v in rows], float)).astype(np.int64)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    expected = (x - sums / n) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])

    got = whitened_embeddings(every, 4).toPandas()
    assert len(got) == 4 * len(rows) and (got["n"] == n).all() and (got["identity_error"] < 1e-9).all()
    place = {i: k for k, (i, _) in enumerate(rows)}
    own = expected[[place[None if i != i else int(i)] for i in got["vec_id"]], got["component"] - 1]
    for k in range(1, 5):
        side = got["component"] == k
        turned = np.sign((own[side] * got["whitened"][side]).sum())
        assert np.allclose(own[side] * turned, got["whitened"][side], atol=1e-8)
        assert np.allclose(got["explained"][side], values[-k] / values.sum())
    deviation = ((n * x - sums) ** 2).sum(axis=1)
    assert {(r.vec_id, r.deviation) for r in got[got["vec_id"] < 9000].itertuples()} == {(i, d) for (i, _), d in zip(rows, deviation.tolist()) if i is not None and i < 9000}


def test_tables_without_variance(spark):
    assert whitened_embeddings(spark.createDataFrame([], ROW), 4).count() == 0
    same = spark.createDataFrame([(k, [1.0, 2.0], 0) for k in range(5)], ROW)
    assert whitened_embeddings(same, 4).count() == 0
    line = spark.createDataFrame([(k, [float(k), 2.0], 0) for k in range(5)], ROW)
    assert {r.component for r in whitened_embeddings(line, 4).collect()} == {1}


def test_deviation_beyond_a_long_is_null(spark):
    far = spark.createDataFrame([(k, [1e15 * k, float(k)], 0) for k in range(3)], "vec_id bigint, embedding array<double>, label int")
    got = {r.vec_id: r.deviation for r in whitened_embeddings(far, 1).collect()}
    assert got[0] is None and got[2] is None
