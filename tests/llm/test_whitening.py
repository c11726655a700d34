"""Whitening against NumPy's eigenvalue solver; all vectors are made up for the tests."""

import math

import numpy as np
import pytest

from batchlens.llm import queries, whitening


@pytest.mark.parametrize("values", [range(1, 13), [5, 5, 5, 5], [3, 1], [7], [0, 0, 0], [1e9, 1e3, 1e3, 1, 1e-9], [4, 4, 2, 2, 2, 0, 0]])
def test_components_are_the_eigenvectors(values):
    basis = np.linalg.qr(np.random.default_rng(7).standard_normal((len(values), len(values))))[0]
    a = basis * np.array(values, float) @ basis.T
    found, vectors = whitening.leading_components((a + a.T) / 2, 5)
    scale = max(map(abs, values)) or 1
    assert found / scale == pytest.approx(np.sort(np.array(values, float))[::-1][:5] / scale, abs=1e-14)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-13)
    assert np.allclose(a @ vectors / scale, vectors * found / scale, atol=1e-13)


def test_whitened_vectors_and_odd_rows(spark, tmp_path):
    rng = np.random.default_rng(3)
    good = (rng.standard_normal((300, 6)) * [3, 2, 1, 0.5, 0.25, 0] + 50).tolist()  # the last dimension never varies
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [math.nan] * 6, [1.0, math.inf, 0.0, 0.0, 0.0, 0.0], [1.0, 2.0]]
    rows = [(i, vector, 0.0) for i, vector in enumerate([*good, *odd, good[0]])]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened double").write.parquet(str(tmp_path / "embeddings.parquet"))
    got = queries.whitened_embeddings(spark, str(tmp_path), components=8).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(np.array([*good, good[0]]) * 1024)
    values, vectors = np.linalg.eigh(np.cov(x.T, ddof=0))
    order = np.argsort(values)[::-1][:5]
    expected = (x - x.mean(axis=0)) @ vectors[:, order] / np.sqrt(values[order])
    assert sorted(set(got.vec_id)) == [*range(300), 306] and got.groupby("vec_id").size().eq(5).all()
    found = got.whitened.to_numpy().reshape(-1, 5)
    assert np.allclose(found * np.sign(found[0]), expected * np.sign(expected[0]), atol=1e-9)
    assert got.n.eq(301).all() and got.identity_error.max() < 1e-9
    assert np.allclose(got.explained.to_numpy()[:5], values[order] / values.sum())
    assert got.deviation.tolist()[::5] == [sum((301 * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0), strict=True)) for row in x]


def test_no_vectors(spark, tmp_path):
    spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    got = queries.whitened_embeddings(spark, str(tmp_path))
    assert got.collect() == [] and got.columns[:2] == ["vec_id", "component"]
