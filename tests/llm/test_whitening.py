"""Whitening against numpy's eigenvalue solver and exact whole-number sums."""

from __future__ import annotations

import numpy as np
import pytest

from tarmac.llm import whitening
from tarmac.llm.jobs import whitened_embeddings


def _matrices():
    rng = np.random.default_rng(1)
    base = rng.normal(size=(200, 24)) * np.geomspace(1, 1e-4, 24)
    turn, _ = np.linalg.qr(rng.normal(size=(24, 24)))
    yield base.T @ base
    yield turn @ np.diag([5.0] * 4 + [5.0 - 1e-9] * 4 + [1.0] * 16) @ turn.T  # equal and nearly equal eigenvalues
    yield np.diag(np.arange(24.0))
    yield np.array([[2.0]])
    yield np.array([[2.0, 1.0], [1.0, 2.0]])
    yield np.zeros((5, 5))


@pytest.mark.parametrize("matrix", list(_matrices()))
def test_components_solve_the_eigenvalue_problem(matrix):
    values, vectors = whitening.leading_components(matrix, 12)
    k, scale = len(values), max(1e-300, np.abs(matrix).max())
    assert np.allclose(values / scale, np.linalg.eigvalsh(matrix)[::-1][:k] / scale, atol=1e-13)
    assert np.abs(vectors.T @ vectors - np.eye(k)).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13 * scale * len(matrix)


def test_sturm_count_is_the_number_of_smaller_eigenvalues():
    diagonal, beside = np.array([1.0, 2.0, 3.0, 4.0]), np.array([0.5, 0.0, 0.7])
    values = np.linalg.eigvalsh(np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1))
    x = np.linspace(-1, 6, 50)
    assert whitening.eigenvalues_below(diagonal, beside, x).tolist() == [int((values < v).sum()) for v in x]


#: Made-up rows that are left out.
UNUSABLE = [None, [], [1.0], [None] * 6, [float("nan")] * 6, [1.0, 2.0, 3.0, 4.0, 5.0, float("inf")]]


def test_embeddings_on_their_components(spark, tmp_path):
    rng = np.random.default_rng(2)
    rows = (rng.normal(size=(300, 6)) * [3, 2, 1, 1, 0.5, 0] + 7).round(3)
    rows[100:150] = rows[0]
    spark.createDataFrame([(i, v, "clash") for i, v in enumerate([*rows.tolist(), *UNUSABLE])], "vec_id long, embedding array<double>, x string").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitened_embeddings(spark, str(tmp_path)).toPandas()

    x = np.floor(rows * 64).astype(int) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:5], vectors[:, ::-1][:, :5]
    assert len(found) == n * 5 and set(found["n"]) == {n}
    places = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    expected = centred @ vectors / np.sqrt(values)
    signs = np.sign((places * expected).sum(axis=0))
    assert np.abs(places * signs - expected).max() < 1e-8
    assert found.groupby("vec_id")["deviation"].first().tolist() == ((n * x - total) ** 2).sum(axis=1).tolist()
    assert np.allclose(found.groupby("component")["explained"].first(), values / centred.var(axis=0).sum())
    assert found["identity_error"].nunique() == 1 and found["identity_error"].max() < 1e-9


def test_no_rows_without_variance(spark, tmp_path):
    for name, rows in {"none": [], "equal": [(1, [2.0, 3.0]), (1, [2.0, 3.0])], "null": [(1, None)]}.items():
        spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        assert whitened_embeddings(spark, f"{tmp_path}/{name}").count() == 0
