"""Whitening against a full singular value decomposition and exact sums. All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tickerlake.llm import queries, whitening


@pytest.mark.parametrize("width", [1, 2, 7, 40])
@pytest.mark.parametrize("kind", ["plain", "graded", "flat half", "equal values", "few rows"])
def test_directions_equal_a_full_decomposition(width, kind):
    rows = np.random.default_rng(width).standard_normal((3 * width, width))
    if kind == "graded":
        rows *= np.logspace(0, -9, width)
    elif kind == "flat half":
        rows[:, width // 2:] = 0
    elif kind == "equal values":
        rows = np.vstack([3 * np.eye(width)] * 2)
    elif kind == "few rows":
        rows = np.tile(rows[:2], (width, 1))
    triangle = np.linalg.qr(rows, mode="r")
    values, vectors = whitening.principal_directions(triangle, width)
    full = np.linalg.svd(triangle)[1] ** 2
    assert len(values) == (full > 1e-26 * max(full.max(), 1e-300)).sum()
    assert np.allclose(values, full[:len(values)], rtol=1e-9)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-10)
    assert np.allclose(triangle.T @ (triangle @ vectors), vectors * values, atol=1e-12 * full.max())


def embeddings(spark, tmp_path, rows):
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, size string").write.parquet(
        f"{tmp_path}/embeddings.parquet")
    return queries.whitened_vectors(spark, str(tmp_path))


def test_whitened_vectors_from_whole_table(spark, tmp_path, monkeypatch):
    """Repeated vectors count once in the fit, and odd ones take no part."""
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    rng = np.random.default_rng(5)
    kept = [(i, [float(x) for x in row]) for i, row in enumerate(rng.standard_normal((200, 6)) * [5, 4, 3, 2, 1, 0.1])]
    kept += [(200 + i, kept[7][1]) for i in range(100)]
    odd = [(400, None), (401, [1.0, None] * 3), (402, [math.nan] * 6), (403, [math.inf] * 6)]
    found = embeddings(spark, tmp_path, [(i, v, "mine") for i, v in kept + odd]).collect()
    x = {i: [math.floor(256 * float(np.float32(c))) for c in v] for i, v in kept}
    fit = [list(v) for v in {tuple(v) for v in x.values()}]
    n, sums = len(fit), [sum(column) for column in zip(*fit)]
    mean = np.array(sums) / n
    values, vectors = np.linalg.eigh(np.cov((np.array(fit) - mean).T, bias=True))
    assert len(found) == 4 * len(kept)
    for r in found:
        assert r.n == n and r.deviation == sum((n * a - s) ** 2 for a, s in zip(x[r.vec_id], sums))
        value = values[-r.component]
        assert abs(r.whitened) == pytest.approx(abs((x[r.vec_id] - mean) @ vectors[:, -r.component]) / value**0.5, abs=1e-9)
        assert r.explained == pytest.approx(value / values.sum()) and r.identity_error < 1e-9


def test_few_or_no_vectors(spark, tmp_path):
    assert embeddings(spark, tmp_path / "none", [(1, None, "")]).count() == 0
    assert embeddings(spark, tmp_path / "one", [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")]).count() == 0
    two = embeddings(spark, tmp_path / "two", [(1, [1.0, 2.0], ""), (2, [3.0, 2.0], "")]).collect()
    assert [(r.component, abs(r.whitened), r.explained) for r in two] == [(1, pytest.approx(1), pytest.approx(1))] * 2
