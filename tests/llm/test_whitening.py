"""Whitened vectors compared with exact fractions and with the eigenvectors of numpy."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from lakegate.llm import whitening

ROWS = "vec_id long, embedding array<float>, row string, n string"


def test_whitened_vectors_match_numpy(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((300, 12)) @ np.diag(np.linspace(3, 0.5, 12))
    rows = [(i, v.tolist(), "", "") for i, v in enumerate(x.astype(np.float32))]
    odd = [None, [None] * 12, [float("nan")] * 12, [float("inf")] * 12, [], [1.0, 2.0]]
    rows += [(1000 + i, v, "", "") for i, v in enumerate(odd)] + [rows[0], (None, rows[1][1], "", "")]
    table = spark.createDataFrame(rows, ROWS)
    model = whitening.learn(table, components=5)
    used = [r for r in rows if r[0] is None or r[0] < 1000]
    whole = np.floor(64 * np.array([r[1] for r in used], np.float32).astype(float))
    n, away = len(used), whole - whole.mean(0)
    values, vectors = np.linalg.eigh(away.T @ away / n)
    want = away @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])

    got = whitening.whiten(table, model).collect()
    assert len(got) == 5 * n and {r["n"] for r in got} == {n}
    found = np.array([r["whitened"] for r in got]).reshape(n, 5)
    signs = np.sign((found * want).sum(0))
    assert found * signs == pytest.approx(want, abs=1e-9)
    assert [r["explained"] for r in got[:5]] == pytest.approx(values[::-1][:5] / values.sum(), rel=1e-12)
    exact = [sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, whole.sum(0), strict=True)) for row in whole]
    assert [int(r["deviation"]) for r in got[::5]] == exact
    assert whitening.identity_error(table, model) < 1e-9


def test_equal_and_missing_variances(spark):
    # Two dimensions vary alike, one does not vary, and one repeats another.
    corners = [(a, b, 7.0, a) for a in (-1.0, 1.0) for b in (-2**0.5, 2**0.5)]
    table = spark.createDataFrame([(i, list(c), "", "") for i, c in enumerate(corners)], ROWS)
    model = whitening.learn(table)
    assert model.components.shape == (2, 4)
    assert model.components @ model.components.T == pytest.approx(np.eye(2), abs=1e-14)
    assert whitening.identity_error(table, model) < 1e-12
    same = spark.createDataFrame([(i, [1.0, 0.0], "", "") for i in range(4)], ROWS)
    for few in (same, same.limit(1), same.limit(0)):
        assert whitening.whiten(few, whitening.learn(few)).collect() == []


def test_polynomial_and_roots_are_exact(spark):
    rng = np.random.default_rng(7)
    half = rng.integers(-(10**9), 10**9, (9, 6)).astype(object)
    matrix = half @ half.T
    found = whitening.characteristic_polynomial(spark, matrix)
    for at in (-3, 0, 10**12):
        cells = [[Fraction(int(at * (i == j)) - int(matrix[i, j])) for j in range(9)] for i in range(9)]
        value = Fraction(1)
        for k in range(9):
            pivot = next((i for i in range(k, 9) if cells[i][k]), None)
            if pivot is None:
                value = Fraction(0)
                break
            if pivot != k:
                cells[k], cells[pivot], value = cells[pivot], cells[k], -value
            value *= cells[k][k]
            for i in range(k + 1, 9):
                times = cells[i][k] / cells[k][k]
                cells[i] = [a - times * b for a, b in zip(cells[i], cells[k], strict=True)]
        assert sum(c * at**i for i, c in enumerate(found)) == value
    roots = whitening.largest_roots(found, 9)
    assert sum(times for _, times in roots) == 6  # the rest are zero
    # (x - 5)**2 * (x - 2) * x
    roots = whitening.largest_roots([0, -50, 45, -12, 1], 4)
    assert [(float(r), times) for r, times in roots] == [(5.0, 2), (2.0, 1)]


def test_products_of_large_entries_are_exact():
    x = np.random.default_rng(1).integers(-(1 << 40), 1 << 40, (70, 3))
    assert (whitening.products(x) == x.astype(object).T @ x.astype(object)).all()
