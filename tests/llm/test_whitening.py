"""Whitening against a dense eigendecomposition. All vectors are made up for the tests."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np

from strata.llm.whitening import leading_eigenvectors, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, x string, n string, deviation string"


def _rows() -> list[tuple]:
    rnd = np.random.default_rng(5)
    vectors = (rnd.standard_normal((400, 12)) * np.linspace(2, 0.2, 12)).astype(np.float32).tolist()
    odd = [None, [], [math.nan] * 12, [math.inf, *[0.0] * 11], [None, *[0.0] * 11], [1.0, 2.0], [0.0] * 12]
    return [(number, vector, 1, "x", "x", "x") for number, vector in enumerate([*vectors, *[vectors[0]] * 150, *odd])]


def test_whitened_vectors_equal_dense_version(spark):
    rows = _rows()
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(4), components=5).collect()
    whole = {
        row[0]: [math.floor(64 * c) + 1_000_000 for c in row[1]]
        for row in rows
        if row[1] and len(row[1]) == 12 and all(c is not None and math.isfinite(c) for c in row[1])
    }
    fit = np.array(sorted(set(map(tuple, whole.values()))))
    n, total = len(fit), fit.sum(axis=0)
    centred = fit - total / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(found) == 5 * len(whole)
    got = defaultdict(dict)
    for row in found:
        x = whole[row.vec_id]
        assert row.n == n
        assert row.deviation == sum((n * a - int(b)) ** 2 for a, b in zip(x, total))
        assert math.isclose(row.explained, values[row.component - 1] / values.sum(), rel_tol=1e-12)
        assert row.identity_error < 1e-10
        got[row.component][row.vec_id] = row.whitened
    for component, coordinates in got.items():
        axis = vectors[:, component - 1] / np.sqrt(values[component - 1])
        wanted = np.array([(np.array(whole[i]) - total / n) @ axis for i in coordinates])
        have = np.array(list(coordinates.values()))
        assert min(np.abs(have - wanted).max(), np.abs(have + wanted).max()) < 1e-9


def test_tables_without_variance(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    same = [(number, [1.0, 2.0], 1, "x", "x", "x") for number in range(5)]
    assert whiten(spark.createDataFrame(same, SCHEMA)).count() == 0
    line = [(number, [float(number), 2.0 * number], 1, "x", "x", "x") for number in range(5)]
    found = whiten(spark.createDataFrame(line, SCHEMA)).collect()
    assert {row.component for row in found} == {1} and len(found) == 5


def test_eigenvectors_of_hard_matrices():
    rnd = np.random.default_rng(2)
    turn, _ = np.linalg.qr(rnd.standard_normal((90, 90)))
    spectra = [np.r_[[5.0] * 4, np.linspace(4.999, 1, 86)], np.geomspace(1e6, 1e-6, 90), np.r_[np.ones(20), np.zeros(70)]]
    for spectrum in spectra:
        matrix = (turn * spectrum) @ turn.T
        values, vectors = leading_eigenvectors(lambda block: matrix @ block, 90, 16)
        assert np.allclose(values, np.sort(spectrum)[::-1][:16], rtol=0, atol=1e-12 * spectrum.max())
        assert np.abs(vectors.T @ vectors - np.eye(16)).max() < 1e-12
        assert np.linalg.norm(matrix @ vectors - vectors * values, axis=0).max() < 1e-12 * spectrum.max()
