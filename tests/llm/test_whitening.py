"""Whitening against a full decomposition of the covariance, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerscore.llm.whitening import Whitening, leading_eigenvectors, whitened_vectors

SCHEMA = "vec_id long, embedding array<double>, x string, component int"


def lattice(rows: list[tuple]) -> list[tuple[int, np.ndarray]]:
    return [(i, np.floor(256 * np.array(v)).astype(np.int64)) for i, v in rows]


def assert_whitened(got: list, rows: list[tuple], directions: int) -> None:
    points = lattice(rows)
    fit = np.unique([x for _, x in points], axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - fit.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(got) == directions * len(rows)
    sign = {}
    of = dict(points)
    for r in got:
        k = r.component - 1
        assert (r.n, r.deviation) == (n, int(((n * of[r.vec_id] - sums) ** 2).sum()))
        assert r.explained == pytest.approx(values[k] / values.sum(), rel=1e-9) and r.identity_error < 1e-9
        want = (of[r.vec_id] - sums / n) @ vectors[:, k] / np.sqrt(values[k])
        if abs(want) > 1e-3:
            assert sign.setdefault(k, np.sign(want * r.whitened)) * r.whitened == pytest.approx(want, rel=1e-6)


def test_whitened_vectors_match_the_full_decomposition(spark):
    rng = np.random.default_rng(1)
    turn = np.linalg.qr(rng.standard_normal((24, 24)))[0]
    x = rng.standard_normal((400, 24)) * np.linspace(1, 2, 24) @ turn + 3
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000 + i, x[5].tolist()) for i in range(300)]
    odd = [(1, None), (2, []), (3, [None] + [0.0] * 23), (4, [float("inf")] * 24), (5, [float("nan")] * 24)]
    df = spark.createDataFrame([(*r, "clash", 1) for r in rows + odd], SCHEMA).repartition(4)
    assert_whitened(whitened_vectors(df).collect(), rows, 4)


def test_lengths_are_whitened_apart_and_flat_directions_left_out(spark):
    line = [(i, [float(i), 1.0, 2.0 * i]) for i in range(9)]
    plane = [(100 + i, [float(i % 3), float(i // 3) * 2]) for i in range(9)]
    same = [(200 + i, [1.0] * 5) for i in range(4)]
    df = spark.createDataFrame([(*r, "", 0) for r in line + plane + same], SCHEMA)
    got = whitened_vectors(df).collect()
    assert_whitened([r for r in got if r.vec_id < 100], line, 1)
    assert_whitened([r for r in got if r.vec_id >= 100], plane, 2)
    assert whitened_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_deviations_beyond_64_bits(spark):
    rows = [(i, [float(i * 1e9), 0.0]) for i in range(3)]
    got = {r.vec_id: r.deviation for r in whitened_vectors(spark.createDataFrame([(*r, "", 0) for r in rows], SCHEMA)).collect()}
    assert got == {0: None, 1: 0, 2: None}


@pytest.mark.parametrize("dims", [1, 3, 40, 300])
def test_eigenvectors_to_double_precision(dims):
    rng = np.random.default_rng(dims)
    turn = np.linalg.qr(rng.standard_normal((dims, dims)))[0]
    spectrum = np.sort(rng.uniform(1, 1.2, dims))[::-1]
    spectrum[:3] = 1.3  # equal values
    matrix = turn * spectrum @ turn.T
    values, vectors = leading_eigenvectors(lambda b: matrix @ b, dims, Whitening())
    k = min(4, dims)
    assert np.allclose(values, spectrum[:k], rtol=1e-12) and np.allclose(vectors.T @ vectors, np.eye(k), atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-11
