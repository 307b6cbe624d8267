"""Whitening against a dense eigenvalue solver. All vectors are made up."""

import math
import random

import numpy as np
import pytest

from zonepulse.llm import whitening
from zonepulse.llm.bidiagonal import right_singular_vectors

SCHEMA = "vec_id long, embedding array<float>"


def matrices():
    rng = np.random.default_rng(1)
    turn, other = (np.linalg.qr(rng.normal(size=(30, 30)))[0] for _ in range(2))
    return {
        "random": rng.normal(size=(30, 30)),
        "graded": turn * np.logspace(0, -12, 30),
        "repeated values": turn @ np.diag([5.0] * 10 + [3.0] * 10 + [1.0] * 10) @ other,
        "nearly repeated": turn @ np.diag(5 + np.arange(30) * 1e-9) @ other,
        "low rank": np.linalg.qr(rng.normal(size=(30, 5)) @ rng.normal(size=(5, 30)), mode="r"),
        "identity": np.eye(7),
        "paired": np.diag(np.abs(np.arange(-10, 11.0)) + 1) + np.diag(np.ones(20), 1),
        "zero": np.zeros((4, 4)),
        "one": np.array([[-2.0]]),
    }


@pytest.mark.parametrize("name", matrices())
def test_singular_vectors(name):
    a = matrices()[name]
    values, vectors = right_singular_vectors(a, len(a))
    want = np.linalg.svd(a, compute_uv=False) ** 2
    k = len(values)
    assert k == {"low rank": 5, "zero": 0}.get(name, len(a))
    assert np.allclose(values, want[:k], rtol=1e-11, atol=0)
    assert np.allclose(vectors.T @ vectors, np.eye(k), atol=1e-11)
    assert np.allclose(a.T @ a @ vectors, vectors * values, atol=1e-12 * max(1, want[0]))


def sample(n=400, width=6, seed=2):
    rng = np.random.default_rng(seed)
    x = (rng.normal(size=(n, width)) @ np.diag([3, 2, 1, 0.5, 0.2, 0.1]) @ rng.normal(size=(width, width))).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(n + i, rows[3][1]) for i in range(50)]
    return rows


def test_whitened_rows_equal_a_dense_solution(spark):
    rows = sample()
    bad = [(-1, None), (-2, [1.0, None, *[0.0] * 4]), (-3, [math.nan, *[0.0] * 5]), (-4, [*[0.0] * 5, math.inf]), (-5, [1.0]), (-6, [])]
    random.Random(1).shuffle(rows)
    found = whitening.whiten(spark.createDataFrame(rows + bad, SCHEMA).repartition(7), components=4).collect()
    x = {i: np.floor(64 * np.array(v, float)).astype(int) + 1_000_000 for i, v in rows}
    fit = np.unique(np.stack(list(x.values())), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov((fit - fit.mean(axis=0)).T, bias=True))
    order = np.argsort(-values)[:4]
    assert len(found) == 4 * len(rows)
    signs = {}
    for r in found:
        k = order[r.component - 1]
        want = (x[r.vec_id] - sums / n) @ vectors[:, k] / math.sqrt(values[k])
        sign = signs.setdefault(r.component, 1 if want * r.whitened >= 0 else -1) if abs(want) > 1e-3 else signs.get(r.component, 0)
        assert not sign or abs(want - sign * r.whitened) < 1e-8
        assert r.n == n and r.deviation == sum((n * int(c) - int(s)) ** 2 for c, s in zip(x[r.vec_id], sums))
        assert abs(r.explained - values[k] / values.sum()) < 1e-10 and r.identity_error < 1e-9


def test_vectors_without_variance(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(5)], SCHEMA)
    assert whitening.whiten(same).count() == 0
    assert whitening.whiten(same.limit(0)).count() == 0
    flat = spark.createDataFrame([(i, [float(i), 2.0]) for i in range(5)], SCHEMA).selectExpr("*", "'own' as whitened")
    assert sorted(r.component for r in whitening.whiten(flat).collect()) == [1] * 5


def test_distances_beyond_64_bits_are_null():
    apart = np.array([[3, 4], [2**32, 2**32]])
    assert whitening._exact_squares(apart).to_pylist() == [25, None]
