"""Whitening against a plain eigenvalue solver, on vectors made up for these tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wipledger.llm.whitening import singular_vectors, whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


def check(rows, vectors, size, k):
    good = [(i, v) for i, v in vectors if v and len(v) == size and all(c is not None and math.isfinite(c) for c in v)]
    x = {id_: [math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v] for id_, v in good}
    fit = np.array(sorted({tuple(v) for v in x.values()}), dtype=np.int64)
    n, total = len(fit), fit.sum(axis=0)
    e, vecs = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    e, vecs = e[::-1], vecs[:, ::-1]
    found = {}
    for r in rows:
        found.setdefault((r.vec_id, r.component), []).append(r)
    assert sorted(found) == sorted((i, c + 1) for i in x for c in range(k))
    assert len(rows) == k * len(good)
    for c in range(k):
        sign = {}
        for i in x:
            r = found[i, c + 1][0]
            want = (np.array(x[i]) - total / n) @ vecs[:, c] / math.sqrt(e[c])
            if abs(want) > 1e-6:
                sign[np.sign(want * r.whitened)] = True
            assert abs(abs(r.whitened) - abs(want)) < 1e-7
            assert r.n == n and int(r.deviation) == sum((n * a - int(b)) ** 2 for a, b in zip(x[i], total))
            assert abs(r.explained / (e[c] / e.sum()) - 1) < 1e-9 and r.identity_error < 1e-8
        assert len(sign) == 1


def test_components_equal_a_plain_solver(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, (rng.standard_normal(20) * np.linspace(2, 0.1, 20)).astype(np.float32).tolist()) for i in range(300)]
    vectors += [(400 + i, vectors[7][1]) for i in range(50)]
    vectors += [(500, None), (501, []), (502, [1.0]), (503, [None] + [1.0] * 19), (504, [math.nan] * 20), (505, [math.inf] + [0.0] * 19)]
    rows = spark.createDataFrame([(*v, "x") for v in vectors] + [(3, vectors[3][1], None)], SCHEMA)
    check(whiten(rows).collect(), vectors + [vectors[3]], 20, 16)


def test_few_dimensions_and_few_vectors(spark):
    flat = [(i, [float(i % 5), float(i % 3), 1.0]) for i in range(30)]
    check(whiten(spark.createDataFrame([(*v, "x") for v in flat], SCHEMA)).collect(), flat, 3, 2)
    same = spark.createDataFrame([(1, [1.0, 2.0], "x"), (None, [1.0, 2.0], "x")], SCHEMA)
    assert whiten(same).count() == whiten(same.where(F.lit(False))).count() == 0
    big = whiten(spark.createDataFrame([(None, [3e38, 0.0], "x"), (2, [-3e38, 1.0], "x")], SCHEMA)).collect()
    assert [r.component for r in big] == [1, 1]


@pytest.mark.parametrize("size,values", [(60, [9, 9, 9, 5, 4] + [1e-3] * 55), (12, [3] * 12), (30, [2, 1, 1] + [0] * 27)])
def test_equal_deviations_are_all_found(size, values):
    basis, _ = np.linalg.qr(np.random.default_rng(4).standard_normal((size, size)))
    x = np.diag(np.array(values, dtype=float)) @ basis.T
    found, right = singular_vectors(lambda v: x.T @ (x @ v), size, 5)
    assert np.allclose(found, sorted(values, reverse=True)[:5], atol=1e-7)
    real = found > 1e-6
    assert np.allclose(np.linalg.norm(x @ right[:, real], axis=0), found[real], atol=1e-7)
