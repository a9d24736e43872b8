"""Whitened components against a plain computation over all rows."""

from __future__ import annotations

import numpy as np
import pytest

from innsight.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, x string, part int, key1 long"


def table_of(spark, vectors):
    return spark.createDataFrame([(i, v, "x", 1, 2) for i, v in enumerate(vectors)], SCHEMA)


def check(got, vectors, weights):
    """``vectors`` by id; ``weights`` is what each row weighs in the fit."""
    ids = list(vectors)
    x = np.floor(1024 * np.array([vectors[i] for i in ids], np.float32).astype(float)).astype(np.int64) + 100000
    w = np.array([weights[i] for i in ids], float)
    n = round(w.sum())
    sums = np.round(w @ x).astype(np.int64)
    centred = x - sums / n
    covariance = (centred * w[:, None]).T @ centred / n
    values, axes = np.linalg.eigh(covariance)
    rows = {(r["vec_id"], r["component"]): r for r in got}
    k = min(8, x.shape[1])
    assert len(rows) == len(got) == len(ids) * k
    for c in range(1, k + 1):
        want = centred @ axes[:, -c] / np.sqrt(values[-c])
        mine = np.array([rows[i, c]["whitened"] for i in ids])
        assert np.allclose(mine, want, atol=1e-6) or np.allclose(-mine, want, atol=1e-6)
        assert rows[ids[0], c]["explained"] == pytest.approx(values[-c] / values.sum(), rel=1e-9)
    for i, row in zip(ids, x):
        assert rows[i, 1]["deviation"] == sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, sums))
    assert {r["n"] for r in got} == {n} and max(r["identity_error"] for r in got) < 1e-9


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(2)
    own = (random.normal(size=(300, 12)) * np.linspace(1, 3, 12)).tolist()
    return own + [own[0]] * 200 + [own[1]] * 3


def test_every_row_weighs_one(spark, vectors):
    got = whiten(table_of(spark, vectors)).collect()
    check(got, dict(enumerate(vectors)), dict.fromkeys(range(len(vectors)), 1))


def test_distinct_vectors_weigh_one(spark, vectors):
    got = whiten(table_of(spark, vectors), weigh_copies=False).collect()
    copies = {0: 201, 1: 4} | {i: 201 for i in range(300, 500)} | {i: 4 for i in range(500, 503)}
    check(got, dict(enumerate(vectors)), {i: 1 / copies.get(i, 1) for i in range(len(vectors))})


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [[1.0, 2.0], [2.0, 1.0], None, [1.0, None], [nan, 1.0], [inf, 0.0], [3.0], [1.0, 2.0], [5.0, 7.0]]
    got = whiten(table_of(spark, rows)).collect()
    check(got, {0: rows[0], 1: rows[1], 6: [3.0, 0.0], 7: rows[7], 8: rows[8]}, dict.fromkeys((0, 1, 6, 7, 8), 1))


def test_large_entries_stay_exact(spark):
    rows = [[1e9, -3.0, 4.0], [2.0, 5e11, 7.0], [4.0, 1.0, 8e10], [1.0, 2.0, 3.0]]
    check(whiten(table_of(spark, rows)).collect(), dict(enumerate(rows)), dict.fromkeys(range(4), 1))


def test_constant_and_no_vectors(spark):
    got = whiten(table_of(spark, [[1.0, 2.0]] * 3)).collect()
    assert len(got) == 6 and {(r["whitened"], r["explained"], r["identity_error"], r["deviation"]) for r in got} == {
        (None, None, None, 0)}
    assert whiten(table_of(spark, [])).collect() == []
    assert whiten(table_of(spark, [None])).collect() == []
