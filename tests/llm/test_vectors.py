"""Whitening and hard-negative mining against direct computations; all vectors are made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import jobs
from ledgerloom.llm.bidiagonal import bidiagonalise, right_singular, squared_values
from ledgerloom.llm.hard_negatives import hard_negatives
from ledgerloom.llm.whitening import whiten

SCHEMA = "vec_id bigint, embedding array<float>, label int, row_id string, x string, label2 int"


def _folder(spark, scratch, rows):
    spark.createDataFrame([(*r, "clash", "clash", 1) for r in rows], SCHEMA).write.parquet(f"{scratch}/embeddings.parquet")
    return str(scratch)


def _vectors(n, width=8, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, width))
    found = centres[rng.integers(0, 4, n)] + rng.normal(size=(n, width)) * 0.7
    return (found / np.linalg.norm(found, axis=1, keepdims=True)).astype(np.float32)


ODD = [(901, None, 1), (902, [], 1), (903, [float("nan")] * 8, 2), (904, [None] + [0.5] * 7, 2), (905, [float("inf")] + [0.5] * 7, 2), (950, [0.5, 0.5], 3)]


@pytest.mark.parametrize("kind", ["random", "few rows", "constant columns", "equal values", "graded", "zero"])
def test_singular_vectors_of_a_triangular_matrix(kind):
    rng = np.random.default_rng(1)
    a = {
        "random": rng.normal(size=(90, 20)),
        "few rows": rng.normal(size=(5, 12)),
        "constant columns": np.c_[rng.normal(size=(40, 6)), np.zeros((40, 2))],
        "equal values": np.linalg.qr(rng.normal(size=(50, 12)))[0] * np.repeat([1, 1 + 1e-10, 7], 4),
        "graded": rng.normal(size=(60, 15)) * 10.0 ** -np.arange(15),
        "zero": np.zeros((3, 3)),
    }[kind]
    r = np.linalg.qr(a, "r")
    r = np.pad(r, ((0, r.shape[1] - len(r)), (0, 0)))
    values, v = right_singular(r)
    want = np.linalg.eigvalsh(a.T @ a)[::-1]
    top = max(want[0], 1e-300)
    assert np.abs(values - want).max() <= 1e-13 * top
    assert np.abs(v.T @ v - np.eye(len(v))).max() < 1e-13
    assert np.abs(a.T @ (a @ v) - v * values).max() <= 1e-13 * top
    diagonal, above, _ = bidiagonalise(r)
    assert np.abs(squared_values(diagonal**2, above**2) - want).max() <= 1e-13 * top


def test_whitening_equals_eigenvectors_of_the_covariance(spark, scratch):
    vectors = _vectors(300)
    rows = [(i, v.tolist(), None) for i, v in enumerate(vectors)] + [(1000, vectors[0].tolist(), 3), (None, vectors[1].tolist(), 3)]
    found = jobs.whitened_embeddings(spark, _folder(spark, scratch, rows + ODD)).collect()
    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = fit - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    assert len(found) == 302 * 8 and {r.n for r in found} == {n}
    white = np.zeros((300, 8))
    for r in found:
        assert r.identity_error < 1e-9 and math.isclose(r.explained, values[r.component - 1] / values.sum(), rel_tol=1e-9)
        if r.vec_id is not None and r.vec_id < 300:
            white[r.vec_id, r.component - 1] = r.whitened
            assert r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], sums))
    want = (x - sums / n) @ directions / np.sqrt(values)
    assert np.abs(white - want * np.sign((white * want).sum(0))).max() < 1e-9


def test_whitening_of_few_or_equal_vectors(spark):
    rows = spark.createDataFrame([(1, [1, 2, 3]), (2, [1, 2, 3]), (3, [3, 2, 1]), (4, [1, 2])], "vec_id bigint, embedding array<bigint>")
    found = whiten(rows).collect()  # three entries vary along one line only
    assert sorted((r.vec_id, r.component, r.n) for r in found) == [(1, 1, 2), (2, 1, 2), (3, 1, 2)]
    assert all(math.isclose(abs(r.whitened), 1) for r in found)
    assert whiten(rows.where("vec_id < 3")).count() == 0
    assert whiten(rows.limit(0)).columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]


def _mined(rows):
    """Every pair, scored one by one."""
    usable = {i: (((label + 1) % 10 if i % 7 == 0 else label), [math.floor(256 * float(np.float32(c))) for c in v]) for i, v, label in rows}
    for a, (label, x) in usable.items():
        if a % 50:
            continue
        scored = sorted((-sum(p * q for p, q in zip(x, y)), i, other == label) for i, (other, y) in usable.items() if i != a)
        for minus, positive, _ in [s for s in scored if s[2]][:5]:
            fits = [s for s in scored if not s[2] and 50 * -minus <= 100 * -s[0] <= 95 * -minus][:3]
            for rank, (score, negative, _) in enumerate(fits, 1):
                yield a, positive, rank, negative, -minus, -score


@pytest.mark.parametrize("size", [None, 64])
def test_hard_negatives_equal_a_comparison_of_all_pairs(spark, scratch, monkeypatch, size):
    if size:  # many blocks, many checks
        for name in ("ROWS_AT_ONCE", "STEP"):
            monkeypatch.setattr(f"ledgerloom.llm.hard_negatives.{name}", size)
        monkeypatch.setattr("ledgerloom.llm.hard_negatives.ANCHORS_AT_ONCE", 4)
    rows = [(i, v.tolist(), i % 4) for i, v in enumerate(_vectors(600))]
    rows += [(i, rows[3][1], i % 2) for i in range(1000, 1200)]  # one vector holds a quarter of all rows
    found = jobs.mined_negatives(spark, _folder(spark, scratch, rows + ODD + [(2000, rows[0][1], None)])).collect()
    assert sorted(map(tuple, found)) == sorted(_mined(rows)) != []


def test_hard_negatives_of_odd_and_empty_tables(spark):
    rows = spark.createDataFrame([(0, [3, 0], 1), (0, [3, 0], 1), (1, [2, 0], 1), (2, [1, 0], 2), (None, [9, 9], 2), (3, None, 2), (4, [1], 2)], "vec_id bigint, embedding array<bigint>, label int")
    found = hard_negatives(rows, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 6, 3)]
    assert hard_negatives(rows.limit(0), F.lit(True)).count() == 0
    assert hard_negatives(rows, F.lit(False)).count() == 0
