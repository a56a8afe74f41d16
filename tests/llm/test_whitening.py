"""Whitening against numpy, on vectors with odd rows."""

from __future__ import annotations

import math

import numpy as np

from ledgerlake.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, id string, x string"


def _vectors(spark, rows):
    return spark.createDataFrame([(i, v, "a", "b") for i, v in rows], SCHEMA)


def test_components_match_numpy(spark):
    rng = np.random.default_rng(5)
    mixed = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))
    rows = [(i, [float(np.float32(c)) for c in v]) for i, v in enumerate(mixed)]
    rows += [(900, rows[0][1]), (901, rows[0][1]), (902, rows[1][1])]  # repeats are fitted once
    odd = [(910, None), (903, []), (904, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (905, [math.nan] * 6)]
    odd += [(906, [math.inf] * 6), (907, [1.0, 2.0]), (908, [3e38] * 6)]
    points = whitening.fixed_point(_vectors(spark, rows + odd), "vec_id", "embedding", offset=1_000_000)
    assert points.count() == len(rows)
    model, error = whitening.fit(points, components=4)
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in v] for _, v in rows])
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    covariance = np.cov((distinct * n - sums).T / n, bias=True)
    values, directions = np.linalg.eigh(covariance)
    assert model.n == n and model.sums == tuple(sums) and error < 1e-10
    assert np.allclose(model.values, values[::-1][:4], rtol=1e-12)
    assert np.allclose(model.explained, values[::-1][:4] / values.sum(), rtol=1e-12)
    got = whitening.whitened(points, model, error).orderBy("id", "component").toPandas()
    order = np.argsort([i for i, _ in rows], kind="stable")
    want = ((x - sums / n) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]))[order]
    found = got["whitened"].to_numpy().reshape(-1, 4)
    assert len(found) == len(rows)
    assert np.allclose(np.abs(found), np.abs(want), atol=1e-8)
    deviation = ((n * x - sums) ** 2).sum(axis=1)[order]
    assert (got["deviation"].to_numpy().reshape(-1, 4) == deviation[:, None]).all()


def test_large_entries_stay_exact(spark):
    rows = [(i, [float(1 << 39) * (i % 3 - 1), float(i)]) for i in range(9)]
    points = whitening.fixed_point(_vectors(spark, rows), "vec_id", "embedding")
    model, error = whitening.fit(points)
    x = [[int(64 * c) for c in v] for _, v in rows]
    assert model.sums == tuple(map(sum, zip(*x, strict=True))) and error < 1e-6
    got = {r["id"]: r["deviation"] for r in whitening.whitened(points, model).where("component = 1").collect()}
    want = [sum((9 * c - s) ** 2 for c, s in zip(v, model.sums, strict=True)) for v in x]
    assert got == {i: v if v < 1 << 63 else None for i, v in enumerate(want)}
    assert None in got.values()


def test_no_vectors_and_no_variance(spark):
    none = whitening.fixed_point(_vectors(spark, [(1, None)]), "vec_id", "embedding")
    assert whitening.fit(none) == (None, 0.0)
    same = whitening.fixed_point(_vectors(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])]), "vec_id", "embedding")
    model, error = whitening.fit(same)
    assert model.n == 1 and len(model.values) == 0 and error == 0.0
    assert whitening.whitened(same, model).count() == 0
