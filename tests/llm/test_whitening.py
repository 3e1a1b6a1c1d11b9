"""Whitening against a dense eigendecomposition of the whole covariance."""

import numpy as np
import pytest

from leadspark.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string"


@pytest.mark.parametrize("kind", ["plain", "few", "repeated", "low rank", "equal"])
def test_rank_one_updates_keep_the_spectrum(kind):
    pick, size, count = np.random.default_rng(7), 12, 5 if kind == "few" else 80
    points = pick.integers(-99, 99, (count, size)).astype(float)
    if kind == "repeated":
        points[40:] = points[:40]
    if kind == "low rank":
        points[:, 6:] = points[:, :6]
    if kind == "equal":
        points[:] = 3
    parts = [whitening.Spectrum.empty(size) for _ in range(3)]
    for k, point in enumerate(points):
        parts[k % 3].add(point)
    whole = parts[0]
    whole.merge(parts[1])
    whole.merge(parts[2])
    away = points - points.mean(axis=0)
    scatter = away.T @ away
    assert whole.n == count and np.allclose(whole.mean, points.mean(axis=0))
    assert np.allclose(whole.vectors * whole.values @ whole.vectors.T, scatter, atol=1e-12 * max(1, scatter.max()))
    assert np.allclose(whole.vectors.T @ whole.vectors, np.eye(size), atol=1e-12)


def test_whitened_rows_equal_dense_model(spark):
    pick = np.random.default_rng(2)
    rows = [(k, (pick.normal(0, 1, 6) * [3, 2, 1, .5, .2, .1]).tolist(), "clash") for k in range(300)]
    rows += [(400, rows[0][1], "copy"), (400, rows[0][1], "copy")]
    odd = [(500, None, ""), (501, [None] + [0.0] * 5, ""), (502, [float("nan")] * 6, ""), (503, [float("inf")] * 6, ""),
           (504, [1.0], ""), (505, [], "")]
    got = whitening.whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(13)).toPandas()
    assert len(got) == 4 * len(rows)
    x = np.floor(256 * np.float32([r[1] for r in rows]).astype(float)).astype(int)
    points = np.unique(x, axis=0)
    n, sums = len(points), points.sum(axis=0)
    away = points - sums / n
    values, vectors = np.linalg.eigh(away.T @ away / n)
    along = (x - sums / n) @ vectors[:, ::-1] / np.sqrt(values[::-1])
    place = {r[0]: k for k, r in enumerate(rows)}
    for row in got.itertuples():
        k = place[row.vec_id]
        assert row.n == n and int(row.deviation) == ((n * x[k] - sums) ** 2).sum()
        assert abs(row.whitened) == pytest.approx(abs(along[k, row.component - 1]), abs=1e-9)
        assert row.explained == pytest.approx(values[-row.component] / values.sum(), rel=1e-9)
        assert row.identity_error < 1e-9


def test_little_or_no_variance(spark):
    none = whitening.whiten(spark.createDataFrame([(1, None, "")], SCHEMA))
    assert none.count() == 0
    same = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], SCHEMA)).collect()
    assert len(same) == 4 and all(r["whitened"] is None and r["explained"] is None and r["deviation"] == 0 for r in same)
    line = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 3.0], "")], SCHEMA)).collect()
    assert sorted((r["component"], r["whitened"] is None) for r in line) == [(1, False)] * 2 + [(2, True)] * 2
