"""Whitened vectors against exact integer sums and numpy's eigenvectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from lakeloom.llm.whitening import fit, principal_components, whiten, whitened_components

SCHEMA = "vec_id long, embedding array<float>, label int"


def invented_vectors(count=300, size=7, seed=5):
    """Made-up correlated vectors far from zero, with repeats and unusable rows."""
    rng = np.random.default_rng(seed)
    mixed = rng.normal(size=(count, size)) @ rng.normal(size=(size, size)) + 1000
    rows = [(i, [float(np.float32(c)) for c in v], 1) for i, v in enumerate(mixed)]
    rows += [(count + i, rows[3][1], None) for i in range(200)] + [(5, rows[5][1], 1)]
    odd = [None, [], [None] * size, [math.nan] + [0.0] * (size - 1), [math.inf] * size, [1.0, 2.0]]
    return rows + [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(None, [-0.0] * size, 2)]


@pytest.mark.parametrize("tasks", [1, 5])
def test_query_columns(spark, tmp_path, tasks):
    rows = invented_vectors()
    spark.createDataFrame(rows, SCHEMA).repartition(tasks).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitened_components(spark, str(tmp_path)).collect()

    usable = [(name, [math.floor(256 * c) for c in v]) for name, v, _ in rows
              if v is not None and len(v) == 7 and all(c is not None and math.isfinite(c) for c in v)]
    distinct = sorted({tuple(x) for _, x in usable})
    n, sums = len(distinct), [sum(c) for c in zip(*distinct)]
    centred = np.array([[(n * c - s) / n for c, s in zip(x, sums)] for x in distinct])
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]

    assert len(found) == 4 * len(usable)
    assert {r.n for r in found} == {n}
    assert max(r.identity_error for r in found) < 1e-9
    for number in range(4):
        part = [r for r in found if r.component == number + 1]
        assert {round(r.explained, 12) for r in part} == {round(values[number] / values.sum(), 12)}
        key = lambda r: (r[0] is None, r[0], abs(r[1]))
        got = sorted(((r.vec_id, r.whitened, r.deviation) for r in part), key=key)
        expected = sorted(((name, float(np.dot([(n * c - s) / n for c, s in zip(x, sums)], vectors[:, number]))
                            / values[number] ** 0.5, sum((n * c - s) ** 2 for c, s in zip(x, sums)))
                           for name, x in usable), key=key)
        assert [(a, c) for a, _, c in got] == [(a, c) for a, _, c in expected]
        sign = np.sign(got[0][1] * expected[0][1])
        assert [sign * b for _, b, _ in got] == pytest.approx([b for _, b, _ in expected], abs=1e-9)


def test_eigenvalues_far_apart():
    """Small eigenvalues come out as precisely as large ones."""
    scale = np.array([1e5, 1.0, 1e-2])
    values, vectors = principal_components(np.array([[1, 0.3, 0.2], [0.3, 1, 0.1], [0.2, 0.1, 1]]) * np.outer(scale, scale))
    assert vectors.T @ vectors == pytest.approx(np.eye(3), abs=1e-12)
    assert values == pytest.approx([1e10, 0.91, 1e-4 * (1 - 0.04 - 0.04 ** 2 / 0.91)], rel=1e-3)


def test_less_variance_than_components(spark):
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 1.0], 0) for i in range(9)], SCHEMA)
    model = fit(line)
    assert model.explained == pytest.approx([1.0])
    assert [len(r.whitened) for r in whiten(line, model).collect()] == [1] * 9
    same = line.where("vec_id = 3")
    assert [r.whitened for r in whiten(same, fit(same)).collect()] == [[]]


def test_huge_entries_stay_exact(spark):
    rows = spark.createDataFrame([(0, [3e38, -3e38], 0), (1, [0.0, 1.0], 0), (2, [1e15, 0.5], 0)], SCHEMA)
    assert fit(rows.where("vec_id > 0")).sums == (math.floor(256 * float(np.float32(1e15))), 384)
    assert whiten(rows, fit(rows)).count() == 3


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([(1, None, 0)], SCHEMA)
    assert whiten(none, fit(none)).collect() == []
    none.limit(0).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitened_components(spark, str(tmp_path))
    assert found.collect() == [] and dict(found.dtypes)["deviation"] == "bigint"
