"""Whitening against numpy on small rows, broken and odd ones among them."""

from __future__ import annotations

import numpy as np
import pytest

from tidemark.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, index long"


def _rows(vectors):
    return [(i, v, "other", None) for i, v in enumerate(vectors)]


def test_whitening_matches_numpy(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(2500, 6)) @ rng.normal(size=(6, 6))).astype("float32").tolist()
    vectors += vectors[:3] + [None, [], [None] + [1.0] * 5, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0]]
    table = spark.createDataFrame(_rows(vectors), SCHEMA).repartition(5)
    done = whitening.whiten(table, 4)
    x = np.floor(np.array(vectors[:2503], dtype="float32").astype(float) * 64).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = (n * x - sums) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    expected = (centred @ directions[:, ::-1] / np.sqrt(values[::-1]))[:, :4]
    rows = done.rows.collect()
    assert done.n == n and sorted(r.vec_id for r in rows) == list(range(n)) and done.identity_error < 1e-9
    assert np.allclose(done.explained, values[::-1][:4] / values.sum(), rtol=1e-9)
    found = np.empty((n, 4))
    for r in rows:
        found[r.vec_id] = r.whitened
        assert r.deviation == int(((n * x[r.vec_id] - sums) ** 2).sum())
    signs = np.sign((found * expected).sum(axis=0))
    assert np.allclose(found, expected * signs, atol=1e-9)


@pytest.mark.parametrize("vectors, components", [([[1.0, 2.0]] * 3, [0.0, 0.0]), ([[1.0, 2.0], [2.0, 4.0]], [1.0, 0.0])])
def test_components_without_variance(spark, vectors, components):
    done = whitening.whiten(spark.createDataFrame(_rows(vectors), SCHEMA))
    assert done.explained == pytest.approx(components)
    for row in done.rows.collect():
        assert [v is None for v in row.whitened] == [c == 0 for c in components]


def test_no_usable_vector(spark, tmp_path):
    table = spark.createDataFrame(_rows([None, []]), SCHEMA)
    assert whitening.whiten(table) is None and whitening.whiten(table.limit(0)) is None
    table.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert whitening.whitened_embeddings(spark, str(tmp_path)).collect() == []
