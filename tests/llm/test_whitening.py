"""Whitening against numpy's eigenvectors of the plain covariance; the vectors are made up for the tests."""

import math

import numpy as np
import pytest

from tidewater.llm.whitening import orthogonal_columns, pivoted_cholesky, whitened_embeddings


@pytest.mark.parametrize("d,rank", [(1, 1), (2, 2), (7, 7), (64, 64), (33, 5), (6, 0)])
def test_factor_and_rotate(d, rank):
    x = np.random.default_rng(d).normal(size=(4 * d, rank)) @ np.random.default_rng(rank).normal(size=(rank, d)) * 1000
    a = x.T @ x
    g = pivoted_cholesky(a)
    assert np.allclose(g @ g.T, a, atol=1e-9 * max(1, np.abs(a).max()))
    assert g.shape == (d, rank)
    norms = np.sort((orthogonal_columns(g) ** 2).sum(axis=0))[::-1][:rank]
    assert np.allclose(norms, np.linalg.eigvalsh(a)[::-1][:rank], rtol=1e-10, atol=1e-12 * np.trace(a))


def _table(spark, path, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string").write.parquet(f"{path}/embeddings.parquet")
    return whitened_embeddings(spark, str(path)).collect()


def test_whitened_rows(spark, tmp_path):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 9)) * np.arange(1, 10) + 5).astype(np.float32).tolist()
    vectors += vectors[:1] * 200 + [[float("nan")] * 9, [math.inf] + [0.0] * 8, [None] + [0.0] * 8, None, [], [1.0, 2.0], [-0.0] * 9]
    got = _table(spark, tmp_path, [(i, v, "mine") for i, v in enumerate(vectors)])
    rows = {i: np.floor(256 * np.array(v, float)).astype(np.int64) for i, v in enumerate(vectors) if v and len(v) == 9 and None not in v and np.isfinite(v).all()}
    fit = np.unique(np.stack(list(rows.values())), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 4 * len(rows) == 4 * 501
    turned = {}
    for r in got:
        k, x = r.component, rows[r.vec_id]
        assert r.n == n == 301
        assert r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, sums))
        want = (x - sums / n) @ axes[:, -k] / math.sqrt(values[-k])
        sign = turned.setdefault(k, 1 if want * r.whitened > 0 else -1)
        assert r.whitened * sign == pytest.approx(want, abs=1e-8)
        assert r.explained == pytest.approx(values[-k] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(1, [1.0, 2.0], None), (None, [1.0, 2.0], None)]], ids=["empty", "null", "equal"])
def test_no_variance_no_components(spark, tmp_path, rows):
    assert _table(spark, tmp_path, rows) == []


def test_as_many_components_as_directions(spark, tmp_path):
    got = _table(spark, tmp_path, [(1, [1.0, 2.0, 3.0], None), (None, [2.0, 4.0, 6.0], None), (3, [3.0, 6.0, 9.0], None)])
    assert sorted(round(abs(r.whitened), 6) for r in got) == [0.0, 1.224745, 1.224745]
