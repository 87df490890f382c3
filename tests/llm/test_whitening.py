"""Whitened vectors against a full eigendecomposition. All vectors are made up for the tests."""

import numpy as np
import pytest

from tally.llm import whitening

ROWS = "id long, vector array<bigint>"


def plain_whitening(vectors, count):
    """Whitened rows, shares of the variance and exact deviations, from the whole covariance matrix."""
    x = np.array(vectors, dtype=object)
    distinct = np.array(sorted(set(map(tuple, vectors))), dtype=object)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = ((distinct * n - sums) / n).astype(float)
    values, turned = np.linalg.eigh(centred.T @ centred / n)
    values, turned = values[::-1], turned[:, ::-1][:, :count]
    far = x * n - sums
    return (far / n).astype(float) @ turned / np.sqrt(values[:count]), values / values.sum(), (far * far).sum(axis=1)


def as_matrix(rows, count):
    out = {}
    for r in rows:
        out.setdefault(r.id, np.full(count, np.nan))[r.component - 1] = r.whitened
    return np.array([out[i] for i in sorted(out)])


@pytest.mark.parametrize(("width", "count"), [(24, 6), (5, 5), (3, 8)])
def test_equals_the_full_eigendecomposition(spark, width, count):
    rng = np.random.default_rng(width)
    x = rng.normal(size=(300, width)) * np.linspace(9, 200, width) @ np.linalg.qr(rng.normal(size=(width, width)))[0]
    vectors = (np.floor(x).astype(int) + 1_000_000).tolist()
    vectors += vectors[:40] + [vectors[0]] * 200  # copies must not weigh more
    got = whitening.whiten(spark.createDataFrame(list(enumerate(vectors)), ROWS), count).collect()
    kept = min(width, count)
    want, shares, far = plain_whitening(vectors, kept)
    assert len(got) == len(vectors) * kept
    found = as_matrix(got, kept)
    signs = np.sign((found * want).sum(axis=0))
    assert np.abs(found * signs - want).max() < 1e-9
    assert {r.n for r in got} == {300}
    assert all(int(r.deviation) == far[r.id] for r in got)
    assert all(abs(r.explained - shares[r.component - 1]) < 1e-12 for r in got)
    assert {r.identity_error for r in got} == {got[0].identity_error} and got[0].identity_error < 1e-9


def test_equal_variances_still_give_the_identity(spark):
    # every direction has the same variance, so any orthonormal components are right
    vectors = [[s * 7 * (i == j) for j in range(12)] for i in range(12) for s in (-1, 1)]
    got = whitening.whiten(spark.createDataFrame(list(enumerate(vectors)), ROWS), 5).collect()
    z = as_matrix(got, 5)
    assert np.abs(z.T @ z / len(z) - np.eye(5)).max() < 1e-9
    assert all(abs(r.explained - 1 / 12) < 1e-12 for r in got)


def test_fewer_components_where_vectors_vary_less(spark):
    vectors = [[i, 2 * i, 5, -i] for i in range(50)]
    got = whitening.whiten(spark.createDataFrame(list(enumerate(vectors)), ROWS), 3).collect()
    assert {r.component for r in got} == {1} and len(got) == 50
    assert abs(got[0].explained - 1) < 1e-12


def test_odd_rows(spark):
    rows = [(1, [1, 2], "a"), (1, [1, 2], "b"), (None, [3, 9], "c"), (2, None, "d"), (3, [1, None], "e"), (4, [], "f"),
            (5, [7, 7, 7], "g"), (6, [4, -2], None)]
    docs = spark.createDataFrame(rows, f"{ROWS}, n string").withColumnRenamed("n", "whitened")
    got = whitening.whiten(docs).collect()
    assert sorted((r.id or 0, r.component) for r in got) == [(0, 1), (0, 2), (1, 1), (1, 1), (1, 2), (1, 2), (6, 1), (6, 2)]
    assert {r.n for r in got} == {3}


def test_no_variance_and_no_rows(spark):
    same = spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], ROWS)
    assert whitening.whiten(same).collect() == []
    none = whitening.whiten(spark.createDataFrame([], ROWS))
    assert none.collect() == [] and none.columns == whitening.whiten(same).columns
