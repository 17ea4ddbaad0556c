"""Principal components and whitened vectors against an eigendecomposition of the covariance."""

import numpy as np
import pytest

from linkrank.llm.whitening import fit_whitener, identity_error, store_vectors, whiten


def made(spark, rows):
    extra = [(i, None if v is None else [None if c is None else int(c) for c in v], "made up", 0) for i, v in rows]
    return spark.createDataFrame(extra, "vec_id long, vector array<long>, x string, size int")


@pytest.mark.parametrize("dimensions, rank, components", [(12, 12, 5), (30, 4, 10), (50, 50, 3), (1, 1, 2)])
def test_components_match_the_covariance(spark, out_dir, dimensions, rank, components):
    random = np.random.default_rng(dimensions)
    x = np.round(random.normal(size=(400, rank)) * np.geomspace(300, 20, rank)).astype(int) @ random.integers(-3, 4, (rank, dimensions)) + 1_000_000
    if rank == 1:
        x = np.arange(400).reshape(-1, 1)
    store_vectors(made(spark, enumerate(x)), out_dir)
    model = fit_whitener(spark, out_dir, components, directions=5)
    n, sums = len(x), x.sum(0)
    centred = (n * x - sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    k = min(components, rank, dimensions)
    values, vectors = values[::-1][:k], vectors[:, ::-1][:, :k]
    assert model.variances == pytest.approx(values, rel=1e-9)
    assert identity_error(spark, out_dir, model) < 1e-9
    got = {r.vec_id: r for r in whiten(spark, out_dir, model).collect()}
    white = np.array([got[i].whitened for i in range(n)])
    along = centred @ vectors / np.sqrt(values)
    assert np.abs(white * np.sign((white * along).sum(0)) - along).max() < 1e-7
    assert [int(got[i].deviation) for i in range(n)] == ((n * x - sums) ** 2).sum(1).tolist()


def test_odd_rows(spark, out_dir):
    rows = [(1, [1, 5]), (2, [2, 3]), (3, None), (4, [1, None]), (5, []), (6, [1, 2, 3]), (1, [1, 5]), (None, [9, 9]), (7, [10**12, -(10**12)])]
    store_vectors(made(spark, rows), out_dir)
    model = fit_whitener(spark, out_dir, 4)
    got = whiten(spark, out_dir, model)
    assert sorted(str(r.vec_id) for r in got.collect()) == ["1", "1", "2", "7", "None"] and model.n == 5
    assert got.filter("vec_id = 7").first().deviation == (5 * 10**12 - (10**12 + 13)) ** 2 + (-5 * 10**12 - (-(10**12) + 22)) ** 2


def test_equal_vectors_and_empty_tables_have_no_components(spark, out_dir):
    store_vectors(made(spark, [(i, [4, 4]) for i in range(5)]), out_dir + "/a")
    model = fit_whitener(spark, out_dir + "/a", 4)
    assert [r.whitened for r in whiten(spark, out_dir + "/a", model).collect()] == [[]] * 5
    store_vectors(made(spark, [(1, None)]), out_dir + "/b")
    none = fit_whitener(spark, out_dir + "/b", 4)
    assert none.n == 0 and whiten(spark, out_dir + "/b", none).count() == 0
