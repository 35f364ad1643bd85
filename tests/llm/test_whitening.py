"""Whitening against numpy's own eigenvectors and plain sums."""

import numpy as np
import pytest

from fleetpulse.llm.eigen import characteristic_polynomial, largest_roots, unit_eigenvectors
from fleetpulse.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<double>, steps int, component string"


def _table(spark, vectors):
    return spark.createDataFrame([(i, v, 7, "x") for i, v in vectors], SCHEMA)


def test_components_equal_a_plain_whitening(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5)) + 40
    vectors = [(i, row.tolist()) for i, row in enumerate(base)]
    copies = [(1000 + i, base[0].tolist()) for i in range(50)]
    odd = [(2000, None), (2001, [1.0, None, 1.0, 1.0, 1.0]), (2002, [float("nan")] * 5), (2003, []), (2004, [1.0, 2.0]),
           (2005, [float("inf")] * 5), (2006, [1e300] * 5)]
    rows = whiten(_table(spark, vectors + copies + odd), components=3).toPandas()

    steps = np.floor(64 * base).astype(np.int64) + 1_000_000
    n, total = len(np.unique(steps, axis=0)), np.unique(steps, axis=0).sum(axis=0)
    centred = steps - total / n
    covariance = np.cov(np.unique(steps, axis=0).T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    assert set(rows["n"]) == {n} and len(rows) == 3 * 350
    assert rows["identity_error"].max() < 1e-9
    for k in (1, 2, 3):
        found = rows[rows["component"] == k].set_index("vec_id")
        expected = centred @ directions[:, -k] / np.sqrt(values[-k])
        got = found.loc[range(300), "whitened"].to_numpy()
        assert np.allclose(got * np.sign(got @ expected), expected, atol=1e-8)
        assert np.allclose(found["explained"], values[-k] / values.sum())
        assert (found.loc[range(1000, 1050), "whitened"] == got[0]).all()
        exact = ((n * steps.astype(object) - total) ** 2).sum(axis=1)
        assert [int(d) for d in found.loc[range(300), "deviation"]] == exact.tolist()


@pytest.mark.parametrize("vectors", [[], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, None)]])
def test_tables_without_variance_give_no_rows(spark, vectors):
    assert whiten(_table(spark, vectors)).count() == 0


def test_huge_and_repeated_vectors(spark):
    # Along one line there is a single component; the ids repeat and one is null.
    rows = whiten(_table(spark, [(1, [1e12, 0.0]), (1, [-1e12, 0.0]), (None, [0.0, 0.0])])).toPandas()
    assert sorted(rows["whitened"].round(9)) == [-1.224744871, 0.0, 1.224744871]


def test_equal_eigenvalues_get_vectors_at_right_angles(spark):
    matrix = np.array([[5, 1, 0, 0], [1, 5, 0, 0], [0, 0, 4, 0], [0, 0, 0, 0]], dtype=object)
    polynomial = characteristic_polynomial(spark, matrix)
    assert polynomial == [0, -96, 64, -14, 1]
    roots = largest_roots(polynomial, 4)
    assert [round(float(root), 9) for root in roots] == [6, 4, 4]
    vectors = unit_eigenvectors(matrix, roots)
    assert np.allclose(vectors @ vectors.T, np.eye(3), atol=1e-15)
    assert np.allclose(vectors @ matrix.astype(float), np.diag([6.0, 4, 4]) @ vectors)
