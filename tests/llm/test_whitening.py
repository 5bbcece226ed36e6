from fractions import Fraction

import numpy as np
import pytest

from runnel.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, whitened int, size string"


def table(spark, vectors):
    return spark.createDataFrame([(k, None if v is None else [None if x is None else float(x) for x in v], 1, "x") for k, v in enumerate(vectors)], SCHEMA)


def check(found, vectors, by_copies=True):
    """Against the plain definition, over rows that stand for all their copies."""
    x = {k: tuple(int(np.floor(1024 * np.float64(c))) + 100_000 for c in v) for k, v in vectors.items()}
    fit = list(x.values()) if by_copies else sorted(set(x.values()))
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    covariance = np.cov(np.array(fit).T, ddof=0).reshape(len(sums), -1)
    assert {r.id for r in found} == set(x) and len(found) == len(x)
    for r in found:
        assert r.n == n and int(r.deviation) == sum((n * c - s) ** 2 for c, s in zip(x[r.id], sums))
    white = np.array([r.whitened for r in found])
    centred = np.array([[float(c - Fraction(s, n)) for c, s in zip(x[r.id], sums)] for r in found])
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][: white.shape[1]], axes[:, ::-1][:, : white.shape[1]]
    plain = centred @ axes / np.sqrt(values)
    sign = np.sign((plain * white).sum(axis=0))
    np.testing.assert_allclose(white, plain * sign, atol=1e-8)
    np.testing.assert_allclose(found[0].explained, values / np.trace(covariance), rtol=1e-9)
    assert {r.identity_error for r in found}.pop() < 1e-9


@pytest.mark.parametrize("by_copies", [True, False])
def test_components_match_the_definition(spark, by_copies):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 12)) * np.arange(1, 13)).tolist()
    vectors += [vectors[5]] * 400 + [[x + 1e-7 for x in vectors[6]]]
    odd = [None, [], [None] * 12, [float("nan")] * 12, [1.0] * 11 + [float("inf")], [1e300] * 12]
    found = whitening.whiten(table(spark, vectors + odd), by_copies=by_copies).collect()
    check(found, dict(enumerate(vectors)), by_copies)


def test_lengths_are_fitted_apart(spark):
    rng = np.random.default_rng(4)
    vectors = [rng.normal(size=3 if k % 3 else 2).tolist() for k in range(90)]
    found = whitening.whiten(table(spark, vectors)).collect()
    for size in (2, 3):
        check([r for r in found if len(r.whitened) == size], {k: v for k, v in enumerate(vectors) if len(v) == size})


def test_vectors_without_spread_and_empty_tables(spark):
    rows = table(spark, [[1, 2, 3]] * 3)
    found = whitening.whiten(rows).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained) for r in found] == [(3, "0", [0.0] * 3, [0.0] * 3)] * 3
    assert whitening.whiten(rows.limit(0)).count() == 0


def test_squares_beyond_64_bits_stay_exact(spark):
    found = {r.id: r.deviation for r in whitening.whiten(table(spark, [[1 << 20, 0], [-(1 << 20), 0]] * 4)).collect()}
    assert set(found.values()) == {str((8 << 30) ** 2)}


def test_whole_table(spark, sf0001):
    rows = whitening.whitened_embeddings(spark, sf0001).collect()
    known = {r.vec_id: r.embedding for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()}
    assert len(rows) == 8 * len(known) and {r.component for r in rows} == set(range(1, 9))
    white = np.zeros((len(known), 8))
    for r in rows:
        white[sorted(known).index(r.vec_id), r.component - 1] = r.whitened
    np.testing.assert_allclose(white.T @ white / len(known), np.eye(8), atol=1e-9)
