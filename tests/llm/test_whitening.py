"""Whitened embeddings against plain sums over the distinct vectors."""

import math

import numpy as np
import pytest

from fleetline.llm.whitening import distinct_vectors, fit, identity_error, join_back, quantised, whiten, whitened_rows

SCHEMA = "vec_id long, embedding array<float>, x string, n_rows string"


def table(spark, vectors):
    return spark.createDataFrame([(k, v, "clash", None) for k, v in vectors], SCHEMA)


def sample(n=300, size=6):
    """Made-up vectors of uneven spread, a third of them copies of one."""
    rng = np.random.default_rng(3)
    rows = [[float(x) for x in r] for r in np.round(rng.normal(size=(n, size)) * np.arange(1, size + 1) ** 2 / 40, 3).astype(np.float32)]
    return [(k, rows[0] if k % 3 == 0 else r) for k, r in enumerate(rows)]


@pytest.mark.parametrize("by_count", [False, True])
def test_rows_equal_a_plain_computation(spark, by_count):
    vectors = sample()
    bad = [(900, None), (901, []), (902, [0.1, None, 0.1, 0.1, 0.1, 0.1]), (903, [math.nan] * 6), (904, [math.inf] + [0.0] * 5), (905, [1.0, 2.0])]
    x = {k: tuple(math.floor(256 * c) for c in v) for k, v in vectors}
    fitted = list(x.values()) if by_count else list(set(x.values()))
    n, sums = len(fitted), [sum(c) for c in zip(*fitted, strict=True)]
    spread, axes = np.linalg.eigh(np.cov(np.array(fitted, float).T, bias=True))
    repeats = [] if by_count else vectors[:2]
    rows = whitened_rows(table(spark, vectors + bad + repeats), by_count=by_count).collect()
    assert len(rows) == 4 * len(vectors + repeats)
    signs = {}
    for r in rows:
        assert r.n == n and r.deviation == sum((n * c - s) ** 2 for c, s in zip(x[r.vec_id], sums, strict=True))
        want = (np.array(x[r.vec_id]) - np.array(sums) / n) @ axes[:, -r.component] / math.sqrt(spread[-r.component])
        sign = signs.setdefault(r.component, 1 if abs(r.whitened - want) < 1e-9 else -1)
        assert r.whitened == pytest.approx(sign * want, abs=1e-9)
        assert r.explained == pytest.approx(spread[-r.component] / spread.sum(), rel=1e-9) and r.identity_error < 1e-9


def test_fewer_components_than_asked_for(spark):
    line = [(k, [float(k), 2.0 * k, 0.0]) for k in range(5)]
    assert {r.component for r in whitened_rows(table(spark, line)).collect()} == {1}
    assert whitened_rows(table(spark, line[:1] * 3)).count() == 0
    assert whitened_rows(table(spark, [])).count() == 0
    assert whitened_rows(table(spark, [(1, None)])).count() == 0


def test_large_entries_are_exact_or_null(spark):
    vectors = quantised(table(spark, [(1, [3e6, 0.0]), (2, [-3e6, 1.0]), (3, [1e38, 0.0]), (4, [-0.001, 0.0])]))
    small = distinct_vectors(vectors.where("vec_id != 3"))
    deviations = {r.vec_id: r.deviation for r in join_back(vectors, whiten(small, fit(small))).collect()}
    x = {1: (768_000_000, 0), 2: (-768_000_000, 256), 4: (-1, 0)}
    sums = [sum(c) for c in zip(*x.values(), strict=True)]
    want = {k: sum((3 * c - s) ** 2 for c, s in zip(v, sums, strict=True)) for k, v in x.items()}
    assert deviations == {k: v if v < 2**63 else None for k, v in want.items()}
    every = distinct_vectors(vectors)
    whitened = whiten(every, fit(every))
    assert {r.deviation for r in whitened.collect()} == {None} and identity_error(whitened) < 1e-6
