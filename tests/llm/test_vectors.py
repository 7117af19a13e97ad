"""Vector operators against brute force on small made-up vectors with odd rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from arflow.llm import charpoly, nearest, negatives, whitening
from arflow.llm.covertree import CoverTree

SCHEMA = "vec_id long, embedding array<float>, label string, rank string, n string, score string"


def with_names(rows):
    return [(*r, "x", "y", None) for r in rows]


@pytest.fixture(scope="module")
def rows():
    """Random vectors, of which some are equal or shorter, and rows that take no part; ids and labels by name."""
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 8)).astype(np.float32).tolist()
    vectors[20:40] = [vectors[20]] * 20
    vectors[50] = vectors[50][:5]
    odd = [None, [], [0.0] * 8, [1.0, None] * 4, [math.nan] * 8, [math.inf] + [0.0] * 7]
    return [(i, v, f"l{i % 3}" if i % 11 else None) for i, v in enumerate([*vectors, *odd])]


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(with_names(rows), SCHEMA).repartition(4)


def usable(rows, zero):
    """Ids, vectors of one length, and labels of the rows that take part."""
    found = [(i, np.array(v + [0.0] * (8 - len(v)), dtype=float), label) for i, v, label in rows
             if v is not None and all(x is not None and math.isfinite(x) for x in v) and (zero or any(v))]
    return [np.array(x) for x in zip(*found, strict=True)]


def test_nearest_finds_all_but_a_few(table, rows):
    ids, vectors, _ = usable(rows, zero=False)
    got = nearest.nearest(table, table.where("vec_id % 4 = 0"), k=7).collect()
    by_query = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        by_query.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(by_query) == {i for i in ids if i % 4 == 0}
    hits = 0
    for query, found in by_query.items():
        score = (vectors * vectors[ids == query][0]).sum(1)
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != query][:7]
        hits += len({ids[i] for i in order} & {i for i, _ in found})
        assert [s for _, s in found] == pytest.approx([score[ids == i][0] for i, _ in found], rel=1e-12)
        assert found == sorted(found, key=lambda x: (-x[1], x[0])) and len(found) == 7
    assert hits >= 0.98 * 7 * len(by_query)


def test_nearest_with_few_candidates_returns_all(spark):
    few = spark.createDataFrame(with_names([(1, [1.0, 0.0], "a"), (2, [0.0, 1.0], "a"), (2, [0.5, 1.0], "a")]), SCHEMA)
    got = nearest.nearest(few, few, k=20).select("query_id", "rank", "vec_id", "score").collect()
    assert sorted(map(tuple, got)) == [(1, 1, 2, 0.0), (2, 1, 1, 0.0)]


def test_signs_estimate_inner_products_without_bias():
    rng = np.random.default_rng(6)
    vectors, query = rng.normal(size=(4000, 32)), rng.normal(size=32)
    turn = nearest.rotation(32, 128, 1)
    codes, length, cosine = nearest.encode(vectors, np.zeros(32), turn)
    signs = np.unpackbits(codes, axis=1) * 2.0 - 1
    error = signs @ (turn @ query) * length / cosine / np.sqrt(128) - vectors @ query
    spread = np.linalg.norm(query) * length * np.sqrt(1 - cosine**2) / cosine / np.sqrt(127)
    assert abs((error / spread).mean()) < 0.1 and (np.abs(error) < 2.5 * spread).mean() > 0.98


def brute_negatives(ids, vectors, labels, anchors):
    whole = np.floor(256 * vectors).astype(int)
    for a in anchors:
        score = whole @ whole[a]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            for rank, i in enumerate(fits[:10], 1):
                yield ids[a], ids[p], rank, ids[i], score[p], score[i]


def test_hard_negatives(table, rows):
    ids, vectors, labels = usable([r for r in rows if r[2]], zero=True)
    got = negatives.hard_negatives(table, F.col("vec_id") % 5 == 0).collect()
    want = set(brute_negatives(ids, vectors, labels, [i for i, name in enumerate(ids) if name % 5 == 0]))
    assert len(got) == len(want) > 500 and set(map(tuple, got)) == want


@pytest.mark.parametrize("kind", ["spread", "clusters", "equal"])
def test_cover_tree_skips_nothing_it_needs(kind):
    rng = np.random.default_rng(7)
    points = {"spread": rng.normal(size=(700, 12)), "equal": np.ones((40, 3)),
              "clusters": rng.normal(size=(9, 4))[rng.integers(0, 9, 700)] + rng.normal(size=(700, 4)) / 50}[kind]
    points = np.floor(256 * points).astype(np.int64)
    ids, allowed, tree = rng.permutation(len(points)), rng.random(len(points)) < 0.7, CoverTree.grow(points)
    for query in points[:30]:
        score = points @ query
        middle = int(np.median(score))
        for (places, found), (low, high) in zip(
                tree.highest(query, 10, allowed, ids, ((-np.inf, np.inf), (0, middle))), ((-np.inf, np.inf), (0, middle)), strict=True):
            fits = np.flatnonzero(allowed & (score >= low) & (score <= high))
            want = fits[np.lexsort((ids[fits], -score[fits]))[:10]]
            assert places.tolist() == want.tolist() and found.tolist() == score[want].tolist()


def test_whitening(table, rows):
    ids, vectors, _ = usable(rows, zero=True)
    whole = np.floor(64 * vectors).astype(int) + 1_000_000  # a constant changes none of the results
    fit = np.unique(whole, axis=0)
    n, total = len(fit), fit.sum(0)
    centred = fit - total / n
    variance, axes = np.linalg.eigh(centred.T @ centred / n)
    got = {(r.vec_id, r.component): r for r in whitening.whiten(table, components=6).collect()}
    assert set(got) == {(i, c) for i in ids for c in range(1, 7)}
    for c in range(1, 7):
        want = (whole - total / n) @ axes[:, -c] / np.sqrt(variance[-c])
        found = np.array([got[i, c].whitened for i in ids])
        assert np.allclose(found, want * np.sign(found @ want), atol=1e-9)
        assert got[ids[0], c].explained == pytest.approx(variance[-c] / variance.sum(), rel=1e-12)
    for i, x in zip(ids, whole, strict=True):
        assert (got[i, 1].n, int(got[i, 1].deviation)) == (n, sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, total, strict=True)))
        assert got[i, 1].identity_error < 1e-9


def test_eigenspaces_of_repeated_and_zero_eigenvalues():
    turn = np.array([[1, 1, 0, 0], [1, -1, 0, 0], [0, 0, 1, 1], [0, 0, 1, -1]])  # columns of squared length 2
    matrix = (turn @ np.diag([5, 9, 5, 0]) @ turn.T).astype(object)
    primes = charpoly.large_primes(64)
    polynomial = charpoly.combine({p: charpoly.polynomial_modulo(matrix, p) for p in primes})
    assert polynomial == [0, -1800, 460, -38, 1]  # x (x - 10)^2 (x - 18)
    shift, roots = charpoly.largest_roots(polynomial, 38, 4)
    assert [(root / 2**shift, number) for root, number in roots] == [(18, 1), (10, 2)]
    plane = charpoly.eigenvectors(matrix, shift, *roots[1])
    assert np.allclose(matrix.astype(float) @ plane, 10 * plane) and np.allclose(plane.T @ plane, np.eye(2))


def test_empty_and_flat_tables_give_no_rows(spark, table):
    for none in (table.where("false"), table.where("vec_id >= 300 AND vec_id <> 302")):
        assert not nearest.nearest(none, none).count() and not negatives.hard_negatives(none, F.lit(True)).count()
        assert not whitening.whiten(none).count()
    assert not whitening.whiten(table.where("vec_id BETWEEN 20 AND 39")).count()  # equal vectors have no variance
