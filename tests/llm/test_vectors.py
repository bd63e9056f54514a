"""Clusters and codes of vectors against plain statements of their results."""

import hashlib

import numpy as np
import pytest

from haulkit.llm.centroids import Bounds, cluster_vectors, search
from haulkit.llm.part_codes import choose_pivots, encode_vectors, nearest_entries, to_pivots

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string"


@pytest.fixture(scope="module")
def vectors():
    """Crowded and lone vectors with equal ones among them."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=(9, 8))[rng.integers(0, 9, 700)] + 0.2 * rng.normal(size=(700, 8))
    x[50:90] = x[50]
    return x.astype(np.float32)


def table(spark, x):
    odd = [(9000, None), (9001, [float("inf")] * 8), (9002, [float("nan")] * 8), (9003, [None] * 8), (9004, [1.0]), (9005, [])]
    rows = [(i, v.tolist(), i % 3 or None, "clash") for i, v in enumerate(x)]
    return spark.createDataFrame(rows + [(i, v, None, None) for i, v in odd], SCHEMA).repartition(5)


def nearest(x, centres):
    d = ((x[:, None] - centres[None]) ** 2).sum(2)
    return d.argmin(1), d.min(1)


def moved(x, own, centres):
    return np.array([x[own == j].sum(0) // (own == j).sum() if (own == j).any() else c for j, c in enumerate(centres)])


def test_clusters_equal_plain_k_means(spark, vectors):
    x = np.floor(64 * vectors.astype(float)).astype(int)
    centres = x[sorted(range(len(x)), key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:16]]
    for _ in range(3):
        centres = moved(x, nearest(x, centres)[0], centres)
    own, away = nearest(x, centres)
    found = cluster_vectors(table(spark, vectors), 16, 8)
    assert found.vectors.columns == ["vec_id", "label", "cluster", "distance"]
    assert {r.vec_id: (r.cluster, r.distance) for r in found.vectors.collect()} == {i: (own[i], away[i]) for i in range(len(x))}
    assert [tuple(r) for r in found.centroids.orderBy("cluster").collect()] == [
        (j, c.tolist(), (own == j).sum(), away[own == j].sum()) for j, c in enumerate(centres)]


def test_search_skips_most_distances_and_keeps_ties():
    rng = np.random.default_rng(8)
    centres = rng.integers(-9, 9, (40, 3)) * 10
    x = np.vstack([centres[rng.integers(0, 40, 2000)] + rng.integers(-2, 3, (2000, 3)), rng.integers(-5, 5, (500, 3)) * 10])
    known, _ = search(x, Bounds.unknown(len(x), 40), centres, np.zeros(40))
    assert (known.own == nearest(x, centres)[0]).all()
    later = centres + rng.integers(-1, 2, centres.shape)
    known, count = search(x, known, later, np.sqrt(((later - centres) ** 2).sum(1)))
    assert (known.own == nearest(x, later)[0]).all()
    assert count < 0.3 * len(x) * 40


def test_few_vectors_and_none(spark, vectors):
    few = cluster_vectors(table(spark, vectors[:1]), 16, 8)
    assert [(r.vec_id, r.cluster, r.distance) for r in few.vectors.collect()] == [(0, 0, 0)] and few.centroids.count() == 1
    empty = cluster_vectors(table(spark, vectors[:0]), 16, 8)
    assert empty.vectors.count() == empty.centroids.count() == 0
    assert [r.error for r in encode_vectors(table(spark, vectors[:3]), 4).vectors.collect()] == [0, 0, 0]
    assert encode_vectors(table(spark, vectors[:0]).filter("vec_id < 9001"), 4).vectors.count() == 0


def test_codes_equal_plain_search(spark, vectors):
    x = np.floor(256 * vectors.astype(float)).astype(int).reshape(-1, 4, 2)
    books = [x[:30, p] for p in range(4)]
    for _ in range(2):
        books = [moved(x[:, p], nearest(x[:, p], book)[0], book) for p, book in enumerate(books)]
    parts = [nearest(x[:, p], book) for p, book in enumerate(books)]
    found = encode_vectors(table(spark, vectors), 4, 30)
    assert (found.codebooks == np.array(books)).all()
    assert {r.vec_id: (list(r.code), r.error) for r in found.vectors.collect()} == {
        i: ([int(own[i]) for own, _ in parts], sum(int(away[i]) for _, away in parts)) for i in range(len(x))}


def test_pivots_spare_distances():
    rng = np.random.default_rng(2)
    entries = rng.integers(-400, 400, (64, 4))
    x = entries[rng.integers(0, 64, 3000)] + rng.integers(-30, 30, (3000, 4))
    pivots = choose_pivots(entries)
    code, best, count = nearest_entries(x, to_pivots(x, pivots), entries, pivots)
    own, away = nearest(x, entries)
    assert (code == own).all() and (best == away).all()
    assert count < 0.15 * len(x) * 64
