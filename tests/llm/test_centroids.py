"""Clusters by Shallot search against plain k-means that measures every distance."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from orderlens.llm import centroids


def plain_clusters(rows: list[tuple], clusters: int, rounds: int) -> set:
    """Assigns to the nearest of all centroids in every round, in Python's integers."""
    order = sorted(rows, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    points = [list(v) for _, v in order[:clusters]]

    def assign():
        return [min((sum((x - y) ** 2 for x, y in zip(v, p)), c) for c, p in enumerate(points)) for _, v in rows]

    for _ in range(rounds):
        found = assign()
        for c in range(len(points)):
            held = [v for (_, v), (_, own) in zip(rows, found) if own == c]
            if held:
                points[c] = [math.floor(sum(x) / len(held)) if abs(sum(x)) < 2**50 else sum(x) // len(held) for x in zip(*held)]
    found = assign()
    inertia = [sum(d for d, own in found if own == c) for c in range(len(points))]
    hashes = [hashlib.sha256(",".join(map(str, p)).encode()).hexdigest() for p in points]
    return sorted((i, c, d, inertia[c], sum(inertia), hashes[c]) for (i, _), (d, c) in zip(rows, found))


@pytest.mark.parametrize("clusters, spread, width", [(8, 1000, 4), (8, 2, 2), (20, 40, 3), (1, 9, 3), (2, 5, 1)])
def test_result_equals_plain_k_means(spark, clusters, spread, width):
    rng = random.Random(clusters * spread)
    # Few distinct values make many equal distances.
    rows = [(i, [rng.randrange(-spread, spread) for _ in range(width)]) for i in range(300)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<int>")
    got = centroids.centroid_clusters(table.repartition(5), clusters, 6)
    assert sorted(map(tuple, got.collect())) == plain_clusters(rows, clusters, 6)


def test_most_distances_are_never_computed():
    rng = np.random.default_rng(5)
    middles = rng.integers(-5000, 5000, (40, 8))
    vectors = middles[rng.integers(0, 40, 4000)] + rng.integers(-60, 60, (4000, 8))
    state = [np.zeros(4000, int), np.ones(4000, int), np.full(4000, np.inf), np.zeros(4000)]
    *state, first = centroids.nearest(vectors, centroids.Centroids(middles, np.zeros(40)), *state)
    nudged = middles + rng.integers(-2, 3, middles.shape)
    moved = np.sqrt(((nudged - middles) ** 2).sum(axis=1))
    *state, later = centroids.nearest(vectors, centroids.Centroids(nudged, moved), *state)
    assert first < 4000 * 40 and later < 400
    assert np.array_equal(state[0], ((vectors[:, None] - nudged[None]) ** 2).sum(axis=2).argmin(axis=1))


def test_odd_vectors(spark):
    odd = [(1, None), (2, [1.0]), (3, [float("nan"), 0.0]), (4, [None, 1.0]), (5, [float("inf"), 0.0])]
    rows = [*odd, (6, [0.5, -0.0001]), (6, [0.5, -0.0001]), (7, [1e300, 0.0]), (None, [0.0, 0.0])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, cluster int")
    vectors = centroids.whole_vectors(table, "embedding", 2)
    kept = [(6, [512, -1]), (6, [512, -1]), (7, [centroids.LARGEST, 0]), (None, [0, 0])]
    assert sorted(map(repr, map(tuple, vectors.collect()))) == sorted(map(repr, kept))
    got = centroids.centroid_clusters(vectors).collect()
    assert [r.distance for r in got] == [0] * 4 and len({r.cluster for r in got}) == 3
    assert centroids.centroid_clusters(vectors.where("false")).count() == 0
