"""Clustering against plain k-means over the same whole numbers."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from tilth.llm.centroid_clusters import Pivots, _guess, cluster_vectors, nearest


def _plainly(rows, clusters, rounds, size, scale=64):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]
    centroids = [v for _, v in first]
    assign = lambda: [min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), j) for j, c in enumerate(centroids)) for _, v in kept]
    for _ in range(rounds):
        of = [j for _, j in assign()]
        for j in range(len(centroids)):
            own = [v for (_, v), c in zip(kept, of, strict=True) if c == j]
            if own:
                centroids[j] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    return sorted((i, j, d, tuple(centroids[j])) for (i, _), (d, j) in zip(kept, assign(), strict=True))


def _clusters(spark, rows, clusters, size):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = cluster_vectors(table, clusters=clusters, size=size).collect()
    return sorted((r.vec_id, r.cluster, r.distance, tuple(r.centroid)) for r in found)


def test_equals_plain_clustering(spark):
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(6, 8))
    rows = [(i, [float(x) for x in middles[i % 6] + 0.2 * rng.normal(size=8)]) for i in range(400)]
    rows += [(1000 + i, [0.5] * 8) for i in range(200)] + [(7, rows[7][1])]  # copies and a repeated row
    assert _clusters(spark, rows, 5, 8) == _plainly(rows, 5, 3, 8)


def test_odd_vectors_are_left_out(spark):
    good = [(i, [float(i), 1.0, -0.01 * i]) for i in range(4)]
    odd = [(10, None), (11, []), (12, [1.0, 2.0]), (13, [1.0, None, 2.0]), (14, [math.nan, 1.0, 1.0]), (15, [1.0, -math.inf, 1.0]), (16, [1e300, 0.0, 0.0])]
    assert _clusters(spark, good + odd, 16, 3) == _plainly(good, 16, 3, 3)
    assert _clusters(spark, odd, 4, 3) == []
    assert _clusters(spark, [(i, [1.0, 2.0, 3.0]) for i in range(5)], 3, 3) == [(i, 0, 0, (64, 128, 192)) for i in range(5)]


def test_pivots_spare_distances_and_change_nothing():
    rng = np.random.default_rng(6)
    middles = rng.integers(-60, 60, (12, 16))
    points = middles[rng.integers(0, 12, 3000)] + rng.integers(-4, 5, (3000, 16))
    pivots = Pivots(middles, 4)
    cached = pivots.distances(points)
    cluster, distance, measured = nearest(points, cached, middles, pivots, _guess(cached, middles, pivots))
    every = ((points[:, None] - middles[None]) ** 2).sum(axis=2)
    assert (cluster == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert measured < 0.5 * every.size
    bounds = np.stack([pivots.at_least(cached, c) for c in middles], axis=1)
    assert (bounds <= every).all() and bounds.max() > 0
