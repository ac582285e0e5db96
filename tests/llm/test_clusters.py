"""Clustering against comparing every vector with every centroid."""

import hashlib
import math
import random

import numpy as np

from bankpulse.llm import clusters


def plain_clusters(rows, k, rounds):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())][:k]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for n in range(len(centroids)):
            own = [v for (_, v), (_, m) in zip(kept, found, strict=True) if m == n]
            if own:
                centroids[n] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    return sorted((i, n, d) for (i, _), (d, n) in zip(kept, assign(), strict=True)), centroids


def test_clusters_equal_those_of_all_comparisons(spark):
    pick = random.Random(4)
    middles = [[pick.gauss(0, 0.2) for _ in range(64)] for _ in range(9)]
    rows = [(i, [x + pick.gauss(0, 0.1) for x in middles[i % 9]]) for i in range(400)]
    rows += [(400 + i, rows[7][1]) for i in range(60)] + [(500, [0.0] * 64), (501, [1e4] * 64)]
    rows += [(600, None), (601, []), (602, [0.1] * 63), (603, [None] + [0.1] * 63), (604, [math.nan] + [0.1] * 63), (605, [0.1] * 63 + [math.inf])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, vector string").repartition(5)
    for k in (3, 12):
        found, centroids = clusters.cluster_vectors(table, k=k, rounds=3)
        want, want_centroids = plain_clusters(rows, k, 3)
        assert sorted(map(tuple, found.collect())) == want and centroids.tolist() == want_centroids


def test_the_simplex_keeps_distances_between_its_bounds():
    pick = np.random.default_rng(1)
    vectors = pick.integers(-300, 300, (50, 64))
    simplex = clusters.Simplex.over(vectors, 16)
    apexes = simplex.apexes(vectors)
    true = np.sqrt(clusters.squared_distances(vectors, vectors))
    base = ((apexes[:, None, :-1] - apexes[None, :, :-1]) ** 2).sum(axis=2)
    heights = apexes[:, -1]
    assert apexes.shape == (50, 16)
    assert (np.sqrt(base + (heights[:, None] - heights) ** 2) <= true + 1e-6).all() and (np.sqrt(base + (heights[:, None] + heights) ** 2) >= true - 1e-6).all()


def test_odd_tables_of_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    found, centroids = clusters.cluster_vectors(spark.createDataFrame([], schema))
    assert found.count() == 0 and len(centroids) == 0
    same = spark.createDataFrame([(None, [0.5] * 64), (1, [0.5] * 64), (1, [0.5] * 64), (2, [1e300] * 64)], schema)
    found, _ = clusters.cluster_vectors(same)
    assert {(r["vec_id"], r["distance"]) for r in found.collect()} == {(None, 0), (1, 0), (2, 0)} and found.count() == 4
