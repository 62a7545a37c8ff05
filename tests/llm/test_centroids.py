"""Clusters of vectors, against a plain computation in whole numbers."""

from __future__ import annotations

import hashlib
import itertools
import math

import numpy as np

from cellcast.llm import centroids


def plain_clusters(rows: list[tuple[int, list[float]]], clusters: int, rounds: int) -> dict[int, tuple[int, int]]:
    points = {i: [math.floor(256 * x) for x in vector] for i, vector in rows}
    order = sorted(points, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centres = [points[i] for i in order[:clusters]]
    for step in range(rounds + 1):
        found = {i: min((sum((a - b) ** 2 for a, b in zip(point, centre)), k) for k, centre in enumerate(centres)) for i, point in points.items()}
        for k in range(len(centres) if step < rounds else 0):
            own = [points[i] for i in points if found[i][1] == k]
            if own:
                centres[k] = [sum(column) // len(own) for column in zip(*own)]
    return {i: (k, away) for i, (away, k) in found.items()}


def test_clusters_match_a_plain_computation(spark):
    random = np.random.default_rng(3)
    middles = random.normal(size=(6, 4))
    rows = [(i, (middles[i % 6] + random.normal(size=4) * 0.1).astype(np.float32).tolist()) for i in range(400)]
    rows += [(i, rows[0][1]) for i in range(400, 600)] + [(600, [1e9, -3e4, 0.0, 1.0])]  # many copies and an outlier
    large = [(i, [min(x, (1 << 27) / 256) for x in v]) for i, v in rows]
    odd = [None, [], [1.0] * 3, [None, 1.0, 1.0, 1.0], [float("nan")] * 4, [float("inf")] * 4]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + [(1000 + i, v) for i, v in enumerate(odd)]],
                                  "vec_id long, embedding array<float>, cluster string").repartition(3)
    found, centres = centroids.cluster(table, clusters=7, rounds=3, components=4)
    expected = plain_clusters(large, 7, 3)
    assert {row.vec_id: (row.cluster, row.distance) for row in found.collect()} == expected
    for row in centroids.with_inertia(found, centres).collect():
        assert row.inertia == sum(away for _, away in expected.values())
        assert row.cluster_inertia == sum(away for k, away in expected.values() if k == row.cluster)


def test_few_or_no_vectors(spark):
    def sizes(rows: list) -> int:
        table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        return centroids.with_inertia(*centroids.cluster(table, components=2)).count()

    assert sizes([]) == 0
    assert sizes([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (None, [0.0, -1.0])]) == 3


def test_neighbours_on_the_curve_are_neighbours_in_space():
    for axes, bits in ((2, 4), (3, 3)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
        keys = centroids.hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_candidates_hold_the_nearest_centroid():
    random = np.random.default_rng(4)
    left = 0
    for _ in range(200):
        centres, middle = random.integers(-500, 500, (9, 3)), random.integers(-500, 500, 3)
        rows = middle + random.integers(-60, 60, (20, 3))
        near = centroids.candidates(rows.min(0), rows.max(0), centres)
        left += len(near)
        assert set(centroids.nearest(rows, centres)[0]) <= set(near.tolist())
    assert left < 200 * 9 / 2
