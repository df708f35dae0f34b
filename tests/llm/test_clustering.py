"""Centroid clustering against plain rounds over all centroids, on vectors made up for the tests."""

import hashlib
from fractions import Fraction
from math import floor

import numpy as np
import pytest

from caudal.llm.clustering import centroid_clusters, displacements, nearest, reassign, squared_distances


def plain_clusters(rows, clusters, rounds, dims, scale=256, seed=2):
    vectors = [(i, [floor(Fraction(v) * scale) for v in x]) for i, x in rows
               if x is not None and len(x) == dims and all(v is not None and np.isfinite(v) for v in x)]
    by_hash = sorted(vectors, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())
    centroids = [x for _, x in by_hash[:clusters]]

    def closest(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, c, strict=True)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, x in vectors:
            groups.setdefault(closest(x)[1], []).append(x)
        for k, members in groups.items():
            centroids[k] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    found = [(i, *closest(x)[::-1]) for i, x in vectors]
    inertia = {}
    for _, k, d in found:
        inertia[k] = inertia.get(k, 0) + d
    digest = {k: hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest() for k in inertia}
    return sorted((i, k, d, inertia[k], sum(inertia.values()), digest[k]) for i, k, d in found)


@pytest.mark.parametrize(("clusters", "rounds"), [(7, 5), (1, 2), (60, 3)])
def test_clusters_equal_plain_rounds(spark, clusters, rounds):
    rng = np.random.default_rng(clusters)
    centres = rng.normal(0, 2, (6, 4))
    rows = [(i, [float(v) for v in np.float32(centres[i % 6] + rng.normal(0, 0.7, 4))]) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(40)]  # many equal vectors, so ties and empty clusters
    rows += [(400, None), (401, []), (402, [1.0, None, 0.0, 0.0]), (403, [float("nan")] * 4), (404, [float("-inf"), 0.0, 0.0, 0.0]),
             (405, [1.0] * 5), (406, [-0.001, 1e4, -0.0, 0.5])]
    frame = spark.createDataFrame([(i, x, 0, "x") for i, x in rows], "vec_id long, embedding array<float>, cluster int, x string")
    found = centroid_clusters(frame, clusters, rounds, dims=4)
    assert sorted(map(tuple, found.collect())) == plain_clusters(rows, clusters, rounds, 4)


def test_no_usable_vectors(spark):
    frame = spark.createDataFrame([(1, None), (2, [1.0])], "vec_id long, embedding array<float>")
    assert centroid_clusters(frame).collect() == []


def test_bounds_save_scans_and_lose_no_centroid():
    rng = np.random.default_rng(4)
    x = np.concatenate([rng.integers(-50, 50, (400, 8)) + 1000 * i for i in range(5)])
    history = [x[[0, 400, 800, 1200, 1600]]]
    cluster, own, other = nearest(x, history[0])
    seen = np.zeros(len(x), int)
    scans = 0
    for step in range(6):
        # The centroids wander off and come back, so their total displacement stays small.
        history.append(history[-1] + rng.integers(1, 60, history[0].shape) * (-1) ** step)
        cluster, own, other, seen, scan = reassign(x, cluster, own, other, seen, history[-1], displacements(history))
        scans += len(scan)
        assert (cluster == squared_distances(x, history[-1]).argmin(axis=1)).all()
    assert scans < len(x)


def test_large_components_stay_exact():
    x = np.array([[2**26 - 1] * 64, [1 - 2**26] * 64])
    assert squared_distances(x, x).tolist() == [[0, 64 * (2**27 - 2) ** 2], [64 * (2**27 - 2) ** 2, 0]]
