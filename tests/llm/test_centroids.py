import hashlib
import math
import random
from collections import Counter

import numpy as np

from flowgate.llm.centroids import cluster_vectors, embedding_clusters, nearest, quantize

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, point string"


def vectors(count, seed=1):
    """Random vectors around a few centres, with repeats and equal ids."""
    rng = random.Random(seed)
    centres = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(5)]
    rows = [(i, [c + rng.gauss(0, 0.3) for c in rng.choice(centres)]) for i in range(count)]
    return [*rows, *rows[:40], (None, rows[0][1]), (None, rows[1][1])]


UNUSABLE = [(900, None), (901, []), (902, [0.5] * 63), (903, [0.5] * 65), (904, [0.5] * 63 + [None]), (905, [math.nan] + [0.5] * 63), (906, [math.inf] * 64), (907, [1e30] * 64)]


def brute_force(rows, rounds=10):
    """(vec_id, cluster, distance) and centroids with plain Python integers."""
    points = [(i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v in rows]
    hashed = sorted((hashlib.sha256(f"3:{'' if i is None else i}".encode()).hexdigest(), v) for i, v in points)
    centroids = [v for _, v in hashed[:8]]

    def place(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in points:
            groups.setdefault(place(v)[1], []).append(v)
        centroids = [[sum(x) // len(groups[n]) for x in zip(*groups[n], strict=True)] if n in groups else c for n, c in enumerate(centroids)]
    return [(i, place(v)[1], place(v)[0]) for i, v in points], centroids


def frame(spark, rows):
    return spark.createDataFrame([(i, v, None, "x", "y") for i, v in rows], SCHEMA).repartition(5)


def test_search_finds_the_nearest_and_of_ties_the_first():
    rng = np.random.default_rng(2)
    for size in (1, 2, 9, 60):
        # Few different values, so that many distances are equal; some centroids are repeated.
        centroids = rng.integers(-2, 3, (size, 3))
        points = rng.integers(-4, 5, (400, 3))
        every = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
        found, distance = nearest(points, centroids)
        assert (found == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_report_matches_brute_force(spark, tmp_path):
    rows = vectors(300)
    frame(spark, rows + UNUSABLE).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = embedding_clusters(spark, str(tmp_path)).collect()
    expected, centroids = brute_force(rows)
    assert Counter(tuple(r[:3]) for r in found) == Counter(expected)
    for row in found:
        assert row.cluster_inertia == sum(d for _, c, d in expected if c == row.cluster)
        assert row.inertia == sum(d for _, _, d in expected)
        assert row.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[row.cluster])).encode()).hexdigest()


def test_odd_tables(spark):
    same = [(i, [0.25] * 64) for i in range(20)]
    found, centroids = cluster_vectors(frame(spark, same))
    assert {(r.cluster, r.distance) for r in found.collect()} == {(0, 0)} and len(centroids) == 8
    found, centroids = cluster_vectors(frame(spark, same[:3]))
    assert found.count() == 3 and len(centroids) == 3
    found, centroids = cluster_vectors(frame(spark, UNUSABLE))
    assert found.count() == 0 and len(centroids) == 0
    assert quantize(frame(spark, [(1, [-0.0001] * 64)])).first().point == [-1] * 64
