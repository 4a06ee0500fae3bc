"""Clusters of vectors, against comparing every vector with every centroid."""

import hashlib
from itertools import product

import numpy as np

from fieldreport.llm import clustering


def plain_clusters(rows: list[tuple], clusters: int, rounds: int) -> list[tuple]:
    """vec_id, cluster, distance, both inertias and the centroid's digest of every vector."""
    kept = [(key, [int(np.floor(64 * x)) for x in v]) for key, v in rows if v and len(v) == 4 and all(x is not None and np.isfinite(x) for x in v)]
    drawn = sorted((hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest(), v) for key, v in kept)
    centroids = [v for _, v in drawn[:clusters]]

    def assigned() -> list[tuple[int, int]]:
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))[::-1] for _, v in kept]

    for _ in range(rounds):
        own = [[v for (_, v), (k, _) in zip(kept, assigned()) if k == cluster] for cluster in range(len(centroids))]
        centroids = [[sum(x) // len(x) for x in zip(*members)] if members else c for members, c in zip(own, centroids)]
    found = assigned()
    inertia = [sum(d for k, d in found if k == cluster) for cluster in range(len(centroids))]
    return [(key, k, d, inertia[k], sum(inertia), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()) for (key, _), (k, d) in zip(kept, found)]


def test_clusters_by_brute_force(spark, monkeypatch):
    monkeypatch.setattr(clustering, "BLOCK", 8)
    random = np.random.default_rng(3)
    middles = random.normal(size=(5, 4))
    rows = [(k, (middles[k % 5] + random.normal(size=4) / 20).tolist()) for k in range(300)]
    rows += [(k, [0.5, -0.25, 0.0, 1.0]) for k in range(300, 450)] + [rows[7], rows[7], (None, rows[8][1]), (None, rows[9][1])]
    odd = [(900, None), (901, []), (902, [1.0, None, 2.0, 3.0]), (903, [1.0, float("nan"), 2.0, 3.0]), (904, [float("-inf"), 1.0, 2.0, 3.0]), (905, [1.0] * 5)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").selectExpr("vec_id", "embedding", "7 AS cluster", "'x' AS vectors")
    found = clustering.clustered(table, clusters=7, rounds=3, length=4)
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, plain_clusters(rows, 7, 3)))
    few = table.where("vec_id IN (1, 2, 900)")
    assert sorted(map(tuple, clustering.clustered(few, clusters=7, length=4).collect())) == sorted(plain_clusters(rows[1:3], 7, 3))
    assert clustering.clustered(table.limit(0), length=4).count() == 0


def test_neighbours_along_the_curve_differ_by_one():
    points = np.array(list(product(range(-8, 8), repeat=3)))
    places = [bytes(place) for place in clustering.curve_places(points, bits=4)]
    along = points[sorted(range(len(points)), key=places.__getitem__)]
    assert len(set(places)) == len(points) and (np.abs(np.diff(along, axis=0)).sum(axis=1) == 1).all()


def test_boxes_leave_out_distant_centroids():
    vectors = np.array([[0, 0], [2, 1]])
    cluster, distance, compared = clustering.nearest(vectors, vectors.min(axis=0), vectors.max(axis=0), np.array([[50, 50], [0, 1], [2, 1], [-90, 0]]))
    assert (cluster.tolist(), distance.tolist(), compared) == ([1, 2], [1, 0], 2)
