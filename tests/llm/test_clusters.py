"""Clusters against a plain k-means in whole numbers, ties and unusable vectors among the rows."""

import hashlib
import math

import numpy as np

from jobmart.llm.centroids import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows, clusters, rounds, scale):
    drawn = sorted(rows, key=lambda row: (row[0] is None, hashlib.sha256(f"3:{row[0]}".encode()).hexdigest(), row[1].tolist()))
    points, centres = np.array([p for _, p in rows]), np.array([p for _, p in drawn[:clusters]])
    for number in range(rounds + 1):
        distances = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        if number < rounds:
            centres = np.array([points[nearest == c].sum(axis=0) // (nearest == c).sum() if (nearest == c).any() else centres[c] for c in range(len(centres))])
    own = distances.min(axis=1)
    names = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centres]
    return [(i, int(c), int(d), int(own[nearest == c].sum()), int(own.sum()), names[c]) for (i, _), c, d in zip(rows, nearest, own)]


def check(spark, rows, clusters, width, scale=8):
    good = [(i, np.floor(scale * np.array(v, np.float32).astype(float)).astype(np.int64)) for i, v in rows if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    table = spark.createDataFrame([(i, v, "extra") for i, v in rows], SCHEMA).repartition(5)
    got = cluster_vectors(table, clusters, 6, width, scale).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, plain_clusters(good, clusters, 6, scale)))


def test_equal_to_plain_clustering(spark):
    rng = np.random.default_rng(5)
    rows = [(i, (rng.integers(-3, 4, 4) + rng.normal(size=4) * 0.3).tolist()) for i in range(300)]
    odd = [(900, None), (901, [1.0] * 3), (902, [math.nan] * 4), (903, [1.0, None, 1.0, 1.0]), (904, [math.inf] * 4), (905, [0.0] * 4), (None, [1.0] * 4)]
    check(spark, rows + odd + rows[:40], 7, 4)


def test_ties_and_equal_centres(spark):
    rows = [(i, [float(i % 3), 0.0]) for i in range(60)]
    check(spark, rows, 8, 2)
    check(spark, rows[:2], 5, 2)


def test_one_cluster_and_no_rows(spark):
    check(spark, [(1, [1.0, 2.0]), (2, [3.0, 5.0])], 1, 2)
    assert cluster_vectors(spark.createDataFrame([(1, None, "")], SCHEMA)).count() == 0
