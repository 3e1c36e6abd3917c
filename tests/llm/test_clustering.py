"""Clusters against plain loops over all pairs of vector and centroid."""

import numpy as np
from pyspark.sql import functions as F

from geodensity.llm.clustering import assign, first_centroids, refine_centroids


def brute_force(vectors, centroids, rounds):
    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        homes = [near(v)[1] for v in vectors]
        for i in range(len(centroids)):
            own = [v for v, home in zip(vectors, homes) if home == i]
            if own:
                centroids[i] = [sum(column) // len(own) for column in zip(*own)]
    return centroids, [near(v) for v in vectors]


def test_clusters(spark):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-9, 9, size=(300, 5)).tolist() + [[1, 1, 1, 1, 1]] * 150 + [[-(1 << 27)] * 5, [1 << 27] * 5]
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "vec_id int, vector array<bigint>, cluster string").repartition(4)
    # Two equal centroids: the second stays empty and keeps its place.
    start = vectors[:3] + [vectors[0]]
    centroids = refine_centroids(table, np.array(start), 4)
    want_centroids, want = brute_force(vectors, [list(c) for c in start], 4)
    assert centroids.tolist() == want_centroids
    rows = sorted(assign(table, centroids).select("vec_id", "distance", "cluster").collect())
    assert [(r["distance"], r["cluster"]) for r in rows] == want


def test_first_centroids(spark):
    table = spark.createDataFrame([(3, [1, 2]), (1, [5, 6]), (1, [3, 4])], "vec_id int, vector array<bigint>")
    assert first_centroids(table, 2, F.col("vec_id")).tolist() == [[3, 4], [5, 6]]
    assert len(first_centroids(table.filter("false"), 2, F.col("vec_id"))) == 0
