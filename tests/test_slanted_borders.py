"""Polygons that share slanted borders lie within each other."""

import math
import random

from pyspark.sql import functions as F

from geodensity.operators.overlay import within


def test_shared_slanted_edges_count_as_inside(spark):
    rng, rows = random.Random(11), []
    for i in range(300):
        x, y, n = rng.uniform(5e5, 1.6e6), rng.uniform(5e6, 7e6), rng.randint(5, 12)
        angles = sorted(rng.uniform(0, 2 * math.pi) for _ in range(n))
        ring = [(x + rng.uniform(2e3, 9e4) * math.cos(a), y + rng.uniform(2e3, 9e4) * math.sin(a)) for a in angles]
        (ax, ay), (bx, by) = ring[0], ring[1]
        split = [ring[0], ((ax + bx) / 2, (ay + by) / 2), *ring[1:]]
        far = [(px + 5e4, py) for px, py in ring]
        rows.append((i, [[*ring, ring[0]]], [[*split, split[0]]], [[*far, far[0]]]))
    polygon = "array<array<struct<x:double,y:double>>>"
    df = spark.createDataFrame(rows, f"i int, ring {polygon}, split {polygon}, far {polygon}")
    ring, split, far = F.col("ring"), F.col("split"), F.col("far")
    got = df.select(within(ring, ring).alias("a"), within(ring, split).alias("b"), within(split, ring).alias("c"), within(far, ring).alias("d")).collect()
    assert all(r["a"] and r["b"] and r["c"] for r in got)
    assert not any(r["d"] for r in got)
