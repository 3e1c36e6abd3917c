"""Regions against a plain inside test at many points, and against closed-form areas."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from geodensity.functions.projection import MERCATOR_HALF_WORLD
from geodensity.operators.boundaries import country_border
from geodensity.operators.regions import piece_area, region_pieces, tile_spans

POLYGON = "array<array<struct<x:double,y:double>>>"


def star(rng, x, y, size, n):
    angles = sorted(rng.uniform(0, 2 * math.pi) for _ in range(n))
    ring = [(x + rng.uniform(0.2, 1) * size * math.cos(a), y + rng.uniform(0.2, 1) * size * math.sin(a)) for a in angles]
    return [*ring, ring[0]]


def box(x, y, w, h):
    x, y = float(x), float(y)
    return [(x, y), (x + w, y), (x + w, y + h), (x, y + h), (x, y)]


def crossings(ring, px, py):
    return sum((ay > py) != (by > py) and px < ax + (py - ay) * (bx - ax) / (by - ay) for (ax, ay), (bx, by) in zip(ring, ring[1:]))


def in_any(parts, px, py):
    return any(sum(crossings(r, px, py) for r in rings) % 2 for rings in parts)


def made_up_parts():
    """Stars that overlap, with holes; boxes that share edges, one of them on the grid's own scale; a flat part."""
    rng = random.Random(3)
    stars = [[star(rng, rng.uniform(-4e4, 4e4), rng.uniform(-4e4, 4e4), 3e4, 9)] for _ in range(6)]
    holes = [[box(5e4, -5e4, 4e4, 4e4), box(6e4, -4e4, 1e4, 2e4)], [box(1234.56789, 6e4, 16384.0, 16384.0)], [box(1234.56789 + 16384.0, 6e4, 9e3, 16384.0)]]
    large = [[star(rng, -1.5e5, 0, 9e4, 40)], [box(-1.2e5, -2e4, 5e4, 5e4)], [[(0.0, 0.0), (5.0, 5.0), (0.0, 0.0)]]]
    return stars + holes + large


def table(spark, groups):
    rows = [(name, rings) for name, parts in groups.items() for rings in parts]
    return spark.createDataFrame(rows, f"name string, way {POLYGON}")


@pytest.mark.parametrize("cell_m", [9000.0, 50000.0])
def test_pieces_tile_the_frame_and_match_the_inside_test(spark, cell_m):
    groups = {"all": made_up_parts(), None: [[box(-1e5, -1e5, 3e4, 3e4)]]}
    frame = (-3e5, -2e5, 2e5, 1.5e5)
    pieces = region_pieces(table(spark, groups), F.col("name"), frame, cell_m).collect()
    rng = random.Random(4)
    for name, parts in groups.items():
        own = [p for p in pieces if p["group_key"] == name]
        area = sum((p["y1"] - p["y0"]) * (p["right0"] - p["left0"] + p["right1"] - p["left1"]) / 2 for p in own)
        assert area == pytest.approx(5e5 * 3.5e5, rel=1e-12)
        for _ in range(700):
            x, y = rng.uniform(-3e5, 2e5), rng.uniform(-2e5, 1.5e5)
            found = []
            for p in own:
                if p["y0"] < y < p["y1"]:
                    t = (y - p["y0"]) / (p["y1"] - p["y0"])
                    if p["left0"] + t * (p["left1"] - p["left0"]) < x < p["right0"] + t * (p["right1"] - p["right0"]):
                        found.append(p["inside"])
            assert found == [in_any(parts, x, y)]


def test_union_without_frame_has_only_the_inside(spark):
    squares = {"a": [[box(0, 0, 10, 10)], [box(5, 5, 10, 10)]], "b": [[box(0, 0, 10, 10)], [box(10, 0, 10, 10)]], "c": [[box(0, 0, 10, 10), box(2, 2, 3, 3)]]}
    pieces = region_pieces(table(spark, squares), F.col("name"), cell_m=3.0)
    areas = {r["group_key"]: r["area"] for r in pieces.groupBy("group_key").agg(F.sum(piece_area()).alias("area")).collect()}
    assert areas == pytest.approx({"a": 175.0, "b": 200.0, "c": 91.0})


def test_tile_pixels_match_the_inside_test(spark):
    parts, z = made_up_parts(), 9
    pieces = region_pieces(table(spark, {"all": parts}), F.col("name"))
    painted = {(r["x"] * 256 + px, r["y"] * 256 + r["py"]) for r in tile_spans(pieces, z).collect() for px in range(r["px_lo"], r["px_hi"] + 1)}
    res = 2 * MERCATOR_HALF_WORLD / 2**z / 256
    middle, rng = 128 * 2**z, random.Random(5)
    for px, py in {(middle + rng.randint(-900, 500), middle + rng.randint(-400, 400)) for _ in range(6000)}:
        assert ((px, py) in painted) == in_any(parts, (px + 0.5) * res - MERCATOR_HALF_WORLD, MERCATOR_HALF_WORLD - (py + 0.5) * res)
