"""Geometry expressions: golden numbers, and differential checks against JTS.

JTS ships inside Spark's JVM; it is used here only as an independent
reference for areas, containment and covering.
"""

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from geodensity.functions import geometry as G
from geodensity.functions import projection as P
from geodensity.operators.overlay import within

POLY = "array<array<struct<x:double,y:double>>>"


def ring(pts):
    pts = list(pts)
    if pts[0] != pts[-1]:
        pts.append(pts[0])
    return [{"x": float(x), "y": float(y)} for x, y in pts]


def test_projection_golden_numbers():
    assert P.laea_from_mercator(*P.mercator_xy(10, 52)) == pytest.approx((4321000, 3210000), abs=1e-6)
    assert P.laea_from_mercator(*P.mercator_xy(5, 50)) == pytest.approx((3962799.45, 2999718.85), abs=0.01)
    assert P.mercator_xy(10.5, 51.3) == pytest.approx((1168854.653, 6674532.798), abs=1e-3)
    assert P.mercator_xy(0, 80)[1] == pytest.approx(15538711.096, abs=1e-3)
    lon, lat = P.mercator_lonlat(*P.mercator_xy(-7.25, 41.5))
    assert (lon, lat) == pytest.approx((-7.25, 41.5), abs=1e-12)


def test_square_area_and_direction(spark):
    x0, y0 = 1100000.0, 6700000.0
    sq = [(x0, y0), (x0 + 1e4, y0), (x0 + 1e4, y0 + 1e4), (x0, y0 + 1e4)]
    shapes = [[ring(sq)], [ring(list(reversed(sq)))], [ring(sq[2:] + sq[:2])]]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(shapes)], f"i int, way {POLY}")
    got = [r.a for r in df.select(G.equal_area_km2(F.col("way")).alias("a")).collect()]
    assert got == pytest.approx([38.860095] * 3, abs=1e-6)


def test_contains_and_interior_point(spark):
    holed = [ring([(0, 0), (10, 0), (10, 10), (0, 10)]), ring([(4, 4), (6, 4), (6, 6), (4, 6)])]
    u = [ring([(0, 0), (6, 0), (6, 6), (4, 6), (4, 2), (2, 2), (2, 6), (0, 6)])]
    df = spark.createDataFrame([(holed, u)], f"h {POLY}, u {POLY}")

    def pt(x, y):
        return F.struct(F.lit(float(x)).alias("x"), F.lit(float(y)).alias("y"))

    r = df.select(
        G.contains_point(F.col("h"), pt(1, 1)).alias("a"),
        G.contains_point(F.col("h"), pt(5, 5)).alias("b"),
        G.contains_point(F.col("h"), pt(0, 5)).alias("c"),
        G.contains_point(F.col("h"), pt(4, 5)).alias("d"),
        G.contains_point(F.col("h"), pt(10, 10)).alias("e"),
        G.interior_point(F.col("u")).alias("ip"),
    ).first()
    assert (r.a, r.b, r.c, r.d, r.e) == (True, False, False, False, False)
    assert (r.ip.x, r.ip.y) == (1.0, 4.0)


def test_within_shared_edges(spark):
    border = [ring([(0, 0), (10, 0), (10, 10), (0, 10)]), ring([(4, 4), (6, 4), (6, 6), (4, 6)])]
    cases = [
        ([ring([(0, 0), (2, 0), (2, 2), (0, 2)])], True),
        ([ring([(3, 3), (7, 3), (7, 7), (3, 7)])], False),
        ([ring([(8, 8), (12, 8), (12, 9), (8, 9)])], False),
        ([ring([(0, 0), (10, 0), (10, 4), (0, 4)])], True),
    ]
    df = spark.createDataFrame([(c, border, e) for c, e in cases], f"c {POLY}, b {POLY}, e boolean")
    for r in df.select(within(F.col("c"), F.col("b")).alias("w"), "e").collect():
        assert r.w == r.e


# --- differential checks against JTS ------------------------------------------


def star(rnd, n, cx, cy, r0):
    angles = sorted(rnd.uniform(0, 2 * math.pi) for _ in range(n))
    return [(cx + r0 * rnd.uniform(0.3, 1.0) * math.cos(a), cy + r0 * rnd.uniform(0.3, 1.0) * math.sin(a)) for a in angles]


def jts_polygon(jvm, way):
    text = "POLYGON(" + ", ".join("(" + ", ".join(f"{p['x']!r} {p['y']!r}" for p in r) + ")" for r in way) + ")"
    poly = jvm.org.locationtech.jts.io.WKTReader().read(text)
    return poly, jvm.org.locationtech.jts.geom.GeometryFactory()


@settings(max_examples=12, deadline=None)
@given(seed=st.integers(0, 10**6), n=st.integers(3, 14), with_hole=st.booleans())
def test_against_jts(spark, seed, n, with_hole):
    rnd = random.Random(seed)
    way = [ring(star(rnd, n, 0, 0, 100))]
    if with_hole:
        way.append(ring([(-5, -5), (5, -5), (5, 5), (-5, 5)]))
    poly, gf = jts_polygon(spark._jvm, way)
    if not poly.isValid():
        return
    pts = [(rnd.uniform(-110, 110), rnd.uniform(-110, 110)) for _ in range(30)]
    df = spark.createDataFrame([(way, float(x), float(y)) for x, y in pts], f"way {POLY}, x double, y double")
    p = F.struct(F.col("x").alias("x"), F.col("y").alias("y"))
    rows = df.select(
        "x", "y", G.polygon_area(F.col("way")).alias("a"), G.contains_point(F.col("way"), p).alias("c"),
        G.interior_point(F.col("way")).alias("ip"),
    ).collect()
    assert rows[0].a == pytest.approx(poly.getArea(), rel=1e-9)
    jvm = spark._jvm
    for r in rows:
        jp = gf.createPoint(jvm.org.locationtech.jts.geom.Coordinate(r.x, r.y))
        assert r.c == poly.contains(jp)
    ip = rows[0].ip
    assert poly.contains(gf.createPoint(jvm.org.locationtech.jts.geom.Coordinate(ip.x, ip.y)))
