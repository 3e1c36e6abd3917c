"""Grid overlaps against clipping each polygon to each cell, and totals against the boundaries'."""

import random

import pytest
from helpers import sf_dir
from pyspark.sql import functions as F

from geodensity import jobs
from geodensity.functions.projection import laea_from_mercator
from geodensity.operators.grid import cell_overlaps
from geodensity.sources.tables import Extract

from test_regions import POLYGON, box, star


def clipped(ring, inside, cut):
    out = []
    for a, b in zip(ring, ring[1:] + ring[:1]):
        if inside(a):
            out.append(a)
        if inside(a) != inside(b):
            out.append(cut(a, b))
    return out


def overlap(ring, x0, y0, x1, y1):
    """Area of a ring inside a box, by clipping it to one side after the other."""
    for axis, limit, sign in ((0, x0, 1), (0, x1, -1), (1, y0, 1), (1, y1, -1)):
        def cut(a, b, axis=axis, limit=limit):
            t = (limit - a[axis]) / (b[axis] - a[axis])
            return tuple(a[i] + t * (b[i] - a[i]) for i in (0, 1))

        ring = clipped(ring, lambda p, axis=axis, limit=limit, sign=sign: sign * p[axis] >= sign * limit, cut)
    return abs(sum((ax - x0) * (by - y0) - (bx - x0) * (ay - y0) for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1]))) / 2


def test_overlaps_match_clipping(spark):
    rng = random.Random(9)
    x, y = 1.1e6, 6.6e6
    parts = [(1, [star(rng, x, y, 9e3, 8)]), (1, [box(x - 2e4, y, 5e3, 7e3)[::-1], box(x - 1.9e4, y + 1e3, 2e3, 2e3)]), (2, [box(x, y, 3e3, 400.0)]), (3, [[(x, y), (x + 5, y), (x, y)]])]
    got = {(r["osm_id"], r["x"], r["y"]): r["overlap_m2"] for r in cell_overlaps(spark.createDataFrame(parts, f"osm_id int, way {POLYGON}"), cell_m=1000.0).collect()}
    want = {}
    for osm_id, rings in parts:
        for n, ring in enumerate(rings):
            flat = [laea_from_mercator(*p) for p in ring[:-1]]
            xs, ys = [int(p[0] // 1000) for p in flat], [int(p[1] // 1000) for p in flat]
            for cx in range(min(xs), max(xs) + 1):
                for cy in range(min(ys), max(ys) + 1):
                    area = overlap(flat, cx * 1000, cy * 1000, cx * 1000 + 1000, cy * 1000 + 1000)
                    want[osm_id, cx, cy] = want.get((osm_id, cx, cy), 0) + (area if n == 0 else -area)
    assert got == pytest.approx({k: v for k, v in want.items() if v > 1e-3}, abs=1e-3)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_grid_keeps_totals(spark, folder):
    root = sf_dir(folder)
    grid = jobs.population_grid(spark, root).agg(F.sum("covered_km2"), F.sum("population")).first()
    municipal = {r[0] for r in Extract(spark, root).boundary_polygons.filter("boundary = 'administrative' and admin_level = '8'").select("osm_id").collect()}
    figures, areas = {}, {}
    for r in jobs.population_density(spark, root).collect():
        if r["osm_id"] in municipal and r["area_km2"] > 0 and r["population"] is not None:
            figures.setdefault(r["osm_id"], set()).add(r["population"])
            areas[r["osm_id"]] = r["area_km2"]
    single = [i for i, found in figures.items() if len(found) == 1]
    assert single and tuple(grid) == pytest.approx((sum(areas[i] for i in single), sum(min(figures[i]) for i in single)), rel=1e-9)
