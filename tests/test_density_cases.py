"""Hand-worked density cases: every branch of the density rules on 10 km squares.

Each part is a 10,000 m Mercator square at (1100000 + 20000·slot, 6700000);
its equal-area size is 38.860095 km². Names and figures are made up for
the test.
"""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from geodensity.functions.population import density_per_km2, parse_population
from geodensity.plans.density import DENSITY_COLUMNS, population_density
from geodensity.sources.tables import SCHEMAS

SIDE = 10000.0


def square(slot):
    x0, y0 = 1100000.0 + 20000.0 * slot, 6700000.0
    pts = [(x0, y0), (x0 + SIDE, y0), (x0 + SIDE, y0 + SIDE), (x0, y0 + SIDE), (x0, y0)]
    return [[{"x": x, "y": y} for x, y in pts]]


def centre(slot):
    return {"x": 1100000.0 + 20000.0 * slot + SIDE / 2, "y": 6700000.0 + SIDE / 2}


# (osm_id, level, name, tag, number of parts)
BOUNDARIES = [
    (-1, "8", "Solo", "3886", 1),
    (-2, "8", "Node", None, 1),
    (-3, "8", "Both", "1000", 1),
    (-4, "8", "Twins", None, 1),
    (-5, "6", "Isles", "23316", 3),
    (-6, "8", "Split", None, 2),
    (-7, "8", "Echo", None, 2),
    (-8, "8", "Rival", None, 2),
    (-9, "8", "Blank", None, 1),
    (-10, "4", "State", None, 1),
    (-11, "8", None, None, 1),
    (-12, "8", None, "0", 1),
    (-13, "7", "Other", "5000", 1),
    (-14, "8", "Dense", "2000000", 1),
    (-15, "8", "Vague", "ca. 500", 2),
    (-16, "8", "Junk", "ca. 500", 1),
]


def build(spark, boundaries=BOUNDARIES, extra_nodes=()):
    slots, polys = {}, []
    slot = 0
    for osm_id, level, name, tag, n in boundaries:
        slots[osm_id] = []
        for _ in range(n):
            polys.append((osm_id, level, "administrative", tag, name, None, 0, SIDE * SIDE, square(slot)))
            slots[osm_id].append(slot)
            slot += 1
    nodes = []
    nid = 1

    def node(osm_id, part, pop, name="same", place="village", where=None):
        nonlocal nid
        b = next(b for b in boundaries if b[0] == osm_id)
        pt = where or centre(slots[osm_id][part])
        nodes.append((nid, None, None, pop, b[2] if name == "same" else name, place, 0, pt))
        nid += 1

    if any(b[0] == -2 for b in boundaries):
        node(-2, 0, "777")
    if any(b[0] == -3 for b in boundaries):
        node(-3, 0, "5")
        node(-3, 0, "6")
    if any(b[0] == -4 for b in boundaries):
        node(-4, 0, "400")
        node(-4, 0, "800")
    if any(b[0] == -6 for b in boundaries):
        node(-6, 0, "3109")
    if any(b[0] == -7 for b in boundaries):
        node(-7, 0, "500")
        node(-7, 1, "500")
    if any(b[0] == -8 for b in boundaries):
        node(-8, 0, "500")
        node(-8, 1, "900")
    if any(b[0] == -9 for b in boundaries):
        node(-9, 0, "300", place="hamlet")
        node(-9, 0, "300", name="Elsewhere")
        node(-9, 0, "1,200")
        edge = {"x": 1100000.0 + 20000.0 * slots[-9][0], "y": 6700000.0 + 3000.0}
        node(-9, 0, "300", where=edge)
    if any(b[0] == -11 for b in boundaries):
        node(-11, 0, "100", name=None)
    if any(b[0] == -15 for b in boundaries):
        node(-15, 0, "1554")
    for args in extra_nodes:
        node(*args)
    polygons = spark.createDataFrame(polys, SCHEMAS["boundary_polygons"])
    points = spark.createDataFrame(nodes, SCHEMAS["place_points"])
    return polygons, points


EXPECTED = {
    (-1, 1, 3886): (100, None),
    (-2, 1, 777): (20, None),
    (-3, 1, 1000): (26, None),
    (-4, 1, 400): (10, None),
    (-4, 1, 800): (21, None),
    (-5, 1, 23316): (200, None),
    (-5, 2, 23316): (200, None),
    (-5, 3, 23316): (200, None),
    (-6, 1, 3109): (40, None),
    (-6, 2, 3109): (40, None),
    (-7, 1, None): (None, None),
    (-7, 2, None): (None, None),
    (-8, 1, 500): (6, None),
    (-8, 2, 500): (6, None),
    (-8, 1, 900): (12, None),
    (-8, 2, 900): (12, None),
    (-9, 1, None): (None, None),
    (-12, 1, 0): (0, "min"),
    (-14, 1, 2000000): (51467, "max"),
    (-15, 1, 1554): (20, None),
    (-15, 2, 1554): (20, None),
    (-16, 1, None): (None, None),
}


def test_hand_worked_cases(spark):
    polygons, points = build(spark)
    rows = population_density(polygons, points).select(*DENSITY_COLUMNS).collect()
    got = {(r.osm_id, r.part_no, r.population): (r.population_per_km2, r.flags) for r in rows}
    assert len(rows) == 22
    assert got == EXPECTED
    areas = {r.osm_id: r.area_km2 for r in rows}
    assert areas[-1] == pytest.approx(38.860095, abs=1e-6)
    assert areas[-5] == pytest.approx(3 * 38.860095, abs=1e-5)


def test_reference_multiplicity(spark):
    polygons, points = build(spark)
    rows = population_density(polygons, points, keep_duplicates=True).select(*DENSITY_COLUMNS).collect()
    assert len(rows) == 29
    counts = Counter(r.osm_id for r in rows)
    assert counts[-3] == 2 and counts[-5] == 9 and counts[-8] == 4 and counts[-7] == 2


def test_junk_tag_falls_back_to_node(spark):
    polygons, points = build(spark, [(-20, "8", "Mixed", "ca. 500", 1)], extra_nodes=[(-20, 0, "777")])
    rows = population_density(polygons, points).collect()
    assert [(r.population, r.population_per_km2, r.source) for r in rows] == [(777, 20, "node")]


def test_single_boundary_is_flagged_min(spark):
    polygons, points = build(spark, [(-1, "8", "Solo", "3886", 1)])
    rows = population_density(polygons, points).collect()
    assert [r.flags for r in rows] == ["min"]


ACCEPTED = ["0", "007", "42", "9223372036854775807"]
# Texts that look like figures but must be rejected (made up for the test).
REJECTED = [None, "", "-5", "+500", "1.5", "1 200", " 800", "800 ", "2500\n", "1,200", "٣٤٥", "１２３", "9223372036854775808"]


def test_parse_population(spark):
    df = spark.createDataFrame([(t,) for t in ACCEPTED + REJECTED], "t string")
    got = {r.t: r.v for r in df.select("t", parse_population(F.col("t")).alias("v")).collect()}
    assert got["0"] == 0 and got["007"] == 7 and got["42"] == 42
    assert got["9223372036854775807"] == 9223372036854775807
    assert all(got[t] is None for t in REJECTED)


def test_density_rounds_half_to_even(spark):
    df = spark.createDataFrame([(5, 2.0), (7, 2.0), (1, 0.0)], "p long, a double")
    got = [r.d for r in df.select(density_per_km2(F.col("p"), F.col("a")).alias("d")).collect()]
    assert got == [2, 4, None]


BREAKS = [10, 20, 40, 80, 160, 320, 640, 1200, 2400, 4800, 9600, 19200, 38400]
