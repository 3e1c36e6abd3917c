"""Reasons for unknown densities, on boundaries and places made up for the test."""

from geodensity.plans.explain import explain_unknown_density
from geodensity.sources.tables import SCHEMAS


def square(x, y, side, hole=None):
    ring = [(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)]
    return [ring] + ([hole] if hole else [])


def test_each_cause(spark):
    def area(osm_id, name, way, population=None):
        return (osm_id, "8", "administrative", population, name, None, 0, 1e6, way)

    def place(osm_id, name, x, y, kind="town", population=None):
        return (osm_id, None, None, population, name, kind, 0, (float(x), float(y)))

    hole = [(10400.0, 400.0), (10600.0, 400.0), (10600.0, 600.0), (10400.0, 600.0), (10400.0, 400.0)]
    areas = [
        area(-1, "Empty", square(0.0, 0.0, 1000.0), "ca. 500"),
        area(-2, "Holed", square(10000.0, 0.0, 1000.0, hole)),
        area(-3, "Farms", square(20000.0, 0.0, 1000.0)),
        area(-4, "Other", square(30000.0, 0.0, 1000.0)),
        area(-5, "Textual", square(40000.0, 0.0, 1000.0), "x"),
        area(-5, "Textual", square(42000.0, 0.0, 1000.0), "a"),
        area(-6, "Twice", square(50000.0, 0.0, 1000.0)),
        area(-6, "Twice", square(52000.0, 0.0, 1000.0)),
        area(-7, "Known", square(60000.0, 0.0, 1000.0), "12"),
    ]
    points = [
        place(1, "Empty", 0, 500, population="5"),
        place(2, "Holed", 10500, 500, population="5"),
        place(3, "Farms", 20500, 500, "hamlet", "5"),
        place(4, None, 30500, 500, population="5"),
        place(5, "other", 30600, 500, population="5"),
        place(6, "Textual", 42500, 500, population="many"),
        place(7, "Twice", 50500, 500, population="5"),
        place(8, "Twice", 52500, 500, population="5"),
    ]
    polygons = spark.createDataFrame(areas, SCHEMAS["boundary_polygons"])
    nodes = spark.createDataFrame(points, SCHEMAS["place_points"])
    density = spark.createDataFrame([(a[0], 1, a[4], "tag" if a[0] == -7 else "none") for a in areas], "osm_id long, part_no int, name string, source string")
    got = {r["osm_id"]: tuple(r)[1:] for r in explain_unknown_density(polygons, nodes, density).collect()}
    assert got == {
        -1: ("Empty", ["ca. 500"], 0, 0, 0, 0, "no_point"),
        -2: ("Holed", [], 0, 0, 0, 0, "no_point"),
        -3: ("Farms", [], 1, 0, 0, 0, "no_settlement"),
        -4: ("Other", [], 2, 2, 0, 0, "no_same_name"),
        -5: ("Textual", ["a", "x"], 1, 1, 1, 0, "no_figure"),
        -6: ("Twice", [], 2, 2, 2, 2, "not_unique"),
    }
