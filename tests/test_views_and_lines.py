"""Invalid views, imported lines, border selection and places of several parts, worked out by hand on made-up rows."""

import datetime as dt
import math

import pytest

from geodensity import jobs
from geodensity.functions.projection import MERCATOR_R, mercator_xy
from geodensity.operators.boundaries import country_border
from geodensity.operators.osm import build_lines, mercator_round_trip
from geodensity.plans.density import density_table
from geodensity.sources.sinks import current_table
from geodensity.sources.tables import SCHEMAS

from test_regions import box

WHEN = dt.datetime(2026, 11, 1)


def area(osm_id, ring, population=None, name="Twin", level="8"):
    return (osm_id, level, "administrative", population, name, None, 0, 1.0, [ring])


def place(osm_id, x, y, population, name="Twin"):
    return (osm_id, None, None, population, name, "town", 0, (x, y))


def test_invalid_views_are_reported(spark, tmp_path):
    views = [(1, 10.0, 50.0, 5, 100, 100, 1), (2, 10.0, 50.0, None, 100, 100, 1), (3, 10.0, 50.0, 5, 0, 100, 1), (4, 10.0, 88.5, 5, 100, 100, 1)]
    spark.createDataFrame(views, SCHEMAS["viewports"]).write.parquet(f"{tmp_path}/viewports.parquet")
    assert [r["view_id"] for r in jobs.viewport_bounds_job(spark, str(tmp_path)).collect()] == [1]
    reasons = {r["view_id"]: r["problem"] for r in current_table(spark, "invalid_viewports").collect()}
    assert set(reasons) == {2, 3, 4} and "zoom" in reasons[2] and "width" in reasons[3] and "latitude" in reasons[4]


def test_lines_and_round_trip(spark):
    nodes = [(i, 1, WHEN, 1, lon, 0.0, {}) for i, lon in enumerate((0.0, 1.0, 3.0))]
    ways = [(1, 1, WHEN, 1, [0, 2, 1, 99], {"name": "Road"}), (2, 1, WHEN, 1, [0, 1], {"highway": "x"}), (3, 1, WHEN, 1, [0, 1, 2, 0], {"place": "town"}), (4, 1, WHEN, 1, [0, 99], {"name": "Short"})]
    lines = build_lines(spark.createDataFrame(ways, SCHEMAS["osm_ways"]), spark.createDataFrame(nodes, SCHEMAS["osm_nodes"])).collect()
    degree = math.radians(1) * MERCATOR_R
    assert [(r["osm_id"], r["name"], r["n_points"]) for r in lines] == [(1, "Road", 3)]
    assert lines[0]["length_m"] == pytest.approx(5 * degree) and [p["x"] for p in lines[0]["line"]] == pytest.approx([0, 3 * degree, degree])
    more = [(9, 1, WHEN, 1, 8.5, 47.25, {}), (10, 1, WHEN, 1, 0.0, 90.0, {})]
    back = {r["id"]: r for r in mercator_round_trip(spark.createDataFrame(more, SCHEMAS["osm_nodes"])).collect()}
    assert (back[9]["x"], back[9]["y"]) == pytest.approx(mercator_xy(8.5, 47.25)) and (back[9]["lon_back"], back[9]["lat_back"]) == pytest.approx((8.5, 47.25))
    assert back[10]["y"] is None


def test_border_needs_exact_level_and_name(spark):
    rows = [area(-1, box(5, 0, 1, 1), name="Land", level="2"), area(-1, box(0, 0, 2, 1), name="Land", level="2"), area(-2, box(0, 0, 1, 1), name="land", level="2"), area(-3, box(0, 0, 1, 1), name="Land", level="4")]
    border = country_border(spark.createDataFrame(rows, SCHEMAS["boundary_polygons"]), "Land").orderBy("part_no").collect()
    assert [(r["osm_id"], r["part_no"], r["xmin"], r["area_m2"]) for r in border] == [(-1, 1, 0.0, 2.0), (-1, 2, 5.0, 1.0)]


def test_parts_without_own_figure_take_texts_found_once(spark):
    x, y = 1e6, 6.5e6
    rows = [area(-1, box(x + 5000 * i, y, 4000, 4000)) for i in range(3)] + [area(-2, box(x, y + 9000, 4000, 4000), "70"), area(-2, box(x + 9000, y + 9000, 4000, 4000))]
    inside = [(x + 5000 * i + 100, y + 100) for i in range(3)]
    # '100' is found twice; '0100' and '300' once. The second boundary has one part with its own figure and one without.
    places = [place(1, *inside[0], "100"), place(2, *inside[1], "100"), place(3, *inside[1], "0100"), place(4, *inside[2], "300"), place(5, x + 9100, y + 9100, "90"), place(6, *inside[0], "5", "Other")]
    table = density_table(spark.createDataFrame(rows, SCHEMAS["boundary_polygons"]), spark.createDataFrame(places, SCHEMAS["place_points"]))
    got = sorted((r["osm_id"], r["part_no"], r["population"], r["source"]) for r in table.collect())
    assert got == [(-2, 1, 70, "tag"), (-2, 2, 90, "node")] + [(-1, part, figure, "node") for part in (1, 2, 3) for figure in (100, 300)]
