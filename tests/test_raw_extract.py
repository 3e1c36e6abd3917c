"""Raw elements: current versions, ring stitching and area assembly on a hand-made extract.

Element ids, tags and coordinates are made up for the test.
"""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from geodensity.functions.projection import mercator_xy
from geodensity.operators import osm as O
from geodensity.operators.rings import build_polygons, relation_rings, stitch_rings
from geodensity.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 1, 1)


def test_stitch_rings():
    assert stitch_rings([[1, 2, 3], [3, 4, 1]]) == [[1, 2, 3, 4, 1]]
    assert stitch_rings([[1, 2, 3], [1, 4, 3]]) == [[1, 2, 3, 4, 1]]
    assert stitch_rings([[7, 8, 9, 7]]) == [[7, 8, 9, 7]]
    assert stitch_rings([[1, 2, 3], [3, 4]]) is None
    assert stitch_rings([[1, 2, 1], [5], []]) == []


def test_touching_rings_stay_apart():
    both = {frozenset([1, 2, 3]), frozenset([3, 4, 5])}
    for ways in (
        [[1, 2, 3, 4, 5, 3, 1]],
        [[1, 2, 3], [3, 4, 5], [3, 5], [1, 3]],
        [[2, 3, 4], [4, 5], [5, 3, 1], [1, 2]],
    ):
        rings = stitch_rings(ways)
        assert all(r[0] == r[-1] and len(r) == 4 for r in rings)
        assert {frozenset(r) for r in rings} == both


def extract(spark):
    outer = {1: (0.0, 0.0), 2: (0.1, 0.0), 3: (0.1, 0.1), 4: (0.0, 0.1)}
    inner = {5: (0.04, 0.04), 6: (0.06, 0.04), 7: (0.06, 0.06), 8: (0.04, 0.06)}
    nodes = [(i, 1, T0, 1, lon, lat, {}) for i, (lon, lat) in {**outer, **inner}.items()]
    nodes.append((1, 2, T0, 1, 0.0, 0.0, {}))
    nodes.append((99, 1, T0, None, 0.05, 0.05, {"place": "village", "name": "Mid"}))
    ways = [
        (10, 1, T0, 1, [1, 2, 3], {}),
        (11, 1, T0, 1, [1, 4, 3], {}),
        (12, 1, T0, 1, [5, 6, 7, 8, 5], {}),
        (13, 1, T0, 1, [1, 2], {}),
    ]
    members = [
        {"type": "way", "ref": 10, "role": "outer"},
        {"type": "way", "ref": 11, "role": ""},
        {"type": "way", "ref": 12, "role": "inner"},
    ]
    rels = [
        (500, 1, T0, 1, members, {"type": "boundary", "boundary": "administrative", "admin_level": "8", "name": "Ring"}),
        (501, 1, T0, 1, [{"type": "way", "ref": 13, "role": "outer"}], {"type": "boundary", "name": "Open"}),
    ]
    return (
        spark.createDataFrame(nodes, SCHEMAS["osm_nodes"]),
        spark.createDataFrame(ways, SCHEMAS["osm_ways"]),
        spark.createDataFrame(rels, SCHEMAS["osm_relations"]),
    )


def shoelace(pts):
    return abs(sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(pts, pts[1:] + pts[:1]))) / 2


def test_build_polygons(spark):
    nodes, ways, rels = extract(spark)
    rows = build_polygons(nodes, ways, rels).collect()
    assert [(r.osm_id, r.part_no, r.n_rings, r.n_vertices, r.name) for r in rows] == [(-500, 1, 2, 10, "Ring")]
    outer = [mercator_xy(*p) for p in [(0, 0), (0.1, 0), (0.1, 0.1), (0, 0.1)]]
    inner = [mercator_xy(*p) for p in [(0.04, 0.04), (0.06, 0.04), (0.06, 0.06), (0.04, 0.06)]]
    assert rows[0].area_m2 == pytest.approx(shoelace(outer) - shoelace(inner), rel=1e-9)


def test_current_versions_and_checks(spark):
    nodes, ways, rels = extract(spark)
    assert O.current_versions(nodes).filter("id = 1").first().version == 2
    report = {r.relation_id: (r.n_member_ways, r.n_absent_ways, r.n_open_ends) for r in O.unclosed_rings(ways, rels).collect()}
    assert report == {501: (1, 0, 2)}
    points = O.build_points(nodes).collect()
    assert [(p.osm_id, p.name, p.place) for p in points] == [(99, "Mid", "village")]


def test_ring_components_against_union_find(spark):
    ways = [(1, [1, 2]), (2, [2, 3]), (3, [3, 1]), (4, [10, 11]), (5, [11, 12]), (6, [20, 21]), (7, [])]
    df = spark.createDataFrame([(i, 1, T0, 1, r, {}) for i, r in ways], SCHEMAS["osm_ways"])
    got = {r.way_id: (r.component_id, r.n_ways) for r in O.ring_components(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 2), 5: (4, 2), 6: (6, 1), 7: (7, 1)}


def test_small_relations_are_stitched_in_several_tasks(spark):
    ways = spark.range(1, 41).select("id", F.expr("array(3 * id, 3 * id + 1, 3 * id + 2, 3 * id)").alias("refs"))
    members = F.expr("array(named_struct('type', 'way', 'ref', id, 'role', 'outer'))").alias("members")
    rings = relation_rings(ways, spark.range(1, 41).select("id", members)).withColumn("task", F.spark_partition_id()).collect()
    assert {(r.area_id, r.ring_id, r.refs[0], len(r.refs)) for r in rings} == {(-i, 0, 3 * i, 4) for i in range(1, 41)}
    assert len({r.task for r in rings}) > 1


def test_references_are_compared_as_bare_numbers(spark):
    T = SCHEMAS
    nodes = spark.createDataFrame([(i, 1, T0, 1, 0.0, 0.0, {}) for i in range(1, 40)], T["osm_nodes"])
    ways = spark.createDataFrame([(i, 1, T0, 1, [i, i + 1, 99, 99], {}) for i in range(1, 40)], T["osm_ways"])
    relations = spark.createDataFrame([(7, 1, T0, 1, [{"type": "way", "ref": 40, "role": ""}, {"type": "node", "ref": 1, "role": ""}], {})], T["osm_relations"])
    found = O.missing_references(nodes, ways, relations)
    want = {("way", i, "node", 3 if i == 39 else 2) for i in range(1, 40)} | {("relation", 7, "way", 1)}
    assert {tuple(r) for r in found.collect()} == want
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("way AS kind") < plan.index("Join LeftAnti")
