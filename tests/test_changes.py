"""Merging the change feed, and its effect on the density table, worked out by hand on made-up elements."""

import datetime as dt
import math

from geodensity import jobs
from geodensity.functions.projection import MERCATOR_R
from geodensity.sources.sinks import current_table
from geodensity.sources.tables import SCHEMAS, Extract
from geodensity.streaming.changes import element_tables, merged_elements

WHEN = dt.datetime(2026, 11, 1)


def boundary(number, lon, population, name="A"):
    """Nodes, closed way and relation of a square boundary of a hundredth of a degree."""
    first = number * 10
    corners = [(lon, 50.0), (lon + 0.01, 50.0), (lon + 0.01, 50.01), (lon, 50.01)]
    nodes = [(first + i, 1, WHEN, 1, x, y, {}) for i, (x, y) in enumerate(corners)]
    way = (first, 1, WHEN, 1, [first, first + 1, first + 2, first + 3, first], {})
    tags = {"type": "boundary", "boundary": "administrative", "admin_level": "8", "name": name} | ({"population": population} if population else {})
    return nodes, way, (number, 1, WHEN, 1, [("way", first, "outer")], tags)


def change(seq, action, kind, id_, version, lon=None, lat=None, refs=None, members=None, tags=None):
    return (seq, WHEN, action, kind, id_, version, 1, lon, lat, refs, members, tags)


def store(spark, folder, parts, changes):
    nodes = [n for p in parts for n in p[0]]
    tables = {"osm_nodes": nodes + nodes[:2], "osm_ways": [p[1] for p in parts], "osm_relations": [p[2] for p in parts], "element_changes": changes}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")


def test_density_changes(spark, tmp_path):
    parts = [boundary(1, 10.0, "100"), boundary(2, 10.1, "200"), boundary(3, 10.2, None, "C"), boundary(4, 10.3, "400"), boundary(5, 10.4, "500")]
    tags = parts[1][2][5] | {"population": "260"}
    new = boundary(6, 10.5, "60", "New")
    changes = [
        change(9, "modify", "relation", 2, 3, members=parts[1][2][4], tags=tags),
        change(10, "modify", "relation", 2, 2, members=[], tags={}),  # late and older: no effect
        change(1, "delete", "relation", 4, 2),
        change(2, "delete", "way", 50, 2),  # the fifth boundary no longer closes
        change(3, "modify", "node", 12, 2, 10.02, 50.02, tags=None),  # the first grows, its figure stays
        *[change(4, "create", "node", n[0], 1, n[4], n[5]) for n in new[0]],
        change(5, "create", "way", 60, 1, refs=new[1][4]),
        change(5, "create", "way", 60, 1, refs=new[1][4]),
        change(6, "create", "relation", 6, 1, members=new[2][4], tags=new[2][5]),
        change(7, "create", "way", 70, 1),  # without references: absent
    ]
    store(spark, tmp_path, parts, changes)
    rows = {r["osm_id"]: r for r in jobs.density_change_report(spark, str(tmp_path)).collect()}
    assert {i: r["status"] for i, r in rows.items()} == {-1: "changed", -2: "changed", -3: "same", -4: "removed", -5: "removed", -6: "added"}
    assert (rows[-2]["old_populations"], rows[-2]["new_populations"]) == ([200], [260])
    assert (rows[-4]["name"], rows[-4]["new_parts"], rows[-4]["new_populations"]) == ("A", None, None)
    assert (rows[-6]["name"], rows[-6]["old_densities"], rows[-6]["new_parts"]) == ("New", None, 1)
    assert rows[-3]["old_populations"] == [] and rows[-3]["new_densities"] == []
    km2 = (math.radians(0.01) * MERCATOR_R / 1000) ** 2 * math.cos(math.radians(50.005))
    assert abs(rows[-1]["old_area_km2"] / km2 - 1) < 0.01 and rows[-1]["new_area_km2"] > 1.3 * km2
    assert {r["relation_id"] for r in current_table(spark, "merged_unclosed_rings").collect()} == {5}
    assert {r["osm_id"] for r in current_table(spark, "extract_density").collect()} == {-1, -2, -3, -6}


def test_merged_tables_have_the_raw_form(spark, tmp_path):
    parts = [boundary(1, 10.0, "100")]
    store(spark, tmp_path, parts, [change(1, "modify", "node", 11, 2, 11.0, 51.0), change(2, "delete", "node", 12, 2), change(3, "create", "relation", 9, 1)])
    merged = jobs.apply_changes(spark, str(tmp_path))
    assert {(r["kind"], r["id"], r["version"]) for r in merged.collect()} == {("node", 10, 1), ("node", 11, 2), ("node", 13, 1), ("way", 10, 1), ("relation", 1, 1), ("relation", 9, 1)}
    for name in ("nodes", "ways", "relations"):
        assert current_table(spark, f"merged_{name}").columns == SCHEMAS[f"osm_{name}"].names
    new = {r["id"]: r for r in current_table(spark, "merged_relations").collect()}[9]
    assert (new["members"], new["tags"]) == ([], {})


def test_one_kind_is_merged_without_reading_the_others(spark, tmp_path):
    store(spark, tmp_path, [boundary(1, 10.0, "100")], [change(1, "delete", "node", 12, 2)])
    ex = Extract(spark, str(tmp_path))
    tables = element_tables(merged_elements(ex.osm_nodes, ex.osm_ways, ex.osm_relations, ex.element_changes))
    for table, name in zip(tables, ("osm_nodes", "osm_ways", "osm_relations")):
        read = {path.split("/")[-2] for path in table.inputFiles()}
        assert read == {f"{name}.parquet", "element_changes.parquet"}
    assert {r["id"] for r in tables[0].collect()} == {10, 11, 13}
