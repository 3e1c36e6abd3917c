"""Self-contained regional extracts, and population figures over time, against plain loops."""

import math
import re
from collections import defaultdict

from pyspark.sql import functions as F

from geodensity import jobs
from geodensity.operators.extracts import edge_cells
from geodensity.operators.osm import node_points
from geodensity.operators.rings import build_polygons
from geodensity.sources.sinks import current_table
from geodensity.sources.tables import Extract
from helpers import sf_dir


def newest(rows):
    best = {}
    for r in rows:
        if r["id"] not in best or r["version"] > best[r["id"]]["version"]:
            best[r["id"]] = r
    return best


def covers(rings, x, y):
    odd = False
    for ring in rings:
        for (ax, ay), (bx, by) in zip(ring, ring[1:]):
            on_line = (bx - ax) * (y - ay) == (by - ay) * (x - ax)
            if on_line and min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by):
                return True
            if (ay > y) != (by > y) and x < ax + (y - ay) * (bx - ax) / (by - ay):
                odd = not odd
    return odd


def plain_regions(ex, areas):
    nodes, ways, relations = (newest(t.collect()) for t in (ex.osm_nodes, ex.osm_ways, ex.osm_relations))
    points = [(r["id"], r["x"], r["y"]) for r in node_points(ex.osm_nodes).collect()]
    out = set()
    for region in {a["osm_id"] for a in areas}:
        parts = [a["way"] for a in areas if a["osm_id"] == region]
        inside = {i for i, x, y in points if any(covers(p, x, y) for p in parts)}
        touching = {i for i, w in ways.items() if inside & set(w["refs"])}
        related = {
            i for i, r in relations.items()
            if any((m["type"] == "node" and m["ref"] in inside) or (m["type"] == "way" and m["ref"] in touching) for m in r["members"])
        }
        border = {m["ref"] for i in related if relations[i]["tags"].get("type") in ("boundary", "multipolygon") for m in relations[i]["members"] if m["type"] == "way"}
        kept = (touching | border) & set(ways)
        all_nodes = (inside | {n for i in kept for n in ways[i]["refs"]}) & set(nodes)
        for kind, ids, table in (("node", all_nodes, nodes), ("way", kept, ways), ("relation", related, relations)):
            out |= {(region, kind, i, table[i]["version"]) for i in ids}
    return out


def test_regions_hold_what_a_plain_search_finds_and_import_alike(spark):
    folder = sf_dir("sf0.001")
    ex = Extract(spark, folder)
    whole = build_polygons(ex.osm_nodes, ex.osm_ways, ex.osm_relations).cache()
    areas = whole.filter("boundary = 'administrative' AND admin_level = '4'").collect()
    assert areas
    rows = [tuple(r) for r in jobs.regional_extracts(spark, folder).select("region_id", "kind", "id", "version").collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_regions(ex, areas)

    region = areas[0]["osm_id"]
    tables = [current_table(spark, f"regional_{k}").filter(F.col("region_id") == region).drop("region_id") for k in ("nodes", "ways", "relations")]
    assert [t.columns for t in tables] == [ex.osm_nodes.columns, ex.osm_ways.columns, ex.osm_relations.columns]
    ids = [-r["id"] for r in tables[2].select("id").collect()]

    def shapes(polygons):
        found = polygons.filter(F.col("osm_id").isin(ids)).select("osm_id", "part_no", "n_rings", "n_vertices", "area_m2").collect()
        return {(r["osm_id"], r["part_no"]): (r["n_rings"], r["n_vertices"], round(r["area_m2"])) for r in found}

    assert shapes(build_polygons(*tables)) == shapes(whole) != {}


def figure(tags):
    text = (tags or {}).get("population")
    return int(text) if text and re.fullmatch("[0-9]+", text) and int(text) < 2**63 else None


def test_population_periods_same_as_replaying_every_moment(spark):
    folder = sf_dir("sf0.001")
    ex = Extract(spark, folder)
    versions = defaultdict(dict)
    for kind, table in (("node", ex.osm_nodes), ("way", ex.osm_ways), ("relation", ex.osm_relations), (None, ex.element_changes)):
        for r in table.collect():
            versions[kind or r["kind"], r["id"]][r["version"]] = (r["ts"], r["tags"])
    want = set()
    for (kind, i), sent in versions.items():
        start = None
        for now in sorted({ts for ts, _ in sent.values()}):
            tags = sent[max(v for v, (ts, _) in sent.items() if ts <= now)][1]
            if start and start[2] != figure(tags):
                want.add((kind, i, start[0], now, start[1], start[2]))
                start = None
            if not start and figure(tags) is not None:
                start = (now, tags.get("name"), figure(tags))
        if start:
            want.add((kind, i, start[0], None, start[1], start[2]))
    got = [tuple(r) for r in jobs.population_history(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert any(row[3] for row in want)


def test_a_point_meets_few_edges_of_a_detailed_border(spark):
    turn = [2 * math.pi * (i % 4000) / 4000 for i in range(4001)]
    ring = [(20000 * math.cos(a), 20000 * math.sin(a)) for a in turn]
    areas = spark.createDataFrame([(1, 1, [ring])], "osm_id long, part_no int, way array<array<struct<x double, y double>>>")
    assert edge_cells(areas).agg(F.max(F.size("edges"))).first()[0] < 400
