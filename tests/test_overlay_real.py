"""The within-border job on the stored tables, checked pair by pair against JTS covering."""

import pytest
from helpers import sf_dir
from pyspark.sql import functions as F

from geodensity import jobs
from geodensity.functions import geometry as G
from geodensity.operators import boundaries as B
from geodensity.sources.tables import Extract


def wkt(way):
    return "POLYGON(" + ", ".join("(" + ", ".join(f"{p['x']!r} {p['y']!r}" for p in r) + ")" for r in way) + ")"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_within_country_matches_jts(spark, folder):
    root = sf_dir(folder)
    got = {(r.osm_id, r.part_no) for r in jobs.within_country(spark, root).collect()}
    ex = Extract(spark, root)
    borders = [r.way for r in B.country_border(ex.boundary_polygons, jobs.DEFAULT_COUNTRY).collect()]
    parts = B.admin_boundaries(ex.boundary_polygons).select("osm_id", "part_no", "way", G.polygon_area(F.col("way")).alias("a")).collect()
    reader = spark._jvm.org.locationtech.jts.io.WKTReader()
    jts_borders = [reader.read(wkt(b)) for b in borders]
    want = set()
    for p in parts:
        if p.a <= 0:
            continue
        g = reader.read(wkt(p.way))
        if any(g.coveredBy(b) for b in jts_borders):
            want.add((p.osm_id, p.part_no))
    assert got == want
