"""Label anchors lie strictly inside their part, on the stored tables and the odd copy."""

import pytest
from helpers import sf_dir
from pyspark.sql import functions as F

from geodensity import jobs
from geodensity.functions import geometry as G
from geodensity.operators import boundaries as B
from geodensity.sources.tables import Extract


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_interior_points_are_inside(spark, folder):
    root = sf_dir(folder)
    anchors = jobs.interior_points(spark, root)
    parts = B.admin_boundaries(Extract(spark, root).boundary_polygons).select(
        "osm_id", "part_no", "way", G.polygon_area(F.col("way")).alias("a")
    )
    joined = anchors.join(parts, ["osm_id", "part_no"])
    point = F.struct(F.col("x").alias("x"), F.col("y").alias("y"))
    rows = joined.select("a", "x", G.contains_point(F.col("way"), point).alias("inside")).collect()
    assert rows
    for r in rows:
        if r.a > 0:
            assert r.inside
        else:
            assert r.x is None
