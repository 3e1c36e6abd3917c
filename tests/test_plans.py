"""Plan checks: filters reach the Parquet scan, and the density plan has no cartesian product."""

import os
import tempfile

from helpers import sf_dir
from pyspark.sql import functions as F

from geodensity.functions import geometry as G
from geodensity.plans.density import density_rows
from geodensity.sources.extent import features_in_extent, write_sorted_by_cell
from geodensity.sources.tables import Extract


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_extent_filter_is_pushed_to_the_scan(spark):
    ex = Extract(spark, sf_dir("sf0.001"))
    boxed = ex.boundary_polygons.select("osm_id", "name", "way", *G.polygon_bbox_columns(F.col("way")))
    path = os.path.join(tempfile.mkdtemp(prefix="geodensity-extent-"), "areas")
    write_sorted_by_cell(boxed, path)
    extent = (-1000000.0, 5000000.0, -800000.0, 5100000.0)
    picked = features_in_extent(spark.read.parquet(path), extent).select("osm_id", "name")
    plan = plan_text(picked)
    assert "PushedFilters" in plan and "LessThanOrEqual(xmin" in plan
    assert "way" not in plan.split("ReadSchema:")[1].split("\n")[0]
    direct = features_in_extent(boxed, extent).select("osm_id", "name")
    assert sorted(picked.collect()) == sorted(direct.collect())


def test_density_plan_has_no_cartesian_product(spark):
    ex = Extract(spark, sf_dir("sf0.001"))
    plan = plan_text(density_rows(ex.boundary_polygons, ex.place_points))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
