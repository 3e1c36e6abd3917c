"""Areas and their populations over the square cells of the European equal-area grid (EPSG:3035).

No polygon is clipped. Walking along a ring, each edge adds the strip between itself and the left side of its
cell, and fills the cells to its left over the height that it climbs; a falling edge takes both away again.
What is left is the part of each cell inside the ring. So an edge meets only the cells that it crosses, and
one running sum along a row of cells does the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geodensity.functions.geometry import ring_segments, ring_signed_area2
from geodensity.functions.projection import laea_polygon
from geodensity.operators.boundaries import DENSITY_LEVELS, is_admin

CELL_M = 1000.0
# Overlaps under a square centimetre are rounding.
LEAST_M2 = 1e-4


def _ring_edges(parts: DataFrame, key: str) -> DataFrame:
    """Projected edges with ``turn``: 1 where the area lies left of the edge, -1 where it lies right."""
    rings = parts.select(key, F.posexplode(laea_polygon(F.col("way"))).alias("ring_no", "ring"))
    outer = F.when(F.col("ring_no") == 0, 1.0).otherwise(-1.0)
    turned = rings.select(key, (outer * F.signum(ring_signed_area2(F.col("ring")))).alias("turn"), ring_segments(F.col("ring")).alias("edges"))
    return turned.select(key, "turn", F.explode("edges").alias("e")).select(key, "turn", "e.*").filter("ay != by and turn != 0")


def cell_overlaps(parts: DataFrame, key: str = "osm_id", cell_m: float = CELL_M) -> DataFrame:
    """``x``, ``y`` and ``overlap_m2`` for every cell that the polygons (``way``, Mercator) of each key overlap.

    Vertices are projected and edges stay straight, as for the areas of boundaries. Overlapping polygons of one key
    each count. Ring direction and start don't matter; rings that cross themselves may count in any way.
    """
    low, high = F.least("ay", "by"), F.greatest("ay", "by")

    def cell(v: Column) -> Column:
        return F.floor(v / cell_m)

    def x_at(v: Column) -> Column:
        return F.col("ax") + (v - F.col("ay")) * (F.col("bx") - F.col("ax")) / (F.col("by") - F.col("ay"))

    rows = _ring_edges(parts, key).withColumn("y", F.explode(F.sequence(cell(low), cell(high))))
    bottom, top = F.greatest(low, F.col("y") * cell_m), F.least(high, (F.col("y") + 1) * cell_m)
    climb = F.col("turn") * F.signum(F.col("by") - F.col("ay")) * (top - bottom)
    pieces = rows.select(key, "y", climb.alias("climb"), F.least(x_at(bottom), x_at(top)).alias("west"), F.greatest(x_at(bottom), x_at(top)).alias("east"))
    cells = pieces.withColumn("x", F.explode(F.sequence(cell(F.col("west")), cell(F.col("east")))))
    left, right = F.greatest("west", F.col("x") * cell_m), F.least("east", (F.col("x") + 1) * cell_m)
    share = F.when(F.col("east") > F.col("west"), (right - left) / F.nullif(F.col("east") - F.col("west"), F.lit(0.0))).otherwise(1.0)
    met = cells.select(key, "x", "y", (F.col("climb") * share).alias("climb"), ((left + right) / 2 - F.col("x") * cell_m).alias("depth"))
    met = met.groupBy(key, "x", "y").agg(F.sum("climb").alias("climb"), F.sum(F.col("climb") * F.col("depth")).alias("own"))

    along = Window.partitionBy(key, "y").orderBy("x")
    # All climbs of a row add up to zero, so those to the right are what those up to here lack.
    beyond = -F.sum("climb").over(along) * cell_m
    placed = met.select(key, "x", "y", beyond.alias("beyond"), (F.col("own") + beyond).alias("own"), F.lead("x").over(along).alias("next"))
    here = placed.select(key, "x", "y", F.col("own").alias("overlap_m2"))
    between = placed.filter((F.col("next") > F.col("x") + 1) & (F.col("beyond") > LEAST_M2)).select(
        key, F.explode(F.sequence(F.col("x") + 1, F.col("next") - 1)).alias("x"), "y", F.col("beyond").alias("overlap_m2")
    )
    return here.unionAll(between).filter(F.col("overlap_m2") > LEAST_M2)


def population_grid(polygons: DataFrame, density: DataFrame, level: str = "8", cell_m: float = CELL_M) -> DataFrame:
    """Populations of the boundaries of one level spread evenly over their parts, summed by grid cell.

    Boundaries count that have a part of that level, a size, and one figure in ``density``. Columns ``x``, ``y``,
    ``n_boundaries``, ``covered_km2`` and ``population``.
    """
    figures = density.groupBy("osm_id").agg(F.min("population").alias("least"), F.max("population").alias("most"), F.max("area_km2").alias("area_km2"))
    municipal = polygons.filter(is_admin((level,))).select("osm_id").distinct()
    single = figures.filter("least = most and area_km2 > 0").join(municipal, "osm_id", "left_semi")
    per_km2 = single.select("osm_id", (F.col("most") / F.col("area_km2")).alias("per_km2"))
    parts = polygons.filter(is_admin(DENSITY_LEVELS)).select("osm_id", "way").join(per_km2, "osm_id", "left_semi")
    overlaps = cell_overlaps(parts, "osm_id", cell_m).join(per_km2, "osm_id")
    km2 = F.col("overlap_m2") / 1e6
    return overlaps.groupBy("x", "y").agg(
        F.count(F.lit(1)).alias("n_boundaries"), F.sum(km2).alias("covered_km2"), F.sum(km2 * F.col("per_km2")).alias("population")
    )
