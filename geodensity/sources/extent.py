"""Reading only the features that lie in a map extent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodensity.functions import geometry as G
from geodensity.operators.boundaries import number_parts
from geodensity.sources.tables import read_table

Extent = tuple[float, float, float, float]


def features_in_extent(features: DataFrame, extent: Extent) -> DataFrame:
    """Rows whose box (``xmin .. ymax`` columns) meets the closed extent."""
    xmin, ymin, xmax, ymax = extent
    return features.filter(
        (F.col("xmin") <= xmax) & (F.col("xmax") >= xmin) & (F.col("ymin") <= ymax) & (F.col("ymax") >= ymin)
    )


def scan_area_extent(spark: SparkSession, root: str, extent: Extent, columns=("name", "admin_level")) -> DataFrame:
    """Area rows whose box over all vertices meets ``extent``, with ``columns``.

    Only ``osm_id``, ``way``, ``way_area`` and the requested columns are read
    from the file. Tables written by this package store box columns next to
    the geometry; on those, the four range predicates are pushed into the
    Parquet scan and skip whole row groups (see :func:`write_sorted_by_cell`).
    """
    polygons = read_table(spark, root, "boundary_polygons").select("osm_id", "way", "way_area", *columns)
    numbered = number_parts(polygons).drop("xmin", "ymin", "xmax", "ymax")
    boxed = numbered.select("*", *G.polygon_bbox_columns(F.col("way")))
    return features_in_extent(boxed, extent).select("osm_id", "part_no", *columns)


def write_sorted_by_cell(features: DataFrame, path: str, cell_m: float = 100000.0) -> None:
    """Store features with top-level box columns, clustered by grid cell.

    Sorting by a coarse cell of the box corner keeps nearby features in the
    same row groups, so Parquet min/max statistics on ``xmin .. ymax`` let
    :func:`features_in_extent` skip most of the file.
    """
    cell = F.floor(F.col("xmin") / cell_m) * 1000003 + F.floor(F.col("ymin") / cell_m)
    features.repartitionByRange(cell).sortWithinPartitions(cell).write.parquet(path)
