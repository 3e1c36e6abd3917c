"""From raw map elements to stored features, and from these to the density table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geodensity.operators.boundaries import is_admin
from geodensity.operators.extracts import regional_elements
from geodensity.operators.osm import (
    boundary_relations,
    current_versions,
    lines_of,
    node_points,
    points_and_places_of_nodes,
    tag,
    unclosed_relations,
)
from geodensity.operators.rings import polygons_of
from geodensity.plans.density import density_table
from geodensity.session import materialize
from geodensity.sources.sinks import store_and_reload


@dataclass(frozen=True)
class Features:
    """The stored tables of one import; ``unclosed`` reports the relations that gave no area."""

    points: DataFrame
    lines: DataFrame
    areas: DataFrame
    unclosed: DataFrame


def import_features(nodes: DataFrame, ways: DataFrame, relations: DataFrame, prefix: str = "", current: bool = False) -> Features:
    """Store point, line and area features and the report of unclosable relations, which give no areas.

    The tables become the newest versions of ``points``, ``lines``, ``areas`` and ``unclosed_rings``, each after ``prefix``.
    ``current`` says that the tables hold every element once, in its newest version, so they need no reduction.
    """
    points, located = points_and_places_of_nodes(nodes, current)
    ways = ways.select("id", "version", "refs", "tags")
    ways, boundaries = materialize(ways if current else current_versions(ways)), materialize(boundary_relations(relations))
    unclosed = store_and_reload(unclosed_relations(ways, boundaries), f"{prefix}unclosed_rings")
    importable = boundaries.join(unclosed.select(F.col("relation_id").alias("id")), "id", "left_anti")
    return Features(
        store_and_reload(points, f"{prefix}points"),
        store_and_reload(lines_of(ways, located), f"{prefix}lines"),
        store_and_reload(polygons_of(located, ways, importable), f"{prefix}areas"),
        unclosed,
    )


def imported_density(features: Features) -> DataFrame:
    """The density table of imported features, without geometry."""
    polygons = features.areas.drop("part_no", "xmin", "ymin", "xmax", "ymax").withColumnRenamed("area_m2", "way_area")
    points = features.points.withColumn("way", F.struct("x", "y")).drop("x", "y")
    return density_table(polygons, points)


def store_density(features: Features, table: str = "extract_density") -> DataFrame:
    """Store the density table of imported features as the newest version of ``table``."""
    return store_and_reload(imported_density(features), table)


def store_regional_extracts(nodes: DataFrame, ways: DataFrame, relations: DataFrame, level: str = "4") -> DataFrame:
    """Store the elements of each administrative area of ``level`` as tables of their own; returns what each holds.

    ``regional_nodes``, ``regional_ways`` and ``regional_relations`` have the raw tables' columns, current versions
    only, and ``region_id``, by which their files are parted.
    """
    located, current = materialize(node_points(nodes)), materialize(current_versions(ways))
    of_level = (tag("boundary") == "administrative") & (tag("admin_level") == level)
    boundaries = materialize(boundary_relations(relations).filter(of_level))
    unclosed = unclosed_relations(current, boundaries).select(F.col("relation_id").alias("id"))
    areas = materialize(polygons_of(located, current, boundaries.join(unclosed, "id", "left_anti")).filter(is_admin((level,))))
    held = materialize(regional_elements(nodes, ways, relations, areas.select("osm_id", "part_no", "way")))
    for kind, table in (("node", nodes), ("way", ways), ("relation", relations)):
        ids = held.filter(F.col("kind") == kind).select("region_id", "id")
        rows = current_versions(table).join(ids, "id").select(*table.columns, "region_id")
        # Each region's rows come together first; else every task would write a file for every region.
        store_and_reload(rows.hint("rebalance", F.col("region_id")), f"regional_{kind}s", ("region_id",))
    return held
