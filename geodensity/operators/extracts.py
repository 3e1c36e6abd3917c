"""Raw elements by region: which nodes, ways and relations an extract of each area needs to stand alone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geodensity.functions import geometry as G
from geodensity.operators.osm import BOUNDARY_RELATION_TYPES, current_versions, node_points, tag
from geodensity.operators.spatial import DEFAULT_CELL_M, cell_index, guarded
from geodensity.session import materialize


# Height of the bands that border edges are dealt to: a point meets the edges of one band, so bands are narrow.
BAND_M = 500.0


def edge_cells(areas: DataFrame, cell_m: float = DEFAULT_CELL_M) -> DataFrame:
    """The edges of each area part by band ``cy``, once for every cell ``cx`` between the outermost ones (``x0`` to ``x1``)."""
    edges = areas.select("osm_id", "part_no", F.explode(G.polygon_segments(F.col("way"))).alias("e"))
    low, high = F.least("e.ay", "e.by"), F.greatest("e.ay", "e.by")
    bands = (
        edges.select("*", F.explode(F.sequence(cell_index(low, BAND_M), cell_index(high, BAND_M))).alias("cy"))
        .groupBy("osm_id", "part_no", "cy")
        .agg(
            F.collect_list("e").alias("edges"),
            F.min(F.least("e.ax", "e.bx")).alias("x0"),
            F.max(F.greatest("e.ax", "e.bx")).alias("x1"),
        )
    )
    across = F.explode(F.sequence(cell_index(F.col("x0"), cell_m), cell_index(F.col("x1"), cell_m)))
    return bands.select("osm_id", "part_no", "cy", across.alias("cx"), "edges", "x0", "x1")


def points_by_part(points: DataFrame, areas: DataFrame, edges_count: bool, cell_m: float = DEFAULT_CELL_M) -> DataFrame:
    """``osm_id``, ``part_no`` and ``id`` of every point inside a part of an area, also on its edges if these count.

    Holes don't count as inside. ``points`` has ``id``, ``x`` and ``y``; ``areas`` has ``osm_id``, ``part_no`` and ``way``. A part's edges are dealt
    to horizontal bands, and a point meets only the edges of its own band, so detailed borders cost no more per point
    than plain ones.
    """
    x, y = F.col("x"), F.col("y")
    placed = points.select("id", "x", "y", cell_index(x, cell_m).alias("cx"), cell_index(y, BAND_M).alias("cy"))
    odd, on_edge = G.crossing_parity(F.col("edges"), x, y), G.on_boundary(F.col("edges"), x, y)
    inside = guarded(x.between(F.col("x0"), F.col("x1")), odd | on_edge if edges_count else odd & ~on_edge)
    return placed.join(edge_cells(areas, cell_m), ["cx", "cy"]).filter(inside).select("osm_id", "part_no", "id")


def regional_elements(nodes: DataFrame, ways: DataFrame, relations: DataFrame, areas: DataFrame) -> DataFrame:
    """``region_id``, ``kind``, ``id`` and ``version`` of the current elements that each region needs.

    A region, given by the parts of one id in ``areas``, holds the nodes it covers, the ways with such a node, the
    relations with such a node or way, all member ways of its boundary relations, and all nodes of its ways. So a
    boundary relation gives the same area from its region's elements as from the whole extract. Nothing follows from
    relations that are members of relations. References to absent elements are left out. An element may belong to
    several regions or to none.
    """
    covered = points_by_part(node_points(nodes), areas, edges_count=True)
    inside = materialize(covered.select(F.col("osm_id").alias("region_id"), "id").distinct())
    current_ways = current_versions(ways.select("id", "version", "refs"))
    way_nodes = materialize(current_ways.select(F.col("id").alias("way_id"), F.explode("refs").alias("id")).distinct())
    touching = materialize(way_nodes.join(inside, "id").select("region_id", F.col("way_id").alias("id")).distinct())

    members = materialize(
        current_versions(relations)
        .select("id", F.coalesce(tag("type").isin(*BOUNDARY_RELATION_TYPES), F.lit(False)).alias("is_area"), F.explode("members").alias("m"))
        .select(F.col("id").alias("relation_id"), "is_area", F.col("m.type").alias("kind"), F.col("m.ref").alias("id"))
    )
    reached = inside.withColumn("kind", F.lit("node")).unionByName(touching.withColumn("kind", F.lit("way")))
    related = materialize(members.join(reached, ["kind", "id"]).select("region_id", "relation_id").distinct())

    border_ways = members.filter(F.col("is_area") & (F.col("kind") == "way")).select("relation_id", "id").join(related, "relation_id")
    all_ways = materialize(touching.unionByName(border_ways.select("region_id", "id")).distinct())
    their_nodes = all_ways.withColumnRenamed("id", "way_id").join(way_nodes, "way_id").select("region_id", "id")

    wanted = {
        "node": (inside.unionByName(their_nodes).distinct(), nodes),
        "way": (all_ways, ways),
        "relation": (related.withColumnRenamed("relation_id", "id"), relations),
    }
    kept = [
        found.join(table.groupBy("id").agg(F.max("version").alias("version")), "id").select("region_id", F.lit(kind).alias("kind"), "id", "version")
        for kind, (found, table) in wanted.items()
    ]
    return reduce(DataFrame.unionByName, kept)
