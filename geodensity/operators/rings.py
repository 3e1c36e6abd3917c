"""Area assembly: stitch relation member ways into rings and attach holes.

Steps, all distributed:

1. Member ways of each current boundary/multipolygon relation are joined
   to their current node lists.
2. Ways are stitched end to end on shared node *ids* (either direction) in
   a step per relation: a relation is one object, so its row is
   bounded by the relation's member count (OSM caps relations at 32,000
   members). A relation with an absent member way, or whose ways cannot all be
   closed, yields nothing.
3. Ring node ids become Mercator points by a join with the current nodes
   (absent nodes skipped).
4. Ring nesting is decided with a grid join on ring boxes inside each area,
   so only rings whose boxes contain one another are ever compared; a ring's
   depth is the number of rings holding it. Even depth is an outer ring,
   odd depth a hole of the smallest ring holding it.
5. One row per outer ring with its holes.

Closed ways tagged ``place`` become areas with the way id as ``osm_id``.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geodensity.functions import geometry as G
from geodensity.operators.osm import (
    boundary_relations,
    current_versions,
    is_closed_way,
    node_points,
    resolve_refs,
    tag_columns,
)
from geodensity.operators.spatial import box_join
from geodensity.session import materialize, spread
from geodensity.sources.tables import FEATURE_TAGS


def stitch_rings(ways: list[list[int]]) -> list[list[int]] | None:
    """Join node-id sequences end to end into closed rings, or None if impossible.

    No ring visits a node twice: wherever a path returns to one of its nodes, the loop since then is a ring
    of its own. So rings that touch at a node come out as two. Loops of fewer than three nodes hold no area
    and are left out.
    """
    ways = [w for w in ways if len(w)]
    by_end: dict[int, list[int]] = defaultdict(list)
    for i, w in enumerate(ways):
        by_end[w[0]].append(i)
        by_end[w[-1]].append(i)
    rings: list[list[int]] = []
    used = [False] * len(ways)
    for start, first in enumerate(ways):
        if used[start]:
            continue
        used[start] = True
        path, place, ahead = [first[0]], {first[0]: 0}, first[1:]
        while True:
            for node in ahead:
                at = place.setdefault(node, len(path))
                if at == len(path):
                    path.append(node)
                    continue
                if len(path) - at > 2:
                    rings.append([*path[at:], node])
                for left in path[at + 1 :]:
                    del place[left]
                del path[at + 1 :]
            if len(path) == 1:
                break
            ends = by_end[path[-1]]
            while ends and used[ends[-1]]:
                ends.pop()
            if not ends:
                return None
            w = ways[ends[-1]]
            used[ends[-1]] = True
            ahead = w[1:] if w[0] == path[-1] else w[-2::-1]
    return rings


@F.arrow_udf(T.ArrayType(T.ArrayType(T.LongType())))
def _stitched(ways: pa.Array) -> pa.Array:
    """Rings of each row's ways; none if these do not close. One row at a time is held as Python numbers."""
    kind = pa.list_(pa.list_(pa.int64()))
    return pa.concat_arrays([pa.array([], kind), *[pa.array([stitch_rings(row.as_py()) or []], kind) for row in ways]])


def relation_rings(ways: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Closed node-id rings of every boundary relation that can be assembled, from current ways and relations.

    ``area_id`` is minus the relation id. Stitching takes long for the few bytes it reads, so relations are
    spread over all tasks.
    """
    members = (
        boundaries.select((-F.col("id")).alias("area_id"), F.posexplode("members").alias("member_pos", "m"))
        .filter(F.col("m.type") == "way")
        .select("area_id", "member_pos", F.col("m.ref").alias("way_id"))
    )
    found = members.join(ways.select(F.col("id").alias("way_id"), "refs"), "way_id", "left").drop("way_id")
    whole = (
        spread(found, "area_id")
        .groupBy("area_id")
        .agg(F.array_sort(F.collect_list(F.struct("member_pos", "refs"))).alias("ways"), F.count_if(F.col("refs").isNull()).alias("n_absent"))
        .filter("n_absent = 0")
    )
    rings = whole.select("area_id", _stitched(F.transform("ways", lambda w: w["refs"])).alias("rings"))
    return rings.select("area_id", F.posexplode("rings").alias("ring_id", "refs"))


def place_ways(ways: DataFrame) -> DataFrame:
    """The closed ways tagged ``place``, which are areas."""
    has_place = F.coalesce(F.map_contains_key(F.col("tags"), F.lit("place")), F.lit(False))
    return ways.filter(is_closed_way() & has_place)


def _close(line):
    return F.when(
        (F.size(line) > 0) & (F.element_at(line, 1) != F.element_at(line, -1)),
        F.concat(line, F.array(F.element_at(line, 1))),
    ).otherwise(line)


def assemble_areas(rings: DataFrame, points: DataFrame) -> DataFrame:
    """Outer rings with their holes from closed node-id rings.

    ``rings`` has ``area_id, ring_id, refs``; the result has ``area_id`` and
    ``way`` (outer ring first), one row per outer ring. Ring coordinates are
    stored once; only rings of areas with several are compared, by their boxes
    and one point inside each.
    """
    coords = resolve_refs(rings, ["area_id", "ring_id"], points).select(
        "area_id", "ring_id", _close(F.col("line")).alias("ring")
    )
    coords = materialize(
        coords.filter(F.size("ring") >= 4).select(
            "*",
            G.ring_area(F.col("ring")).alias("ring_area"),
            *G.bbox_columns(F.col("ring")),
        )
    )
    several = coords.groupBy("area_id").count().filter("count > 1")
    compared = coords.join(several, "area_id", "left_semi")
    box = ("xmin", "ymin", "xmax", "ymax")
    inner = compared.select(
        F.col("area_id").alias("i_area"),
        F.col("ring_id").alias("i_ring"),
        G.interior_point(F.array(F.col("ring"))).alias("i_point"),
        F.col("ring_area").alias("i_area_m2"),
        *[F.col(c).alias(f"i_{c}") for c in box],
    )
    outer = compared.select(
        F.col("area_id").alias("o_area"),
        F.col("ring_id").alias("o_ring"),
        F.col("ring").alias("o_ring_pts"),
        F.col("ring_area").alias("o_area_m2"),
        *[F.col(c).alias(f"o_{c}") for c in box],
    )
    cheap = (
        (F.col("i_ring") != F.col("o_ring"))
        & (F.col("i_area_m2") < F.col("o_area_m2"))
        & (F.col("i_xmin") >= F.col("o_xmin"))
        & (F.col("i_xmax") <= F.col("o_xmax"))
        & (F.col("i_ymin") >= F.col("o_ymin"))
        & (F.col("i_ymax") <= F.col("o_ymax"))
    )
    inside = box_join(
        inner,
        outer,
        "i_",
        "o_",
        extra_keys=(("i_area", "o_area"),),
        cheap=cheap,
        exact=G.contains_point(F.array(F.col("o_ring_pts")), F.col("i_point")),
    )
    holders = inside.groupBy("i_area", "i_ring").agg(
        F.count(F.lit(1)).alias("depth"),
        F.min_by(F.col("o_ring"), F.col("o_area_m2")).alias("parent"),
    )
    nested = coords.join(
        holders.withColumnRenamed("i_area", "area_id").withColumnRenamed("i_ring", "ring_id"),
        ["area_id", "ring_id"],
        "left",
    ).withColumn("depth", F.coalesce(F.col("depth"), F.lit(0)))
    outers = nested.filter(F.col("depth") % 2 == 0).select("area_id", "ring_id", "ring")
    holes = (
        nested.filter(F.col("depth") % 2 == 1)
        .groupBy("area_id", F.col("parent").alias("ring_id"))
        .agg(F.array_sort(F.collect_list(F.struct("ring_id", "ring"))).alias("_holes"))
    )
    return outers.join(holes, ["area_id", "ring_id"], "left").select(
        "area_id",
        F.concat(F.array("ring"), F.coalesce(F.transform("_holes", lambda h: h["ring"]), F.array())).alias("way"),
    )


def build_polygons(nodes: DataFrame, ways: DataFrame, relations: DataFrame, keys=FEATURE_TAGS) -> DataFrame:
    """Area features from raw elements, one row per outer ring, numbered per area."""
    return polygons_of(node_points(nodes), materialize(current_versions(ways)), boundary_relations(relations), keys)


def polygons_of(points: DataFrame, ways: DataFrame, boundaries: DataFrame, keys=FEATURE_TAGS) -> DataFrame:
    """:func:`build_polygons` from :func:`~geodensity.operators.osm.node_points`, current ways and boundary relations."""
    closed = place_ways(ways)
    way_rings = closed.select(F.col("id").alias("area_id"), F.lit(0).alias("ring_id"), "refs")
    areas = assemble_areas(relation_rings(ways, boundaries).unionByName(way_rings), points)
    rel_tags = boundaries.select((-F.col("id")).alias("area_id"), *tag_columns(keys))
    way_tags = closed.select(F.col("id").alias("area_id"), *tag_columns(keys))
    tags = rel_tags.unionByName(way_tags)
    out = areas.join(tags, "area_id").withColumnRenamed("area_id", "osm_id")
    ring0 = F.element_at(F.col("way"), 1)
    boxed = out.select("*", *G.bbox_columns(ring0))
    order = Window.partitionBy("osm_id").orderBy("xmin", "ymin", "xmax", "ymax", F.xxhash64("way"))
    return boxed.withColumn("part_no", F.row_number().over(order)).select(
        "osm_id",
        "part_no",
        *keys,
        F.size("way").alias("n_rings"),
        G.n_vertices(F.col("way")).alias("n_vertices"),
        "xmin",
        "ymin",
        "xmax",
        "ymax",
        G.polygon_area(F.col("way")).alias("area_m2"),
        "way",
    )
