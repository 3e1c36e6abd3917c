"""Overlay of areas: containment in a border, union of border parts, mask outside.

* :func:`within` decides, for candidate pairs found by a grid join, whether
  a part lies wholly inside a border part. Shared edges and touching
  vertices count as inside; border holes are outside. The exact test is a
  native expression: every vertex of the part is covered by the border,
  every edge of the part is cut at the border's vertices and proper
  crossings and the middle of each piece is covered, and no border hole
  lies inside the part.
* :func:`dissolve` and :func:`mask_region` merge parts and find what lies
  outside them, as regions made of trapezoids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geodensity.functions import geometry as G
from geodensity.functions.geometry import let
from geodensity.functions.projection import MERCATOR_HALF_WORLD, mercator_xy
from geodensity.operators.regions import CELL_M, piece_area, region_pieces
from geodensity.operators.spatial import box_join

# The mask frame: longitude -180..180 and latitude -80..80 in Mercator metres.
MASK_FRAME = (-MERCATOR_HALF_WORLD, -mercator_xy(0.0, 80.0)[1], MERCATOR_HALF_WORLD, mercator_xy(0.0, 80.0)[1])


# Coordinates are rounded to 53 bits, so a point computed on a slanted edge lies some units beside it.
_ROUNDING = 2.0**-48


def _on_line(e: Column, px: Column, py: Column) -> Column:
    """True when a point lies on the line through ``e``, up to the rounding of its coordinates."""
    rx, ry = e["bx"] - e["ax"], e["by"] - e["ay"]
    off = F.abs(rx * (py - e["ay"]) - ry * (px - e["ax"]))
    return off <= _ROUNDING * (F.abs(px) + F.abs(py)) * (F.abs(rx) + F.abs(ry))


def _on_border(edges: Column, px: Column, py: Column) -> Column:
    """True when a point lies on one of the edges, up to rounding."""
    reach = _ROUNDING * (F.abs(px) + F.abs(py))

    def between(v: Column, a: Column, b: Column) -> Column:
        return (v >= F.least(a, b) - reach) & (v <= F.greatest(a, b) + reach)

    return F.exists(edges, lambda e: between(px, e["ax"], e["bx"]) & between(py, e["ay"], e["by"]) & _on_line(e, px, py))


def _cut_params(e: Column, b_edges: Column) -> Column:
    """Parameters t in (0, 1) where edge ``e`` meets the border: its vertices on e and proper crossings."""
    rx, ry = e["bx"] - e["ax"], e["by"] - e["ay"]
    rr = rx * rx + ry * ry

    def vertex_t(f: Column) -> Column:
        vx, vy = f["ax"] - e["ax"], f["ay"] - e["ay"]
        t = (vx * rx + vy * ry) / rr
        return F.when((rr > 0) & _on_line(e, f["ax"], f["ay"]) & (t > 0) & (t < 1), t)

    def crossing_t(f: Column) -> Column:
        wx, wy = f["bx"] - f["ax"], f["by"] - f["ay"]
        den = rx * wy - ry * wx
        sx, sy = f["ax"] - e["ax"], f["ay"] - e["ay"]
        t = (sx * wy - sy * wx) / den
        u = (sx * ry - sy * rx) / den
        return F.when((den != 0) & (t > 0) & (t < 1) & (u > 0) & (u < 1), t)

    ts = F.concat(
        F.array(F.lit(0.0), F.lit(1.0)),
        F.transform(b_edges, vertex_t),
        F.transform(b_edges, crossing_t),
    )
    return F.array_sort(F.array_distinct(F.filter(ts, lambda t: t.isNotNull())))


def _edge_pieces_covered(e: Column, b_edges: Column, covered) -> Column:
    def check(ts: Column) -> Column:
        mids = F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(ts) - 1, F.lit(1))),
            lambda i: (F.element_at(ts, i) + F.element_at(ts, i + 1)) / 2,
        )
        return F.forall(
            mids,
            lambda t: covered(e["ax"] + t * (e["bx"] - e["ax"]), e["ay"] + t * (e["by"] - e["ay"])),
        )

    return let(_cut_params(e, b_edges), check)


def within(part: Column, border: Column) -> Column:
    """True when polygon ``part`` lies wholly inside polygon ``border`` (boundary counts as inside).

    Only border edges whose height range meets the part's can be crossed by
    a ray cast from a point of the part, and only edges meeting the part's
    box can touch or cut it, so both lists are cut down once per pair
    before the per-point tests.
    """

    def test(g: Column) -> Column:
        strip, near = g["strip"], g["near"]

        def covered(px: Column, py: Column) -> Column:
            return G.crossing_parity(strip, px, py) | _on_border(near, px, py)

        vertices_in = F.forall(g["a_pts"], lambda v: covered(v["x"], v["y"]))
        edges_in = F.forall(g["a_edges"], lambda e: _edge_pieces_covered(e, near, covered))
        holes = F.slice(border, 2, F.greatest(F.size(border) - 1, F.lit(0)))
        no_hole_inside = F.forall(
            holes,
            lambda h: F.coalesce(~G.contains_point(part, G.interior_point(F.array(h))), F.lit(True)),
        )
        return vertices_in & edges_in & no_hole_inside

    def bind(box: Column) -> Column:
        b_edges = G.polygon_segments(border)
        strip = F.filter(
            b_edges,
            lambda f: (F.greatest(f["ay"], f["by"]) >= box["ymin"]) & (F.least(f["ay"], f["by"]) <= box["ymax"]),
        )
        return let(
            strip,
            lambda st: let(
                F.struct(
                    F.flatten(part).alias("a_pts"),
                    G.polygon_segments(part).alias("a_edges"),
                    st.alias("strip"),
                    F.filter(
                        st,
                        lambda f: (F.greatest(f["ax"], f["bx"]) >= box["xmin"])
                        & (F.least(f["ax"], f["bx"]) <= box["xmax"]),
                    ).alias("near"),
                ),
                test,
            ),
        )

    pts = F.flatten(part)
    box = F.struct(
        F.array_min(F.transform(pts, lambda p: p["x"])).alias("xmin"),
        F.array_max(F.transform(pts, lambda p: p["x"])).alias("xmax"),
        F.array_min(F.transform(pts, lambda p: p["y"])).alias("ymin"),
        F.array_max(F.transform(pts, lambda p: p["y"])).alias("ymax"),
    )
    return (G.polygon_area(part) > 0) & let(box, bind)


def parts_within(candidates: DataFrame, borders: DataFrame) -> DataFrame:
    """Distinct (osm_id, part_no) of candidates lying wholly inside at least one border part.

    Both frames carry ``osm_id, part_no, way`` and a box over all vertices.
    Candidate pairs come from a grid join on boxes (no cartesian product);
    the box-in-box test discards most pairs before the exact test runs.
    """
    c = candidates.select(
        F.col("osm_id").alias("c_osm_id"),
        F.col("part_no").alias("c_part_no"),
        F.col("way").alias("c_way"),
        *[F.col(k).alias(f"c_{k}") for k in ("xmin", "ymin", "xmax", "ymax")],
    )
    b = borders.select(
        F.col("way").alias("b_way"), *[F.col(k).alias(f"b_{k}") for k in ("xmin", "ymin", "xmax", "ymax")]
    )
    box_inside = (
        (F.col("c_xmin") >= F.col("b_xmin"))
        & (F.col("c_xmax") <= F.col("b_xmax"))
        & (F.col("c_ymin") >= F.col("b_ymin"))
        & (F.col("c_ymax") <= F.col("b_ymax"))
    )
    inside = box_join(c, b, "c_", "b_", cheap=box_inside, exact=within(F.col("c_way"), F.col("b_way")))
    return inside.select(F.col("c_osm_id").alias("osm_id"), F.col("c_part_no").alias("part_no")).distinct()


def union_area(parts: DataFrame, group: Column, cell_m: float = CELL_M) -> DataFrame:
    """``group_key`` and ``area_m2`` of the union of each group's polygons; 0 where they have no area."""
    keyed = parts.select(group.alias("group_key"), "way")
    areas = region_pieces(keyed, F.col("group_key"), cell_m=cell_m).groupBy(F.col("group_key").alias("of")).agg(F.sum(piece_area()).alias("union_m2"))
    # Sums of many pieces may pass the sum of the parts by rounding.
    single = keyed.groupBy("group_key").agg(F.sum(G.polygon_area(F.col("way"))).alias("parts_m2"))
    return single.join(areas, F.col("group_key").eqNullSafe(F.col("of")), "left").select(
        "group_key", F.least(F.coalesce("union_m2", F.lit(0.0)), "parts_m2").alias("area_m2")
    )


def dissolve(parts: DataFrame, name_col: str = "name", cell_m: float = CELL_M) -> DataFrame:
    """Union of each name's parts: Mercator area, part count and box."""
    stats = parts.groupBy(F.col(name_col).alias("name")).agg(
        F.count(F.lit(1)).alias("n_parts"),
        F.min("xmin").alias("xmin"),
        F.min("ymin").alias("ymin"),
        F.max("xmax").alias("xmax"),
        F.max("ymax").alias("ymax"),
    )
    areas = union_area(parts, F.col(name_col), cell_m)
    return stats.join(areas, F.col("name").eqNullSafe(F.col("group_key"))).select("name", "n_parts", "area_m2", "xmin", "ymin", "xmax", "ymax")


def mask_region(border: DataFrame, cell_m: float = CELL_M) -> DataFrame:
    """What lies outside the union of the border parts, within the mask's frame, in pieces (see ``regions``)."""
    return region_pieces(border, F.lit("border"), MASK_FRAME, cell_m).filter("not inside")


def mask_outside(border: DataFrame, country: str, cell_m: float = CELL_M) -> DataFrame:
    """Area of the frame outside the country's border parts; no row without parts."""
    counts = border.agg(F.count(F.lit(1)).alias("n_parts")).filter("n_parts > 0")
    area = mask_region(border, cell_m).agg(F.sum(piece_area()).alias("area_m2"))
    return counts.join(F.broadcast(area)).select(F.lit(country).alias("country"), "n_parts", "area_m2")
