"""Planar geometry on nested arrays, as native Spark expressions.

Encoding (see the README):

* point   ``struct<x: double, y: double>``
* line    ``array<point>``
* polygon ``array<array<point>>`` -- closed rings, ring 0 is the outer ring,
  the others are holes.

All functions return :class:`~pyspark.sql.Column` objects built from
higher-order functions (``transform``, ``aggregate``, ``zip_with``,
``exists``), so they run in the JVM, can sit in join conditions and never
need a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from geodensity.functions.projection import laea_polygon


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body`` as a lambda variable.

    Catalyst inlines repeated sub-expressions into lambda bodies, where they
    would be recomputed for every array element; binding them through a
    one-element ``transform`` keeps each one computed once.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def _n_segments(ring: Column) -> Column:
    return F.greatest(F.size(ring) - 1, F.lit(0))


def ring_segments(ring: Column) -> Column:
    """``array<struct<ax, ay, bx, by>>``: consecutive vertex pairs of a ring or line."""
    n = _n_segments(ring)
    return F.zip_with(
        F.slice(ring, 1, n),
        F.slice(ring, 2, n),
        lambda a, b: F.struct(
            a["x"].alias("ax"), a["y"].alias("ay"), b["x"].alias("bx"), b["y"].alias("by")
        ),
    )


def polygon_segments(way: Column) -> Column:
    """All edges of all rings of a polygon."""
    return F.flatten(F.transform(way, ring_segments))


def ring_signed_area2(ring: Column) -> Column:
    """Twice the signed shoelace area, with vertices taken relative to the first.

    Subtracting the first vertex keeps the products small, which preserves
    precision for rings far from the origin.
    """
    x0 = F.try_element_at(ring, F.lit(1))["x"]
    y0 = F.try_element_at(ring, F.lit(1))["y"]
    terms = F.transform(
        ring_segments(ring),
        lambda s: (s["ax"] - x0) * (s["by"] - y0) - (s["bx"] - x0) * (s["ay"] - y0),
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, v: acc + v)


def ring_area(ring: Column) -> Column:
    """Unsigned area of one ring; direction and start vertex do not matter."""
    return F.abs(ring_signed_area2(ring)) / 2


def polygon_area(way: Column) -> Column:
    """Area of the outer ring minus its holes, in the units of the coordinates."""
    def outer_minus_holes(areas: Column) -> Column:
        outer = F.coalesce(F.try_element_at(areas, F.lit(1)), F.lit(0.0))
        holes = F.aggregate(
            F.slice(areas, 2, F.greatest(F.size(areas) - 1, F.lit(0))), F.lit(0.0), lambda a, v: a + v
        )
        return outer - holes

    return F.coalesce(let(F.transform(way, ring_area), outer_minus_holes), F.lit(0.0))


def equal_area_km2(way: Column) -> Column:
    """True size in km^2: the polygon projected to EPSG:3035, straight edges."""
    return polygon_area(laea_polygon(way)) / F.lit(1e6)


def line_length(line: Column) -> Column:
    """Sum of straight segment lengths of a line or ring."""
    n = _n_segments(line)
    lengths = F.zip_with(F.slice(line, 1, n), F.slice(line, 2, n), lambda a, b: F.hypot(b["x"] - a["x"], b["y"] - a["y"]))
    return F.aggregate(lengths, F.lit(0.0), lambda a, v: a + v)


def n_vertices(way: Column) -> Column:
    """Vertex count of a polygon, closing vertices included."""
    return F.aggregate(F.transform(way, F.size), F.lit(0), lambda a, v: a + v)


def _xs(points: Column) -> Column:
    return points["x"]


def _ys(points: Column) -> Column:
    return points["y"]


def bbox_columns(points: Column, prefix: str = "") -> list[Column]:
    """``xmin, ymin, xmax, ymax`` over an ``array<point>``."""
    return [
        F.array_min(_xs(points)).alias(f"{prefix}xmin"),
        F.array_min(_ys(points)).alias(f"{prefix}ymin"),
        F.array_max(_xs(points)).alias(f"{prefix}xmax"),
        F.array_max(_ys(points)).alias(f"{prefix}ymax"),
    ]


def polygon_bbox_columns(way: Column, prefix: str = "") -> list[Column]:
    """Box over all vertices of all rings."""
    return bbox_columns(F.flatten(way), prefix)


def _crosses_ray(s: Column, px: Column, py: Column) -> Column:
    """Half-open crossing rule: the edge straddles y = py and meets the ray to +x."""
    straddles = (s["ay"] > py) != (s["by"] > py)
    x_at = s["ax"] + (py - s["ay"]) * (s["bx"] - s["ax"]) / (s["by"] - s["ay"])
    return F.when(straddles, px < x_at).otherwise(F.lit(False))


def _on_segment(s: Column, px: Column, py: Column) -> Column:
    cross = (s["bx"] - s["ax"]) * (py - s["ay"]) - (s["by"] - s["ay"]) * (px - s["ax"])
    return (
        (cross == 0)
        & (px >= F.least(s["ax"], s["bx"]))
        & (px <= F.greatest(s["ax"], s["bx"]))
        & (py >= F.least(s["ay"], s["by"]))
        & (py <= F.greatest(s["ay"], s["by"]))
    )


def crossing_parity(segments: Column, px: Column, py: Column) -> Column:
    """True when a point has an odd number of edge crossings (even-odd rule)."""
    n = F.aggregate(
        segments,
        F.lit(0),
        lambda acc, s: acc + F.when(_crosses_ray(s, px, py), F.lit(1)).otherwise(F.lit(0)),
    )
    return (n % 2) == 1


def on_boundary(segments: Column, px: Column, py: Column) -> Column:
    return F.exists(segments, lambda s: _on_segment(s, px, py))


def _with_point_and_edges(way: Column, point: Column, test) -> Column:
    """Bind the point and the edge list once per row, then apply ``test(edges, px, py)``."""
    bound = F.struct(point.alias("p"), polygon_segments(way).alias("edges"))
    return let(bound, lambda b: test(b["edges"], b["p"]["x"], b["p"]["y"]))


def contains_point(way: Column, point: Column) -> Column:
    """Strict interior test: false on any edge and inside or on a hole."""
    return _with_point_and_edges(
        way, point, lambda e, px, py: crossing_parity(e, px, py) & ~on_boundary(e, px, py)
    )


def covers_point(way: Column, point: Column) -> Column:
    """Closed test: interior or boundary."""
    return _with_point_and_edges(
        way, point, lambda e, px, py: crossing_parity(e, px, py) | on_boundary(e, px, py)
    )


def scan_crossings(segs: Column, scan_y: Column) -> Column:
    """Sorted x of the edges crossing the horizontal line y = scan_y."""
    return F.array_sort(
        F.filter(
            F.transform(
                segs,
                lambda s: F.when(
                    (s["ay"] > scan_y) != (s["by"] > scan_y),
                    s["ax"] + (scan_y - s["ay"]) * (s["bx"] - s["ax"]) / (s["by"] - s["ay"]),
                ),
            ),
            lambda x: x.isNotNull(),
        )
    )


def _widest_span(xs: Column) -> Column:
    """``struct<w, neg_mid>`` of the widest inside span (leftmost on ties), or null."""
    n_spans = F.floor(F.size(xs) / 2).cast("int")
    spans = F.transform(
        F.sequence(F.lit(0), F.greatest(n_spans - 1, F.lit(0))),
        lambda i: F.struct(
            (F.try_element_at(xs, 2 * i + 2) - F.try_element_at(xs, 2 * i + 1)).alias("w"),
            (-(F.try_element_at(xs, 2 * i + 1) + F.try_element_at(xs, 2 * i + 2)) / 2).alias("neg_mid"),
        ),
    )
    return F.array_max(F.when(n_spans > 0, spans))


def interior_point(way: Column) -> Column:
    """A point strictly inside the polygon, for label anchors.

    A horizontal scan line is placed midway between the vertex heights just
    below and just above the centre of the box, so it passes through no
    vertex. Its crossings with the edges, sorted, bound the inside spans
    (even-odd rule, so holes are outside); the result is the middle of the
    widest span, the leftmost one on ties. Zero-area polygons give null.
    """

    def from_heights(ys: Column) -> Column:
        ymid = (F.array_min(ys) + F.array_max(ys)) / 2
        below = F.array_max(F.filter(ys, lambda y: y <= ymid))
        above = F.array_min(F.filter(ys, lambda y: y > ymid))
        return F.struct(below.alias("below"), above.alias("above"))

    def from_scan_line(band: Column) -> Column:
        scan_y = (band["below"] + band["above"]) / 2
        return let(
            F.struct(scan_y.alias("y"), _widest_span(scan_crossings(polygon_segments(way), scan_y)).alias("best")),
            lambda r: F.when(
                band["above"].isNotNull() & r["best"].isNotNull() & (r["best"]["w"] > 0),
                F.struct((-r["best"]["neg_mid"]).alias("x"), r["y"].alias("y")),
            ),
        )

    heights = F.array_distinct(_ys(F.flatten(way)))
    point = let(let(heights, from_heights), from_scan_line)
    return F.when(polygon_area(way) > 0, point)
