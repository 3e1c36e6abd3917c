"""Unions of areas, and what lies outside them, as regions that can be measured and painted.

A region is a table of pieces: trapezoids with level bottom and top (``y0``, ``y1``) and the x of their left
and right sides at both heights. Pieces touch but don't overlap.

The plane is cut into square cells. Each part says for every cell that its edges meet whether the cell's
lower left corner is inside; the cells between are wholly inside or outside and need no geometry. Where a
cell isn't wholly inside some part, a sweep from bottom to top cuts it at every height where something
changes. A task holds the edges of one cell, so borders may gain any detail: smaller cells then share the work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geodensity.functions import geometry as G
from geodensity.functions.projection import MERCATOR_HALF_WORLD
from geodensity.session import materialize

CELL_M = 16384.0
# Cell borders lie off round coordinates, which mapped borders often follow.
_SHIFT = 1234.56789
# Edges less than this apart count as touching, not crossing.
_TOUCH = 1e-6
_PIECE = "group_key string, inside boolean, y0 double, y1 double, left0 double, right0 double, left1 double, right1 double"
PIECE_COLUMNS = ["group_key", "inside", "y0", "y1", "left0", "right0", "left1", "right1"]


def _cell(v: Column, cell_m: float) -> Column:
    return F.floor((v - _SHIFT) / cell_m)


def _side(cell: Column, cell_m: float) -> Column:
    return cell * F.lit(cell_m) + _SHIFT


def _cell_edges(parts: DataFrame, group: Column, cell_m: float) -> DataFrame:
    """Every edge in each cell that it meets, beside ``turn``: the first cell of the row whose lower left corner
    lies right of where the edge crosses the row's lower border (null if it doesn't)."""
    keyed = parts.select(group.alias("group_key"), F.monotonically_increasing_id().alias("part"), G.polygon_segments(F.col("way")).alias("edges"))
    edges = keyed.select("group_key", "part", F.explode("edges").alias("e")).select("group_key", "part", "e.ax", "e.ay", "e.bx", "e.by")
    low, high = F.least("ay", "by"), F.greatest("ay", "by")
    rows = edges.filter("ax != bx or ay != by").withColumn("cy", F.explode(F.sequence(_cell(low, cell_m), _cell(high, cell_m))))

    def x_at(y: Column) -> Column:
        slope = (F.col("bx") - F.col("ax")) / F.nullif(F.col("by") - F.col("ay"), F.lit(0.0))
        return F.when(F.col("ay") == F.col("by"), F.col("ax")).otherwise(F.least(F.greatest(F.col("ax") + (y - F.col("ay")) * slope, F.least("ax", "bx")), F.greatest("ax", "bx")))

    bottom = _side(F.col("cy"), cell_m)
    level = F.col("ay") == F.col("by")
    ends = F.when(level, F.array("ax", "bx")).otherwise(F.array(x_at(F.greatest(low, bottom)), x_at(F.least(high, bottom + cell_m))))
    crosses = (F.col("ay") > bottom) != (F.col("by") > bottom)
    turn = F.when(crosses, F.ceil((x_at(bottom) - _SHIFT) / cell_m)).alias("turn")
    placed = rows.select("*", turn, F.array_min(ends).alias("west"), F.array_max(ends).alias("east"))
    cells = F.sequence(_cell(F.col("west") - _TOUCH, cell_m), _cell(F.col("east") + _TOUCH, cell_m))
    return placed.select("*", F.posexplode(cells).alias("nth", "cx")).drop("west", "east")


def _crossings(lo: float, hi: float, bottom: np.ndarray, top: np.ndarray) -> np.ndarray:
    """Heights between ``lo`` and ``hi`` where edges cross, given their x at both."""
    if len(bottom) < 2:
        return np.zeros(0)
    order = np.argsort(bottom + top)
    bottom, top = bottom[order], top[order]
    if (np.diff(bottom) > -_TOUCH).all() and (np.diff(top) > -_TOUCH).all():
        return np.zeros(0)
    gap0, gap1 = bottom[:, None] - bottom, top[:, None] - top
    crossed = (gap0 > _TOUCH) & (gap1 < -_TOUCH)
    return lo + (hi - lo) * (gap0 / np.where(crossed, gap0 - gap1, 1))[crossed]


def sweep_cell(edges: pd.DataFrame, x0: float, y0: float, size: float, cx: int) -> Iterator[tuple]:
    """Pieces (inside, y0, y1, left0, right0, left1, right1) that tile one cell.

    ``edges`` has ``part, ax, ay, bx, by``, ``turn`` and ``corner``: whether the cell's corner (x0, y0) is in the part.
    """
    x1, y1 = x0 + size, y0 + size
    parts, part = np.unique(edges["part"].to_numpy(), return_inverse=True)
    corner = np.zeros(len(parts), dtype=bool)
    corner[part] = edges["corner"].to_numpy(dtype=bool)
    ax, ay, bx, by = (edges[c].to_numpy(dtype=float) for c in ("ax", "ay", "bx", "by"))
    turn = edges["turn"].to_numpy(dtype=float)

    # Where edges cross the cell's left side, above its corner: the part's state changes there.
    crosses = (ax > x0) != (bx > x0)
    with np.errstate(divide="ignore", invalid="ignore"):
        rise = (by - ay) / (bx - ax)
        at_left, at_right = ay + (x0 - ax) * rise, ay + (x1 - ax) * rise
        per_y = (bx - ax) / (by - ay)
    above = np.where(np.isnan(turn), ay > y0, (turn <= cx) == (rise > 0))
    left_y, left_part = at_left[crosses & above], part[crosses & above]
    right_y = at_right[(ax > x1) != (bx > x1)]

    low, high = np.minimum(ay, by), np.maximum(ay, by)
    heights = np.concatenate([ay, by, left_y, right_y])
    cuts = np.unique(np.concatenate([[y0, y1], heights[(heights > y0) & (heights < y1)]]))

    def x_of(which: np.ndarray, y: float) -> np.ndarray:
        return np.clip(ax[which] + (y - ay[which]) * per_y[which], np.minimum(ax, bx)[which], np.maximum(ax, bx)[which])

    for lo, hi in zip(cuts[:-1], cuts[1:]):
        active = np.flatnonzero((low <= lo) & (high >= hi) & (low < high))
        inner = _crossings(lo, hi, x_of(active, lo), x_of(active, hi))
        levels = np.unique(np.concatenate([[lo, hi], inner]))
        state = corner ^ (np.bincount(left_part[left_y < (lo + hi) / 2], minlength=len(parts)) % 2 == 1)
        for a, b in zip(levels[:-1], levels[1:]):
            bottom, top = np.clip(x_of(active, a), x0, x1), np.clip(x_of(active, b), x0, x1)
            middle = x_of(active, (a + b) / 2)
            inside, depth, start = state.copy(), int(state.sum()), (x0, x0)
            for i in np.argsort(middle):
                if middle[i] <= x0:
                    continue
                if middle[i] >= x1:
                    break
                p = part[active[i]]
                before, inside[p] = depth > 0, not inside[p]
                depth += 1 if inside[p] else -1
                if before != (depth > 0):
                    yield before, a, b, start[0], bottom[i], start[1], top[i]
                    start = bottom[i], top[i]
            yield depth > 0, a, b, start[0], x1, start[1], x1


def _sweep(cell_m: float):
    def sweep(edges: pd.DataFrame) -> pd.DataFrame:
        key, cx, cy = edges["group_key"].iloc[0], int(edges["cx"].iloc[0]), int(edges["cy"].iloc[0])
        pieces = [(key, *p) for p in sweep_cell(edges, cx * cell_m + _SHIFT, cy * cell_m + _SHIFT, cell_m, cx) if p[4] > p[3] or p[6] > p[5]]
        return pd.DataFrame(pieces, columns=PIECE_COLUMNS)

    return sweep


def _box(inside: Column, first: Column, end: Column, cell_m: float) -> list[Column]:
    """A piece that fills the cells from ``first`` to before ``end`` of row ``cy``."""
    bottom, west, east = _side(F.col("cy"), cell_m), _side(first, cell_m), _side(end, cell_m)
    values = [F.col("group_key"), inside, bottom, bottom + cell_m, west, east, west, east]
    return [v.alias(c) for v, c in zip(values, PIECE_COLUMNS)]


def region_pieces(parts: DataFrame, group: Column, frame: tuple[float, float, float, float] | None = None, cell_m: float = CELL_M) -> DataFrame:
    """The union of each group's polygons (``way``), and with ``frame`` also the rest of that box.

    Returns pieces with ``group_key`` (null is a group of its own) and ``inside``: true for the union. Rings of a part
    combine by the even-odd rule. Parts without area add nothing. ``frame`` is (xmin, ymin, xmax, ymax); without it,
    pieces outside the union cover just some of the surroundings and are left out.
    """
    edges = materialize(_cell_edges(parts, group, cell_m))
    row = ["group_key", "cy"]

    # Each part: is the corner of a cell inside, and which cells between its edges are wholly inside?
    marks = edges.filter("turn is not null and nth = 0").select(*row, "part", F.col("turn").alias("cx"), F.lit(1).alias("turns"), F.lit(False).alias("met"))
    marks = marks.unionAll(edges.select(*row, "part", "cx", F.lit(0), F.lit(True)))
    along = Window.partitionBy(*row, "part").orderBy("cx")
    cells = marks.groupBy(*row, "part", "cx").agg(F.sum("turns").alias("turns"), F.max("met").alias("met"))
    cells = cells.withColumn("corner", F.sum("turns").over(along) % 2 == 1).withColumn("next", F.lead("cx").over(along))
    cells = materialize(cells.drop("turns"))
    first = F.col("cx") + F.col("met").cast("int")
    runs = cells.filter(F.col("corner") & (first < F.col("next"))).select(*row, first.alias("first"), F.col("next").alias("end"))

    # Each group: cells inside any part, cells that need a sweep, and what lies between.
    steps = runs.select(*row, F.col("first").alias("cx"), F.lit(1).alias("step"), F.lit(False).alias("met"))
    steps = steps.unionAll(runs.select(*row, "end", F.lit(-1), F.lit(False))).unionAll(cells.filter("met").select(*row, "cx", F.lit(0), F.lit(True)))
    across = Window.partitionBy(*row).orderBy("cx")
    groups = steps.groupBy(*row, "cx").agg(F.sum("step").alias("step"), F.max("met").alias("met"))
    groups = materialize(groups.withColumn("full", F.sum("step").over(across) > 0).withColumn("next", F.lead("cx").over(across)))

    swept = groups.filter("met and not full").select(F.col("group_key").alias("of_group"), F.col("cy").alias("of_cy"), F.col("cx").alias("of_cx"))
    here = F.col("group_key").eqNullSafe(F.col("of_group")) & (F.col("cy") == F.col("of_cy")) & (F.col("cx") == F.col("of_cx"))
    corners = cells.filter("met").join(swept, here, "left_semi").select("part", "cy", "cx", "corner")
    pieces = edges.join(corners, ["part", "cy", "cx"]).groupBy("group_key", "cy", "cx").applyInPandas(_sweep(cell_m), _PIECE)
    boxes = groups.filter("full").select(*_box(F.lit(True), F.col("cx"), F.col("next"), cell_m))
    if frame is None:
        return pieces.filter("inside").unionAll(boxes)

    # Outside: gaps in a row, the row's ends, and rows that no part meets.
    x0, y0, x1, y1 = (int((v - _SHIFT) // cell_m) for v in frame)
    gap = F.col("cx") + F.col("met").cast("int")
    gaps = groups.filter(~F.col("full") & (gap < F.coalesce("next", F.lit(x1 + 1)))).select(*_box(F.lit(False), gap, F.coalesce("next", F.lit(x1 + 1)), cell_m))
    starts = groups.groupBy(*row).agg(F.min("cx").alias("least"))
    every = groups.select("group_key").distinct().withColumn("cy", F.explode(F.sequence(F.lit(y0).cast("long"), F.lit(y1).cast("long"))))
    of = starts.select(F.col("group_key").alias("of_group"), F.col("cy").alias("of_cy"), "least")
    rows = every.join(of, F.col("group_key").eqNullSafe(F.col("of_group")) & (F.col("cy") == F.col("of_cy")), "left")
    before = rows.select(*_box(F.lit(False), F.lit(x0).cast("long"), F.coalesce("least", F.lit(x1 + 1)), cell_m))
    return clip_pieces(pieces.unionAll(boxes).unionAll(gaps).unionAll(before), frame)


def clip_pieces(pieces: DataFrame, frame: tuple[float, float, float, float]) -> DataFrame:
    """The pieces inside a box. Slanted sides that cross the box's left or right side are cut at their ends only."""
    x0, y0, x1, y1 = map(F.lit, frame)
    low, high = F.greatest("y0", y0), F.least("y1", y1)

    def x_at(side: str, y: Column) -> Column:
        share = (y - F.col("y0")) / (F.col("y1") - F.col("y0"))
        return F.least(F.greatest(F.col(f"{side}0") + share * (F.col(f"{side}1") - F.col(f"{side}0")), x0), x1)

    sides = [x_at(side, y).alias(f"{side}{i}") for i, y in enumerate((low, high)) for side in ("left", "right")]
    clipped = pieces.filter(low < high).select("group_key", "inside", low.alias("y0"), high.alias("y1"), *sides)
    return clipped.filter("left0 < right0 or left1 < right1")


def piece_area() -> Column:
    """Area of a piece."""
    return (F.col("y1") - F.col("y0")) * (F.col("right0") - F.col("left0") + F.col("right1") - F.col("left1")) / 2


def tile_spans(pieces: DataFrame, z: int, tile_px: int = 256) -> DataFrame:
    """Pixels of web tiles at zoom ``z`` whose centres lie in the pieces: rows (x, y, py, px_lo, px_hi) with both ends included.

    Tiles and pixels follow from the coordinates alone, so pieces meet no list of tiles. Centres on an edge are inside.
    """
    res, half = 2 * MERCATOR_HALF_WORLD / 2**z / tile_px, MERCATOR_HALF_WORLD
    last = tile_px * 2**z - 1

    def within(v: Column) -> Column:
        return F.least(F.greatest(v, F.lit(0)), F.lit(last))

    top, bottom = F.ceil((half - F.col("y1")) / res - 0.5), F.floor((half - F.col("y0")) / res - 0.5)
    rows = pieces.filter((top <= bottom) & (bottom >= 0) & (top <= last)).withColumn("row", F.explode(F.sequence(within(top), within(bottom))))
    share = (half - (F.col("row") + 0.5) * res - F.col("y0")) / (F.col("y1") - F.col("y0"))
    left, right = (F.col(f"{side}0") + share * (F.col(f"{side}1") - F.col(f"{side}0")) for side in ("left", "right"))
    first, end = F.ceil((left + half) / res - 0.5), F.floor((right + half) / res - 0.5)
    spans = rows.select("row", within(first).alias("first"), within(end).alias("end"), (first <= end).alias("any")).filter("any")
    tiles = spans.withColumn("x", F.explode(F.sequence(F.floor(F.col("first") / tile_px), F.floor(F.col("end") / tile_px))))
    return tiles.select(
        F.col("x").cast("int").alias("x"),
        F.floor(F.col("row") / tile_px).cast("int").alias("y"),
        (F.col("row") % tile_px).cast("int").alias("py"),
        F.greatest(F.col("first") - F.col("x") * tile_px, F.lit(0)).cast("int").alias("px_lo"),
        F.least(F.col("end") - F.col("x") * tile_px, F.lit(tile_px - 1)).cast("int").alias("px_hi"),
    )
