"""Spatial join building blocks: grid-cell keys instead of cartesian products.

Spark has no spatial index, and a join on a box-overlap predicate alone
plans as a nested loop over all pairs. Every spatial join here instead
gives both sides integer grid-cell keys and joins on them, so the work is a
hash/sort-merge equi-join whose partitions are bounded by the data in one
cell. Exact geometric tests run afterwards on the few candidate pairs.

A box that covers several cells is exploded into one row per cell; a pair of
boxes that meet in several cells is kept only in the cell that holds the
lower-left corner of their overlap, so no ``distinct`` is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default cell side in Mercator metres: a level-8 area covers one or two
# cells, a large state some hundreds.
DEFAULT_CELL_M = 20000.0


def cell_index(v: Column, cell_m: float) -> Column:
    return F.floor(v / F.lit(cell_m)).cast("long")


def box_cells(xmin: Column, ymin: Column, xmax: Column, ymax: Column, cell_m: float) -> Column:
    """``array<struct<cx, cy>>`` of all grid cells a closed box meets."""
    return F.flatten(
        F.transform(
            F.sequence(cell_index(xmin, cell_m), cell_index(xmax, cell_m)),
            lambda cx: F.transform(
                F.sequence(cell_index(ymin, cell_m), cell_index(ymax, cell_m)),
                lambda cy: F.struct(cx.alias("cx"), cy.alias("cy")),
            ),
        )
    )


def explode_box_cells(df: DataFrame, cell_m: float, prefix: str = "") -> DataFrame:
    """One row per (row, cell) for rows with ``{prefix}xmin .. {prefix}ymax`` columns."""
    def c(n: str) -> Column:
        return F.col(f"{prefix}{n}")

    return df.withColumn(
        "_cell", F.explode(box_cells(c("xmin"), c("ymin"), c("xmax"), c("ymax"), cell_m))
    ).select("*", F.col("_cell.cx").alias("cx"), F.col("_cell.cy").alias("cy")).drop("_cell")


def boxes_meet(a: str, b: str) -> Column:
    """Closed overlap of two boxes given by column prefixes (touching counts)."""
    return (
        (F.col(f"{a}xmin") <= F.col(f"{b}xmax"))
        & (F.col(f"{b}xmin") <= F.col(f"{a}xmax"))
        & (F.col(f"{a}ymin") <= F.col(f"{b}ymax"))
        & (F.col(f"{b}ymin") <= F.col(f"{a}ymax"))
    )


def box_join(
    left: DataFrame,
    right: DataFrame,
    left_prefix: str,
    right_prefix: str,
    cell_m: float = DEFAULT_CELL_M,
    extra_keys: tuple[tuple[str, str], ...] = (),
    cheap: Column | None = None,
    exact: Column | None = None,
) -> DataFrame:
    """All (left, right) pairs whose boxes meet, each pair once.

    Box columns are ``{prefix}xmin`` etc. The two prefixes must differ and
    all other column names must be distinct across the sides. ``extra_keys``
    adds equality keys ``(left_col, right_col)`` to the cell key. ``cheap``
    and ``exact`` are further pair conditions; ``exact`` (a costly
    geometric test) is only evaluated for pairs that pass the box test, the
    one-cell-per-pair test and ``cheap``.
    """
    lc = explode_box_cells(left, cell_m, left_prefix)
    rc = explode_box_cells(right, cell_m, right_prefix).withColumnRenamed("cx", "_rcx").withColumnRenamed(
        "cy", "_rcy"
    )
    keys = (F.col("cx") == F.col("_rcx")) & (F.col("cy") == F.col("_rcy"))
    for lk, rk in extra_keys:
        keys = keys & (lc[lk] == rc[rk])
    lx = F.greatest(F.col(f"{left_prefix}xmin"), F.col(f"{right_prefix}xmin"))
    ly = F.greatest(F.col(f"{left_prefix}ymin"), F.col(f"{right_prefix}ymin"))
    owner = (F.col("cx") == cell_index(lx, cell_m)) & (F.col("cy") == cell_index(ly, cell_m))
    residual = boxes_meet(left_prefix, right_prefix) & owner
    if cheap is not None:
        residual = residual & cheap
    if exact is not None:
        residual = guarded(residual, exact)
    joined = lc.join(rc, keys & residual, "inner")
    return joined.drop("cx", "cy", "_rcx", "_rcy")


def guarded(cheap: Column, exact: Column) -> Column:
    """``cheap AND exact``, with ``exact`` evaluated only where ``cheap`` holds.

    Catalyst may fold a filter into the join condition above it and reorder
    conjuncts; a CASE keeps an expensive geometric test behind the box and
    de-duplication tests whatever the final order.
    """
    return F.when(cheap, exact).otherwise(F.lit(False))
