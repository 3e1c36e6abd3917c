"""Area parts: numbering, selection, counting and measuring.

The imported area table has one row per outer ring, so a boundary with
islands has several rows under one ``osm_id``. These jobs give each row a
stable ``part_no``, pick the administrative parts the density map uses and
measure their true size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geodensity.functions import geometry as G
from geodensity.operators.ranking import global_rank
from geodensity.session import materialize

DENSITY_LEVELS = ("4", "6", "8")
# Tag columns that order parts of one id whose ring-0 boxes and areas are equal.
TIE_BREAK_TAGS = ("admin_level", "boundary", "name", "population", "place")
UNKNOWN_LEVELS = ("6", "8")


def _part_order(polygons: DataFrame) -> list:
    tags = [F.col(c).asc_nulls_first() for c in TIE_BREAK_TAGS if c in polygons.columns]
    return [
        F.col("osm_id"),
        F.col("xmin"),
        F.col("ymin"),
        F.col("xmax"),
        F.col("ymax"),
        F.col("way_area"),
        *tags,
        F.col("_geom_hash"),
    ]


def _with_row_key(polygons: DataFrame) -> DataFrame:
    """``polygons`` with ``row_key``, a hash of all columns; nulls count, so rows that differ anywhere have different keys."""
    columns = sorted(polygons.columns)
    return polygons.withColumn("row_key", F.xxhash64(*columns, *[F.isnull(c) for c in columns]))


def numbered_rows(polygons: DataFrame, extra: dict | None = None) -> DataFrame:
    """The rows of the area table without their geometry, numbered; see :func:`number_parts`.

    ``row_key`` leads back to the geometry with :func:`with_geometry`. The table is stored, so it is cheap to read again.
    """
    ring0 = F.try_element_at(F.col("way"), F.lit(1))
    tags = [c for c in TIE_BREAK_TAGS if c in polygons.columns]
    extras = [col.alias(name) for name, col in (extra or {}).items()]
    keyed = _with_row_key(polygons)
    slim = materialize(keyed.select("osm_id", "row_key", "way_area", *tags, *G.bbox_columns(ring0), F.xxhash64("way").alias("_geom_hash"), *extras))
    ranked = global_rank(slim, _part_order(slim), "_g")
    centre = F.struct(((F.col("xmin") + F.col("xmax")) / 2).alias("x"), ((F.col("ymin") + F.col("ymax")) / 2).alias("y"))
    per_id = ranked.groupBy("osm_id").agg(
        F.min("_g").alias("_g0"),
        F.min(F.struct("_g", centre.alias("centre"))).alias("_first"),
        F.count(F.lit(1)).alias("n_rows"),
        *[F.sum(name).alias(f"sum_{name}") for name in (extra or {})],
    )
    return (
        ranked.join(per_id, "osm_id")
        .withColumn("part_no", (F.col("_g") - F.col("_g0") + 1).cast("int"))
        .withColumn("first_x", F.col("_first.centre.x"))
        .withColumn("first_y", F.col("_first.centre.y"))
        .drop("_g", "_g0", "_first", "_geom_hash")
    )


def with_geometry(rows: DataFrame, polygons: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``polygons`` that they lack, joined by ``osm_id`` and ``row_key``."""
    missing = [c for c in polygons.columns if c not in rows.columns]
    return rows.join(_with_row_key(polygons).select("osm_id", "row_key", *missing), ["osm_id", "row_key"])


def number_parts(polygons: DataFrame, extra: dict | None = None) -> DataFrame:
    """Add ``part_no`` (1, 2, ... per ``osm_id``), ``n_rows``, ring 0's box and part 1's centre.

    Parts are ranked by ring 0's (xmin, ymin, xmax, ymax) among all rows of
    the id, before any tag filter, so the numbering does not depend on which
    subset a job looks at. Exact box ties fall back to the stored Mercator
    area, then the tag texts (nulls first), then a hash of the geometry,
    which keeps the order deterministic. ``first_x`` and ``first_y`` are the
    centre of the box of the id's part 1, whatever its tags.

    One path serves ids of every size: rows without their geometry get a
    global rank from a range-partitioned sort, which spreads one id over many
    tasks, minus the id's first rank, and are joined back by id and row hash.
    ``extra`` maps names to columns that are computed once per row and also
    summed per id as ``sum_<name>``.
    """
    return with_geometry(numbered_rows(polygons, extra), polygons).drop("row_key")


def is_admin(levels: Sequence[str] = DENSITY_LEVELS):
    """Predicate: ``boundary`` exactly 'administrative' at one of ``levels``."""
    return (F.col("boundary") == "administrative") & F.col("admin_level").isin(list(levels))


def admin_boundaries(polygons: DataFrame, levels: Sequence[str] = DENSITY_LEVELS) -> DataFrame:
    """Numbered administrative parts at the given levels (text comparison)."""
    return number_parts(polygons).filter(is_admin(levels))


def part_counts(polygons: DataFrame) -> DataFrame:
    """Rows per ``osm_id`` over the whole table; ``multi`` when there are several.

    Only the id column is read, and the count is combined map-side, so a
    boundary with very many rows costs no more than any other.
    """
    return (
        polygons.select("osm_id")
        .groupBy("osm_id")
        .agg(F.count(F.lit(1)).alias("n_parts"))
        .withColumn("multi", F.col("n_parts") > 1)
    )


def with_equal_area_column():
    """The part's EPSG:3035 area in km^2, as a column of ``way``."""
    return G.equal_area_km2(F.col("way"))


def with_equal_area(parts: DataFrame) -> DataFrame:
    """Add ``part_km2``: the part's EPSG:3035 area in km^2."""
    return parts.withColumn("part_km2", with_equal_area_column())


def boundary_areas(admin_parts: DataFrame, by_name: bool = True) -> DataFrame:
    """Total equal-area km^2 per boundary (and name), with its part count.

    ``admin_parts`` must carry ``part_km2`` (see :func:`with_equal_area`).
    """
    keys = ["osm_id", "name"] if by_name else ["osm_id"]
    return admin_parts.groupBy(*keys).agg(
        F.sum("part_km2").alias("area_km2"), F.count(F.lit(1)).alias("n_parts")
    )


def part_equal_area(polygons: DataFrame) -> DataFrame:
    """Every area part with its equal-area km^2 and its stored Mercator area."""
    return with_equal_area(number_parts(polygons)).select(
        "osm_id",
        "part_no",
        F.col("part_km2").alias("area_km2"),
        F.col("way_area").cast("double").alias("way_area"),
    )


def country_border(polygons: DataFrame, country: str) -> DataFrame:
    """Level-2 administrative parts carrying exactly the given name."""
    return (
        number_parts(polygons)
        .filter(is_admin(("2",)) & (F.col("name") == country))
        .select(
            "osm_id",
            "part_no",
            *G.polygon_bbox_columns(F.col("way")),
            G.polygon_area(F.col("way")).alias("area_m2"),
            "way",
        )
    )
