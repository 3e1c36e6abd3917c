"""The population-density table: one lazy plan from area parts and places.

Rules, per administrative boundary (``boundary = 'administrative'``, levels
4, 6 and 8), where *n* is the boundary's number of rows in the whole area
table:

* own figure: a part whose population tag is a usable figure carries it
  (``source = 'tag'``);
* one part, no own figure: each distinct figure of the settlement nodes with
  the same name strictly inside the part (``source = 'node'``);
* several parts, no own figure: each node figure *text* that occurs exactly
  once over all parts of the boundary, given to every part
  (``source = 'node'``);
* named level-6/8 boundaries still without a figure keep one row per part
  with unknown population (``source = 'none'``); others are left out.

``area_km2`` is always the boundary's equal-area size summed over its
administrative parts, so every part carries the whole boundary's figure and
area. The density is ``population / area_km2`` rounded half to even.
Finally the rows at the global minimum and maximum density are flagged.

By default each (osm_id, part_no, population) appears once. With
``keep_duplicates=True`` rows repeat the way a chain of SQL joins produces
them (n rows per part for tagged multi-part boundaries, one row per matching
node, and so on), which is only useful for parity checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geodensity.functions.population import density_per_km2, is_valid_population, parse_population
from geodensity.operators.boundaries import (
    DENSITY_LEVELS,
    UNKNOWN_LEVELS,
    is_admin,
    numbered_rows,
    with_equal_area_column,
    with_geometry,
)
from geodensity.operators.places import match_places, populated_places
from geodensity.session import materialize

DENSITY_COLUMNS = [
    "osm_id",
    "part_no",
    "name",
    "population",
    "area_km2",
    "population_per_km2",
    "flags",
    "source",
]

# Extra columns carried for the map layers: level, boxes and the key that leads to the geometry.
FEATURE_COLUMNS = ["admin_level", "way_area", "row_key", "xmin", "ymin", "xmax", "ymax"]


def admin_rows(polygons: DataFrame) -> DataFrame:
    """Numbered administrative parts with part count, own figure and areas, without their geometry.

    Adds ``n_parts`` (rows of the id in the whole table), ``own_valid``,
    ``own_population``, ``part_km2`` and ``area_km2`` (summed over the
    boundary's administrative parts). The equal-area size is computed once,
    for administrative rows only, and the count and sum come from the same
    per-id aggregate as the numbering.
    """
    km2 = F.when(is_admin(DENSITY_LEVELS), with_equal_area_column())
    admin = numbered_rows(polygons, {"part_km2": km2}).filter(is_admin(DENSITY_LEVELS))
    return admin.select(
        "osm_id",
        "part_no",
        "name",
        "admin_level",
        "population",
        F.col("way_area").cast("double").alias("way_area"),
        "row_key",
        "xmin",
        "ymin",
        "xmax",
        "ymax",
        "first_x",
        "first_y",
        F.col("n_rows").alias("n_parts"),
        is_valid_population(F.col("population")).alias("own_valid"),
        parse_population(F.col("population")).alias("own_population"),
        "part_km2",
        F.col("sum_part_km2").alias("area_km2"),
    )


def admin_parts(polygons: DataFrame) -> DataFrame:
    """:func:`admin_rows` with the parts' geometry as ``way``."""
    return with_geometry(admin_rows(polygons), polygons).drop("row_key")


def _rows(parts: DataFrame, population: Column, source: str) -> DataFrame:
    return parts.select(
        "osm_id",
        "part_no",
        "name",
        population.cast("long").alias("population"),
        "area_km2",
        density_per_km2(population, F.col("area_km2")).alias("population_per_km2"),
        F.lit(None).cast("string").alias("flags"),
        F.lit(source).alias("source"),
        *FEATURE_COLUMNS,
    )


def _match_counts(matches: DataFrame) -> DataFrame:
    return matches.groupBy("osm_id", "part_no").agg(F.count(F.lit(1)).alias("m"))


def _repeat(df: DataFrame, times: Column) -> DataFrame:
    """Repeat each row ``times`` times (at least once)."""
    return df.withColumn("_rep", F.explode(F.sequence(F.lit(1), F.greatest(times, F.lit(1))))).drop("_rep")


def density_branches(
    parts: DataFrame, places: DataFrame, polygons: DataFrame, keep_duplicates: bool = False
) -> dict[str, DataFrame]:
    """The four branches of the density table, before flags.

    ``parts`` is :func:`admin_rows` output, ``places`` is
    :func:`~geodensity.operators.places.populated_places` output, and
    ``polygons`` is the area table with the geometry.
    Returns ``multi_tag``, ``multi_node``, ``single`` and ``unknown``.
    """
    # A part with its own figure needs no place, except to repeat its row once for each.
    matches = materialize(match_places(parts if keep_duplicates else parts.filter(~F.col("own_valid")), places, polygons))
    multi = F.col("n_parts") > 1
    single = F.col("n_parts") == 1

    # Several parts with an own figure.
    multi_tag_parts = parts.filter(multi & F.col("own_valid"))
    if keep_duplicates:
        multi_tag_parts = _repeat(multi_tag_parts, F.col("n_parts"))
    multi_tag = _rows(multi_tag_parts, F.col("own_population"), "tag")

    # Several parts, no own figure: node texts matched exactly once.
    multi_node_parts = parts.filter(multi & ~F.col("own_valid"))
    multi_matches = matches.join(multi_node_parts.select("osm_id", "part_no"), ["osm_id", "part_no"], "left_semi")
    unique_texts = (
        multi_matches.groupBy("osm_id", "population_text")
        .agg(F.count(F.lit(1)).alias("n"), F.first("population").alias("figure"))
        .filter(F.col("n") == 1)
        .select("osm_id", "figure")
    )
    multi_node_src = multi_node_parts.join(unique_texts, "osm_id")
    if keep_duplicates:
        multi_node_src = _repeat(
            multi_node_src.join(_match_counts(multi_matches), ["osm_id", "part_no"], "left"),
            F.coalesce(F.col("m"), F.lit(0)),
        )
    multi_node = _rows(multi_node_src, F.col("figure"), "node")
    if not keep_duplicates:
        multi_node = multi_node.dropDuplicates(["osm_id", "part_no", "population"])

    # One part: own figure, else each matching node figure.
    single_tag_parts = parts.filter(single & F.col("own_valid"))
    single_tag = _rows(single_tag_parts, F.col("own_population"), "tag")
    single_node_parts = parts.filter(single & ~F.col("own_valid"))
    single_figures = matches.select("osm_id", "part_no", F.col("population").alias("figure"))
    if keep_duplicates:
        single_tag = _repeat(
            single_tag.join(_match_counts(matches), ["osm_id", "part_no"], "left"),
            F.coalesce(F.col("m"), F.lit(0)),
        ).drop("m")
    else:
        single_figures = single_figures.distinct()
    single_node = _rows(single_node_parts.join(single_figures, ["osm_id", "part_no"]), F.col("figure"), "node")
    single_rows = single_tag.unionByName(single_node)

    # Named level-6/8 boundaries that got no figure from any branch.
    resolved = (
        multi_tag.select("osm_id")
        .unionByName(multi_node.select("osm_id"))
        .unionByName(single_rows.select("osm_id"))
    )
    unknown_parts = parts.filter(F.col("admin_level").isin(list(UNKNOWN_LEVELS)) & F.col("name").isNotNull()).join(
        resolved, "osm_id", "left_anti"
    )
    unknown = _rows(unknown_parts, F.lit(None).cast("long"), "none")
    return {"multi_tag": multi_tag, "multi_node": multi_node, "single": single_rows, "unknown": unknown}


def density_rows(polygons: DataFrame, points: DataFrame, keep_duplicates: bool = False) -> DataFrame:
    """All density rows before the extremes are flagged, without their geometry.

    The administrative parts, with their areas, feed all four branches, so
    they are computed once and stored in the checkpoint folder first.
    """
    parts = materialize(admin_rows(polygons))
    branches = density_branches(parts, populated_places(points), polygons, keep_duplicates)
    out = branches["multi_tag"]
    for name in ("multi_node", "single", "unknown"):
        out = out.unionByName(branches[name])
    return out


def flag_extremes(rows: DataFrame) -> DataFrame:
    """Set ``flags`` to 'min' at the minimum density and 'max' at the maximum.

    The rows are first stored in the checkpoint folder, so the flags are set
    only after every row exists and the extremes are read from the stored
    density column alone. Both extremes are scalar subqueries: computed once
    and handed to every task as literals, with no join and no
    single-partition window. All tied rows are flagged; 'min' wins when
    both extremes are equal.
    """
    stored = materialize(rows)
    d = F.col("population_per_km2")
    lo = stored.select(F.min("population_per_km2")).scalar()
    hi = stored.select(F.max("population_per_km2")).scalar()
    return stored.withColumn("flags", F.when(d == lo, F.lit("min")).when(d == hi, F.lit("max")))


def density_table(polygons: DataFrame, points: DataFrame, keep_duplicates: bool = False) -> DataFrame:
    """The whole density table with flags, levels and boxes; :func:`population_density` adds the geometry."""
    return flag_extremes(density_rows(polygons, points, keep_duplicates))


def population_density(polygons: DataFrame, points: DataFrame, keep_duplicates: bool = False) -> DataFrame:
    """The density table with each part's geometry as ``way``, for the map layers."""
    return add_geometry(density_table(polygons, points, keep_duplicates), polygons)


def add_geometry(density: DataFrame, polygons: DataFrame) -> DataFrame:
    """Density rows with each part's geometry as ``way``."""
    return with_geometry(density, polygons).select(*DENSITY_COLUMNS, *[c for c in FEATURE_COLUMNS if c != "row_key"], "way")
