"""Runnable jobs: each takes a Spark session and a data folder and returns a DataFrame.

A data folder holds the tables as ``<name>.parquet`` (see
:mod:`geodensity.sources.tables`). Every job reads whole tables and selects
exactly the columns it documents; the building blocks live in
``geodensity.operators``, ``geodensity.plans`` and ``geodensity.functions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodensity.functions import geometry as G
from geodensity.functions.viewport import invalid_viewports, valid_views, viewport_bounds
from geodensity.operators import boundaries as B
from geodensity.operators import grid as GR
from geodensity.operators import history as H
from geodensity.operators import layers as L
from geodensity.operators import osm as O
from geodensity.operators import overlay as OV
from geodensity.operators import raster as RS
from geodensity.operators import rings as RG
from geodensity.operators.places import match_places, name_variant_matches, populated_places
from geodensity.plans import density as D
from geodensity.plans import explain as E
from geodensity.plans import imports as IM
from geodensity.plans import render as RD
from geodensity.plans import reports as R
from geodensity.sources.extent import scan_area_extent
from geodensity.sources.pbf import read_osm_pbf
from geodensity.sources.sinks import store_and_reload
from geodensity.sources.tables import Extract, table_path
from geodensity.streaming import changes as CH
from geodensity.session import materialize, output_dir, stream_dir

DEFAULT_COUNTRY = "Valdoria"


def _density(ex: Extract, keep_duplicates: bool = False) -> DataFrame:
    return D.population_density(ex.boundary_polygons, ex.place_points, keep_duplicates)


def _density_table(ex: Extract, keep_duplicates: bool = False) -> DataFrame:
    """The density table without geometry."""
    return D.density_table(ex.boundary_polygons, ex.place_points, keep_duplicates)


def _admin(ex: Extract) -> DataFrame:
    return D.admin_parts(ex.boundary_polygons)


def _admin_rows(ex: Extract) -> DataFrame:
    return D.admin_rows(ex.boundary_polygons)


def _matches(ex: Extract, parts: DataFrame) -> DataFrame:
    return match_places(parts, populated_places(ex.place_points), ex.boundary_polygons)


# --- the density table and its branches -------------------------------------


def population_density(spark: SparkSession, root: str) -> DataFrame:
    """The density table: one row per (part, figure), flagged extremes; stored as a new table version."""
    stored = store_and_reload(_density_table(Extract(spark, root)), "population_density")
    return stored.select(*D.DENSITY_COLUMNS)


def population_density_with_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The density table with rows repeated the way a plain chain of SQL joins over parts and places repeats them."""
    return _density_table(Extract(spark, root), keep_duplicates=True).select(*D.DENSITY_COLUMNS)


def single_part_tag_density(spark: SparkSession, root: str) -> DataFrame:
    """Density of every single-part administrative boundary that carries its own usable figure."""
    parts = _admin_rows(Extract(spark, root)).filter((F.col("n_parts") == 1) & F.col("own_valid"))
    return parts.select(
        "osm_id",
        "name",
        F.col("own_population").alias("population"),
        "area_km2",
        D.density_per_km2(F.col("own_population"), F.col("area_km2")).alias("population_per_km2"),
    )


def _branch(spark: SparkSession, root: str, name: str) -> DataFrame:
    ex = Extract(spark, root)
    branches = D.density_branches(_admin_rows(ex), populated_places(ex.place_points), ex.boundary_polygons)
    return branches[name].select(*D.DENSITY_COLUMNS)


def density_multi_tag(spark: SparkSession, root: str) -> DataFrame:
    """Rows of multi-part boundaries with their own figure, one per part."""
    return _branch(spark, root, "multi_tag")


def density_multi_node(spark: SparkSession, root: str) -> DataFrame:
    """Rows of multi-part boundaries filled from place figures matched exactly once."""
    return _branch(spark, root, "multi_node")


def density_single(spark: SparkSession, root: str) -> DataFrame:
    """Rows of single-part boundaries, from the own figure or else the matching places."""
    return _branch(spark, root, "single")


def density_unknown(spark: SparkSession, root: str) -> DataFrame:
    """Named level-6/8 parts for which no figure was found."""
    return _branch(spark, root, "unknown")


def flag_extremes(spark: SparkSession, root: str) -> DataFrame:
    """The rows at the minimum and maximum density, ties included."""
    return (
        _density_table(Extract(spark, root))
        .filter(F.col("flags").isNotNull())
        .select("osm_id", "part_no", "population", "population_per_km2", "flags")
    )


def with_density(spark: SparkSession, root: str) -> DataFrame:
    """Each tagged administrative part's figure over its own equal-area size."""
    parts = _admin_rows(Extract(spark, root)).filter(F.col("own_valid"))
    return parts.select(
        "osm_id",
        "part_no",
        F.col("own_population").alias("population"),
        F.col("part_km2").alias("area_km2"),
        D.density_per_km2(F.col("own_population"), F.col("part_km2")).alias("population_per_km2"),
    )


# --- parts, figures and matching ---------------------------------------------


def admin_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """Administrative parts at levels 4, 6 and 8, numbered per boundary."""
    return B.admin_boundaries(Extract(spark, root).boundary_polygons).select(
        "osm_id", "part_no", "admin_level", "name", "population"
    )


def part_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per area id, and whether the area has several parts."""
    return B.part_counts(Extract(spark, root).boundary_polygons)


def boundary_areas(spark: SparkSession, root: str) -> DataFrame:
    """Total equal-area km^2 per administrative boundary and name."""
    return B.boundary_areas(_admin_rows(Extract(spark, root))).select("osm_id", "name", "area_km2", "n_parts")


def part_equal_area(spark: SparkSession, root: str) -> DataFrame:
    """Equal-area km^2 of every area part beside its stored Mercator area."""
    return B.part_equal_area(Extract(spark, root).boundary_polygons)


def parse_population_job(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct population text of the area and point tables with its value."""
    ex = Extract(spark, root)
    return R.parse_population_texts(ex.boundary_polygons, ex.place_points)


def populated_places_job(spark: SparkSession, root: str) -> DataFrame:
    """Settlement nodes with a usable population and their Mercator position."""
    return populated_places(Extract(spark, root).place_points).select("osm_id", "name", "place", "population", "x", "y")


def match_places_job(spark: SparkSession, root: str) -> DataFrame:
    """Each administrative part with its same-name settlements strictly inside (null row if none)."""
    ex = Extract(spark, root)
    parts = _admin_rows(ex)
    matches = _matches(ex, parts)
    return parts.select("osm_id", "part_no").join(matches, ["osm_id", "part_no"], "left").select(
        "osm_id", "part_no", "place_osm_id", "population"
    )


def unique_node_populations(spark: SparkSession, root: str) -> DataFrame:
    """Place figure texts matched exactly once over a multi-part boundary without own figure."""
    ex = Extract(spark, root)
    parts = _admin_rows(ex).filter((F.col("n_parts") > 1) & ~F.col("own_valid"))
    matches = _matches(ex, parts)
    return (
        matches.groupBy("osm_id", "population_text")
        .agg(F.count(F.lit(1)).alias("n"), F.min("name").alias("name"))
        .filter(F.col("n") == 1)
        .select("osm_id", "name", F.col("population_text").alias("population"))
    )


def invalid_population_tags(spark: SparkSession, root: str) -> DataFrame:
    """Population tags that are present but unusable; stored as a quarantine table."""
    ex = Extract(spark, root)
    bad = R.invalid_population_tags(B.admin_boundaries(ex.boundary_polygons), ex.place_points)
    return store_and_reload(bad, "population_quarantine")


def explain_unknown_density(spark: SparkSession, root: str) -> DataFrame:
    """For every boundary without a known density, why no population was found."""
    ex = Extract(spark, root)
    return E.explain_unknown_density(ex.boundary_polygons, ex.place_points, _density_table(ex))


def tag_node_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Tagged single-part boundaries whose matching places give another figure."""
    ex = Extract(spark, root)
    parts = _admin_rows(ex)
    return R.tag_node_conflicts(parts, _matches(ex, parts))


def name_variant_matches_job(spark: SparkSession, root: str) -> DataFrame:
    """Places inside an area whose name differs from the area's only by spelling."""
    ex = Extract(spark, root)
    return name_variant_matches(_admin(ex), populated_places(ex.place_points))


# --- summaries ---------------------------------------------------------------


def density_class(spark: SparkSession, root: str) -> DataFrame:
    """Each density row with its map class and fill colour."""
    return L.with_class(_density_table(Extract(spark, root))).select(
        "osm_id", "part_no", "population", "population_per_km2", "class", "fill"
    )


def class_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Rows, parts and boundaries per density class."""
    return R.class_histogram(_density_table(Extract(spark, root)))


def density_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Boundary counts, density range and area per administrative level."""
    return R.density_by_level(_density_table(Extract(spark, root)))


def approx_density_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate deciles and quartiles of the known densities."""
    return R.approx_density_quantiles(_density_table(Extract(spark, root)))


def approx_distinct_place_names(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct names per place kind."""
    return R.approx_distinct_place_names(Extract(spark, root).place_points)


def features_per_tile(spark: SparkSession, root: str) -> DataFrame:
    """Density parts touching each zoom-8 web tile."""
    return R.features_per_tile(_density(Extract(spark, root)), 8)


def admin_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Each municipality's district and state."""
    return R.admin_hierarchy(_admin(Extract(spark, root)))


def top_density_per_state(spark: SparkSession, root: str) -> DataFrame:
    """The ten densest municipalities of each state."""
    ex = Extract(spark, root)
    return R.top_density_per_state(_density(ex), _admin(ex))


def state_population_check(spark: SparkSession, root: str) -> DataFrame:
    """Each district's own figure against the sum of its municipalities' figures."""
    ex = Extract(spark, root)
    return R.state_population_check(_density(ex), _admin(ex))


# --- layers and views --------------------------------------------------------


def draw_order(spark: SparkSession, root: str) -> DataFrame:
    """Painting order of the density rows within the unknown and choropleth layers."""
    return L.draw_order(_density_table(Extract(spark, root))).select(
        "osm_id", "part_no", "population", "layer", "way_area", "draw_rank"
    )


def layer_unknown(spark: SparkSession, root: str) -> DataFrame:
    """Bottom layer: parts without a known density, orange."""
    return L.layer_unknown(_density_table(Extract(spark, root))).select(
        "osm_id", "part_no", "name", "way_area", "fill", "draw_rank"
    )


def layer_choropleth(spark: SparkSession, root: str) -> DataFrame:
    """Main layer: parts with a known density in class colours."""
    return L.layer_choropleth(_density_table(Extract(spark, root))).select(
        "osm_id", "part_no", "population", "population_per_km2", "class", "fill", "draw_rank"
    )


def layer_outlines(spark: SparkSession, root: str) -> DataFrame:
    """White outlines, one row per ring of each known-density part."""
    return L.layer_outlines(_density(Extract(spark, root))).drop("ring")


def layer_borders(spark: SparkSession, root: str) -> DataFrame:
    """Red national border lines."""
    return L.layer_borders(Extract(spark, root).border_lines).drop("way")


def layer_extreme_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labels of the densest and least dense rows, anchored inside their part."""
    return L.layer_extreme_labels(_density(Extract(spark, root))).select(
        "osm_id", "part_no", "population", "flags", "label", "x", "y"
    )


def layer_labels(spark: SparkSession, root: str) -> DataFrame:
    """Name and density label of every density row, anchored inside its part."""
    return L.layer_labels(_density(Extract(spark, root))).select("osm_id", "part_no", "population", "label", "x", "y")


def population_grid(spark: SparkSession, root: str) -> DataFrame:
    """Municipal populations over the 1 km cells of the European equal-area grid."""
    ex = Extract(spark, root)
    return GR.population_grid(ex.boundary_polygons, _density_table(ex))


def interior_points(spark: SparkSession, root: str) -> DataFrame:
    """A point strictly inside every density part."""
    return L.interior_points(_density(Extract(spark, root)))


def distinct_features(spark: SparkSession, root: str) -> DataFrame:
    """Distinct unknown-density features of the density table with its repeated rows."""
    dup = _density_table(Extract(spark, root), keep_duplicates=True)
    return (
        dup.filter(F.col("population_per_km2").isNull())
        .select("osm_id", "part_no", "name", "way_area")
        .distinct()
    )


def viewport_bounds_job(spark: SparkSession, root: str) -> DataFrame:
    """Mercator box, resolution and scale denominator of every drawable view.

    Views that can't be drawn are stored with their reason as the newest version of ``invalid_viewports``.
    """
    views = Extract(spark, root).viewports
    store_and_reload(invalid_viewports(views), "invalid_viewports")
    return viewport_bounds(views)


def visible_layers(spark: SparkSession, root: str) -> DataFrame:
    """The layers each drawable view shows."""
    return L.visible_layers(valid_views(Extract(spark, root).viewports))


def country_border(spark: SparkSession, root: str) -> DataFrame:
    """Border parts of the default country with box and Mercator area."""
    return B.country_border(Extract(spark, root).boundary_polygons, DEFAULT_COUNTRY).drop("way")


def scan_extent(spark: SparkSession, root: str) -> DataFrame:
    """Area rows whose box meets a fixed Mercator extent, with a few columns."""
    return scan_area_extent(spark, root, (-1000000.0, 5000000.0, -800000.0, 5100000.0))


def polygon_summary_columns(way="way"):
    """Flat summary of a polygon column: ring and vertex counts, box and area."""
    w = F.col(way)
    return [
        F.size(w).alias("n_rings"),
        G.n_vertices(w).alias("n_vertices"),
        *G.polygon_bbox_columns(w),
        G.polygon_area(w).alias("area_m2"),
    ]



# --- raw extract ---------------------------------------------------------------


def current_nodes(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every node, all columns."""
    return O.current_versions(Extract(spark, root).osm_nodes)


def project_node_tags(spark: SparkSession, root: str) -> DataFrame:
    """Current nodes carrying any imported tag key, one column per key."""
    return O.project_node_tags(Extract(spark, root).osm_nodes).drop("lon", "lat")


def build_points(spark: SparkSession, root: str) -> DataFrame:
    """Point features: tagged current nodes in Mercator metres."""
    return O.build_points(Extract(spark, root).osm_nodes)


def build_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line features: tagged current ways with node references resolved in order."""
    ex = Extract(spark, root)
    return O.build_lines(ex.osm_ways, ex.osm_nodes).drop("line")


def build_polygons(spark: SparkSession, root: str) -> DataFrame:
    """Area features stitched from relations and closed place ways, one row per outer ring."""
    ex = Extract(spark, root)
    return RG.build_polygons(ex.osm_nodes, ex.osm_ways, ex.osm_relations).drop("way")


def import_extract(spark: SparkSession, root: str) -> DataFrame:
    """Import the raw extract: store point, line and area tables and the unclosed-ring report.

    Relations reported as unclosable are quarantined: written to their own
    table and kept out of the area import. Returns the stored area table.
    """
    ex = Extract(spark, root)
    return IM.import_features(ex.osm_nodes, ex.osm_ways, ex.osm_relations).areas.drop("way")


def regional_extracts(spark: SparkSession, root: str) -> DataFrame:
    """One self-contained extract per state; stored as ``regional_nodes``, ``regional_ways`` and ``regional_relations``.

    Each stored table has the raw table's columns and is partitioned by ``region_id``.
    """
    ex = Extract(spark, root)
    return IM.store_regional_extracts(ex.osm_nodes, ex.osm_ways, ex.osm_relations)


def density_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """From map files to the density table: read a folder of block-format files, import the features, derive the densities.

    The table is stored as the newest version of ``extract_density``, which
    ``geodensity.sources.sinks.current_table`` finds; the features are stored too.
    """
    nodes, ways, relations = (materialize(read_osm_pbf(spark, folder, kind)) for kind in ("node", "way", "relation"))
    return IM.store_density(IM.import_features(nodes, ways, relations)).select(*D.DENSITY_COLUMNS)


def unclosed_rings(spark: SparkSession, root: str) -> DataFrame:
    """Boundary relations with absent member ways or open ring ends."""
    ex = Extract(spark, root)
    return O.unclosed_rings(ex.osm_ways, ex.osm_relations)


def missing_references(spark: SparkSession, root: str) -> DataFrame:
    """References from ways and relations to elements absent from the extract."""
    ex = Extract(spark, root)
    return O.missing_references(ex.osm_nodes, ex.osm_ways, ex.osm_relations)


def duplicate_versions(spark: SparkSession, root: str) -> DataFrame:
    """Node and way ids stored more than once."""
    ex = Extract(spark, root)
    return O.duplicate_versions(ex.osm_nodes, "node").unionByName(O.duplicate_versions(ex.osm_ways, "way"))


def ring_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected groups of ways sharing end nodes."""
    return O.ring_components(Extract(spark, root).osm_ways)


def to_mercator(spark: SparkSession, root: str) -> DataFrame:
    """Current nodes in Mercator metres and back to degrees."""
    return O.mercator_round_trip(Extract(spark, root).osm_nodes)


# --- views and rendering -----------------------------------------------------------


def features_in_view(spark: SparkSession, root: str) -> DataFrame:
    """Each drawable view paired with the density parts whose box meets it."""
    ex = Extract(spark, root)
    return RD.features_in_view(valid_views(ex.viewports), _density(ex))


def rasterize_fills(spark: SparkSession, root: str) -> DataFrame:
    """Per view, the pixels whose centre lies strictly inside each density part."""
    ex = Extract(spark, root)
    return RD.rasterize_fills(valid_views(ex.viewports), _density(ex))


def composite_pixels(spark: SparkSession, root: str) -> DataFrame:
    """Every pixel of every drawable view with its topmost fill colour."""
    ex = Extract(spark, root)
    return RS.run_pixels(RD.composite(valid_views(ex.viewports), _density(ex))).select("view_id", "px", "py", "fill")


def view_colour_counts(spark: SparkSession, root: str) -> DataFrame:
    """Pixels per colour in every drawable view."""
    ex = Extract(spark, root)
    return RS.colour_counts(RD.composite(valid_views(ex.viewports), _density(ex)))


def rasterize_strokes(spark: SparkSession, root: str) -> DataFrame:
    """Per view, the pixels each outline ring and national border line covers."""
    ex = Extract(spark, root)
    return RD.rasterize_strokes(valid_views(ex.viewports), _density(ex), ex.border_lines)


def render_tiles(spark: SparkSession, root: str, country: str = DEFAULT_COUNTRY, z: int = 8) -> DataFrame:
    """PNG web tiles at zoom 8 over the country's box, written as z/x/y.png files."""
    ex = Extract(spark, root)
    boxes = B.country_border(ex.boundary_polygons, country).select("xmin", "ymin", "xmax", "ymax")
    out = output_dir(spark, "tiles")
    return RD.render_tiles(boxes, _density(ex), z, out)


def render_map(spark: SparkSession, root: str, view_id: int | None = None) -> DataFrame:
    """A poster PNG of one view (the lowest drawable view id unless given)."""
    ex = Extract(spark, root)
    views = valid_views(ex.viewports)
    chosen = F.lit(view_id) if view_id is not None else views.select(F.min("view_id")).scalar()
    return RD.render_map(views.filter(F.col("view_id") == chosen), _density(ex), ex.border_lines)


# --- country overlay -------------------------------------------------------------


def _border(ex: Extract, country: str) -> DataFrame:
    return B.country_border(ex.boundary_polygons, country)


def within_country(spark: SparkSession, root: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Administrative parts lying wholly inside one part of the country's border."""
    ex = Extract(spark, root)
    candidates = B.admin_boundaries(ex.boundary_polygons).select(
        "osm_id", "part_no", "way", *G.polygon_bbox_columns(F.col("way"))
    )
    return OV.parts_within(candidates, _border(ex, country))


def population_density_in_country(spark: SparkSession, root: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """The density table cut to parts inside the country's border, flags set afterwards; stored."""
    ex = Extract(spark, root)
    rows = materialize(D.density_rows(ex.boundary_polygons, ex.place_points))
    parts = B.with_geometry(rows.dropDuplicates(["osm_id", "part_no"]), ex.boundary_polygons).select(
        "osm_id", "part_no", "way", *G.polygon_bbox_columns(F.col("way"))
    )
    inside = OV.parts_within(parts, _border(ex, country))
    kept = rows.join(inside, ["osm_id", "part_no"], "left_semi")
    flagged = D.flag_extremes(kept)
    return store_and_reload(flagged, "population_density_in_country").select(*D.DENSITY_COLUMNS)


def dissolve_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """Union of the level-2 border parts of each name, with area and box."""
    parts = B.number_parts(Extract(spark, root).boundary_polygons).filter(B.is_admin(("2",)))
    boxed = parts.drop("xmin", "ymin", "xmax", "ymax").select("*", *G.polygon_bbox_columns(F.col("way")))
    return OV.dissolve(boxed)


def country_mask(spark: SparkSession, root: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Area of the world frame outside the country's border, to be painted white."""
    return OV.mask_outside(_border(Extract(spark, root), country), country)


def dissolve_tiles(spark: SparkSession, root: str, country: str = DEFAULT_COUNTRY, z: int = 8) -> DataFrame:
    """The country's map tiles with everything outside its merged border masked white, written as z/x/y.png files."""
    ex = Extract(spark, root)
    return RD.dissolve_tiles(materialize(_border(ex, country)), _density(ex), z, output_dir(spark, "masked_tiles"))


# --- change feed -------------------------------------------------------------------


def apply_changes(spark: SparkSession, root: str) -> DataFrame:
    """Merge the change feed into the raw tables; store merged node, way and relation tables."""
    ex = Extract(spark, root)
    merged = materialize(CH.merged_elements(ex.osm_nodes, ex.osm_ways, ex.osm_relations, ex.element_changes))
    for name, table in zip(("nodes", "ways", "relations"), CH.element_tables(merged)):
        store_and_reload(table, f"merged_{name}")
    return merged


def density_change_report(spark: SparkSession, root: str) -> DataFrame:
    """What the change feed did to each boundary's parts, populations and densities.

    The raw extract is imported and its density table stored; then the feed is merged, the result imported, and the new
    density table stored in place of the old one. Relations that no longer close are in ``merged_unclosed_rings``.
    """
    ex = Extract(spark, root)
    old = IM.store_density(IM.import_features(ex.osm_nodes, ex.osm_ways, ex.osm_relations))
    merged = CH.merged_elements(ex.osm_nodes, ex.osm_ways, ex.osm_relations, ex.element_changes)
    new = IM.store_density(IM.import_features(*CH.element_tables(merged), prefix="merged_", current=True))
    return R.density_changes(old, new)


def population_history(spark: SparkSession, root: str) -> DataFrame:
    """The periods during which each element had one population figure."""
    ex = Extract(spark, root)
    return H.population_history(ex.osm_nodes, ex.osm_ways, ex.osm_relations, ex.element_changes)


def changed_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """Boundary relations whose area must be rebuilt because the feed touched them."""
    ex = Extract(spark, root)
    return CH.changed_boundaries(ex.osm_ways, ex.osm_relations, ex.element_changes)


def changes_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Streaming monitor: distinct changes and elements per event-time hour, kind and action; a later run goes on."""
    feed = table_path(root, "element_changes")
    return CH.run_changes_per_hour(spark, feed, stream_dir(spark, "changes_per_hour", feed))


def stream_element_state(spark: SparkSession, root: str) -> DataFrame:
    """Streaming latest state per element from the change feed; a later run reads only what is new."""
    feed = table_path(root, "element_changes")
    return CH.run_element_state(spark, feed, stream_dir(spark, "element_state", feed))


def impute_missing_population(spark: SparkSession, root: str) -> DataFrame:
    """Estimated populations for unknown-density boundaries from their state's known densities."""
    ex = Extract(spark, root)
    return R.impute_missing_population(_density(ex), _admin(ex))
