"""Each job against its reference SQL, on the small tables and the odd copy."""

import pytest
from helpers import assert_same_rows, duckdb_query, sf_dir

from geodensity import jobs
from geodensity.operators import osm_sql
from geodensity.plans import density_sql as S
from geodensity.streaming import changes_sql

CASES = {
    "population_density": (jobs.population_density, S.POPULATION_DENSITY_SQL),
    "single_part_tag_density": (jobs.single_part_tag_density, S.SINGLE_PART_TAG_DENSITY_SQL),
    "density_multi_tag": (jobs.density_multi_tag, S.DENSITY_MULTI_TAG_SQL),
    "density_multi_node": (jobs.density_multi_node, S.DENSITY_MULTI_NODE_SQL),
    "density_single": (jobs.density_single, S.DENSITY_SINGLE_SQL),
    "density_unknown": (jobs.density_unknown, S.DENSITY_UNKNOWN_SQL),
    "flag_extremes": (jobs.flag_extremes, S.FLAG_EXTREMES_SQL),
    "with_density": (jobs.with_density, S.WITH_DENSITY_SQL),
    "boundary_areas": (jobs.boundary_areas, S.BOUNDARY_AREAS_SQL),
    "part_equal_area": (jobs.part_equal_area, S.PART_EQUAL_AREA_SQL),
    "match_places": (jobs.match_places_job, S.MATCH_PLACES_SQL),
    "unique_node_populations": (jobs.unique_node_populations, S.UNIQUE_NODE_POPULATIONS_SQL),
    "part_counts": (jobs.part_counts, S.PART_COUNTS_SQL),
    "admin_boundaries": (jobs.admin_boundaries, S.ADMIN_BOUNDARIES_SQL),
    "parse_population": (jobs.parse_population_job, S.PARSE_POPULATION_SQL),
    "populated_places": (jobs.populated_places_job, S.POPULATED_PLACES_SQL),
    "density_class": (jobs.density_class, S.DENSITY_CLASS_SQL),
    "class_histogram": (jobs.class_histogram, S.CLASS_HISTOGRAM_SQL),
    "layer_borders": (jobs.layer_borders, S.LAYER_BORDERS_SQL),
    "viewport_bounds": (jobs.viewport_bounds_job, S.VIEWPORT_BOUNDS_SQL),
    "draw_order": (jobs.draw_order, S.DRAW_ORDER_SQL),
    "layer_unknown": (jobs.layer_unknown, S.LAYER_UNKNOWN_SQL),
    "visible_layers": (jobs.visible_layers, S.VISIBLE_LAYERS_SQL),
    "features_per_tile": (jobs.features_per_tile, S.FEATURES_PER_TILE_SQL),
    "layer_choropleth": (jobs.layer_choropleth, S.LAYER_CHOROPLETH_SQL),
    "tag_node_conflicts": (jobs.tag_node_conflicts, S.TAG_NODE_CONFLICTS_SQL),
    "density_by_level": (jobs.density_by_level, S.DENSITY_BY_LEVEL_SQL),
    "invalid_population_tags": (jobs.invalid_population_tags, S.INVALID_POPULATION_TAGS_SQL),
    "layer_outlines": (jobs.layer_outlines, S.LAYER_OUTLINES_SQL),
    "missing_references": (jobs.missing_references, osm_sql.MISSING_REFERENCES_SQL),
    "project_node_tags": (jobs.project_node_tags, osm_sql.PROJECT_NODE_TAGS_SQL),
    "admin_hierarchy": (jobs.admin_hierarchy, S.ADMIN_HIERARCHY_SQL),
    "top_density_per_state": (jobs.top_density_per_state, S.TOP_DENSITY_PER_STATE_SQL),
    "state_population_check": (jobs.state_population_check, S.STATE_POPULATION_CHECK_SQL),
    "features_in_view": (jobs.features_in_view, S.FEATURES_IN_VIEW_SQL),
    "current_nodes": (jobs.current_nodes, osm_sql.CURRENT_NODES_SQL),
    "duplicate_versions": (jobs.duplicate_versions, osm_sql.DUPLICATE_VERSIONS_SQL),
    "unclosed_rings": (jobs.unclosed_rings, osm_sql.UNCLOSED_RINGS_SQL),
    "changes_per_hour": (jobs.changes_per_hour, changes_sql.CHANGES_PER_HOUR_SQL),
    "stream_element_state": (jobs.stream_element_state, changes_sql.STREAM_ELEMENT_STATE_SQL),
}

SKIP_COLUMNS = {"current_nodes": ["tags"]}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    root = sf_dir(folder)
    got = job(spark, root)
    cols = [c for c in got.columns if c not in SKIP_COLUMNS.get(name, [])]
    assert_same_rows(got.select(*cols), duckdb_query(root, sql), cols, digits=4)


@pytest.mark.parametrize("name", ["population_density", "match_places", "part_equal_area", "density_class"])
def test_density_jobs_at_sf001(spark, name):
    job, sql = CASES[name]
    root = sf_dir("sf0.01")
    assert_same_rows(job(spark, root), duckdb_query(root, sql), digits=4)
