"""Jobs over raw map elements: nodes, ways and relations.

Raw tables hold one row per element version, with repeated rows. Every job
first reduces a table to the current version of each element; the highest
version wins, and rows with the same id and version are copies, so a
``max_by`` aggregate (combined map-side, hence insensitive to a hot id)
is enough. Spark cannot group or ``distinct`` on map columns, so the
(id, version) pair stands for a row's content throughout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geodensity.functions import geometry as G
from geodensity.functions.projection import lat_from_mercator, lon_from_mercator, mercator_x, mercator_y
from geodensity.operators.components import connected_components
from geodensity.session import materialize, spread
from geodensity.sources.tables import FEATURE_TAGS

BOUNDARY_RELATION_TYPES = ("boundary", "multipolygon")


def current_versions(elements: DataFrame, key: Sequence[str] = ("id",)) -> DataFrame:
    """The row of the highest version per key; copies of it count once."""
    cols = [c for c in elements.columns]
    latest = elements.groupBy(*key).agg(F.max_by(F.struct(*cols), F.col("version")).alias("_row"))
    return latest.select("_row.*")


def tag(name: str):
    return F.try_element_at(F.col("tags"), F.lit(name))


def has_any_tag(keys: Sequence[str] = FEATURE_TAGS):
    """True when at least one of the keys is present, even with an empty value."""
    cond = None
    for k in keys:
        c = F.coalesce(F.map_contains_key(F.col("tags"), F.lit(k)), F.lit(False))
        cond = c if cond is None else cond | c
    return cond


def tag_columns(keys: Sequence[str] = FEATURE_TAGS):
    return [tag(k).alias(k) for k in keys]


def project_node_tags(nodes: DataFrame, keys: Sequence[str] = FEATURE_TAGS) -> DataFrame:
    """Current nodes carrying any of ``keys``, with one column per key (values as stored).

    Most nodes have no tags, so whole rows are compared only for those that do.
    """
    newest = nodes.groupBy("id").agg(F.max("version").alias("version"))
    current = current_versions(nodes.filter(has_any_tag(keys)).join(newest, ["id", "version"]))
    return current.select("id", *tag_columns(keys), "lon", "lat")


def build_points(nodes: DataFrame, keys: Sequence[str] = FEATURE_TAGS) -> DataFrame:
    """Point features: tagged current nodes with Mercator ``x``, ``y``."""
    return _points_of(project_node_tags(nodes, keys), keys)


def _points_of(tagged: DataFrame, keys: Sequence[str]) -> DataFrame:
    return tagged.select(
        F.col("id").alias("osm_id"),
        *keys,
        mercator_x(F.col("lon")).alias("x"),
        mercator_y(F.col("lat")).alias("y"),
    )


def points_and_places_of_nodes(nodes: DataFrame, current: bool = False, keys: Sequence[str] = FEATURE_TAGS) -> tuple[DataFrame, DataFrame]:
    """:func:`build_points` and :func:`node_points` from one reduction of the node table, which is stored.

    Only numbers are kept while all nodes are reduced; the few tagged nodes fetch their tags afterwards. Nodes that
    are ``current``, each once, are not reduced.
    """
    if current:
        newest = materialize(nodes.select("id", "lon", "lat", has_any_tag(keys).alias("tagged"), *tag_columns(keys)))
        tagged = newest.filter("tagged")
    else:
        last_tagged = F.max(F.when(has_any_tag(keys), F.col("version")))
        places = [F.max_by(c, "version").alias(c) for c in ("lon", "lat")]
        reduced = nodes.groupBy("id").agg(F.max("version").alias("version"), last_tagged.alias("tagged"), *places)
        newest = materialize(reduced.withColumn("tagged", F.col("tagged") == F.col("version")))
        rows = nodes.filter(has_any_tag(keys)).join(newest.filter("tagged").select("id", "version"), ["id", "version"])
        tagged = current_versions(rows).select("id", *tag_columns(keys), "lon", "lat")
    return _points_of(tagged, keys), _located(newest)


def node_points(nodes: DataFrame) -> DataFrame:
    """Current nodes as ``id`` and Mercator ``x``, ``y`` (nodes at the poles dropped)."""
    current = nodes.groupBy("id").agg(*[F.max_by(c, "version").alias(c) for c in ("lon", "lat")])
    return _located(current)


def _located(current: DataFrame) -> DataFrame:
    return current.select("id", mercator_x(F.col("lon")).alias("x"), mercator_y(F.col("lat")).alias("y")).filter(
        F.col("y").isNotNull()
    )


def resolve_refs(sequences: DataFrame, key: Sequence[str], points: DataFrame) -> DataFrame:
    """Replace each node id list ``refs`` by its points, in order; absent nodes skipped.

    ``sequences`` has the ``key`` columns and ``refs``; the result has the key
    columns and ``line`` (``array<point>``). Node ids are joined, not looked
    up in a driver-side map, and the points of one sequence are gathered by
    a single group; a way is bounded in length by the data format (OSM caps
    ways at 2000 nodes). The points of a sequence come from all tasks, so they
    are brought together as plain rows before they are gathered.
    """
    exploded = sequences.select(*key, F.posexplode("refs").alias("pos", "node_id"))
    located = exploded.join(points.withColumnRenamed("id", "node_id"), "node_id")
    return spread(located.select(*key, "pos", "x", "y"), *key).groupBy(*key).agg(
        F.sort_array(F.collect_list(F.struct("pos", F.struct("x", "y").alias("p"))))["p"].alias("line")
    )


def is_closed_way():
    return (F.size("refs") > 1) & (F.element_at("refs", 1) == F.element_at("refs", -1))


def build_lines(ways: DataFrame, nodes: DataFrame, keys: Sequence[str] = FEATURE_TAGS) -> DataFrame:
    """Line features: tagged current ways with their node references resolved in order.

    Closed ways carrying ``place`` are areas, not lines. Lines left with
    fewer than two points are dropped.
    """
    return lines_of(current_versions(ways), node_points(nodes), keys)


def lines_of(ways: DataFrame, points: DataFrame, keys: Sequence[str] = FEATURE_TAGS) -> DataFrame:
    """:func:`build_lines` from current ways and :func:`node_points`."""
    has_place = F.coalesce(F.map_contains_key(F.col("tags"), F.lit("place")), F.lit(False))
    tagged = ways.filter(has_any_tag(keys) & ~(is_closed_way() & has_place))
    lines = resolve_refs(tagged.select("id", "refs"), ["id"], points)
    out = tagged.select("id", *tag_columns(keys)).join(lines, "id")
    return out.filter(F.size("line") >= 2).select(
        F.col("id").alias("osm_id"),
        *keys,
        F.size("line").alias("n_points"),
        G.line_length(F.col("line")).alias("length_m"),
        *G.bbox_columns(F.col("line")),
        "line",
    )


def duplicate_versions(elements: DataFrame, kind: str) -> DataFrame:
    """Ids stored more than once, with row, version and copy counts."""
    per_version = elements.groupBy("id", "version").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_version.groupBy("id")
        .agg(
            F.sum("n").alias("n_rows"),
            F.count(F.lit(1)).alias("n_versions"),
            F.max("version").alias("max_version"),
        )
        .filter(F.col("n_rows") > 1)
        .select(
            F.lit(kind).alias("kind"),
            "id",
            "n_rows",
            "n_versions",
            "max_version",
            (F.col("n_rows") - F.col("n_versions")).alias("exact_copies"),
        )
    )


def missing_references(nodes: DataFrame, ways: DataFrame, relations: DataFrame) -> DataFrame:
    """References from current ways and relations to elements absent from the extract.

    References are by far the most rows, so they are sorted and compared as two numbers each.
    """
    cur_ways = current_versions(ways.select("id", "version", "refs"))
    cur_rels = current_versions(relations.select("id", "version", "members"))
    way_refs = cur_ways.select("id", F.explode("refs").alias("ref"))
    members = cur_rels.select("id", F.explode("members").alias("m"))
    missing = None
    for kind, member_kind, refs, present in (
        ("way", "node", way_refs, nodes),
        *[
            ("relation", of, members.filter(F.col("m.type") == of).select("id", F.col("m.ref").alias("ref")), table)
            for of, table in (("node", nodes), ("way", ways), ("relation", relations))
        ],
    ):
        absent = refs.join(present.select(F.col("id").alias("ref")), "ref", "left_anti")
        counts = absent.groupBy("id").agg(F.count(F.lit(1)).alias("n_missing"))
        part = counts.select(F.lit(kind).alias("kind"), "id", F.lit(member_kind).alias("member_kind"), "n_missing")
        missing = part if missing is None else missing.unionByName(part)
    return missing


def mercator_round_trip(nodes: DataFrame) -> DataFrame:
    """Every current node in Mercator metres and converted back to degrees."""
    current = current_versions(nodes.select("id", "version", "lon", "lat"))
    ok = F.abs(F.col("lat")) < 90
    x = F.when(ok, mercator_x(F.col("lon")))
    y = F.when(ok, mercator_y(F.col("lat")))
    with_xy = current.select("id", x.alias("x"), y.alias("y"))
    return with_xy.select(
        "id", "x", "y", lon_from_mercator(F.col("x")).alias("lon_back"), lat_from_mercator(F.col("y")).alias("lat_back")
    )


def boundary_relations(relations: DataFrame) -> DataFrame:
    """Current relations tagged ``type`` boundary or multipolygon."""
    return current_versions(relations).filter(tag("type").isin(list(BOUNDARY_RELATION_TYPES)))


def unclosed_rings(ways: DataFrame, relations: DataFrame) -> DataFrame:
    """Boundary relations whose member ways are absent or leave ring ends open.

    An end node that is the first or last ref of the present member ways an
    odd number of times cannot be closed; a closed way adds its end node
    twice, so it never counts.
    """
    return unclosed_relations(current_versions(ways.select("id", "version", "refs")), boundary_relations(relations))


def unclosed_relations(ways: DataFrame, boundaries: DataFrame) -> DataFrame:
    """:func:`unclosed_rings` from current ways and :func:`boundary_relations`."""
    member_ways = (
        boundaries.select(F.col("id").alias("relation_id"), F.explode("members").alias("m"))
        .filter(F.col("m.type") == "way")
        .select("relation_id", F.col("m.ref").alias("way_id"))
        .distinct()
    )
    joined = member_ways.join(ways.select(F.col("id").alias("way_id"), "refs"), "way_id", "left")
    counts = joined.groupBy("relation_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_member_ways"),
        F.sum(F.col("refs").isNull().cast("int")).cast("int").alias("n_absent_ways"),
    )
    ends = joined.filter(F.size("refs") > 0).select(
        "relation_id", F.explode(F.array(F.element_at("refs", 1), F.element_at("refs", -1))).alias("node_id")
    )
    open_ends = (
        ends.groupBy("relation_id", "node_id")
        .agg(F.count(F.lit(1)).alias("k"))
        .filter(F.col("k") % 2 == 1)
        .groupBy("relation_id")
        .agg(F.count(F.lit(1)).cast("int").alias("n_open_ends"))
    )
    out = counts.join(open_ends, "relation_id", "left").withColumn(
        "n_open_ends", F.coalesce(F.col("n_open_ends"), F.lit(0))
    )
    return out.filter((F.col("n_absent_ways") > 0) | (F.col("n_open_ends") > 0)).select(
        "relation_id", "n_member_ways", "n_absent_ways", "n_open_ends"
    )


def ring_components(ways: DataFrame) -> DataFrame:
    """Connected groups of current ways that share end nodes.

    At every end node, each way is linked to the node's way with the smallest id, so a junction
    shared by many ways adds one link per way rather than all pairs. A component's id is its
    smallest way id.
    """
    cur = current_versions(ways.select("id", "version", "refs"))
    ends = cur.filter(F.size("refs") > 0).select(
        F.col("id").alias("way_id"), F.explode(F.array(F.element_at("refs", 1), F.element_at("refs", -1))).alias("node_id")
    )
    ends = materialize(ends)
    smallest = ends.groupBy("node_id").agg(F.min("way_id").alias("first_way"))
    linked = connected_components(ends.join(smallest, "node_id"), "way_id", "first_way")
    labels = cur.join(linked, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias("way_id"), F.coalesce("component", "id").alias("component_id")
    )
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("n_ways"))
    return labels.join(sizes, "component_id").select("way_id", "component_id", "n_ways")
