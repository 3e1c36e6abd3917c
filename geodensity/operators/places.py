"""Settlement nodes and their match to the area they name."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geodensity.functions import geometry as G
from geodensity.functions.population import SETTLEMENT_KINDS, is_valid_population, parse_population
from geodensity.operators.boundaries import with_geometry
from geodensity.operators.spatial import guarded


def populated_places(points: DataFrame, kinds: Sequence[str] = SETTLEMENT_KINDS) -> DataFrame:
    """Place nodes of the settlement kinds whose population is a usable figure.

    Kinds compare exactly ('Village' and 'hamlet' do not qualify).
    """
    return points.filter(F.col("place").isin(list(kinds)) & is_valid_population(F.col("population"))).select(
        "osm_id",
        "name",
        "place",
        F.col("population").alias("population_text"),
        parse_population(F.col("population")).alias("population"),
        F.col("way.x").alias("x"),
        F.col("way.y").alias("y"),
    )


# Points are looked up in grids of these many sizes; a box needs at most four cells of its own size.
_LEAST_CELL_M, _CELL_RATIO, _SIZES = 1000.0, 4.0, 9


def points_in_parts(parts: DataFrame, nodes: DataFrame, part_key: Column | None = None, node_key: Column | None = None) -> DataFrame:
    """Pairs of (part, node) with the node strictly inside the part.

    ``parts`` carries ring 0's box (``xmin .. ymax``) and, unless the box is enough, ``way``; ``nodes`` carries ``x, y``
    and must not reuse the part column names. An optional key pair adds an equality condition (null keys never
    match). The join key is the key plus a grid cell as large as the part, so neither a common key nor a dense
    region puts everything in one task, and a part of any size has at most four copies. The exact test
    (edges and holes excluded) runs on nodes in the box only.
    """
    if part_key is not None:
        parts = parts.withColumn("_pkey", part_key).filter(F.col("_pkey").isNotNull())
    if node_key is not None:
        nodes = nodes.withColumn("_nkey", node_key).filter(F.col("_nkey").isNotNull())
    extent = F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin"), F.lit(_LEAST_CELL_M))
    size = F.least(F.ceil(F.log(extent / _LEAST_CELL_M) / F.log(F.lit(_CELL_RATIO))), F.lit(_SIZES - 1)).cast("int")
    sized = parts.filter("xmin <= xmax and ymin <= ymax").withColumn("_size", size)

    def cell(v: str, of: str) -> Column:
        return F.floor(F.col(v) / (_LEAST_CELL_M * F.pow(F.lit(_CELL_RATIO), F.col(of)))).cast("long")

    columns = sized.withColumn("_cx", F.explode(F.sequence(cell("xmin", "_size"), cell("xmax", "_size"))))
    part_cells = columns.withColumn("_cy", F.explode(F.sequence(cell("ymin", "_size"), cell("ymax", "_size"))))
    node_sizes = nodes.withColumn("_nsize", F.explode(F.sequence(F.lit(0), F.lit(_SIZES - 1))))
    node_cells = node_sizes.withColumn("_ncx", cell("x", "_nsize")).withColumn("_ncy", cell("y", "_nsize"))
    keys = (F.col("_size") == F.col("_nsize")) & (F.col("_cx") == F.col("_ncx")) & (F.col("_cy") == F.col("_ncy"))
    if part_key is not None:
        keys = keys & (F.col("_pkey") == F.col("_nkey"))
    inside = (F.col("x") > F.col("xmin")) & (F.col("x") < F.col("xmax")) & (F.col("y") > F.col("ymin")) & (F.col("y") < F.col("ymax"))
    if "way" in parts.columns:
        inside = guarded(inside, G.contains_point(F.col("way"), F.struct("x", "y")))
    joined = part_cells.join(node_cells, keys & inside)
    return joined.drop(*[c for c in joined.columns if c in ("_pkey", "_nkey", "_size", "_nsize", "_cx", "_cy", "_ncx", "_ncy")])


def match_places(parts: DataFrame, places: DataFrame, polygons: DataFrame) -> DataFrame:
    """Pairs of (area part, settlement node) with exactly the same name, node strictly inside.

    ``parts`` are numbered rows with ``row_key`` and no geometry, ``places`` is :func:`populated_places` output.
    Names and boxes are compared first; only parts that still have a candidate fetch their geometry from ``polygons``.
    """
    nodes = places.select(
        F.col("osm_id").alias("place_osm_id"),
        F.col("name").alias("place_name"),
        "population_text",
        "population",
        "x",
        "y",
    )
    slim = parts.select("osm_id", "part_no", "name", "row_key", "xmin", "ymin", "xmax", "ymax")
    near = points_in_parts(slim, nodes, F.col("name"), F.col("place_name"))
    pairs = with_geometry(near, polygons).filter(G.contains_point(F.col("way"), F.struct("x", "y")))
    return pairs.select("osm_id", "part_no", "name", "place_osm_id", "population_text", "population")


def _fold(text: str | None) -> str | None:
    if text is None:
        return None
    return unicodedata.normalize("NFKC", text).casefold().strip()


@F.pandas_udf(T.StringType())
def folded_name(names: pd.Series) -> pd.Series:
    """Names compared loosely: NFKC-normalised, case-folded, trimmed."""
    return names.map(_fold, na_action="ignore")


def name_variant_matches(parts: DataFrame, places: DataFrame) -> DataFrame:
    """Places strictly inside a part whose name differs only in spelling.

    The names are unequal as stored but equal after NFKC normalisation, full
    case folding and trimming. Folding runs as a vectorised UDF on the name
    columns only, before the spatial join.
    """
    nodes = places.select(
        F.col("osm_id").alias("place_osm_id"),
        F.col("name").alias("place_name"),
        folded_name(F.col("name")).alias("place_key"),
        "x",
        "y",
    )
    slim = parts.select(
        "osm_id", "part_no", "name", folded_name(F.col("name")).alias("part_key"), "way", "xmin", "ymin", "xmax", "ymax"
    )
    pairs = points_in_parts(slim, nodes, F.col("part_key"), F.col("place_key"))
    return pairs.filter(F.col("name") != F.col("place_name")).select(
        "osm_id", "part_no", "place_osm_id", F.col("name").alias("part_name"), "place_name"
    )
