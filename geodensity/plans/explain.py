"""Why boundaries have no known density, for mappers who want to mend the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geodensity.functions.population import SETTLEMENT_KINDS, is_valid_population
from geodensity.operators.boundaries import with_geometry
from geodensity.operators.extracts import points_by_part
from geodensity.plans.density import admin_rows
from geodensity.session import materialize


def explain_unknown_density(polygons: DataFrame, points: DataFrame, density: DataFrame) -> DataFrame:
    """One row per boundary without a figure in ``density``: what its parts hold, and the first thing that is missing.

    ``n_points`` counts the points strictly inside any administrative part; each further count narrows the one before:
    settlements, those named like the part around them, and those of them with a usable figure. ``cause`` names the
    first count that is 0, or says that no figure was unique. ``own_texts`` are the boundary's population tags as
    stored, none of them usable.
    """
    unknown = density.filter(F.col("source") == "none").groupBy("osm_id").agg(F.min_by("name", "part_no").alias("name"))
    unknown = materialize(unknown)
    parts = materialize(admin_rows(polygons).join(unknown.select("osm_id"), "osm_id", "left_semi"))
    texts = parts.groupBy("osm_id").agg(F.array_sort(F.collect_set("population")).alias("own_texts"))

    places = points.select(F.col("osm_id").alias("id"), F.col("name").alias("place_name"), "place", F.col("population").alias("figure"), "way.x", "way.y")
    found = points_by_part(places, with_geometry(parts, polygons), edges_count=False)
    named = found.join(parts.select("osm_id", "part_no", F.col("name").alias("part_name")), ["osm_id", "part_no"]).join(places.drop("x", "y"), "id")
    settlement = F.coalesce(F.col("place").isin(*SETTLEMENT_KINDS), F.lit(False))
    same_name = settlement & F.coalesce(F.col("place_name") == F.col("part_name"), F.lit(False))
    tests = {"n_settlements": settlement, "n_same_name": same_name, "n_figures": same_name & is_valid_population(F.col("figure"))}
    # A point inside several parts counts once.
    once = named.groupBy("osm_id", "id").agg(*[F.max(test).cast("long").alias(name) for name, test in tests.items()])
    counts = once.groupBy("osm_id").agg(F.count(F.lit(1)).alias("n_points"), *[F.sum(name).alias(name) for name in tests])

    names = ["n_points", *tests]
    full = unknown.join(texts, "osm_id").join(counts, "osm_id", "left").fillna(0, names)
    cause = F.lit("not_unique")
    for name, text in reversed(list(zip(names, ("no_point", "no_settlement", "no_same_name", "no_figure")))):
        cause = F.when(F.col(name) == 0, F.lit(text)).otherwise(cause)
    return full.select("osm_id", "name", "own_texts", *names, cause.alias("cause"))
