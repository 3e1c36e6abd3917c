"""How tags of elements changed over time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geodensity.functions.population import parse_population
from geodensity.operators.osm import tag


def population_history(nodes: DataFrame, ways: DataFrame, relations: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per element and unbroken period with one population figure.

    At any time the highest version sent until then holds, so a version that arrives with, or after, a higher one
    never does. ``valid_to`` is exclusive, and null while the figure still holds. A deletion, a missing tag or a text
    that is no usable figure ends a period; a version that repeats the figure doesn't. ``name`` is the one at the
    period's start. Only elements that ever had a figure are sorted by time.
    """
    tables = [nodes.withColumn("kind", F.lit("node")), ways.withColumn("kind", F.lit("way")), relations.withColumn("kind", F.lit("relation")), changes]
    state = ["kind", "id", "version", "ts", parse_population(tag("population")).alias("population"), tag("name").alias("name")]
    sent = reduce(DataFrame.unionByName, [t.select(*state) for t in tables])
    # Copies of a version are equal, so any of them stands for it.
    versions = sent.groupBy("kind", "id", "version").agg(F.min(F.struct("ts", "population", "name")).alias("s")).select("kind", "id", "version", "s.*")
    figured = sent.filter(F.col("population").isNotNull()).select("kind", "id").distinct()

    element = Window.partitionBy("kind", "id").orderBy("version")
    later = element.rowsBetween(1, Window.unboundedFollowing)
    held = (
        versions.join(figured, ["kind", "id"], "left_semi")
        .withColumn("overtaken", F.min("ts").over(later))
        .filter(F.col("overtaken").isNull() | (F.col("ts") < F.col("overtaken")))
    )
    starts = held.withColumn("before", F.lag("population").over(element)).filter(~F.col("population").eqNullSafe(F.col("before")))
    return (
        starts.withColumn("valid_to", F.lead("ts").over(element))
        .filter(F.col("population").isNotNull())
        .select("kind", "id", F.col("ts").alias("valid_from"), "valid_to", "name", "population")
    )
