"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geodensity.session import materialize


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of an edge.

    Alternates two contractions until the edges stop changing: each node links its larger neighbours to
    its smallest neighbour, then links its smaller neighbours and itself to the smallest of them. The
    rounds grow with the logarithm of the longest chain. Every round is stored, and no node's
    neighbours are ever collected: the minimum is a partial aggregate that is joined back.
    Edges with a null end and edges from a node to itself are ignored.
    """
    u, v = F.col(a), F.col(b)
    links = edges.filter(u != v).select(F.greatest(u, v).alias("high"), F.least(u, v).alias("low")).distinct()
    links, before = materialize(links), None
    while True:
        both = links.select(F.col("high").alias("at"), F.col("low").alias("to")).unionAll(
            links.select(F.col("low").alias("at"), F.col("high").alias("to"))
        )
        least = both.groupBy("at").agg(F.least(F.col("at"), F.min("to")).alias("least"))
        large = (
            both.filter("to > at").join(least, "at").select(F.col("to").alias("high"), F.col("least").alias("low")).distinct()
        )
        lowest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(lowest, "high")
        links = materialize(
            small.filter("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
            .unionAll(lowest.select("high", F.col("least").alias("low")))
            .distinct()
        )
        state = links.agg(F.count("*"), F.sum(F.hash("high", "low").cast("long"))).first()
        if state == before:
            break
        before = state
    roots = links.select("low").distinct().select(F.col("low").alias("node"), F.col("low").alias("component"))
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(roots)
