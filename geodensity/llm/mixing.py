"""Mixing sources to target weights by weighted random order (Efraimidis and Spirakis).

Each source has a budget of words. Whole epochs come first: a source whose budget is twice its size or
more gives every document that often. The rest is a weighted sample without replacement: a document's
key is an exponential variable divided by its quality weight, and documents are taken by rising key until
one doesn't fit. What is then left of the budget is less than that document; others fill it, large ones first.
Keys come from a hash of the id, so reruns agree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geodensity.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3


def quality_weight(text: Column, n_words: Column) -> Column:
    """Between 0 and 1: lower where symbols and digits are many for the number of words."""
    marks = F.regexp_count(text, F.lit(r"[#*$%&|<>{}\[\]0-9]"))
    return F.coalesce(F.try_divide(n_words, n_words + marks), F.lit(1.0))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``target`` words for each row (``source``, ``source_size``) of a table with one row per source.

    Sources in order of their names, null last, weigh ``weights``, repeating. All words are shared by weight, but
    none gets over ``max_epochs`` times its size; what it can't take is shared again among the others.
    The sources that reach their limit are those with the least limit for their weight, so one ordered
    pass finds the level at which the others stand.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("weight", weight).withColumn("most", max_epochs * F.col("source_size").cast("double"))
    rising = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after, everyone = rising.rowsBetween(Window.unboundedPreceding, -1), rising.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = ranked.withColumn("level", left / F.sum("weight").over(after))
    # Levels rise while sources reach their limit; the first source that doesn't sets the level for the rest.
    free = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    return level.withColumn("free", F.max(free).over(everyone)).select(
        "source", "source_size", F.least("most", F.coalesce(F.col("free") * F.col("weight"), "most")).alias("target")
    )


def _with_running_size(rows: DataFrame, *groups: str) -> DataFrame:
    """``rows`` with ``running``: the size of a row and all before it in the key order of its group.

    Sorted ranges of rows are summed alone and then added up, so no group is sorted or summed in one task.
    """
    order = ["key", "doc_id", "size", "row_no"]
    dealt = materialize(rows.repartitionByRange(*groups, *order).withColumn("slice", F.spark_partition_id()))
    slices = dealt.groupBy(*groups, "slice").agg(F.sum("size").alias("slice_size"))
    earlier = Window.partitionBy(*groups).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = slices.select(*groups, "slice", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy(*groups, "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    placed = dealt.withColumn("place", F.sum("size").over(within)).join(before, [*groups, "slice"])
    return placed.withColumn("running", F.col("before") + F.col("place")).drop("slice", "before", "place")


def _fill(rows: pd.DataFrame) -> pd.DataFrame:
    """The rows that still fit into their source's room, tried by falling size class."""
    rows = rows.sort_values(["size_class", "running"], ascending=[False, True])
    left, taken = rows["room"].iloc[0], np.zeros(len(rows), dtype=bool)
    for i, size in enumerate(rows["size"].to_numpy()):
        if size <= left:
            left, taken[i] = left - size, True
    return rows.loc[taken, ["source_no", "size", "row_no"]]


def _rooms(taken: DataFrame, plans: DataFrame) -> DataFrame:
    got = taken.groupBy("source_no").agg(F.sum("size").alias("got"))
    return plans.join(got, "source_no", "left").select("source_no", (F.col("open") - F.coalesce("got", F.lit(0))).alias("room"))


def _sample(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """``row_no`` of the rows (``source_no``, ``key``, ``doc_id``, ``size``, ``row_no``) that fill the ``open`` words of each source.

    The room that the first pass leaves is less than one document. So the rows that may fill it are few too: of
    each size class those that would fit alone.
    """
    columns = ["source_no", "size", "row_no"]
    ordered = materialize(_with_running_size(rows.join(plans.select("source_no", "open"), "source_no").filter("size <= open"), "source_no"))
    first = ordered.filter("running <= open").select(*columns)
    rooms = materialize(_rooms(first, plans))
    rest = ordered.filter("running > open").drop("running", "open").join(rooms, "source_no").filter("size <= room")
    classed = rest.withColumn("size_class", F.floor(F.log2("size")).cast("int"))
    fitting = _with_running_size(classed, "source_no", "size_class").filter("running <= room")
    more = materialize(fitting.select(*columns, "size_class", "running", "room").groupBy("source_no").applyInPandas(_fill, "source_no bigint, size bigint, row_no bigint"))
    taken = first.unionAll(more)
    # The words still open go to the document that comes nearest to them, if that is better than none.
    miss = F.abs(F.col("room") - F.col("size"))
    open_rows = rows.join(_rooms(taken, plans), "source_no").filter(miss < F.col("room")).join(taken.select("row_no"), "row_no", "left_anti")
    last = open_rows.groupBy("source_no").agg(F.min(F.struct(miss.alias("miss"), "key", "doc_id", "size", "row_no")).alias("last"))
    return taken.select("row_no").unionAll(last.select("last.row_no"))


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 1, carry: tuple[str, ...] = ()
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id``, ``size`` (words; null and empty texts have none), ``source``, ``source_size``, ``target``,
    ``copies`` and the columns of ``docs`` named in ``carry``, whatever their names. A source's taken words differ
    from its target by less than a document: those that the sample leaves open go to the one document whose size
    comes nearest. Rows that repeat an id are documents of their own, in order of size.
    """
    n_words = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), n_words.alias("size"), F.col(text_col).alias("text"), F.struct(F.lit(0), *carry).alias("carried")
    )
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(2**52)) + 0.5) / 2.0**52
    key = -F.log(uniform) / quality_weight(F.col("text"), F.col("size"))
    keyed = materialize(sized.select("doc_id", "source", "size", key.alias("key"), F.monotonically_increasing_id().alias("row_no"), "carried"))

    sources = materialize(keyed.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("source_no", F.monotonically_increasing_id()))
    targets = source_targets(sources.select("source", "source_size"), weights, max_epochs).select(F.col("source").alias("of"), "target")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plans = sources.join(targets, F.col("source").eqNullSafe(F.col("of"))).withColumn("epochs", epochs).drop("source")
    plans = materialize(plans.withColumn("open", F.when(F.col("epochs") < max_epochs, F.col("target") - F.col("epochs") * F.col("source_size")).otherwise(0)))

    planned = keyed.join(plans, F.col("source").eqNullSafe(F.col("of")))
    taken = _sample(planned.filter("size > 0").select("source_no", "key", "doc_id", "size", "row_no"), plans)
    chosen = planned.join(taken.withColumn("extra", F.lit(1)), "row_no", "left")
    copies = (F.col("epochs") + F.coalesce("extra", F.lit(0))).cast("long").alias("copies")
    return chosen.select("doc_id", "size", "source", "source_size", "target", copies, *[F.col("carried")[c].alias(c) for c in carry])
