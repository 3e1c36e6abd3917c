"""Benchmark passages inside documents, by a prefix-filtered set join.

A benchmark item is searched as windows of consecutive words (shorter items as one window). For exact
containment a window needs just one of its shingles as its prefix, and the rarest one in the corpus
leaves the fewest candidates. The job

1. joins the documents' shingles with those of the benchmark and counts them: the rarity order;
2. joins only the windows' rarest shingles with these places, and drops places where the window would
   not fit into the document (length and position);
3. compares the window's words with the document's words at each place left.

Everything is DataFrame functions. Item shingles and candidates are broadcast only if they are few.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geodensity.llm.common import broadcast_if_small
from geodensity.session import materialize

WINDOW = 10
SHINGLE = 3
BROADCAST_DOCS = 20_000
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CASED_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """ASCII letters (lower-cased), digits and non-ASCII characters in runs; none for a null text."""
    return F.coalesce(F.array_remove(F.split(F.translate(text, _UPPER, _LOWER), SEPARATORS), ""), F.array().cast("array<string>"))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, however often ``use`` and its lambdas read it."""
    return F.transform(F.array(value), use)[0]


def _shingle_places(docs: DataFrame, id_col: str, text_col: str, sizes: list[int]) -> DataFrame:
    """``id``, ``n`` (words), ``place`` and ``shingle`` (hash) for each word and size; past the end a shingle has fewer words."""
    words = docs.select(F.col(id_col).alias("id"), words_of(F.col(text_col)).alias("w0"))
    later = [F.slice("w0", k + 1, F.greatest(F.size("w0"), F.lit(1))).alias(f"w{k}") for k in range(1, max(sizes))]
    places = words.select("id", F.size("w0").alias("n"), F.posexplode(F.arrays_zip("w0", *later)).alias("place", "next"))
    shingles = [F.xxhash64(*[F.col("next")[f"w{k}"] for k in range(size)]) for size in sizes]
    return places.select("id", "n", "place", (F.explode(F.array(*shingles)) if len(sizes) > 1 else shingles[0]).alias("shingle"))


def _item_windows(items: DataFrame, window: int) -> DataFrame:
    """``item``, ``start``, ``length``, ``at``, ``shingle``: every shingle that lies whole in a window of an item."""
    n = F.size("item_words")
    length = F.least(F.lit(window), n)
    spans = items.filter(n > 0).select("item", "item_words", length.alias("length"), F.explode(F.sequence(F.lit(0), n - length)).alias("start"))
    size = F.least(F.lit(SHINGLE), F.col("length"))
    places = spans.select("item", "item_words", "length", "start", size.alias("size"), F.explode(F.sequence("start", F.col("start") + F.col("length") - size)).alias("at"))
    parts = [F.when(F.col("size") > k, F.get("item_words", F.col("at") + k)) for k in range(SHINGLE)]
    return places.select("item", "start", "length", "at", "size", F.xxhash64(*parts).alias("shingle"))


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside an occurrence) and ``items`` (sorted ids, as text, of found items).

    Null and empty texts have no words and no hits. Items without words are never found; rows that repeat an
    item id count as one item, and an item without an id marks words but is not listed. Columns of these
    three names are replaced. Rows that repeat a document id are judged each by its own text.
    """
    docs = docs.drop("n_words", "n_hit", "items")
    items = materialize(
        benchmark.select(F.col(item_col).cast("string").alias("item_id"), words_of(F.col(item_text_col)).alias("item_words"))
        .distinct()
        .withColumn("item", F.xxhash64("item_id", F.array_join("item_words", " ")))
    )
    spans = materialize(_item_windows(items, window))
    sizes = sorted((r["size"] for r in spans.select("size").distinct().collect()), reverse=True) or [SHINGLE]

    item_shingles = broadcast_if_small(spans.select("shingle").distinct())
    found = materialize(_shingle_places(docs, id_col, text_col, sizes).join(item_shingles, "shingle"))
    rarity = found.groupBy("shingle").count()
    rarest = Window.partitionBy("item", "start").orderBy("count", "shingle", "at")
    prefixes = (
        spans.join(rarity, "shingle").withColumn("order", F.row_number().over(rarest)).filter("order = 1")
        .groupBy("shingle", "item", "at", "length").agg(F.min("start").alias("first"), F.max("start").alias("last"))
    )
    # `shift` is where the item's first word would stand in the document.
    shift = F.col("place") - F.col("at")
    candidates = (
        found.join(broadcast_if_small(prefixes), "shingle")
        .filter((shift + F.col("last") >= 0) & (shift + F.col("first") + F.col("length") <= F.col("n")))
        .select("id", "item", shift.alias("shift"))
        .distinct()
        .join(broadcast_if_small(items), "item")
        .groupBy("id")
        .agg(F.collect_list(F.struct("shift", "item_id", "item_words")).alias("candidates"))
        .withColumnRenamed("id", "of_id")
    )
    n_words = F.coalesce(F.size(F.array_remove(F.split(F.col("row")[text_col], _CASED_SEPARATORS), "")), F.lit(0))

    def occurrences(words: Column, c: Column) -> Column:
        length = F.least(F.lit(window), F.size(c["item_words"]))
        starts = F.sequence(F.lit(0), F.size(c["item_words"]) - length)
        same = F.filter(
            starts,
            lambda s: (s + c["shift"] >= 0)
            & (s + c["shift"] + length <= F.size(words))
            & (F.slice(words, F.greatest(s + c["shift"], F.lit(0)) + 1, length) == F.slice(c["item_words"], s + 1, length)),
        )
        return F.struct(c["item_id"].alias("item_id"), F.flatten(F.transform(same, lambda s: F.sequence(s + c["shift"], s + c["shift"] + length - 1))).alias("hit"))

    def judge(words: Column) -> Column:
        found = F.filter(F.transform("candidates", lambda c: occurrences(words, c)), lambda o: F.size(o["hit"]) > 0)
        return F.struct(F.size(words).alias("n_words"), found.alias("found"))

    judged = (
        docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("id"))
        .join(broadcast_if_small(candidates, BROADCAST_DOCS), F.col("id").eqNullSafe(F.col("of_id")), "left")
        .select("row", F.when(F.col("candidates").isNotNull(), _with(words_of(F.col("row")[text_col]), judge)).alias("judged"))
        .select("row", F.coalesce("judged.n_words", n_words).alias("n_words"), "judged.found")
    )
    hits = F.size(F.array_distinct(F.flatten(F.transform("found", lambda o: o["hit"]))))
    names = F.array_compact(F.transform("found", lambda o: o["item_id"]))
    return judged.select(
        "row.*",
        F.col("n_words").cast("long").alias("n_words"),
        F.when(F.col("found").isNull(), 0).otherwise(hits).cast("long").alias("n_hit"),
        F.coalesce(F.array_sort(F.array_distinct(names)), F.array().cast("array<string>")).alias("items"),
    )
