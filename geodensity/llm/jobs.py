"""Corpus jobs: each takes a Spark session and a data folder and returns a DataFrame.

The operators in this package return texts, links and lists; the jobs apply them to the tables
``documents``, ``benchmark``, ``labels``, ``pages`` and ``embeddings`` and give compact results for every row.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geodensity.llm.clustering import assign, first_centroids, refine_centroids
from geodensity.llm.common import held_out
from geodensity.llm.decontaminate import find_benchmark_passages
from geodensity.llm.hosts import filter_urls
from geodensity.llm.licenses import find_licenses
from geodensity.llm.lookups import with_scores
from geodensity.llm.mixing import mix_sources
from geodensity.llm.passages import remove_repeated_passages
from geodensity.llm.ppm import context_model
from geodensity.llm.quality import COUNTS, judge, thresholds, with_counts
from geodensity.llm.simhash import near_duplicates
from geodensity.llm.token_store import read_token_store, write_token_store
from geodensity.llm.toxicity import learn, score_toxicity
from geodensity.llm.unigrams import word_model
from geodensity.llm.whitening import fit_whitening, identity_error, whiten
from geodensity.session import materialize, output_dir

# Scaled vector components beyond this size count as this, so that exact sums of squares fit into 64 bits.
LARGEST_COMPONENT = 1 << 27
BASE_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text counts of every document, and whether it passes the rules for its language and source."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang", "source")
    measured = materialize(with_counts(docs).withColumn("row", F.col("row").dropFields("text")))
    return judge(measured, thresholds(measured)).select("row.doc_id", *[f"measures.{k}" for k in COUNTS[:5]], "base_failed", "kept")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, with its fingerprint and number of links."""
    groups = near_duplicates(_table(spark, root, "documents"), shingle=3, max_distance=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id", "n_links")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once passages of 20 words that start earlier are removed."""
    left = remove_repeated_passages(_table(spark, root, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in a passage of a benchmark item, and which items occur."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, _table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes from every document, with its source's size and target."""
    mixed = mix_sources(_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a third of them, set apart by a checksum of the id, is never learnt from."""
    docs, labels = _table(spark, root, "documents").select("doc_id", "text"), _table(spark, root, "labels").select("doc_id", "toxic")
    models = learn(docs, labels.filter(~held_out(F.col("doc_id"), 3, 1)))
    return score_toxicity(docs, models).select(
        "row.doc_id", held_out(F.col("row.doc_id"), 3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document under single-word counts and under the byte-context model."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    learn = ~held_out(F.col("doc_id"), 7, 2)
    scored = with_scores(docs, [word_model(docs.filter(learn)), context_model(docs, learn)])
    return scored.select("doc_id", held_out(F.col("doc_id"), 7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in every document: places without errors, and labels with and without inexact finds."""
    found = find_licenses(_table(spark, root, "documents").select("doc_id", "text"))
    exact = F.filter("matches", lambda m: (m["errors"] == 0) & m["found"].isin(*BASE_NOTICES))

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    starts = F.transform(exact, lambda m: m["first_word"])
    likeness = F.transform("matches", lambda m: 1 - m["errors"] / F.greatest(F.length(m["found"]), F.lit(1)))
    return found.select(
        "row.doc_id",
        "n_words",
        F.size(exact).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(exact).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(likeness), F.lit(0.0)).alias("score"),
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by the rules for its URL, else by the trust of its host."""
    return filter_urls(_table(spark, root, "pages"))


def _whole_numbers(vectors: DataFrame, scale: int, shift: int = 0) -> DataFrame:
    """``vec_id`` and ``vector``: the scaled components, rounded down. Vectors with null or non-finite components go."""
    embedding = F.col("embedding")
    finite = vectors.filter(F.forall(embedding, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))))

    def whole(c: Column) -> Column:
        scaled = F.floor(F.greatest(F.least(c.cast("double") * scale, F.lit(float(LARGEST_COMPONENT))), F.lit(-float(LARGEST_COMPONENT))))
        return scaled.cast("long") + shift

    return finite.select("vec_id", F.transform(embedding, whole).alias("vector"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding along the 32 directions of largest variance, scaled to variance one; a row for each direction."""
    vectors = _whole_numbers(_table(spark, root, "embeddings"), 64, 1_000_000)
    fitted = fit_whitening(vectors, "vector")
    if fitted is None:
        return spark.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
    explained = F.array(*map(F.lit, fitted.explained.tolist()))
    rows = whiten(vectors, fitted, "vector").select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(explained, F.col("place") + 1).alias("explained"),
        F.lit(identity_error(vectors, fitted, "vector")).alias("identity_error"),
    )


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding of 64 components after ten rounds from eight starting vectors."""
    vectors = _whole_numbers(_table(spark, root, "embeddings").filter(F.size("embedding") == 64), 1024)
    start = first_centroids(vectors, 8, F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256))
    if not len(start):
        return spark.createDataFrame([], "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    centroids = refine_centroids(vectors, start)
    placed = materialize(assign(vectors, centroids).select("vec_id", "cluster", "distance"))
    inertia = {r["cluster"]: int(r["total"]) for r in placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    names = spark.createDataFrame(
        [(c, inertia.get(c, 0), ",".join(map(str, centroid))) for c, centroid in enumerate(centroids.tolist())], "cluster int, cluster_inertia bigint, components string"
    )
    return placed.join(F.broadcast(names), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(sum(inertia.values())).cast("long").alias("inertia"), F.sha2("components", 256).alias("centroid_sha256")
    )


def stored_token_ids(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place in a new store of token ids, read back from its files, with a checksum of its ids.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json``; by default the environment variable TOKENIZER_DIR names it.
    """
    definition = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
    path = output_dir(spark, "token_ids")
    write_token_store(_table(spark, root, "documents"), path, definition, end_id=2)
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
