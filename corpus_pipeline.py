"""The corpus pipeline: from raw documents to a training mix.

``STAGES`` lists its steps in order. Each takes (spark, docs, data folder) and returns documents; the
result is written and read again before the next step, so a lost executor never costs more than the
step it worked on. Texts may become empty on the way; the last step leaves those out.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodensity.llm.decontaminate import find_benchmark_passages
from geodensity.llm.mixing import mix_sources
from geodensity.llm.passages import remove_repeated_passages
from geodensity.llm.quality import keep_good
from geodensity.llm.simhash import near_duplicates
from geodensity.session import checkpoint_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents outside the quality limits of their language and source."""
    return keep_good(docs)


def with_stored_row(docs: DataFrame) -> DataFrame:
    """A stored table with ``stored_row``, the file and place of each row; ids may repeat or be null."""
    return docs.withColumn("stored_row", F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place")))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: that with the smallest id, null last, and the first of these."""
    rows = with_stored_row(docs)
    ranked = rows.select(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "stored_row").alias("rank"), "text")
    groups = near_duplicates(ranked, shingle=3, max_distance=2, id_col="rank")
    first = groups.filter(F.col("doc_id.stored_row") == F.col("component_id.stored_row")).select(F.col("doc_id.stored_row").alias("first_row"))
    return rows.join(first, F.col("stored_row") == F.col("first_row"), "left_semi").select(*docs.columns)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 20 words that also start earlier; a text may end up empty."""
    left = remove_repeated_passages(docs.select("doc_id", "text", "lang", "source"))
    return left.select("doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars"))


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = find_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.filter("n_hit = 0").select(*docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, with ``copies``: how often each is to be read."""
    rows = with_stored_row(docs)
    taken = mix_sources(rows, carry=("stored_row",)).filter("copies > 0 and size > 0").select(F.col("stored_row").alias("taken_row"), F.col("copies").alias("times"))
    return rows.join(taken, F.col("stored_row") == F.col("taken_row")).select(*[c for c in docs.columns if c != "copies"], F.col("times").alias("copies"))


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copies),
    ("repeated passages", repeated_passages),
    ("benchmark leaks", benchmark_leaks),
    ("source mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; stages are stored below the session's checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = os.path.join(checkpoint_dir(spark), f"corpus-{uuid.uuid4().hex}")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
