"""Likelihood of texts under single-word counts, the yardstick for better language models.

The vocabulary grows with the corpus, so it stays a table; see :mod:`geodensity.llm.lookups`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geodensity.llm.lookups import BLOCK_BYTES, KeyedModel, Lookup, with_scores
from geodensity.llm.text import read_words, small_batches, sum_equal
from geodensity.session import materialize


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` (hash, A-Z lower-cased) and ``n`` over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        for batch in small_batches(batches, lambda b: b.column("text")):
            hashes = read_words(batch.column("text"), lower=True).hashes()
            keys, counts = sum_equal(np.concatenate([keys, hashes]), np.concatenate([counts, np.ones(len(hashes), dtype=np.int64)]))
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["word", "n"])

    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word bigint, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def word_model(training: DataFrame, text_col: str = "text") -> KeyedModel:
    """Single-word likelihood under the counts of ``training``; see :func:`with_word_likelihood`."""
    vocabulary = materialize(count_words(training, text_col))
    n_ends = training.count()
    n, kinds = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n, kinds = n + n_ends, kinds + (n_ends > 0)

    def score(texts: pa.Array, counts: Lookup) -> tuple[np.ndarray, ...]:
        words = read_words(texts, lower=True)
        count = counts(words.hashes())
        tokens = words.counts + 1
        logs = words.per_text(np.log10(count + 1.0)) + np.log10(n_ends + 1.0) - tokens * np.log10(n + kinds + 1.0)
        return tokens, words.per_text(count > 0) + (n_ends > 0), np.full(len(tokens), n, dtype=np.int64), logs

    return KeyedModel(
        keys=lambda texts: read_words(texts, lower=True).hashes(),
        values=vocabulary.select(F.col("word").alias("key"), F.col("n").alias("value")),
        score=score,
        columns={"n_tokens": T.LongType(), "n_known": T.LongType(), "train_tokens": T.LongType(), "base_score": T.DoubleType()},
    )


def with_word_likelihood(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

    Tokens are a text's words and one end. A token with count c among the N training tokens of V kinds has
    probability (c + 1) / (N + V + 1); ``base_score`` sums the log10. Null texts are empty. Columns of these
    names are replaced.
    """
    return with_scores(docs, [word_model(training, text_col)], id_col, text_col, block_bytes)
