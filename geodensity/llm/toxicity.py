"""Toxicity scores from two Kneser-Ney language models, one of toxic and one of ordinary texts.

A word's count in a class is the Kneser-Ney one: how many different words it follows there, so copied texts
count once. Counts are discounted, and what the discount frees is shared by both classes alike. So an
expression that is rare in both gets nearly the same probability from both and says little. A text's
score is the mean difference of its words' log-likelihoods, put on a scale from 0 to 1 by a logistic curve.

The models learn from a bounded sample of labelled texts, so that every task can hold them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geodensity.llm.text import Words, read_words, small_batches
from geodensity.session import materialize

DOCS_PER_CLASS = 8_000
DISCOUNT = 0.75
_START = np.uint64(1)


def word_pairs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, and of the word before it (a fixed one at a text's start)."""
    hashes = words.hashes()
    before = np.concatenate([[_START], hashes[:-1]]) if len(hashes) else hashes
    before[words.first[:-1][words.counts > 0]] = _START
    return before, hashes


@dataclass
class ClassModels:
    """Log-likelihood difference (toxic minus ordinary) of each known word; an unknown word makes none."""

    words: np.ndarray
    gap: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    @classmethod
    def fit(cls, counts: pa.Table) -> ClassModels:
        """From each ``word`` and how many different words it follows in ``toxic`` and in ``ordinary`` texts."""
        words = counts["word"].to_numpy().view(np.uint64)
        order = np.argsort(words)
        words, follows = words[order], np.stack([counts[c].to_numpy()[order] for c in ("toxic", "ordinary")], axis=1)
        total = np.maximum(follows.sum(axis=0), 1)
        freed = np.minimum(follows, DISCOUNT)
        shared = max(freed.sum(), DISCOUNT) / total.sum() / max(len(words), 1)
        likely = np.log((follows - freed) / total + shared)
        return cls(words, likely[:, 0] - likely[:, 1])

    def gaps(self, words: Words) -> np.ndarray:
        """Mean log-likelihood difference per word of each text; 0 without words."""
        if not len(self.words):
            return np.zeros(len(words.counts))
        hashes = words.hashes()
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        each = np.where(self.words[at] == hashes, self.gap[at], 0.0)
        return words.per_text(each) / np.maximum(words.counts, 1)

    def scores(self, words: Words) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.gaps(words) + self.offset, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a slightly damped logistic regression with both classes of equal weight."""
    if len(set(y.tolist())) < 2:
        return 0.0, -10.0 if not len(y) or not y[0] else 10.0
    scale = x.std() or 1.0
    features = np.stack([x / scale, np.ones(len(x))], axis=1)
    weight = np.where(y == 1, 0.5 / (y == 1).sum(), 0.5 / (y == 0).sum())
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ beta, -30, 30)))
        slope = features.T @ (weight * (p - y)) + 1e-4 * beta
        curve = features.T @ (features * (weight * p * (1 - p))[:, None]) + 1e-4 * np.eye(2)
        beta -= np.linalg.solve(curve, slope)
    return float(beta[0] / scale), float(beta[1])


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", docs_per_class: int = DOCS_PER_CLASS) -> ClassModels:
    """Fit the models on at most ``docs_per_class`` documents labelled 1 and as many labelled 0.

    The sample is the labelled ids with the smallest hashes; only these few ids are sent to all tasks, and no
    other text is moved. Three quarters of it give the counts, the rest the logistic curve. Rows without label
    or text are left out; without any row of a class all scores are near the other one.
    """
    known = labels.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col)).alias("at"), F.col(label_col).cast("int").alias("toxic"))
    parts = [known.filter(F.col("toxic") == label).orderBy("at").limit(docs_per_class) for label in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("text is not null")
    sample = materialize(texts.join(F.broadcast(parts[0].unionAll(parts[1])), "id").select("at", "text", "toxic"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, lambda b: b.column("text")):
            words = read_words(batch.column("text"), lower=True)
            toxic = batch.column("toxic").to_numpy()[words.texts]
            before, word = word_pairs(words)
            table = pd.DataFrame({"before": before.view(np.int64), "word": word.view(np.int64), "toxic": toxic, "ordinary": 1 - toxic})
            yield pa.RecordBatch.from_pandas(table.groupby(["before", "word"], as_index=False).sum().astype("int64"), preserve_index=False)

    is_count = F.pmod("at", F.lit(4)) > 0
    pairs = sample.filter(is_count).mapInArrow(count, "before bigint, word bigint, toxic bigint, ordinary bigint")
    follows = pairs.groupBy("before", "word").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    words = follows.groupBy("word").agg(F.count_if(F.col("toxic") > 0).alias("toxic"), F.count_if(F.col("ordinary") > 0).alias("ordinary"))
    models = ClassModels.fit(words.toArrow())
    shared = sample.sparkSession.sparkContext.broadcast(models)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, lambda b: b.column("text")):
            gaps = shared.value.gaps(read_words(batch.column("text"), lower=True))
            yield pa.RecordBatch.from_arrays([pa.array(gaps), batch.column("toxic")], names=["gap", "toxic"])

    held = sample.filter(~is_count).mapInArrow(measure, "gap double, toxic int").toArrow()
    models.slope, models.offset = _logistic(held["gap"].to_numpy(), held["toxic"].to_numpy().astype(float))
    return models


def score_toxicity(docs: DataFrame, models: ClassModels, text_col: str = "text") -> DataFrame:
    """Each document as ``row`` with ``score`` from 0 to 1; null and empty texts get the curve's value for no difference."""
    at = docs.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, lambda b: b.column("row").field(at)):
            scores = shared.value.scores(read_words(batch.column("row").field(at), lower=True))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(scores)], names=["row", "score"])

    schema = T.StructType([T.StructField("row", docs.schema), T.StructField("score", T.DoubleType())])
    return docs.select(F.struct(*docs.columns).alias("row")).mapInArrow(score, schema)
