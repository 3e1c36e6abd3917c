"""K-means clusters of integer vectors, with distances read from lookup tables.

In every round each dimension gets a table of squared differences between the values that occur in it and the
centroids. A vector's distances are then sums of table rows: no subtraction or product per vector. All sums
are of integers, so results are exact and don't depend on how Spark deals the vectors to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROUNDS = 10
_ROWS = 8192


def _occurring(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of a dimension, and each entry's place among them."""
    low, span = values.min(), int(values.max() - values.min()) + 1
    if span > 4 * len(values) + 1024:
        return np.unique(values, return_inverse=True)
    present = np.zeros(span, dtype=bool)
    present[values - low] = True
    return np.flatnonzero(present) + low, (np.cumsum(present) - 1)[values - low]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest centroid of each vector; of equally near ones the first."""
    distances = np.zeros((len(vectors), len(centroids)), dtype=np.int64)
    for dimension, of_centroids in zip(vectors.T, centroids.T):
        values, places = _occurring(dimension)
        table = (values[:, None] - of_centroids) ** 2
        distances += table.take(places, axis=0)
    clusters = distances.argmin(axis=1)
    return clusters, distances[np.arange(len(vectors)), clusters]


def _blocks(column: pa.Array, dims: int) -> Iterator[np.ndarray]:
    vectors = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
    for i in range(0, len(vectors), _ROWS):
        yield vectors[i : i + _ROWS].astype(np.int64)


def first_centroids(vectors: DataFrame, k: int, order: Column, vector_col: str = "vector") -> np.ndarray:
    """The ``k`` vectors that come first by ``order`` (and then by their entries), or all if there are fewer."""
    return np.array([r[0] for r in vectors.orderBy(order, vector_col).limit(k).select(vector_col).collect()], dtype=np.int64)


def refine_centroids(vectors: DataFrame, centroids: np.ndarray, rounds: int = ROUNDS, vector_col: str = "vector") -> np.ndarray:
    """Centroids after ``rounds`` rounds; each becomes the mean of its vectors, rounded down, or stays if it has none.

    Every vector has as many entries as a centroid. A round reads the vectors once; a task sends one partial sum
    for each centroid.
    """
    if not len(centroids):
        return centroids
    k, dims = centroids.shape
    column = vectors.select(vector_col)

    def sums_near(current: np.ndarray):
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts, sums = np.zeros(k, dtype=np.int64), np.zeros((k, dims), dtype=np.int64)
            for batch in batches:
                for block in _blocks(batch.column(0), dims):
                    clusters = nearest(block, current)[0]
                    counts += np.bincount(clusters, minlength=k)
                    for c in np.unique(clusters):
                        sums[c] += block[clusters == c].sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(range(k), pa.int32()), pa.array(counts), pa.array(list(sums), pa.list_(pa.int64()))], names=["cluster", "n", "sums"])

        return add

    for _ in range(rounds):
        parts = column.mapInArrow(sums_near(centroids), "cluster int, n bigint, sums array<bigint>")
        totals = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(dims)]).alias("sums"))
        centroids = centroids.copy()
        for r in totals.filter("n > 0").collect():
            centroids[r["cluster"]] = np.array(r["sums"], dtype=np.int64) // r["n"]
    return centroids


def assign(vectors: DataFrame, centroids: np.ndarray, vector_col: str = "vector") -> DataFrame:
    """``vectors`` with ``cluster`` and ``distance`` (squared) to its centroid; columns of these names are replaced."""
    rows = vectors.drop("cluster", "distance")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest(block, centroids) for block in _blocks(batch.column(vector_col), centroids.shape[1])]
            clusters, distances = (np.concatenate([np.zeros(0, dtype=np.int64), *part]) for part in zip(*found)) if found else (np.zeros(0, dtype=np.int64),) * 2
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(clusters.astype(np.int32)), pa.array(distances)], names=[*batch.schema.names, "cluster", "distance"])

    added = [T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())]
    return rows.mapInArrow(place, T.StructType([*rows.schema.fields, *added]))
