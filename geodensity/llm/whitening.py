"""Whitening of embeddings with an eigendecomposition that grows by rank-one updates.

Whitened vectors have components that are uncorrelated and of variance one. The axes are the eigenvectors
of the vectors' covariance. No task sees more than its own share of the vectors:

1. Spark counts and sums the vectors. Entries are integers, so the centre is exact.
2. Every partition starts from an empty spectrum and applies centred rank-one updates to it. An update
   solves the secular equation for the new eigenvalues, after setting aside (deflating) directions that
   it leaves as they are. A block of vectors is first condensed to one row per dimension with the same
   scatter, so the updates depend on the number of blocks, not of vectors.
3. Spectra are combined, a few at a time, by applying one's axes to the other as rank-one updates.
4. A Rayleigh-Ritz step over all vectors turns the axes to those of the exact covariance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geodensity.session import materialize

BLOCK_ROWS = 4096
MERGED_AT_ONCE = 16
# Axes with less than this share of the largest variance hold nothing but rounding.
LEAST_VARIANCE = 1e-12
_EPS = np.finfo(float).eps
_HALVINGS = 64


def _secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``poles[j] - root[i]`` for the roots of 1 + sum(weights / (poles - x)), one above each pole.

    Each root is found as a distance from the nearer of the poles around it, by halving the distance's exponent,
    so that roots close to a pole keep their digits.
    """
    above = np.append(poles[1:], poles[-1] + 2 * weights.sum())
    middle = (poles + above) / 2
    left = 1 + (weights / (poles - middle[:, None])).sum(axis=1) >= 0
    left[-1] = True
    reach = (above - poles) / np.where(np.arange(len(poles)) < len(poles) - 1, 2, 1)
    from_pole = poles - np.where(left, poles, above)[:, None]
    side = np.where(left, 1.0, -1.0)
    high = np.log2(reach)
    low = high - 240
    for _ in range(_HALVINGS):
        half = (low + high) / 2
        value = 1 + (weights / (from_pole - (side * np.exp2(half))[:, None])).sum(axis=1)
        nearer = (value >= 0) == left
        low, high = np.where(nearer, low, half), np.where(nearer, half, high)
    return from_pole - (side * np.exp2((low + high) / 2))[:, None]


def rank_one_update(values: np.ndarray, axes: np.ndarray, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spectrum of ``axes @ diag(values) @ axes.T + outer(vector, vector)``; ``values`` rise."""
    z, axes = axes.T @ vector, axes.copy()
    noise = 8 * _EPS * max(abs(values[-1]), z @ z)
    # Equal eigenvalues: turn their axes so that one of them takes the whole of the vector's share.
    for group in np.split(np.arange(len(values)), np.flatnonzero(np.diff(values) > noise) + 1):
        size = np.linalg.norm(z[group])
        if len(group) > 1 and size > 0:
            mirror = z[group].copy()
            mirror[-1] += np.copysign(size, mirror[-1])
            mirror /= np.linalg.norm(mirror)
            axes[:, group] -= 2 * np.outer(axes[:, group] @ mirror, mirror)
            z[group[:-1]], z[group[-1]] = 0, -np.copysign(size, z[group[-1]])
    moved = np.flatnonzero(np.abs(z) * np.linalg.norm(z) > noise)
    if not len(moved):
        return values, axes
    poles, z = values[moved], z[moved]
    gaps = _secular_roots(poles, z * z)
    # The vector for which these roots are exact gives axes that are orthogonal to rounding.
    between = poles - poles[:, None]
    np.fill_diagonal(between, 1)
    exact = np.copysign(np.sqrt(np.prod(np.abs(gaps / between), axis=0)), z)
    turned = exact / gaps
    turned /= np.linalg.norm(turned, axis=1)[:, None]
    values = values.copy()
    values[moved] = poles - np.diagonal(gaps)
    axes[:, moved] = axes[:, moved] @ turned.T
    order = np.argsort(values, kind="stable")
    return values[order], axes[:, order]


def add_rows(values: np.ndarray, axes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spectrum after one rank-one update for each row."""
    for row in rows:
        values, axes = rank_one_update(values, axes, row)
    return values, axes


@dataclass(frozen=True)
class Whitening:
    """What turns vectors into whitened ones: count and sums of the fitted vectors, axes and their variances."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """Each axis's share of the total variance."""
        return self.variances / self.total_variance

    def scaled(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's distance from the centre, times the number of fitted vectors; exact."""
        return self.n * vectors - self.sums

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (self.scaled(vectors) / self.n) @ self.axes / np.sqrt(self.variances)


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64, copy=False).reshape(-1, dims)


def _of_length(vectors: DataFrame, vector_col: str, dims: int) -> DataFrame:
    column = F.col(vector_col)
    return vectors.filter((F.size(column) == dims) & F.forall(column, lambda x: x.isNotNull()))


def _spectrum_rows(values: np.ndarray, axes: np.ndarray, number: int) -> pa.RecordBatch:
    rows = (axes * np.sqrt(np.maximum(values, 0))).T
    return pa.RecordBatch.from_pydict({"number": pa.array([number], pa.int64()), "rows": pa.array([rows.ravel()], pa.list_(pa.float64()))})


def _combined_spectrum(centred: DataFrame, centre: Whitening, dims: int) -> tuple[np.ndarray, np.ndarray]:
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, axes = np.zeros(dims), np.eye(dims)
        for batch in batches:
            vectors = _matrix(batch.column(0), dims)
            for i in range(0, len(vectors), BLOCK_ROWS):
                block = centre.scaled(vectors[i : i + BLOCK_ROWS]) / centre.n
                values, axes = add_rows(values, axes, np.linalg.qr(block, mode="r") if len(block) > dims else block)
        if values[-1] > 0:
            yield _spectrum_rows(values, axes, TaskContext.get().partitionId())

    def merge(spectra: pd.DataFrame) -> pd.DataFrame:
        values, axes = np.zeros(dims), np.eye(dims)
        for rows in spectra.sort_values("number")["rows"]:
            values, axes = add_rows(values, axes, rows.reshape(dims, dims))
        return _spectrum_rows(values, axes, spectra["number"].iloc[0] // MERGED_AT_ONCE).to_pandas()

    schema = "number bigint, rows array<double>"
    spectra = materialize(centred.mapInArrow(learn, schema))
    while spectra.count() > 1:
        spectra = materialize(spectra.groupBy(F.floor(F.col("number") / MERGED_AT_ONCE)).applyInPandas(merge, schema))
    found = spectra.first()
    if found is None:
        return np.zeros(dims), np.eye(dims)
    rows = np.array(found["rows"]).reshape(dims, dims)
    return add_rows(np.zeros(dims), np.eye(dims), rows)


def _mean_products(vectors: DataFrame, project, width: int, n: int) -> np.ndarray:
    """Mean of outer(y, y) over all vectors, where ``project`` turns a matrix of vectors into rows y.

    Partitions send one partial matrix each, which Spark adds row by row.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            y = project(batch.column(0))
            total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], names=["i", "row"])

    parts = vectors.mapInArrow(products, "i int, row array<double>")
    rows = parts.groupBy("i").agg(F.array(*[F.sum(F.col("row")[j]) for j in range(width)]).alias("row")).orderBy("i").collect()
    return np.array([r["row"] for r in rows]) / n


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", dims: int | None = None, components: int = 32) -> Whitening | None:
    """Learn from all vectors; entries are integers (scale fractions first).

    Only vectors of ``dims`` entries without nulls count; by default the most frequent length, the shorter of two
    equally frequent ones. Up to ``components`` axes are kept, largest variance first, without those along which
    the vectors don't vary. None for a table without such vectors.
    """
    column = F.col(vector_col)
    if dims is None:
        lengths = vectors.filter(F.size(column) > 0).groupBy(F.size(column).alias("dims")).agg(F.count("*").alias("n"))
        common = lengths.orderBy(F.desc("n"), "dims").first()
        if common is None:
            return None
        dims = common["dims"]
    usable = _of_length(vectors, vector_col, dims).select(column.cast("array<bigint>").alias("vector"))
    n, *sums = usable.agg(F.count("*"), *[F.sum(F.col("vector")[i]) for i in range(dims)]).first()
    if not n:
        return None
    centre = Whitening(n, np.array(sums, dtype=np.int64), np.eye(dims), np.ones(dims), 1.0)
    axes = np.linalg.qr(_combined_spectrum(usable, centre, dims)[1])[0]
    covariance = _mean_products(usable, lambda c: (centre.scaled(_matrix(c, dims)) / n) @ axes, dims, n)
    variances, turn = np.linalg.eigh((covariance + covariance.T) / 2)
    kept = [i for i in range(dims - 1, -1, -1) if variances[i] > LEAST_VARIANCE * variances[-1]][:components]
    return Whitening(n, centre.sums, axes @ turn[:, kept], variances[kept], float(np.trace(covariance)))


def whiten(vectors: DataFrame, fitted: Whitening, vector_col: str = "embedding") -> DataFrame:
    """The usable rows of ``vectors`` with ``deviation`` and ``whitened``; columns of these names are replaced.

    ``deviation`` is the squared distance from the centre times the squared number of fitted vectors, null beyond
    64 bits. ``whitened`` has one entry per axis.
    """
    rows = _of_length(vectors.drop("deviation", "whitened"), vector_col, len(fitted.sums))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(vector_col), len(fitted.sums))
            scaled = fitted.scaled(x)
            fits = (scaled.astype(float) ** 2).sum(axis=1) < 2.0**63
            deviation = pa.array((scaled * scaled).sum(axis=1), mask=~fits)
            white = fitted.apply(x)
            ends = np.arange(len(x) + 1, dtype=np.int32) * white.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(white.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, deviation, lists], names=[*batch.schema.names, "deviation", "whitened"])

    added = [T.StructField("deviation", T.LongType()), T.StructField("whitened", T.ArrayType(T.DoubleType()))]
    return rows.mapInArrow(apply, T.StructType([*rows.schema.fields, *added]))


def identity_error(vectors: DataFrame, fitted: Whitening, vector_col: str = "embedding") -> float:
    """Largest entry by which the covariance of the whitened vectors differs from the identity."""
    dims, width = len(fitted.sums), len(fitted.variances)
    if not width:
        return 0.0
    usable = _of_length(vectors, vector_col, dims).select(vector_col)
    covariance = _mean_products(usable, lambda c: fitted.apply(_matrix(c, dims)), width, fitted.n)
    return float(np.abs(covariance - np.eye(width)).max(initial=0.0))
