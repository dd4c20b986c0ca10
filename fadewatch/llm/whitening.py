"""Whitening of embeddings: uncorrelated components of unit variance, the largest variance first.

Tasks sum the vectors and then the products of the centred vectors; only those sums reach Spark's driver,
whose size depends on the vectors' length alone. There the covariance is solved in two precisions: LAPACK
finds the eigenvectors in float32, and the iterations of Ogita and Aishima, made of matrix products in
extended precision, correct them to more than double precision. Eigenvectors whose eigenvalues lie too
close together for that are solved again within the space that they span.

Defined cases: a row whose vector is null, holds a null, infinite or undefined entry or one beyond 2**60,
or has another length than most, is left out. Directions without spread have no component, so rows that are
all equal have none; without rows there is no component either. Repeated rows count as often as they occur.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from fadewatch.llm.sums import sum_over_tasks

EXACT = np.longdouble
LEAST_SHARE = 1e-14  # of the largest eigenvalue: what is smaller comes from rounding
LARGEST = 2.0**60
SETTLED = 1e-9  # a step squares the error, so the change after this one is below 1e-17


@dataclass(frozen=True)
class Moments:
    """Number of vectors, the sum of each entry, and the covariance (divided by that number)."""

    rows: int
    total: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening; components are columns, each divided by the root of its variance."""

    moments: Moments
    variances: np.ndarray
    vectors: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the whole variance."""
        return (self.variances / np.trace(self.moments.covariance)).astype(np.float64)


def whole_vectors(df: DataFrame, column: str) -> DataFrame:
    """The rows whose vector is complete, finite and of the commonest length (of two: the longer)."""

    def bad(entry: Column) -> Column:
        return entry.isNull() | F.isnan(entry.cast("double")) | (F.abs(entry.cast("double")) > LARGEST)

    whole = df.where(F.col(column).isNotNull() & ~F.exists(column, bad))
    common = whole.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(F.size(column) == (common["length"] if common else 0))


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """The vectors of a batch as rows."""
    return batch[column].flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(batch.num_rows, -1)


def moments(df: DataFrame, column: str) -> Moments:
    """Moments of the vectors of df, which all have one length.

    The products are those of vectors less a centre near their mean; the rest of the mean is taken off the sum.
    """
    vectors = df.select(F.col(column).cast("array<double>").alias(column))
    first = vectors.first()
    size = len(first[0]) if first else 0
    rows, *total = sum_over_tasks(vectors, 1 + size, lambda batch: np.append(batch.num_rows, _matrix(batch, column).sum(0)))
    centre = (np.array(total) / max(rows, 1)).astype(np.float32).astype(np.float64)  # a short number: differences stay exact

    def products(batch: pa.RecordBatch) -> np.ndarray:
        off = _matrix(batch, column) - centre
        return np.concatenate([off.sum(0), (off.T @ off).ravel()])

    sums = sum_over_tasks(vectors, size + size * size, products).astype(EXACT)
    rest, square = sums[:size] / max(rows, 1), sums[size:].reshape(size, size)
    return Moments(int(rows), np.array(total), square / max(rows, 1) - np.outer(rest, rest))


def _slices(matrix: np.ndarray, axis: int) -> list[np.ndarray]:
    """The matrix as a sum of three in double precision, whose entries along axis are short whole multiples of one unit."""
    bits, out = (52 - int(matrix.shape[axis]).bit_length()) // 2, []
    for _ in range(3):
        unit = np.exp2(np.frexp(np.abs(matrix).max(axis, keepdims=True, initial=0))[1].astype(EXACT) - bits)
        out.append((np.rint(matrix / unit) * unit).astype(np.float64))
        matrix = matrix - out[-1]
    return out


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product in extended precision, from products of slices that double precision holds exactly."""
    left, right = _slices(a, 1), _slices(b, 0)
    return sum((left[i] @ right[k - i]).astype(EXACT) for k in (2, 1, 0) for i in range(k + 1))


def _correct(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, float, float]:
    """One Ogita-Aishima step: better eigenvectors, their eigenvalues, how near two of those may not lie, and the largest change."""
    lost = np.eye(len(matrix), dtype=EXACT) - _product(vectors.T, vectors)
    inner = _product(vectors.T, _product(matrix, vectors))
    values = np.diag(inner) / (1 - np.diag(lost))
    least = 2 * (np.linalg.norm((inner - np.diag(values)).astype(float)) + np.linalg.norm(matrix.astype(float)) * np.linalg.norm(lost.astype(float)))
    gap = values[None, :] - values[:, None]
    near = np.abs(gap) <= least
    change = np.where(near, lost / 2, (inner + values * lost) / np.where(near, 1, gap))
    return vectors + _product(vectors, change), values, least, float(np.abs(change).max(initial=0))


def _split_cluster(matrix: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Turn vectors that span the space of close eigenvalues into eigenvectors, by a solve of their differences."""
    inner = _product(vectors.T, _product(matrix, vectors))
    inner = inner - np.eye(len(inner), dtype=EXACT) * (np.trace(inner) / len(inner))
    scale = np.abs(inner).max()
    return vectors if scale == 0 else vectors @ np.linalg.eigh((inner / scale).astype(float))[1]


def eigenvectors(matrix: np.ndarray, steps: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and unit eigenvectors as columns, whose largest entry is positive."""
    scale = np.abs(matrix).max(initial=0) or EXACT(1)
    matrix = (matrix / scale).astype(EXACT)
    vectors = np.linalg.eigh(matrix.astype(np.float32))[1].astype(EXACT)
    for _ in range(steps):
        vectors, values, least, change = _correct(matrix, vectors)
        order = np.argsort(-values, kind="stable")
        vectors, values = vectors[:, order], values[order]
        if change < SETTLED:
            break
        for own in np.split(np.arange(len(values)), np.flatnonzero(values[:-1] - values[1:] > least) + 1):
            if len(own) > 1:
                vectors[:, own] = _split_cluster(matrix, vectors[:, own])
    vectors = vectors + _product(vectors, np.eye(len(vectors), dtype=EXACT) - _product(vectors.T, vectors)) / 2
    signs = np.where(np.take_along_axis(vectors, np.abs(vectors).argmax(0)[None], 0) < 0, -1, 1) if len(vectors) else 1
    return values * scale, vectors * signs


def fit_whitening(df: DataFrame, column: str, components: int) -> Whitening:
    """Fit on all vectors of df, which all have one length; keep at most so many components."""
    found = moments(df, column)
    values, vectors = eigenvectors(found.covariance)
    spread = values > max(values.max(initial=0), 0) * LEAST_SHARE
    values, vectors = values[spread][:components], vectors[:, spread][:, :components]
    return Whitening(found, values, (vectors / np.sqrt(values)).astype(np.float64))


def whiten(df: DataFrame, column: str, model: Whitening, name: str = "whitened") -> DataFrame:
    """df with one more column (a former one of that name is replaced): each vector's whitened components."""
    mean = (model.moments.total.astype(EXACT) / max(model.moments.rows, 1)).astype(np.float64)
    kept = df.drop(name).withColumn("entries", F.col(column).cast("array<double>"))
    schema = kept.drop("entries").schema.add(name, ArrayType(DoubleType()))

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                projected = (_matrix(batch, "entries") - mean) @ model.vectors
                values = pa.array(list(projected), pa.list_(pa.float64()))
                yield pa.record_batch([*batch.drop_columns("entries").columns, values], [*schema.names])

    return kept.mapInArrow(run, schema)
