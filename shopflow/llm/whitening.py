"""Whitening of embeddings: project them on their principal components and scale each to variance one.

The covariance is summed up by the tasks, from entries with the mean taken off first, and its components are
found by spectral divide and conquer.  The orthogonal polar factor of the covariance minus a shift is
its matrix sign, which gives the projector on all components of larger variance than the shift.  Both
invariant subspaces are then split in the same way until one component is left in each.  The polar factors
come from the QR-based, dynamically weighted Halley iteration (QDWH; Nakatsukasa and Higham, 2013),
which needs six or seven steps however close the shift lies to an eigenvalue.

Vectors that are null, empty or hold a null or non-finite entry are left out, and so are those of another
length than most.  Components without variance cannot be whitened and are left out as well.  The covariance
has to fit in the driver's memory: its size is the square of the vectors' length, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.embedding_dedup import is_finite

EPS = np.finfo(np.float64).eps
SHIFTS = (0.0, 0.1, -0.1, 0.2, -0.2, 0.05, -0.05, 0.3, -0.3)


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, which is its matrix sign."""
    size = len(matrix)
    x, low = matrix / np.linalg.norm(matrix), EPS
    while 1 - low > 10 * EPS:
        d = np.cbrt(4 * (1 - low**2) / low**4)
        root = np.sqrt(1 + d)
        a = root + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * root)) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        x = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        x = (x + x.T) / 2
        low = min(1.0, low * (a + b * low**2) / (1 + c * low**2))
    return x


def split_spectrum(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of the invariant subspaces with the larger and the smaller eigenvalues."""
    size, identity = len(matrix), np.eye(len(matrix))
    mean = np.trace(matrix) / size
    spread = np.linalg.norm(matrix - mean * identity) / np.sqrt(size)
    for shift in SHIFTS:  # another shift is tried when an eigenvalue lies on the first
        sign = polar_factor(matrix - (mean + shift * spread) * identity)
        larger = round((size + np.trace(sign)) / 2)
        if 0 < larger < size and np.abs(sign @ sign - identity).max() < 1e-8:
            break
    else:
        raise ArithmeticError("no shift splits the spectrum")
    projector = (identity + sign) / 2
    basis = np.random.default_rng(size).standard_normal((size, size))
    for _ in range(2):  # the second pass makes the bases exact to rounding
        basis, _ = np.linalg.qr(np.hstack([projector @ basis[:, :larger], basis[:, larger:] - projector @ basis[:, larger:]]))
    return basis[:, :larger], basis[:, larger:]


def principal_components(matrix: np.ndarray, wanted: int, tolerance: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns."""
    size = len(matrix)
    tolerance = EPS * size * np.linalg.norm(matrix) if tolerance is None else tolerance
    mean = np.trace(matrix) / max(1, size)
    if size <= 1 or np.linalg.norm(matrix - mean * np.eye(size)) <= tolerance:
        return np.full(size, mean)[:wanted], np.eye(size)[:, :wanted]
    values, vectors = [], []
    for basis in split_spectrum(matrix):
        if wanted > 0:
            part = basis.T @ matrix @ basis
            found, inside = principal_components((part + part.T) / 2, wanted, tolerance)
            values.append(found)
            vectors.append(basis @ inside)
            wanted -= len(found)
    return np.concatenate(values), np.hstack(vectors)


def _rows(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _sum_over_rows(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``measure`` over all rows; it maps a matrix of rows to one array.  Each task sums up its own rows first."""
    def measure_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = measure(_rows(batch["vector"]))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    summed = vectors.mapInArrow(measure_task, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    table = summed.toArrow().sort_by("place")
    return table["value"].to_numpy()


def covariance(vectors: DataFrame, mean: np.ndarray, rows: int) -> np.ndarray:
    """Covariance (divisor n) of the column ``vector``; the mean is taken off before entries are multiplied."""
    upper = np.triu_indices(len(mean))

    def products(values: np.ndarray) -> np.ndarray:
        centred = values - mean
        return (centred.T @ centred)[upper]

    matrix = np.zeros((len(mean), len(mean)))
    matrix[upper] = _sum_over_rows(vectors, products, "double") / rows
    return matrix + np.triu(matrix, 1).T


class Whitening(NamedTuple):
    """What whitening needs: the mean, the components as columns, and the variance along each."""

    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(1, self.rows)


def usable_vectors(table: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows whose vector is finite and has the most common length (of equally common ones the largest)."""
    finite = table.where(is_finite(F.col(vector)) & (F.size(vector) > 0))
    common = finite.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return finite.where(F.size(vector) == common["size"]) if common else finite


def fit_whitening(table: DataFrame, vector: str = "embedding", components: int = 8) -> Whitening:
    """The whitening of the usable vectors of a table; sums of integer entries are exact."""
    vectors = usable_vectors(table, vector).select(F.col(vector).alias("vector"))
    whole = vectors.schema["vector"].dataType.elementType.typeName() in ("byte", "short", "integer", "long")
    rows = vectors.count()
    if not rows:
        return Whitening(0, np.empty(0), np.empty((0, 0)), np.empty(0), 0.0)
    number = np.int64 if whole else np.float64
    sums = _sum_over_rows(vectors, lambda values: values.sum(0, dtype=number), "long" if whole else "double")
    matrix = covariance(vectors, sums / rows, rows)
    variances, found = principal_components(matrix, components)
    kept = variances > EPS * len(matrix) * max(1e-300, np.trace(matrix))
    return Whitening(rows, sums, found[:, kept], variances[kept], float(np.trace(matrix)))


def whiten(table: DataFrame, fitted: Whitening, vector: str = "embedding", whitened: str = "whitened") -> DataFrame:
    """The usable rows with their ``whitened`` vector, one entry per component, which replaces a column of that name."""
    spread = table.sparkSession.sparkContext.broadcast(
        (fitted.mean, fitted.components / np.sqrt(fitted.variances)))

    @F.pandas_udf("array<double>")
    def project(vectors: pd.Series) -> pd.Series:
        mean, scaled = spread.value
        return pd.Series(list((np.stack(vectors) - mean) @ scaled) if len(vectors) else [], dtype=object)

    usable = table.where(is_finite(F.col(vector)) & (F.size(vector) == len(fitted.sums)) & F.lit(fitted.rows > 0))
    return usable.withColumn(whitened, project(vector))
