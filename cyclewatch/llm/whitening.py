"""Embeddings turned into a few uncorrelated components of unit variance.

The components are the directions in which the vectors vary most. They are
eigenvectors of the covariance, which is never built: Jacobi-Davidson needs only
its products with a few columns, and each product is one pass over the
vectors, centred before they are multiplied. So memory grows with the length of a
vector, not with its square, and a common offset costs no precision.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.rdd import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from cyclewatch.llm.columns import spare_name
from cyclewatch.llm.jacobi_davidson import largest_eigenpairs
from cyclewatch.llm.vectors import is_finite, matrix
from cyclewatch.session import materialize

COMPONENTS = 8
#: Rows multiplied at once, and the bytes of vectors that one task passes over.
BLOCK_ROWS, TASK_BYTES = 2_048, 128 << 20


@dataclass(frozen=True)
class Whitening:
    """What whitens vectors of one length: their number, sums, mean and main directions.

    ``directions`` has a unit eigenvector in each column, by falling eigenvalue (``variances``).
    ``total_variance`` is the trace of the covariance, whose divisor is ``count``.
    """

    count: int
    sums: np.ndarray
    mean: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float


def _blocks(vectors: DataFrame, length: int) -> tuple[RDD, int]:
    """The vectors as cached matrices, dealt out by their bytes, and their number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_ROWS):
                rows = matrix(batch["vector"].slice(first, BLOCK_ROWS))
                yield pa.RecordBatch.from_arrays([pa.array([len(rows)]), pa.array([rows.tobytes()])],
                                                 ["n", "block"])

    stored = materialize(vectors.mapInArrow(run, "n bigint, block binary"))
    count = stored.agg(F.sum("n")).first()[0]
    tasks = math.ceil(count * length * 8 / TASK_BYTES)
    blocks = (stored.coalesce(tasks).select("block").rdd
              .map(lambda row: np.frombuffer(row.block).reshape(-1, length)))
    return blocks.persist(StorageLevel.MEMORY_AND_DISK), count


def _summed(blocks: RDD, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over all blocks, added up in stages where there are many tasks."""
    return blocks.map(part).treeReduce(np.add)


def _fit(vectors: DataFrame, length: int, components: int) -> Whitening:
    blocks, count = _blocks(vectors, length)
    try:
        sums = _summed(blocks, lambda x: x.sum(axis=0))
        mean = sums / count
        mean = mean + _summed(blocks, lambda x: (x - mean).sum(axis=0)) / count
        total = float(_summed(blocks, lambda x: np.square(x - mean).sum())) / count

        def covariance_times(columns: np.ndarray) -> np.ndarray:
            def part(x: np.ndarray) -> np.ndarray:
                centred = x - mean
                return centred.T @ (centred @ columns)
            return _summed(blocks, part) / count

        variances, directions = largest_eigenpairs(covariance_times, length, components)
    finally:
        blocks.unpersist()
    # What rounding the mean alone can leave is no variance.
    least = length * np.finfo(float).eps * max(total, float(np.square(mean).max()) * np.finfo(float).eps)
    real = variances > least
    return Whitening(count, sums, mean, directions[:, real], variances[real], total)


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> dict[int, Whitening]:
    """Fit the column ``vector`` (an array of numbers) of all rows; one result for each length.

    Vectors of different lengths share no space, so each length is fitted by itself. Vectors
    that are NULL, empty or hold NULL, NaN or infinite numbers are left out. Directions without
    variance are no components: equal vectors have none, nor has a single one.
    """
    sound = vectors.where(is_finite("vector")).select("vector")
    lengths = sorted(row.n for row in sound.select(F.size("vector").alias("n")).distinct().collect())
    return {n: _fit(sound.where(F.size("vector") == n), n, components) for n in lengths}


def whiten(vectors: DataFrame, fitted: dict[int, Whitening], whitened_col: str = "whitened") -> DataFrame:
    """``vectors`` with their components in ``whitened_col``, an array of doubles.

    A column of that name is replaced. Rows whose vector was left out when fitting, or is
    of a length that was not fitted, get NULL.
    """
    vectors = vectors.drop(whitened_col)
    sent = vectors.sparkSession.sparkContext.broadcast(
        {n: (x.mean, x.directions / np.sqrt(x.variances)) for n, x in fitted.items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = np.where(batch[sound].to_numpy(zero_copy_only=False),
                              batch["vector"].value_lengths().fill_null(0).to_numpy(), 0)
            out: list[np.ndarray | None] = [None] * len(length)
            for n in np.unique(length[np.isin(length, list(sent.value))]):
                mean, scaled = sent.value[n]
                at = np.flatnonzero(length == n)
                for i, row in zip(at, (matrix(batch["vector"].take(pa.array(at))) - mean) @ scaled):
                    out[i] = row
            kept = [i for i, name in enumerate(batch.schema.names) if name != sound]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in kept), pa.array(out, pa.list_(pa.float64()))],
                [*(batch.schema.names[i] for i in kept), whitened_col])

    sound = spare_name(vectors, "sound")
    return (vectors.withColumn(sound, is_finite("vector"))
            .mapInArrow(run, StructType([*vectors.schema]).add(whitened_col, ArrayType(DoubleType()))))


def identity_error(whitened: DataFrame, components: int, whitened_col: str = "whitened") -> float:
    """The largest entry by which the covariance of whitened rows of one fit departs from the identity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((components + 1, components + 1))
        for batch in batches:
            if batch.num_rows:
                rows = np.hstack([np.ones((batch.num_rows, 1)), matrix(batch[whitened_col])])
                total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())],
                                         ["cell", "total"])

    cells = (whitened.where(F.col(whitened_col).isNotNull()).select(whitened_col)
             .mapInArrow(run, "cell bigint, total double").groupBy("cell").agg(F.sum("total").alias("total"))
             .orderBy("cell").toArrow()["total"].to_numpy().reshape(components + 1, -1))
    cells = cells / cells[0, 0]
    return float(np.abs(cells[1:, 1:] - np.outer(cells[0, 1:], cells[0, 1:]) - np.eye(components)).max(initial=0))
