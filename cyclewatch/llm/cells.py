"""Counts or flags of hashed keys over a whole DataFrame, in a table of fixed size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK = 8_192


def summed_cells(df: DataFrame, size: int,
                 cells: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> np.ndarray:
    """How often each cell below ``size`` comes up in all rows of ``df``.

    ``cells`` gives the cells of a batch. Every task counts into a table of its own, and
    Spark adds the tables up block by block, so what is shuffled grows with the
    number of tasks and what reaches the driver is ``size`` numbers at most.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(-(-size // BLOCK) * BLOCK, dtype=np.int64)
        for batch in batches:
            for found in cells(batch):
                total += np.bincount(found, minlength=len(total))
        total = total.reshape(-1, BLOCK)
        used = np.flatnonzero(total.any(axis=1))
        for block in used:
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(block)]), pa.array([total[block].tobytes()])], ["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch["block"].to_pylist(), batch["counts"].to_pylist()):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts, np.int64)
        if sums:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(sums)), pa.array([x.tobytes() for x in sums.values()])],
                ["block", "counts"])

    kind = "block bigint, counts binary"
    out = np.zeros((-(-size // BLOCK), BLOCK), dtype=np.int64)
    found = df.mapInArrow(count, kind).repartition("block").mapInArrow(add, kind).toArrow()
    for block, counts in zip(found["block"].to_pylist(), found["counts"].to_pylist()):
        out[block] = np.frombuffer(counts, np.int64)
    return out.reshape(-1)[:size]


def flagged_cells(df: DataFrame, size: int,
                  cells: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> np.ndarray:
    """Which cells below ``size`` come up in any row of ``df``, eight in a byte.

    As :func:`summed_cells`, but a cell takes a bit instead of eight bytes on its way. Read the result
    with ``np.unpackbits``.
    """
    def flag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(-(-size // BLOCK) * BLOCK, dtype=bool)
        for batch in batches:
            for some in cells(batch):
                found[some] = True
        packed = np.packbits(found).reshape(-1, BLOCK // 8)
        used = np.flatnonzero(packed.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([row.tobytes() for row in packed[used]], pa.binary())],
                                         ["block", "flags"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joined: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, flags in zip(batch["block"].to_pylist(), batch["flags"].to_pylist()):
                joined[block] = joined.get(block, 0) | np.frombuffer(flags, np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array(list(joined), pa.int64()),
                                          pa.array([x.tobytes() for x in joined.values()], pa.binary())], ["block", "flags"])

    kind = "block bigint, flags binary"
    out = np.zeros((-(-size // BLOCK), BLOCK // 8), dtype=np.uint8)
    found = df.mapInArrow(flag, kind).repartition("block").mapInArrow(join, kind).toArrow()
    for block, flags in zip(found["block"].to_pylist(), found["flags"].to_pylist()):
        out[block] = np.frombuffer(flags, np.uint8)
    return out.reshape(-1)[:-(-size // 8)]
