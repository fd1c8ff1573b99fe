"""Exact duplicate documents, found by merging sorted digest runs in rounds.

Each input partition gives one run of text digests. In every round a few
neighbouring runs are joined: their tasks swap slices of the digest range, each
slice is merged in digest order, and of equal digests only the smallest id and
the number of rows go on. Runs grow and slices shrink by the same factor, so a
task handles about as many rows in the last round as in the first, and a text
that a third of all rows share has shrunk to one row per run before it meets
its copies from elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewatch.session import materialize

RUNS_PER_MERGE = 8
_SCHEMA = "run int, digest binary, keep_id bigint, group_size bigint"


def normalised(text: str) -> F.Column:
    """The text with each run of ASCII white space as one space; NULL reads as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold equal neighbours of a digest-ordered stream into their smallest id and count."""
    held: pa.RecordBatch | None = None
    for batch in batches:
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        if not batch.num_rows:
            continue
        joined = b"".join(batch["digest"].to_pylist())
        digests = np.frombuffer(joined, dtype=np.uint64).reshape(batch.num_rows, 4)
        new = np.r_[True, (digests[1:] != digests[:-1]).any(axis=1)]
        first = np.flatnonzero(new)
        sizes = np.add.reduceat(batch["group_size"].to_numpy(), first)
        # The column keeps its field, so that what is held has the schema of the next batch.
        folded = batch.take(pa.array(first)).set_column(3, batch.schema.field(3), pa.array(sizes))
        yield folded.slice(0, len(first) - 1)
        held = folded.slice(len(first) - 1)
    if held is not None:
        yield held


def exact_duplicates(docs: DataFrame, runs_per_merge: int = RUNS_PER_MERGE) -> DataFrame:
    """Which documents repeat an earlier text, white space aside.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. One row per
    input row: ``doc_id``, ``keep_id`` (smallest id with that text), ``group_size``
    (rows with that text), ``kept`` and ``text_sha256``. NULL and empty texts are equal
    to each other. Rows without an id are never kept while a row with one has their text, and
    have ``keep_id`` NULL otherwise. An id that comes twice with one text is one document:
    both rows are marked kept. Two texts count as equal when all 256 bits of
    their digests agree; the slice a digest travels in never decides it.
    """
    spark = docs.sparkSession
    hashed = materialize(docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.unhex(F.sha2(normalised("text"), 256)).alias("digest")))
    n_runs = int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = (hashed.select((F.spark_partition_id() % n_runs).alias("run"), "digest",
                            F.col("doc_id").alias("keep_id"),
                            F.lit(1).cast("bigint").alias("group_size"))
              .sortWithinPartitions("digest", F.asc_nulls_last("keep_id"))
              .mapInArrow(_merge, _SCHEMA))
    slices = 1
    while True:  # even one shuffle partition has runs from several input partitions to merge
        slices *= runs_per_merge
        part = F.pmod(F.xxhash64("digest"), F.lit(slices))
        groups = (groups.withColumn("run", F.floor(F.col("run") / runs_per_merge).cast("int"))
                  .repartition(n_runs, "run", part)
                  .sortWithinPartitions("digest", F.asc_nulls_last("keep_id"))
                  .mapInArrow(_merge, _SCHEMA))
        if slices >= n_runs:
            break
    return (hashed.join(groups.drop("run"), "digest")
            .select("doc_id", "keep_id", "group_size",
                    F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull())
                    .alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
