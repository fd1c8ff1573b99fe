"""Documents in random order, in shards of equal numbers of rows.

A two-pass external shuffle. The first pass scatters rows by a seeded hash into
buckets that fit in memory; the second gives each bucket a Fisher-Yates shuffle
and writes it. Buckets follow each other in the shuffled order, which is cut into
shards. The same rows and seed give the same shards, however Spark deals the rows out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from cyclewatch.llm.columns import spare_name

SHARDS = 24
#: Text that a bucket holds on average.
BUCKET_BYTES = 32 << 20
_HASH_BITS = 31


def shuffle_into_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 0,
                        bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``docs`` with the ``shard`` (from 0) of each row and its ``slot`` there (from 0, no gaps).

    Columns of these names are replaced. Numbers of rows differ by one at most between shards;
    with fewer rows than shards, some stay empty. NULL ids and texts are dealt like any other.
    ``docs`` needs ``doc_id`` and ``text``; only rows equal in both stay in one bucket.
    """
    docs = docs.drop("shard", "slot")
    total = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64).alias("bytes")).first().bytes or 0
    buckets = max(1, math.ceil(total / bucket_bytes))
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _HASH_BITS)
    bucket = F.shiftright(place * F.lit(buckets), _HASH_BITS).cast("int")
    # One number for each bucket reaches the driver and the tasks.
    counts = np.zeros(buckets + 1, np.int64)
    sizes = docs.select(bucket.alias("bucket")).groupBy("bucket").count().toArrow()
    counts[sizes["bucket"].to_numpy() + 1] = sizes["count"].to_numpy()
    before = np.cumsum(counts)
    rows = int(before[-1])
    first = -(-np.arange(shards + 1) * rows // shards)  # where each shard starts in the shuffled order
    sent = docs.sparkSession.sparkContext.broadcast(before)

    def shuffled(batches: list[pa.RecordBatch], number: int) -> Iterator[pa.RecordBatch]:
        held = pa.Table.from_batches(batches)
        order = np.random.default_rng([seed, number]).permutation(held.num_rows)  # Fisher-Yates
        at = sent.value[number] + np.arange(held.num_rows)
        shard = np.searchsorted(first, at, side="right") - 1
        for a in range(0, held.num_rows, 1_000):  # a few at a time, so texts aren't held twice
            part = held.take(pa.array(order[a:a + 1_000])).combine_chunks().to_batches()[0]
            places, own = at[a:a + 1_000], shard[a:a + 1_000]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(own.astype(np.int32)), pa.array(places - first[own])],
                                             [*part.schema.names, "shard", "slot"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        current = -1
        for batch in batches:
            number = batch.column(batch.num_columns - 1).to_numpy()
            cuts = np.flatnonzero(np.diff(number)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(number)]):
                if a == b:
                    continue
                if number[a] != current:
                    if held:
                        yield from shuffled(held, current)
                    held, current = [], int(number[a])
                part = batch.slice(a, b - a)
                held.append(pa.RecordBatch.from_arrays(part.columns[:-1], batch.schema.names[:-1]))
        if held:
            yield from shuffled(held, current)

    schema = StructType([*docs.schema]).add("shard", IntegerType()).add("slot", LongType())
    # Sorted by hash first, so that the shuffle starts from the same order every time.
    by_place, by_bucket = spare_name(docs, "place"), spare_name(docs, "bucket")
    return (docs.select("*", place.alias(by_place), bucket.alias(by_bucket))
            .repartitionById(buckets, F.col(by_bucket))
            .sortWithinPartitions(by_bucket, by_place, "doc_id").drop(by_place)
            .mapInArrow(run, schema))


def write_shards(sharded: DataFrame, folder: str) -> DataFrame:
    """Write one folder of Parquet files for each shard, rows in the order of their slots; read them back."""
    (sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder))
    return read_shards(sharded.sparkSession, folder, sharded.schema)


def read_shards(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(folder).select(*schema.fieldNames())
