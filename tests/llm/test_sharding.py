"""Shuffled shards over small made-up tables."""

from __future__ import annotations

from collections import Counter

import pytest

from cyclewatch.llm.sharding import shuffle_into_shards, write_shards
from cyclewatch.session import run_dir

SCHEMA = "doc_id bigint, text string, shard string, slot string, bucket int"


def _docs(spark, n: int):
    rows = [(i, None if i % 9 == 0 else "" if i % 9 == 1 else f"text {i} " * (i % 30), "x", "y", i) for i in range(n)]
    rows += [(None, "no id", "x", "y", 1), (None, None, "x", "y", 2), (3, "again", "x", "y", 3)]
    return spark.createDataFrame(rows + rows[5:9], SCHEMA)


@pytest.mark.parametrize("bucket_bytes", [2_000, 1 << 30])
def test_every_row_gets_one_place(spark, bucket_bytes):
    docs = _docs(spark, 1_000).repartition(5)
    got = shuffle_into_shards(docs, shards=7, seed=4, bucket_bytes=bucket_bytes)
    assert got.columns == ["doc_id", "text", "bucket", "shard", "slot"]
    rows = got.collect()
    assert Counter(r[:3] for r in rows) == Counter(tuple(r) for r in docs.drop("shard", "slot").collect())
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(size))


def test_order_depends_on_the_seed_alone_and_is_random(spark):
    docs = spark.range(2_000).selectExpr("id AS doc_id", "concat('text ', id) AS text")

    def order(df, seed):
        rows = shuffle_into_shards(df, shards=4, seed=seed, bucket_bytes=20_000).collect()
        return [r.doc_id for r in sorted(rows, key=lambda r: (r.shard, r.slot))]

    first = order(docs, 1)
    assert first == order(docs.repartition(9), 1) and first != order(docs, 2)
    assert sum(a < b for a, b in zip(first, first[1:])) in range(900, 1_100)
    assert len({first.index(i) // 500 for i in range(40)}) == 4  # neighbours end up in all shards


def test_written_shards_keep_their_order(spark):
    got = shuffle_into_shards(_docs(spark, 300), shards=3, bucket_bytes=3_000)
    folder = run_dir(spark, "test_shards")
    back = write_shards(got, folder)
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, got.collect()))
    one_file = spark.read.parquet(back.inputFiles()[0]).collect()
    assert [r.slot for r in one_file] == sorted(r.slot for r in one_file)


def test_fewer_rows_than_shards(spark):
    assert shuffle_into_shards(_docs(spark, 0).limit(0)).count() == 0
    few = shuffle_into_shards(_docs(spark, 2), shards=24).collect()
    assert sorted(Counter(r.shard for r in few).values()) == [1] * len(few) and {r.slot for r in few} == {0}
