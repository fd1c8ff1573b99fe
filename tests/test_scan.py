"""Chunked running scans equal a one-window computation, however groups are cut."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cyclewatch.operators.scan import ordered_scan, value_before


def _brute(data):
    out = {}
    by_group = {}
    for g, seq, v in data:
        by_group.setdefault(g, []).append((seq, v))
    for g, items in by_group.items():
        total, best = 0, None
        for i, (seq, v) in enumerate(sorted(items), start=1):
            total += v
            best = v if best is None else max(best, v)
            out[(g, seq)] = (i, total, best)
    return out


def test_ordered_scan_matches_brute_force(spark):
    rng = random.Random(7)
    # One hot group holds most rows; sequence numbers have gaps.
    data = [("hot", s * 3 + rng.randint(0, 2), rng.randint(-5, 9)) for s in range(400)]
    data += [(f"g{k}", s, rng.randint(-5, 9)) for k in range(5) for s in range(rng.randint(1, 30))]
    df = spark.createDataFrame(data, "g string, seq long, v long")
    for chunk in (1, 7, 1000):
        got = ordered_scan(df, ["g"], ["seq"], index="i", sums={"s": F.col("v")},
                           maxes={"m": F.col("v")}, rows_per_chunk=chunk)
        actual = {(r.g, r.seq): (r.i, r.s, r.m) for r in got.collect()}
        assert actual == _brute(data)


def test_value_before_pairs_neighbours(spark):
    data = [("a", 1, "x"), ("a", 5, "y"), ("a", 9, "z"), ("b", 2, "w")]
    df = spark.createDataFrame(data, "g string, seq long, v string")
    indexed = ordered_scan(df, ["g"], ["seq"], index="i", rows_per_chunk=1)
    got = value_before(indexed, ["g"], "i", 1, {"v": "prev"})
    assert {(r.g, r.seq, r.prev) for r in got.collect()} == {
        ("a", 1, None), ("a", 5, "x"), ("a", 9, "y"), ("b", 2, None)}


def test_latest_and_previous_rows_match_brute_force(spark):
    rng = random.Random(3)
    data = [("hot", s, rng.random() < 0.1) for s in range(300)] + [("hot", 10**15, True)]
    data += [(g, s, rng.random() < 0.5) for g in ("a", None, "z") for s in range(9)]
    want, groups = {}, {}
    for g, seq, ok in data:
        groups.setdefault(g, []).append((seq, ok))
    for g, items in groups.items():
        latest, before = None, None
        for i, (seq, ok) in enumerate(items, start=1):
            latest = i if ok else latest
            want[(g, seq)] = (i, latest, before)
            before = seq
    df = spark.createDataFrame(rng.sample(data, len(data)), "g string, seq long, ok boolean")
    for rows in (1, 7, 1000):
        got = ordered_scan(df, ["g"], ["seq"], index="i", last={"l": F.col("ok")},
                           previous={"p": F.col("seq")}, rows_per_chunk=rows)
        assert {(r.g, r.seq): (r.i, r.l, r.p) for r in got.collect()} == want


def test_one_outlying_key_leaves_tasks_balanced(spark):
    df = spark.range(1000).union(spark.range(10**15, 10**15 + 1)).selectExpr("'g' AS g", "id AS seq")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        scanned = ordered_scan(df, ["g"], ["seq"], index="i", rows_per_chunk=20)
        sizes = [r["count"] for r in scanned.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset(setting)
    assert sum(sizes) == 1001 and max(sizes) < 500
