"""Hard negatives and cover-tree searches against brute force, over small made-up tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cyclewatch.llm import hard_negatives as module
from cyclewatch.llm.cover_tree import CoverTree, Products
from cyclewatch.llm.hard_negatives import hard_negatives

SCHEMA = "id bigint, label int, vector array<{}>, tree string, is_query string"


def _brute(rows, anchors, positives=5, negatives=3, easiest=50, hardest=95):
    out = set()
    for a, label, vector in rows:
        if a not in anchors:
            continue
        scores = [(-sum(x * y for x, y in zip(vector, v)), i, other) for i, other, v in rows
                  if i != a and len(v) == len(vector)]
        scores.sort()
        for p, positive, _ in [s for s in scores if s[2] == label][:positives]:
            fit = [s for s in scores if s[2] != label and easiest * -p <= 100 * -s[0] <= hardest * -p]
            out |= {(a, positive, rank + 1, i, -p, -s) for rank, (s, i, _) in enumerate(fit[:negatives])}
    return out


def _rows(seed: int, n: int, kind=int):
    random = np.random.default_rng(seed)
    centres = random.normal(size=(6, 8)) * 40
    rows = [(i, int(random.integers(4)), [kind(x) for x in np.floor(centres[i % 6] + random.normal(size=8) * 9)])
            for i in range(n)]
    rows += [(n + i, i % 3, rows[0][2]) for i in range(90)]  # one vector that a third of the rows share
    return rows + [(5000, 1, [kind(0)] * 8), (5001, 2, [kind(3)] * 3), (5002, 1, [kind(4)] * 3), (5003, 1, [kind(5)] * 3)]


@pytest.mark.parametrize("kind", [int, float])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, kind):
    monkeypatch.setattr(module, "TREE_ROWS", 100)
    rows = _rows(1, 180, kind)
    bad = [(6000, None, [kind(9)] * 8), (6010, 1, None), (6020, 1, []), (6030, 1, [None] * 8), (None, 1, [kind(9)] * 8)]
    schema = SCHEMA.format("bigint" if kind is int else "double")
    df = spark.createDataFrame([(*r, "t", "q") for r in rows + bad], schema).repartition(4)
    got = [tuple(r) for r in hard_negatives(df, F.col("id") % 10 == 0).collect()]
    want = _brute(rows, {i for i, _, _ in rows if i % 10 == 0})
    assert len(got) == len(set(got)) and set(got) == want and want


def test_no_rows_and_no_anchors(spark):
    nothing = spark.createDataFrame([], SCHEMA.format("bigint"))
    assert hard_negatives(nothing, F.col("id") % 10 == 0).count() == 0
    one = spark.createDataFrame([(1, 1, [1, 2], "t", "q")], SCHEMA.format("bigint"))
    assert hard_negatives(one, F.col("id") == 1).count() == 0
    assert hard_negatives(one, F.lit(False)).count() == 0


def test_bounds_hold_for_every_member_and_searches_are_exact():
    random = np.random.default_rng(5)
    rows = np.concatenate([random.integers(-50, 50, (300, 6)), np.zeros((40, 6), int), np.full((50, 6), 7)])
    tree = CoverTree(np.arange(390), np.zeros(390, int), rows)
    assert sorted(tree.ids.tolist()) == list(range(390))
    queries = np.concatenate([random.integers(-50, 50, (20, 6)), np.zeros((1, 6), int)])
    every = np.full(len(queries), np.inf)
    least, most = tree.bounds(queries.astype(float), -every, every)
    for i, query in enumerate(queries):
        products = rows @ query
        for leaf, (a, b) in enumerate(tree.leaves):
            inside = products[tree.ids[a:b]]
            assert least[i, leaf] <= inside.min() and inside.max() <= most[i, leaf]
        ids, found = tree.best(Products(tree, query), least[i], most[i], 7, lambda members, _: members >= 0)
        assert list(zip(-found, ids)) == sorted(zip(-products, range(390)))[:7]


def test_large_whole_numbers_stay_exact():
    rows = np.array([[1 << 31, 1], [1 << 31, 2], [1 << 62, 1 << 62]])
    tree = CoverTree(np.arange(3), np.zeros(3, int), rows)
    _, found = Products(tree, np.array([1 << 30, 1])).of(np.arange(len(tree.leaves)))
    assert sorted(found.tolist()) == [(1 << 61) + 1, (1 << 61) + 2, np.iinfo(np.int64).max]
