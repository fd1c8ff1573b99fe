"""Hard negatives for contrastive training: near an anchor, yet of another label.

An anchor's positives are its best matches of the same label. For each of them, rows of
other labels that score almost as high, but not so high that they are likely true
matches, make hard negatives. Spark deals all rows out over cover trees and sends
every anchor past every tree; best matches of each tree are then merged.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclewatch.llm.cover_tree import CoverTree, Products
from cyclewatch.llm.vectors import is_finite, matrix
from cyclewatch.session import materialize

#: Rows of one tree, and anchors searched for at once.
TREE_ROWS, ANCHORS_AT_ONCE = 4_096, 512
#: By how much of a score its window is widened against rounding before exact checks.
SLACK = 1e-9


def _past_trees(rows: DataFrame, anchors: DataFrame, trees: int, schema: str,
                search: Callable[[CoverTree, pa.Table], Iterator[pa.RecordBatch]]) -> DataFrame:
    """``search`` with every tree over ``rows`` and every block of ``anchors``.

    Vectors of one length meet only each other. A task holds one tree and one block at a time.
    """
    tree = F.size("vector") * F.lit(trees).cast("bigint")
    members = rows.withColumn("tree", tree + F.pmod(F.xxhash64("id", "vector"), F.lit(trees)))
    queries = anchors.withColumn("tree", F.explode(F.sequence(tree, tree + trees - 1)))
    both = (members.withColumn("is_query", F.lit(False))
            .unionByName(queries.withColumn("is_query", F.lit(True)), allowMissingColumns=True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, grown = None, [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            number, is_query = batch["tree"].to_numpy(), batch["is_query"].to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((number[1:] != number[:-1]) | (is_query[1:] != is_query[:-1])) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(number)]):
                part = pa.Table.from_batches([batch.slice(a, b - a)])
                if number[a] != current:
                    current, held, grown = number[a], [], None
                if not is_query[a]:
                    held.append(part)
                    continue
                if grown is None:
                    found = pa.concat_tables(held)
                    grown = CoverTree(found["id"].to_numpy(), found["label"].to_numpy(), _numbers(found))
                for first in range(0, part.num_rows, ANCHORS_AT_ONCE):
                    yield from search(grown, part.slice(first, ANCHORS_AT_ONCE))

    return both.repartitionById(trees, (F.col("tree") % trees).cast("int")).sortWithinPartitions("tree", "is_query").mapInArrow(run, schema)


def _numbers(table: pa.Table) -> np.ndarray:
    kind = np.int64 if pa.types.is_integer(table.schema.field("vector").type.value_type) else np.float64
    return matrix(table["vector"], kind)


def _positives(count: int):
    def search(tree: CoverTree, anchors: pa.Table) -> Iterator[pa.RecordBatch]:
        queries, out = _numbers(anchors), []
        every = np.full(len(queries), np.inf)
        least, most = tree.bounds(queries.astype(np.float64), -every, every)
        for i, (own, label) in enumerate(zip(anchors["id"].to_pylist(), anchors["label"].to_pylist())):
            ids, scores = tree.best(Products(tree, queries[i]), least[i], most[i], count, lambda members, _: (
                (tree.labels[members] == label) & (tree.ids[members] != own)))
            out.append((np.full(len(ids), own), ids, scores))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)],
                                         ["anchor_id", "positive_id", "positive_score"])
    return search


def _negatives(count: int, easiest: int, hardest: int):
    def search(tree: CoverTree, anchors: pa.Table) -> Iterator[pa.RecordBatch]:
        queries, out = _numbers(anchors), []
        scores = [np.array(x) for x in anchors["scores"].to_pylist()]
        low = np.array([x.min() * (easiest / 100) - SLACK * abs(x.min()) for x in scores])
        high = np.array([x.max() * (hardest / 100) + SLACK * abs(x.max()) for x in scores])
        least, most = tree.bounds(queries.astype(np.float64), low, high)
        for i, (own, label) in enumerate(zip(anchors["id"].to_pylist(), anchors["label"].to_pylist())):
            known = Products(tree, queries[i])
            for score in scores[i]:
                top = score * (hardest / 100) + SLACK * abs(score)
                ids, found = tree.best(
                    known, least[i], np.minimum(most[i], top), count, lambda members, products: (
                        (tree.labels[members] != label) & (tree.ids[members] != own)
                        & (easiest * score <= 100 * products) & (100 * products <= hardest * score)),
                    score * (easiest / 100) - SLACK * abs(score), top)
                out.append((np.full(len(ids), own), np.full(len(ids), score), ids, found))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)],
                                         ["anchor_id", "positive_score", "negative_id", "negative_score"])
    return search


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   easiest: int = 50, hardest: int = 95) -> DataFrame:
    """The hardest negatives for every anchor and each of its positives.

    ``rows`` needs ``id``, ``label`` (whole numbers) and ``vector`` (an array of numbers); ``is_anchor``
    chooses the anchors among them. Scores are inner products, exact if the vectors hold whole numbers;
    ties go to the smaller id. Positives are the ``positives`` best other rows of the anchor's label.
    A negative scores between ``easiest`` and ``hardest`` percent of the positive, so a positive
    with a negative score has none. One row per negative, with ``rank`` from 1.

    Rows whose id, label or vector is NULL, or whose vector is empty or holds NULL, NaN or infinite
    numbers, take no part. Vectors of different lengths never match. An id stands for one row.
    """
    kind = dict(rows.select(F.get("vector", F.lit(0)).alias("x")).dtypes)["x"]
    score = "bigint" if kind in ("tinyint", "smallint", "int", "bigint") else "double"
    rows = materialize(
        rows.where(is_finite("vector") & F.col("id").isNotNull() & F.col("label").isNotNull())
        .select(F.col("id").cast("bigint").alias("id"), F.col("label").cast("bigint").alias("label"),
                F.col("vector").cast(f"array<{score}>").alias("vector"), is_anchor.alias("is_anchor")))
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")
    trees = max(1, math.ceil(rows.count() / TREE_ROWS))

    found = _past_trees(rows, anchors, trees, f"anchor_id bigint, positive_id bigint, positive_score {score}",
                        _positives(positives))
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = materialize(found.withColumn("place", F.row_number().over(best))
                         .where(F.col("place") <= positives).drop("place"))
    # Positives with equal scores have the same negatives.
    asked = (chosen.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("scores"))
             .join(anchors, "id"))
    found = _past_trees(rows, asked, trees, f"anchor_id bigint, positive_score {score}, negative_id bigint, "
                        f"negative_score {score}", _negatives(negatives, easiest, hardest))
    best = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
            .join(chosen, ["anchor_id", "positive_score"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
