"""Near-duplicate embeddings from a neighbour graph refined by NN-descent.

Random projection trees give every vector a first list of near neighbours.
Then neighbours of neighbours are compared until that finds hardly any new
link. A list full of links is saturated: there may be more than it holds, so it
is enlarged to the vector's whole component, in blocks. A brute-force audit of some
vectors measures recall, and more trees are grown until it is high enough. If it never
is, all vectors are compared with all others.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclewatch.llm.components import connected_components
from cyclewatch.session import materialize

NEIGHBOURS = 8
LEAF = 1_000
TREES = 12
#: Vectors whose links are searched exhaustively, the recall to reach and the most attempts.
AUDITED, RECALL, ATTEMPTS = 2_048, 0.98, 4
#: Rows of a block, and of the parts it is compared in, when all vectors are compared.
WIDE, TILE = 50_000, 2_000
_LINKS = "a bigint, b bigint, cosine double"


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit rows in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _by_key(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each key, from batches in key order."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        codes = np.stack([table[k].to_numpy() for k in keys])
        cuts = np.flatnonzero((codes[:, 1:] != codes[:, :-1]).any(axis=0)) + 1
        edges = [0, *cuts.tolist(), table.num_rows]
        for a, b in zip(edges[:-2], edges[1:-1]):
            yield table.slice(a, b - a)
        held = table.slice(edges[-2])
    if held is not None and held.num_rows:
        yield held


def _links(a: np.ndarray, b: np.ndarray, cosine: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(cosine)],
                                      ["a", "b", "cosine"])


def _planes(count: int) -> int:
    """How many planes cut ``count`` vectors into leaves."""
    return max(0, math.ceil(math.log2(max(1, count / LEAF))))


def _trees_needed(count: int, threshold: float) -> int:
    """Trees that bring two vectors at the threshold into one leaf with a chance of ``RECALL``.

    A random plane parts them in proportion to their angle. More vectors need more planes, so
    one tree keeps fewer pairs together. The cut along the last projection counts as a plane.
    """
    together = (1 - math.acos(min(1.0, max(-1.0, threshold))) / math.pi) ** (_planes(count) + 1)
    return TREES if together > RECALL else max(TREES, math.ceil(math.log(1 - RECALL) / math.log1p(-together)))


def _grow_trees(vectors: DataFrame, count: int, trees: int, seed: int, k: int,
                threshold: float) -> DataFrame:
    """Each vector's nearest ones in the leaf it falls into, over several trees.

    A leaf is a run of vectors in the order of their sides of random planes, then of one
    more projection, so a dense spot is cut up like any other.
    """
    planes = _planes(count)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _matrix(batch["vector"])
            for tree in range(trees):
                random = np.random.default_rng([seed, tree, rows.shape[1]])
                found = rows @ random.normal(size=(rows.shape[1], planes + 1))
                side = (found[:, :planes] > 0) @ (1 << np.arange(planes, dtype=np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), tree)), pa.array(side.astype(np.int64)),
                     pa.array(found[:, planes]), batch["id"], batch["vector"]],
                    ["tree", "side", "along", "id", "vector"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _by_key(batches, ["tree", "side"]):
            leaves = max(1, round(table.num_rows / LEAF))
            for part in np.array_split(np.arange(table.num_rows), leaves):
                leaf = table.slice(int(part[0]), len(part)).combine_chunks()
                ids, rows = leaf["id"].to_numpy(), _matrix(leaf["vector"].combine_chunks())
                cosine = rows @ rows.T
                np.fill_diagonal(cosine, -2)
                n = min(k, len(ids) - 1)
                if n < 1:
                    continue
                best = np.argpartition(-cosine, n - 1, axis=1)[:, :n]
                at = np.repeat(np.arange(len(ids)), n), best.ravel()
                yield _links(ids[at[0]], ids[at[1]], cosine[at])
                linked = np.where(cosine >= threshold, ids[None, :], np.iinfo(np.int64).max)
                hub = linked.argmin(axis=1)  # ties dense spots together
                some = np.flatnonzero(cosine[np.arange(len(ids)), hub] >= threshold)
                yield _links(ids[some], ids[hub[some]], cosine[some, hub[some]])

    kind = vectors.schema["vector"].dataType.simpleString()
    return (vectors.mapInArrow(place, f"tree bigint, side bigint, along double, id bigint, vector {kind}")
            .repartitionByRange("tree", "side", "along").sortWithinPartitions("tree", "side", "along")
            .mapInArrow(compare, _LINKS))


def _nearest(links: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("a").orderBy(F.desc("cosine"), "b")
    return (links.groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
            .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).drop("place"))


def _neighbours_of_neighbours(vectors: DataFrame, graph: DataFrame, k: int) -> DataFrame:
    """Pairs that share a neighbour and are nearer than the last in either's list."""
    last = graph.groupBy("a").agg(F.min("cosine").alias("last"), F.count("*").alias("n"))
    last = last.select(F.col("a").alias("id"), F.when(F.col("n") < k, -1.0).otherwise(F.col("last")).alias("last"))
    chosen = Window.partitionBy("a").orderBy(F.xxhash64("a", "b"))
    back = (graph.select(F.col("b").alias("a"), F.col("a").alias("b"))
            .withColumn("place", F.row_number().over(chosen)).where(F.col("place") <= k))
    around = graph.select("a", "b").union(back.select("a", "b")).distinct()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _by_key(batches, ["a"]):
            ids, last = table["id"].to_numpy(), table["last"].to_numpy()
            rows = _matrix(table["vector"].combine_chunks())
            cosine = rows @ rows.T
            a, b = np.nonzero((cosine > last[:, None]) & (ids[:, None] != ids[None, :]))
            yield _links(ids[a], ids[b], cosine[a, b])

    found = around.join(vectors.withColumnRenamed("id", "b"), "b").withColumnRenamed("b", "id").join(last, "id")
    return (found.select("a", "id", "last", "vector").repartition("a").sortWithinPartitions("a")
            .mapInArrow(compare, _LINKS))


def _in_blocks(left: DataFrame, right: DataFrame, schema: str,
               compare: Callable[[pa.Table, pa.Table], Iterator[pa.RecordBatch]]) -> DataFrame:
    """Compare ``left`` and ``right`` rows of one ``part`` in all pairs of blocks.

    Both have ``part``, ``blocks`` (how many the part has), ``id``, ``size`` and ``vector``.
    """
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    both = (left.withColumn("i", own).withColumn("j", every).withColumn("side", F.lit(0))
            .unionByName(right.withColumn("j", own).withColumn("i", every).withColumn("side", F.lit(1))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _by_key(batches, ["part", "i", "j"]):
            side = table["side"].to_numpy()
            if 0 < side.sum() < len(side):
                yield from compare(table.filter(pa.array(side == 0)), table.filter(pa.array(side == 1)))

    return (both.select("part", "i", "j", "side", "id", "size", "vector").repartition("part", "i", "j")
            .sortWithinPartitions("part", "i", "j").mapInArrow(run, schema))


def _count_links(threshold: float):
    def compare(left: pa.Table, right: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, others = left["id"].to_numpy(), right["id"].to_numpy()
        sizes = right["size"].to_numpy()
        cosine = _matrix(left["vector"].combine_chunks()) @ _matrix(right["vector"].combine_chunks()).T
        linked = (cosine >= threshold) & (ids[:, None] != others[None, :])
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(linked @ sizes)], ["id", "n"])
    return compare


def _tie_links(threshold: float):
    """Counts of links (``n``), and links that tie each component together, never all of them."""
    none = np.iinfo(np.int64).max

    def compare(left: pa.Table, right: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, others, sizes = left["id"].to_numpy(), right["id"].to_numpy(), right["size"].to_numpy()
        rows, columns = (_matrix(x["vector"].combine_chunks()) for x in (left, right))
        counts = np.zeros(len(ids), np.int64)
        for i in range(0, len(ids), TILE):
            for j in range(0, len(others), TILE):
                a, b = ids[i:i + TILE], others[j:j + TILE]
                linked = (rows[i:i + TILE] @ columns[j:j + TILE].T >= threshold) & (a[:, None] != b[None, :])
                some, met = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
                if not len(some):
                    continue
                linked, a, b = linked[np.ix_(some, met)], a[some], b[met]
                counts[i + some] += linked @ sizes[j + met]
                least, before = a, None
                while before is None or (least != before).any():
                    across = np.where(linked, least[:, None], none).min(axis=0)
                    before, least = least, np.where(linked, across[None, :], none).min(axis=1)
                yield _ties(np.concatenate([a, b]), np.concatenate([least, across]), 0)
        some = np.flatnonzero(counts)
        yield _ties(ids[some], ids[some], counts[some])
    return compare


def _ties(a: np.ndarray, b: np.ndarray, n: np.ndarray | int) -> pa.RecordBatch:
    n = np.broadcast_to(n, a.shape).astype(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(n)], ["a", "b", "n"])


def _compare_all(same: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """What ``_counted`` returns, from comparing every vector with every other of its length."""
    placed = same.withColumn("part", F.size("vector").cast("bigint"))
    count = F.count("*")
    blocks = F.greatest(F.lit(1), F.ceil(count / WIDE), F.least(F.lit(16), F.floor(count / TILE))).cast("bigint")
    every = placed.join(placed.groupBy("part").agg(blocks.alias("blocks")), "part")
    found = materialize(_in_blocks(every, every, "a bigint, b bigint, n bigint", _tie_links(threshold)))
    counts = found.where("n > 0").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    return counts, connected_components(found.select("a", "b"))


def _recall(counts: DataFrame, truth: DataFrame, k: int) -> float:
    """Mean share of its links that an audited vector with links has in ``counts``.

    Vectors with few links are judged apart from those with many, which a large
    group of near copies can outnumber; the lower mean counts.
    """
    seen = (truth.where("n > 0").withColumnRenamed("n", "true").join(counts, "id", "left")
            .withColumn("share", F.least(F.coalesce("n", F.lit(0)), "true") / F.col("true")))
    return min((r.share for r in seen.groupBy(F.col("true") > k).agg(F.avg("share").alias("share")).collect()),
               default=1.0)


def _descended(same: DataFrame, count: int, threshold: float, k: int) -> tuple[DataFrame, DataFrame]:
    """What ``_counted`` returns for ``count`` vectors of one length, found by NN-descent."""
    points = same.select("id", "vector")
    audited = same.orderBy(F.xxhash64("id"), "id").limit(AUDITED)
    blocks = F.lit(max(1, count // 5_000)).cast("bigint")
    truth = materialize(_in_blocks(*(x.withColumn("part", F.lit(0)).withColumn("blocks", blocks)
                                     for x in (audited, same)), "id bigint, n bigint",
                                   _count_links(threshold)).groupBy("id").agg(F.sum("n").alias("n")))
    grown, first = None, _trees_needed(count, threshold)
    for attempt in range(ATTEMPTS):
        trees = materialize(_grow_trees(points, count, first << attempt, attempt, k, threshold))
        grown = trees if grown is None else grown.union(trees)
        links = grown.where(F.col("cosine") >= threshold)
        graph, known = materialize(_nearest(grown, k)), 0
        while True:
            new = materialize(_neighbours_of_neighbours(points, graph, k))
            links = materialize(links.union(new.where(F.col("cosine") >= threshold)).select("a", "b").distinct()
                                .withColumn("cosine", F.lit(1.0)))
            graph, before, known = materialize(_nearest(graph.union(new), k)), known, links.count()
            if known <= 1.01 * before:
                break
        counts, component = _counted(same, graph, links, threshold, k)
        if _recall(counts, truth, k) >= RECALL:
            return counts, component
    return _compare_all(same, threshold)


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, k: int = NEIGHBOURS) -> DataFrame:
    """Groups of vectors linked by a cosine of ``threshold`` or more.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored. One row per input
    row: ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (smallest
    id reachable) and ``kept`` (is that id). Vectors that are NULL, empty, zero or hold
    NULL or non-finite numbers link with nothing; others link only with vectors of their own
    length. Rows without an id come back with NULLs and no links. Equal vectors are compared once, as one.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce(finite & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull(), F.lit(False))
    rows = materialize(rows.withColumn("sound", sound))
    same = materialize(rows.where("sound").groupBy("vector")
                       .agg(F.min("vec_id").alias("id"), F.count("*").alias("size")))
    length = F.size("vector")
    lengths = same.groupBy(length.alias("length")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "length")
    common = lengths.where(F.col("n") > WIDE).collect() or lengths.take(1)
    found = [_descended(same.where(length == x.length), x.n, threshold, k) for x in common]
    rare = same.where(~length.isin([x.length for x in common]))
    if not found or rare.take(1):
        found.append(_compare_all(rare, threshold))
    counts, component = (reduce(DataFrame.union, parts) for parts in zip(*found))

    named = (same.join(counts, "id", "left").join(component, F.col("id") == F.col("node"), "left")
             .select("vector", (F.coalesce("n", F.lit(0)) + F.col("size") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    alone = rows.where(~F.col("sound")).select("vec_id", F.lit(0).cast("bigint").alias("n_links"),
                                              F.col("vec_id").alias("component_id"))
    return (rows.where("sound").join(named, "vector").select("vec_id", "n_links", "component_id").union(alone)
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def _counted(same: DataFrame, graph: DataFrame, links: DataFrame, threshold: float, k: int
             ) -> tuple[DataFrame, DataFrame]:
    """Links of each distinct vector, in rows of the input, and the components."""
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    component = materialize(connected_components(both))
    full = (graph.groupBy("a").agg(F.min("cosine").alias("last"), F.count("*").alias("n"))
            .where((F.col("n") >= k) & (F.col("last") >= threshold)).select(F.col("a").alias("id")))
    placed = same.join(component, F.col("id") == F.col("node")).drop("node").withColumnRenamed("component", "part")
    sizes = component.groupBy(F.col("component").alias("part")).agg(F.ceil(F.count("*") / LEAF).alias("blocks"))
    placed = placed.join(sizes, "part")
    saturated = placed.join(full, "id")
    enlarged = (_in_blocks(saturated, placed.join(saturated.select("part").distinct(), "part"),
                           "id bigint, n bigint", _count_links(threshold))
                .groupBy("id").agg(F.sum("n").alias("n")))
    listed = (both.join(full, F.col("a") == F.col("id"), "left_anti")
              .join(same.select(F.col("id").alias("b"), "size"), "b")
              .groupBy(F.col("a").alias("id")).agg(F.sum("size").alias("n")))
    return materialize(enlarged.union(listed)), component
