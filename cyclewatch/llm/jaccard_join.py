"""Near-duplicate documents by the Jaccard similarity of their word shingles.

A grouped prefix join. All shingles are put in one order, rare ones first. Two
sets as similar as asked for share a shingle among the first of each, the
prefix. Documents whose prefix and size are the same form one group, which is
looked up once. Groups that share a prefix shingle and fit in size are
candidates; only then are members compared.

Members of one family are similar to many others, and a row for each such pair
would grow with the square of its size. So links are found in two steps: first
between a few random candidates of each document, which joins most families.
Then the candidates that this left in different components are brought together
with their whole sets, a row for each document, and compared where they are.
No pair that could join two components is passed over. Bitmaps rule out most other
pairs before whole sets are compared; they never rule out a link.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclewatch.llm.cells import flagged_cells, summed_cells
from cyclewatch.llm.components import connected_components
from cyclewatch.llm.words import U64, mix, shingle_hashes, text_chunks, word_hashes
from cyclewatch.session import materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
CELL_BITS = 20
#: Bits of the bitmap in which each shingle of a set flips one.
BITMAP_BITS = 512
#: A set's large bitmap has at least so many bits for each of its shingles.
BITS_PER_SHINGLE = 2
#: Random orders of the lists, and pairs per document that the first step compares.
ORDERS, FIRST_PAIRS = 16, 2
#: Larger groups of candidates, in shingles, are cut into parts, and two parts compared at a time.
PART_SHINGLES = 1_000_000
_GROUPED = ["head", "part", "other", "doc_id", "size", "component"]
_DOCS = "doc_id bigint, n_shingles bigint, group_id bigint, set_id bigint, bitmap binary, large binary"


def _shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return shingle_hashes(*word_hashes(data, offsets), SHINGLE_WORDS)


def _distinct(shingles: np.ndarray, offsets: np.ndarray, rank: np.ndarray | None = None
              ) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingles, in order of ``rank`` and hash, and the rows' offsets."""
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.argsort(shingles)
    order = order[np.argsort(row[order], kind="stable")]
    shingles, row = shingles[order], row[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (row[1:] != row[:-1])
    shingles, row = shingles[new], row[new]
    if rank is not None:
        first = rank[(shingles >> U64(64 - CELL_BITS)).astype(np.int64)]
        order = np.argsort(row << 40 | first, kind="stable")
        shingles = shingles[order]
    return shingles, np.searchsorted(row, np.arange(len(offsets)))


def _sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    running = np.concatenate([[U64(0)], np.cumsum(values, dtype=U64)])
    return running[ends] - running[starts]


def _grouped(data: np.ndarray, offsets: np.ndarray, rank: np.ndarray):
    """Shingles, row offsets, sizes, prefix lengths, group ids and set ids of a chunk."""
    shingles, at = _distinct(*_shingles(data, offsets), rank)
    sizes = np.diff(at)
    prefix = np.where(sizes > 0, sizes - -(-sizes * SIMILARITY_PERCENT // 100) + 1, 0)
    spread = mix(shingles + U64(1))
    groups = mix(_sums(spread, at[:-1], at[:-1] + prefix) + sizes.astype(U64))
    sets = mix(_sums(mix(spread), at[:-1], at[1:]) + sizes.astype(U64))
    return shingles, at, sizes, prefix, groups.view(np.int64), sets.view(np.int64)


def _bitmaps(shingles: np.ndarray, at: np.ndarray, bits: np.ndarray) -> pa.Array:
    """For each row, a bitmap of so many ``bits`` in which each shingle flips one."""
    sizes, ends = np.diff(at), np.cumsum(bits)
    bit = np.repeat(ends - bits, sizes) + (
        mix(shingles + U64(2)) % np.repeat(bits, sizes).astype(U64)).astype(np.int64)
    flips = np.bincount(bit, minlength=ends[-1]) & 1
    return pa.Array.from_buffers(pa.binary(), len(bits), [
        None, pa.py_buffer((np.r_[0, ends] // 8).astype(np.int32).tobytes()),
        pa.py_buffer(np.packbits(flips.astype(bool)).tobytes())])


def _large(sizes: np.ndarray) -> np.ndarray:
    """Bits of the large bitmap of sets of these sizes: powers of two, so that one can be folded to another's length."""
    return BITMAP_BITS << np.ceil(np.log2(np.maximum(sizes * BITS_PER_SHINGLE / BITMAP_BITS, 1))).astype(np.int64)


def _differing(a: bytes, b: bytes) -> int:
    """Bits in which two bitmaps differ, the longer one folded to the length of the other."""
    words = min(len(a), len(b)) // 8
    a, b = (np.bitwise_xor.reduce(np.frombuffer(x, np.uint64).reshape(-1, words)) for x in (a, b))
    return int(np.bitwise_count(a ^ b).sum())


def _may_link(size_a, size_b, differing: np.ndarray) -> np.ndarray:
    """False where the sets surely differ too much.

    Two sets differ in at least as many shingles as their bitmaps do in bits, ``differing``.
    """
    both = size_a + size_b
    least_shared = -(-both * SIMILARITY_PERCENT // (100 + SIMILARITY_PERCENT))
    return differing <= both - 2 * least_shared


def _bits(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, BITMAP_BITS // 64)


def _document_rows(docs: DataFrame, rank) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(batch["text"]):
                shingles, at, sizes, _, groups, sets = _grouped(data, offsets, rank.value)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(sizes)), pa.array(sizes.astype(np.int64)),
                     pa.array(groups), pa.array(sets),
                     _bitmaps(shingles, at, np.full(len(sizes), BITMAP_BITS)), _bitmaps(shingles, at, _large(sizes))],
                    ["doc_id", "n_shingles", "group_id", "set_id", "bitmap", "large"])

    return docs.mapInArrow(run, _DOCS)


def _postings(docs: DataFrame, rank) -> DataFrame:
    """Prefix shingles of each group, once per task however many documents it has there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, dtype=np.int64)
        for batch in batches:
            fresh = []
            for _, data, offsets in text_chunks(batch["text"]):
                shingles, at, sizes, prefix, groups, _ = _grouped(data, offsets, rank.value)
                _, rows = np.unique(groups, return_index=True)
                rows = rows[(prefix[rows] > 0) & ~np.isin(groups[rows], seen)
                            & ~np.isin(groups[rows], np.array(fresh, np.int64))]
                fresh += groups[rows].tolist()
                n = prefix[rows]
                place = np.arange(n.sum()) + np.repeat(at[:-1][rows] - np.cumsum(n) + n, n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shingles[place].view(np.int64)),
                     pa.array(np.repeat(sizes[rows], n).astype(np.int32)),
                     pa.array(np.repeat(groups[rows], n))], ["shingle", "size", "group_id"])
            seen = np.union1d(seen, np.array(fresh, np.int64))

    return docs.select("text").mapInArrow(run, "shingle bigint, size int, group_id bigint")


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows ordered by shingle and then at random, those whose shingle has several groups.

    ``list_id`` stands for the groups in the list, not for the shingle: near copies share many
    shingles, which would all lead to the same pairs. ``previous`` is the group before in the list,
    if their sizes allow the similarity.
    """
    held = None
    for batch in chain(batches, [None]):
        last = batch is None
        if last and held is None:
            return
        if not last:
            rows = np.stack([batch[c].to_numpy().astype(np.int64) for c in ("shingle", "size", "group_id")])
            held = rows if held is None else np.concatenate([held, rows], axis=1)
        shingle = held[0]
        cut = held.shape[1] if last else int(np.argmax(shingle == shingle[-1]))
        done, held = held[:, :cut], held[:, cut:]
        if not cut:
            continue
        same = np.r_[False, (done[0, 1:] == done[0, :-1])]
        done = done[:, ~(same & np.r_[False, done[2, 1:] == done[2, :-1]])]
        same = np.r_[False, done[0, 1:] == done[0, :-1]]
        several = same | np.r_[same[1:], False]
        least, most = np.minimum(done[1, 1:], done[1, :-1]), np.maximum(done[1, 1:], done[1, :-1])
        fits = same & np.r_[False, least * 100 >= SIMILARITY_PERCENT * most]
        previous = np.r_[0, done[2, :-1]]
        starts = np.flatnonzero(~same)
        lists = np.bitwise_xor.reduceat(mix(done[2].astype(U64)), starts).view(np.int64)
        lists = np.repeat(lists, np.diff(np.r_[starts, len(same)]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(lists[several]), pa.array(done[2][several]),
             pa.array(previous[several], mask=~fits[several])], ["list_id", "group_id", "previous"])


def _joining(size: np.ndarray, component: np.ndarray, shingles: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links between documents ordered by size, no more than it takes to join their components."""
    at = np.r_[0, np.cumsum(size)]
    bits = int(_large(np.median(size)))
    maps = np.frombuffer(_bitmaps(shingles, at, np.full(len(size), bits)).buffers()[2], np.uint64).reshape(len(size), -1)
    known, shingles = np.unique(shingles, return_inverse=True)
    own = np.zeros(len(known), dtype=bool)
    ends = np.searchsorted(size * SIMILARITY_PERCENT, size * 100, side="right")
    whole = component.copy()
    for i, end in enumerate(ends):
        others = i + 1 + np.flatnonzero(whole[i + 1:end] != whole[i])
        differing = np.bitwise_count(maps[others] ^ maps[i]).sum(axis=1, dtype=np.int64)
        others = others[_may_link(size[i], size[others], differing)]
        if not len(others):
            continue
        own[shingles[at[i]:at[i + 1]]] = True
        for j in others:
            if whole[j] != whole[i]:
                both = np.count_nonzero(own[shingles[at[j]:at[j + 1]]])
                if 100 * both >= SIMILARITY_PERCENT * (size[i] + size[j] - both):
                    whole[whole == whole[j]] = whole[i]
                    yield component[i], component[j]
        own[shingles[at[i]:at[i + 1]]] = False


def _groups(batches: Iterator[pa.RecordBatch], column: str, words: Callable[[np.ndarray], np.ndarray]
            ) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
    """Of rows ordered by group, those of each whole group, with the 64-bit ``words`` of a column, one after another."""
    held = None
    for batch in chain(batches, [None]):
        if batch is not None:
            data = (b"".join(batch[column].to_pylist()) if pa.types.is_binary(batch[column].type)
                    else batch[column].flatten().to_numpy())
            rows = (np.stack([batch[c].to_numpy().astype(np.int64) for c in _GROUPED]), np.frombuffer(data, U64))
            held = rows if held is None else tuple(np.concatenate(x, axis=-1) for x in zip(held, rows))
        if held is None or not held[0].shape[1]:
            continue
        rows, data = held
        cuts = np.flatnonzero((rows[:3, 1:] != rows[:3, :-1]).any(axis=0)) + 1
        if batch is None:
            cuts = np.r_[cuts, rows.shape[1]]
        at = np.r_[0, np.cumsum(words(rows[4]))][cuts]
        *done, rows = np.split(rows, cuts, axis=1)
        *parts, data = np.split(data, at)
        held = rows, data
        yield list(zip(done, parts))


def _with_partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of groups ordered by size, the documents that may link with one of another component, by the large bitmaps."""
    for groups in _groups(batches, "large", lambda size: _large(size) // 64):
        kept = [np.zeros((len(_GROUPED), 0), np.int64)]
        for rows, data in groups:
            size, component = rows[4:]
            length = _large(size) // 64
            at, wanted = np.r_[0, np.cumsum(length)], np.zeros(len(size), dtype=bool)
            ends = np.searchsorted(size * SIMILARITY_PERCENT, size * 100, side="right")
            for words in np.unique(length):
                first, last = np.searchsorted(length, [words, words + 1])
                end = ends[last - 1]  # partners have bitmaps as long or twice as long
                maps = np.concatenate([data[at[first]:at[last]].reshape(-1, words), np.bitwise_xor.reduce(
                    data[at[last]:at[end]].reshape(-1, 2, words), axis=1)])
                for i in range(first, last):
                    others = i + 1 + np.flatnonzero(component[i + 1:ends[i]] != component[i])
                    if len(others):
                        differing = np.bitwise_count(maps[others - first] ^ maps[i - first]).sum(axis=1, dtype=np.int64)
                        others = others[_may_link(size[i], size[others], differing)]
                        wanted[others] = True
                        wanted[i] |= len(others) > 0
            kept.append(rows[:, wanted])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.concatenate(kept, axis=1)], _GROUPED)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of whole sets in groups ordered by size, the pairs of components that a link joins."""
    for groups in _groups(batches, "shingles", lambda size: size):
        found = [pair for rows, shingles in groups for pair in _joining(*rows[4:], shingles)]
        yield pa.RecordBatch.from_arrays([pa.array([pair[k] for pair in found], pa.int64()) for k in (0, 1)], ["a", "b"])


def _promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        near = _may_link(batch["size_a"].to_numpy(), batch["size_b"].to_numpy(),
                         np.bitwise_count(_bits(batch["bitmap_a"]) ^ _bits(batch["bitmap_b"])).sum(axis=1))
        yield batch.select(["a", "b"]).filter(pa.array(near))


def _close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """As :func:`_promising`, by the large bitmaps."""
    for batch in batches:
        differing = np.array([_differing(a, b) for a, b in zip(
            batch["large_a"].to_pylist(), batch["large_b"].to_pylist())], np.int64)
        near = _may_link(batch["size_a"].to_numpy(), batch["size_b"].to_numpy(), differing)
        yield batch.select(["a", "b"]).filter(pa.array(near))


def _in_pairs(pairs: DataFrame) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """Leaves of a batch the documents that come up in ``pairs``, and few others however many pairs there are."""
    bits = max(16, (32 * pairs.count()).bit_length())

    def cells(ids: np.ndarray) -> np.ndarray:
        return (mix(ids.astype(U64)) >> U64(64 - bits)).astype(np.int64)

    wanted = pairs.sparkSession.sparkContext.broadcast(
        flagged_cells(pairs, 1 << bits, lambda batch: (cells(batch[c].to_numpy()) for c in "ab")))

    def chosen(batch: pa.RecordBatch) -> pa.RecordBatch:
        at = cells(batch["doc_id"].to_numpy())
        return batch.filter(pa.array((wanted.value[at >> 3] >> (7 - (at & 7)) & 1).astype(bool)))

    return chosen


def _whole_sets(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """``doc_id`` and ``shingles`` of the documents in ``pairs``, and of few others."""
    compared = _in_pairs(pairs)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(compared, batches):
            for first, data, offsets in text_chunks(batch["text"]):
                shingles, at = _distinct(*_shingles(data, offsets))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(at) - 1),
                     pa.ListArray.from_arrays(at.astype(np.int32), pa.array(shingles.view(np.int64)))],
                    ["doc_id", "shingles"])

    return (docs.where("doc_id IS NOT NULL").mapInArrow(sets, "doc_id bigint, shingles array<bigint>")
            .dropDuplicates(["doc_id"]))


def _maps_of(maps: DataFrame, pairs: DataFrame) -> DataFrame:
    """The rows of ``maps`` for the documents in ``pairs``, and for few others."""
    paired = _in_pairs(pairs)
    return maps.mapInArrow(lambda batches: map(paired, batches), maps.schema).dropDuplicates(["doc_id"])


def _similar(docs: DataFrame, maps: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs of documents whose whole shingle sets are similar enough.

    ``maps`` has ``doc_id``, ``size`` and the ``large`` bitmap of every document.
    """
    pairs = materialize(pairs)
    maps = _maps_of(maps, pairs)
    pairs = materialize(pairs.join(maps.toDF("a", "size_a", "large_a"), "a").join(maps.toDF("b", "size_b", "large_b"), "b")
                        .mapInArrow(_close, "a bigint, b bigint"))
    found = _whole_sets(docs, pairs)
    both = F.size(F.array_intersect("left", "right"))
    return materialize(
        pairs.join(found.toDF("a", "left"), "a").join(found.toDF("b", "right"), "b")
        .where(100 * both >= SIMILARITY_PERCENT * (F.size("left") + F.size("right") - both))
        .select("a", "b"))


def _few(pairs: DataFrame) -> DataFrame:
    """At most ``FIRST_PAIRS`` random pairs chosen by each document."""
    few = Window.partitionBy("doc").orderBy(F.xxhash64("a", "b"))
    return (pairs.withColumn("doc", F.explode(F.array("a", "b")))
            .withColumn("place", F.row_number().over(few)).where(F.col("place") <= FIRST_PAIRS)
            .select("a", "b").distinct())


def _together(lists: DataFrame) -> DataFrame:
    """The documents of lists that hold several components, in groups by the smallest document of their list.

    Similar documents meet in many lists, most of which have the same smallest document, so
    few documents are in more than a few groups. Two documents of one list share a group, and in a
    group cut into parts, every two parts meet.
    """
    mixed = (lists.groupBy("list_id").agg(F.min("component").alias("least"), F.max("component").alias("most"),
                                          F.min("doc_id").alias("head"))
             .where("least < most").select("list_id", "head"))
    members = materialize(lists.join(mixed, "list_id").select("head", "doc_id", "size", "component").distinct())
    parts = members.groupBy("head").agg(F.ceil(F.sum("size") / PART_SHINGLES).alias("parts"))
    return (members.join(parts, "head")
            .withColumn("x", F.pmod(F.xxhash64("doc_id"), "parts"))
            .withColumn("y", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
            .select("head", F.least("x", "y").alias("part"), F.greatest("x", "y").alias("other"),
                    "doc_id", "size", "component"))


def _by_group(groups: DataFrame, found: DataFrame) -> DataFrame:
    """``groups`` with what was ``found`` for each document, each group whole in one partition and ordered by size."""
    # Partitioned by a hash of its own: Spark could take the partitions of a join for these,
    # and then give them up if the join turns into a broadcast.
    return (groups.join(found, "doc_id").repartition(F.xxhash64("head", "part", "other"))
            .sortWithinPartitions("head", "part", "other", "size").select(*_GROUPED, *found.drop("doc_id").columns))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents linked by similar text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Two documents link if
    their sets of distinct five-word shingles (``A-Z`` as ``a-z``; with fewer words, all of
    them as one shingle) have a Jaccard similarity of 0.75 or more. One row per input row:
    ``doc_id``, ``n_shingles`` (0 for a NULL, empty or blank text, which links with nothing) and
    ``component_id``, the smallest id reachable by links. Rows without an id
    link with nothing and have no ``component_id``. Ids that come twice should have one text.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    counts = summed_cells(docs.select("text"), 1 << CELL_BITS, lambda batch: (
        (_shingles(data, offsets)[0] >> U64(64 - CELL_BITS)).astype(np.int64)
        for _, data, offsets in text_chunks(batch["text"])))
    rank = docs.sparkSession.sparkContext.broadcast(counts)

    rows = materialize(_document_rows(docs, rank))
    sets = materialize(rows.where("n_shingles > 0 AND doc_id IS NOT NULL")
                       .groupBy("group_id", "set_id", F.col("n_shingles").alias("size"))
                       .agg(F.min("doc_id").alias("doc_id"), F.first("bitmap").alias("bitmap")))
    large = rows.where("doc_id IS NOT NULL").select("doc_id", F.col("n_shingles").alias("size"), "large")
    rows = rows.drop("bitmap", "large")
    shared = materialize(_postings(docs.where("doc_id IS NOT NULL"), rank).repartition("shingle")
                         .sortWithinPartitions("shingle", F.xxhash64("group_id", F.col("shingle") % ORDERS), "group_id")
                         .mapInArrow(_shared, "list_id bigint, group_id bigint, previous bigint").distinct())

    heads = sets.groupBy("group_id").agg(F.min("doc_id").alias("head"))
    inner = sets.join(heads, "group_id").where("doc_id > head").select(
        F.col("head").alias("a"), F.col("doc_id").alias("b"))
    across = (shared.where("previous IS NOT NULL").select("group_id", "previous").distinct()
              .join(heads, "group_id").withColumnRenamed("head", "x").drop("group_id")
              .join(heads.toDF("previous", "y"), "previous"))
    near = inner.union(across.select(F.least("x", "y"), F.greatest("x", "y"))).distinct()
    maps = sets.select("doc_id", "size", "bitmap")
    near = (near.join(maps.toDF("a", "size_a", "bitmap_a"), "a").join(maps.toDF("b", "size_b", "bitmap_b"), "b")
            .mapInArrow(_promising, "a bigint, b bigint"))
    component = connected_components(_similar(docs, large, _few(near)))

    placed = materialize(
        sets.join(component, F.col("doc_id") == F.col("node"), "left")
        .select("group_id", "doc_id", "size", F.coalesce("component", "doc_id").alias("component")))
    groups = _together(shared.select("list_id", "group_id").distinct().join(placed, "group_id").drop("group_id")
                       .unionByName(placed.withColumnRenamed("group_id", "list_id")))
    ids = [F.col("doc_id").alias("a"), F.col("doc_id").alias("b")]
    groups = materialize(_by_group(groups, _maps_of(large, groups.select(*ids)).drop("size"))
                         .mapInArrow(_with_partners, groups.select(*_GROUPED).schema))
    links = _by_group(groups, _whole_sets(docs, groups.select(*ids))).mapInArrow(_joined, "a bigint, b bigint")
    # What is left to join are components, not documents.
    whole = connected_components(links).toDF("component", "whole")
    at = placed.join(whole, "component", "left").select("doc_id", F.coalesce("whole", "component").alias("component"))
    names = sets.select("set_id", "size", "doc_id").join(at, "doc_id").drop("doc_id")
    return (rows.join(names, (rows.set_id == names.set_id) & (rows.n_shingles == names.size)
                      & rows.doc_id.isNotNull(), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
