"""Passages that were already said earlier in the corpus, removed byte for byte.

A byte goes if a string of ``LENGTH`` bytes around it also starts earlier. To find
such strings without an index of every byte, each one is represented by an
anchor: of the short grams inside it, the one with the smallest hash. Equal
strings have equal anchors, so only the surroundings of anchors that occur
more than once need to be brought together and compared. Those of a very common
anchor would be too many for one task: their strings are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewatch.llm.words import U64, mix, piece_hash, prefix_hash, text_chunks
from cyclewatch.session import materialize

LENGTH, GRAM = 100, 32
#: Places that a gram can take in a string, and bytes that all strings around a gram cover.
PLACES = LENGTH - GRAM + 1
AROUND = PLACES - 1 + LENGTH
#: Flags are kept in blocks. There are at least so many for each flagged value, which sets three in one block.
FLAGS_PER_VALUE, BLOCK_BITS = 8, 16
#: Anchors that occur more often are common.
COMMON = 4_000
ROWS_PER_STEP = 2_000


def _slide(x: np.ndarray, width: int, least_or_most: np.ufunc) -> np.ndarray:
    done = 1
    while done < width:
        step = min(done, width - done)
        x = least_or_most(x[:-step], x[step:])
        done += step
    return x


def _anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the grams that are the smallest of some string."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, U64)
    start = np.arange(len(data) - GRAM + 1)
    grams = piece_hash(prefix_hash(data), start, start + GRAM) | U64(1)
    least = _slide(grams, PLACES, np.minimum)
    ends = np.repeat(offsets[1:], np.diff(offsets))[:len(least)]
    least[np.arange(len(least)) + LENGTH > ends] = 0  # would run into the next text
    padded = np.zeros(len(least) + 2 * (PLACES - 1), U64)
    padded[PLACES - 1:PLACES - 1 + len(least)] = least
    at = np.flatnonzero(_slide(padded, PLACES, np.maximum) == grams)
    return at, grams[at]


def _places(values: np.ndarray, block_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each value, of ``2 ** block_bits``, and its three flags there."""
    mixed = mix(values.view(U64) ^ U64(LENGTH))
    return ((mixed >> U64(32)) >> U64(32 - block_bits)).astype(np.int64), np.stack(
        [(mix(mixed + U64(i)) & U64((1 << BLOCK_BITS) - 1)).astype(np.int64) for i in range(3)])


class _Flags:
    """Tells in every task which values may be in a column; all that are, and few others."""

    def __init__(self, df: DataFrame, column: str):
        count = df.count()
        self.any, self.bits = count > 0, max(0, (FLAGS_PER_VALUE * count >> BLOCK_BITS).bit_length())
        bits = self.bits

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                block, _ = _places(batch[column].to_numpy(), bits)
                yield pa.RecordBatch.from_arrays([pa.array(block), batch[column]], ["block", "value"])

        def flag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            blocks: dict[int, np.ndarray] = {}
            for batch in batches:
                block, at = _places(batch["value"].to_numpy(), bits)
                order = np.argsort(block)
                for some in np.split(order, np.flatnonzero(np.diff(block[order])) + 1) if len(order) else []:
                    flags = np.zeros(1 << BLOCK_BITS, dtype=bool)
                    flags[at[:, some]] = True
                    key = int(block[some[0]])
                    blocks[key] = blocks.get(key, 0) | np.packbits(flags)
            yield pa.RecordBatch.from_arrays([pa.array(list(blocks), pa.int64()), pa.array(
                [flags.tobytes() for flags in blocks.values()], pa.binary())], ["block", "flags"])

        found = (df.where(F.col(column).isNotNull()).select(column).mapInArrow(place, "block bigint, value bigint")
                 .repartition("block").mapInArrow(flag, "block bigint, flags binary").toArrow())
        table = np.zeros((1 << bits, 1 << BLOCK_BITS - 3), np.uint8)
        for block, flags in zip(found["block"].to_pylist(), found["flags"]):
            table[block] = np.frombuffer(flags.as_buffer(), np.uint8)
        self.table = df.sparkSession.sparkContext.broadcast(table)

    def has(self, values: np.ndarray) -> np.ndarray:
        block, at = _places(values, self.bits)
        return (self.table.value[block, at >> 3] >> (7 - (at & 7)) & 1).all(axis=0)


def _common_strings(docs: DataFrame, common: _Flags) -> DataFrame:
    """The parts said before around common anchors.

    The first place of each string is its minimum, which Spark takes in part before the
    shuffle. Every other place is a repeat, so the places of a document, one row, only have to
    meet the first places in it, never all places of a string.
    """
    def places(strings: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch["doc_id"].to_numpy()
                for first, data, offsets in text_chunks(batch["text"]):
                    at, hashes = _anchors(data, offsets)
                    hit = common.has(hashes)
                    at, hashes = at[hit], hashes[hit]
                    order = np.lexsort((at, hashes))
                    at, hashes = at[order], hashes[order]
                    row = np.searchsorted(offsets, at, side="right") - 1
                    low = np.maximum(at - (PLACES - 1), offsets[row])
                    high = np.minimum(at, offsets[row + 1] - LENGTH)
                    # a string that holds its anchor twice belongs to the first of them
                    again = 1 + np.flatnonzero(hashes[1:] == hashes[:-1])
                    low[again] = np.maximum(low[again], at[again - 1] + 1)
                    real = low <= high
                    at, hashes, row, low, high = (x[real] for x in (at, hashes, row, low, high))
                    doc, begin = ids[first + row], offsets[row]
                    if not strings:
                        order = np.argsort(row, kind="stable")
                        _, one, n = np.unique(row[order], return_index=True, return_counts=True)
                        lists = [pa.ListArray.from_arrays(np.r_[0, np.cumsum(n)].astype(np.int32), pa.array((x - begin)[order]))
                                 for x in (at, low, high)]
                        yield pa.RecordBatch.from_arrays([pa.array(doc[order][one]), *lists], ["doc_id", "place", "low", "high"])
                        continue
                    size = high - low + 1
                    of = np.repeat(np.arange(len(at)), size)
                    start = np.arange(len(of)) - np.repeat(np.cumsum(size) - size, size) + low[of]
                    string = mix(piece_hash(prefix_hash(data), start, start + LENGTH) ^ hashes[of])
                    order = np.lexsort((start, doc[of], string))
                    one = order[np.unique(string[order], return_index=True)[1]]
                    of, start = of[one], start[one]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in (string[one].view(np.int64), doc[of], start - begin[of],
                                               (at - begin)[of])], ["string", "doc_id", "start", "place"])
        return docs.mapInArrow(run, "string bigint, doc_id bigint, start bigint, place bigint" if strings
                               else "doc_id bigint, place array<bigint>, low array<bigint>, high array<bigint>")

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, doc_id in enumerate(batch["doc_id"].to_pylist()):
                place, low, high = (batch[c][i].values.to_numpy() for c in ("place", "low", "high"))
                size = high - low + 1
                start = np.arange(size.sum()) + np.repeat(low - np.cumsum(size) + size, size)
                if batch["firsts"][i].is_valid:
                    start = start[~np.isin(np.repeat(place, size) * LENGTH + np.repeat(place, size) - start,
                                           batch["firsts"][i].values.to_numpy())]
                start = np.unique(start)
                new = np.flatnonzero(np.diff(start, prepend=-2) > 1)
                last = np.r_[new[1:], len(start)][:len(new)] - 1
                yield pa.RecordBatch.from_arrays([pa.array([doc_id] * len(new), pa.int64()), pa.array(start[new]),
                                                  pa.array(start[last] + LENGTH)], ["doc_id", "start", "stop"])

    firsts = (places(True).groupBy("string").agg(F.min(F.struct("doc_id", "start", "place")).alias("first"))
              .groupBy("first.doc_id")
              .agg(F.collect_set(F.expr(f"first.place * {LENGTH} + first.place - first.start")).alias("firsts")))
    return places(False).join(firsts, "doc_id", "left").mapInArrow(repeats, "doc_id bigint, start bigint, stop bigint")


def _surroundings(docs: DataFrame, repeated: _Flags, common: _Flags) -> DataFrame:
    """The text around each repeated anchor that is not common."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for first, data, offsets in text_chunks(batch["text"]):
                at, hashes = _anchors(data, offsets)
                hit = repeated.has(hashes) & ~common.has(hashes)
                at, hashes = at[hit], hashes[hit]
                row = np.searchsorted(offsets, at, side="right") - 1
                for a in range(0, len(at), ROWS_PER_STEP):
                    p, r = at[a:a + ROWS_PER_STEP], row[a:a + ROWS_PER_STEP]
                    places = np.clip(p[:, None] + np.arange(1 - PLACES, LENGTH), 0, len(data) - 1)
                    around = pa.Array.from_buffers(pa.binary(), len(p), [
                        None, pa.py_buffer((np.arange(len(p) + 1, dtype=np.int32) * AROUND).tobytes()),
                        pa.py_buffer(data[places].tobytes())])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(hashes[a:a + ROWS_PER_STEP].view(np.int64)), pa.array(ids[first + r]),
                         pa.array(p - offsets[r]), pa.array(offsets[r + 1] - p), around],
                        ["anchor", "doc_id", "place", "left", "around"])

    return docs.mapInArrow(run, "anchor bigint, doc_id bigint, place bigint, left bigint, around binary")


def _said_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of surroundings ordered by anchor, document and place, the parts that occurred before."""
    back = np.arange(PLACES - 1, -1, -1)  # the string that starts earliest comes first
    anchor = None
    seen = np.zeros(0, U64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    for whole in batches:
        for a in range(0, whole.num_rows, ROWS_PER_STEP):
            batch = whole.slice(a, ROWS_PER_STEP)
            anchors, doc, place, left = (batch[c].to_numpy() for c in ("anchor", "doc_id", "place", "left"))
            n = len(doc)
            prefix = prefix_hash(np.frombuffer(b"".join(batch["around"].to_pylist()), np.uint8))
            first = np.arange(n)[:, None] * AROUND + (PLACES - 1 - back)
            strings = mix(piece_hash(prefix, first.ravel(), first.ravel() + LENGTH)
                          ^ np.repeat(anchors.view(U64), PLACES))
            start = place[:, None] - back
            real = ((start >= 0) & (LENGTH - back <= left[:, None])).ravel()
            at = np.flatnonzero(real)
            docs, starts = np.repeat(doc, PLACES), start.ravel()
            if anchors[0] != anchor:
                seen = tuple(x[:0] for x in seen)
            every = [np.concatenate([old, new[at]]) for old, new in zip(seen, (strings, docs, starts))]
            _, one, which = np.unique(every[0], return_index=True, return_inverse=True)
            source = one[which]
            again = (every[1] != every[1][source]) | (every[2] != every[2][source])
            repeated = np.zeros((n, PLACES + 2), dtype=np.int8)
            flat = np.zeros(n * PLACES, dtype=np.int8)
            flat[at] = again[len(seen[0]):]
            repeated[:, 1:-1] = flat.reshape(n, PLACES)
            edge = np.diff(repeated, axis=1)
            row, begin = np.nonzero(edge == 1)
            end = np.nonzero(edge == -1)[1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[row]), pa.array(start[row, begin]), pa.array(start[row, end - 1] + LENGTH)],
                ["doc_id", "start", "stop"])
            anchor = anchors[-1]
            of_last = np.concatenate([np.full(len(seen[0]), anchors[0]), np.repeat(anchors, PLACES)[at]])
            keep = one[of_last[one] == anchor]
            seen = tuple(x[keep] for x in every)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "spans"))):
            data, kept, at, removed, runs = (text or "").encode(), [], 0, 0, 0
            last = -1
            for span in sorted(spans or [], key=lambda s: s["start"]):
                runs += span["start"] > last
                if span["start"] > at:
                    kept.append(data[at:span["start"]])
                removed += max(0, span["stop"] - max(at, span["start"]))
                at = last = max(at, span["stop"])
            kept = b"".join([*kept, data[at:]])
            rows.append((doc_id, len(data), removed, runs, sha256(kept).hexdigest(), kept))
        if rows:
            kinds = (pa.int64(),) * 4 + (pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], [
                "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Every document without the bytes it repeats from earlier in the corpus.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Removed is each byte of a
    100-byte string that also starts earlier: in a smaller ``doc_id``, or before it in the same
    document. One row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of
    removed bytes), ``kept_sha256`` and ``kept`` (the remaining UTF-8 bytes; a cut can fall inside a
    character). NULL texts read as empty. Rows without an id keep all, and no row repeats them. Rows that
    repeat an id are the same document.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    known = docs.where("doc_id IS NOT NULL")

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_chunks(batch["text"]):
                yield pa.RecordBatch.from_arrays([pa.array(_anchors(data, offsets)[1].view(np.int64))],
                                                 ["anchor"])

    repeated = materialize(known.select("text").mapInArrow(hashes, "anchor bigint").groupBy("anchor").count()
                           .where("count > 1").select("anchor", (F.col("count") > COMMON).alias("common")))
    wanted, common = _Flags(repeated, "anchor"), _Flags(repeated.where("common"), "anchor")
    spans = (_surroundings(known, wanted, common).repartition("anchor")
             .sortWithinPartitions("anchor", "doc_id", "place")
             .mapInArrow(_said_before, "doc_id bigint, start bigint, stop bigint"))
    if common.any:
        spans = spans.union(_common_strings(known, common))
    spans = materialize(spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("spans")))
    changed = _Flags(spans, "doc_id")

    def pick(inside: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch["doc_id"]
                hit = changed.has(ids.fill_null(0).to_numpy()) & ids.is_valid().to_numpy(False)
                yield batch.filter(pa.array(hit == inside))
        return docs.mapInArrow(run, docs.schema)

    text = F.coalesce("text", F.lit(""))
    whole = pick(False).select("doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"),
                               F.lit(0).cast("bigint").alias("n_removed"), F.lit(0).cast("bigint").alias("n_spans"),
                               F.sha2(text, 256).alias("kept_sha256"), text.cast("binary").alias("kept"))
    return whole.union(pick(True).join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        _cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"))
