"""Documents packed into training sequences of a fixed number of tokens.

Best-two-fit: a sequence takes the longest document that still fits until none
does; then its shortest document gives way to two others that together fill
the gap it leaves more tightly. Spark deals the pieces out in
large random groups, each packed by one task from token counts alone.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cyclewatch.llm.token_bytes import SPLIT_PATTERN, PartCache
from cyclewatch.session import materialize

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0
#: Pieces that one task packs together; more would hardly fill sequences better.
PIECES_PER_TASK = 50_000
ROWS_PER_BATCH = 100
_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


class TextTokens:
    """Token ids of texts as bytes, special-token strings read as ordinary text."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                          special_tokens={})
        self.widths = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.widths[list(ranks.values())] = [len(token) for token in ranks]
        self.encode = PartCache(self.encode_texts, self.encode_parts).encode

    def encode_texts(self, texts: list[str]) -> list[bytes]:
        return [np.array(self.encoding.encode_ordinary(text), np.uint32).tobytes()
                for text in texts]

    def encode_parts(self, parts: list[str]) -> list[bytes]:
        """Encode parts that start with a space in one call; no token crosses their borders."""
        ids = np.array(self.encoding.encode_ordinary("".join(parts)), np.uint32)
        ends = np.cumsum([len(part.encode()) for part in parts])
        at = 4 * np.searchsorted(np.cumsum(self.widths[ids]), ends, side="right")
        joined = ids.tobytes()
        return [joined[a:b] for a, b in zip([0, *at.tolist()], at.tolist())]


_tokens: dict[int, TextTokens] = {}


def token_pieces(docs: DataFrame, ranks: dict[bytes, int], size: int = SEQUENCE_TOKENS,
                 with_ids: bool = False) -> DataFrame:
    """Every document's tokens, a separator at the end, cut only if over ``size``.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (tokens before it),
    ``length`` and ``ids_crc32``, and ``ids`` on request. Of a document that is cut,
    the first piece may be shorter than ``size``. NULL texts read as empty.
    """
    sent = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = zlib.crc32(repr(len(sent.value)).encode() + b"".join(sent.value))
        if key not in _tokens:
            _tokens[key] = TextTokens(sent.value)
        tokens, end = _tokens[key], SEPARATOR_ID.to_bytes(4, "little")
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_PER_BATCH):
                part = batch.slice(first, ROWS_PER_BATCH)
                rows, ids_out = [], []
                for doc_id, ids in zip(part["doc_id"].to_pylist(),
                                       tokens.encode(part["text"].fill_null("").to_pylist())):
                    ids += end
                    n = len(ids) // 4
                    cuts = [0, *range(n % size or size, n + 1, size)] if n > size else [0, n]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[4 * a:4 * b])))
                        if with_ids:
                            ids_out.append(np.frombuffer(ids[4 * a:4 * b], np.int32))
                columns = [pa.array(column, kind) for column, kind in zip(
                    zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    columns.append(pa.array(ids_out, pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
            .mapInArrow(run, _PIECES + ", ids array<int>" * with_ids))


def best_two_fit(lengths: list[int], size: int) -> Iterator[list[int]]:
    """Sequences of lengths that use up ``lengths``, each of ``size`` at most."""
    left = np.bincount(lengths, minlength=size + 1).tolist()
    free = sum(1 << n for n, count in enumerate(left) if count and n)  # bit n: length n is left

    def longest(most: int) -> int:
        return (free & ((2 << most) - 1)).bit_length() - 1 if most > 0 else -1

    def take(n: int) -> int:
        nonlocal free
        left[n] -= 1
        if not left[n]:
            free ^= 1 << n
        return n

    while free:
        gap, chosen = size, []
        while (n := longest(gap)) > 0:
            chosen.append(take(n))
            gap -= n
        if gap:
            room = gap + chosen[-1]
            best, pair = chosen[-1], None
            a = longest(room - 1)
            while a > 0 and 2 * a > best and best < room:
                b = longest(min(a, room - a))
                if b == a and left[a] < 2:
                    b = longest(a - 1)
                if b > 0 and a + b > best:
                    best, pair = a + b, (a, b)
                a = longest(a - 1)
            if pair:
                n = chosen.pop()
                left[n] += 1
                free |= 1 << n
                chosen += map(take, pair)
        yield chosen


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS,
         pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """``pieces`` with the sequence each goes to and its place there.

    ``sequence_id`` is unique but not consecutive; ``offset`` counts tokens from 0
    without gaps. Repeated rows are packed as often as they come.
    """
    pieces = materialize(pieces)
    tasks = max(1, math.ceil(pieces.count() / pieces_per_task))
    schema = StructType([*pieces.schema]).add("sequence_id", "long").add("offset", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        rows = pa.Table.from_batches(batches).sort_by([("length", "ascending"), ("doc_id", "ascending"),
                                                       ("piece", "ascending")])
        lengths = rows["length"].to_numpy()
        place = np.searchsorted(lengths, np.arange(size + 2))  # of the next row of each length
        order, sequence, offset = [], [], []
        for number, chosen in enumerate(best_two_fit(lengths.tolist(), size)):
            at = 0
            for n in chosen:
                order.append(place[n])
                place[n] += 1
                sequence.append(number)
                offset.append(at)
                at += n
        ids = np.array(sequence, np.int64) + (TaskContext.get().partitionId() << 40)
        rows = (rows.take(pa.array(order)).append_column("sequence_id", pa.array(ids))
                .append_column("offset", pa.array(offset, pa.int64())))
        yield from rows.to_batches(max_chunksize=10_000)

    return (pieces.repartition(tasks, F.xxhash64("doc_id", "piece")).mapInArrow(run, schema))


def sequences(docs: DataFrame, packed: DataFrame, ranks: dict[bytes, int],
              size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and ``ids`` (at most ``size`` of them).

    ``packed`` comes from :func:`pack` over the same documents, whose ids must be unique.
    """
    ids = token_pieces(docs, ranks, size, with_ids=True).select("doc_id", "piece", "ids")
    return (packed.select("doc_id", "piece", "sequence_id", "offset").join(ids, ["doc_id", "piece"])
            .groupBy("sequence_id")
            .agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))),
                                       lambda x: x["ids"])).alias("ids")))
