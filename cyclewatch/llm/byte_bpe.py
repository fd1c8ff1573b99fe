"""Byte-level BPE encoding and decoding by two lookups.

A minimal perfect hash over the vocabulary resolves pieces of text that are
tokens as they stand: one slot per token, one comparison per piece. Other pieces
start as linked single bytes, and a heap hands out the pair to merge next.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewatch.llm.token_bytes import SPLIT_PATTERN, PartCache, forget_oldest
from cyclewatch.llm.words import U64, mix, piece_hash, prefix_hash

CACHED_PIECES = 400_000
ROWS_PER_BATCH = 500


def _hashes(keys: list[bytes]) -> np.ndarray:
    ends = np.cumsum([len(k) for k in keys])
    prefix = prefix_hash(np.frombuffer(b"".join(keys), np.uint8))
    return piece_hash(prefix, np.concatenate([[0], ends[:-1]]).astype(np.int64), ends)


class PerfectHash:
    """A slot of its own for each of n keys, in a table of exactly n slots.

    Keys share small buckets. The largest buckets choose first, each taking the first seed
    that sends its keys to free slots; a key alone in its bucket takes a free slot outright.
    """

    def __init__(self, keys: list[bytes]):
        n = self.size = len(keys)
        hashes = _hashes(keys)
        bucket = (hashes % U64(max(1, n // 2))).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)
        self.seeds = np.zeros(max(1, n // 2), dtype=np.int64)
        free = np.ones(n, dtype=bool)
        slots = np.zeros(n, dtype=np.int64)
        groups.sort(key=len, reverse=True)
        alone = next((i for i, g in enumerate(groups) if len(g) == 1), len(groups))
        for group in groups[:alone]:
            seed = 0
            while True:
                seeds = np.arange(seed, seed + 64, dtype=np.int64)
                tried = np.sort(self._slot(hashes[group][None, :], seeds[:, None]), axis=1)
                good = free[tried].all(axis=1) & (np.diff(tried, axis=1) > 0).all(axis=1)
                if good.any():
                    break
                seed += 64
            seed += int(good.argmax())
            self.seeds[bucket[group[0]]] = seed
            slots[group] = self._slot(hashes[group], np.int64(seed))
            free[slots[group]] = False
        for group, slot in zip(groups[alone:], np.flatnonzero(free)):
            self.seeds[bucket[group[0]]] = -1 - slot
            slots[group] = slot
        self.key_at = np.empty(n, dtype=np.int64)
        self.key_at[slots] = np.arange(n)

    def _slot(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        spread = mix(hashes + mix(np.atleast_1d(seeds).astype(U64) + U64(1)))
        return (spread % U64(self.size)).astype(np.int64)

    def candidates(self, keys: list[bytes]) -> np.ndarray:
        """For each key, the number of the only stored key that can equal it."""
        hashes = _hashes(keys)
        seeds = self.seeds[(hashes % U64(len(self.seeds))).astype(np.int64)]
        return self.key_at[np.where(seeds < 0, -1 - seeds, self._slot(hashes, np.maximum(seeds, 0)))]


class ByteBpe:
    """Encodes text by a rank table; every single byte must have a rank."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = list(ranks)
        self.index = PerfectHash(self.tokens)
        self.pattern = pattern

    def __getstate__(self):
        return self.ranks, self.tokens, self.index, self.pattern

    def __setstate__(self, state):
        self.ranks, self.tokens, self.index, self.pattern = state
        # Unicode white space, as the pattern means it, leaves out the ASCII separators.
        spaces = self.pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")
        self.split = regex.compile(spaces).findall
        self.codes = {token: rank.to_bytes(4, "little") for token, rank in self.ranks.items()}
        self.ids: dict[str, bytes] = {}
        self.parts = PartCache(self.encode_whole)

    def merge(self, piece: bytes) -> list[bytes]:
        """Tokens of one piece: merge the adjacent pair of lowest rank, leftmost first."""
        rank_of, n = self.ranks.get, len(piece)
        bits = n.bit_length()  # a heap entry holds a rank, a start and an end in one number
        low = (1 << bits) - 1
        before, end = list(range(-1, n)), list(range(1, n + 1))  # end 0: merged away
        heap = [(rank << bits | i) << bits | i + 2 for i in range(n - 1)
                if (rank := rank_of(piece[i:i + 2])) is not None]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            stop, left = entry & low, entry >> bits & low
            right = end[left]
            if not right or right == n or end[right] != stop:
                continue  # one of the two has changed since
            end[left], end[right] = stop, 0
            if stop < n:
                before[stop] = left
                if (rank := rank_of(piece[left:end[stop]])) is not None:
                    heappush(heap, (rank << bits | left) << bits | end[stop])
            if left and (rank := rank_of(piece[before[left]:stop])) is not None:
                heappush(heap, (rank << bits | before[left]) << bits | stop)
        return [piece[i:stop] for i, stop in enumerate(end) if stop]

    def learn(self, pieces: list[str]) -> None:
        """Store the ids of new pieces: whole tokens by their slot, merges for the rest."""
        keys = [p.encode() for p in pieces]
        codes, tokens = self.codes, self.tokens
        for piece, key, at in zip(pieces, keys, self.index.candidates(keys).tolist()):
            self.ids[piece] = (codes[key] if tokens[at] == key
                               else b"".join([codes[token] for token in self.merge(key)]))

    def encode_whole(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, split by the pattern from its start."""
        forget_oldest(self.ids, CACHED_PIECES)
        split = [self.split(text) for text in texts]
        if new := list({piece for pieces in split for piece in pieces}.difference(self.ids)):
            self.learn(new)
        return [b"".join(map(self.ids.__getitem__, pieces)) for pieces in split]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        return self.parts.encode(texts)


def send_bpe(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
             ) -> Broadcast[ByteBpe]:
    """The encoder for all tasks; its size is that of the vocabulary."""
    return docs.sparkSession.sparkContext.broadcast(ByteBpe(ranks, pattern))


def encode(docs: DataFrame, bpe: Broadcast[ByteBpe]) -> DataFrame:
    """``doc_id`` and ``ids`` (array<int>) of every whole text; a NULL text has no ids.

    Text that looks like a special token is ordinary text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_PER_BATCH):
                part = batch.slice(first, ROWS_PER_BATCH)
                ids = bpe.value.encode(part["text"].fill_null("").to_pylist())
                offsets = np.cumsum([0, *map(len, ids)]) // 4
                values = pa.array(np.frombuffer(b"".join(ids), np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.ListArray.from_arrays(offsets.astype(np.int32), values)],
                    ["doc_id", "ids"])

    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id bigint, ids array<int>"))


def decode(encoded: DataFrame, bpe: Broadcast[ByteBpe]) -> DataFrame:
    """``encoded`` with ``decoded`` (binary), the bytes that ``ids`` stand for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = np.fromiter(bpe.value.ranks.values(), np.int64)
        at = np.zeros(ranks.max() + 1, dtype=np.int64)
        at[ranks] = np.arange(len(ranks))
        tokens = pa.array(bpe.value.tokens, pa.large_binary())
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_PER_BATCH):
                part = batch.slice(first, ROWS_PER_BATCH)
                ids = part["ids"].fill_null([])
                counts = np.r_[0, np.cumsum(ids.value_lengths().to_numpy())]
                pieces = tokens.take(pa.array(at[ids.flatten().to_numpy()]))
                _, ends, data = pieces.buffers()
                ends = np.frombuffer(ends, np.int64)[:len(pieces) + 1] if len(pieces) else np.zeros(1, np.int64)
                decoded = pa.Array.from_buffers(
                    pa.large_binary(), part.num_rows,
                    [None, pa.py_buffer(ends[counts].tobytes()), data or pa.py_buffer(b"")])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["ids"], decoded.cast(pa.binary())],
                    ["doc_id", "ids", "decoded"])

    return (encoded.select("doc_id", "ids")
            .mapInArrow(run, "doc_id bigint, ids array<int>, decoded binary"))
