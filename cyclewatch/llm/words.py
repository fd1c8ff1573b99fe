"""Vectorised hashing of words, shingles and byte windows over Arrow text columns.

A word is a run of characters other than ASCII white space. ``A-Z`` count as
``a-z``. Prefix sums of a polynomial hash give the hash of any piece of text
from two lookups, so a batch costs a handful of numpy passes and no Python code
per word. Hashes are 64 bits wide and depend on the text alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

U64 = np.uint64
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes handled in one numpy pass: its 8-byte arrays stay in the CPU cache.
CHUNK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_BYTES = mix(np.arange(1, 257, dtype=U64) * U64(_BASE))
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=U64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, n: int) -> np.ndarray:
    return _powers(base, max(CHUNK_BYTES, 1 << int(n).bit_length()) + 1)[:n]


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a string column into runs of rows of about ``limit`` bytes.

    Yields the first row, the UTF-8 bytes and the row offsets into them. NULL
    reads as empty. A row is never split, so a longer text is a chunk of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def prefix_hash(data: np.ndarray, table: np.ndarray = _BYTES) -> np.ndarray:
    """Running polynomial sums; ``piece_hash`` turns two of them into a hash."""
    out = np.empty(len(data) + 1, dtype=U64)
    out[0] = 0
    np.cumsum(table[data] * powers(_BASE, len(data)), out=out[1:])
    return out


def piece_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((prefix[end] - prefix[start]) * powers(_INVERSE, len(prefix))[start]
               + (end - start).astype(U64))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of a chunk, and each row's offsets into them."""
    if not len(data):
        return np.zeros(0, dtype=U64), np.zeros(len(offsets), dtype=np.int64)
    inside = ~SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return piece_hash(prefix_hash(data, _FOLDED), start, end), np.searchsorted(start, offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int = 5
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words, and each row's offsets into them.

    A row with fewer words gives one shingle of all its words; a row without
    words gives none. Repeats within a row stay.
    """
    counts = np.diff(offsets)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_offsets = np.concatenate([[0], np.cumsum(made)])
    out = np.zeros(int(out_offsets[-1]), dtype=U64)
    first = np.arange(len(out)) + np.repeat(offsets[:-1] - out_offsets[:-1], made)
    width = np.repeat(np.minimum(counts, size), made)
    padded = np.concatenate([words, np.zeros(size, dtype=U64)])
    for k in range(size):
        part = (padded[first + k] ^ U64(k + 1)) * U64(0xD6E8FEB86659FD93)
        out = mix(out + np.where(width > k, part, U64(0)))
    return out, out_offsets
