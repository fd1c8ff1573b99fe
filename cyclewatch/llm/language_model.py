"""Document scores from a language model that sees the words on both sides.

A window network, trained in Spark tasks, predicts every word from its two neighbours. It
spells a word as six symbols of its hash, one after another, so each word of any
vocabulary has a probability of its own and the network's size stays fixed. What
the corpus itself says about a pair of neighbours is kept in a Spark table of all its
windows, which grows with the corpus: the more often a pair was seen, the more its
counts weigh against the network. A document's score sums the log probability
of each of its words given both neighbours.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from tempfile import SpooledTemporaryFile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewatch.llm.words import U64, mix, text_chunks, word_hashes

#: A word is spelled by so many symbols, each one of so many.
SYMBOLS, KINDS = 6, 32
HIDDEN = KINDS
#: Every document trains the network on one position in STRIDE, in each of ROUNDS passes.
STRIDE, ROUNDS, BATCH, LEARNING_RATE = 16, 2, 512, 0.01
#: The network's prediction weighs as much as this many sightings of a pair of neighbours.
PRIOR = 1.0
#: Windows counted by one task; there are as many buckets as the corpus needs.
BUCKET_WINDOWS = 4_000_000
_EDGE = SYMBOLS * KINDS
_SHAPES = [(_EDGE + 1, HIDDEN), (_EDGE + 1, HIDDEN), (HIDDEN,), (SYMBOLS, KINDS, HIDDEN),
           (SYMBOLS, HIDDEN, KINDS), (SYMBOLS, KINDS)]
_SLICES = 16
_WORD_BITS = U64(24)
_PIECE = 1 << 18
#: Numpy compares whole arrays several times faster than an array with a number.
_ZERO, _LOW, _HIGH = (np.full((BATCH, KINDS), bound, np.float32) for bound in (0, -40, 40))
_ROWS = "bucket bigint, place int, keys binary, values binary, docs binary"


@dataclass(frozen=True)
class WindowModel:
    """``network`` weights and, by bucket, ``windows`` seen: how often each word stood between two others.

    Spark counts the windows once other documents are scored. The model's own are counted as they are scored.
    """

    network: list[np.ndarray]
    windows: DataFrame
    buckets: int


def _symbols(words: np.ndarray) -> np.ndarray:
    return np.stack([(words >> U64(59 - 5 * i)).astype(np.int64) % KINDS for i in range(SYMBOLS)])


def _neighbours(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the words to the left and right of each word; beyond a text's edges, ``len(words)``."""
    left, right = np.arange(len(words)) - 1, np.arange(len(words)) + 1
    full = np.flatnonzero(np.diff(rows))
    left[rows[full]] = right[rows[full + 1] - 1] = len(words)
    return left, right


def _exp_scores(hidden: np.ndarray, out: np.ndarray, bias: np.ndarray | None = None) -> np.ndarray:
    """Of each symbol. A bias that is left out here can be multiplied in as a factor."""
    scores = hidden @ out
    if bias is not None:
        scores += bias
    np.maximum(scores, _LOW[:len(scores)], out=scores)
    np.minimum(scores, _HIGH[:len(scores)], out=scores)
    return np.exp(scores, out=scores)


def _log_probs(network: list[np.ndarray], words: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Log probability of every word of a chunk given its neighbours."""
    lefts, rights, start, spelled, out, bias = network
    distinct, which = np.unique(words, return_inverse=True)
    symbols = _symbols(distinct)
    seen = [np.vstack([sum(table.take(i * KINDS + s, axis=0) for i, s in enumerate(symbols)), table[_EDGE:]])
            for table in (lefts, rights)]
    seen[0] += start
    symbols, which = symbols[:, which], np.append(which, len(distinct))
    left, right = which[left], which[right]
    result, factors = np.zeros(len(words), np.float32), np.exp(bias)
    for a in range(0, len(words), BATCH):
        part = slice(a, a + BATCH)
        inner = seen[0].take(left[part], axis=0)
        inner += seen[1].take(right[part], axis=0)
        each, hidden = np.arange(len(inner)), np.empty_like(inner)
        chances = np.empty((SYMBOLS, len(inner)), np.float32)
        for i in range(SYMBOLS):
            at = symbols[i, part]
            scores = _exp_scores(np.maximum(inner, _ZERO[:len(inner)], out=hidden), out[i])
            np.divide(scores[each, at] * factors[i].take(at), scores @ factors[i], out=chances[i])
            if i < SYMBOLS - 1:
                inner += spelled[i].take(at, axis=0)
        result[part] = np.log(chances).sum(axis=0)
    return result


def _gradients(network: list[np.ndarray], symbols: np.ndarray, sides: list[np.ndarray]) -> list[np.ndarray]:
    """Of the mean loss. ``sides`` mark, in a row for each position, the neighbour's symbols."""
    lefts, rights, start, spelled, out, bias = network
    n, grads = symbols.shape[1], [np.zeros_like(p) for p in network]
    inner, back = sides[0] @ lefts + sides[1] @ rights + start, []
    own = [np.eye(KINDS, dtype=np.float32)[s] for s in symbols]
    for i in range(SYMBOLS):
        hidden = np.maximum(inner, _ZERO[:n])
        error = _exp_scores(hidden, out[i], bias[i])
        error = (error / error.sum(axis=1, keepdims=True) - own[i]) / n
        grads[4][i], grads[5][i] = hidden.T @ error, error.sum(axis=0)
        back.append((error @ out[i].T) * (hidden > 0))
        inner = inner + spelled[i][symbols[i]]
    for i in range(SYMBOLS - 1):
        grads[3][i] = own[i].T @ sum(back[i + 1:])
    whole = sum(back)
    grads[0], grads[1], grads[2] = sides[0].T @ whole, sides[1].T @ whole, whole.sum(axis=0)
    return grads


def _marks(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One row per position, 1 at each symbol of the word ``at`` there or at the edge's mark."""
    marks = np.zeros((len(at), _EDGE + 1), dtype=np.float32)
    edge = at == len(words)
    marks[edge, _EDGE] = 1
    some = np.flatnonzero(~edge)
    for i, symbols in enumerate(_symbols(words[at[some]])):
        marks[some, i * KINDS + symbols] = 1
    return marks


def _trained(docs: DataFrame, network: list[np.ndarray], turn: int) -> tuple[list[np.ndarray], int]:
    """The mean of the networks that all tasks reach from ``network``, and the number of words.

    Tasks train on their own documents. Their weights are added up slice by slice in Spark.
    """
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        params = [p.copy() for p in network]
        mean, square = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
        words_seen = examples = step = 0
        for batch in batches:
            for _, data, offsets in text_chunks(batch["text"]):
                words, rows = word_hashes(data, offsets)
                words_seen += len(words)
                left, right = _neighbours(words, rows)
                chosen = np.arange((turn * 5 + words_seen) % STRIDE, len(words), STRIDE)
                for a in range(0, len(chosen), BATCH):
                    at = chosen[a:a + BATCH]
                    step, examples = step + 1, examples + len(at)
                    grads = _gradients(params, _symbols(words[at]), [_marks(words, left[at]), _marks(words, right[at])])
                    for p, m, s, grad in zip(params, mean, square, grads):
                        m += 0.1 * (grad - m)
                        s += 0.01 * (grad * grad - s)
                        p -= (LEARNING_RATE / (turn + 1) * (m / (1 - 0.9 ** step))
                              / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-6))
        flat = np.concatenate([p.ravel() for p in params]).astype(np.float64) * examples
        parts = np.array_split(np.concatenate([flat, [examples, words_seen]]), _SLICES)
        yield pa.RecordBatch.from_arrays([pa.array(range(_SLICES)), pa.array([p.tobytes() for p in parts])],
                                         ["slice", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, values in zip(batch["slice"].to_pylist(), batch["sums"]):
                sums[part] = sums.get(part, 0) + np.frombuffer(values.as_buffer(), np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()),
                                          pa.array([x.tobytes() for x in sums.values()], pa.binary())],
                                         ["slice", "sums"])

    kind = "slice bigint, sums binary"
    found = docs.select("text").mapInArrow(learn, kind).repartition("slice").mapInArrow(add, kind).toArrow()
    slices = dict(zip(found["slice"].to_pylist(), found["sums"].to_pylist()))
    if not slices:
        return network, 0
    flat = np.concatenate([np.frombuffer(slices[i], np.float64) for i in range(_SLICES)])
    if not flat[-2]:
        return network, int(flat[-1])
    ends = np.cumsum([np.prod(s) for s in _SHAPES])
    return [part.reshape(s).astype(np.float32) for part, s in
            zip(np.split(flat[:ends[-1]] / flat[-2], ends[:-1]), _SHAPES)], int(flat[-1])


def _windows(words: np.ndarray, left: np.ndarray, right: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and key of each word's window. A key's upper bits stand for the neighbours, the lower for the word."""
    padded = np.append(words, U64(0))
    around = mix(mix(padded[left] + U64(1)) + padded[right])
    low = (U64(1) << _WORD_BITS) - U64(1)
    return ((around & low) % U64(buckets)).astype(np.int64), (around & ~low) | (words & low)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first, dtype=counts.dtype) if len(first) else counts


def _counted(parts: Iterable[np.ndarray], limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Every key and how often it comes. Memory grows with the different keys, not with how often they come."""
    known, counts, fresh = np.zeros(0, U64), np.zeros(0, np.int64), []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        keys = np.sort(np.concatenate(fresh)) if fresh else known[:0]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
        found = keys[first], np.diff(np.append(first, len(keys)))
        return _summed(np.append(known, found[0]), np.append(counts, found[1])) if len(known) else found

    size = 0
    for keys in parts:
        fresh.append(keys)
        size += len(keys)
        if size > limit + len(known):
            known, counts = merged()
            fresh, size = [], 0
    return merged() if fresh else (known, counts)


def _seen_again(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the windows whose neighbours were seen more than once: the keys, and both counts."""
    around = keys >> _WORD_BITS
    first = np.flatnonzero(np.append(True, around[1:] != around[:-1]))
    total = np.repeat(np.add.reduceat(counts, first), np.diff(np.append(first, len(keys))))
    often = total > 1
    return keys[often], np.stack([counts[often], total[often]], axis=1)


def _planes(values: np.ndarray) -> np.ndarray:
    """First the lowest byte of every value, then the next ones: Spark's shuffle compresses them better."""
    return values.view(np.uint8).reshape(len(values), -1).T


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _by_bucket(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """A row per bucket with its windows' keys and log probabilities, and how many are whose.

    The first document's number stands before the others' and tells which rows come from the same documents.
    """
    bucket, keys, logs, docs = map(np.concatenate, zip(*parts))
    order = np.argsort(bucket, kind="stable")
    bucket, keys, logs, docs = bucket[order], keys[order], logs[order], docs[order]
    next_bucket = bucket[1:] != bucket[:-1]
    run = np.flatnonzero(np.append(True, next_bucket | (docs[1:] != docs[:-1])))
    ids, sizes = docs[run], np.diff(np.append(run, len(docs)))
    starts = np.flatnonzero(np.append(True, next_bucket))
    cuts = np.append(starts, len(docs))
    places = list(zip(cuts[:-1], cuts[1:], *(np.searchsorted(run, x) for x in (cuts[:-1], cuts[1:]))))
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[starts]), pa.array(np.full(len(starts), _PIECE, np.int32)),
         pa.array([keys[a:b].tobytes() for a, b, _, _ in places], pa.binary()),
         pa.array([_planes(logs[a:b]).tobytes() for a, b, _, _ in places], pa.binary()),
         pa.array([_planes(np.concatenate([parts[0][3][:1], ids[c:d], sizes[c:d]])).tobytes() for _, _, c, d in places], pa.binary())],
        ["bucket", "place", "keys", "values", "docs"])


def _row(bucket: int, place: int, keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([bucket], pa.int64()), pa.array([place], pa.int32()), pa.array([keys.tobytes()], pa.binary()),
         pa.array([values.tobytes()], pa.binary()), pa.array([None], pa.binary())],
        ["bucket", "place", "keys", "values", "docs"])


def _count_windows(docs: DataFrame, buckets: int) -> DataFrame:
    """How often every window comes up and its neighbours do, for neighbours seen more than once."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_chunks(batch["text"], _PIECE * 16):
                words, rows = word_hashes(data, offsets)
                bucket, keys = _windows(words, *_neighbours(words, rows), buckets)
                order = np.argsort(bucket, kind="stable")
                ends = np.searchsorted(bucket[order], np.arange(buckets + 1)) if buckets < len(words) else None
                for b in (np.unique(bucket) if ends is None else np.flatnonzero(np.diff(ends))):
                    some = keys[bucket == b] if ends is None else keys[order[ends[b]:ends[b + 1]]]
                    yield _row(int(b), 0, *_summed(some, np.ones(len(some), np.int32)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        for batch in batches:
            for b, keys, counts in zip(batch["bucket"].to_pylist(), batch["keys"], batch["values"]):
                found = held.setdefault(b, [])
                found.append((np.frombuffer(keys.as_buffer(), U64).copy(), np.frombuffer(counts.as_buffer(), np.int32)
                              .astype(np.int64)))
                if len(found) > 1 and sum(len(k) for k, _ in found[1:]) > BUCKET_WINDOWS // 4 + len(found[0][0]):
                    held[b] = [_summed(*map(np.concatenate, zip(*found)))]
        for b in list(held):
            keys, values = _seen_again(*_summed(*map(np.concatenate, zip(*held.pop(b)))))
            for a in range(0, len(keys), _PIECE):
                yield _row(b, a // _PIECE, keys[a:a + _PIECE], values[a:a + _PIECE])

    return docs.select("text").mapInArrow(count, _ROWS).repartition(buckets, "bucket").mapInArrow(add, _ROWS)


def fit_window_model(docs: DataFrame) -> WindowModel:
    """Train on the texts of ``docs`` and count all their windows. NULL, empty and blank texts add nothing."""
    random = np.random.default_rng(0)
    network = [random.normal(0, 0.1, shape).astype(np.float32) for shape in _SHAPES]
    for turn in range(ROUNDS):
        network, n_words = _trained(docs, network, turn)
    buckets = 1 + n_words // BUCKET_WINDOWS
    return WindowModel(network, _count_windows(docs, buckets), buckets)


def score_documents(docs: DataFrame, model: WindowModel, counted: bool = True) -> DataFrame:
    """``doc_id``, ``perplexity``, ``log_prob`` (summed over all words) and ``n_words`` per row.

    ``counted`` tells that the model was fitted on these very documents: each window is then left out
    of the counts that judge it. NULL, empty and blank texts have no words: ``log_prob`` 0 and
    ``perplexity`` NULL. Repeated rows and rows without an id are scored like others.
    """
    sent, buckets, limit = docs.sparkSession.sparkContext.broadcast(model.network), model.buckets, BUCKET_WINDOWS

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            row_ids = batch["row"].to_numpy()
            for start, data, offsets in text_chunks(batch["text"]):
                words, rows = word_hashes(data, offsets)
                sides = _neighbours(words, rows)
                ids = np.repeat(row_ids[start:start + len(rows) - 1], np.diff(rows))
                if len(words):
                    held.append((*_windows(words, *sides, buckets), _log_probs(sent.value, words, *sides), ids))
                size += len(words)
                if size >= 4 * _PIECE:
                    yield _by_bucket(held)
                    held, size = [], 0
        if size:
            yield _by_bucket(held)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch["bucket"].to_pylist(), batch["place"].to_pylist(),
                                                        *(batch[c] for c in ("keys", "values", "docs"))))
        for _, some in groupby(rows, itemgetter(0)):
            yield from (_weighed_alone(some, limit) if counted else _weighed_by_model(some))

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text",
                       F.monotonically_increasing_id().alias("row"))
    placed = rows.select("row", "text").mapInArrow(spread, _ROWS)
    if not counted:
        placed = placed.unionByName(model.windows)
    placed = placed.repartition(buckets, "bucket").sortWithinPartitions("bucket", "place")
    sums = (placed.mapInArrow(weigh, "first bigint, docs binary, sums binary")
            .repartition("first").sortWithinPartitions("first")
            .mapInArrow(_added_up, "row bigint, n bigint, sum double").groupBy("row")
            .agg(F.sum("n").alias("n_words"), F.sum("sum").alias("log_prob")))
    return rows.select("doc_id", "row").join(sums, "row", "left").select(
        "doc_id", F.exp(-F.col("log_prob") / F.col("n_words")).alias("perplexity"),
        F.coalesce("log_prob", F.lit(0.0)).alias("log_prob"), F.coalesce("n_words", F.lit(0)).alias("n_words"))


def _weighed_alone(rows: Iterable[tuple], limit: int) -> Iterator[pa.RecordBatch]:
    """Sums by document for one bucket, whose own windows are the counts. They wait in a file if there are many."""
    with SpooledTemporaryFile(16 * limit) as waiting:
        kept = 0

        def keep() -> Iterator[np.ndarray]:
            nonlocal kept
            for _, _, *columns in rows:
                columns = [column.as_py() for column in columns]
                pickle.dump(columns, waiting)
                kept += 1
                yield np.frombuffer(columns[0], U64)

        known, seen = _seen_again(*_counted(keep(), 2 * limit))
        waiting.seek(0)
        for _ in range(kept):
            yield _document_sums(*pickle.load(waiting), known, seen, 1)


def _weighed_by_model(rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    """Sums by document for one bucket. The model's windows come before those to be scored."""
    pieces, known, seen = [], np.zeros(0, U64), np.zeros((0, 2), np.int64)
    for _, place, keys, values, docs in rows:
        if place < _PIECE:
            pieces.append((np.frombuffer(keys.as_py(), U64), np.frombuffer(values.as_py(), np.int64).reshape(-1, 2)))
            continue
        if pieces:
            known, seen = map(np.concatenate, zip(*pieces))
            pieces = []
        yield _document_sums(keys.as_py(), values.as_py(), docs.as_py(), known, seen, 0)


def _document_sums(keys: bytes, values: bytes, docs: bytes, known: np.ndarray, seen: np.ndarray, own: int
                   ) -> pa.RecordBatch:
    logs = _from_planes(values, np.float32).astype(np.float64)
    numbers = _from_planes(docs, np.int64)
    sizes = numbers[1 + len(numbers) // 2:]
    if len(known):
        logs = _weighed(logs, np.frombuffer(keys, U64), known, seen, own)
    sums = np.add.reduceat(logs, np.cumsum(sizes) - sizes)
    return pa.RecordBatch.from_arrays([pa.array(numbers[:1]), pa.array([docs], pa.binary()),
                                       pa.array([sums.tobytes()], pa.binary())], ["first", "docs", "sums"])


def _added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document from the sums of all buckets, which come sorted by ``first``."""
    rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("first", "docs", "sums"))))
    for _, some in groupby(rows, itemgetter(0)):
        parts = [(*_from_planes(docs, np.int64)[1:].reshape(2, -1), np.frombuffer(sums)) for _, docs, sums in some]
        ids, sizes, sums = map(np.concatenate, zip(*parts))
        ids, at = np.unique(ids, return_inverse=True)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.bincount(at, sizes).astype(np.int64)),
                                          pa.array(np.bincount(at, sums))], ["row", "n", "sum"])


def _weighed(logs: np.ndarray, keys: np.ndarray, known: np.ndarray, seen: np.ndarray, own: int) -> np.ndarray:
    """Log probabilities once the counts of windows with the same neighbours are weighed in."""
    order, at = np.argsort(keys), np.zeros(len(keys), np.int64)
    at[order] = np.minimum(np.searchsorted(known, keys[order]), len(known) - 1)  # in order, as caches like it
    count = np.where(known[at] == keys, seen[at, 0], 0)
    total = np.zeros(len(keys), np.int64)
    for near in (at, np.maximum(at - 1, 0)):  # windows with the same neighbours lie side by side
        total = np.where(known[near] >> _WORD_BITS == keys >> _WORD_BITS, seen[near, 1], total)
    again = np.flatnonzero(total)  # elsewhere the network's word stands
    count, total = count[again], total[again] - own
    logs[again] = np.log((np.maximum(count - own, 0) + PRIOR * np.exp(logs[again])) / (total + PRIOR))
    return logs
