"""Toxicity scores from an FTRL-proximal logistic regression over hashed word patterns.

A document's features are its distinct words, word pairs and pairs that skip
one word, hashed into ``2**FEATURE_BITS`` places. FTRL-proximal gives each
place its own learning rate and sets most weights to exactly zero, so the model
that travels to the tasks is small whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cyclewatch.llm.words import U64, mix, text_chunks, word_hashes

FEATURE_BITS = 20
#: At most so many labelled documents are learned from, chosen by a hash of their ids.
TRAINING_DOCUMENTS = 16_384
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.6, 1.0, 6.0, 0.0


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights by feature place, in order, and the intercept."""

    places: np.ndarray
    weights: np.ndarray
    bias: float


def _features(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature places of a chunk of documents and the document each belongs to."""
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    places, rows = [mix(words)], [row]
    for gap in (1, 2):
        same = row[gap:] == row[:-gap]
        places.append(mix(words[:-gap] * U64(2 * gap + 1) + mix(words[gap:]))[same])
        rows.append(row[gap:][same])
    return (np.concatenate(places) >> U64(64 - FEATURE_BITS)).astype(np.uint32), np.concatenate(rows)


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_chunks(batch["text"]):
            places, rows = _features(*word_hashes(data, offsets))
            keys = np.unique(rows.astype(np.int64) << FEATURE_BITS | places)
            edges = np.searchsorted(keys, np.arange(len(offsets)) << FEATURE_BITS)
            places = (keys & ((1 << FEATURE_BITS) - 1)).astype(np.uint32)
            packed = [places[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])]
            part = batch.slice(first, len(packed))
            yield pa.RecordBatch.from_arrays(
                [part["position"], part["toxic"], pa.array(packed, pa.binary())],
                ["position", "toxic", "places"])


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """FTRL-proximal over the documents in the order given, several times."""
    rows = [(np.frombuffer(places, np.uint32), float(y)) for batch in batches
            for places, y in zip(batch["places"].to_pylist(), batch["toxic"].to_pylist())]
    if not rows:
        return
    size = (1 << FEATURE_BITS) + 1  # the last place is the intercept, free of L1
    z, n = np.zeros(size), np.zeros(size)
    l1 = np.full(size, L1)
    l1[-1] = 0
    rows = [(np.append(places, np.uint32(size - 1)), y) for places, y in rows]

    def weights(at):
        pull = np.maximum(np.abs(z[at]) - l1[at], 0)
        return -np.sign(z[at]) * pull / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(EPOCHS):
        for at, y in rows:
            w = weights(at)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - y
            rate = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / ALPHA
            z[at] += g - rate * w
            n[at] += g * g
    w = weights(slice(None))
    places = np.flatnonzero(w[:-1])
    yield pa.RecordBatch.from_pylist([{"places": places.tolist(), "weights": w[places].tolist(),
                                       "bias": float(w[-1])}],
                                     pa.schema([("places", pa.list_(pa.int32())),
                                                ("weights", pa.list_(pa.float64())),
                                                ("bias", pa.float64())]))


def fit_toxicity(docs: DataFrame, labels: DataFrame,
                 max_documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn from the labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other rows are ignored, and of an id
    labelled twice the higher label counts). Beyond ``max_documents`` labels, those with the
    smallest id hashes are used. Without labels every score is 0.
    """
    chosen = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .withColumn("position", F.xxhash64("doc_id"))
              .orderBy("position", "doc_id").limit(max_documents))
    found = (docs.select("doc_id", "text").join(chosen, "doc_id")
             .select("position", "toxic", "text")
             .mapInArrow(_training_rows, "position bigint, toxic int, places binary")
             .repartition(1).sortWithinPartitions("position", "places")
             .mapInArrow(_learn, "places array<int>, weights array<double>, bias double")
             .collect())
    if not found:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -np.inf)
    return ToxicityModel(np.array(found[0].places, np.int64), np.array(found[0].weights),
                         found[0].bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, score_col: str = "score") -> DataFrame:
    """``docs`` with the ``score_col`` (0 to 1) of every row.

    A column of that name is replaced. Only ``text`` decides the score; a NULL text reads as
    empty, and an empty text gets the score of the intercept.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(score_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << FEATURE_BITS)
        table[sent.value.places] = sent.value.weights
        used = table != 0
        for batch in batches:
            sums = np.full(batch.num_rows, sent.value.bias)
            for first, data, offsets in text_chunks(batch["text"]):
                places, rows = _features(*word_hashes(data, offsets))
                hit = used[places]
                keys = np.unique(rows[hit].astype(np.int64) << FEATURE_BITS | places[hit])
                np.add.at(sums, first + (keys >> FEATURE_BITS),
                          table[keys & ((1 << FEATURE_BITS) - 1)])
            scores = 1 / (1 + np.exp(-np.clip(sums, -700, 700)))
            scores[np.isneginf(sums)] = 0
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)],
                                             [*batch.schema.names, score_col])

    return docs.mapInArrow(score, StructType([*docs.schema]).add(score_col, "double"))
