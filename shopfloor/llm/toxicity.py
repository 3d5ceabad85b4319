"""Toxicity scores from a sparse logistic regression over hashed word features.

Features of a text are its words, their stems (first five bytes, so that endings and
compounds never seen in training still count), pairs of neighbouring words and pairs
with one word between them, each hashed to one of 2^20 places; a feature counts once
however often it occurs.  FTRL-proximal learning gives every coordinate its own learning rate, and its
L1 term leaves weights at exactly zero unless the labels speak for them, so a model is
a few thousand (place, weight) pairs: small enough to send to every task whatever the
size of the corpus.  A text's score is the logistic function of its summed weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.words import SPACE_OR_PUNCTUATION, Words, hash_spans, mix, schema_with, split_words

#: Hashed places; the weights sent to tasks are bounded by it.
PLACES_LOG2 = 20
_PAIR, _SKIP, _STEM = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB)
#: Bits of a feature's place or of the bias, which comes after all places.
_KEY_BITS = PLACES_LOG2 + 1
#: Texts whose features are sought together for learning.
TEXTS_AT_ONCE = 100
#: Bytes of a word that make its stem.
STEM = 5


@dataclass(frozen=True)
class Settings:
    """Learning settings; ``max_rows`` bounds the labelled rows that one model learns from."""

    max_rows: int = 20_000
    alpha: float = 0.6
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.1
    passes: int = 5


@dataclass(frozen=True)
class ToxicityModel:
    places: np.ndarray
    weights: np.ndarray
    bias: float


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(document's place in the slice, feature's place) of every word, stem, pair and skip pair."""
    h, doc = words.hashes, words.docs()
    stems = hash_spans(words.data, words.starts, np.minimum(words.ends, words.starts + STEM))
    parts, docs = [h, mix(stems ^ _STEM)], [doc, doc]
    for gap, factor in ((1, _PAIR), (2, _SKIP)):
        same = doc[gap:] == doc[:-gap]
        parts.append(mix(h[:-gap] * factor + h[gap:])[same])
        docs.append(doc[gap:][same])
    return np.concatenate(docs), (np.concatenate(parts) >> np.uint64(64 - PLACES_LOG2)).astype(np.int64)


def _examples(texts: pa.Array, labels: pa.Array) -> Iterator[tuple[np.ndarray, int]]:
    """(sorted distinct places with the bias last, label) of every text.

    Texts are read a few at a time and their places lie together in Arrow's memory: as
    arrays of their own they would leave a worker that lives on with memory too scattered
    to give back.
    """
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        for words in split_words(texts.slice(at, TEXTS_AT_ONCE), SPACE_OR_PUNCTUATION):
            doc, place = _features(words)
            each = np.arange(words.last - words.first)
            keys = np.unique(np.concatenate([doc << _KEY_BITS | place, each << _KEY_BITS | 1 << PLACES_LOG2]))
            places = pa.array(keys & ((1 << _KEY_BITS) - 1)).cast(pa.int32()).to_numpy()
            found = np.split(places, np.searchsorted(keys, each[1:] << _KEY_BITS))
            yield from zip(found, labels.slice(at + words.first, len(each)).to_pylist())


def _learn(examples: list[tuple[np.ndarray, int]], s: Settings) -> ToxicityModel:
    """FTRL-proximal over the examples in the given order; the last place is the bias."""
    size = 1 << PLACES_LOG2
    z, n = np.zeros(size + 1), np.zeros(size + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        l1 = np.where(at == size, 0.0, s.l1)
        short = np.maximum(np.abs(z[at]) - l1, 0.0)
        return -np.sign(z[at]) * short / ((s.beta + np.sqrt(n[at])) / s.alpha + s.l2)

    for _ in range(s.passes):
        for places, label in examples:
            w = weights(places)
            g = 1.0 / (1.0 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            if g:
                grown = n[places] + g * g
                z[places] += g - (np.sqrt(grown) - np.sqrt(n[places])) / s.alpha * w
                n[places] = grown
    w = weights(np.arange(size + 1))
    kept = np.flatnonzero(w[:size])
    return ToxicityModel(kept, w[kept], float(w[size]))


def train(labelled: DataFrame, settings: Settings = Settings()) -> ToxicityModel:
    """A model from rows (doc_id, text, label); rows without a label are left out, a null text is empty.

    Learning reads at most ``settings.max_rows`` rows, picked and ordered by a hash of their
    ids, in one task; only the finished weights reach the caller.  The ids are picked
    first, so no other texts leave their place.  Without any labelled row every score is 0.5.
    """
    labelled = labelled.filter(F.col("label").isNotNull())
    order = F.coalesce(F.xxhash64("doc_id"), F.lit(0))
    last = labelled.select(order.alias("_order")).orderBy("_order").limit(settings.max_rows).agg(F.max("_order")).first()[0]
    sample = (
        labelled.filter(order <= F.lit(last).cast("long"))
        .select("text", F.col("label").cast("int").alias("label"), order.alias("_order"))
        .orderBy("_order", "label", F.xxhash64("text"))
        .limit(settings.max_rows)
        .select("text", "label")
    )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [e for batch in batches for e in _examples(batch.column("text"), batch.column("label"))]
        if examples:
            model = _learn(examples, settings)
            examples.clear()
            pa.default_memory_pool().release_unused()  # the worker lives on, and later tasks need the memory
            yield pa.RecordBatch.from_arrays(
                [pa.array([model.places.astype("<i8").tobytes()]), pa.array([model.weights.astype("<f8").tobytes()]), pa.array([model.bias])],
                ["places", "weights", "bias"],
            )

    rows = sample.coalesce(1).mapInArrow(fit, "places binary, weights binary, bias double").collect()
    if not rows:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 0.0)
    return ToxicityModel(np.frombuffer(rows[0].places, "<i8"), np.frombuffer(rows[0].weights, "<f8"), rows[0].bias)


def score(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """``docs`` with the double ``column`` added (replaced if there): 0 to 1, higher where a toxic label is likelier.

    Whole texts count; a null or empty text gets the model's score for no features.
    """
    docs = docs.drop(column)
    at = docs.columns.index("text")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << PLACES_LOG2, np.float32)
        table[model.places] = model.weights
        for batch in batches:
            total = np.full(batch.num_rows, model.bias)
            for words in split_words(batch.column(at), SPACE_OR_PUNCTUATION):
                doc, place = _features(words)
                hit = np.flatnonzero(table[place])
                once = np.unique(doc[hit] << PLACES_LOG2 | place[hit])
                total[words.first : words.last] += np.bincount(
                    once >> PLACES_LOG2, table[once & ((1 << PLACES_LOG2) - 1)], words.last - words.first
                )
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(1.0 / (1.0 + np.exp(-np.clip(total, -35, 35))))], [*batch.schema.names, column]
            )

    return docs.mapInArrow(apply, schema_with(docs, column, "double"))
