"""Document fingerprints from closed syncmers.

A k-mer (``K`` bytes in a row) is a closed syncmer if the smallest of its inner s-mers
stands at its first or last place.  That depends on the k-mer alone, so an edit changes
the choice only where it touches the text, and equal passages give equal anchors in
whatever document they stand.  A fingerprint lists a document's ``ANCHORS`` anchors with
the smallest hashes, in reading order: few enough to store and compare anywhere, a fair
sample of the whole text, and in an order that lets shared passages be lined up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopfloor.llm.words import mix, schema_with

K, S = 23, 8
ANCHORS = 64


def anchors(text: bytes) -> np.ndarray:
    """32-bit hashes of the text's closed syncmers in reading order; of the whole text if it has none."""
    whole = np.array([int.from_bytes(hashlib.sha256(text).digest()[:4], "big")], np.uint32)
    if len(text) < K:
        return whole
    words = np.ndarray(len(text) - S + 1, "<u8", text, strides=(1,))
    inner = mix(words)
    window = K - S + 1
    low, span = inner, 1
    while span < window:
        step = min(span, window - span)
        low, span = np.minimum(low[:-step], low[step:]), span + step
    n = len(low)
    at = np.flatnonzero((inner[:n] == low) | (inner[window - 1 :] == low))
    hashes = mix(inner[at] ^ mix(words[at + S] + np.uint64(1)) ^ words[at + K - S] * np.uint64(0x9FB21C651E98DF25))
    return (hashes >> np.uint64(32)).astype(np.uint32) if len(at) else whole


def fingerprint(text: bytes) -> np.ndarray:
    """The distinct anchors with the smallest hashes, by their first place in the text."""
    found, first = np.unique(anchors(text), return_index=True)
    return found[:ANCHORS][np.argsort(first[:ANCHORS])]


def to_string(prints: np.ndarray) -> str:
    return prints.astype(">u4").tobytes().hex()


def from_string(prints: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(prints), ">u4").astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of anchors that two texts have in common, 0 to 1, from their fingerprints."""
    both = np.union1d(a, b)[:ANCHORS]
    shared = np.isin(both, a, assume_unique=True) & np.isin(both, b, assume_unique=True)
    return np.count_nonzero(shared) / len(both)


def add_fingerprints(docs: DataFrame, column: str = "fingerprint") -> DataFrame:
    """``docs`` with the string ``column`` added; a null text counts as empty, equal texts get equal values."""
    docs = docs.drop(column)
    at = docs.columns.index("text")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [to_string(fingerprint((t or "").encode())) for t in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(prints, pa.string())], [*batch.schema.names, column])

    return docs.mapInArrow(apply, schema_with(docs, column, "string"))
