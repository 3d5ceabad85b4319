"""Word boundaries and 64-bit word hashes for whole Arrow columns of text.

Words are runs of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return; A-Z count as a-z.  Those separators are single bytes in UTF-8
and never part of another character, so the text is scanned as bytes with numpy:
one pass over a batch instead of one Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

#: Bytes whose hash terms are held in memory at once.
BLOCK = 1 << 18
#: Bytes of text that one slice holds, unless a single document is longer.
SLICE = 1 << 21

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))  # a new array, which the next steps change in place
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def fold_case(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z in lower case."""
    return _LOWER[data]


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_TERMS = mix(_LOWER.astype(np.uint64) + np.uint64(1))
_CASED_TERMS = mix(np.arange(1, 257, dtype=np.uint64))
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: White space and ASCII punctuation.
SPACE_OR_PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Powers:
    """Powers of the hash base and of its inverse, as many as the longest block so far."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(_BASE, n), _powers(_BASE_INVERSE, n)
        return cls.up, cls.down


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n+1 offsets of its rows; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def schema_with(docs: DataFrame, column: str, kind: str) -> StructType:
    """The schema of ``docs`` with one more column."""
    return StructType([*docs.schema.fields, StructField(column, DataType.fromDDL(kind))])


def small_batches(batches: Iterable[pa.RecordBatch], at: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``SLICE`` bytes of the text in column ``at``, or of a single row."""
    for batch in batches:
        _, offsets = text_buffer(batch.column(at))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """64-bit hashes of data[start:end], by default with case folded; spans ascend and don't overlap."""
    terms = _TERMS if fold else _CASED_TERMS
    out, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + BLOCK, "right")))
        part = data[low : ends[j - 1]]
        up, down = _Powers.of(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(terms[part] * up[: len(part)], out=sums[1:])
        out[i:j] = (sums[ends[i:j] - low] - sums[starts[i:j] - low]) * down[starts[i:j] - low]
        i = j
    return mix(out)


def hash_windows(data: np.ndarray, size: int) -> np.ndarray:
    """64-bit hashes of data[i:i+size] for every i; 0 where fewer bytes are left."""
    out = np.zeros(len(data), np.uint64)
    for i in range(0, len(data) - size + 1, BLOCK):
        part = data[i : i + BLOCK + size - 1]
        up, down = _Powers.of(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_CASED_TERMS[part] * up[: len(part)], out=sums[1:])
        n = len(part) - size + 1
        out[i : i + n] = (sums[size:] - sums[:n]) * down[:n]
    return mix(out)


@dataclass
class Words:
    """Words of the documents first..last (exclusive) of a batch."""

    first: int
    last: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    #: Document first+i has the words bounds[i]:bounds[i+1].
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def docs(self) -> np.ndarray:
        """For each word, its document's place in the slice."""
        return np.repeat(np.arange(self.last - self.first), self.counts())


def split_words(texts: pa.Array, separators: np.ndarray = SPACE, fold: bool = True) -> Iterator[Words]:
    """The words of a string column, in slices of whole documents."""
    data, offsets = text_buffer(texts)
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE, "right")) - 1)
        part, inner = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        space = separators[part]
        before, after = np.empty(len(part), bool), np.empty(len(part), bool)
        before[1:], after[:-1] = space[:-1], space[1:]
        filled = np.flatnonzero(np.diff(inner))
        before[inner[filled]], after[inner[filled + 1] - 1] = True, True
        starts, ends = np.flatnonzero(before & ~space), np.flatnonzero(after & ~space) + 1
        yield Words(first, last, part, starts, ends, hash_spans(part, starts, ends, fold), np.searchsorted(starts, inner))
        first = last


def cut_out(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The spans data[start:end] as an Arrow column of binaries."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    at = np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data[at]))]
    )


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of every run of ``size`` words; of all words together where there are fewer."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    out = np.full(len(hashes) - size + 1, np.uint64(size))
    for i in range(size):
        out = mix(out * _BASE + hashes[i : len(hashes) - size + 1 + i])
    return np.unique(out)
