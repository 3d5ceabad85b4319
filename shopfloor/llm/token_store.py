"""Token ids of a corpus in a compact file format with access to single documents.

Ids are compressed by a grammar, Re-Pair style: the most frequent pairs of neighbouring
symbols are replaced by new symbols, again and again.  Each block of documents has its
own rules and the length that each rule expands to; since no rule crosses the end of a
document, one document is read by expanding its symbols alone.  Blocks are rows of a
Parquet table, so any store that Spark writes to can hold them:

block (shard, ids before it in the shard), doc_ids, ends (symbols up to the end of each
document), n_tokens, left and right (rule i is symbol BASE + i), lengths, symbols.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from itertools import compress as select

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopfloor.llm.pieces import piece_starts
from shopfloor.llm.words import small_batches, text_buffer

#: The first symbol that stands for a rule; token ids lie below.
BASE = 1 << 24
#: Pairs replaced in one round, and the occurrences that make a pair worth a rule.
PAIRS, LEAST = 4096, 6
#: Pairs are counted by buckets first, 2^BUCKETS_LOG2 of them.
BUCKETS_LOG2 = 18
#: Distinct pieces of text that a worker remembers before it forgets the rare ones.
REMEMBERED_PIECES = 300_000
#: New words that the library encodes at once.
WORDS = 4096

SCHEMA = (
    "shard int, before long, doc_ids array<long>, ends array<int>, n_tokens array<int>, "
    "left array<int>, right array<int>, lengths array<int>, symbols array<int>"
)


class TextEncoder:
    """Encodes with a byte-level tokenizers file, asking the library once for each distinct piece of text that it remembers."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # there is a task on every core already
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        #: Bytes that each token stands for; a byte is one character of the vocabulary.
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [*map(len, vocabulary)]
        self.known: dict[bytes, int] = {}
        #: Piece i has the ids bounds[i]:bounds[i+1].
        self.ids, self.bounds = np.zeros(0, np.int32), np.zeros(1, np.int64)
        #: Batches that each piece was in.
        self.uses = np.zeros(0, np.int32)

    def forget_rare(self) -> None:
        """Keep half of the pieces at most: those that were in the most batches."""
        often = np.sort(np.argsort(-self.uses, kind="stable")[: min(np.count_nonzero(self.uses > 1), len(self.uses) // 2)])
        kept = np.zeros(len(self.uses), bool)
        kept[often] = True
        self.known = {piece: i for i, piece in enumerate(select(self.known, kept.tolist()))}
        sizes = np.diff(self.bounds)[often]
        self.ids, self.uses = self.ids[spread(self.bounds[often], sizes)], self.uses[often] // 2
        self.bounds = np.append(0, np.cumsum(sizes))

    def learn(self, pieces: list[bytes]) -> None:
        # after a word, a blank always begins a new piece: such words are encoded as one text
        texts = [p.decode() for p in pieces]
        words = [t[0] == " " and not t.isspace() for t in texts]
        alone = [not w for w in words]
        joined = list(select(texts, words))
        parts = chain(("".join(joined[i : i + WORDS]) for i in range(0, len(joined), WORDS)), select(texts, alone))
        found = (self.tokenizer.encode_batch_fast([t], add_special_tokens=False)[0].ids for t in parts)
        ids = np.fromiter(chain.from_iterable(found), np.int32)
        pieces = [*select(pieces, words), *select(pieces, alone)]
        ends = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum([*map(len, pieces)])) + 1
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + ends])
        self.ids = np.concatenate([self.ids, ids])
        self.uses = np.append(self.uses, np.zeros(len(pieces), np.int32))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and the place where each text's ids end."""
        data, offsets = text_buffer(texts)
        starts = piece_starts(data, offsets)
        spans = pa.py_buffer(np.append(starts, len(data)).astype(np.int32))
        pieces = pa.Array.from_buffers(pa.binary(), len(starts), [None, spans, pa.py_buffer(data)]).dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > REMEMBERED_PIECES:
            self.forget_rare()
        if new := [p for p in distinct if p not in self.known]:
            self.learn(new)
        place = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        self.uses[place] += 1
        place = place[pieces.indices.to_numpy()]
        sizes = self.bounds[place + 1] - self.bounds[place]
        ends = np.append(0, np.cumsum(sizes))
        return self.ids[spread(self.bounds[place], sizes)], ends[np.searchsorted(starts, offsets[1:])]


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """One encoder for each worker process."""
    return TextEncoder(definition)


def _bucket(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A number below 2^BUCKETS_LOG2 for each pair of symbols."""
    return (left.astype(np.uint32) * np.uint32(0x9E3779B1) + right.astype(np.uint32) * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BUCKETS_LOG2)


def compress(symbols: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(symbols, ends, left, right, lengths) of the grammar for documents that end at ``ends``.

    Only pairs that may be frequent are sorted: those whose bucket is, and, once every frequent
    pair has a rule, those beside a symbol that the last round changed.
    """
    symbols, last = symbols.astype(np.uint32), np.zeros(len(symbols), bool)
    last[ends - 1] = True
    left, right, lengths = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], np.zeros(0, np.int64)
    at = np.flatnonzero(~last)
    while True:
        a, b = symbols[at], symbols[at + 1]
        place = _bucket(a, b)
        often = np.flatnonzero((np.bincount(place, minlength=1 << BUCKETS_LOG2) >= LEAST)[place])
        at, place, pairs = at[often], place[often], a[often].astype(np.int64) << 32 | b[often]
        found, times = np.unique(pairs, return_counts=True)
        top = np.argsort(-times, kind="stable")
        top = top[times[top] >= LEAST]
        if not len(top):
            break
        found = np.sort(found[top[:PAIRS]])
        a, b = found >> 32, found & 0xFFFFFFFF
        rules = np.full(1 << BUCKETS_LOG2, -1)
        rules[_bucket(a, b)] = np.arange(len(found))
        rule = rules[place]
        shared = np.flatnonzero((rule >= 0) & (found[rule] != pairs))  # buckets with several pairs
        rule[shared] = np.minimum(np.searchsorted(found, pairs[shared]), len(found) - 1)
        same = np.flatnonzero((rule >= 0) & (found[rule] == pairs))
        hit, rule = at[same], rule[same]
        changed = np.full(len(symbols), len(top) > PAIRS)
        changed[hit] = True
        run = np.maximum.accumulate(np.where(np.diff(hit, prepend=-2) > 1, hit, 0))
        every_other = np.flatnonzero((hit - run) & 1 == 0)  # in a row of overlapping pairs
        hit, rule = hit[every_other], rule[every_other]
        changed[np.maximum(hit - 1, 0)] = True
        new = BASE + len(lengths)
        size = lambda s: np.where(s < BASE, 1, lengths[np.maximum(s - BASE, 0)]) if len(lengths) else np.ones(len(s), np.int64)
        lengths = np.concatenate([lengths, size(a) + size(b)])
        left.append(a)
        right.append(b)
        symbols[hit] = new + rule
        last[hit] |= last[hit + 1]
        stay = np.ones(len(symbols), bool)
        stay[hit + 1] = False
        stay = np.flatnonzero(stay)
        symbols, last, changed = symbols[stay], last[stay], changed[stay]
        at = np.flatnonzero(changed & ~last)
    return symbols.astype(np.int32), np.flatnonzero(last) + 1, np.concatenate(left), np.concatenate(right), lengths


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of every span, one span after another."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def expand(symbols: np.ndarray, left: np.ndarray, right: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The token ids that the symbols stand for; each rule that occurs is expanded once."""
    symbols = np.asarray(symbols)
    rules, place = np.unique(symbols[symbols >= BASE], return_inverse=True)
    size = lengths[rules - BASE].astype(np.int64)
    ids = rules
    while (more := ids >= BASE).any():
        at = np.arange(len(ids)) + np.cumsum(more) - more
        out = np.empty(len(ids) + np.count_nonzero(more), ids.dtype)
        out[at] = np.where(more, left[np.where(more, ids - BASE, 0)], ids)
        out[at[more] + 1] = right[ids[more] - BASE]
        ids = out
    ruled = symbols >= BASE
    sizes, starts = np.ones(len(symbols), np.int64), np.flatnonzero(~ruled)
    sizes[ruled] = size[place]
    begin = np.empty(len(symbols), np.int64)
    begin[ruled], begin[starts] = (np.cumsum(size) - size)[place], len(ids) + np.arange(len(starts))
    return np.concatenate([ids, symbols[starts]])[spread(begin, sizes)]


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of every whole text and ``end_id`` after each, in ascending doc_id order, to the new folder ``path``.

    ``tokenizer`` is the content of a tokenizers file.  A null text counts as empty; rows
    without a doc_id come first.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = text_encoder(tokenizer), 0
        for batch in small_batches(batches, 2):
            ids, ends = encoder.encode(batch.column(2))
            ids, sizes = np.insert(ids, ends, end_id), np.diff(ends, prepend=0) + 1
            symbols, ends, left, right, lengths = compress(ids, np.cumsum(sizes))
            row = [batch.column(0)[0].as_py(), before, batch.column(1).to_pylist(), ends, sizes, left, right, lengths, symbols]
            kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), *[pa.list_(pa.int32())] * 6]
            before += len(ids)
            yield pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds)], [c.split()[0] for c in SCHEMA.split(", ")])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.select(F.spark_partition_id().alias("shard"), "doc_id", "text").mapInArrow(encode, SCHEMA).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, token_ids) of every document in the files; ``start`` counts the ids of all documents before it."""
    blocks = spark.read.schema(SCHEMA).parquet(path)
    size = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x)
    shards = blocks.groupBy("shard").agg(F.max(F.col("before") + size).alias("size"))
    earlier = F.sum("size").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    starts = shards.select("shard", F.coalesce(earlier, F.lit(0)).alias("shard_start"))  # a row for each task that wrote
    placed = blocks.join(F.broadcast(starts), "shard").withColumn("start", F.col("shard_start") + F.col("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                doc_ids, sizes, *grammar = (batch.column(c)[i].values for c in ("doc_ids", "n_tokens", "symbols", "left", "right", "lengths"))
                ids = expand(*(x.to_numpy() for x in grammar))
                ends = np.concatenate([[0], np.cumsum(sizes.to_numpy())])
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays([doc_ids, pa.array(batch.column("start")[i].as_py() + ends[:-1]), lists], ["doc_id", "start", "token_ids"])

    return placed.select("doc_ids", "n_tokens", "symbols", "left", "right", "lengths", "start").mapInArrow(decode, "doc_id long, start long, token_ids array<int>")


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """(doc_id, token_ids) of the given documents alone: only their own symbols are expanded.

    Blocks without any of them are passed over; an id that is not in the files has no row.
    """
    wanted = np.array(sorted(set(doc_ids)), np.int64)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, ends, *grammar = (batch.column(c)[i].values for c in ("doc_ids", "ends", "symbols", "left", "right", "lengths"))
                bounds = np.append(0, ends.to_numpy())
                symbols, *rules = (x.to_numpy() for x in grammar)
                at = np.flatnonzero(np.isin(ids.fill_null(-1).to_numpy(), wanted) & ids.is_valid().to_numpy(zero_copy_only=False))
                found = [expand(symbols[bounds[k] : bounds[k + 1]], *rules) for k in at]
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(at)), pa.array(found, pa.list_(pa.int32()))], ["doc_id", "token_ids"])

    blocks = spark.read.schema(SCHEMA).parquet(path).select("doc_ids", "ends", "symbols", "left", "right", "lengths")
    holding = blocks.filter(F.arrays_overlap("doc_ids", F.array(*(F.lit(int(i)).cast("long") for i in wanted))))
    return holding.mapInArrow(decode, "doc_id long, token_ids array<int>")
