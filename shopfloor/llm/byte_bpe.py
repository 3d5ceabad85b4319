"""Byte-level BPE encoding and decoding in linear time.

The merges of byte-pair encoding need not be replayed: a sequence of tokens is the
encoding of a piece exactly if each pair of neighbours is the encoding of its own bytes.
So a piece is read from left to right, always trying the longest token first; a token
that does not fit the one before it gives way to its next shorter prefix, and where
none fits, the token before it is taken back.  Whether two tokens fit is remembered, as
are the encodings of whole pieces.  Tokens are found with an Aho-Corasick automaton
over the bytes written as Latin-1 characters.
"""

from __future__ import annotations

import base64
import gc
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from shopfloor.llm.words import schema_with, small_batches

#: Above every rank.
NEVER = 1 << 60
#: Splits a text into the pieces that are encoded separately.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Token pairs, and characters of pieces, that a worker remembers before it starts afresh.
REMEMBERED_PAIRS = 300_000
REMEMBERED_CHARS = 4_000_000


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes to ids, from lines of base64 and id."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


class BytePairCodec:
    """Encodes and decodes with a fixed vocabulary that has every single byte."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PIECES):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.finder = ahocorasick.Automaton()
        for token in ranks:
            self.finder.add_word(token.decode("latin-1"), len(token))
        self.finder.make_automaton()
        self.pieces: dict[str, tuple[int, ...]] = {}
        self.held = 0
        self.parts: dict[bytes, tuple[bytes, bytes] | None] = {}
        self.prefixes: dict[bytes, bytes] = {}
        self.fits = lru_cache(REMEMBERED_PAIRS)(self._fits)

    def halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two parts whose merge makes the token; None if merging its bytes gets stuck before."""
        known = self.parts.get(token, ())
        if known == ():
            parts = [token[i : i + 1] for i in range(len(token))]
            while len(parts) > 2:
                rank, i = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == NEVER:
                    break
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            known = self.parts[token] = tuple(parts) if len(parts) == 2 else None
        return known

    def _fits(self, left: bytes, right: bytes) -> bool:
        """Whether the encoding of both tokens' bytes is these two tokens.

        Looks at the parts that meet at the border, from the finished tokens back to single
        bytes: they fit unless two of them would have merged before one went into its token.
        """
        ranks, before = self.ranks, NEVER
        while True:
            if ranks.get(left + right, NEVER) < before:
                return False
            left_made = ranks[left] if len(left) > 1 else -1
            right_made = ranks[right] if len(right) > 1 else -1
            if left_made > right_made:
                parts, before = self.halves(left), left_made
                if parts is None:
                    return False
                left = parts[1]
            elif right_made >= 0:
                # of equal merges the left one comes first
                parts, before = self.halves(right), right_made + 1
                if parts is None:
                    return False
                right = parts[0]
            else:
                return True

    def shorter(self, token: bytes) -> bytes:
        """The longest token that is a shorter prefix of this one; empty for a single byte."""
        known = self.prefixes.get(token)
        if known is None:
            size = len(token) - 1
            while size and token[:size] not in self.ranks:
                size -= 1
            known = self.prefixes[token] = token[:size]
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        text, size, fits, shorter = piece.decode("latin-1"), len(piece), self.fits, self.shorter
        found: list[bytes] = []
        dead: set[int] = set()  # places that no sequence of fitting tokens leads on from
        at = 0
        while at < size:
            end, _ = next(self.finder.iter_long(text, at))
            token = piece[at : end + 1]
            while at + len(token) in dead or (found and not fits(found[-1], token)):
                token = shorter(token)
                while not token:
                    dead.add(at)
                    last = found.pop()
                    at -= len(last)
                    token = shorter(last)
            found.append(token)
            at += len(token)
        return [self.ranks[t] for t in found]

    def encode(self, text: str) -> list[int]:
        """Token ids of the text, each piece of it encoded separately."""
        pieces, known = self.split(text), self.pieces
        for piece in set(pieces).difference(known):
            known[piece] = tuple(self.encode_piece(piece.encode()))
            self.held += len(piece)
        ids = list(chain.from_iterable(map(known.__getitem__, pieces)))
        if self.held > REMEMBERED_CHARS:
            known.clear()
            self.held = 0
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def codec(vocabulary: bytes, pattern: str = PIECES) -> BytePairCodec:
    """One codec for each vocabulary file and worker process."""
    return BytePairCodec(parse_ranks(vocabulary), pattern)


def encode(docs: DataFrame, vocabulary: bytes, pattern: str = PIECES, column: str = "token_ids") -> DataFrame:
    """``docs`` with the array<int> ``column`` of each whole text's token ids; a null text has none.

    ``vocabulary`` is the content of a rank file (a base64 token and its id on each line).
    """
    docs = docs.drop(column)
    at = docs.columns.index("text")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(vocabulary, pattern)
        for batch in small_batches(batches, at):
            ids = [np.array(own.encode(t or ""), np.int32) for t in batch.column(at).to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, column])
        own = None
        codec.cache_clear()  # the worker lives on, and later tasks need the memory
        gc.collect()

    return docs.mapInArrow(apply, schema_with(docs, column, "array<int>"))


def decode(encoded: DataFrame, vocabulary: bytes, ids: str = "token_ids", column: str = "decoded") -> DataFrame:
    """``encoded`` with the binary ``column`` of the bytes that each row's token ids stand for; null ids give none."""
    encoded = encoded.drop(column)
    at = encoded.columns.index(ids)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(vocabulary)
        for batch in batches:
            texts = [own.decode(row.values.to_numpy().tolist() if row.is_valid else []) for row in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, column])

    return encoded.mapInArrow(apply, schema_with(encoded, column, "binary"))
