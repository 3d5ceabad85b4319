"""Splits whole Arrow columns of text into the pieces that byte-level BPE encodes separately.

The same pieces as those of the pattern ``byte_bpe.PIECES``, found with numpy from the kinds
of neighbouring characters: one pass over a batch instead of one Python object per piece.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import regex

OTHER, LETTER, NUMBER, SPACE = range(4)
#: What a piece may consist of after an apostrophe that begins it, by the number of letters.
ENDINGS = [b"s", b"t", b"m", b"d"], [b"re", b"ve", b"ll"]


@lru_cache(maxsize=1)
def kinds_of_characters() -> np.ndarray:
    """For each code point whether it is a letter, a number, white space or anything else."""
    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    kinds = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for run in regex.finditer(pattern, every):
            kinds[ord(every[run.start()]) : ord(every[run.end() - 1]) + 1] = kind
    return kinds


def _kinds(data: np.ndarray) -> np.ndarray:
    """The kind of the character that each byte of UTF-8 text belongs to."""
    table = kinds_of_characters()
    kinds = table[:256][data]
    lead = np.flatnonzero(data >= 0xC0)
    more = 1 + (data[lead] >= 0xE0) + (data[lead] >= 0xF0)
    code = data[lead].astype(np.int32) & (0x3F >> more)
    longer = [(i, np.flatnonzero(more >= i)) for i in (1, 2, 3)]
    for i, at in longer:
        code[at] = code[at] << 6 | data[lead[at] + i] & 0x3F
    kinds[lead] = table[code]
    for i, at in longer:
        kinds[lead[at] + i] = kinds[lead[at]]
    return kinds


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pieces of the texts data[offsets[i]:offsets[i+1]] begin, in UTF-8 bytes."""
    if not len(data):
        return np.zeros(0, np.int64)
    kinds, first = _kinds(data), np.zeros(len(data) + 3, bool)
    first[offsets] = True
    start = first[: len(data)].copy()
    start[1:] |= kinds[1:] != kinds[:-1]

    # the last character of white space is apart from those before it, and a blank belongs to what follows
    after = np.flatnonzero(start[1:] & (kinds[:-1] == SPACE) & ~first[1 : len(data)]) + 1
    last = after - 1
    for _ in range(2):
        last = last - (data[last] & 0xC0 == 0x80)
    start[after[data[after - 1] == 0x20]] = False
    start[last] = True

    quote = np.flatnonzero(start & (data == 0x27))
    padded = np.append(data, np.zeros(2, np.uint8))
    inside = ~first[quote + 1]
    for size, endings in enumerate(ENDINGS, 1):
        inside &= ~first[quote + size]
        same = [np.logical_and.reduce([padded[quote + 1 + i] == c for i, c in enumerate(e)]) for e in endings]
        found = quote[inside & np.logical_or.reduce(same)]
        start[found + 1] = False
        start[(found + 1 + size)[found + 1 + size < len(data)]] = True
    return np.flatnonzero(start)
